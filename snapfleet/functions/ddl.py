"""Column expressions for parsing and rewriting the database servers' DDL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfleet.functions.text import null_if_empty

# The only partition label of a table that has no partition key.
UNPARTITIONED = "tuple()"

# Clauses that can follow the engine in clause-style DDL.
_ENGINE_CLAUSES = (
    "PARTITION BY",
    "ORDER BY",
    "SETTINGS",
    "PRIMARY KEY",
    "SAMPLE BY",
    "TTL",
)
# Matches a replicated engine and captures its variant, such as Replacing.
_REPLICATED_ENGINE = r"ENGINE\s=\sReplicated(\w*)MergeTree"
_CREATE_IF_NOT_EXISTS = "CREATE TABLE IF NOT EXISTS "


def qualified_table_name() -> Column:
    """Build the database-qualified table name, with each part quoted in backticks."""
    return F.format_string("`%s`.`%s`", "db_name", "table_name")


def quote_sql_literal(text: Column | str) -> Column:
    """Escape text and format it as a single-quoted SQL literal."""
    return F.concat(F.lit("'"), F.regexp_replace(text, r"[\\']", r"\\$0"), F.lit("'"))


def is_number(label: Column) -> Column:
    """Check whether a partition label consists only of ASCII digits."""
    return label.rlike(r"\A[0-9]+\z")


def partition_literal(label: Column) -> Column:
    """Format a partition label as a SQL literal, quoting it unless it is numeric."""
    return F.when(is_number(label), label).otherwise(quote_sql_literal(label))


def restorable(ddl: Column) -> Column:
    """Rewrite a table's DDL as an idempotent statement that is safe to run on restore.

    Adds `IF NOT EXISTS` to `CREATE TABLE`. `ATTACH TABLE <name>` requires the table's files to
    exist already, so it is rewritten to the same form. Other statements are unchanged.
    """
    quoted_prefix = F.format_string("ATTACH TABLE `%s`", "table_name")
    unquoted_prefix = F.format_string("ATTACH TABLE %s", "table_name")

    def strip_prefix(prefix: Column) -> Column:
        return F.substr(ddl, F.length(prefix) + 1)

    def rewrite_as_create(prefix: Column) -> Column:
        return F.concat(
            F.lit(_CREATE_IF_NOT_EXISTS), qualified_table_name(), strip_prefix(prefix)
        )

    return (
        F.when(ddl.startswith(quoted_prefix), rewrite_as_create(quoted_prefix))
        .when(
            ddl.startswith(unquoted_prefix)
            & strip_prefix(unquoted_prefix).rlike(r"\A(?:[\s(]|\z)"),
            rewrite_as_create(unquoted_prefix),
        )
        .otherwise(
            F.regexp_replace(
                ddl, r"\ACREATE TABLE (?!IF NOT EXISTS )", _CREATE_IF_NOT_EXISTS
            )
        )
    )


def without_replication(ddl: Column) -> Column:
    """Replace the first replicated engine in the DDL with a plain `MergeTree`.

    For clause-style DDL, all engine arguments are removed. For the legacy positional syntax, only
    the first two (replica path and name) are removed, because the rest define the table's keys.
    """
    parts = F.split(ddl, _REPLICATED_ENGINE, 2)
    prefix, suffix = F.get(parts, 0), F.get(parts, 1)
    clauses = null_if_empty(
        F.regexp_extract(suffix, f"(?s)(?:{'|'.join(_ENGINE_CLAUSES)}).*", 0)
    )
    key_arguments = F.replace(
        F.get(F.split(suffix, ", ", 3), 2), F.lit(", "), F.lit(",")
    )
    new_suffix = F.coalesce(F.concat(F.lit(")\n "), clauses), key_arguments, F.lit(")"))
    rewritten = F.concat(prefix, F.lit("ENGINE = MergeTree("), new_suffix)
    return F.when(suffix.isNull(), ddl).otherwise(rewritten)


def extract_replicated_variant(ddl: Column | str) -> Column:
    """Extract the engine variant that `without_replication` discards, or null if there is none."""
    return null_if_empty(F.regexp_extract(ddl, _REPLICATED_ENGINE, 1))


def extract_replica_path(ddl: Column | str) -> Column:
    """Extract the path shared by all replicas of a table, or null if the table is not replicated."""
    return null_if_empty(
        F.regexp_extract(ddl, r"ENGINE = Replicated[A-Za-z]*MergeTree\('([^']+)'", 1)
    )


def extract_column_names(ddl: Column | str) -> Column:
    """Extract column names from DDL by matching backtick-quoted identifiers at the start of a line."""
    return F.regexp_extract_all(ddl, F.lit(r"(?md)^ *`([^`\n]+)`"), 1)
