"""DuckDB SQL equivalents of the queries in `snapshots`, plus subqueries shared by the other SQL modules.

The `*_sql` modules are reference implementations written for clarity rather than scale. The tests
compare the Spark results against them.
"""


def is_valid_snapshot_name(name_expr: str) -> str:
    """Return a SQL predicate that checks whether `name_expr` is a valid snapshot name."""
    return f"regexp_full_match({name_expr}, '[0-9]{{8}}_[0-9]{{6}}[FDIP]')"


def try_parse_timestamp(text_expr: str) -> str:
    """Return a SQL expression that parses `text_expr` as a timestamp, yielding null if it is invalid."""
    parsed = f"try_strptime({text_expr}, '%Y%m%d_%H%M%S')"
    return f"CASE WHEN year({parsed}) >= 1 AND strftime({parsed}, '%Y%m%d_%H%M%S') = {text_expr} THEN {parsed} END"


NOW = "TIMESTAMP '2025-04-01 00:00:00'"
SNAPSHOT = "server_id, snapshot_name"
TABLE = "server_id, db_name, table_name"
COPY = "server_id, snapshot_name, db_name, table_name"

# length() works around DuckDB 2.0 treating a bare IS NULL as true for a whole Parquet row group with one non-null value.
READABLE_SNAPSHOTS = f"""(
    SELECT *, right(snapshot_name, 1) AS letter,
           {try_parse_timestamp("start_date")} AS started_at, {try_parse_timestamp("stop_date")} AS stopped_at
    FROM manifest_heads WHERE {is_valid_snapshot_name("snapshot_name")} AND length(read_error) IS NULL)"""
ENTRIES = (
    "(SELECT DISTINCT *, coalesce(ref_name, '') = '' AS is_stored FROM manifest_files)"
)
READABLE_ENTRIES = (
    f"(SELECT * FROM {ENTRIES} SEMI JOIN {READABLE_SNAPSHOTS} USING ({SNAPSHOT}))"
)
COPIES = f"""(
    SELECT * FROM manifest_tables JOIN {READABLE_SNAPSHOTS} USING ({SNAPSHOT})
    WHERE backup_status = 'OK' AND letter <> 'P')"""
DIRECTORIES = f"""(
    SELECT DISTINCT server_id, entry_name AS snapshot_name, modified_at
    FROM repo_entries WHERE is_dir AND {is_valid_snapshot_name("entry_name")})"""
KNOWN_SNAPSHOTS = f"""(
    SELECT {SNAPSHOT} FROM {DIRECTORIES}
    UNION SELECT {SNAPSHOT} FROM manifest_heads WHERE {is_valid_snapshot_name("snapshot_name")})"""

SNAPSHOT_LIST_SQL = f"""
SELECT {SNAPSHOT},
       CASE right(snapshot_name, 1)
           WHEN 'F' THEN 'full' WHEN 'D' THEN 'diff' WHEN 'I' THEN 'incr' ELSE 'part'
       END AS backup_type,
       {try_parse_timestamp("left(snapshot_name, 15)")} AS taken_at,
       (row_number() OVER (PARTITION BY server_id ORDER BY snapshot_name))::INT AS seq
FROM {DIRECTORIES}
"""

MISSING_MANIFESTS_SQL = f"""
SELECT *, coalesce(modified_at < {NOW} - INTERVAL 24 HOUR, false) AS overdue
FROM {DIRECTORIES} ANTI JOIN manifest_heads USING ({SNAPSHOT})
"""
