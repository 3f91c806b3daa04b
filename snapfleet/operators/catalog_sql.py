"""DuckDB SQL equivalents of the `catalog` queries."""

from snapfleet.operators.snapshots_sql import TABLE


def escape_path_segment(column_name: str) -> str:
    """Return SQL that percent-encodes a column as a path segment, character by character."""
    return rf"""array_to_string(list_transform(string_split({column_name}, ''), lambda c:
        CASE WHEN regexp_full_match(c, '[A-Za-z0-9_.~$&+=:@-]?') THEN c
             ELSE regexp_replace(hex(encode(c)), '..', '%\0', 'g') END), '')"""


CATALOG_TABLES_SQL = f"""
SELECT {TABLE}, count(DISTINCT partition_label) AS n_partitions, count(DISTINCT dir_name) AS n_dirs
FROM live_dirs WHERE is_active AND db_name <> 'system'
GROUP BY ALL
"""

CATALOG_PARTITIONS_SQL = f"""
SELECT {TABLE}, partition_label, count(DISTINCT dir_name) AS n_dirs,
       coalesce(partition_label LIKE nullif(partition_arg, ''), true) AS is_match
FROM live_dirs LEFT JOIN server_configs USING (server_id)
WHERE is_active
GROUP BY ALL
"""

TABLE_DEFINITIONS_SQL = f"""
SELECT {TABLE}, db_dir, table_dir,
       CASE WHEN db_engine = 'Ordinary' THEN 'data/' || db_dir || '/' || table_dir
            WHEN db_engine = 'Atomic' AND length(table_uuid) >= 3
                THEN 'store/' || left(table_uuid, 3) || '/' || table_uuid END AS table_path,
       strlen(ddl) AS ddl_size, sha1(ddl) AS ddl_sha1
FROM (SELECT *, {escape_path_segment("db_name")} AS db_dir, {escape_path_segment("table_name")} AS table_dir FROM live_tables)
"""

RESTORABLE_DEFINITIONS_SQL = f"""
WITH openings AS (
    SELECT *, 'ATTACH TABLE `' || table_name || '`' AS quoted, 'ATTACH TABLE ' || table_name AS bare,
           'CREATE TABLE IF NOT EXISTS `' || db_name || '`.`' || table_name || '`' AS created
    FROM live_tables
), rewritten AS (
    SELECT *, CASE
        WHEN starts_with(ddl, 'CREATE TABLE IF NOT EXISTS ') THEN ddl
        WHEN starts_with(ddl, 'CREATE TABLE ') THEN 'CREATE TABLE IF NOT EXISTS ' || substr(ddl, 14)
        WHEN starts_with(ddl, quoted) THEN created || substr(ddl, length(quoted) + 1)
        WHEN starts_with(ddl, bare) AND substr(ddl, length(bare) + 1, 1)
                IN ('', '(', ' ', chr(9), chr(10), chr(11), chr(12), chr(13))
            THEN created || substr(ddl, length(bare) + 1)
        ELSE ddl END AS new_ddl
    FROM openings
)
SELECT {TABLE}, new_ddl, new_ddl IS DISTINCT FROM ddl AS changed FROM rewritten
"""

STANDALONE_DEFINITIONS_SQL = rf"""
WITH engines AS (
    SELECT *, regexp_extract(ddl, 'ENGINE\s=\sReplicated(\w*)MergeTree') AS engine FROM live_tables
), halves AS (
    SELECT *, left(ddl, strpos(ddl, engine) - 1) AS head,
           substr(ddl, strpos(ddl, engine) + length(engine)) AS tail
    FROM engines
), pieces AS (
    SELECT *, string_split(tail, ', ')[3:] AS kept,
           list_min(list_transform(
               ['PARTITION BY', 'ORDER BY', 'SETTINGS', 'PRIMARY KEY', 'SAMPLE BY', 'TTL'],
               lambda clause: nullif(strpos(tail, clause), 0))) AS first_clause
    FROM halves
)
SELECT {TABLE},
       CASE WHEN engine = '' THEN ddl
            WHEN first_clause IS NOT NULL
                THEN head || 'ENGINE = MergeTree()' || chr(10) || ' ' || substr(tail, first_clause)
            WHEN len(kept) > 0 THEN head || 'ENGINE = MergeTree(' || array_to_string(kept, ',')
            ELSE head || 'ENGINE = MergeTree()' END AS new_ddl,
       nullif(regexp_extract(engine, 'Replicated(\w*)MergeTree', 1), '') AS lost_variant
FROM pieces
"""
