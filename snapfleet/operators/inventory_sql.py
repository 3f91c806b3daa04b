"""DuckDB SQL equivalents of the `inventory` queries."""

from snapfleet.operators.snapshots_sql import TABLE

NAMED_FILES = f"""(
    SELECT *, octet_length(payload) AS raw_size,
           count(*) OVER (PARTITION BY {TABLE}, file_name) > 1 AS clash
    FROM (SELECT DISTINCT *,
                 regexp_extract(file_path, '(?s)/shadow/[0-9]+/(data|store)/[^/]+/[^/]+/(.+)', 2)
                     AS file_name
          FROM frozen_files)
    WHERE file_name <> '')"""
VALID_FILES = f"(SELECT * FROM {NAMED_FILES} WHERE payload IS NOT NULL AND NOT clash)"

FILE_INVENTORY_SQL = f"""
SELECT {TABLE}, disk_name, file_path, file_name,
       CASE WHEN contains(file_name, '/') THEN split_part(file_name, '/', 1) END AS dir_name,
       raw_size, clash
FROM {NAMED_FILES}
"""

FILE_CHECKSUMS_SQL = """
SELECT DISTINCT server_id, file_path, octet_length(payload) AS raw_size, sha1(payload) AS sha1
FROM frozen_files
"""

FREEZE_CONSISTENCY_SQL = f"""
WITH frozen AS (
    SELECT {TABLE}, dir_name, count(*) AS n, sum(raw_size) AS total, bool_or(clash) AS any_clash,
           bool_or(raw_size IS NULL) AS any_unreadable
    FROM ({FILE_INVENTORY_SQL}) WHERE dir_name IS NOT NULL GROUP BY ALL
), active AS (
    SELECT DISTINCT {TABLE}, dir_name, is_active FROM live_dirs WHERE is_active
)
SELECT {TABLE}, dir_name,
       CASE WHEN n IS NULL THEN 'not_frozen' WHEN is_active IS NULL THEN 'not_active'
            WHEN any_clash THEN 'clash' WHEN any_unreadable THEN 'unreadable' END AS problem,
       coalesce(n, 0) AS n_files, coalesce(total, 0)::BIGINT AS raw_size
FROM frozen FULL JOIN active USING ({TABLE}, dir_name)
WHERE db_name <> 'system' AND problem IS NOT NULL
"""

REPLICA_DIVERGENCE_SQL = rf"""
WITH replicas AS (
    SELECT *, count(*) OVER (PARTITION BY replica_path) AS n_replicas,
           row_number() OVER (ORDER BY {TABLE}) AS member
    FROM (SELECT {TABLE},
                 regexp_extract(ddl, 'ENGINE = Replicated[A-Za-z]*MergeTree\(''([^'']+)''', 1)
                     AS replica_path
          FROM live_tables)
    WHERE replica_path <> ''
), files AS (
    SELECT replica_path, member, file_name, payload FROM {VALID_FILES} JOIN replicas USING ({TABLE})
)
SELECT {TABLE}, replica_path, n_replicas,
       (SELECT count(*) FROM files f WHERE f.member = r.member) AS n_files,
       (SELECT count(DISTINCT file_name) FROM files o
        WHERE o.replica_path = r.replica_path
          AND file_name NOT IN (SELECT file_name FROM files f WHERE f.member = r.member)) AS n_lacking,
       (SELECT count(DISTINCT file_name) FROM files f JOIN files o USING (replica_path, file_name)
        WHERE f.member = r.member AND f.payload <> o.payload) AS n_conflicting
FROM replicas r WHERE n_replicas > 1
"""
