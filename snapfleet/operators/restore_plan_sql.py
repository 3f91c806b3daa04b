"""DuckDB SQL equivalents of the `restore_plan` queries."""

from snapfleet.operators.catalog_sql import escape_path_segment
from snapfleet.operators.snapshots_sql import (
    COPY,
    ENTRIES,
    READABLE_SNAPSHOTS,
    SNAPSHOT,
    is_valid_snapshot_name,
)

RESTORE_POINT_SQL = f"""
WITH wishes AS (
    SELECT server_id, coalesce(
        nullif(restore_name, ''),
        (SELECT max(snapshot_name) FROM {READABLE_SNAPSHOTS} AS r WHERE r.server_id = c.server_id)) AS wanted
    FROM server_configs c
), outcomes AS (
    SELECT w.server_id, wanted, CASE
        WHEN wanted IS NULL THEN 'no_backups'
        WHEN NOT {is_valid_snapshot_name("wanted")} OR h.snapshot_name IS NULL THEN 'not_found'
        WHEN read_error IS NOT NULL THEN 'unreadable'
        WHEN format_version = 1 THEN 'ok' ELSE 'unsupported_version' END AS outcome
    FROM wishes w LEFT JOIN manifest_heads h ON h.server_id = w.server_id AND h.snapshot_name = wanted
)
SELECT server_id, CASE WHEN outcome IN ('ok', 'unsupported_version') THEN wanted END AS snapshot_name,
       outcome
FROM outcomes
"""

RESTORE_SELECTION_SQL = f"""
SELECT {COPY}, backup_status
FROM manifest_tables JOIN ({RESTORE_POINT_SQL}) USING ({SNAPSHOT}) JOIN server_configs USING (server_id)
WHERE outcome = 'ok' AND (restore_filter IS NULL OR len(list_filter(restore_filter, lambda e:
    e.db_name = manifest_tables.db_name
    AND (coalesce(len(e.table_names), 0) = 0 OR list_contains(e.table_names, table_name)))) > 0)
"""

_ROUTED_ENTRIES = f"""(
    WITH disks AS (
        SELECT server_id, disk_name AS target_disk, root_path, free_bytes FROM server_disks
        WHERE origin = CASE WHEN server_id IN (SELECT server_id FROM server_disks WHERE origin = 'config')
                            THEN 'config' ELSE 'target' END
    ), files AS (
        SELECT *, coalesce(nullif(disk_name, ''), 'default') AS own_disk
        FROM {ENTRIES} JOIN ({RESTORE_SELECTION_SQL}) USING ({COPY})
        JOIN server_configs USING (server_id)
        WHERE backup_status = 'OK'
    ), routes AS (
        SELECT f.*,
               CASE WHEN own.target_disk IS NOT NULL THEN 'own'
                    WHEN disk_fallback AND spare.target_disk IS NOT NULL THEN 'fallback'
                    WHEN disk_strict THEN 'abort' ELSE 'skip' END AS route,
               coalesce(own.target_disk, CASE WHEN disk_fallback THEN spare.target_disk END)
                   AS target_disk
        FROM files f
        LEFT JOIN disks own ON own.server_id = f.server_id AND own.target_disk = f.own_disk
        LEFT JOIN disks spare ON spare.server_id = f.server_id AND spare.target_disk = 'default'
    )
    SELECT * FROM routes LEFT JOIN disks USING (server_id, target_disk))"""

STORAGE_ROUTING_SQL = f"""
SELECT {COPY}, file_name, route, target_disk,
       rtrim(root_path, '/') || '/data/' || {escape_path_segment("db_name")} || '/' || {escape_path_segment("table_name")}
           || '/detached/' || file_name AS dest_path
FROM {_ROUTED_ENTRIES}
"""

RESTORE_CAPACITY_SQL = f"""
SELECT server_id, target_disk, count(*) AS n_files, count(*) FILTER (route = 'fallback') AS n_fallback,
       sum(raw_size)::BIGINT AS needed_bytes, sum(gz_size)::BIGINT AS fetch_bytes,
       count(DISTINCT CASE WHEN is_stored THEN snapshot_name ELSE ref_name END) AS n_holders,
       free_bytes, sum(raw_size) <= free_bytes AS fits
FROM {_ROUTED_ENTRIES} WHERE route IN ('own', 'fallback')
GROUP BY server_id, target_disk, free_bytes
"""

PARTITION_ATTACH_SQL = rf"""
WITH names AS (
    SELECT DISTINCT {COPY}, by_dir,
           unnest(CASE WHEN by_dir THEN dir_names ELSE partition_labels END) AS attach_name
    FROM (SELECT *, partition_labels IS NOT DISTINCT FROM ['tuple()'] AS by_dir FROM manifest_tables)
    SEMI JOIN ({RESTORE_SELECTION_SQL}) USING ({COPY})
    WHERE backup_status = 'OK'
), kinds AS (
    SELECT *, '''' || replace(replace(attach_name, '\', '\\'), '''', '\''') || '''' AS quoted,
           CASE WHEN by_dir THEN 'dir' WHEN regexp_full_match(attach_name, '[0-9]+') THEN 'number'
                ELSE 'text' END AS attach_kind
    FROM names WHERE attach_name IS NOT NULL
)
SELECT {COPY}, attach_name, attach_kind,
       'ALTER TABLE `' || db_name || '`.`' || table_name || '` ATTACH PARTITION ' || CASE attach_kind
           WHEN 'dir' THEN 'ID ' || quoted WHEN 'number' THEN attach_name ELSE quoted END AS attach_sql
FROM kinds
"""
