"""DuckDB SQL equivalents of the queries in `verification` that do not require decompression."""

from snapfleet.operators.snapshots_sql import (
    COPY,
    ENTRIES,
    READABLE_SNAPSHOTS,
    SNAPSHOT,
    is_valid_snapshot_name,
)

_FOLDER = "coalesce(nullif(db_dir, ''), db_name) || '/' || coalesce(nullif(table_dir, ''), table_name)"

ARCHIVE_LOCATIONS_SQL = f"""
SELECT {COPY}, file_name, CASE WHEN is_stored THEN snapshot_name ELSE ref_name END AS holder_name,
       holder_name || '/' || {_FOLDER} || '/' || file_name || '.gz' AS archive_path
FROM {ENTRIES} LEFT JOIN manifest_tables USING ({COPY})
"""

REFERENCE_AUDIT_SQL = f"""
SELECT e.server_id, e.snapshot_name, e.db_name, e.table_name, e.file_name, e.ref_name, CASE
    WHEN holder.server_id IS NULL THEN 'holder_unusable'
    WHEN t.server_id IS NULL THEN 'no_target'
    WHEN NOT t.is_stored THEN 'second_hop'
    WHEN t.sha1 <> e.sha1 THEN 'sha1_differs'
    WHEN t.raw_size <> e.raw_size OR t.gz_size <> e.gz_size THEN 'size_differs'
    WHEN e.ref_name >= e.snapshot_name THEN 'not_older'
    WHEN list_contains(own.ref_names, e.ref_name) IS NOT TRUE THEN 'undeclared' END AS problem
FROM {ENTRIES} AS e
JOIN {READABLE_SNAPSHOTS} AS own ON own.server_id = e.server_id AND own.snapshot_name = e.snapshot_name
LEFT JOIN {READABLE_SNAPSHOTS} AS holder ON holder.server_id = e.server_id AND holder.snapshot_name = e.ref_name
LEFT JOIN {ENTRIES} AS t
    ON t.server_id = e.server_id AND t.snapshot_name = e.ref_name AND t.db_name = e.db_name
   AND t.table_name = e.table_name AND t.file_name = e.file_name
WHERE NOT e.is_stored AND problem IS NOT NULL
"""

ORPHAN_ARCHIVES_SQL = f"""
WITH named AS (
    SELECT {SNAPSHOT}, archive_path AS object_path FROM ({ARCHIVE_LOCATIONS_SQL})
    UNION SELECT {SNAPSHOT}, snapshot_name || '/' || {_FOLDER} || '.sql.gz'
    FROM manifest_tables WHERE backup_status = 'OK'
), orphans AS (
    SELECT *, split_part(object_path, '/', 1) AS snapshot_name FROM repo_objects
    ANTI JOIN (SELECT * FROM named SEMI JOIN {READABLE_SNAPSHOTS} USING ({SNAPSHOT})) USING (server_id, object_path)
)
SELECT server_id, object_path,
       CASE WHEN NOT {is_valid_snapshot_name("snapshot_name")} THEN 'foreign' WHEN has_head IS NULL THEN 'no_manifest'
            WHEN read_error IS NOT NULL THEN 'held' ELSE 'leftover' END AS kind,
       octet_length(payload) AS n_bytes
FROM orphans LEFT JOIN (SELECT *, true AS has_head FROM manifest_heads) USING ({SNAPSHOT})
"""
