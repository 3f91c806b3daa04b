"""DuckDB SQL equivalents of the final results of the `repository` jobs that need no decompression."""

from snapfleet.operators.delta_sql import BASE_CHAIN_SQL
from snapfleet.operators.inventory_sql import NAMED_FILES
from snapfleet.operators.selection_sql import BACKUP_SELECTION_SQL
from snapfleet.operators.snapshots_sql import ENTRIES, READABLE_ENTRIES, SNAPSHOT, TABLE

CONTINUOUS_BACKUP_SQL = f"""
SELECT {TABLE}, file_path, file_name,
       CASE WHEN payload IS NULL THEN 'failed' WHEN holder IS NULL THEN 'stored' ELSE 'reused' END AS action,
       holder AS ref_name, raw_size, sha1
FROM (SELECT *, sha1(payload) AS sha1 FROM {NAMED_FILES})
JOIN ({BACKUP_SELECTION_SQL}) USING ({TABLE})
LEFT JOIN (
    SELECT {TABLE}, file_name, sha1, min(snapshot_name) AS holder
    FROM {ENTRIES} JOIN ({BASE_CHAIN_SQL}) USING ({SNAPSHOT}) WHERE is_stored GROUP BY ALL
) USING ({TABLE}, file_name, sha1)
"""

LATEST_VERSIONS_SQL = f"""
SELECT {TABLE}, file_name, min(snapshot_name) OVER versions AS first_snapshot,
       snapshot_name AS last_snapshot, sha1, raw_size,
       CASE WHEN is_stored THEN snapshot_name ELSE ref_name END AS holder_name
FROM {READABLE_ENTRIES} WHERE regexp_full_match(sha1, '[0-9a-f]{{40}}')
WINDOW versions AS (PARTITION BY {TABLE}, file_name)
QUALIFY snapshot_name = max(snapshot_name) OVER versions
"""
