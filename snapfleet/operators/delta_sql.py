"""DuckDB SQL equivalents of the `delta` queries."""

from snapfleet.operators.inventory_sql import VALID_FILES
from snapfleet.operators.snapshots_sql import (
    ENTRIES,
    KNOWN_SNAPSHOTS,
    READABLE_SNAPSHOTS,
    SNAPSHOT,
    TABLE,
)

BASE_CHAIN_SQL = f"""
SELECT {SNAPSHOT}, (row_number() OVER (PARTITION BY server_id ORDER BY snapshot_name))::INT AS seq
FROM {READABLE_SNAPSHOTS} AS s
JOIN (SELECT server_id, max(snapshot_name) AS base FROM {READABLE_SNAPSHOTS} WHERE letter = 'F' GROUP BY ALL)
    USING (server_id)
WHERE snapshot_name = base OR (
    snapshot_name > base AND letter IN ('D', 'I') AND NOT EXISTS (
        SELECT 1 FROM {KNOWN_SNAPSHOTS} AS k
        WHERE k.server_id = s.server_id AND ends_with(k.snapshot_name, 'F')
          AND k.snapshot_name > base AND k.snapshot_name < s.snapshot_name))
"""

DELTA_MATCH_SQL = f"""
SELECT {TABLE}, file_name, sha1, e.snapshot_name AS ref_name,
       coalesce(e.raw_size, f.raw_size) AS raw_size, e.gz_size
FROM (SELECT *, sha1(payload) AS sha1 FROM {VALID_FILES}) AS f
LEFT JOIN (SELECT * FROM {ENTRIES} JOIN ({BASE_CHAIN_SQL}) USING ({SNAPSHOT}) WHERE is_stored) AS e
    USING ({TABLE}, file_name, sha1)
QUALIFY row_number() OVER (PARTITION BY {TABLE}, file_name ORDER BY seq) = 1
"""

DELTA_ESTIMATE_SQL = f"""
WITH chain AS ({BASE_CHAIN_SQL}),
held AS (
    SELECT {TABLE}, file_name, sha1, bool_or(seq = 1) AS in_base
    FROM {ENTRIES} JOIN chain USING ({SNAPSHOT}) WHERE is_stored GROUP BY ALL
), totals AS (
    SELECT {TABLE}, count(*) AS n_files, sum(raw_size)::BIGINT AS full_bytes,
           sum(CASE WHEN in_base THEN 0 ELSE raw_size END)::BIGINT AS not_in_base,
           sum(CASE WHEN in_base IS NULL THEN raw_size ELSE 0 END)::BIGINT AS not_in_chain
    FROM (SELECT *, sha1(payload) AS sha1 FROM {VALID_FILES})
    LEFT JOIN held USING ({TABLE}, file_name, sha1)
    GROUP BY ALL
)
SELECT {TABLE}, n_files, full_bytes,
       CASE WHEN seq = 1 THEN not_in_base END AS diff_bytes,
       CASE WHEN seq = 1 THEN not_in_chain END AS incr_bytes
FROM totals LEFT JOIN (SELECT * FROM chain WHERE seq = 1) USING (server_id)
"""
