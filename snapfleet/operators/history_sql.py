"""DuckDB SQL equivalents of the `history` queries that do not require gzip decompression."""

from snapfleet.operators.snapshots_sql import (
    COPIES,
    COPY,
    ENTRIES,
    READABLE_ENTRIES,
    SNAPSHOT,
    TABLE,
)

_ADJACENT_COPIES = f"""(
    SELECT {COPY}, lag(snapshot_name) OVER copies AS previous_name,
           lead(snapshot_name) OVER copies AS next_name
    FROM {COPIES} WINDOW copies AS (PARTITION BY {TABLE} ORDER BY snapshot_name))"""

SNAPSHOT_CHANGES_SQL = f"""
WITH files AS (
    SELECT *, coalesce(nullif(disk_name, ''), 'default') AS disk
    FROM {ENTRIES} JOIN {_ADJACENT_COPIES} USING ({COPY})
), pairs AS (
    SELECT {COPY}, raw_size, CASE
        WHEN old_sha1 IS NULL THEN 'added' WHEN sha1 IS NULL THEN 'removed'
        WHEN sha1 <> old_sha1 THEN 'changed' WHEN disk <> old_disk THEN 'moved' ELSE 'same' END AS change
    FROM files FULL JOIN (
        SELECT {TABLE}, next_name AS snapshot_name, file_name, sha1 AS old_sha1, disk AS old_disk FROM files
    ) USING ({COPY}, file_name)
)
SELECT {COPY}, previous_name,
       count(*) FILTER (change = 'added') AS n_added, count(*) FILTER (change = 'removed') AS n_removed,
       count(*) FILTER (change = 'changed') AS n_changed, count(*) FILTER (change = 'moved') AS n_moved,
       count(*) FILTER (change = 'same') AS n_same,
       coalesce(sum(raw_size) FILTER (change IN ('added', 'changed')), 0)::BIGINT AS new_raw_size
FROM {_ADJACENT_COPIES} LEFT JOIN pairs USING ({COPY})
WHERE previous_name IS NOT NULL GROUP BY ALL
"""

FILE_VERSION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, (lag(snapshot_name) OVER (PARTITION BY {TABLE}, file_name, sha1 ORDER BY snapshot_name)
               = previous_name) IS NOT TRUE AS is_birth
    FROM {ENTRIES} JOIN {_ADJACENT_COPIES} USING ({COPY})
), lives AS (
    SELECT *, max(CASE WHEN is_birth THEN snapshot_name END)
                  OVER (PARTITION BY {TABLE}, file_name ORDER BY snapshot_name) AS first_snapshot
    FROM marked
)
SELECT {TABLE}, file_name, first_snapshot, max(snapshot_name) AS last_snapshot,
       last(next_name ORDER BY snapshot_name) AS ended_by, sha1, count(*) AS n_copies,
       count(*) FILTER (is_stored) AS n_stored
FROM lives GROUP BY ALL
"""

CHURN_ANOMALIES_SQL = f"""
WITH shares AS (
    SELECT {SNAPSHOT}, right(snapshot_name, 1) AS letter,
           (1000 * count(*) FILTER (is_stored) // count(*))::INT AS stored_permille
    FROM {READABLE_ENTRIES} GROUP BY {SNAPSHOT}
), peers AS (
    SELECT server_id, letter, list(stored_permille) AS shares, (count(*) + 1) // 2 AS middle
    FROM shares WHERE letter IN ('D', 'I') GROUP BY 1, 2 HAVING count(*) >= 5
), usual AS (
    SELECT *, list_sort(shares)[middle] AS usual_permille FROM peers
), spreads AS (
    SELECT *, list_sort(list_transform(shares, lambda s: abs(s - usual_permille)))[middle] AS spread_permille
    FROM usual
)
SELECT {SNAPSHOT}, stored_permille, usual_permille, spread_permille,
       stored_permille - usual_permille > greatest(200, 5 * spread_permille) AS is_anomaly
FROM shares JOIN spreads USING (server_id, letter)
"""
