"""DuckDB SQL equivalents of the `retention` queries."""

from snapfleet.operators.lineage_sql import (
    BROKEN_SNAPSHOTS_SQL,
    EDGES,
    STORED_BYTES,
    shortest_paths,
)
from snapfleet.operators.snapshots_sql import (
    COPY,
    KNOWN_SNAPSHOTS,
    MISSING_MANIFESTS_SQL,
    READABLE_SNAPSHOTS,
    READABLE_ENTRIES,
    SNAPSHOT,
)

RETENTION_FULLS_SQL = f"""
SELECT {SNAPSHOT}, age_rank, coalesce(keep_fulls, 0) < 1 OR age_rank <= keep_fulls AS kept
FROM (SELECT {SNAPSHOT},
             (row_number() OVER (PARTITION BY server_id ORDER BY snapshot_name DESC))::INT AS age_rank
      FROM {READABLE_SNAPSHOTS} WHERE letter = 'F')
LEFT JOIN server_configs USING (server_id)
"""

_FULLS_AND_DEPENDENTS = f"""(
    SELECT s.server_id, s.snapshot_name, f.snapshot_name AS full_name, age_rank, kept
    FROM {READABLE_SNAPSHOTS} AS s JOIN ({RETENTION_FULLS_SQL}) AS f ON s.server_id = f.server_id
    WHERE s.snapshot_name = f.snapshot_name OR list_contains(s.ref_names, f.snapshot_name))"""

RETENTION_CASCADE_SQL = f"""
SELECT {SNAPSHOT}, CASE WHEN kept THEN 'kept' ELSE 'expired' END AS side, min(full_name) AS full_name
FROM {_FULLS_AND_DEPENDENTS} GROUP BY ALL
"""

RETENTION_PLAN_SQL = f"""
WITH ancestry AS {shortest_paths(EDGES)},
sides AS ({RETENTION_CASCADE_SQL}),
reasons(server_id, snapshot_name, priority, reason) AS (
    SELECT {SNAPSHOT}, 1, 'disabled' FROM {KNOWN_SNAPSHOTS}
    WHERE server_id NOT IN (SELECT server_id FROM server_configs WHERE keep_fulls >= 1)
    UNION ALL SELECT {SNAPSHOT}, 2, 'no_manifest' FROM ({MISSING_MANIFESTS_SQL}) WHERE overdue
    UNION ALL SELECT {SNAPSHOT}, 3, 'broken' FROM ({BROKEN_SNAPSHOTS_SQL})
    UNION ALL SELECT {SNAPSHOT}, 4, 'expired' FROM sides WHERE side = 'expired'
    UNION ALL SELECT {SNAPSHOT}, 5, 'held' FROM {KNOWN_SNAPSHOTS} ANTI JOIN {READABLE_SNAPSHOTS} USING ({SNAPSHOT})
    UNION ALL SELECT a.server_id, a.snapshot_name, 5, 'held' FROM ancestry a JOIN manifest_heads h
        ON h.server_id = a.server_id AND h.snapshot_name = a.target AND h.read_error IS NOT NULL
    UNION ALL SELECT a.server_id, a.snapshot_name, 6, 'orphaned' FROM ancestry a
        JOIN ({RETENTION_FULLS_SQL}) f
        ON f.server_id = a.server_id AND f.snapshot_name = a.target AND NOT f.kept
    UNION ALL SELECT {SNAPSHOT}, 7, 'retained' FROM sides WHERE side = 'kept'
    UNION ALL SELECT {SNAPSHOT}, 8, 'unmanaged' FROM {KNOWN_SNAPSHOTS}
)
SELECT {SNAPSHOT}, CASE WHEN min(priority) BETWEEN 2 AND 4 THEN 'delete' ELSE 'keep' END AS action,
       arg_min(reason, priority) AS reason
FROM reasons GROUP BY {SNAPSHOT}
"""

_DEPENDENCIES = (
    f"(SELECT * FROM {EDGES} UNION SELECT {SNAPSHOT}, ref_name FROM {READABLE_ENTRIES})"
)

SAFE_RETENTION_SQL = f"""
WITH plan AS ({RETENTION_PLAN_SQL}),
needed AS (
    SELECT server_id, target, max(snapshot_name) AS newest
    FROM {shortest_paths(_DEPENDENCIES)} JOIN plan USING ({SNAPSHOT}) WHERE action = 'keep' GROUP BY ALL
)
SELECT plan.server_id, snapshot_name, reason,
       CASE WHEN newest IS NULL THEN action ELSE 'spare' END AS action, newest AS needed_by
FROM plan LEFT JOIN needed
    ON needed.server_id = plan.server_id AND target = snapshot_name AND plan.action = 'delete'
"""

PURGE_IMPACT_SQL = f"""
WITH plan AS ({RETENTION_PLAN_SQL})
SELECT {COPY}, reason, count(*) AS n_files, count(*) FILTER (lost) AS n_lost,
       (sum(raw_size) FILTER (lost))::BIGINT AS lost_raw_size,
       string_agg(DISTINCT ref_name, ',' ORDER BY ref_name) FILTER (lost) AS lost_holders
FROM {READABLE_ENTRIES} JOIN plan USING ({SNAPSHOT})
LEFT JOIN (SELECT server_id, snapshot_name AS ref_name, action = 'delete' AS lost FROM plan)
    USING (server_id, ref_name)
WHERE action = 'keep'
GROUP BY ALL HAVING n_lost > 0
"""

RETENTION_SAVINGS_SQL = f"""
SELECT server_id, keep_fulls::INT AS keep_fulls, count(*) FILTER (expires) AS n_expired,
       coalesce(sum(gz) FILTER (expires), 0)::BIGINT AS freed_gz_size,
       coalesce(sum(gz) FILTER (NOT expires), 0)::BIGINT AS left_gz_size
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM {_FULLS_AND_DEPENDENTS} AS d
        WHERE d.server_id = s.server_id AND d.snapshot_name = s.snapshot_name
          AND d.age_rank > s.keep_fulls) AS expires
    FROM (SELECT {SNAPSHOT}, unnest(range(1, 11)) AS keep_fulls FROM {READABLE_SNAPSHOTS}) AS s
) LEFT JOIN {STORED_BYTES} USING ({SNAPSHOT})
GROUP BY 1, 2
"""
