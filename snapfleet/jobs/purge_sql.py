"""DuckDB SQL equivalent of the result of `purge`."""

from snapfleet.operators.retention_sql import RETENTION_PLAN_SQL

PURGED_SNAPSHOTS_SQL = f"""
SELECT p.server_id, snapshot_name, reason, count(object_path) AS n_objects,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes
FROM ({RETENTION_PLAN_SQL}) AS p
LEFT JOIN repo_objects o ON o.server_id = p.server_id AND left(object_path, 17) = snapshot_name || '/'
WHERE action = 'delete' GROUP BY ALL
"""
