"""DuckDB SQL equivalents of the `coverage` queries."""

from snapfleet.operators.snapshots_sql import COPIES, TABLE

BACKUP_COVERAGE_SQL = f"""
WITH newest AS (
    SELECT {TABLE}, snapshot_name AS newest_name, dir_names FROM {COPIES}
    QUALIFY snapshot_name = max(snapshot_name) OVER (PARTITION BY {TABLE})
), counts AS (
    SELECT {TABLE}, newest_name, count(DISTINCT dir_name) AS n_dirs,
           count(DISTINCT dir_name) FILTER (list_contains(dir_names, dir_name) IS NOT TRUE) AS n_uncovered
    FROM live_dirs LEFT JOIN newest USING ({TABLE})
    WHERE is_active AND db_name <> 'system' GROUP BY ALL
)
SELECT *, CASE WHEN newest_name IS NULL THEN 'never' WHEN newest_name < '20250325' THEN 'stale'
               WHEN n_uncovered > 0 THEN 'behind' ELSE 'covered' END AS state
FROM counts
"""

RECOVERY_POINTS_SQL = f"""
WITH days AS (
    SELECT *, DATE '2025-03-02' + unnest(range(31))::INT AS as_of_day
    FROM (SELECT DISTINCT {TABLE} FROM manifest_tables)
)
SELECT d.*, max(snapshot_name) AS snapshot_name,
       date_diff('second', arg_max(started_at, snapshot_name), as_of_day::TIMESTAMP) AS age_seconds
FROM days d LEFT JOIN (SELECT * FROM {COPIES} WHERE stopped_at >= started_at) AS c
    ON c.server_id = d.server_id AND c.db_name = d.db_name AND c.table_name = d.table_name
   AND c.stopped_at <= as_of_day
GROUP BY 1, 2, 3, 4
"""
