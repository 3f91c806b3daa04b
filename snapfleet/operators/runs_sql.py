"""DuckDB SQL equivalents of the queries in `runs`."""

from snapfleet.operators.snapshots_sql import (
    READABLE_SNAPSHOTS,
    SNAPSHOT,
    is_valid_snapshot_name,
)

_BACKUP_INTERVALS = f"""(
    SELECT server_id, snapshot_name, started_at, stopped_at, coalesce(backend, 'unknown') AS backend
    FROM {READABLE_SNAPSHOTS} LEFT JOIN server_configs USING (server_id) WHERE stopped_at > started_at)"""

RUN_STATUS_SQL = """
SELECT server_id, run_id,
       bit_or(CASE WHEN event_kind <> 'failure' THEN 0
                   WHEN fail_kind = 'database' THEN 2 WHEN fail_kind = 'table' THEN 4
                   WHEN fail_kind = 'partition' THEN 8 WHEN fail_kind = 'file' THEN 16
                   WHEN fail_kind = 'metadata' THEN 32
                   WHEN fail_kind IN ('catalog', 'freeze', 'disks') THEN 64 ELSE 1 END) AS exit_status,
       count(DISTINCT log_id) FILTER (event_kind = 'failure') AS n_failures
FROM run_log GROUP BY ALL
"""

FAILURE_STREAKS_SQL = """
WITH runs AS (
    SELECT server_id, run_id, min(logged_at) AS began,
           bool_or(event_kind = 'failure') OR NOT bool_or(event_kind = 'finish') AS failed
    FROM run_log WHERE job_mode = 'backup' GROUP BY 1, 2
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY began, run_id)
              - row_number() OVER (PARTITION BY server_id, failed ORDER BY began, run_id) AS stretch,
           lead(run_id) OVER (PARTITION BY server_id ORDER BY began, run_id) IS NULL AS is_last
    FROM runs
)
SELECT server_id, first(run_id ORDER BY began, run_id) AS first_run_id, count(*) AS n_runs,
       min(began) AS began_at, max(began) AS last_began_at, bool_or(is_last) AS ongoing
FROM stretches WHERE failed GROUP BY server_id, stretch HAVING count(*) > 1
"""

RUN_RECONCILIATION_SQL = f"""
WITH logged AS (
    SELECT {SNAPSHOT}, bool_or(event_kind = 'finish') AS finished, bool_or(event_kind = 'failure') AS failed
    FROM run_log WHERE job_mode = 'backup' AND {is_valid_snapshot_name("snapshot_name")} GROUP BY ALL
), bad AS (
    SELECT {SNAPSHOT}, count(*) AS n FROM manifest_tables WHERE backup_status <> 'OK' GROUP BY ALL
), oldest AS (
    SELECT server_id, min(snapshot_name) AS oldest_name FROM manifest_heads
    WHERE {is_valid_snapshot_name("snapshot_name")} GROUP BY ALL
)
SELECT {SNAPSHOT}, CASE
    WHEN letter IS NULL THEN CASE
        WHEN finished AND NOT failed AND snapshot_name >= coalesce(oldest_name, '') THEN 'lost' END
    WHEN finished IS NULL THEN 'unlogged'
    WHEN NOT finished THEN 'unfinished'
    WHEN n > 0 AND NOT failed THEN 'silent_failure' END AS problem,
    coalesce(n, 0) AS n_bad_tables
FROM logged FULL JOIN {READABLE_SNAPSHOTS} USING ({SNAPSHOT})
LEFT JOIN bad USING ({SNAPSHOT}) LEFT JOIN oldest USING (server_id)
WHERE problem IS NOT NULL
"""

OVERLAPPING_BACKUPS_SQL = f"""
SELECT a.server_id, a.snapshot_name AS first_name, b.snapshot_name AS second_name,
       date_diff('second', greatest(a.started_at, b.started_at), least(a.stopped_at, b.stopped_at))
           AS overlap_seconds
FROM {_BACKUP_INTERVALS} AS a JOIN {_BACKUP_INTERVALS} AS b ON a.server_id = b.server_id AND a.snapshot_name < b.snapshot_name
WHERE overlap_seconds > 0
"""

BACKEND_PEAK_LOAD_SQL = f"""
WITH spans AS MATERIALIZED {_BACKUP_INTERVALS},
loads AS (
    SELECT a.backend, a.started_at, count(*) AS running
    FROM spans a JOIN spans b
        ON a.backend = b.backend AND b.started_at <= a.started_at AND a.started_at < b.stopped_at
    GROUP BY a.backend, a.started_at, a.server_id, a.snapshot_name
)
SELECT backend, started_at::DATE AS start_day, count(*) AS n_started, max(running) AS peak_running,
       first(started_at ORDER BY running DESC, started_at) AS peak_at
FROM loads GROUP BY 1, 2
"""
