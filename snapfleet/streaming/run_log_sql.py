"""DuckDB SQL equivalents of the final results of the `run_log` jobs."""

_DISTINCT_EVENTS_SQL = "(SELECT DISTINCT * FROM run_log)"

RUN_PROGRESS_SQL = f"""
SELECT *, CASE WHEN finished_at IS NULL THEN 'open' WHEN n_failures > 0 THEN 'failed' ELSE 'done' END AS state
FROM (
    SELECT server_id, run_id, min(logged_at) FILTER (event_kind = 'start') AS started_at,
           max(logged_at) FILTER (event_kind = 'finish') AS finished_at,
           count(*) FILTER (event_kind = 'copy') AS n_copies,
           count(*) FILTER (event_kind = 'retry') AS n_retries,
           count(*) FILTER (event_kind = 'failure') AS n_failures,
           coalesce(sum(n_bytes) FILTER (event_kind = 'copy'), 0)::BIGINT AS n_bytes
    FROM {_DISTINCT_EVENTS_SQL} GROUP BY ALL
)
"""

COPY_THROUGHPUT_SQL = f"""
SELECT coalesce(backend, 'unknown') AS backend, job_mode, date_trunc('hour', logged_at) AS hour_start,
       count(*) FILTER (NOT late) AS n_copies,
       coalesce(sum(n_bytes) FILTER (NOT late), 0)::BIGINT AS n_bytes, count(*) FILTER (late) AS n_late
FROM (SELECT *, received_at > logged_at + INTERVAL 1 HOUR AS late FROM {_DISTINCT_EVENTS_SQL} WHERE event_kind = 'copy')
LEFT JOIN server_configs USING (server_id)
GROUP BY 1, 2, 3
"""

RETRY_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY server_id ORDER BY logged_at)
                          + INTERVAL 60 SECOND AS is_new
    FROM {_DISTINCT_EVENTS_SQL} WHERE event_kind = 'retry'
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY server_id ORDER BY logged_at) AS burst FROM marked
)
SELECT server_id, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS n_retries
FROM numbered GROUP BY server_id, burst
"""

STALLED_RUNS_SQL = """
WITH runs AS (
    SELECT server_id, run_id, min(logged_at) FILTER (event_kind = 'start') AS started_at,
           min(logged_at) FILTER (event_kind = 'finish') AS finished_at
    FROM run_log GROUP BY ALL
)
SELECT *, CASE WHEN finished_at IS NULL THEN 'stalled' ELSE 'slow' END AS alert FROM runs
WHERE coalesce(finished_at, (SELECT max(logged_at) FROM run_log)) > started_at + INTERVAL 30 MINUTE
"""
