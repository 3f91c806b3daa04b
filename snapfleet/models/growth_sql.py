"""DuckDB SQL implementation of the forecast in `growth`."""

from snapfleet.operators.snapshots_sql import (
    COPIES,
    COPY,
    ENTRIES,
    NOW,
    TABLE,
    try_parse_timestamp,
)

TABLE_GROWTH_FORECAST_SQL = f"""
WITH points AS (
    SELECT {TABLE}, date_diff('second', {NOW}, {try_parse_timestamp("left(snapshot_name, 15)")}) / 86400 AS x,
           coalesce(sum(raw_size), 0)::DOUBLE AS y
    FROM {COPIES} LEFT JOIN {ENTRIES} USING ({COPY}) GROUP BY {COPY}
), lines AS (
    SELECT {TABLE}, count(*) AS n_points,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0 END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) ELSE avg(y) END AS intercept
    FROM points WHERE x IS NOT NULL GROUP BY {TABLE} HAVING count(*) >= 3
)
SELECT {TABLE}, n_points, CASE WHEN abs(slope) < 0.000001 THEN 0 ELSE slope END AS bytes_per_day,
       greatest(intercept + 30 * slope, 0) AS forecast_bytes
FROM lines
"""
