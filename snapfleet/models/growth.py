"""Forecast table sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.names import parse_snapshot_timestamp
from snapfleet.functions.times import seconds_between, timestamp_ntz_literal
from snapfleet.keys import SNAPSHOT_TABLE_KEY, TABLE_KEY
from snapfleet.operators.snapshots import get_distinct_entries, get_table_copies
from snapfleet.sources.fleet import Fleet

MIN_POINTS = 3

# Slopes below this many bytes per day are floating-point noise.
_EPSILON = 1e-6


def table_growth_forecast(fleet: Fleet, days_ahead: int = 30) -> DataFrame:
    """Forecast each table's raw size `days_ahead` days from now with a least-squares linear fit over its copies.

    Timestamps are parsed from snapshot names. If all copies share a timestamp, the slope is zero.
    """
    sizes = (
        get_distinct_entries(fleet, "raw_size")
        .groupBy(*SNAPSHOT_TABLE_KEY)
        .agg(F.sum("raw_size").alias("size"))
    )
    day_offset = (
        seconds_between(timestamp_ntz_literal(fleet.now), parse_snapshot_timestamp())
        / 86_400
    )
    points = (
        get_table_copies(fleet)
        .select(*SNAPSHOT_TABLE_KEY, day_offset.alias("day"))
        .dropna(subset="day")
    )
    slope = F.coalesce(F.regr_slope("size", "day"), F.lit(0.0))
    forecast = F.avg("size") + slope * (days_ahead - F.avg("day"))
    return (
        points.join(sizes, SNAPSHOT_TABLE_KEY, "left")
        .fillna(0, "size")
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("n_points"),
            F.when(F.abs(slope) < _EPSILON, 0.0)
            .otherwise(slope)
            .alias("bytes_per_day"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_bytes"),
        )
        .where(F.col("n_points") >= MIN_POINTS)
    )
