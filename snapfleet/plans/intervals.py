"""Find overlapping time intervals using equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.plans.joins import block_join, lookup_join


def find_overlapping_pairs(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Return each pair of overlapping intervals with the same `keys` once, as `earlier` and `later`.

    `intervals` must have a `span` struct that is unique per key and whose first fields are the integers
    `start` and `stop` (exclusive, greater than `start`). Two intervals overlap if the later one starts
    within the earlier one. Each interval is assigned to the one to three bins it intersects, using a
    bin size close to its length, and each start point is joined to its bin at every bin size in use.
    Intervals are therefore only compared with nearby start points, and a very long interval costs no
    more than a short one.
    """
    start = F.col("span.start")
    stop = F.col("span.stop")
    intervals = intervals.withColumn("level", F.length(F.bin(stop - start)) - 1)

    def get_bin_index(timestamp: Column) -> Column:
        return F.call_function("shiftright", timestamp, F.col("level"))

    binned_intervals = intervals.select(
        *keys,
        "level",
        F.explode(F.sequence(get_bin_index(start), get_bin_index(stop - 1))).alias(
            "cell"
        ),
        F.col("span").alias("earlier"),
    )
    bin_levels = intervals.groupBy(*keys).agg(F.collect_set("level").alias("levels"))
    binned_starts = (
        lookup_join(intervals, bin_levels, keys)
        .withColumn("level", F.explode("levels"))
        .select(
            *keys,
            "level",
            get_bin_index(start).alias("cell"),
            F.col("span").alias("later"),
        )
    )
    overlaps = (F.col("earlier") < F.col("later")) & (
        F.col("later.start") < F.col("earlier.stop")
    )
    pairs = block_join(binned_starts, binned_intervals, [*keys, "level", "cell"]).where(
        overlaps
    )
    return pairs.select(*keys, "earlier", "later")
