"""Running totals and ranks that avoid sorting all rows for a key in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfleet.functions.names import extract_snapshot_date
from snapfleet.keys import SERVER_KEY


def with_running_sums(
    rows: DataFrame, keys: list[str], order: list[str], period: Column, **values: Column
) -> DataFrame:
    """Add each value's running sum as `<name>` and its per-key total as `total_<name>`.

    `period` must be non-decreasing in `order`, e.g. the date of a timestamp. Rows are sorted only
    within each period; the per-key window processes one subtotal per period.
    """
    rows = rows.withColumns({"_period": period, **values})
    period_key = [*keys, "_period"]
    key_window = Window.partitionBy(*keys)
    subtotals_df = rows.groupBy(*period_key).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets_df = subtotals_df.select(
        *period_key,
        F.struct(
            *(
                (F.sum(name).over(key_window.orderBy("_period")) - F.col(name)).alias(
                    name
                )
                for name in values
            )
        ).alias("_before"),
        *(F.sum(name).over(key_window).alias(f"total_{name}") for name in values),
    )
    running_window = Window.partitionBy(*period_key).orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        name: F.col("_before")[name] + F.sum(name).over(running_window)
        for name in values
    }
    return (
        rows.join(offsets_df, period_key, "left")
        .withColumns(running_sums)
        .drop("_period", "_before")
    )


def with_age_ranks(snapshots_df: DataFrame) -> DataFrame:
    """Add 1-based snapshot ranks per server: `seq` (oldest first) and `age_rank` (newest first)."""
    numbered_df = with_running_sums(
        snapshots_df,
        SERVER_KEY,
        ["snapshot_name"],
        extract_snapshot_date(),
        seq=F.lit(1),
    )
    ranks = {
        "seq": F.col("seq").cast("int"),
        "age_rank": (F.col("total_seq") - F.col("seq") + 1).cast("int"),
    }
    return numbered_df.withColumns(ranks).drop("total_seq")
