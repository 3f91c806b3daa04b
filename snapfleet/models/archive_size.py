"""Predict a file's compressed size before compressing it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.paths import file_kind, is_stored_in_own_snapshot
from snapfleet.keys import MANIFEST_ENTRY_KEY
from snapfleet.models.training import as_features, fit_log_linear
from snapfleet.operators.snapshots import (
    get_distinct_entries,
    filter_to_readable_snapshots,
)
from snapfleet.sources.fleet import Fleet

# Linear spline knots on log size: gzip overhead makes tiny files grow, while large files shrink.
_SPLINE_KNOTS = (0, 2, 4, 6, 9, 13)
# Extensions are hashed into this many buckets, each with its own slope and intercept.
_KIND_GROUPS = 13


def predict_archive_sizes(
    fleet: Fleet, cutoff_date: date, output_dir: str
) -> DataFrame:
    """Train on entries stored in snapshots before `cutoff_date` and predict `gz_size` for the rest.

    Features use only a file's raw size and extension. The model and metrics are saved to `output_dir`.
    """
    is_usable = (
        is_stored_in_own_snapshot()
        & (F.col("sha1") != "")
        & (F.least("raw_size", "gz_size") >= 0)
    )
    files = filter_to_readable_snapshots(
        fleet, get_distinct_entries(fleet, "raw_size", "gz_size", where=is_usable)
    )
    files = files.withColumns(
        {
            "log_size": F.log1p("raw_size"),
            "group": F.pmod(F.xxhash64(file_kind()), F.lit(_KIND_GROUPS)),
        }
    )
    log_size = F.col("log_size")
    bucket_indicators = [F.col("group") == bucket for bucket in range(_KIND_GROUPS)]
    examples = files.select(
        *MANIFEST_ENTRY_KEY,
        "gz_size",
        as_features(
            *(F.greatest(log_size - knot, F.lit(0.0)) for knot in _SPLINE_KNOTS),
            *bucket_indicators,
            *(F.when(in_bucket, log_size) for in_bucket in bucket_indicators),
        ),
        F.log1p("gz_size").alias("label"),
        (F.col("snapshot_name") < f"{cutoff_date:%Y%m%d}").alias("is_past"),
    )
    predicted_size = F.when(F.col("prediction") < 0, 0.0).otherwise(
        F.expm1("prediction")
    )
    return fit_log_linear(examples, output_dir).select(
        *MANIFEST_ENTRY_KEY, "gz_size", predicted_size.alias("predicted_gz_size")
    )
