"""Analysis of the fleet's files by content rather than by name."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfleet.functions.names import extract_snapshot_date
from snapfleet.functions.paths import file_kind, is_stored_in_own_snapshot
from snapfleet.keys import FILE_KEY, SERVER_KEY, TABLE_KEY
from snapfleet.operators.inventory import with_file_names
from snapfleet.operators.snapshots import (
    get_distinct_entries,
    filter_to_readable_snapshots,
)
from snapfleet.plans.joins import union
from snapfleet.plans.scratch import pin
from snapfleet.plans.similarity import find_similar_sets
from snapfleet.sources.fleet import Fleet

_KINDS = ("same_name", "same_table", "same_server", "other_server", "first")
# 2**16 registers give a HyperLogLog sketch a standard error of 0.4%.
_SKETCH_BITS = 16
# The relative rank error of the approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def duplicate_content(fleet: Fleet) -> DataFrame:
    """Count each server's stored files and bytes by where their content was previously stored.

    `kind` is the narrowest scope with an earlier duplicate: `same_name` (as when a full backup
    stores a file again), `same_table`, `same_server`, `other_server`, or `first` if there is none.
    Deduplicating over successively wider scopes avoids sorting all entries of a very common hash.
    """
    stored_entries = get_distinct_entries(
        fleet,
        "sha1",
        "gz_size",
        where=is_stored_in_own_snapshot() & (F.col("sha1") != ""),
    )
    entry = F.struct("snapshot_name", *FILE_KEY, "gz_size")
    remaining = filter_to_readable_snapshots(fleet, stored_entries).withColumn(
        "entry", entry
    )

    # Each kind's total is the input of its deduplication step (+1) minus the output (-1).
    signed_entries = [_explode_signed_entries(remaining, {_KINDS[0]: 1})]
    for scope_keys, (kind, next_kind) in zip(
        (FILE_KEY, TABLE_KEY, SERVER_KEY, []), pairwise(_KINDS)
    ):
        remaining = remaining.groupBy("sha1", *scope_keys).agg(
            F.min("entry").alias("entry")
        )
        signed_entries.append(
            _explode_signed_entries(remaining, {kind: -1, next_kind: 1})
        )
    return (
        union(*signed_entries)
        .groupBy(*SERVER_KEY, "kind")
        .agg(
            F.sum("sign").alias("n_files"),
            F.sum(F.col("sign") * F.col("gz_size")).alias("gz_size"),
        )
        .where(F.col("n_files") > 0)
    )


def approx_distinct_contents(fleet: Fleet) -> DataFrame:
    """Estimate the daily and cumulative number of distinct content hashes backed up.

    Each task reduces its hashes to a sketch per day, and the cumulative union reads one row per day.
    """
    hashes = filter_to_readable_snapshots(
        fleet, fleet.manifest_files.where(F.col("sha1") != "")
    )
    daily_sketches = hashes.groupBy(extract_snapshot_date().alias("backup_day")).agg(
        F.hll_sketch_agg("sha1", _SKETCH_BITS).alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("backup_day"))
    return daily_sketches.select(
        "backup_day",
        F.hll_sketch_estimate("sketch").alias("day_contents"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_contents"),
    )


def approx_file_size_quantiles(fleet: Fleet) -> DataFrame:
    """Return the exact file count and maximum size, and approximate p50/p90/p99, per extension."""
    quantiles = F.percentile_approx("raw_size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        get_distinct_entries(fleet, "raw_size", where=F.col("sha1") != "")
        .groupBy(file_kind().alias("file_kind"))
        .agg(
            F.count("*").alias("n_files"),
            F.max("raw_size").alias("max_size"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def frequent_contents(fleet: Fleet, min_share: float = 0.0015) -> DataFrame:
    """Return the hashes that make up at least `min_share` of all stored entries, with exact counts."""
    stored_entries = get_distinct_entries(
        fleet, "sha1", where=is_stored_in_own_snapshot() & (F.col("sha1") != "")
    )
    counts = pin(stored_entries.groupBy("sha1").agg(F.count("*").alias("n_stored")))
    total = counts.select(F.sum("n_stored")).scalar()
    return counts.where(F.col("n_stored") >= min_share * total)


def similar_tables(fleet: Fleet, threshold: float = 0.5) -> DataFrame:
    """Find pairs of tables, across all servers, with a similarity of at least `threshold`.

    `similarity` is the exact Jaccard similarity of the content hashes of their non-empty `.bin` files.
    """
    data_files = with_file_names(fleet.frozen_files).where(
        F.col("file_path").endswith(".bin") & (F.length("payload") > 0)
    )
    table_hashes = data_files.select(
        F.struct(*TABLE_KEY).alias("owner"), F.unhex(F.sha1("payload")).alias("element")
    )
    other_key_columns = (
        F.col("other_owner")[name].alias(f"other_{name}") for name in TABLE_KEY
    )
    return find_similar_sets(pin(table_hashes.distinct()), threshold).select(
        "owner.*", *other_key_columns, "similarity"
    )


def _explode_signed_entries(entries: DataFrame, signs: dict[str, int]) -> DataFrame:
    """Explode each entry into one row per (kind, sign) pair in `signs`."""
    sign_map = F.create_map(*(F.lit(item) for pair in signs.items() for item in pair))
    return entries.select(
        "entry.server_id", "entry.gz_size", F.explode(sign_map).alias("kind", "sign")
    )
