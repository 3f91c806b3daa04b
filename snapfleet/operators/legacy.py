"""Queries over the JSON manifests of retired servers, before they are imported."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.text import null_if_empty
from snapfleet.keys import SNAPSHOT_TABLE_KEY, SNAPSHOT_KEY
from snapfleet.operators.accounting import rollup_all_levels
from snapfleet.plans.joins import union
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.manifest_json import JSON_COUNTERS, read_manifests


def manifest_scan(fleet: Fleet) -> DataFrame:
    """Return the `state` of each snapshot's JSON manifest, with metadata and counts for valid ones."""
    manifests = read_manifests(fleet.legacy_manifests)
    agg_exprs = F.count("*").alias("n_tables"), F.sum("n_files").alias("n_files")
    counts = (
        manifests.with_file_counts(manifests.tables())
        .groupBy(*SNAPSHOT_KEY)
        .agg(*agg_exprs)
    )
    return (
        manifests.heads()
        .join(counts, SNAPSHOT_KEY, "left")
        .select(
            *SNAPSHOT_KEY,
            "state",
            "source_file",
            F.col("record.type").alias("backup_type"),
            "record.start_date",
            "record.stop_date",
            *(
                F.when(F.col("state") == "ok", F.zeroifnull(name)).alias(name)
                for name in ("n_tables", "n_files")
            ),
        )
    )


def manifest_counter_audit(fleet: Fleet) -> DataFrame:
    """Find snapshot, database and table size counters that do not match the sum of their file sizes."""
    manifests = read_manifests(fleet.legacy_manifests)
    counter_names = list(JSON_COUNTERS.values())
    size_cols = [F.col("size"), F.col("bsize")]
    size_cols += [
        F.when(null_if_empty("reference").isNull(), size) for size in size_cols
    ]
    table_totals = (
        manifests.files()
        .groupBy(*SNAPSHOT_TABLE_KEY)
        .agg(*(F.sum(size).alias(name) for name, size in zip(counter_names, size_cols)))
    )
    computed = rollup_all_levels(
        table_totals,
        F.struct(*(F.sum(name).alias(name) for name in counter_names)).alias("sums"),
    )

    level_dfs = manifests.heads(), manifests.databases(), manifests.tables()
    recorded = (
        df.withColumn("record", F.struct(*(f"record.{name}" for name in counter_names)))
        for df in level_dfs
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("counter_name"),
            F.zeroifnull(F.max(f"record.{name}")).alias("recorded"),
            F.zeroifnull(F.max(f"sums.{name}")).alias("computed"),
        )
        for name in counter_names
    )
    counters = (
        union(computed, *recorded)
        .groupBy(*SNAPSHOT_TABLE_KEY)
        .agg(F.array(*comparisons).alias("counters"))
    )
    return counters.select(*SNAPSHOT_TABLE_KEY, F.inline("counters")).where(
        F.col("recorded") != F.col("computed")
    )
