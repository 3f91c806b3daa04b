"""Cluster tables by churn so that backup schedules can be chosen per cluster."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.keys import TABLE_KEY
from snapfleet.operators.history import snapshot_changes
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import run_concurrently
from snapfleet.sources.fleet import Fleet

# Minimum number of pairs of consecutive copies needed to estimate a table's churn.
MIN_STEPS = 3

# K-means can converge to a poor local optimum, so keep the best of this many restarts.
_N_RESTARTS = 4
_FEATURE_COLUMNS = ["change_rate", "turnover"]


def table_churn(fleet: Fleet) -> DataFrame:
    """Return each table's fraction of backups with new data and fraction of files added or changed."""
    n_new = F.col("n_added") + F.col("n_changed")
    n_files = n_new + F.col("n_moved") + F.col("n_same")
    return (
        snapshot_changes(fleet)
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("n_steps"),
            (F.count_if(n_new > 0) / F.count("*")).alias("change_rate"),
            F.zeroifnull(F.try_divide(F.sum(n_new), F.sum(n_files))).alias("turnover"),
        )
        .where(F.col("n_steps") >= MIN_STEPS)
        .drop("n_steps")
    )


def cluster_by_churn(tables: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add a k-means cluster id and centroid to each `table_churn` row, with ids in ascending order of churn.

    Duplicate points are collapsed into one weighted point. Fewer than `n_clusters` clusters are
    returned only if there are fewer distinct points.
    """
    tables = pin(tables)
    points = pin(tables.groupBy(*_FEATURE_COLUMNS).agg(F.count("*").alias("weight")))
    centroids = [
        tuple(point) for point in points.select(*_FEATURE_COLUMNS).take(n_clusters + 1)
    ]
    if len(centroids) > n_clusters:
        fit_jobs = (
            partial(_fit_kmeans, points, n_clusters, seed)
            for seed in range(_N_RESTARTS)
        )
        best_model = min(
            run_concurrently(tables.sparkSession, *fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = [
            tuple(map(float, centroid)) for centroid in best_model.clusterCenters()
        ]
    candidates = (
        F.struct(
            F.hypot(F.col("change_rate") - rate, F.col("turnover") - turnover).alias(
                "distance"
            ),
            F.lit(cluster_id).alias("cluster_id"),
            F.lit(rate).alias("center_rate"),
            F.lit(turnover).alias("center_turnover"),
        )
        for cluster_id, (rate, turnover) in enumerate(sorted(centroids) or [(0.0, 0.0)])
    )
    nearest = tables.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.select(*tables.columns, "nearest.*").drop("distance")


def _fit_kmeans(points: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    vectors = points.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))
    return KMeans(
        k=n_clusters, weightCol="weight", seed=seed, maxIter=100, tol=1e-3
    ).fit(vectors)
