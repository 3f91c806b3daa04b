"""Test models on held-out data and compare approximate aggregates with exact values."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)

from snapfleet import Fleet, queries
from snapfleet.models.churn import cluster_by_churn
from snapfleet.models.failure_risk import runs_with_history
from snapfleet.operators.history_sql import SNAPSHOT_CHANGES_SQL
from snapfleet.operators.snapshots_sql import (
    ENTRIES,
    READABLE_SNAPSHOTS,
    READABLE_ENTRIES,
)
from tests.fleets import NOW, write_fleet
from tests.helpers import assert_same_rows, collect_rows, sql_rows, collect_tuples

SIZES_SQL = f"""
SELECT server_id, snapshot_name, db_name, table_name, file_name, gz_size FROM {READABLE_ENTRIES}
WHERE is_stored AND sha1 <> '' AND raw_size >= 0 AND gz_size >= 0"""
DURATIONS_SQL = f"""
SELECT server_id, snapshot_name, date_diff('second', started_at, stopped_at) AS duration_seconds
FROM {READABLE_SNAPSHOTS} WHERE stopped_at > started_at"""
LATER_RUNS_SQL = """
SELECT server_id, run_id, bool_or(event_kind = 'failure') AS failed FROM run_log WHERE job_mode = 'backup'
GROUP BY ALL HAVING min(logged_at) >= '2025-03-22'"""
CHURN_SQL = f"""
SELECT server_id, db_name, table_name, avg((n_added + n_changed > 0)::INT) AS change_rate,
       coalesce(sum(n_added + n_changed) / nullif(sum(n_added + n_changed + n_moved + n_same), 0), 0)
           AS turnover
FROM ({SNAPSHOT_CHANGES_SQL}) GROUP BY ALL HAVING count(*) >= 3"""


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], dtype=float)


def read_metrics(output_dir) -> dict:
    return json.loads(
        "".join(path.read_text() for path in output_dir.glob("metrics/*.json"))
    )


@pytest.mark.parametrize(
    ("query", "sql", "actual", "predicted", "log", "max_ratio"),
    [
        (
            queries.archive_size_model,
            SIZES_SQL,
            "gz_size",
            "predicted_gz_size",
            np.log1p,
            0.4,
        ),
        (
            queries.backup_duration_model,
            DURATIONS_SQL,
            "duration_seconds",
            "predicted_seconds",
            np.log,
            0.65,
        ),
    ],
    ids=["size", "duration"],
)
def test_regression_beats_mean_baseline_on_held_out_snapshots(
    spark, sample_folder, tmp_path, query, sql, actual, predicted, log, max_ratio
):
    examples = sql_rows(sample_folder, sql)
    result_df = query(spark, sample_folder, str(tmp_path))
    assert_same_rows(
        collect_rows(result_df.drop(predicted)),
        [row for row in examples if row["snapshot_name"] >= "20250322"],
    )

    rows = collect_rows(result_df)
    train_mean = log(
        column([row for row in examples if row["snapshot_name"] < "20250322"], actual)
    ).mean()
    model_error, baseline_error = (
        np.abs(prediction - log(column(rows, actual))).mean()
        for prediction in (log(column(rows, predicted)), train_mean)
    )
    assert model_error <= max_ratio * baseline_error
    assert read_metrics(tmp_path) == pytest.approx(
        {
            "n_predicted": len(rows),
            "mean_log_error": model_error,
            "baseline_mean_log_error": baseline_error,
        }
    )
    assert LinearRegressionModel.load(str(tmp_path / "model")).numFeatures > 1


def test_failure_risk_model_ranks_failed_runs_higher(spark, sample_folder, tmp_path):
    result_df = queries.failure_risk_model(spark, sample_folder, str(tmp_path))
    assert_same_rows(
        collect_rows(result_df.drop("risk")), sql_rows(sample_folder, LATER_RUNS_SQL)
    )

    rows = collect_rows(result_df)
    risks = column(rows, "risk")
    failed = column(rows, "failed") == 1
    auc = (np.sign(risks[failed, None] - risks[None, ~failed]).mean() + 1) / 2
    assert auc >= 0.8 and ((0 <= risks) & (risks <= 1)).all()
    assert read_metrics(tmp_path)["auc"] == pytest.approx(auc)
    assert (
        GeneralizedLinearRegressionModel.load(str(tmp_path / "model")).numFeatures == 2
    )


def test_models_learn_synthetic_patterns_without_data_leakage(spark, tmp_path):
    rows = defaultdict(list)
    for server_id, day in product(range(24), (10, 15, 20, 25)):
        start = datetime(2025, 3, day)
        n_files = 1 + (server_id + day) % 9
        key = {"server_id": server_id, "snapshot_name": f"{start:%Y%m%d_%H%M%S}F"}
        # Inflate held-out labels 1000x so that any leakage into training shows in the predictions.
        factor = 1000 if day == 25 else 1
        stop = start + timedelta(
            seconds=factor * (1 + n_files) * (100 if server_id % 2 else 20)
        )
        rows["manifest_heads"].append(
            key
            | {
                "start_date": f"{start:%Y%m%d_%H%M%S}",
                "stop_date": f"{stop:%Y%m%d_%H%M%S}",
            }
        )
        for n in range(n_files):
            sizes = {"raw_size": 4**n - 1, "gz_size": factor * (2**n - 1)}
            rows["manifest_files"] += [
                key | sizes | {"file_name": f"p/{n}.bin", "sha1": "ab"}
            ] * 2
    rows["manifest_heads"].append(
        {"server_id": 0, "snapshot_name": "20250326_000000F", "stop_date": ""}
    )
    rows["server_configs"] = [
        {"server_id": n, "backend": "sftp", "num_workers": -1} for n in range(1, 24, 2)
    ]
    folder = write_fleet(tmp_path, **rows)

    for name, size in collect_tuples(
        queries.archive_size_model(spark, folder), "file_name", "predicted_gz_size"
    ):
        assert size + 1 == pytest.approx(2 ** int(name[2]), rel=0.05)
    durations = collect_tuples(
        queries.backup_duration_model(spark, folder),
        "duration_seconds",
        "predicted_seconds",
    )
    assert [
        predicted * 1000 / recorded for recorded, predicted in durations
    ] == pytest.approx([1] * 24, rel=0.05)


@pytest.mark.parametrize("kind", ["finish", "failure"])
def test_models_train_on_single_example(spark, tmp_path, kind):
    rows = defaultdict(list)
    for day in (1, 30):
        key = {"server_id": day, "snapshot_name": f"202503{day:02d}_000000F"}
        rows["manifest_heads"].append(
            key | {"start_date": "20250301_000000", "stop_date": "20250301_000001"}
        )
        rows["manifest_files"].append(
            key | {"file_name": "a", "sha1": "ab", "raw_size": 0, "gz_size": 0}
        )
        rows["run_log"].append(
            key
            | {
                "run_id": 1,
                "job_mode": "backup",
                "event_kind": kind,
                "logged_at": datetime(2025, 3, day),
            }
        )
    folder = write_fleet(tmp_path, **rows)

    assert collect_tuples(
        queries.archive_size_model(spark, folder), "predicted_gz_size"
    ) == [(0.0,)]
    assert collect_tuples(
        queries.backup_duration_model(spark, folder), "predicted_seconds"
    ) == [(1.0,)]
    ((risk,),) = collect_tuples(queries.failure_risk_model(spark, folder), "risk")
    assert risk == pytest.approx(float(kind == "failure"), abs=0.01)


def test_run_history_includes_only_prior_events(spark, tmp_path):
    events = [
        (1, "start", 0),
        (1, "retry", 5),
        (1, "failure", 10),
        (2, "start", 10),
        (2, "failure", 10),
        (3, "start", 9000),
    ]
    log_rows = [
        {
            "server_id": 1,
            "run_id": run_id,
            "job_mode": "backup",
            "event_kind": kind,
            "logged_at": NOW + timedelta(seconds=offset_seconds),
        }
        for run_id, kind, offset_seconds in events
    ]
    runs_df = runs_with_history(
        Fleet.read(spark, write_fleet(tmp_path, run_log=log_rows * 2))
    )
    assert collect_tuples(runs_df, "run_id", "n_begun", "n_retried", "n_failed") == [
        (1, 0, 0, 0),
        (2, 1, 1, 0),
        (3, 2, 1, 2),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_size_model,
        queries.backup_duration_model,
        queries.failure_risk_model,
    ],
)
@pytest.mark.parametrize("has_past", [True, False])
def test_predictions_are_finite_on_edge_cases_and_null_only_without_training_data(
    spark, hostile_folder, query, has_past
):
    result_df = query(
        spark,
        hostile_folder,
        learn_before=date(2025, 3, 22) if has_past else date(2000, 1, 1),
    )
    predictions = column(collect_rows(result_df), result_df.columns[-1])
    if has_past or query is queries.failure_risk_model:
        assert (
            len(predictions) and (np.isfinite(predictions) & (predictions >= 0)).all()
        )
    else:
        assert len(predictions) and np.isnan(predictions).all()


def test_churn_clusters_are_compact_and_converged(spark, sample_folder):
    result_df = queries.table_churn_clusters(spark, sample_folder)
    assert_same_rows(
        collect_rows(result_df.select(result_df.columns[:5])),
        sql_rows(sample_folder, CHURN_SQL),
    )

    rows = collect_rows(result_df)
    points = np.column_stack([column(rows, "change_rate"), column(rows, "turnover")])
    clusters = sorted(
        {
            (row["center_rate"], row["center_turnover"], row["cluster_id"])
            for row in rows
        }
    )
    assert [cluster[2] for cluster in clusters] == [0, 1, 2, 3]
    centroids = np.array(clusters)[:, :2]
    labels = column(rows, "cluster_id").astype(int)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert all(
        np.linalg.norm(points[labels == n].mean(axis=0) - centroids[n]) <= 0.01
        for n in range(4)
    )
    assert (distances.min(axis=1) ** 2).sum() <= 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_points", [1, 4, 5])
def test_cluster_count_is_capped_by_distinct_points(spark, n_points):
    churn_df = spark.createDataFrame(
        [(n / 1e4, 0.5) for n in range(n_points)] * 3,
        "change_rate double, turnover double",
    )
    assert {
        cluster_id
        for (cluster_id,) in collect_tuples(cluster_by_churn(churn_df), "cluster_id")
    } == set(range(min(n_points, 4)))


def test_approx_distinct_contents_is_within_tolerance(spark, folder):
    hashes_by_day = defaultdict(set)
    for row in sql_rows(folder, f"FROM {READABLE_ENTRIES} WHERE sha1 <> ''"):
        hashes_by_day[row["snapshot_name"][:8]].add(row["sha1"])
    estimates = collect_tuples(queries.approx_distinct_contents(spark, folder))
    seen = set()
    assert [day for day, _, _ in estimates] == sorted(hashes_by_day)
    for day, daily_count, cumulative_count in estimates:
        seen |= hashes_by_day[day]
        assert (daily_count, cumulative_count) == pytest.approx(
            (len(hashes_by_day[day]), len(seen)), rel=0.02, abs=2
        )


def test_approx_size_quantiles_are_within_rank_tolerance(spark, folder):
    sizes_by_extension = defaultdict(list)
    for row in sql_rows(folder, f"FROM {ENTRIES} WHERE sha1 <> '' ORDER BY raw_size"):
        _, dot, extension = row["file_name"].rpartition("/")[2].rpartition(".")
        sizes_by_extension[extension if dot else ""].append(row["raw_size"])
    rows = collect_rows(queries.approx_file_size_quantiles(spark, folder))
    assert {row["file_kind"]: (row["n_files"], row["max_size"]) for row in rows} == {
        ext: (len(sizes), sizes[-1]) for ext, sizes in sizes_by_extension.items()
    }
    for row in rows:
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, size in enumerate(sizes_by_extension[row["file_kind"]], 1)
                if size == row[f"p{percentile}"]
            ]
            assert (
                min(abs(rank - percentile / 100 * row["n_files"]) for rank in ranks)
                <= 0.002 * row["n_files"] + 1
            )
