"""Predict which backup runs will report a failure."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.functions.times import hour_start
from snapfleet.keys import RUN_KEY, SERVER_KEY
from snapfleet.models.training import as_features, fit_and_predict
from snapfleet.operators.runs import get_backup_runs
from snapfleet.plans.ordered import with_running_sums
from snapfleet.sources.fleet import Fleet

# Smoothing prior: each server starts with this many pseudo-runs at this failure or retry rate.
_PRIOR_RUNS = 3
_PRIOR_RATE = 0.08


def runs_with_history(fleet: Fleet) -> DataFrame:
    """Return each backup run with a `failed` flag and its server's history strictly before the run began.

    The history consists of the cumulative run counts `n_begun`, `n_failed` and `n_retried`.
    """
    # The "look" event sorts first, so a run's history excludes events with the same timestamp.
    event_time_columns = {
        "look": "began_at",
        "n_begun": "began_at",
        "n_failed": "failed_at",
        "n_retried": "retried_at",
    }
    events = (
        F.struct(
            F.col(time_column).alias("at"),
            F.lit(event).alias("mark"),
            F.lit(event != "look").alias("adds"),
        )
        for event, time_column in event_time_columns.items()
    )
    failed = F.col("failed_at").isNotNull().alias("failed")
    timeline = (
        get_backup_runs(fleet)
        .select(*RUN_KEY, failed, F.inline(F.array(*events)))
        .dropna(subset="at")
    )
    counters = {
        event: (F.col("mark") == event).cast("int")
        for event in event_time_columns
        if event != "look"
    }
    running_counts = with_running_sums(
        timeline, SERVER_KEY, ["at", "adds"], hour_start(F.col("at")), **counters
    )
    return running_counts.where(~F.col("adds")).select(
        *RUN_KEY, F.col("at").alias("began_at"), "failed", *counters
    )


def predict_failure_risks(
    fleet: Fleet, cutoff_date: date, output_dir: str
) -> DataFrame:
    """Train on backup runs before `cutoff_date` and predict a failure `risk` from 0 to 1 for the rest.

    The model is a logistic regression on the server's failure and retry rates as of each run. With
    no training data, the risk falls back to the smoothed failure rate. The model and its AUC are
    saved to `output_dir`.
    """
    rates = [_smoothed_rate("n_failed"), _smoothed_rate("n_retried")]
    examples = runs_with_history(fleet).select(
        *RUN_KEY,
        "failed",
        rates[0].alias("failure_rate"),
        as_features(*(F.log(rate) for rate in rates)),
        F.col("failed").cast("double").alias("label"),
        (F.col("began_at").cast("date") < cutoff_date).alias("is_past"),
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-2, maxIter=10, tol=1e-3
    )
    predictions = fit_and_predict(
        examples,
        estimator,
        lambda _, test_predictions: compute_auc(test_predictions),
        output_dir,
    )
    return predictions.select(
        *RUN_KEY, "failed", F.coalesce("prediction", "failure_rate").alias("risk")
    )


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC `auc`: the probability that a failed run outranks a non-failed one (ties count half)."""
    counts_by_score = predictions.groupBy("prediction").agg(
        F.count_if("failed").alias("n_failed"),
        F.count_if(~F.col("failed")).alias("n_other"),
    )
    score_bucket = F.floor(F.col("prediction") * 1000)
    ranked = with_running_sums(
        counts_by_score, [], ["prediction"], score_bucket, n_up_to=F.col("n_other")
    )
    u_statistic = F.sum(F.col("n_failed") * (F.col("n_up_to") - F.col("n_other") / 2))
    n_failed = F.sum("n_failed")
    n_other = F.sum("n_other")
    auc = F.try_divide(u_statistic, n_failed.cast("double") * n_other)
    return ranked.agg(
        n_failed.alias("n_failed"), n_other.alias("n_other"), auc.alias("auc")
    )


def _smoothed_rate(count_column: str) -> Column:
    return (F.col(count_column) + _PRIOR_RUNS * _PRIOR_RATE) / (
        F.col("n_begun") + _PRIOR_RUNS
    )
