"""Fit and evaluate models on a time-based train/test split, and save each model with its metrics."""

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import run_concurrently

# Clip log-scale predictions to this bound, far above any real size or duration, so exponentiating cannot overflow.
_MAX_LOG = 60.0


def as_features(*columns: Column) -> Column:
    """Assemble numeric and boolean columns into a `features` array, replacing nulls with 0."""
    return F.array(
        *(F.coalesce(column.cast("double"), F.lit(0.0)) for column in columns)
    ).alias("features")


def fit_and_predict(
    examples: DataFrame,
    estimator: Estimator,
    evaluate: Callable[[DataFrame, DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    """Fit on the examples where `is_past` is true, and return the rest with a `prediction` column.

    The model is saved to `<output_dir>/model`, and `evaluate(train_df, predictions)` to `<output_dir>/metrics`.
    If the training set is empty, nothing is saved and the predictions are null.
    """
    examples = pin(examples).withColumn("features", array_to_vector(F.col("features")))
    train_df = examples.where("is_past")
    test_df = examples.where(~F.col("is_past"))
    if train_df.isEmpty():
        return test_df.withColumn("prediction", F.lit(None).cast("double"))
    model = estimator.fit(train_df)
    predictions = model.transform(test_df)
    run_concurrently(
        examples.sparkSession,
        lambda: model.save(f"{output_dir}/model"),
        lambda: evaluate(train_df, predictions).write.json(f"{output_dir}/metrics"),
    )
    return predictions


def fit_log_linear(examples: DataFrame, output_dir: str) -> DataFrame:
    """Run `fit_and_predict` with ridge regression on a log-transformed `label`.

    The normal equation solver needs only one pass over the data. The metrics compare the model's mean
    absolute error with that of a baseline that always predicts the training mean.
    """

    def compute_metrics(train_df: DataFrame, predictions: DataFrame) -> DataFrame:
        baseline = train_df.select(F.avg("label")).scalar()
        return predictions.withColumn("baseline", baseline).agg(
            F.count("*").alias("n_predicted"),
            F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mean_log_error"),
            F.avg(F.abs(F.col("baseline") - F.col("label"))).alias(
                "baseline_mean_log_error"
            ),
        )

    predictions = fit_and_predict(
        examples,
        LinearRegression(solver="normal", regParam=1e-3),
        compute_metrics,
        output_dir,
    )
    prediction = F.col("prediction")
    clipped = F.when(
        F.abs(prediction) > _MAX_LOG, F.signum(prediction) * _MAX_LOG
    ).otherwise(prediction)
    return predictions.withColumn("prediction", clipped)
