"""Daily metrics per model version from a batch or streaming prediction log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.numbers import is_finite
from ratingflow.functions.times import timestamp_to_ntz
from ratingflow.models.network import MAX_RATING
from ratingflow.operators.evaluation import error_metrics
from ratingflow.streaming.events import EVENT_TIME, deduplicate_events

BINS_PER_STAR = 2


def _aggregate_by_day(
    predictions: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    aggregated = predictions.groupBy(
        F.window(EVENT_TIME, "1 day"), "model_version", *group_keys
    ).agg(*aggregates)
    return aggregated.select(
        timestamp_to_ntz("window.start").cast("date").alias("day"),
        *aggregated.columns[1:]
    )


def prediction_distribution(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Count predictions per day, model version and half-star bin. Bins 0 and 11 hold values below 0 and above 5."""
    prediction = F.col("prediction")
    last_bin = int(MAX_RATING * BINS_PER_STAR)
    finite_predictions = log.filter(is_finite(prediction))
    predictions = deduplicate_events(
        finite_predictions,
        "prediction_id",
        "model_version",
        "prediction",
        lateness=lateness,
    )
    in_range_bin = F.least(F.floor(prediction * BINS_PER_STAR) + 1, F.lit(last_bin))
    bin_index = (
        F.when(prediction < 0, 0)
        .when(prediction > MAX_RATING, last_bin + 1)
        .otherwise(in_range_bin)
        .cast("int")
    )
    return _aggregate_by_day(
        predictions.withColumn("bin", bin_index),
        ["bin"],
        F.count("*").alias("n_predictions"),
    )


def model_error(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Compute RMSE and MAE per day and model version for predictions that have an actual rating."""
    rated_predictions = log.filter(is_finite("prediction") & is_finite("stars"))
    predictions = deduplicate_events(
        rated_predictions,
        "prediction_id",
        "model_version",
        "prediction",
        "stars",
        lateness=lateness,
    )
    return _aggregate_by_day(predictions, [], *error_metrics("n_scored", "rmse", "mae"))
