"""Metrics for prediction error, ranking quality and prediction drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.numbers import is_finite, round_to_stars, percentage
from ratingflow.joins import semi_join, lookup_join
from ratingflow.operators.ordering import add_running_totals
from ratingflow.sources.scratch import materialize
from ratingflow.sources.tables import create_small_dataframe


def error_metrics(
    *names: str,
    prediction: str = "prediction",
    label: str = "stars",
    weight: str | None = None,
    prefix: str = ""
) -> list[Column]:
    """Return the named metrics (all six by default) as aggregates over rows with a finite prediction and label.

    The metrics are ``n_scored``, ``mse``, ``rmse``, ``mae``, ``r2`` (null for constant labels) and
    ``accuracy_pct``, the percentage of predictions that round to the label (0 if there are no rows).

    :param weight: name of a frequency weight column: the number of identical ratings that each row represents.
    """
    is_scored = is_finite(prediction) & is_finite(label)
    actual = F.when(is_scored, F.col(label).cast("double"))
    count = F.when(is_scored, F.col(weight) if weight else 1)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * count) / F.sum(count)

    error = F.col(prediction) - actual
    mse = weighted_mean(error * error)
    variance = (
        weighted_mean(actual * actual) - weighted_mean(actual) ** 2
        if weight
        else F.var_pop(actual)
    )
    n_correct = F.sum(F.when(round_to_stars(prediction) == actual, count))
    metrics = {
        "n_scored": F.coalesce(F.sum(count), F.lit(0)),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": weighted_mean(F.abs(error)),
        "r2": F.when(F.min(actual) < F.max(actual), 1 - F.try_divide(mse, variance)),
        "accuracy_pct": F.coalesce(percentage(n_correct, F.sum(count)), F.lit(0.0)),
    }
    return [metrics[name].alias(prefix + name) for name in names or metrics]


def measure_errors(
    predictions: DataFrame, by: str, prediction: str = "prediction"
) -> dict[str, dict]:
    """Collect ``error_metrics`` and ``n_rows`` into a dict keyed by the ``by`` column, such as the split."""
    metrics = predictions.groupBy(by).agg(
        F.count("*").alias("n_rows"), *error_metrics(prediction=prediction)
    )
    return {
        record.pop(by): record for record in (row.asDict() for row in metrics.collect())
    }


def ranking_quality(
    ranked: DataFrame, relevant: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute precision, recall and average precision at each cutoff ``k``, averaged over the users in ``relevant``.

    :param ranked: ``user_id``, ``rank`` and ``business_id``, with ranks up to the largest cutoff.
    :param relevant: the distinct pairs of ``user_id`` and ``business_id`` that count as hits.
    """
    k, n_relevant = F.col("k"), F.col("n_relevant")
    users = relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))
    hits = semi_join(ranked, relevant.select("user_id", "business_id"))
    hits = hits.withColumn(
        "hits_so_far",
        F.row_number().over(Window.partitionBy("user_id").orderBy("rank")),
    )
    metric_terms = {
        "precision_at_k": 1 / k,
        "recall_at_k": 1 / n_relevant,
        "map_at_k": F.col("hits_so_far") / F.col("rank") / F.least(n_relevant, k),
    }
    sums = (
        lookup_join(hits, users, "user_id")
        .withColumn("k", F.explode(F.lit(list(cutoffs))))
        .filter(F.col("rank") <= k)
        .groupBy("k")
        .agg(*(F.sum(term).alias(name) for name, term in metric_terms.items()))
    )
    return (
        create_small_dataframe(ranked.sparkSession, zip(cutoffs), "k int")
        .withColumn("n_users", users.agg(F.count("*")).scalar())
        .join(sums, "k", "left")
        .withColumns(
            {
                name: F.try_divide(F.coalesce(name, F.lit(0.0)), "n_users")
                for name in metric_terms
            }
        )
    )


def daily_errors(prediction_log: DataFrame) -> DataFrame:
    """Compute ``traffic``, the rated prediction count ``n``, ``mse`` and ``scatter`` per day and model version.

    ``scatter`` is the sum of squared deviations of the squared errors from their mean.
    """
    predictions = prediction_log.select(
        "prediction_id", "ts", "model_version", "prediction", "stars"
    ).distinct()
    squared_error = F.when(
        is_finite("prediction") & is_finite("stars"),
        (F.col("prediction") - F.col("stars")) ** 2,
    )
    return predictions.groupBy(
        F.col("ts").cast("date").alias("day"), "model_version"
    ).agg(
        F.count("*").alias("traffic"),
        F.count(squared_error).alias("n"),
        F.avg(squared_error).alias("mse"),
        (F.var_pop(squared_error) * F.count(squared_error)).alias("scatter"),
    )


def compare_with_main_version(prediction_log: DataFrame) -> DataFrame:
    """A/B test each model version against the version with the most traffic on the same days.

    Only overlapping days are compared, so a period of high error for all models favours neither. The daily
    differences in mean squared error are pooled with weights ``n * m / (n + m)``; a ``z_score``
    below about -2 means that the version is better than its control.
    """
    traffic_window = Window.partitionBy("day").orderBy(
        F.desc("traffic"), "model_version"
    )
    control = F.first(F.struct("model_version", "n", "mse", "scatter")).over(
        traffic_window
    )
    paired = daily_errors(prediction_log).withColumn("control", control)

    n, m = F.col("n"), F.col("control.n")
    weight = n / (n + m) * m
    mse, control_mse = (
        F.sum(weight * F.col(name)) / F.sum(weight) for name in ("mse", "control.mse")
    )
    variance = F.try_divide(
        F.sum(F.col("scatter") + F.col("control.scatter")), F.sum(n + m - 2)
    )
    return (
        paired.filter(
            (F.col("model_version") != F.col("control.model_version"))
            & (n > 0)
            & (m > 0)
        )
        .groupBy(
            "model_version", F.col("control.model_version").alias("control_version")
        )
        .agg(
            F.count("*").alias("n_days"),
            F.sum(n).alias("n_scored"),
            F.sum(m).alias("n_control"),
            mse.alias("mse"),
            control_mse.alias("control_mse"),
            F.try_divide(mse - control_mse, F.sqrt(variance / F.sum(weight))).alias(
                "z_score"
            ),
        )
    )


def daily_drift(predictions: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each day's predictions from the version's first day.

    The difference between two empirical CDFs peaks at or just before a step of the first. Each day therefore
    needs the baseline's cumulative count only at its own values, and the baseline is not replicated per day.
    """
    version = "model_version"
    value = F.col("prediction")
    count = F.col("count")
    counts = materialize(
        predictions.filter(is_finite(value))
        .groupBy(version, F.col("ts").cast("date").alias("day"), value)
        .count(),
        "daily-predictions",
    )
    counts = lookup_join(
        counts, counts.groupBy(version).agg(F.min("day").alias("first_day")), version
    )
    is_baseline = F.col("day") == F.col("first_day")

    steps = counts.groupBy(version, value).agg(
        F.sum(F.when(is_baseline, count).otherwise(0)).alias("base")
    )
    baseline = add_running_totals(
        steps,
        [version],
        [value],
        {"base": F.col("base"), "mass": F.col("base") * value},
    )
    daily_counts = add_running_totals(
        counts.filter(~is_baseline), [version, "day"], [value], {"count": count}
    )

    def cdf_distance(day_count: Column, baseline_count: Column) -> Column:
        return F.abs(
            day_count / F.col("count_total") - baseline_count / F.col("base_total")
        )

    at_step = cdf_distance(F.col("count_upto"), F.col("base_upto"))
    before_step = cdf_distance(
        F.col("count_upto") - count, F.col("base_upto") - F.col("base")
    )
    return (
        lookup_join(daily_counts, baseline, [version, "prediction"])
        .groupBy(version, "day")
        .agg(
            F.sum(count).alias("n_predictions"),
            F.max("base_total").alias("n_baseline"),
            (F.sum(count * value) / F.sum(count)).alias("mean_prediction"),
            F.max(F.col("mass_total") / F.col("base_total")).alias("baseline_mean"),
            F.max(F.greatest(at_step, before_step)).alias("distance"),
        )
    )
