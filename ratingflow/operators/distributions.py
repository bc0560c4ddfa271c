"""Exact and approximate descriptive statistics for numeric columns.

Spark's exact ``percentile`` collects all values of a group in one task. Exact quantiles here are computed
from counts per distinct value and a running total over them, both of which are distributed.

Most functions take values in long format: ``column_name``, a finite ``value``, and a ``weight`` giving
the number of rows with that value.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.columns import named
from ratingflow.functions.numbers import finite_or_null, is_finite
from ratingflow.matrices import to_matrix
from ratingflow.operators.ordering import add_running_totals
from ratingflow.sources.scratch import materialize
from ratingflow.sources.tables import create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
PERCENTS = (25, 50, 75)
WHISKER_IQR_MULTIPLIER = 1.5
HISTOGRAM_BINS = 10


def unpivot_values(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Unpivot the columns' finite values to long format; ``weight`` names a column of row counts."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"), named(name).cast("double").alias("value")
        )
        for name in columns
    ]
    row_weight = F.col(weight) if weight else F.lit(1)
    return df.select(
        F.inline(F.array(*structs)), row_weight.cast("long").alias("weight")
    ).filter(is_finite("value"))


def count_values(
    values: DataFrame, keys: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Sum ``weight`` per group and distinct ``value``."""
    return values.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))


def count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``count_values`` of ``unpivot_values`` for a wide table, pre-aggregating batches to avoid an explode."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                pa.array(column).value_counts()
                for column in np.ascontiguousarray(to_matrix(batch["cells"]).T)
            ]
            names = pa.array(columns).take(
                np.repeat(np.arange(len(counts)), [len(entries) for entries in counts])
            )
            yield pa.record_batch(
                [names, *pa.concat_arrays(counts).flatten()],
                ["column_name", "value", "weight"],
            )

    # One array column transfers to Python several times faster than hundreds of columns.
    vectors = df.select(
        F.array(*(named(name).cast("double") for name in columns)).alias("cells")
    )
    values = vectors.mapInArrow(
        count_per_batch, "column_name string, value double, weight bigint"
    )
    return count_values(values.filter(is_finite("value")))


def cumulative_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``weight``, cumulative ``weight_upto`` and the group's ``weight_total`` per group and ``value``."""
    return add_running_totals(
        count_values(values, keys), keys, ["value"], {"weight": F.col("weight")}
    )


def exact_quantile(probability: float) -> Column:
    """Aggregate ``cumulative_counts`` to a quantile, interpolating linearly at position ``probability * (n - 1)``."""
    position = (F.col("weight_total") - 1) * float(probability)
    low, high = (
        F.min(F.when(F.col("weight_upto") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return low + (high - low) * F.max(position - F.floor(position))


def _quartiles() -> list[Column]:
    return [
        exact_quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    ]


def _join_column_stats(values: DataFrame, *aggregates: Column) -> DataFrame:
    """Join per-column aggregates onto the values. They have one row per column, so they are broadcast."""
    return values.join(
        F.broadcast(values.groupBy("column_name").agg(*aggregates)), "column_name"
    )


def summarize(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    value, weight = F.col("value"), F.col("weight")
    counts = materialize(cumulative_counts(values, ["column_name"]), "value-counts")
    with_mean = _join_column_stats(
        counts, (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )
    sum_of_squares = F.sum(weight * (value - F.col("mean")) ** 2)
    summary = with_mean.groupBy("column_name").agg(
        F.sum(weight).alias("n"),
        F.max("mean").alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1)).alias("stddev"),
        F.min(value).alias("min_value"),
        *_quartiles(),
        F.max(value).alias("max_value"),
    )
    names = create_small_dataframe(
        values.sparkSession, zip(columns), "column_name string"
    )
    return names.join(summary, "column_name", "left").fillna({"n": 0})


def box_statistics(values: DataFrame) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each column that has values."""
    counts = materialize(cumulative_counts(values, ["column_name"]), "value-counts")
    value = F.col("value")
    scaled_iqr = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_low_outlier = value < F.col("q1") - scaled_iqr
    is_high_outlier = value > F.col("q3") + scaled_iqr
    inlier = F.when(~is_low_outlier & ~is_high_outlier, value)
    return (
        _join_column_stats(counts, *_quartiles())
        .groupBy("column_name", *QUARTILES)
        .agg(
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            F.sum(is_low_outlier.cast("long") * F.col("weight")).alias(
                "n_low_outliers"
            ),
            F.sum(is_high_outlier.cast("long") * F.col("weight")).alias(
                "n_high_outliers"
            ),
        )
    )


def histograms(values: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum. A constant column has one bin."""
    values = materialize(count_values(values), "value-counts")
    low = F.col("low")
    span = F.col("high") - F.col("low")
    ranges = values.groupBy("column_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    ranges = ranges.withColumn("bins", F.when(span > 0, bins).otherwise(1))

    bin_number = F.floor(F.try_divide(bins * (F.col("value") - low), span)) + 1
    # Broadcast the ranges, which have only one row per column.
    counts = (
        values.join(F.broadcast(ranges), "column_name")
        .groupBy("column_name", F.least(bin_number, "bins").cast("int").alias("bin"))
        .agg(F.sum("weight").alias("n"))
    )
    edges = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), "bins"))).select(
        "column_name",
        "bin",
        (low + (F.col("bin") - 1) * span / bins).alias("bin_low"),
        (low + F.col("bin") * span / bins).alias("bin_high"),
    )
    return edges.join(counts, ["column_name", "bin"], "left").fillna({"n": 0})


def weighted_percentiles(
    values: DataFrame, columns: Sequence[str], percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute exact weighted percentiles in the ``approximate_percentiles`` schema. Its sketch cannot take weights."""
    percent = F.explode(F.lit(list(percents)))
    reaches_rank = F.col("weight_upto") >= F.col("weight_total") * F.col("pct") / 100
    percentiles = (
        cumulative_counts(values, ["column_name"])
        .withColumn("pct", percent)
        .groupBy("column_name", "pct")
        .agg(
            F.sum("weight").alias("n"),
            F.min(F.when(reaches_rank, F.col("value"))).alias("estimate"),
        )
    )
    grid = create_small_dataframe(
        values.sparkSession, zip(columns), "column_name string"
    ).withColumn("pct", percent)
    return grid.join(percentiles, ["column_name", "pct"], "left").fillna({"n": 0})


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = PERCENTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of a wide table's columns in one pass, with a rank error of about ``1 / accuracy``."""
    probabilities = [percent / 100 for percent in percents]
    values = {name: finite_or_null(named(name).cast("double")) for name in columns}
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            F.percentile_approx(value, probabilities, accuracy).alias("estimates"),
        )
        for name, value in values.items()
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("index", "pct"))
        .select(
            "column_name", "pct", "n", F.get("estimates", "index").alias("estimate")
        )
    )
