"""Pearson correlation matrices in long format. A constant column yields null, including on the diagonal."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.columns import named
from ratingflow.functions.numbers import is_finite
from ratingflow.joins import lookup_join
from ratingflow.matrices import to_matrix
from ratingflow.sources.scratch import materialize, materialize_with_metrics

MAX_NARROW_COLUMNS = 16

_STARS_INDEX = -1


def _pearson(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    ratio = F.try_divide(covariance, F.sqrt(variance_a * variance_b))
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)


def _both_non_constant() -> Column:
    """Check that both columns vary using min and max, since rounding can give a constant column a tiny variance."""
    return (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))


def pairwise_correlations(
    df: DataFrame,
    columns: Sequence[str],
    max_narrow_columns: int = MAX_NARROW_COLUMNS,
    weight: str | None = None,
    means: Mapping[str, float] | None = None,
) -> DataFrame:
    """Correlate each pair of columns over the ``n`` rows in which both are finite.

    :param weight: name of a frequency weight column: the number of identical rows that each row represents.
    :param means: precomputed means of the columns that have finite values. Saves a pass over a wide table.
    """
    values = F.array(*(named(name).cast("double") for name in columns))
    vectors = df.select(
        values.alias("cells"),
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("weight"),
    )
    if len(columns) <= max_narrow_columns:
        upper_triangle = _correlate_by_aggregates(vectors)
    else:
        if means is None:
            means_df = (
                vectors.select(F.posexplode("cells"))
                .filter(is_finite("col"))
                .groupBy("pos")
                .avg("col")
            )
            means = {columns[position]: mean for position, mean in means_df.collect()}
        upper_triangle = _correlate_by_matrix_products(
            vectors, np.array([means.get(name, 0.0) for name in columns])
        )
    names = F.lit(list(columns))
    grid = _matrix_cells(df, len(columns)).select(
        names[F.col("a")].alias("column_a"),
        names[F.col("b")].alias("column_b"),
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
    )
    return grid.join(upper_triangle, ["a", "b"], "left").drop("a", "b").fillna({"n": 0})


def _correlate_by_aggregates(vectors: DataFrame) -> DataFrame:
    """Correlate a few columns in one pass, using Spark aggregates for the moments of each pair.

    These aggregates do not support weights, so moments are computed per weight and then pooled. Weights
    sum to the row count, so the number of distinct weights is at most about its square root.
    """
    pairs = (
        vectors.select("cells", "weight", F.posexplode("cells").alias("a", "x"))
        .filter(is_finite("x"))
        .select("a", "x", "weight", F.posexplode("cells").alias("b", "y"))
        .filter((F.col("a") <= F.col("b")) & is_finite("y"))
    )
    statistics = {"mean": F.avg, "var": F.var_pop, "min": F.min, "max": F.max}
    groups = pairs.groupBy("a", "b", "weight").agg(
        F.sum("weight").alias("n"),
        F.covar_pop("x", "y").alias("covar"),
        *(
            statistic(side).alias(f"{name}_{side}")
            for name, statistic in statistics.items()
            for side in "xy"
        ),
    )
    n = F.col("n")
    window = Window.partitionBy("a", "b")
    for side in "xy":
        mean = F.col(f"mean_{side}")
        groups = groups.withColumn(
            f"offset_{side}",
            mean - F.sum(n * mean).over(window) / F.sum(n).over(window),
        )

    def pool_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(
            n * (F.col(moment) + F.col(f"offset_{left}") * F.col(f"offset_{right}"))
        )

    r = _pearson(
        pool_moment("covar", "x", "y"),
        pool_moment("var_x", "x", "x"),
        pool_moment("var_y", "y", "y"),
    )
    r = F.when(F.col("a") == F.col("b"), 1.0).otherwise(r)
    return groups.groupBy("a", "b").agg(
        F.sum(n).alias("n"), F.when(_both_non_constant(), r).alias("r")
    )


def _correlate_by_matrix_products(vectors: DataFrame, means: np.ndarray) -> DataFrame:
    """Correlate hundreds of columns, using matrix products to compute each task's partial sums for all pairs."""
    width = len(means)
    names = ["n", "x", "y", "xx", "yy", "xy", "min_x", "min_y", "max_x", "max_y"]

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, x, xx, xy = np.zeros((4, width, width))
        mins = np.full((width, width), np.inf)
        maxs = np.full((width, width), -np.inf)
        for batch in batches:
            values = to_matrix(batch["cells"])
            _update_min_max(mins, maxs, values)
            values -= means
            finite = np.isfinite(values)
            weights = batch["weight"].to_numpy().astype(float)[:, None]
            values[~finite] = 0
            # Columns with the same missing-value pattern select the same rows, so compute the sums once per pattern.
            column_groups = _group_by_missing_pattern(finite)
            masked_weights = (
                finite[:, [columns[0] for columns in column_groups]] * weights
            )
            for total, terms in ((n, finite), (x, values), (xx, values**2)):
                for columns, sums in zip(column_groups, masked_weights.T @ terms):
                    total[:, columns] += sums[:, None]
            xy += values.T @ (values if (weights == 1).all() else values * weights)
        a, b = np.triu_indices(width)
        stats = (n, x, x.T, xx, xx.T, xy, mins, mins.T, maxs, maxs.T)
        yield pa.record_batch(
            [a, b, *(matrix[a, b] for matrix in stats)], ["a", "b", *names]
        )

    partials = vectors.mapInArrow(
        partial_sums,
        "a bigint, b bigint, " + ", ".join(f"{name} double" for name in names),
    )
    n, x, y, xx, yy, xy = (F.sum(name) for name in names[:6])
    r = F.when(
        _both_non_constant(),
        _pearson(n * xy - x * y, F.abs(n * xx - x * x), F.abs(n * yy - y * y)),
    )
    return partials.groupBy("a", "b").agg(n.cast("long").alias("n"), r.alias("r"))


def _group_by_missing_pattern(finite: np.ndarray) -> list[list[int]]:
    """Group the indices of columns that are finite in the same rows."""
    all_finite = finite.all(axis=0)
    groups = defaultdict(list)
    for column, mask in enumerate(finite.T):
        groups[b"" if all_finite[column] else mask.tobytes()].append(column)
    return list(groups.values())


def _update_min_max(mins: np.ndarray, maxs: np.ndarray, values: np.ndarray) -> None:
    """Update ``[a, b]``, the min and max of column a where a and b are both finite, once per missing-value pattern."""
    finite = np.isfinite(values)
    for columns in _group_by_missing_pattern(finite):
        mask = finite & finite[:, columns[:1]]
        mins[:, columns] = np.minimum(
            mins[:, columns], values.min(axis=0, where=mask, initial=np.inf)[:, None]
        )
        maxs[:, columns] = np.maximum(
            maxs[:, columns], values.max(axis=0, where=mask, initial=-np.inf)[:, None]
        )


def flag_correlations(rating_counts: DataFrame, width: int) -> DataFrame:
    """Correlate ``stars`` and ``category_0`` to ``category_<width - 1>`` with each other.

    ``rating_counts`` has finite ``stars``, ``category_idxs`` and ``weight``, the number of ratings per row.
    The flags are never expanded into columns: the sums of products that a correlation needs are non-zero
    only for the few flags that a business has set.
    """
    stars, weight = F.col("stars"), F.col("weight")
    rating_counts, metrics = materialize_with_metrics(
        rating_counts.groupBy("category_idxs", "stars").agg(
            F.sum(weight).cast("double").alias("weight")
        ),
        "flag-tally",
        n=F.sum(weight),
        mean=F.sum(stars * weight) / F.sum(weight),
        stars_vary=F.min(stars) < F.max(stars),
    )
    # Treat stars as one more entry of the sparse row, mean-centred to keep the sums small.
    centred = stars - metrics["mean"] if metrics["stars_vary"] else F.lit(0.0)
    entries = F.array_prepend("category_idxs", _STARS_INDEX)
    x, y = (
        F.when(F.col(index) == _STARS_INDEX, centred).otherwise(1.0)
        for index in ("a", "b")
    )
    products = materialize(
        rating_counts.withColumn("a", F.explode(entries))
        .withColumn("b", F.explode(entries))
        .groupBy("a", "b")
        .agg(F.sum(weight * x * y).alias("product"), F.sum(weight * x).alias("sum")),
        "flag-products",
    )

    n = F.lit(metrics["n"]).cast("double")
    cells = _matrix_cells(rating_counts, width + 1, first=_STARS_INDEX).join(
        products.drop("sum"), ["a", "b"], "left"
    )
    for index in ("a", "b"):
        variance = (n * F.col("product") - F.col("sum") ** 2).alias(f"var_{index}")
        moments = products.filter("a = b").select(
            index, F.col("sum").alias(f"sum_{index}"), variance
        )
        name = F.when(F.col(index) == _STARS_INDEX, "stars").otherwise(
            F.concat(F.lit("category_"), index)
        )
        cells = lookup_join(cells, moments, index, "left").withColumn(
            f"column_{index}", name
        )
    covariance = n * F.coalesce("product", F.lit(0.0)) - F.col("sum_a") * F.col("sum_b")
    return cells.select(
        "column_a",
        "column_b",
        _pearson(covariance, F.col("var_a"), F.col("var_b")).alias("r"),
    )


def _matrix_cells(df: DataFrame, size: int, first: int = 0) -> DataFrame:
    """Return the row and column indices ``a`` and ``b`` of every cell of a square matrix."""
    cell = F.col("id")
    return df.sparkSession.range(size * size).select(
        (F.floor(cell / size) + first).cast("int").alias("a"),
        (cell % size + first).cast("int").alias("b"),
    )
