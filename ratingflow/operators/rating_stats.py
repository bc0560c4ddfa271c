"""Star rating statistics: overall, by month and by city.

The input is pre-aggregated: each row has ``stars`` and a ``weight``, the number of ratings it
represents. This lets callers aggregate ratings before joining them to other tables.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.numbers import finite_or_null, rounded_percentage
from ratingflow.functions.times import month_label
from ratingflow.operators.ordering import add_running_totals
from ratingflow.sources.scratch import materialize

MIN_CITY_RATINGS = 20
TOP_CITIES = 10


def count_ratings_by_stars(ratings: DataFrame, *keys: str) -> DataFrame:
    """Count ratings per key and star value. Non-finite stars are treated as null."""
    return ratings.groupBy(*keys, finite_or_null("stars").alias("stars")).agg(
        F.count("*").alias("weight")
    )


def _build_count_and_mean_aggs() -> list[Column]:
    n_ratings = F.sum(F.when(F.col("stars").isNotNull(), F.col("weight")))
    mean = F.sum(F.col("stars") * F.col("weight")) / n_ratings
    return [
        F.coalesce(n_ratings, F.lit(0)).alias("n_ratings"),
        mean.alias("mean_stars"),
    ]


def _sum_weights_by_stars(rating_counts: DataFrame) -> DataFrame:
    return (
        rating_counts.filter(F.col("stars").isNotNull())
        .groupBy("stars")
        .agg(F.sum("weight").alias("weight"))
    )


def star_statistics(rating_counts: DataFrame) -> DataFrame:
    """Return one row with the count, mean, mode (the smallest on a tie) and sample variance of stars."""
    counts = materialize(_sum_weights_by_stars(rating_counts), "stars")
    deviation = F.col("stars") - counts.agg(_build_count_and_mean_aggs()[1]).scalar()
    return counts.withColumn("squares", F.col("weight") * deviation * deviation).agg(
        *_build_count_and_mean_aggs(),
        F.min_by("stars", F.struct(-F.col("weight"), "stars")).alias("mode_stars"),
        F.try_divide(F.sum("squares"), F.sum("weight") - 1).alias("variance_stars"),
    )


def star_distribution(rating_counts: DataFrame) -> DataFrame:
    """Return the count and percentage of each star value."""
    counts = add_running_totals(
        _sum_weights_by_stars(rating_counts), [], ["stars"], {"weight": F.col("weight")}
    )
    pct = rounded_percentage("weight", "weight_total")
    return counts.select("stars", F.col("weight").alias("n_ratings"), pct.alias("pct"))


def monthly_trend(rating_counts: DataFrame) -> DataFrame:
    """Return the rating count and mean stars for each calendar month present in ``date``."""
    dated = rating_counts.filter(F.col("date").isNotNull())
    months = dated.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(*_build_count_and_mean_aggs())
    return months.select(
        "year",
        "month",
        month_label("year", "month").alias("year_month"),
        "n_ratings",
        "mean_stars",
    )


def city_shares(rating_counts: DataFrame) -> DataFrame:
    """Rank cities by review count, including reviews without stars, and add their percentage of the total."""
    counts = (
        rating_counts.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.sum("weight").alias("review_count"))
    )
    weights = {"reviews": F.col("review_count"), "cities": F.lit(1)}
    return add_running_totals(
        counts, [], [F.desc("review_count"), "city"], weights
    ).select(
        "city",
        "review_count",
        rounded_percentage("review_count", "reviews_total").alias("pct"),
        F.col("cities_upto").cast("int").alias("rank"),
    )


def city_means(
    rating_counts: DataFrame, min_ratings: int = MIN_CITY_RATINGS
) -> DataFrame:
    """Return the rating count and mean stars for each city with at least ``min_ratings`` ratings."""
    cities = (
        rating_counts.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(*_build_count_and_mean_aggs())
    )
    return cities.filter(F.col("n_ratings") >= min_ratings)


def get_best_and_worst_cities(means: DataFrame, n: int = TOP_CITIES) -> DataFrame:
    """Return the ``n`` best and ``n`` worst rows of ``city_means``, each with its ``side`` and ``rank``."""

    def get_top_n(side: str, order_by: Column) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(order_by, "city"))
        return (
            means.orderBy(order_by, "city")
            .limit(n)
            .select(F.lit(side).alias("side"), rank.alias("rank"), "*")
        )

    return get_top_n("best", F.desc("mean_stars")).unionByName(
        get_top_n("worst", F.asc("mean_stars"))
    )
