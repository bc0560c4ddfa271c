"""Cleaning, combining and counting ratings."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.errors import InputError, require_columns
from ratingflow.functions.columns import named
from ratingflow.functions.numbers import is_finite, nan_to_null
from ratingflow.joins import semi_join
from ratingflow.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

ID_COLUMNS = {"user": "user_id", "business": "business_id"}
PAIR_COLUMNS = ("user_id", "business_id")
RATING_COLUMNS = (*PAIR_COLUMNS, "stars")


def deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select ``review_id`` and the given columns, and remove duplicate reviews."""
    # Duplicates match in every column, so distinct is enough, and it partially aggregates before the shuffle.
    return reviews.select("review_id", *columns).distinct()


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``business_id``."""
    return ratings.filter(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    )


def filter_trainable_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the rows a factor model can train on: those with non-null ids and finite stars."""
    return drop_null_ids(ratings).filter(is_finite("stars"))


def standardize(ratings: DataFrame) -> DataFrame:
    """Cast the ids to string and stars to double, with NaN as null, and move these columns first."""
    require_columns(ratings.columns, RATING_COLUMNS, "a rating table")
    return ratings.select(
        *(F.col(name).cast("string") for name in PAIR_COLUMNS),
        nan_to_null(F.col("stars").cast("double")).alias("stars"),
        *(named(name) for name in ratings.columns if name not in RATING_COLUMNS),
    )


def union_ratings(sources: Sequence[DataFrame]) -> DataFrame:
    """Standardize rating tables and union them by column name, filling missing columns with null."""
    if not sources:
        raise InputError("there is no rating table to combine")
    column_sets = [set(source.columns) for source in sources]
    if mismatched_columns := set.union(*column_sets) - set.intersection(*column_sets):
        log.warning(
            "columns that not every source has: %s",
            ", ".join(sorted(mismatched_columns)),
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(standardize, sources),
    )


def deduplicate_ratings(ratings: DataFrame, row_key: str) -> DataFrame:
    """Keep one row per user, business and star value, with its occurrence count in ``n_rows``.

    The earliest row is kept, with null dates sorted last and ties broken by ``row_key``.
    """
    require_columns(
        ratings.columns, [*RATING_COLUMNS, "date", row_key], "a rating table"
    )
    other_columns = [
        named(name)
        for name in ratings.columns
        if name not in (*RATING_COLUMNS, "date", row_key)
    ]
    earliest = F.min(
        F.struct(
            F.col("date").isNull().alias("_undated"), "date", row_key, *other_columns
        )
    )
    deduplicated = ratings.groupBy(*RATING_COLUMNS).agg(
        earliest.alias("_kept"), F.count("*").alias("n_rows")
    )
    return deduplicated.select(*RATING_COLUMNS, "_kept.*", "n_rows").select(
        *map(named, ratings.columns), "n_rows"
    )


def explode_by_entity(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot the ids into ``kind`` and ``entity_id``, giving one user row and one business row per input row."""
    renamed = df.select(
        *columns, *(F.col(name).alias(kind) for kind, name in ID_COLUMNS.items())
    )
    return renamed.unpivot(list(columns), list(ID_COLUMNS), "kind", "entity_id")


def count_interactions(ratings: DataFrame) -> DataFrame:
    """Count ratings and distinct businesses per user, and ratings and distinct users per business."""
    pair_counts = drop_null_ids(ratings).groupBy(*PAIR_COLUMNS).count()
    return (
        explode_by_entity(pair_counts, "count")
        .groupBy("kind", "entity_id")
        .agg(F.sum("count").alias("n_ratings"), F.count("*").alias("n_partners"))
    )


def filter_by_min_support(df: DataFrame, key: str, min_support: int) -> DataFrame:
    """Keep the rows whose key occurs at least ``min_support`` times."""
    return semi_join(
        df, df.groupBy(key).count().filter(F.col("count") >= min_support).select(key)
    )


def count_rows_and_ids(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return exact counts of rows, distinct users and distinct businesses per group."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("business_id").alias("n_businesses"),
    )


def estimate_active_ids(reviews: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct users and businesses per year and overall (``period`` "all").

    Each task shuffles one HyperLogLog sketch per year, and "all" is the union of the yearly sketches.
    The default precision has a standard error of 0.8%.
    """
    estimate_columns = {"approx_users": "user_id", "approx_businesses": "business_id"}
    yearly_sketches = reviews.groupBy(F.year("date").cast("string").alias("year")).agg(
        F.count("*").alias("n_rows"),
        *(F.hll_sketch_agg(name, precision_bits).alias(name) for name in PAIR_COLUMNS),
    )
    period_sketches = yearly_sketches.withColumn(
        "period", F.explode(F.array_compact(F.array("year", F.lit("all"))))
    )
    # This zero-count row ensures that the "all" period exists even when there are no reviews.
    placeholder = create_small_dataframe(
        reviews.sparkSession, [("all", 0)], "period string, n_rows bigint"
    )
    return (
        period_sketches.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(id_column, True)).alias(name)
                for name, id_column in estimate_columns.items()
            ),
        )
    )


def merge_feedback(training: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Union and deduplicate trainable ratings, keeping each one's ``source`` and earliest date in that source.

    The source is ``stored`` for a training rating and ``feedback`` for one given only in production.
    """
    stored = training.select(*RATING_COLUMNS, "date", F.lit("stored").alias("source"))
    feedback = prediction_log.select(
        *RATING_COLUMNS, F.col("ts").alias("date"), F.lit("feedback").alias("source")
    )
    preferred_record = F.min(
        F.struct(F.col("source") != "stored", F.col("date").isNull(), "date", "source")
    )
    deduplicated = (
        filter_trainable_ratings(stored.unionByName(feedback))
        .groupBy(*RATING_COLUMNS)
        .agg(preferred_record.alias("first"))
    )
    return deduplicated.select(*RATING_COLUMNS, "first.date", "first.source")
