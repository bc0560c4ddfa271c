"""Train/validation/test split strategies for ratings, and split reports."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import splits
from ratingflow.operators.ratings import PAIR_COLUMNS, deduplicate_reviews
from ratingflow.operators.splits import RATING_FILE_SPLITS
from ratingflow.plans.preparation import compute_stage_counts, keep_warm_holdout
from ratingflow.queries.inputs import rated_pairs
from ratingflow.queries.sql_parts import (
    RATED_PAIRS_CTE,
    RESTAURANTS,
    build_user_histories_sql,
    build_pruning_ctes,
    build_chronological_split_sql,
)
from ratingflow.sources.tables import read_table


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's reviews 60/20/20 chronologically; ``kept`` is false if the business is not in training."""
    split_reviews = splits.split_by_time(
        rated_pairs(spark, data_dir, "date"), "review_id"
    ).drop("date")
    return splits.mark_warm_rows(split_reviews).select(
        "review_id", *PAIR_COLUMNS, "n", "position", "split", "kept"
    )


SPLIT_CHRONOLOGICAL_SQL = f"""
WITH {RATED_PAIRS_CTE}
SELECT review_id, user_id, business_id, n, position, split, kept FROM {build_chronological_split_sql("rated_pairs", splits.SPLITS)}
"""


def split_chronological_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's reviews 70/15/15 chronologically, using cumulative cutoffs."""
    split_reviews = splits.split_by_time_cumulative(
        rated_pairs(spark, data_dir, "date").drop("business_id"), "review_id"
    )
    return split_reviews.select("review_id", "user_id", "position", "split")


SPLIT_CHRONOLOGICAL_CUMULATIVE_SQL = f"""
WITH {RATED_PAIRS_CTE}
SELECT review_id, user_id, position,
    CASE WHEN position <= floor(n * 0.7::DOUBLE) THEN 'train'
        WHEN position <= floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM {build_user_histories_sql("rated_pairs")}
"""


def split_per_user_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's reviews 60/20/20 in a reproducible random order."""
    split_reviews = splits.split_each_user_at_random(
        rated_pairs(spark, data_dir).drop("business_id"), "review_id"
    )
    return split_reviews.select("review_id", "user_id", "n", "split")


def split_random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly hold out about 20% of reviews; ``kept`` is true if both the user and the business are in training."""
    split_reviews = splits.hold_out_at_random(rated_pairs(spark, data_dir), "review_id")
    return splits.mark_warm_rows(split_reviews, PAIR_COLUMNS).select(
        "review_id", *PAIR_COLUMNS, "split", "kept"
    )


def split_exact_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split all reviews 70/15/15 with exact split sizes."""
    return splits.split_to_exact_sizes(
        deduplicate_reviews(read_table(spark, data_dir, "reviews")), "review_id"
    )


def warm_start_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout ratings whose business is in the training file, flagging whether the user is in it too."""
    return keep_warm_holdout(
        read_table(spark, data_dir, "rating_files").select(
            "row_no", "file_name", *PAIR_COLUMNS
        )
    ).rows


WARM_START_HOLDOUT_SQL = """
WITH training AS (FROM rating_files WHERE file_name = 'training')
SELECT row_no, file_name, user_id, business_id, coalesce(user_id IN (SELECT user_id FROM training), false) AS user_known
FROM rating_files WHERE file_name <> 'training' AND business_id IN (SELECT business_id FROM training)
"""


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, users, businesses, users with at least three rows, and cold-start rows per rating file."""
    summary = splits.summarize_splits(
        read_table(spark, data_dir, "rating_files"),
        "file_name",
        RATING_FILE_SPLITS.train,
    )
    return summary.withColumnRenamed("n_active_users", "n_users_3plus")


SPLIT_REPORT_SQL = """
WITH training AS (FROM rating_files WHERE file_name = 'training'),
flagged AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, user_id) AS user_rows,
        coalesce(user_id IN (SELECT user_id FROM training), false) AS user_known,
        coalesce(business_id IN (SELECT business_id FROM training), false) AS business_known
    FROM rating_files
)
SELECT file_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
    count(DISTINCT user_id) FILTER (user_rows >= 3) AS n_users_3plus,
    count(*) FILTER (NOT business_known) AS n_cold_business,
    count(*) FILTER (NOT (business_known AND user_known)) AS n_cold_either
FROM flagged GROUP BY file_name
"""


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, users and businesses at each preparation stage, from raw reviews to the three splits."""
    return compute_stage_counts(
        read_table(spark, data_dir, "businesses"),
        read_table(spark, data_dir, "reviews"),
    )


_STAGES = {
    "raw": "reviews",
    "distinct": "(SELECT DISTINCT review_id, user_id, business_id FROM reviews)",
    "restaurants": "pruned_0",
    "pruned": "pruned_10",
    **{name: f"splits WHERE kept AND split = '{name}'" for name in RATING_FILE_SPLITS},
}
_STAGE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
        count(DISTINCT business_id) AS n_businesses
    FROM {source}""" for stage, source in _STAGES.items())
PREPARATION_FUNNEL_SQL = f"""
WITH {RATED_PAIRS_CTE}, {RESTAURANTS}, {build_pruning_ctes("rated_pairs SEMI JOIN restaurants USING (business_id)")},
splits AS {build_chronological_split_sql("pruned_10", RATING_FILE_SPLITS)}
{_STAGE_COUNTS}
"""
