"""Queries for cleaning, combining, counting and pruning ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.numbers import is_finite
from ratingflow.operators import ratings
from ratingflow.operators.categories import join_restaurants
from ratingflow.operators.id_maps import IdMaps
from ratingflow.operators.k_core import (
    MAX_ROUNDS,
    MIN_RATINGS,
    compute_core_sizes,
    prune_to_k_core,
)
from ratingflow.operators.ratings import RATING_COLUMNS
from ratingflow.operators.splits import RATING_FILE_SPLITS
from ratingflow.operators.vector_tables import get_latest_per_id
from ratingflow.plans.ingestion import merge_feedback
from ratingflow.queries.inputs import rated_pairs, read_rating_file
from ratingflow.queries.sql_parts import (
    RATED_PAIRS_CTE,
    RESTAURANTS,
    build_pruning_ctes,
)
from ratingflow.sources.scratch import scratch_path
from ratingflow.sources.tables import read_table, create_small_dataframe

SWEEP_THRESHOLDS = (2, 3, 5, 10, 20)


def union_rating_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union reviews and rating files, labelling each row with its ``source``."""
    reviews = (
        read_table(spark, data_dir, "reviews")
        .drop("text")
        .withColumn("source", F.lit("reviews"))
    )
    rating_files = (
        read_table(spark, data_dir, "rating_files")
        .drop("row_no")
        .withColumnRenamed("file_name", "source")
    )
    combined_ratings = ratings.union_ratings([reviews, rating_files])
    return combined_ratings.select(
        *RATING_COLUMNS,
        "date",
        "city",
        "review_id",
        "useful",
        "funny",
        "cool",
        "source",
    )


UNION_RATING_SOURCES_SQL = """
SELECT user_id, business_id, if(isnan(stars), NULL, stars) AS stars, date, city, review_id, useful, funny, cool, source
FROM (SELECT *, 'reviews' AS source FROM reviews UNION ALL BY NAME SELECT *, file_name AS source FROM rating_files)
"""


def dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by user, business and stars, returning each group's earliest review and row count."""
    reviews = ratings.standardize(read_table(spark, data_dir, "reviews")).select(
        "review_id", *RATING_COLUMNS, "date"
    )
    return ratings.deduplicate_ratings(ratings.drop_null_ids(reviews), "review_id")


DEDUP_RATINGS_SQL = """
SELECT review_id, user_id, business_id, stars, date, count(*) OVER rating AS n_rows
FROM (SELECT * REPLACE (if(isnan(stars), NULL, stars) AS stars) FROM reviews)
WHERE user_id IS NOT NULL AND business_id IS NOT NULL
WINDOW rating AS (PARTITION BY user_id, business_id, stars)
QUALIFY row_number() OVER (rating ORDER BY date NULLS LAST, review_id) = 1
"""


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and distinct businesses per user, and ratings and distinct users per business."""
    return ratings.count_interactions(rated_pairs(spark, data_dir))


INTERACTION_COUNTS_SQL = f"""
WITH {RATED_PAIRS_CTE}
SELECT 'user' AS kind, user_id AS entity_id, count(*) AS n_ratings, count(DISTINCT business_id) AS n_partners
FROM rated_pairs GROUP BY user_id
UNION ALL
SELECT 'business', business_id, count(*), count(DISTINCT user_id) FROM rated_pairs GROUP BY business_id
"""


def filter_min_support(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Keep reviews from users with at least ``min_ratings`` reviews, as a cheap alternative to full k-core pruning."""
    pairs = rated_pairs(spark, data_dir)
    return ratings.filter_by_min_support(pairs, "user_id", min_ratings).select(
        *pairs.columns
    )


FILTER_MIN_SUPPORT_SQL = f"""
WITH {RATED_PAIRS_CTE}
SELECT review_id, user_id, business_id FROM rated_pairs QUALIFY count(*) OVER (PARTITION BY user_id) >= 3
"""


def k_core_ratings(
    spark: SparkSession,
    data_dir: str,
    min_user_ratings: int = MIN_RATINGS,
    min_business_ratings: int = MIN_RATINGS,
    max_rounds: int | None = MAX_ROUNDS,
) -> DataFrame:
    """Return the reviews remaining after k-core pruning of sparse users and businesses. Convergence is logged."""
    return prune_to_k_core(
        rated_pairs(spark, data_dir), min_user_ratings, min_business_ratings, max_rounds
    ).ratings


K_CORE_RATINGS_SQL = f"""
WITH {RATED_PAIRS_CTE}, {build_pruning_ctes("rated_pairs")}
SELECT review_id, user_id, business_id FROM pruned_10
"""


def k_core_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report remaining counts and convergence for each round of k-core pruning on restaurant ratings."""
    pairs = join_restaurants(
        rated_pairs(spark, data_dir), read_table(spark, data_dir, "businesses")
    )
    schema = (
        "round_no int, rows_before bigint, rows_after_users bigint, rows_after bigint, "
        "n_users bigint, n_businesses bigint, converged boolean"
    )
    return create_small_dataframe(
        spark,
        [
            (*round_stats, round_stats.converged)
            for round_stats in prune_to_k_core(pairs).history
        ],
        schema,
    )


_PRUNING_TRACE = " UNION ALL ".join(f"""
    SELECT {i} AS round_no, (SELECT count(*) FROM pruned_{i - 1}) AS rows_before,
        (SELECT count(*) FROM users_{i}) AS rows_after_users, count(*) AS rows_after,
        count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses
    FROM pruned_{i}""" for i in range(1, 11))
K_CORE_ROUNDS_SQL = f"""
WITH {RATED_PAIRS_CTE}, {RESTAURANTS}, {build_pruning_ctes("rated_pairs SEMI JOIN restaurants USING (business_id)")},
trace AS (SELECT *, rows_after = rows_before AS converged FROM ({_PRUNING_TRACE}))
SELECT * FROM trace WHERE round_no <= coalesce((SELECT min(round_no) FROM trace WHERE converged), 10)
"""


def k_core_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fully converged k-core size for several values of k, to help choose a threshold."""
    core_sizes = compute_core_sizes(rated_pairs(spark, data_dir), SWEEP_THRESHOLDS)
    rows = [
        (k, stats.rows_after, stats.n_users, stats.n_businesses)
        for k, stats in core_sizes.items()
    ]
    return create_small_dataframe(
        spark, rows, "k int, n_ratings bigint, n_users bigint, n_businesses bigint"
    )


def encode_rating_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode reviews as a sparse rating matrix using the stored model's integer IDs."""
    id_maps = IdMaps(
        get_latest_per_id(
            read_table(spark, data_dir, "user_vectors"), "user_id", "user_col"
        ).dropna(),
        get_latest_per_id(
            read_table(spark, data_dir, "item_vectors"), "business_id", "item_col"
        ).dropna(),
    )
    valid_ratings = rated_pairs(spark, data_dir, "stars").filter(is_finite("stars"))
    return id_maps.encode(valid_ratings).select(
        "review_id", "user_col", "item_col", "rating"
    )


ENCODE_RATING_IDS_SQL = f"""
WITH {RATED_PAIRS_CTE},
users AS (FROM user_vectors QUALIFY row_no = max(row_no) OVER (PARTITION BY user_id))
SELECT review_id, user_col, item_col, stars::FLOAT AS rating
FROM rated_pairs JOIN users USING (user_id) JOIN item_vectors USING (business_id)
WHERE isfinite(stars) AND user_col IS NOT NULL AND item_col IS NOT NULL
"""


def merge_feedback_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge user feedback from production into the training ratings and deduplicate the result."""
    training_ratings = read_rating_file(spark, data_dir, RATING_FILE_SPLITS.train)
    return merge_feedback(
        training_ratings,
        read_table(spark, data_dir, "prediction_log"),
        scratch_path(spark, "training"),
    ).rows


MERGE_FEEDBACK_RATINGS_SQL = """
SELECT * FROM (
    SELECT user_id, business_id, stars, date, 'stored' AS source FROM rating_files WHERE file_name = 'training'
    UNION ALL
    SELECT user_id, business_id, stars, ts, 'feedback' FROM prediction_log
)
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)
QUALIFY row_number() OVER (PARTITION BY user_id, business_id, stars ORDER BY source DESC, date NULLS LAST) = 1
"""
