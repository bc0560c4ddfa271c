"""Data quality, coverage and prediction queries for stored latent vectors and review embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.numbers import is_finite
from ratingflow.operators.categories import restaurants
from ratingflow.operators.embeddings import mean_embeddings
from ratingflow.operators.evaluation import error_metrics
from ratingflow.operators.rating_stats import count_ratings_by_stars
from ratingflow.operators.ratings import (
    ID_COLUMNS,
    PAIR_COLUMNS,
    RATING_COLUMNS,
    deduplicate_reviews,
)
from ratingflow.operators.splits import RATING_FILE_SPLITS
from ratingflow.operators.vector_tables import summarize_export_health, vector_coverage
from ratingflow.plans.recommending import predict_reviews
from ratingflow.queries.inputs import (
    read_rating_file,
    load_stored_factors,
    load_training_features,
    load_vector_exports,
)
from ratingflow.queries.sql_parts import (
    DOT_PRODUCT_EXPR,
    ERROR_METRIC_EXPRS,
    RESTAURANTS,
    STORED_FACTORS_CTE,
    VOCABULARY_CTE,
    build_padded_vectors_sql,
    build_valid_vectors_sql,
)
from ratingflow.sources.tables import read_table


def vector_store_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid row counts, distinct ID counts and dimension consistency for both vector exports."""
    user_health, business_health = (
        summarize_export_health(export_df, id_column).select(
            F.lit(kind).alias("kind"), "*"
        )
        for export_df, (kind, id_column) in zip(
            load_vector_exports(spark, data_dir), ID_COLUMNS.items()
        )
    )
    return user_health.unionByName(business_health)


VECTOR_STORE_HEALTH_SQL = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, (SELECT count(*) FROM {table}) AS n_rows, count(*) AS n_valid,
        count(DISTINCT {kind}_id) AS n_ids, min(len(vector))::INT AS min_width, max(len(vector))::INT AS max_width,
        count(DISTINCT len(vector)) = 1 AS uniform
    FROM {build_valid_vectors_sql(table, f"{kind}_id")}"""
    for kind, table in (("user", "user_vectors"), ("business", "item_vectors"))
)


def vector_coverage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restaurant reviews per city that have a valid user vector, business vector or both."""
    reviews = deduplicate_reviews(read_table(spark, data_dir, "reviews"), *PAIR_COLUMNS)
    restaurant_cities = restaurants(read_table(spark, data_dir, "businesses")).select(
        "business_id", "city"
    )
    return vector_coverage(
        reviews, restaurant_cities, load_stored_factors(spark, data_dir)
    )


VECTOR_COVERAGE_BY_CITY_SQL = f"""
WITH {RESTAURANTS}, {STORED_FACTORS_CTE}
SELECT city, count(*) AS n_reviews, count(user_vector) AS n_user_vector, count(item_vector) AS n_item_vector,
    count(user_vector) FILTER (item_vector IS NOT NULL) AS n_both, n_both / n_reviews AS coverage
FROM (SELECT DISTINCT review_id, user_id, business_id FROM reviews) JOIN restaurants USING (business_id)
LEFT JOIN user_factors USING (user_id) LEFT JOIN item_factors USING (business_id)
WHERE city IS NOT NULL GROUP BY city
"""


def predict_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's rating from the stored factors and report how many reviews are missing a vector."""
    reviews = deduplicate_reviews(read_table(spark, data_dir, "reviews"), *PAIR_COLUMNS)
    return predict_reviews(reviews, load_stored_factors(spark, data_dir)).rows


PREDICT_FROM_FACTORS_SQL = f"""
WITH {STORED_FACTORS_CTE}
SELECT DISTINCT review_id, user_id, business_id, {DOT_PRODUCT_EXPR} AS prediction
FROM reviews JOIN user_factors USING (user_id) JOIN item_factors USING (business_id)
"""


def evaluate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error metrics for the stored factors on each rating file."""
    rating_counts = count_ratings_by_stars(
        read_table(spark, data_dir, "rating_files"), "file_name", *PAIR_COLUMNS
    )
    n_scored, *metric_exprs = error_metrics(weight="weight")
    predictions = load_stored_factors(spark, data_dir).predict(rating_counts)
    return predictions.groupBy("file_name").agg(
        n_scored, (F.sum("weight") - n_scored).alias("n_dropped"), *metric_exprs
    )


EVALUATE_FACTORS_SQL = f"""
WITH {STORED_FACTORS_CTE}
SELECT file_name, count(truth) AS n_scored, count(*) - count(truth) AS n_dropped, {ERROR_METRIC_EXPRS}
FROM (
    SELECT file_name, {DOT_PRODUCT_EXPR} AS prediction,
        CASE WHEN isfinite(stars) AND prediction IS NOT NULL THEN stars END AS truth
    FROM rating_files LEFT JOIN user_factors USING (user_id) LEFT JOIN item_factors USING (business_id)
) GROUP BY file_name
"""


def assemble_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the network's dense feature vector and label for each training rating."""
    ratings = (
        read_rating_file(spark, data_dir, RATING_FILE_SPLITS.train)
        .filter(is_finite("stars"))
        .select("row_no", *RATING_COLUMNS)
    )
    feature_matrix = load_training_features(spark, data_dir).matrix(ratings)
    return feature_matrix.select(
        "row_no", "features", F.col("stars").cast("float").alias("label")
    )


ASSEMBLE_FEATURE_MATRIX_SQL = f"""
WITH {VOCABULARY_CTE},
users AS (SELECT user_id, arg_max(components, row_no) AS user_part FROM {build_padded_vectors_sql("user_vectors")} GROUP BY ALL),
items AS (SELECT business_id, components AS item_part FROM {build_padded_vectors_sql("item_vectors")})
SELECT row_no,
    [coalesce(try_cast(x AS FLOAT), sign(x) * 'inf'::FLOAT) FOR x IN
        list_resize(coalesce(flags, []), (SELECT count(*) FROM vocabulary), 0)
        || list_resize(coalesce(user_part, []), (SELECT coalesce(max(len(user_part)), 0) FROM users), 0)
        || list_resize(coalesce(item_part, []), (SELECT coalesce(max(len(item_part)), 0) FROM items), 0)
    ] AS features,
    stars::FLOAT AS label
FROM rating_files LEFT JOIN flagged USING (business_id)
LEFT JOIN users USING (user_id) LEFT JOIN items USING (business_id)
WHERE file_name = 'training' AND isfinite(stars)
"""


def mean_review_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review embedding for each user and each business."""
    return mean_embeddings(read_table(spark, data_dir, "review_embeddings"))


MEAN_REVIEW_EMBEDDINGS_SQL = """
WITH complete AS (
    SELECT DISTINCT review_id, user_id, business_id, embedding FROM review_embeddings
    WHERE len(embedding) = 128 AND len([x FOR x IN embedding IF isfinite(x)]) = 128
),
attributed AS (
    SELECT unnest(['user', 'business']) AS kind, unnest([user_id, business_id]) AS entity_id, embedding FROM complete
),
means AS (
    SELECT kind, entity_id, i, count(*) AS n_reviews, avg(x::DOUBLE) AS mean
    FROM (SELECT kind, entity_id, unnest(range(128)) AS i, unnest(embedding) AS x FROM attributed) GROUP BY ALL
)
SELECT kind, entity_id, n_reviews, list(mean ORDER BY i) AS mean_embedding FROM means GROUP BY ALL
"""
