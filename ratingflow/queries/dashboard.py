"""Data quality dashboard queries: table profiles, star ratings and city statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.numbers import is_finite
from ratingflow.operators import profile, rating_stats
from ratingflow.operators.categories import join_restaurants
from ratingflow.operators.ratings import (
    RATING_COLUMNS,
    estimate_active_ids,
    deduplicate_reviews,
)
from ratingflow.operators.splits import RATING_FILE_SPLITS, SEED
from ratingflow.queries.inputs import read_rating_file
from ratingflow.queries.sql_parts import RESTAURANTS
from ratingflow.sources.tables import read_table

PREVIEW_ROWS = 10_000
MAP_POINTS = 1_000

_RESTAURANT_REVIEWS_CTE = f"""{RESTAURANTS},
restaurant_reviews AS (
    SELECT date, city, CASE WHEN isfinite(stars) THEN stars END AS stars
    FROM reviews JOIN restaurants USING (business_id)
)"""
_ROUNDED_PERCENT_EXPR = "round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100"


def _count_restaurant_ratings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Count ratings per restaurant and star value, aggregating before the join to avoid skew from hot keys."""
    rating_counts = rating_stats.count_ratings_by_stars(
        read_table(spark, data_dir, "reviews"), "business_id"
    )
    return join_restaurants(
        rating_counts, read_table(spark, data_dir, "businesses"), *columns
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review column's data type, populated and missing value counts, and size."""
    return profile.describe_columns(read_table(spark, data_dir, "reviews"))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the reviews and in each rating file."""
    # Reviews sharing an id are exact duplicates, so comparing ids is sufficient and avoids shuffling the text.
    review_counts = profile.count_duplicates(
        read_table(spark, data_dir, "reviews").select("review_id")
    )
    source = F.concat(F.lit("file:"), "file_name").alias("source")
    rating_files = read_table(spark, data_dir, "rating_files").select(
        source, *RATING_COLUMNS, "date", "city"
    )
    return profile.count_duplicates(rating_files, "source").unionByName(
        review_counts.withColumn("source", F.lit("reviews"))
    )


PROFILE_DUPLICATES_SQL = """
SELECT *, n_rows - n_distinct AS n_duplicates FROM (
    SELECT 'reviews' AS source, count(*) AS n_rows,
        count(DISTINCT (review_id, user_id, business_id, rating, useful, funny, cool, date, text)) AS n_distinct
    FROM (SELECT *, if(isnan(stars), NULL, stars) AS rating FROM reviews)
    UNION ALL
    SELECT 'file:' || file_name, count(*), count(DISTINCT (user_id, business_id, rating, date, city))
    FROM (SELECT *, if(isnan(stars), NULL, stars) AS rating FROM rating_files) GROUP BY file_name
)
"""


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, mode and variance of restaurant ratings."""
    return rating_stats.star_statistics(_count_restaurant_ratings(spark, data_dir))


RATING_STATISTICS_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT count(stars) AS n_ratings, avg(stars) AS mean_stars,
    (SELECT stars FROM restaurant_reviews GROUP BY stars ORDER BY count(stars) DESC, stars LIMIT 1) AS mode_stars,
    var_samp(stars) AS variance_stars
FROM restaurant_reviews
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of restaurant ratings per star value."""
    return rating_stats.star_distribution(_count_restaurant_ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT stars, count(*) AS n_ratings, {_ROUNDED_PERCENT_EXPR} AS pct
FROM restaurant_reviews WHERE stars IS NOT NULL GROUP BY stars
"""


def rating_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean restaurant rating per month."""
    by_month = read_table(spark, data_dir, "reviews").withColumn(
        "date", F.trunc(F.col("date").cast("date"), "month")
    )
    rating_counts = rating_stats.count_ratings_by_stars(by_month, "business_id", "date")
    return rating_stats.monthly_trend(
        join_restaurants(rating_counts, read_table(spark, data_dir, "businesses"))
    )


RATING_MONTHLY_TREND_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT year(date)::INT AS year, month(date)::INT AS month, year(date) || '-' || month(date) AS year_month,
    count(stars) AS n_ratings, avg(stars) AS mean_stars
FROM restaurant_reviews WHERE date IS NOT NULL GROUP BY ALL
"""


def city_review_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by restaurant review count, with each city's percentage and a top-ten flag."""
    shares = rating_stats.city_shares(
        _count_restaurant_ratings(spark, data_dir, "city")
    )
    return shares.withColumn("top_ten", F.col("rank") <= rating_stats.TOP_CITIES)


CITY_REVIEW_SHARES_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT *, rank <= 10 AS top_ten FROM (
    SELECT city, count(*) AS review_count, {_ROUNDED_PERCENT_EXPR} AS pct,
        (row_number() OVER (ORDER BY count(*) DESC, city))::INT AS rank
    FROM restaurant_reviews WHERE city IS NOT NULL GROUP BY city
)
"""


def city_ratings(
    spark: SparkSession, data_dir: str, min_ratings: int = rating_stats.MIN_CITY_RATINGS
) -> DataFrame:
    """Compute the mean restaurant rating for each city with at least ``min_ratings`` ratings."""
    return rating_stats.city_means(
        _count_restaurant_ratings(spark, data_dir, "city"), min_ratings
    )


CITY_RATINGS_SQL = f"""
WITH {_RESTAURANT_REVIEWS_CTE}
SELECT city, count(stars) AS n_ratings, sum(stars) / count(stars) AS mean_stars
FROM restaurant_reviews WHERE city IS NOT NULL GROUP BY city HAVING count(stars) >= 20
"""


def best_worst_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten cities by mean restaurant rating."""
    return rating_stats.get_best_and_worst_cities(city_ratings(spark, data_dir))


BEST_WORST_CITIES_SQL = f"""
WITH cities AS ({CITY_RATINGS_SQL})
SELECT * FROM (
    SELECT 'best' AS side, (row_number() OVER (ORDER BY mean_stars DESC, city))::INT AS rank, * FROM cities
    UNION ALL
    SELECT 'worst', (row_number() OVER (ORDER BY mean_stars, city))::INT, * FROM cities
) WHERE rank <= 10
"""


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active users and businesses, per year and overall."""
    return estimate_active_ids(read_table(spark, data_dir, "reviews"))


def sample_map_points(
    spark: SparkSession, data_dir: str, n: int = MAP_POINTS, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of rated restaurant reviews with their coordinates, for maps and scatter plots."""
    ratings = deduplicate_reviews(
        read_table(spark, data_dir, "reviews").filter(is_finite("stars")),
        "business_id",
        "stars",
    )
    geocoded_businesses = read_table(spark, data_dir, "businesses").filter(
        is_finite("latitude") & is_finite("longitude")
    )
    points = join_restaurants(ratings, geocoded_businesses, "latitude", "longitude")
    return profile.sample_rows(
        points.select("review_id", "latitude", "longitude", "stars"),
        "review_id",
        n,
        seed,
    )


def first_rows_extract(
    spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows of the training file as a preview."""
    train_df = profile.nans_to_nulls(
        read_rating_file(spark, data_dir, RATING_FILE_SPLITS.train)
    )
    return profile.first_rows(train_df, "row_no", n).select(
        "row_no", "position", *RATING_COLUMNS, "date", "city"
    )


FIRST_ROWS_EXTRACT_SQL = """
SELECT row_no, (row_number() OVER (ORDER BY row_no))::INT AS position,
    user_id, business_id, if(isnan(stars), NULL, stars) AS stars, date, city
FROM rating_files WHERE file_name = 'training' ORDER BY row_no LIMIT 10000
"""


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per (useful votes, stars) pair for the scatter plot."""
    return profile.count_points(
        read_table(spark, data_dir, "reviews"), "useful", "stars"
    )


SCATTER_POINTS_SQL = """
SELECT useful::DOUBLE AS x, stars AS y, count(*) AS n_rows FROM reviews
WHERE useful IS NOT NULL AND isfinite(stars) GROUP BY ALL
"""
