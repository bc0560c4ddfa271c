"""Restaurant and category queries."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.functions.numbers import nan_to_null
from ratingflow.functions.text import category_tokens
from ratingflow.operators import categories
from ratingflow.operators.ratings import PAIR_COLUMNS, deduplicate_reviews
from ratingflow.queries.sql_parts import RESTAURANTS, VOCABULARY_CTE
from ratingflow.sources.exports import write_vocabulary
from ratingflow.sources.scratch import scratch_path
from ratingflow.sources.tables import read_table


def select_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurants with their city and category tokens."""
    restaurants = categories.restaurants(read_table(spark, data_dir, "businesses"))
    return restaurants.select(
        "business_id", "city", category_tokens("categories").alias("tokens")
    )


SELECT_RESTAURANTS_SQL = (
    f"WITH {RESTAURANTS} SELECT business_id, city, tokens FROM restaurants"
)


def restaurant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated restaurant reviews with the restaurant's city, excluding the review text."""
    reviews = read_table(spark, data_dir, "reviews").withColumn(
        "rating", nan_to_null("stars")
    )
    ratings = deduplicate_reviews(reviews, *PAIR_COLUMNS, "rating", "date")
    with_city = categories.join_restaurants(
        ratings, read_table(spark, data_dir, "businesses"), "city"
    )
    return with_city.select(*ratings.columns, "city")


RESTAURANT_RATINGS_SQL = f"""
WITH {RESTAURANTS}
SELECT DISTINCT review_id, user_id, business_id, if(isnan(stars), NULL, stars) AS rating, date, city
FROM reviews JOIN restaurants USING (business_id)
"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed vocabulary of frequent restaurant categories, and also write it as a JSON object."""
    businesses = read_table(spark, data_dir, "businesses")
    path = scratch_path(spark, "category-metadata")
    vocabulary = categories.build_vocabulary(businesses)
    write_vocabulary(vocabulary, path)
    return vocabulary


CATEGORY_VOCABULARY_SQL = (
    f"WITH {VOCABULARY_CTE} SELECT category, idx, freq FROM vocabulary"
)


def category_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each restaurant's categories using the vocabulary."""
    businesses = read_table(spark, data_dir, "businesses")
    vocabulary = categories.build_vocabulary(businesses)
    indexed = categories.index_categories(
        categories.restaurants(businesses), vocabulary
    )
    return indexed.select(
        "business_id", categories.multi_hot(vocabulary.count()).alias("flags")
    )


CATEGORY_MULTI_HOT_SQL = f"WITH {VOCABULARY_CTE} SELECT business_id, flags FROM flagged"
