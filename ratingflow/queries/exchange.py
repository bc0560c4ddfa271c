"""Queries that export tables as CSV for downstream stages and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.profile import nans_to_nulls
from ratingflow.sources.csv_files import (
    check_inferred_types,
    read_csv_inferred,
    write_csv,
)
from ratingflow.sources.exports import read_embeddings, write_embeddings
from ratingflow.sources.scratch import scratch_path
from ratingflow.sources.tables import read_table


def exchange_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the reviews through CSV with schema inference. Empty strings and NaN become null."""
    reviews = read_table(spark, data_dir, "reviews")
    path = scratch_path(spark, "reviews-csv")
    string_columns = [
        name for name, data_type in reviews.dtypes if data_type == "string"
    ]
    write_csv(
        nans_to_nulls(reviews).withColumns(
            {name: F.nullif(name, F.lit("")) for name in string_columns}
        ),
        path,
    )
    return check_inferred_types(
        read_csv_inferred(spark, path, string_columns), reviews.schema
    )


EXCHANGE_REVIEWS_CSV_SQL = """
SELECT nullif(review_id, '') AS review_id, nullif(user_id, '') AS user_id, nullif(business_id, '') AS business_id,
    if(isnan(stars), NULL, stars) AS stars, useful, funny, cool, date, nullif(text, '') AS text
FROM reviews
"""


def export_embeddings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the review embeddings through CSV, serializing vectors as bracketed lists."""
    path = scratch_path(spark, "embeddings-csv")
    write_embeddings(read_table(spark, data_dir, "review_embeddings"), path)
    return read_embeddings(spark, path)


EXPORT_EMBEDDINGS_CSV_SQL = "SELECT review_id, user_id, business_id, date, stars, embedding FROM review_embeddings"
