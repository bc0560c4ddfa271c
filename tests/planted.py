"""Synthetic ratings with a low-rank structure that a model should be able to recover."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from ratingflow.models.training import TrainingSettings
from ratingflow.sources.tables import create_small_dataframe

QUICK_TRAINING = TrainingSettings(hidden=(16, 8), epochs=5, learning_rate=0.02)


def make_synthetic_ratings(spark: SparkSession, n_rows: int = 6000) -> DataFrame:
    """Generate ratings for 200 users and 100 businesses in three splits, with a third of the rows on one business."""
    rng = np.random.default_rng(0)
    true_ratings = rng.random((200, 3)) @ rng.random((3, 100))
    true_ratings = 1 + 4 * true_ratings / true_ratings.max()
    file_names = ["training"] * 8 + ["validation", "production"]
    rows = []
    for i in range(n_rows):
        user = rng.integers(200)
        business = 0 if i % 3 == 0 else rng.integers(100)
        date = datetime(2020, 1, 1) + timedelta(hours=i)
        rows.append(
            (
                i,
                file_names[i % 10],
                f"u{user}",
                f"b{business}",
                true_ratings[user, business],
                date,
            )
        )
    schema = "row_no bigint, file_name string, user_id string, business_id string, stars double, date timestamp_ntz"
    return create_small_dataframe(spark, rows, schema)


def make_synthetic_businesses(spark: SparkSession) -> DataFrame:
    """Generate the businesses referenced by ``make_synthetic_ratings``, split across two cities."""
    rows = [
        (f"b{i}", ("North", "South")[i % 2], f"Food, Style {i % 4}") for i in range(100)
    ]
    return create_small_dataframe(
        spark, rows, "business_id string, city string, categories string"
    )
