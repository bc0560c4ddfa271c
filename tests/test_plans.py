"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from ratingflow.commands import get_available_queries
from tests.support import get_executed_plan

QUERIES = get_available_queries()
RELATIONAL_QUERIES = [
    "city_ratings",
    "counter_rates",
    "dedup_ratings",
    "encode_rating_ids",
    "evaluate_factors",
    "interaction_counts",
    "mean_review_embeddings",
    "restaurant_ratings",
    "review_line_audit",
    "split_report",
    "vector_coverage_by_city",
    "weekly_user_retention",
]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    city_ratings_plan = get_executed_plan(QUERIES["city_ratings"](spark, sample_dir))
    assert "ReadSchema: struct<business_id:string,stars:double>" in city_ratings_plan
    assert "EqualTo(file_name,training)" in get_executed_plan(
        QUERIES["first_rows_extract"](spark, sample_dir)
    )


def test_best_worst_cities_scans_reviews_once(spark, sample_dir):
    assert (
        get_executed_plan(QUERIES["best_worst_cities"](spark, sample_dir)).count(
            "reviews.parquet"
        )
        == 1
    )


def test_vector_strings_are_validated_and_parsed_once(spark, sample_dir):
    plan = get_executed_plan(QUERIES["evaluate_factors"](spark, sample_dir))
    assert plan.count("RLIKE") == plan.count("split(") == 2
