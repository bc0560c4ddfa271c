"""Tests for rating cleanup, ID indexing and category encoding."""

from datetime import datetime
from math import nan

import pytest

from ratingflow.errors import InputError
from ratingflow.operators import categories, ratings
from tests.support import collect_sorted_rows

RATINGS_SCHEMA = (
    "key int, user_id string, business_id string, stars double, date timestamp_ntz"
)


@pytest.fixture
def businesses(table):
    labels = [
        "Restaurants, Pizza, Bars",
        "Restaurants, Pizza",
        "Food, Food",
        "Pizza, Bars",
        None,
    ]
    return table("business_id int, categories string", *enumerate(labels))


def test_builds_vocabulary_and_multi_hot_flags(businesses):
    vocabulary_df = categories.build_vocabulary(businesses, min_count=2)
    assert collect_sorted_rows(vocabulary_df) == [("Food", 0, 2), ("Pizza", 1, 2)]
    flags_df = categories.index_categories(businesses, vocabulary_df).select(
        "business_id", categories.multi_hot(2)
    )
    assert [row[1] for row in collect_sorted_rows(flags_df)] == [
        [0, 1],
        [0, 1],
        [1, 0],
        [0, 1],
        [0, 0],
    ]


def test_empty_vocabulary_produces_empty_flags(businesses):
    indexed_df = categories.index_categories(
        businesses, categories.build_vocabulary(businesses)
    )
    assert (
        collect_sorted_rows(indexed_df.select(categories.multi_hot(0))) == [([],)] * 5
    )


def test_multi_hot_handles_boundary_and_adjacent_indices(table):
    index_lists = [[], [0], [4], [1, 2], [0, 1, 2, 3, 4]]
    flags = (
        table("category_idxs array<int>", *zip(index_lists))
        .select(categories.multi_hot(5))
        .collect()
    )
    assert [row[0] for row in flags] == [
        [int(idx in idxs) for idx in range(5)] for idxs in index_lists
    ]


def test_duplicate_model_label_maps_to_both_indices(spark, businesses):
    vocabulary_df = categories.vocabulary_from_labels(spark, ["Bars", None, "Bars"])
    assert collect_sorted_rows(categories.index_categories(businesses, vocabulary_df))[
        0
    ] == (0, [0, 2])


def test_vocabulary_has_no_size_limit(spark):
    businesses_df = spark.range(50_001).selectExpr(
        "string(id) AS business_id", "concat('Food ', id) AS categories"
    )
    assert len(categories.vocabulary_labels(businesses_df, min_count=1)) == 50_001


def test_deduplication_keeps_earliest_rating(table):
    day = datetime(2020, 1, 1)
    rows = [
        (1, "u", "b", 5.0, None),
        (3, "u", "b", 5.0, day),
        (2, "u", "b", 5.0, day),
        (4, "u", "b", 4.0, None),
    ]
    deduped_df = ratings.deduplicate_ratings(table(RATINGS_SCHEMA, *rows), "key")
    assert collect_sorted_rows(deduped_df, "key", "n_rows") == [(2, 3), (4, 1)]
    assert collect_sorted_rows(
        ratings.deduplicate_ratings(deduped_df.drop("n_rows"), "key"), "key", "n_rows"
    ) == [(2, 1), (4, 1)]


def test_deduplication_error_names_missing_key_column(table):
    with pytest.raises(InputError, match="stars"):
        ratings.deduplicate_ratings(table(RATINGS_SCHEMA).drop("stars"), "key")


def test_unions_sources_by_name_and_normalizes_types(table, caplog):
    first_df = table(
        "city string, stars int, business_id int, user_id string", ("Here", 4, 7, "u")
    )
    second_df = table(
        "user_id string, business_id string, stars float, votes int", ("v", "b", nan, 2)
    )
    assert collect_sorted_rows(ratings.union_ratings([first_df, second_df])) == [
        ("u", "7", 4.0, "Here", None),
        ("v", "b", None, None, 2),
    ]
    assert "city, votes" in caplog.text
