"""Tests for split sizes, chronological ordering and reproducibility of random splits."""

from collections import Counter
from datetime import datetime, timedelta
from math import ceil, sqrt

import pytest
from pyspark.sql import functions as F

from ratingflow.functions.numbers import shuffle_key
from ratingflow.operators import splits
from ratingflow.queries import splits as queries
from tests.support import collect_sorted_rows

# Maps a user's row count to the expected chronological, cumulative chronological and random split sizes.
EXPECTED_SPLIT_SIZES = {
    1: ((0, 0, 0), (0, 0, 0), (0, 0, 1)),
    2: ((0, 0, 0), (0, 0, 0), (1, 0, 1)),
    3: ((1, 1, 1), (2, 0, 1), (1, 1, 1)),
    5: ((3, 1, 1), (3, 1, 1), (3, 1, 1)),
    8: ((4, 1, 3), (5, 1, 2), (4, 2, 2)),
    14: ((8, 2, 4), (9, 2, 3), (8, 3, 3)),
    90: ((54, 18, 18), (62, 14, 14), (54, 18, 18)),
}
PER_USER_SPLITTERS = [
    splits.split_by_time,
    splits.split_by_time_cumulative,
    splits.split_each_user_at_random,
]


@pytest.fixture
def histories(table):
    rows = [
        (f"{n}/{i}", n, datetime(2020, 1, 1) + timedelta(days=i))
        for n in EXPECTED_SPLIT_SIZES
        for i in range(n)
    ]
    return table("key string, user_id int, date timestamp_ntz", *rows)


@pytest.mark.parametrize("split", PER_USER_SPLITTERS)
def test_split_sizes_per_user(histories, split):
    counts = Counter(collect_sorted_rows(split(histories, "key"), "user_id", "split"))
    for n, expected in EXPECTED_SPLIT_SIZES.items():
        assert (
            tuple(counts[n, name] for name in splits.SPLITS)
            == expected[PER_USER_SPLITTERS.index(split)]
        )


def test_time_split_sorts_null_dates_last_and_breaks_ties_by_key(table):
    early = datetime(2020, 1, 1)
    late = datetime(2021, 1, 1)
    rows = [("a", "u", None), ("c", "u", late), ("B", "u", late), ("z", "u", early)]
    split_df = splits.split_by_time(
        table("key string, user_id string, date timestamp_ntz", *rows), "key"
    )
    assert collect_sorted_rows(split_df, "position", "key") == [
        (1, "z"),
        (2, "B"),
        (3, "c"),
        (4, "a"),
    ]


def test_rejects_fractions_that_leave_test_split_empty(histories):
    with pytest.raises(ValueError):
        splits.split_by_time(histories, "key", train_share=0.8, validation_share=0.2)


@pytest.mark.parametrize(
    "split",
    [PER_USER_SPLITTERS[2], splits.hold_out_at_random, splits.split_to_exact_sizes],
)
def test_random_splits_depend_on_seed_not_row_order(histories, split):
    baseline = collect_sorted_rows(split(histories, "key"), "key", "split")
    assert (
        collect_sorted_rows(
            split(histories.orderBy(F.desc("key")).repartition(3), "key"),
            "key",
            "split",
        )
        == baseline
    )
    assert (
        collect_sorted_rows(split(histories, "key", seed=7), "key", "split") != baseline
    )


@pytest.mark.parametrize("n", [0, 1, 11, 300_000])
def test_exact_split_matches_slices_of_global_sort(spark, n):
    split_df = splits.split_to_exact_sizes(spark.range(n), "id").orderBy(
        shuffle_key("id", splits.SEED)
    )
    n_holdout = ceil(0.3 * n)
    expected = (
        ["train"] * (n - n_holdout)
        + ["validation"] * (n_holdout // 2)
        + ["test"] * ceil(n_holdout / 2)
    )
    assert split_df.toArrow()["split"].to_pylist() == expected


def test_marks_warm_rows_by_business_or_both_ids(table):
    rows = [("u1", "b1", "train"), ("u1", "b2", "test"), ("u2", "b1", "test")]
    split_df = table("user_id string, business_id string, split string", *rows)
    for id_cols, expected in (
        (["business_id"], [True, False, True]),
        (["user_id", "business_id"], [True, False, False]),
    ):
        marked_df = splits.mark_warm_rows(split_df, id_cols).orderBy(
            "user_id", "business_id"
        )
        assert [row.kept for row in marked_df.collect()] == expected


def test_per_user_random_query(spark, odd_dir):
    rows = queries.split_per_user_random(spark, odd_dir).collect()
    split_counts = Counter((row.user_id, row.split) for row in rows)
    user_counts = Counter(row.user_id for row in rows)
    assert all(row.n == user_counts[row.user_id] for row in rows)
    for user, n in user_counts.items():
        assert (split_counts[user, "train"], split_counts[user, "test"]) == (
            n * 6 // 10,
            n - n * 8 // 10,
        )


def test_holdout_query(spark, odd_dir):
    rows = queries.split_random_holdout(spark, odd_dir).collect()
    train_rows = [row for row in rows if row.split == "train"]
    train_users = {row.user_id for row in train_rows}
    train_businesses = {row.business_id for row in train_rows}
    assert abs(len(train_rows) - 0.8 * len(rows)) <= 2 * sqrt(len(rows)) + 1
    assert all(
        row.kept == (row.user_id in train_users and row.business_id in train_businesses)
        for row in rows
    )


def test_exact_sizes_query_counts_duplicates_once(spark, odd_dir):
    rows = collect_sorted_rows(queries.split_exact_sizes(spark, odd_dir))
    assert len(rows) == len(dict(rows))
    assert Counter(dict(rows).values())["train"] == len(rows) - ceil(0.3 * len(rows))
