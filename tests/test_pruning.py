"""Tests for k-core pruning against a brute-force reference implementation."""

import random

import pytest

from ratingflow.operators.k_core import compute_core_sizes, prune_to_k_core
from ratingflow.queries.ratings import k_core_threshold_sweep
from tests import brute_force
from tests.support import collect_sorted_rows, run_sql

SCHEMA = "serial int, user_id string, business_id string"


def make_sparse_graph(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (i, f"u{rng.randrange(50)}", "hot" if i % 3 == 0 else f"b{rng.randrange(45)}")
        for i in range(180)
    ]


def test_pruning_cascades_from_business_to_user(table, caplog):
    pairs = [(f"u{u}", f"b{b}") for u in (1, 2, 3) for b in (1, 2, 3)]
    pairs += [
        ("u4", "b1"),
        ("u4", "b2"),
        ("u4", "b4"),
        ("u5", "b4"),
        (None, "b1"),
        ("u1", None),
    ]
    ratings_df = table("user_id string, business_id string", *pairs)
    pruned = prune_to_k_core(ratings_df)
    assert [(step.rows_before, step.rows_after) for step in pruned.history] == [
        (13, 11),
        (11, 9),
        (9, 9),
    ]
    assert pruned.converged and collect_sorted_rows(pruned.ratings) == pairs[:9]

    partially_pruned = prune_to_k_core(ratings_df, max_rounds=1)
    assert partially_pruned.ratings.count() == 11 and not partially_pruned.converged
    assert "before converging" in caplog.text


@pytest.mark.parametrize(
    ("seed", "min_user", "min_business", "limit"),
    [(1, 3, 3, None), (2, 1, 4, 10), (3, 4, 2, 2)],
)
def test_rows_and_history_match_brute_force(table, seed, min_user, min_business, limit):
    rows = make_sparse_graph(seed)
    pruned = prune_to_k_core(table(SCHEMA, *rows), min_user, min_business, limit)
    assert (collect_sorted_rows(pruned.ratings), pruned.history) == brute_force.prune(
        rows, min_user, min_business, limit
    )


def test_pruning_matches_brute_force_with_broadcast_disabled(table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = make_sparse_graph(4)
    pruned = prune_to_k_core(table(SCHEMA, *rows), max_broadcast_bytes=-1)
    assert (collect_sorted_rows(pruned.ratings), pruned.history) == brute_force.prune(
        rows, 3, 3, 10
    )


def test_prunes_popular_business_with_only_single_rating_users(table):
    pruned = prune_to_k_core(table(SCHEMA, *((i, f"u{i}", "hot") for i in range(100))))
    assert pruned.history == [(1, 100, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0)]


def test_computes_core_sizes_for_multiple_thresholds(table):
    rows = make_sparse_graph(5)
    expected = {k: brute_force.prune(rows, k, k, None)[1][-1] for k in (1, 2, 3, 50)}
    assert compute_core_sizes(table(SCHEMA, *rows), list(expected)) == expected


def test_threshold_sweep_runs_to_convergence(spark, odd_dir):
    pairs_sql = "SELECT DISTINCT review_id, user_id, business_id FROM reviews WHERE user_id || business_id IS NOT NULL"
    histories = {
        k: brute_force.prune(run_sql(odd_dir, pairs_sql)[1], k, k, None)[1]
        for k in (2, 3, 5, 10, 20)
    }
    assert len(histories[3]) > 10
    assert collect_sorted_rows(k_core_threshold_sweep(spark, odd_dir)) == [
        (k, *steps[-1][3:]) for k, steps in histories.items()
    ]
