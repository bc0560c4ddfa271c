"""Results must be unaffected when executor loss removes shuffle files and cached blocks."""

from dataclasses import replace

import pytest
from pyspark.sql import SparkSession
from ratingflow.operators import k_core
from ratingflow.operators.ordering import add_row_numbers
from ratingflow.sources.scratch import materialize
from tests import brute_force
from tests.support import collect_sorted_rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Remove all shuffle outputs and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        spark_env.blockManager().master().removeRdd(cached_rdd.id(), True)


@pytest.fixture
def lose_data_after(spark, monkeypatch):
    """Return a helper that patches a module's function to simulate executor loss after each call."""

    def patch_function(module, name: str) -> None:
        original = getattr(module, name)

        def call_with_executor_loss(*args, **kwargs):
            result = original(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        monkeypatch.setattr(module, name, call_with_executor_loss)

    return patch_function


def test_row_numbers_are_stable_after_executor_loss(spark):
    numbered_df = add_row_numbers(spark.range(1000), [], ["id"], max_group_rows=50)
    rows_before = collect_sorted_rows(numbered_df)
    simulate_executor_loss(spark)
    assert (
        collect_sorted_rows(numbered_df)
        == rows_before
        == [(i, i + 1, 1000) for i in range(1000)]
    )


def test_pruning_resumes_from_last_checkpoint(table, lose_data_after):
    pairs = [(f"u{i * i % 37}", f"b{i % 23}") for i in range(80)]
    lose_data_after(k_core, "checkpoint")
    pruned = k_core.prune_to_k_core(
        table("user_id string, business_id string", *pairs), 4, 3, max_rounds=2
    )
    expected_rows, expected_history = brute_force.prune(pairs, 4, 3, 2)
    assert (collect_sorted_rows(pruned.ratings), pruned.history) == (
        sorted(expected_rows),
        expected_history,
    )
