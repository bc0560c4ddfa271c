"""Tests that task failures and retries do not affect metrics or results."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.k_core import prune_to_k_core
from ratingflow.operators.ordering import add_row_numbers
from ratingflow.operators.splits import split_to_exact_sizes
from ratingflow.sources.scratch import (
    checkpoint,
    materialize_with_metrics,
    run_with_metrics,
)
from ratingflow.sources.tables import read_table, stream_table
from ratingflow.streaming.request_metrics import error_rate
from ratingflow.streaming.sinks import start_upsert_stream
from tests import brute_force
from tests.support import collect_sorted_rows


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_once, df.schema)


def test_write_metrics_count_each_row_once(spark):
    materialized_df, write_metrics = materialize_with_metrics(
        inject_task_failures(spark.range(1000)), "numbers", total=F.sum("id")
    )
    checkpointed_df, checkpoint_metrics = run_with_metrics(
        inject_task_failures(spark.range(1000)), checkpoint, total=F.sum("id")
    )
    assert write_metrics == checkpoint_metrics == {"rows": 1000, "total": 499_500}
    assert materialized_df.count() == checkpointed_df.count() == 1000


def test_retries_do_not_affect_row_numbers_or_splits(spark):
    df = spark.range(1000)
    numbered_df = add_row_numbers(
        inject_task_failures(df), [], ["id"], max_group_rows=50
    )
    assert collect_sorted_rows(numbered_df, "id", "position") == [
        (i, i + 1) for i in range(1000)
    ]
    assert collect_sorted_rows(
        split_to_exact_sizes(inject_task_failures(df), "id")
    ) == collect_sorted_rows(split_to_exact_sizes(df, "id"))


def test_retries_do_not_affect_k_core_pruning(table):
    pairs = [(f"u{i * i % 37}", f"b{i % 23}") for i in range(80)]
    pruned = prune_to_k_core(
        inject_task_failures(table("user_id string, business_id string", *pairs)),
        max_rounds=2,
    )
    assert pruned.history == brute_force.prune(pairs, 3, 3, 2)[1]


def test_stream_discards_state_from_failed_tasks(spark, sample_dir, tmp_path):
    rates_df = inject_task_failures(
        error_rate(stream_table(spark, sample_dir, "request_log"))
    )
    expected = collect_sorted_rows(
        error_rate(read_table(spark, sample_dir, "request_log"))
    )
    assert (
        collect_sorted_rows(
            start_upsert_stream(rates_df, ["window_start"], str(tmp_path)).result()
        )
        == expected
    )
