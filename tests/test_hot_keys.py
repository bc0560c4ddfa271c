"""Data skew tests: when one key has a third of all rows, results must stay exact and its rows must span multiple tasks."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from ratingflow.joins import (
    broadcast_if_small,
    flag_matching_keys,
    lookup_join,
    skew_lookup_join,
)
from ratingflow.operators.ordering import add_row_numbers, add_running_totals
from tests.support import get_executed_plan, collect_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(table):
    rng = random.Random(1)
    keys = ["hot"] * 300 + ["warm"] * 120 + [f"cold {i % 100}" for i in range(480)]
    rows = [
        (key, rng.choice([None, 1, 2]), serial, rng.randrange(9))
        for serial, key in enumerate(keys)
    ]
    return rows, table(
        "key string, day int, serial int, weight int", *rows
    ).repartition(5)


@pytest.mark.parametrize("max_group_rows", [40, 500, 10_000])
def test_running_totals_are_exact_for_any_group_size_limit(skewed, max_group_rows):
    rows, df = skewed
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (r[0], r[1] or 9, -r[2])), key=lambda r: r[0]
    ):
        serials, weights = zip(*(row[2:] for row in group))
        expected += [
            (serial, running_total, sum(weights))
            for serial, running_total in zip(serials, accumulate(weights))
        ]
    order_by = [F.asc_nulls_last("day"), F.desc("serial")]
    totals_df = add_running_totals(
        df, ["key"], order_by, {"weight": F.col("weight")}, max_group_rows
    )
    assert collect_sorted_rows(
        totals_df, "serial", "weight_upto", "weight_total"
    ) == sorted(expected)


def test_global_row_numbering_uses_multiple_partitions(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows, df = skewed
    numbered_df = add_row_numbers(df, [], ["serial"], max_group_rows=40)
    assert collect_sorted_rows(numbered_df, "serial", "position", "n") == [
        (i, i + 1, len(rows)) for i in range(len(rows))
    ]
    rows_per_partition = Counter(
        row.task
        for row in numbered_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) < len(rows) / 3


def test_hot_key_is_ranked_across_multiple_partitions(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = add_row_numbers(skewed[1], ["key"], ["serial"], max_group_rows=20)
    assignments = collect_sorted_rows(
        numbered_df.withColumn("task", F.spark_partition_id()),
        "key",
        "task",
        "position",
    )
    assert (
        len({partition_id for key, partition_id, _ in assignments if key == "hot"}) >= 4
    )


def test_isolating_hot_keys_avoids_shuffle_joins(skewed, configure):
    configure(NO_BROADCAST_CONF)
    plan = get_executed_plan(
        add_row_numbers(skewed[1], ["key"], ["serial"], max_group_rows=20)
    )
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_hot_key_when_joining_to_aggregate(spark, configure, how):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "md5(string(id)) AS x"
    )
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), "key", how)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(F.struct(*joined_df.columns)))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_distributes_hot_key_without_aqe(spark, configure, how):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    facts_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 999, 1)) AS key", "id"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    original_conf = spark.conf.getAll
    joined_df = skew_lookup_join(facts_df, lookup_df, "key", how, hot_key_rows=100)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lookup_join(facts_df, lookup_df, "key", how)
    )
    hot_rows_per_partition = Counter(
        partition_id
        for key, partition_id in joined_df.select(
            "key", F.spark_partition_id()
        ).collect()
        if key == 0
    )
    assert max(hot_rows_per_partition.values(), default=0) < 1000
    assert spark.conf.getAll == original_conf


def test_broadcasts_only_tables_within_size_limit(spark, configure):
    configure(NO_BROADCAST_CONF)
    lookup_dfs = [
        broadcast_if_small(spark.range(5), size, limit=100) for size in (100, 101)
    ]
    plans = [
        get_executed_plan(lookup_join(spark.range(9), lookup_df, "id"))
        for lookup_df in lookup_dfs
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_null_key_never_matches(table):
    keys_df = table("key string", ("a",), ("a",), (None,))
    flagged_df = flag_matching_keys(
        table("key string", ("a",), ("b",), (None,)), keys_df, "listed"
    )
    assert collect_sorted_rows(flagged_df) == [(None, False), ("a", True), ("b", False)]
