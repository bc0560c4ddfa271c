"""Tests for the k-d tree and document sharding."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ratingflow.llm import kd_tree
from ratingflow.llm.queries import N_SHARDS, document_shards
from ratingflow.llm.sharding import assign_shards, write_shards
from tests.llm.texts import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows


def bytes_by_shard(sharded_df):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous."""
    doc_sizes_by_shard = defaultdict(list)
    for shard, slot, size in collect_sorted_rows(sharded_df, "shard", "slot", "size"):
        assert slot == len(doc_sizes_by_shard[shard])
        doc_sizes_by_shard[shard].append(size)
    return {shard: sum(sizes) for shard, sizes in doc_sizes_by_shard.items()}


def compute_sizes_and_checksums(rows):
    return [
        (doc_id, len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
        for doc_id, text in rows
    ]


def test_kd_tree_matches_sort_based_reference(table, monkeypatch):
    def build_reference_leaves(indices, n_leaves):
        if n_leaves == 1:
            return [sorted(indices)]
        sorted_indices = indices[
            np.argsort(points[indices, np.ptp(points[indices], axis=0).argmax()])
        ]
        cumulative_weights = np.cumsum(weights[sorted_indices])
        n_left = (n_leaves + 1) // 2
        split_index = (
            np.abs(
                cumulative_weights - cumulative_weights[-1] * n_left / n_leaves
            ).argmin()
            + 1
        )
        return build_reference_leaves(
            sorted_indices[:split_index], n_left
        ) + build_reference_leaves(sorted_indices[split_index:], n_leaves - n_left)

    rng = np.random.default_rng(0)
    points = rng.integers(0, [2**61, 2**60, 3 * 2**59], (900, 3))
    weights = rng.integers(1, 10**6, 900)
    monkeypatch.setattr(kd_tree, "CELLS_PER_PASS", 64)
    points_df = table(
        "coordinates array<bigint>, weight bigint",
        *zip(points.tolist(), weights.tolist()),
    )
    leaf_ids = kd_tree.build_kd_tree(points_df, 3, 7).leaf_of(points)
    assert [
        np.flatnonzero(leaf_ids == leaf).tolist() for leaf in range(7)
    ] == build_reference_leaves(np.arange(900), 7)


def test_shards_are_balanced_and_colocate_small_groups(spark, sample_dir, sample_docs):
    sharded_df = document_shards(spark, sample_dir)
    expected = compute_sizes_and_checksums(
        collect_sorted_rows(sample_docs, "doc_id", "text")
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    sizes = bytes_by_shard(sharded_df)
    assert sorted(sizes) == list(range(N_SHARDS))
    max_doc_size = max(size for _, size, _ in expected)
    assert max(sizes.values()) - np.mean(list(sizes.values())) <= max_doc_size

    groups_df = sharded_df.groupBy("text_crc32").agg(
        F.sum("size").alias("size"), F.count_distinct("shard").alias("shards")
    )
    assert all(
        size > max_doc_size
        for size, n_shards in collect_sorted_rows(groups_df, "size", "shards")
        if n_shards > 1
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    sharded_df.join(sample_docs, "doc_id"), "lang", "shard"
                )
            )
        )
        < 2.5 * N_SHARDS
    )


def test_hot_source_and_text_are_split_to_meet_target_size(table):
    scores = [None, float("nan"), float("inf"), -1.7e308, 1.7e308, 0.5]
    rows = [
        (
            n,
            generate_prose(20, n if n % 3 else 0),
            "hot" if n % 2 else f"s{n}",
            scores[n % 6],
        )
        for n in range(3000)
    ]
    rows += [(0, generate_prose(20, 1), "hot", 0.0)] * 999
    docs_df = table("doc_id bigint, text string, source string, size double", *rows)
    sizes = bytes_by_shard(
        assign_shards(docs_df, ["source", "size"], target_bytes=70_000)
    )
    assert len(sizes) == -(-sum(sizes.values()) // 70_000)
    assert max(sizes.values()) - min(sizes.values()) < 500


def test_written_shards_contain_all_rows_in_slot_order(spark, odd_docs, tmp_path):
    summary_df = write_shards(odd_docs, f"{tmp_path}/shards", n_shards=2)
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(stored_df.drop("shard", "slot")) == collect_sorted_rows(
        odd_docs.drop("shard", "slot")
    )
    for shard, n_documents, size in collect_sorted_rows(summary_df):
        (file,) = tmp_path.glob(f"shards/shard={shard}/*.parquet")
        columns = pq.ParquetFile(file).read().to_pydict()
        assert columns["slot"] == list(range(n_documents))
        assert (
            sum(
                n_bytes
                for _, n_bytes, _ in compute_sizes_and_checksums(
                    enumerate(columns["text"])
                )
            )
            == size
        )
    assert write_shards(odd_docs.limit(0), f"{tmp_path}/none").count() == 0


def test_handles_edge_case_rows_and_empty_input(odd_docs):
    sharded_df = assign_shards(odd_docs, ["lang", "n_chars", "a.b"], n_shards=20)
    assert_same_rows(
        collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32"),
        compute_sizes_and_checksums(EDGE_CASE_ROWS),
    )
    assert set(bytes_by_shard(sharded_df)) <= set(range(20))
    assert assign_shards(odd_docs.limit(0), n_shards=2).count() == 0
