"""Tests for streaming exact deduplication."""

import string
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ratingflow.errors import InputError
from ratingflow.llm import exact_dedup
from ratingflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    read_index,
    update_index,
)
from ratingflow.llm.queries import EXACT_COPIES_SQL, exact_copies
from ratingflow.streaming.sinks import use_rocksdb_state_store
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        ].append(doc_id)
    ranked = [
        sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for ids in groups.values()
    ]
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked
        for rank, doc_id in enumerate(ids)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(exact_copies(spark, sample_dir), sample_dir, EXACT_COPIES_SQL)


def test_ignores_only_ascii_case(spark, table, tmp_path):
    extra_texts = [
        "Äb",
        "äb",
        "ÄB",
        "ab ",
        "AB",
        "ab",
        "K",
        "k",
        LONG_TEXT.upper(),
        LONG_TEXT + ".",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(extra_texts, 100), (None, "aB")]
    source_path = f"{tmp_path}/a b 100%,c"
    table(SCHEMA, *rows).write.parquet(source_path)
    assert_same_rows(
        collect_sorted_rows(find_exact_duplicates(spark, source_path), *RESULT_COLUMNS),
        brute_force(rows),
    )


def test_rejects_glob_pattern_or_missing_source_path(spark, tmp_path):
    (tmp_path / "a[b]").mkdir()
    for name, expected_message in (("a[b]", "pattern"), ("absent", "no documents")):
        with pytest.raises(InputError, match=expected_message):
            find_exact_duplicates(spark, f"{tmp_path}/{name}")


def test_index_stays_correct_across_restarts_failures_and_hash_collisions(
    spark, table, tmp_path, monkeypatch
):
    source_path = f"{tmp_path}/source"
    index_path = f"{tmp_path}/index"
    first_batch = [(5, "cat"), (6, "dog"), (7, "CAT"), (8, "bird")]
    second_batch = [(1, "DOG"), (9, "Cat"), (2, "cow"), (3, "fish")]

    def ingest_new_files():
        update_index(
            spark,
            source_path,
            index_path,
            digest=lambda text: F.length(text).cast("string").cast("binary"),
        )

    table(SCHEMA, *first_batch).write.parquet(source_path)
    ingest_new_files()
    assert_same_rows(
        collect_sorted_rows(read_index(spark, index_path), *RESULT_COLUMNS),
        brute_force(first_batch),
    )

    table(SCHEMA, *second_batch).write.parquet(source_path, "append")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(exact_dedup.filesystem, "mark_complete", None)
        ingest_new_files()
    ingest_new_files()
    result = read_index(spark, index_path)
    assert_same_rows(
        collect_sorted_rows(result, *RESULT_COLUMNS),
        brute_force(first_batch + second_batch),
    )
    assert set(collect_sorted_rows(result, "first_id")) == {(5,), (8,)}

    with use_rocksdb_state_store(spark):
        assert spark.read.format("statestore").load(f"{index_path}/state").count() == 2
    assert list((tmp_path / "index/state").rglob("*.changelog"))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        odd_docs.distinct().filter("text IS NOT NULL")
    )
    assert drop_exact_duplicates(odd_docs.limit(0)).count() == 0
