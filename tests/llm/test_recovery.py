"""Fault-tolerance tests: document read tasks fail once, and all shuffle files are lost after each materialization."""

import pytest

from ratingflow.llm.chosen_path import ChosenPathConfig
from ratingflow.llm.jaccard_join import jaccard_join
from ratingflow.llm.packing import split_into_pieces, pack_pieces
from ratingflow.llm.sharding import assign_shards
from ratingflow.llm.toxicity import drop_toxic, fit_chain
from ratingflow.sources import scratch
from tests.llm.texts import generate_prose
from tests.support import collect_sorted_rows
from tests.test_failed_tasks import inject_task_failures
from tests.test_lost_executors import simulate_executor_loss

TEXTS = [generate_prose(20 + 3 * n, seed=n) for n in range(60)]


@pytest.fixture
def disturbed(spark, monkeypatch):
    """Return a function that injects task failures into a DataFrame and simulates executor loss after later writes."""
    original_write_table = scratch.write_table

    def write_with_executor_loss(*args):
        result = original_write_table(*args)
        simulate_executor_loss(spark)
        return result

    def inject_faults(docs):
        monkeypatch.setattr(scratch, "write_table", write_with_executor_loss)
        return inject_task_failures(docs)

    return inject_faults


def test_jaccard_join_counts_each_pair_once_after_failures(docs_of, disturbed):
    docs = docs_of(
        [f"{generate_prose(100, seed=99)} Variant{n % 40}" for n in range(50)] + TEXTS
    )
    result = jaccard_join(
        disturbed(docs), ChosenPathConfig(bucket_limit=25), block_texts=16
    )
    expected = [(n, 0, 49) if n < 50 else (n, n, 0) for n in range(50 + len(TEXTS))]
    assert collect_sorted_rows(result, "doc_id", "class_id", "n_links") == expected


def test_toxicity_filtering_is_unaffected_by_failures(docs_of, table, disturbed):
    # The toxic text is synthetic test data.
    docs = docs_of(
        [generate_prose(40, n) + " You idiot!" * (n % 3 == 0) for n in range(90)]
    )
    labels = table(
        "doc_id bigint, toxic int", *((n, int(n % 3 == 0)) for n in range(75))
    )
    non_toxic_docs = drop_toxic(disturbed(docs), fit_chain(disturbed(docs), labels))
    assert collect_sorted_rows(non_toxic_docs, "doc_id") == [
        (n,) for n in range(90) if n % 3
    ]


def test_shard_assignment_is_unaffected_by_failures(docs_of, disturbed):
    docs = docs_of(TEXTS)
    expected = collect_sorted_rows(assign_shards(docs, [], n_shards=2))
    assert (
        collect_sorted_rows(assign_shards(disturbed(docs), [], n_shards=2)) == expected
    )


def test_sequence_packing_is_unaffected_by_failures(docs_of, vocabulary, disturbed):
    docs = docs_of(TEXTS)
    expected = collect_sorted_rows(
        pack_pieces(split_into_pieces(docs, vocabulary), partition_pieces=32)
    )
    assert (
        collect_sorted_rows(
            pack_pieces(
                split_into_pieces(disturbed(docs), vocabulary), partition_pieces=32
            )
        )
        == expected
    )
