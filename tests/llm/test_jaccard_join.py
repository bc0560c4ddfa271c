"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingflow.llm import jaccard_join as joining
from ratingflow.llm.chosen_path import ChosenPathConfig
from ratingflow.llm.cliques import majority_clique
from ratingflow.llm.components import connected_components
from ratingflow.llm.jaccard_join import drop_near_duplicates, jaccard_join
from ratingflow.llm.queries import near_copies
from ratingflow.llm.shingles import jaccard_matrix, shingle_sets, signatures
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, words
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "class_id", "class_size", "n_links", "kept")


def get_shingles(text):
    tokens = (text or "").lower().encode().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force(rows):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    labels = label_connected_components(shingles, edges)
    degree = Counter(node for edge in edges for node in edge)
    sizes = Counter(labels.values())
    return sorted(
        (doc_id, label, sizes[label], degree[doc_id], doc_id == label)
        for doc_id, label in labels.items()
    )


def edited(original, n_edits, rng):
    tokens = list(original)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.random()}"
    return tokens


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    assert collect_sorted_rows(
        near_copies(spark, sample_dir), *RESULT_COLUMNS
    ) == brute_force(collect_sorted_rows(sample_docs, "doc_id", "text"))


def test_finds_all_pairs_with_large_buckets_and_many_tiles(docs_of):
    rng = random.Random(0)
    shared_prefix = words(60, 1)
    chain_words = words(700, 2)
    texts = [edited(words(200, 0), rng.randint(0, 6), rng) for _ in range(150)]
    texts += [shared_prefix + words(40, seed) for seed in range(10, 90)]
    texts += [chain_words[start : start + 100] for start in range(0, 600, 8)]
    texts += [words(100, 3)] * 100
    # Pairs with a Jaccard similarity of exactly 0.8 and just below it.
    texts += [words(104, 4), words(84, 4), words(104, 5), words(83, 5)]
    texts = [" ".join(text) for text in texts] + [
        LONG_TEXT,
        LONG_TEXT[20_000:],
        LONG_TEXT[:200_000],
    ]
    rng.shuffle(texts)
    result = jaccard_join(
        docs_of(texts),
        ChosenPathConfig(target_recall=0.99999, bucket_limit=25),
        block_texts=16,
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == brute_force(enumerate(texts))


def test_counts_clique_without_pairwise_verification(docs_of, monkeypatch):
    original_verify = joining._verified
    verified_counts = []

    def count_and_verify(tiles, *args):
        verified_counts.append(tiles.select(F.explode("texts")).count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(joining, "_verified", count_and_verify)
    rng = random.Random(3)
    near_duplicates = [" ".join(edited(words(200, 0), 1, rng)) for _ in range(3000)]
    texts = (
        near_duplicates
        + near_duplicates[:50]
        + [" ".join(words(n, 1)) for n in (100, 101)]
    )
    expected = [(n, 0, 3050, 3049, n == 0) for n in range(3050)] + [
        (3050, 3050, 2, 1, True),
        (3051, 3050, 2, 1, False),
    ]
    assert (
        collect_sorted_rows(jaccard_join(docs_of(texts)), *RESULT_COLUMNS) == expected
    )
    assert verified_counts == [2]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_blocks_share_clique_id_and_all_members_meet_threshold(threshold):
    rng = random.Random(4)
    shingles = shingle_sets(
        pa.array(" ".join(edited(words(300, 0), n % 15, rng)) for n in range(120)), 5
    )
    (first_id, first_mask), (second_id, second_mask) = (
        majority_clique(block, threshold) for block in (shingles[:60], shingles[60:])
    )
    members = np.flatnonzero(np.concatenate([first_mask, second_mask]))
    assert first_id == second_id and 8 < len(members) < len(shingles)
    assert jaccard_matrix(shingles, members, members).min() >= threshold


def test_unrelated_texts_form_no_clique():
    shingles = shingle_sets(pa.array(" ".join(words(50, seed)) for seed in range(5)), 5)
    assert not majority_clique(shingles, 0.8)[1].any()


def test_handles_edge_case_rows(odd_docs):
    result = collect_sorted_rows(jaccard_join(odd_docs), *RESULT_COLUMNS)
    assert len(result) == len(EDGE_CASE_ROWS)
    assert [row for row in result if row[2] > 1] == [
        (1, 1, 3, 2, True),
        (2, 1, 3, 2, False),
        (3, 1, 3, 2, False),
        (7, 7, 2, 1, True),
        (7, 7, 2, 1, True),
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(odd_docs):
    assert collect_sorted_rows(drop_near_duplicates(odd_docs)) == collect_sorted_rows(
        odd_docs.distinct().filter("(doc_id IN (2, 3)) IS NOT TRUE")
    )
    assert drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_connected_components_across_many_tasks(table):
    rng = random.Random(1)
    nodes = rng.sample(range(-(10**18), 10**18), 300)
    edges = [
        *zip(nodes[:80], nodes[1:80]),
        *((nodes[100], leaf) for leaf in nodes[100:200]),
    ]
    edges += [tuple(rng.sample(nodes[200:], 2)) for _ in range(60)]
    result = connected_components(
        table("a bigint, b bigint", *edges), len(edges), edges_per_task=40
    )
    assert dict(collect_sorted_rows(result)) == label_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_minhash_signatures_approximate_exact_jaccard():
    rng = random.Random(2)
    texts = [
        " ".join(edited(words(6000, 0), n_edits, rng))
        for n_edits in (0, 50, 150, 400, 2000)
    ]
    shingles = shingle_sets(pa.array(texts), 5)
    all_indices = np.arange(len(texts))
    reference_shingles = [get_shingles(text) for text in texts]
    expected = [
        [len(a & b) / len(a | b) for b in reference_shingles]
        for a in reference_shingles
    ]
    assert jaccard_matrix(shingles, all_indices, all_indices).tolist() == expected
    minhashes = signatures(shingles)
    assert (minhashes == minhashes[0]).mean(axis=1) == pytest.approx(
        expected[0], abs=0.13
    )


def test_recall_increases_with_runs_and_decreases_with_depth():
    config = ChosenPathConfig()
    assert config.recall([]) == 0
    assert config.recall([1]) == pytest.approx(
        0.75 * 0.8 + 0.25 * (1 - 0.2**2), abs=1e-3
    )
    assert (
        config.recall([9] * 5)
        < config.recall([3] * 5)
        < config.target_recall
        < config.recall([3] * 20)
    )
    with pytest.raises(ValueError):
        ChosenPathConfig(target_recall=1)
