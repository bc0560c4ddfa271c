"""Tests for text statistics, learned quality rules and the weakly supervised quality classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.llm.decision_list import learn_decision_list
from ratingflow.llm.labellers import ABSTAIN, BAD, GOOD
from ratingflow.llm.quality_classifier import (
    LabelModel,
    fit_quality_scorer,
    score_quality,
)
from ratingflow.llm.quality_rules import classify_by_rules
from ratingflow.llm.text_statistics import text_statistics
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, words
from tests.support import get_executed_plan, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABEL_SCHEMA = "doc_id bigint, quality int"


def brute_force(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(docs_of):
    rng = random.Random(0)
    parts = [*"aAb  \t\n\n\r\x0b\x0c\xa0\x1c\x85 #<😀", "a b c ", "a\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += ["a a a", "a a a a", "ab c d a bc d", LONG_TEXT + " " + LONG_TEXT[:999]]
    result = text_statistics(docs_of(texts))
    assert collect_sorted_rows(result, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result))


def test_sequential_covering_recovers_true_rules_from_noisy_labels(table):
    rng = np.random.default_rng(0)
    a, b, c = rng.random((3, 6000))
    true_labels = ~((a > 0.85) | (b > 0.6) & (c <= 0.3))
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    model = learn_decision_list(
        {"a": a[:4000], "b": b[:4000], "c": c[:4000]}, noisy_labels[:4000]
    )
    assert 2 <= len(model.rules) <= 4 and model.default

    held_out = table(
        "a double, b double, c double, truth boolean",
        *list(zip(a, b, c, true_labels))[4000:],
    )
    predictions = held_out.select(
        model.decide()["verdict"], F.expr(str(model)), "truth"
    )
    predicted, sql_predicted, expected = np.array(predictions.collect()).T
    assert (predicted == sql_predicted).all() and (predicted == expected).mean() > 0.99


def test_learns_no_rules_when_no_threshold_separates_classes():
    assert str(learn_decision_list({"a": np.ones(20)}, np.arange(20) < 10)) == "True"
    assert (
        str(learn_decision_list({"a": np.arange(20.0)}, np.zeros(20, bool))) == "False"
    )


def test_learned_rules_generalize_to_held_out_documents(sample_docs, sample_labels):
    predictions = classify_by_rules(sample_docs, sample_labels.where("doc_id % 3 != 0"))
    held_out = predictions.join(sample_labels.where("doc_id % 3 = 0"), "doc_id").where(
        "NOT base_failed"
    )
    is_kept, is_good = np.array(
        collect_sorted_rows(held_out, "kept", "quality"), bool
    ).T
    assert is_kept[is_good].mean() > 0.97 and is_kept[~is_good].mean() < 0.1


def test_base_rule_threshold_boundaries(docs_of, table):
    half_repeated = words(25, 1) + words(50, 2) + words(25, 1)
    texts = [
        " ".join(tokens)
        for tokens in (
            words(49, 0),
            words(50, 0),
            half_repeated,
            half_repeated[:40] * 2,
        )
    ]
    predictions = collect_sorted_rows(
        classify_by_rules(docs_of(texts), table(LABEL_SCHEMA)),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert predictions == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_rules_handle_edge_case_rows_and_empty_input(odd_docs, table):
    labels = table(LABEL_SCHEMA, (1, None), (7, 1), (7, 0), (None, 0), (8, 1))
    predictions = collect_sorted_rows(
        classify_by_rules(odd_docs, labels), "doc_id", "kept"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and [
        doc_id for doc_id, is_kept in predictions if not is_kept
    ] == [1, 2, 3, 4, 6]
    assert classify_by_rules(odd_docs.limit(0), labels).count() == 0


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    is_good = rng.random(40_000) < 0.7
    predicted_good = is_good[:, None] == (rng.random((len(is_good), 5)) < accuracies)
    votes = np.where(
        rng.random(predicted_good.shape) < 0.3,
        ABSTAIN,
        np.where(predicted_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_scorer_agrees_with_unseen_labels(sample_docs, sample_labels):
    scored = score_quality(sample_docs, fit_quality_scorer(sample_docs)).join(
        sample_labels, "doc_id"
    )
    is_kept, is_good = np.array(collect_sorted_rows(scored, "kept", "quality"), bool).T
    assert is_kept[is_good].mean() > 0.98 and is_kept[~is_good].mean() < 0.1


def test_scorer_handles_edge_case_rows_and_empty_input(odd_docs):
    scores = collect_sorted_rows(
        score_quality(odd_docs, fit_quality_scorer(odd_docs)), "doc_id", "quality_score"
    )
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and len({score for doc_id, score in scores if doc_id == 7}) == 1
    )
    assert [doc_id for doc_id, score in scores if not 0 < score <= 1] == [1, 2, 3]

    untrained_scorer = fit_quality_scorer(odd_docs.limit(0))
    assert set(
        collect_sorted_rows(
            score_quality(odd_docs, untrained_scorer), "quality_score", "kept"
        )
    ) == {(0.0, False), (0.5, True)}
    assert score_quality(odd_docs.limit(0), untrained_scorer).count() == 0
