"""Document filtering with interpretable rules learned from labels. No Python code runs on the executors."""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.errors import require_columns
from ratingflow.joins import lookup_join
from ratingflow.llm.decision_list import DecisionList, learn_decision_list
from ratingflow.llm.sampling import draw
from ratingflow.llm.text_statistics import RATIOS, text_statistics
from ratingflow.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 50_000
RULE_FEATURES = ("n_words", *RATIOS)


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn a quality decision list from a sample of at most ``max_examples`` labelled documents.

    :param statistics: the materialized output of ``text_statistics``.
    :param labels: ``doc_id`` and ``quality`` (0 or 1). Nulls are ignored. Conflicting labels are resolved by
        majority vote, with ties counted as good. With no labels, the decision list keeps every document.
    """
    require_columns(labels.columns, ["doc_id", "quality"], "the labels")
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.avg(F.col("quality").cast("double")) >= 0.5).alias("good"))
        .dropna()
    )
    examples = lookup_join(
        statistics.select("doc_id", *RULE_FEATURES).distinct(), doc_labels, "doc_id"
    )
    examples, metrics = materialize_with_metrics(examples, "examples")
    sample = draw(
        examples,
        F.struct("doc_id", *RULE_FEATURES),
        max_examples / (metrics["rows"] or 1),
        max_examples,
    )
    train_data = np.array(
        sample.select(*RULE_FEATURES, "good").collect(), float
    ).reshape(-1, len(RULE_FEATURES) + 1)
    rules = learn_decision_list(
        dict(zip(RULE_FEATURES, train_data.T)), train_data[:, -1] > 0
    )
    log.info("learned from %d documents: %s", len(train_data), rules)
    return rules


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the matching learned ``rule``, if any, to the ``text_statistics`` output.

    Regardless of the learned rules, a text fails if it has fewer than ``MIN_WORDS`` words (including null and empty
    text) or more than ``MAX_REPEAT_PERCENT`` percent repeated words. A text exactly at either threshold passes it.
    """
    n_words = F.col("n_words")
    decision = rules.decide()
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return statistics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & decision["verdict"],
            "rule": decision["rule"],
        }
    )


def classify_by_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Learn rules and apply them to all documents, reading each text once.

    Returns one row per input row. Duplicate rows get identical results, null IDs are preserved, and empty input
    returns no rows.
    """
    statistics = materialize(text_statistics(docs), "text-statistics")
    return apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels, max_examples)
    )
