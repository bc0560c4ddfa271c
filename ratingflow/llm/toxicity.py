"""Toxicity scoring with a chain of linear classifiers.

Each category has one logistic regression, whose features are a text's hashed words and the probabilities
predicted by earlier classifiers. Training uses out-of-fold probabilities, so later classifiers weight them
according to how well they generalize to unseen texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.errors import require_columns
from ratingflow.functions.columns import named
from ratingflow.joins import lookup_join
from ratingflow.llm.batches import segment_ids, split_batches
from ratingflow.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    drop_rejected_rows,
    select_keyed_texts,
)
from ratingflow.llm.linear import SparseRows, fit_logistic, sigmoid
from ratingflow.llm.sampling import SampleLimits, collect_sparse_matrix, sample_features
from ratingflow.llm.words import LETTERS_AND_DIGITS, Words
from ratingflow.matrices import from_matrix
from ratingflow.sources.scratch import materialize, scratch_scope

HASHED_WORDS = 2**22
MAX_WORDS = 20_000
# G-test threshold for a word's association with a category; one word in 3,000 exceeds it by chance.
MIN_EVIDENCE = 13.0

_PENALTY = 1.0
# Prefilter z-score. ``MIN_EVIDENCE`` corresponds to about 3.6, so the prefilter does not leak labels across folds.
_MIN_LABEL_ASSOCIATION = 2.0
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Category:
    """A toxicity category and its binary (0/1) label column.

    If the labels are coarser than the categories, ``cues`` restricts the positive examples to positively
    labelled texts that contain at least one of these keywords.
    """

    name: str
    label: str
    cues: str = ""


# Default categories for datasets with a single toxic/non-toxic label.
CATEGORIES = (
    Category(
        "insult", "toxic", "clown dumb fool idiot imbecile jerk loser moron stupid"
    ),
    Category(
        "degradation",
        "toxic",
        "disgusting filth garbage pathetic scum trash vermin worthless",
    ),
    Category("toxic", "toxic"),
)


@dataclass(frozen=True)
class ChainLink:
    """A logistic regression on selected hashed words, followed by the earlier categories' probabilities."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    def predict(self, features: SparseRows, prev_probs: np.ndarray) -> np.ndarray:
        """Return the probability of this classifier's category for each row."""
        return sigmoid(
            features.only_columns(self.words).beside(prev_probs).times(self.weights)
            + self.intercept
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers in chain order, with the out-of-fold accuracy of each."""

    links: dict[str, ChainLink]
    held_out_accuracy: dict[str, float | None]

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return a probability matrix with one column per category."""
        probs = np.empty((features.shape[0], 0))
        for link in self.links.values():
            probs = np.column_stack([probs, link.predict(features, probs)])
        return probs


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[Category] = CATEGORIES,
    folds: int = 4,
    sample: SampleLimits = SampleLimits(),
) -> ClassifierChain:
    """Train a classifier chain on a bounded ``sample`` of the documents that have a row in ``labels``.

    Each classifier ignores rows where its label is null, and conflicting labels for a text are averaged. A
    category with no examples never scores above 0.5, so a chain trained without labels flags nothing as toxic.
    """
    if folds < 2:
        raise ValueError("out-of-fold predictions take at least two folds")
    columns = list(dict.fromkeys(category.label for category in categories))
    require_columns(labels.columns, ["doc_id", *columns], "the labels")
    label_means = F.struct(
        *(F.avg(named(name).cast("double")).alias(name) for name in columns)
    )
    texts = select_keyed_texts(docs)
    sizes = texts.select(*ROW_KEY, F.octet_length("text").alias("n_bytes"))
    labelled = lookup_join(
        sizes, labels.groupBy("doc_id").agg(label_means.alias("labels")), "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        entries, label_matrix = sample_features(
            texts, labelled, columns, word_features, sample
        )
        features, n_words = _select_candidate_words(
            entries, label_matrix, _cue_feature_indices(*categories)
        )

    vocabulary = np.unique(features.columns)
    targets = [
        label_matrix[:, columns.index(category.label)] * _has_cue(features, category)
        for category in categories
    ]
    features = features.only_columns(vocabulary)
    fold_ids = np.arange(len(label_matrix)) % folds
    prev_probs = np.empty((len(label_matrix), 0))
    links = {}
    accuracy = {}
    for category, target in zip(categories, targets):
        has_label = ~np.isnan(target)
        target = np.nan_to_num(target)
        held_out_probs = np.zeros(len(target))
        for held_out_fold in range(folds):
            link = _fit_link(
                features,
                prev_probs,
                target,
                has_label & (fold_ids != held_out_fold),
                n_words,
            )
            held_out_probs[fold_ids == held_out_fold] = link.predict(
                features, prev_probs
            )[fold_ids == held_out_fold]
        link = _fit_link(features, prev_probs, target, has_label, n_words)
        links[category.name] = ChainLink(
            vocabulary[link.words], link.weights, link.intercept
        )
        is_correct = ((held_out_probs > 0.5) == (target > 0.5))[has_label]
        accuracy[category.name] = float(is_correct.mean()) if len(is_correct) else None
        prev_probs = np.column_stack([prev_probs, held_out_probs])
    return ClassifierChain(links, accuracy)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Score each row of ``docs``, returning ``doc_id``, ``text_hash``, ``p_<category>`` columns and ``toxic``.

    A document is toxic if the last classifier, which uses all earlier predictions, scores it strictly above
    ``threshold``. Null or empty texts score the same as a text with none of the selected words. Duplicate rows
    get identical scores, a null ``doc_id`` stays null, and empty input returns no rows.
    """
    names = [f"p_{name}" for name in chain.links]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            probs = chain.predict(word_features(batch["text"]))
            yield pa.record_batch(
                [*batch.select(ROW_KEY).columns, *probs.T.copy()], [*ROW_KEY, *names]
            )

    scored = select_keyed_texts(docs).mapInArrow(
        score, ", ".join([ROW_KEY_SCHEMA, *(f"`{name}` double" for name in names)])
    )
    return scored.withColumn("toxic", named(names[-1]) > threshold)


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Drop the documents that ``score_toxicity`` flags as toxic, preserving all columns."""
    return drop_rejected_rows(
        docs, score_toxicity(docs, chain, threshold).filter("toxic")
    )


def word_features(texts: pa.Array) -> SparseRows:
    """Return the square root of the term frequency, in percent, of each hashed, lower-cased word in each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    words = Words.of(normalized, LETTERS_AND_DIGITS)
    counts = SparseRows.counted(
        (len(texts), HASHED_WORDS), segment_ids(words.per_text), words.hashes()
    )
    return counts.with_values(
        np.sqrt(100 * counts.values / words.per_text[counts.rows])
    )


def _select_candidate_words(
    entries: DataFrame, labels: np.ndarray, cues: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's features for cue words and words positively associated with any label.

    This coarse prefilter runs in Spark, so the many neutral words are never collected to the driver. Also
    returns each text's distinct word count, including neutral words.
    """
    spark = entries.sparkSession
    entries = materialize(entries, "sample-words")
    rows, counts = entries.groupBy("row").count().toArrow().columns
    n_words = np.bincount(rows.to_numpy(), counts.to_numpy(), len(labels))
    prior = (n_words @ np.nan_to_num(labels) + 1) / (n_words @ ~np.isnan(labels) + 2)
    residuals = np.nan_to_num(labels - prior) / np.sqrt(prior * (1 - prior))
    row_residuals = pa.table(
        {
            "row": np.arange(len(labels), dtype=np.int32),
            "surprise": from_matrix(residuals),
        }
    )

    sums = F.array(
        *(F.sum(F.col("surprise")[label]) for label in range(labels.shape[1]))
    )
    by_word = entries.join(
        F.broadcast(spark.createDataFrame(row_residuals)), "row"
    ).groupBy("column")
    scores = by_word.agg(
        F.count("*").alias("texts"),
        (F.array_max(sums) / F.sqrt(F.count("*"))).alias("z"),
    )
    ranked = scores.filter(
        (F.col("texts") > 1) & (F.col("z") > _MIN_LABEL_ASSOCIATION)
    ).orderBy(F.desc("z"), "column")
    words = np.union1d(ranked.limit(MAX_WORDS).toArrow()["column"], cues).astype(
        np.int32
    )

    selected_entries = entries.join(
        F.broadcast(spark.createDataFrame(pa.table({"column": words}))), "column"
    )
    features = collect_sparse_matrix(selected_entries, (len(labels), HASHED_WORDS))
    return features, n_words


def _cue_feature_indices(*categories: Category) -> np.ndarray:
    return word_features(
        pa.array([" ".join(category.cues for category in categories)])
    ).columns


def _has_cue(features: SparseRows, category: Category) -> np.ndarray | bool:
    if not category.cues:
        return True
    cues = _cue_feature_indices(category)
    return features.only_columns(cues).times(np.ones(len(cues))) > 0


def _fit_link(
    features: SparseRows,
    prev_probs: np.ndarray,
    target: np.ndarray,
    train_mask: np.ndarray,
    n_words: np.ndarray,
) -> ChainLink:
    """Select word features and fit their weights, using only the rows in ``train_mask`` for both steps.

    Only words significantly more common in positive examples are used, so padding a text with harmless words
    cannot evade detection. Features are scaled by their log odds ratio so that rare but predictive words count.
    """
    class_weights = train_mask * np.array([target, 1 - target])
    presence = features.with_values(np.ones(len(features.values)))
    observed = np.array(
        [presence.column_sums(row_weights) for row_weights in class_weights]
    )
    prior = ((class_weights @ n_words + 1) / (train_mask @ n_words + 2))[:, None]
    expected = prior * observed.sum(axis=0)
    ratio = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    g_statistic = 2 * np.sum(observed * np.log(ratio), axis=0)
    words = np.flatnonzero((g_statistic > MIN_EVIDENCE) & (observed[0] > expected[0]))

    log_odds = np.subtract(*np.log1p(observed[:, words] / prior))
    scale = np.concatenate([log_odds, np.ones(prev_probs.shape[1])])
    inputs = features.only_columns(words).beside(prev_probs)
    scaled = inputs.with_values(inputs.values * scale[inputs.columns])
    weights, intercept = fit_logistic(scaled, target, train_mask, _PENALTY)
    return ChainLink(words, weights * scale, intercept)
