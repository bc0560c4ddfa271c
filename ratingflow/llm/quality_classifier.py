"""Document quality scoring with weak supervision, requiring no labelled data.

Overlapping heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
reliability from their agreement across the corpus (Dawid and Skene, 1979). The resulting probabilities are the
soft labels for a linear model on hashed features, which also scores texts that no heuristic covers.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import split_batches
from ratingflow.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, select_keyed_texts
from ratingflow.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    N_FEATURES,
    Labeller,
    quality_features,
    votes,
)
from ratingflow.llm.linear import fit_logistic, sigmoid
from ratingflow.llm.sampling import SampleLimits, collect_sparse_matrix, sample_features
from ratingflow.matrices import from_matrix
from ratingflow.sources.scratch import materialize

log = logging.getLogger(__name__)

# Vote pattern counts are collected to the driver, and n labellers can produce up to 3**n patterns.
MAX_LABELLERS = 12
DEFAULT_SAMPLE_LIMITS = SampleLimits(max_rows=5_000, max_bytes=16 * 2**20)

_PENALTY = 0.1
_MAX_EM_STEPS = 500
# Vote pseudocounts (bad, abstain, good) for bad and good texts. This prior assumes every labeller is better than
# chance, which also identifies which of the two latent classes is the good one.
_PRIOR_VOTES = np.array([[1.5, 1.0, 0.5], [0.5, 1.0, 1.5]])[:, None, :]


@dataclass(frozen=True)
class LabelModel:
    """Class prior and vote probabilities ``vote_odds[quality, labeller, vote]``; quality is 0 (bad) or 1 (good)."""

    good_share: float
    vote_odds: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model with EM on the distinct vote patterns and their counts."""
        one_hot = np.eye(3)[patterns]
        model = cls(0.5, np.repeat(_PRIOR_VOTES / 3, patterns.shape[1], axis=1))
        # Each kind of low-quality text triggers only a few labellers, so initially weight bad votes above good ones.
        p_good = 0.5 ** np.sum(patterns == BAD, axis=1)
        for _ in range(_MAX_EM_STEPS):
            weights = counts * np.array([1 - p_good, p_good])
            totals = np.einsum("qp,plv->qlv", weights, one_hot) + _PRIOR_VOTES
            model = cls(
                (weights[1].sum() + 1) / (counts.sum() + 2),
                totals / totals.sum(axis=2, keepdims=True),
            )
            p_prev = p_good
            p_good = sigmoid(
                model.prior_log_odds + np.einsum("plv,lv->p", one_hot, model.evidence)
            )
            if np.allclose(p_good, p_prev, rtol=0, atol=1e-9):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds that a text is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio (good vs. bad) for each labeller and vote."""
        return np.log(self.vote_odds[1] / self.vote_odds[0])

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint_bad = (1 - self.good_share) * self.vote_odds[0]
        joint_good = self.good_share * self.vote_odds[1]
        return (joint_bad[:, BAD] + joint_good[:, GOOD]) / (
            1 - joint_bad[:, ABSTAIN] - joint_good[:, ABSTAIN]
        )

    def posterior(self, votes_col: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        evidence = (
            F.lit(log_ratios)[votes_col[i]]
            for i, log_ratios in enumerate(self.evidence.tolist())
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(self.prior_log_odds))))


@dataclass(frozen=True)
class QualityScorer:
    """A logistic regression on ``quality_features``, with the estimated accuracy of each labeller used to train it."""

    weights: np.ndarray
    intercept: float
    labeller_accuracy: dict[str, float]


def fit_quality_scorer(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> QualityScorer:
    """Fit the label model on all documents' votes, then fit the scorer on a sample bounded by ``sample_limits``.

    Texts are deduplicated so that a heavily duplicated one cannot form its own latent class. Texts on which all
    labellers abstain are excluded from training; if none remain, every text containing words scores 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")

    def apply_labellers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_votes = from_matrix(votes(batch["text"], labellers).astype(np.int8))
            columns = {
                "text_hash": batch["text_hash"],
                "n_bytes": pc.binary_length(batch["text"]),
                "votes": row_votes,
            }
            yield pa.record_batch(columns)

    texts = select_keyed_texts(docs)
    votes_df = texts.mapInArrow(
        apply_labellers, "text_hash bigint, n_bytes int, votes array<tinyint>"
    )
    votes_df = materialize(
        votes_df.filter(F.exists("votes", lambda vote: vote != ABSTAIN)).distinct(),
        "votes",
    )
    pattern_counts = votes_df.groupBy("votes").count().toArrow()
    patterns = (
        pc.list_flatten(pattern_counts["votes"]).to_numpy().reshape(-1, len(labellers))
    )
    order = np.lexsort(patterns.T)
    model = LabelModel.fit(patterns[order], pattern_counts["count"].to_numpy()[order])
    accuracy = {
        labeller.name: float(value)
        for labeller, value in zip(labellers, model.accuracies)
    }
    log.info(
        "an estimated %.1f%% of the texts are good; labeller accuracies: %s",
        100 * model.good_share,
        accuracy,
    )

    labelled_df = votes_df.withColumn(
        "labels", F.struct(model.posterior(F.col("votes")).alias("good"))
    )
    entries, labels = sample_features(
        texts, labelled_df, ["good"], quality_features, sample_limits
    )
    features = collect_sparse_matrix(entries, (len(labels), N_FEATURES))
    return QualityScorer(
        *fit_logistic(features, labels[:, 0], np.ones(len(labels)), _PENALTY), accuracy
    )


def score_quality(
    docs: DataFrame, scorer: QualityScorer, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``quality_score`` (0 to 1) and ``kept`` for each row of ``docs``.

    A document is kept if it scores at least ``threshold``. Null, empty or blank text scores 0. Duplicate rows get
    identical scores, null IDs are preserved, and empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = quality_features(batch["text"])
            has_words = np.bincount(features.rows, minlength=len(batch)) > 0
            scores = has_words * sigmoid(
                features.times(scorer.weights) + scorer.intercept
            )
            yield batch.select(ROW_KEY).append_column("quality_score", pa.array(scores))

    scored_df = select_keyed_texts(docs).mapInArrow(
        score_batches, f"{ROW_KEY_SCHEMA}, quality_score double"
    )
    return scored_df.withColumn("kept", F.col("quality_score") >= threshold)
