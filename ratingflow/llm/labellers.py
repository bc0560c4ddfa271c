"""Heuristic labelling functions for text quality, and hashed features for training a quality scorer."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ratingflow.llm.batches import segment_ids
from ratingflow.llm.linear import SparseRows
from ratingflow.llm.words import Words, splitmix64

BAD, ABSTAIN, GOOD = 0, 1, 2
# Ratios are unreliable for texts with fewer words than this, so ratio-based labellers abstain.
MIN_WORDS_TO_LABEL = 8

HASHED_WORDS = 2**12
HASHED_SHAPES = 2**12
RECURRENCES = 8
N_FEATURES = HASHED_WORDS + HASHED_SHAPES + RECURRENCES

_CAPITAL, _SMALL, _DIGIT = b"Aa0"
# Letters and digits map to their character class; other ASCII bytes map to themselves.
_BYTE_CLASS = np.arange(256)
_BYTE_CLASS[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASS[[*string.ascii_lowercase.encode(), *range(128, 256)]] = _SMALL
_BYTE_CLASS[list(string.digits.encode())] = _DIGIT


class TextProfile:
    """Word-level properties of a batch of texts, used for labelling and feature extraction."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(texts)
        self.n_words = words.per_text
        self.text_of = segment_ids(words.per_text)
        self.lengths = words.ends - words.starts
        self.hashes = words.hashes()
        second_offsets = np.minimum(words.starts + 1, words.ends - 1)
        self.first, self.second, self.last = (
            _BYTE_CLASS[words.data[offsets]]
            for offsets in (words.starts, second_offsets, words.ends - 1)
        )
        # Hash of the previous word, or 0 at the start of a text.
        self.previous = np.roll(self.hashes, 1) * (
            np.diff(self.text_of, prepend=-1) == 0
        )

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``word_values`` for each text, or 0 for a text with no words."""
        return self.per_word(np.bincount(self.text_of, word_values, len(self.n_words)))

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Divide each text's value by its word count."""
        return text_values / np.maximum(self.n_words, 1)

    def counted(self, hashes: np.ndarray, n_buckets: int = 2**40) -> SparseRows:
        """Count the occurrences of each hash per text, given one hash per word."""
        return SparseRows.counted((len(self.n_words), n_buckets), self.text_of, hashes)

    def pairs(self) -> SparseRows:
        """Count the occurrences of each word bigram per text."""
        return self.counted(self.hashes + np.uint64(3) * self.previous)


@dataclass(frozen=True)
class Labeller:
    """Labels a text good if its metric is at most ``good_up_to``, bad if above ``bad_above``, and otherwise abstains."""

    name: str
    measure: Callable[[TextProfile], np.ndarray]
    good_up_to: float
    bad_above: float


def _matches_characters(classes: np.ndarray, characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))[classes]


def _top_word_ratio(profile: TextProfile) -> np.ndarray:
    counts = profile.counted(profile.hashes)
    max_counts = np.zeros(len(profile.n_words), np.int64)
    np.maximum.at(max_counts, counts.rows, counts.values)
    return profile.per_word(max_counts)


def _repeated_bigram_ratio(profile: TextProfile) -> np.ndarray:
    return 1 - profile.per_word(
        np.bincount(profile.pairs().rows, minlength=len(profile.n_words))
    )


LABELLERS = (
    Labeller(
        "symbols",
        lambda p: p.mean(_matches_characters(p.last, b"#$%&*<=>@^_|~")),
        0.01,
        0.1,
    ),
    Labeller(
        "odd_endings",
        lambda p: p.mean(~_matches_characters(p.last, b"Aa0.,;:?)'\"")),
        0.03,
        0.2,
    ),
    Labeller(
        "non_words",
        lambda p: p.mean(
            ~_matches_characters(p.first, b"Aa") & ~_matches_characters(p.second, b"Aa")
        ),
        0.02,
        0.2,
    ),
    Labeller("shouting", lambda p: p.mean(p.second == _CAPITAL), 0.05, 0.4),
    Labeller(
        "few_plain_words",
        lambda p: p.mean((p.first != _SMALL) | (p.last != _SMALL)),
        0.4,
        0.6,
    ),
    Labeller(
        "no_sentences",
        lambda p: p.mean(~_matches_characters(p.last, b".,;?")),
        0.95,
        0.995,
    ),
    Labeller("odd_word_length", lambda p: np.abs(p.mean(p.lengths) - 6), 1.5, 4),
    Labeller("stutter", lambda p: p.mean(p.hashes == p.previous), 0.03, 0.2),
    Labeller("dominant_word", _top_word_ratio, 0.12, 0.3),
    Labeller("repeated_pairs", _repeated_bigram_ratio, 0.15, 0.5),
)


def votes(texts: pa.Array, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return a matrix of ``BAD``, ``ABSTAIN`` or ``GOOD`` votes, with one row per text and one column per labeller."""
    profile = TextProfile(texts)
    metrics = np.column_stack([labeller.measure(profile) for labeller in labellers])
    is_too_short = profile.n_words[:, None] < MIN_WORDS_TO_LABEL
    is_bad = metrics > [labeller.bad_above for labeller in labellers]
    is_good = metrics <= [labeller.good_up_to for labeller in labellers]
    return np.select([is_too_short, is_bad, is_good], [ABSTAIN, BAD, GOOD], ABSTAIN)


def quality_features(texts: pa.Array) -> SparseRows:
    """Return square-root relative frequencies of hashed words, hashed word shapes and bigram repetition buckets.

    A word shape is the classes of its first, second and last characters, so it generalizes to any vocabulary.
    """
    profile = TextProfile(texts)
    bigrams = profile.pairs()
    repetition_buckets = np.repeat(
        np.minimum(np.log2(bigrams.values), RECURRENCES - 1).astype(np.uint64),
        bigrams.values,
    )
    shapes = splitmix64(profile.first << 16 | profile.second << 8 | profile.last)
    columns = np.column_stack(
        [profile.hashes % HASHED_WORDS, shapes % HASHED_SHAPES, repetition_buckets]
    )
    columns += np.array([0, HASHED_WORDS, HASHED_WORDS + HASHED_SHAPES], np.uint64)
    counts = SparseRows.counted(
        (len(texts), N_FEATURES), np.repeat(profile.text_of, 3), columns.ravel()
    )
    return counts.with_values(np.sqrt(counts.values / profile.n_words[counts.rows]))
