"""Decision lists of threshold rules, learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 20
MAX_CONDITIONS = 4
# Minimum number of examples a rule must classify correctly.
MIN_SUPPORT = 3

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def test[T: (np.ndarray, Column)](self, values: T) -> T:
        """Return whether each feature value satisfies the condition."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A rule that predicts ``verdict`` for rows satisfying all of its conditions."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def applies(self) -> Column:
        """Return the conjunction of the conditions as a Spark expression."""
        return reduce(
            operator.and_,
            (
                condition.test(F.col(condition.statistic))
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that uses the first matching rule, or ``default`` if none match. ``str()`` renders it as SQL."""

    rules: tuple[Rule, ...]
    default: bool

    def decide(self) -> Column:
        """Build a CASE expression returning the ``verdict`` and the matching ``rule`` as text (null if none)."""

        def build_prediction(label: bool, rule: str | None) -> Column:
            return F.struct(
                F.lit(label).alias("verdict"), F.lit(rule).cast("string").alias("rule")
            )

        cases = F.when(F.lit(False), None)
        for rule in self.rules:
            cases = cases.when(
                rule.applies(), build_prediction(rule.verdict, str(rule))
            )
        return cases.otherwise(build_prediction(self.default, None))

    def __str__(self) -> str:
        cases = "".join(f"WHEN {rule} THEN {rule.verdict} " for rule in self.rules)
        return f"CASE {cases}ELSE {self.default} END" if cases else str(self.default)


def learn_decision_list(features: Statistics, labels: np.ndarray) -> DecisionList:
    """Learn rules for the minority class from shuffled examples. With no examples, the result always predicts true.

    Each rule is grown on two thirds of the examples not covered by earlier rules, and pruned on the remaining third.
    Training stops at the first rule that has no net gain on the pruning set or has too little support.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    uncovered = np.arange(len(labels))
    rules = []
    while len(rules) < MAX_RULES and is_target[uncovered].sum() >= MIN_SUPPORT:
        rows_by_label = uncovered[np.argsort(is_target[uncovered], kind="stable")]
        prune_rows, grow_rows = rows_by_label[::3], np.delete(
            rows_by_label, slice(None, None, 3)
        )
        unpruned = _grow_rule(features, is_target, grow_rows)
        net_gains = [
            np.sum(
                2 * is_target[_covered_rows(features, unpruned[:length], prune_rows)]
                - 1
            )
            for length in range(1, len(unpruned) + 1)
        ]
        if max(net_gains, default=0) <= 0:
            break
        conditions = unpruned[: int(np.argmax(net_gains)) + 1]
        covered = _covered_rows(features, conditions, uncovered)
        if is_target[covered].sum() < max(MIN_SUPPORT, len(covered) / 2):
            break
        # Keep only the last condition per feature and direction, since it is the strictest.
        strictest = {
            (condition.statistic, condition.above): condition
            for condition in conditions
        }
        rules.append(Rule(tuple(strictest.values()), not default))
        uncovered = np.setdiff1d(uncovered, covered)
    return DecisionList(tuple(rules), default)


def _covered_rows(
    features: Statistics, conditions: Sequence[Condition], rows: np.ndarray
) -> np.ndarray:
    for condition in conditions:
        rows = rows[condition.test(features[condition.statistic][rows])]
    return rows


def _grow_rule(
    features: Statistics, is_target: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest information gain until the rule covers only the target class."""
    conditions = []
    while len(conditions) < MAX_CONDITIONS and 0 < is_target[rows].sum() < len(rows):
        candidate_splits = [
            _find_best_split(feature, values[rows], is_target[rows], above)
            for feature, values in features.items()
            for above in (True, False)
        ]
        gain, condition = max(candidate_splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        rows = _covered_rows(features, [condition], rows)
    return conditions


def _find_best_split(
    feature: str, values: np.ndarray, is_target: np.ndarray, above: bool
) -> tuple[float, Condition | None]:
    order = np.argsort(values)
    values = values[order]
    split_indices = np.flatnonzero(values[:-1] < values[1:])
    if not len(split_indices):
        return 0.0, None
    true_positives = np.cumsum(is_target[order])[split_indices]
    n_covered = split_indices + 1
    if above:
        true_positives = is_target.sum() - true_positives
        n_covered = len(values) - n_covered
    gains = true_positives * np.log(
        np.maximum(true_positives, 1) / n_covered / is_target.mean()
    )
    best_idx = split_indices[np.argmax(gains)]
    return gains.max(), Condition(
        feature, above, _round_threshold_between(values[best_idx], values[best_idx + 1])
    )


def _round_threshold_between(low: float, high: float) -> float:
    """Return a threshold in the middle half of the interval, with as few significant digits as possible."""
    margin = (high - low) / 4
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    return next(
        (value for value in candidates if low + margin <= value < high - margin),
        float(low),
    )
