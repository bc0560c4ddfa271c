"""Prune users and businesses with too few ratings to get the k-core of the rating graph.

A pruning round drops the sparse users and then the sparse businesses. Recounting and rewriting the
ratings for each of those steps would shuffle the full table twenty times. Instead, the ratings are
materialized once and the state is a row count per id. Each step looks up the ratings of the newly
pruned ids, which are soon few enough to broadcast, and subtracts them from their neighbours' counts.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.joins import (
    MAX_BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    semi_join,
    lookup_join,
)
from ratingflow.operators.ratings import PAIR_COLUMNS, drop_null_ids
from ratingflow.sources.scratch import (
    checkpoint,
    materialize_with_metrics,
    run_with_metrics,
)

log = logging.getLogger(__name__)

MIN_RATINGS = 3
MAX_ROUNDS = 10


class PruningRoundStats(NamedTuple):
    """Row counts before a round, after its user step and at its end, plus the remaining id counts."""

    round_no: int
    rows_before: int
    rows_after_users: int
    rows_after: int
    n_users: int
    n_businesses: int

    @property
    def converged(self) -> bool:
        """Whether the round dropped no rows."""
        return self.rows_after == self.rows_before


@dataclass(frozen=True)
class PruningResult:
    """The ratings that remain after pruning, with per-round statistics."""

    ratings: DataFrame
    history: list[PruningRoundStats]

    @property
    def converged(self) -> bool:
        """False if the round limit stopped pruning, in which case sparse users may remain."""
        return self.history[-1].converged


def prune_to_k_core(
    ratings: DataFrame,
    min_user_ratings: int = MIN_RATINGS,
    min_business_ratings: int = MIN_RATINGS,
    max_rounds: int | None = MAX_ROUNDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> PruningResult:
    """Prune until a round drops no rows or ``max_rounds`` is reached; ``None`` means no limit.

    Thresholds apply to row counts, not distinct neighbours. Rows with a null id are dropped first.
    """
    if min(min_user_ratings, min_business_ratings) < 1 or (
        max_rounds is not None and max_rounds < 1
    ):
        raise ValueError("the minimum counts and max_rounds must be at least 1")
    (history,), core_ratings = _prune_at_thresholds(
        ratings,
        [min_user_ratings],
        [min_business_ratings],
        max_rounds,
        max_broadcast_bytes,
    )
    for stats in history:
        log.info(
            "pruning round %d: %d -> %d rows",
            stats.round_no,
            stats.rows_before,
            stats.rows_after,
        )
    if history[-1].converged:
        log.info("pruning converged")
    else:
        log.warning("pruning stopped at its limit of %d before converging", max_rounds)
    return PruningResult(core_ratings.select(*ratings.columns), history)


def compute_core_sizes(
    ratings: DataFrame, thresholds: Sequence[int]
) -> dict[int, PruningRoundStats]:
    """Return the converged round's statistics for each threshold. All thresholds share the same scans."""
    histories, _ = _prune_at_thresholds(
        ratings.select(*PAIR_COLUMNS), thresholds, thresholds, None, MAX_BROADCAST_BYTES
    )
    return {threshold: history[-1] for threshold, history in zip(thresholds, histories)}


def _prune_at_thresholds(
    ratings: DataFrame,
    user_thresholds: Sequence[int],
    business_thresholds: Sequence[int],
    max_rounds: int | None,
    max_broadcast_bytes: int,
) -> tuple[list[list[PruningRoundStats]], DataFrame]:
    """Prune at one or more levels, each a pair of user and business thresholds.

    Returns every level's history and the remaining ratings, which are only valid for a single level.
    """
    ratings, metrics = materialize_with_metrics(drop_null_ids(ratings), "ratings")
    users = _Side(ratings, "user_id", user_thresholds, max_broadcast_bytes)
    businesses = _Side(ratings, "business_id", business_thresholds, max_broadcast_bytes)
    histories = [[] for _ in user_thresholds]

    active_histories = dict(enumerate(histories))
    users.step(partners=None)
    while active_histories:
        user_stats = users.tallies
        remaining_users = users.standing
        businesses.step(users)
        # Only the next user step shows which users lost their last row in this round.
        users.step(businesses)
        for level, history in list(active_histories.items()):
            rows_before = history[-1].rows_after if history else metrics["rows"]
            rows_after_users = rows_before - user_stats[level].rows_dropped
            rows_after = rows_after_users - businesses.tallies[level].rows_dropped
            id_counts = (
                users.tallies[level].ids_before,
                businesses.tallies[level].ids_after,
            )
            history.append(
                PruningRoundStats(
                    len(history) + 1,
                    rows_before,
                    rows_after_users,
                    rows_after,
                    *id_counts
                )
            )
            if history[-1].converged or len(history) == max_rounds:
                del active_histories[level]

    remaining_user_ratings = semi_join(ratings, remaining_users.select("user_id"))
    return histories, semi_join(
        remaining_user_ratings, businesses.standing.select("business_id")
    )


class _PruningStepStats(NamedTuple):
    """Counts for one pruning step at one level: ids with rows before and after it, and rows dropped."""

    ids_before: int
    ids_after: int
    rows_dropped: int


class _Side:
    """Pruning state for one side of the bipartite rating graph: users or businesses.

    :ivar standing: ``level``, id and ``rows_left`` of the ids that have not been pruned.
    :ivar fallen: ``level`` and id of the ids pruned in the latest step.
    :ivar tallies: the latest step's statistics by level.
    :ivar unsettled: the levels at which the latest step has not yet propagated to the other side.
    """

    def __init__(
        self,
        ratings: DataFrame,
        id_column: str,
        thresholds: Sequence[int],
        max_broadcast_bytes: int,
    ):
        self.id_column = id_column
        self.unsettled = list(range(len(thresholds)))
        exploded_levels = F.explode(F.lit(self.unsettled)).alias("level")
        counts = ratings.groupBy(id_column).agg(F.count("*").alias("rows_left"))
        self.standing = counts.select(exploded_levels, id_column, "rows_left")
        self.fallen: DataFrame | None = None
        self.tallies: dict[int, _PruningStepStats] = {}

        self._pairs = ratings.select(*PAIR_COLUMNS)
        self._stands = F.col("rows_left") >= F.lit(list(thresholds))[F.col("level")]
        self._max_broadcast_bytes = max_broadcast_bytes
        id_bytes = F.octet_length(F.col(id_column).cast("string")) + ROW_OVERHEAD_BYTES
        self._figures = {
            "tallies": F.array(*map(_build_step_stats_agg, self.unsettled)),
            "fallen_bytes": F.sum(F.when(~F.col("stands"), id_bytes)),
        }

    def step(self, partners: "_Side | None") -> None:
        """Subtract the ratings of the ids just pruned from ``partners``, then prune ids below the threshold."""
        levels = partners.unsettled if partners else self.unsettled
        self.tallies = {
            level: _PruningStepStats(prev.ids_after, prev.ids_after, 0)
            for level, prev in self.tallies.items()
        }
        if levels:
            counts = self._recount(partners) if partners else self.standing
            counts, metrics = run_with_metrics(
                counts.withColumn("stands", self._stands), checkpoint, **self._figures
            )
            self.tallies |= {
                level: _PruningStepStats(*metrics["tallies"][level]) for level in levels
            }
            self.standing = counts.filter("stands").drop("stands")
            pruned_ids = counts.filter("NOT stands").drop("stands", "rows_left")
            self.fallen = broadcast_if_small(
                pruned_ids, metrics["fallen_bytes"] or 0, self._max_broadcast_bytes
            )
        self.unsettled = [
            level
            for level in levels
            if self.tallies[level].rows_dropped or not partners
        ]

    def _recount(self, partners: "_Side") -> DataFrame:
        decrements = lookup_join(
            self._pairs, partners.fallen, partners.id_column
        ).selectExpr("level", self.id_column, "-1")
        # Previously pruned ids have only negative rows in the union, so they are filtered out here.
        return (
            self.standing.filter(F.col("level").isin(partners.unsettled))
            .union(decrements)
            .groupBy("level", self.id_column)
            .agg(
                F.expr("sum(rows_left) AS rows_left"),
                F.expr("max(rows_left) > 0 AS stood"),
            )
            .filter("stood")
            .drop("stood")
        )


def _build_step_stats_agg(level: int) -> Column:
    """Build the aggregate that computes the ``_PruningStepStats`` fields for one level."""
    rows_left, meets_threshold = (
        F.when(F.col("level") == level, F.col(name)) for name in ("rows_left", "stands")
    )
    return F.array(
        F.count_if(rows_left > 0),
        F.count_if(meets_threshold),
        F.coalesce(F.sum(F.when(~meets_threshold, rows_left)), F.lit(0)),
    )
