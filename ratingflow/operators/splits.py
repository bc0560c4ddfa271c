"""Split ratings into training, validation and test sets.

Every split function adds a ``split`` column. ``row_key`` names a column that is unique per row: it
breaks ties on date and seeds the random values, so every split is deterministic for any row order.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.numbers import shuffle_key, deterministic_uniform
from ratingflow.joins import flag_matching_keys, lookup_join
from ratingflow.operators.ordering import add_row_numbers, add_running_totals
from ratingflow.sources.scratch import materialize, materialize_with_metrics

SEED = 42
MIN_USER_ROWS = 3
_BUCKET_BITS = 12


class SplitNames(NamedTuple):
    """Labels for the three splits in the ``split`` column."""

    train: str = "train"
    validation: str = "validation"
    test: str = "test"


SPLITS = SplitNames()
# The names of the three rating files; the test file is called production.
RATING_FILE_SPLITS = SplitNames("training", "validation", "production")


def _validate_split_boundaries(*cuts: float) -> None:
    if not all(low < high for low, high in zip((0, *cuts), (*cuts, 1))):
        raise ValueError(
            "every split needs a share above zero, and the shares must add up to 1"
        )


def _assign_split_label(
    train_end: Column | int, validation_end: Column | int, names: SplitNames
) -> Column:
    position = F.col("position")
    return (
        F.when(position <= train_end, names.train)
        .when(position <= validation_end, names.validation)
        .otherwise(names.test)
    )


def _fraction_to_row_count(share: float) -> Column:
    return F.floor(F.col("n") * float(share))


def _build_user_histories(
    ratings: DataFrame, row_key: str, min_rows: int, stored_rows: int | None = None
) -> DataFrame:
    numbered = add_row_numbers(
        ratings,
        ["user_id"],
        [F.col("date").asc_nulls_last(), row_key],
        stored_rows=stored_rows,
    )
    return numbered.filter(F.col("n") >= min_rows)


def split_by_time(
    ratings: DataFrame,
    row_key: str,
    train_share: float = 0.6,
    validation_share: float = 0.2,
    min_rows: int = MIN_USER_ROWS,
    names: SplitNames = SPLITS,
    stored_rows: int | None = None,
) -> DataFrame:
    """Split each user's history by date, with at least one training and one validation row.

    Users with fewer than ``min_rows`` rows are dropped. Also adds ``position`` and the user's row count ``n``.
    For ``stored_rows``, see ``add_running_totals``.
    """
    _validate_split_boundaries(train_share, train_share + validation_share)
    n_train, n_validation = (
        F.greatest(_fraction_to_row_count(share), F.lit(1))
        for share in (train_share, validation_share)
    )
    histories = _build_user_histories(ratings, row_key, min_rows, stored_rows)
    return histories.withColumn(
        "split", _assign_split_label(n_train, n_train + n_validation, names)
    )


def split_by_time_cumulative(
    ratings: DataFrame,
    row_key: str,
    cuts: tuple[float, float] = (0.7, 0.85),
    min_rows: int = MIN_USER_ROWS,
    names: SplitNames = SPLITS,
) -> DataFrame:
    """Like ``split_by_time``, but split at two cumulative fractions, so a user may have no validation rows."""
    _validate_split_boundaries(*cuts)
    return _build_user_histories(ratings, row_key, min_rows).withColumn(
        "split", _assign_split_label(*map(_fraction_to_row_count, cuts), names)
    )


def split_each_user_at_random(
    ratings: DataFrame,
    row_key: str,
    cuts: tuple[float, float] = (0.6, 0.8),
    seed: int = SEED,
) -> DataFrame:
    """Randomly split each user's rows at two cumulative fractions. Also adds ``position`` and ``n``."""
    _validate_split_boundaries(*cuts)
    shuffled = add_row_numbers(
        ratings, ["user_id"], [shuffle_key(row_key, seed), row_key]
    )
    return shuffled.withColumn(
        "split", _assign_split_label(*map(_fraction_to_row_count, cuts), SPLITS)
    )


def hold_out_at_random(
    rows: DataFrame, row_key: str, train_share: float = 0.8, seed: int = SEED
) -> DataFrame:
    """Assign rows to training or test by Bernoulli sampling, so sizes are approximate. Requires no shuffle."""
    _validate_split_boundaries(train_share)
    in_training = deterministic_uniform(row_key, seed) < train_share
    return rows.withColumn(
        "split", F.when(in_training, SPLITS.train).otherwise(SPLITS.test)
    )


def split_to_exact_sizes(
    rows: DataFrame, row_key: str, held_out_share: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Randomly hold out exactly ``held_out_share`` of the rows, rounded up, with the larger half as test.

    To avoid a global sort, rows are bucketed by the leading bits of their shuffle key. Whole buckets are
    assigned by cumulative count, and only the buckets that span a split boundary (at most two) are ranked.
    """
    _validate_split_boundaries(held_out_share)
    sort_key = shuffle_key(row_key, seed)
    rows, metrics = materialize_with_metrics(
        rows.withColumn("_bucket", F.shiftright(sort_key, 64 - _BUCKET_BITS)), "shuffle"
    )
    buckets = add_running_totals(
        rows.groupBy("_bucket").count(), [], ["_bucket"], {"rows": F.col("count")}
    )

    n_rows = metrics["rows"]
    n_held_out = ceil(held_out_share * n_rows)
    train_end = n_rows - n_held_out
    validation_end = n_rows - ceil(n_held_out / 2)
    offset = F.col("rows_upto") - F.col("count")
    spans_boundary = [
        (offset < boundary) & (F.col("rows_upto") > boundary)
        for boundary in (train_end, validation_end)
    ]
    buckets = buckets.select(
        "_bucket", offset.alias("_before"), F.greatest(*spans_boundary).alias("_is_cut")
    )

    # Safe to broadcast: there are at most 2 ** _BUCKET_BITS buckets.
    with_offsets = rows.join(F.broadcast(buckets), "_bucket")
    ranked = add_row_numbers(
        with_offsets.filter("_is_cut"), ["_bucket"], [sort_key, row_key]
    ).drop("n")
    return (
        ranked.unionByName(
            with_offsets.filter("NOT _is_cut").withColumn("position", F.lit(1))
        )
        .withColumn("position", F.col("_before") + F.col("position"))
        .withColumn("split", _assign_split_label(train_end, validation_end, SPLITS))
        .drop("_bucket", "_before", "_is_cut", "position")
    )


def mark_warm_rows(
    splits: DataFrame,
    id_columns: Sequence[str] = ("business_id",),
    train: str = SPLITS.train,
) -> DataFrame:
    """Add ``kept`` to flag warm-start rows, whose ``id_columns`` values all occur in the training split."""
    splits = materialize(splits, "splits")
    training = splits.filter(F.col("split") == train)
    held_out = splits.filter(F.col("split") != train).withColumn("kept", F.lit(True))
    for name in id_columns:
        held_out = flag_matching_keys(held_out, training.select(name), "_known")
        held_out = held_out.withColumn("kept", F.col("kept") & F.col("_known")).drop(
            "_known"
        )
    return training.withColumn("kept", F.lit(True)).unionByName(held_out)


def flag_known_ids(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``user_known`` and ``business_known``: whether the id occurs in the training rows."""
    with_user_flag = flag_matching_keys(rows, training.select("user_id"), "user_known")
    return flag_matching_keys(
        with_user_flag, training.select("business_id"), "business_known"
    )


def summarize_splits(
    ratings: DataFrame,
    split_column: str = "split",
    train: str = SPLITS.train,
    min_rows: int = MIN_USER_ROWS,
) -> DataFrame:
    """Count rows, distinct ids, active users and cold-start rows per split."""
    pair_counts = ratings.groupBy(split_column, "user_id", "business_id").agg(
        F.count("*").alias("n_rows")
    )
    pair_counts = flag_known_ids(
        pair_counts, ratings.filter(F.col(split_column) == train)
    )

    def count_cold_rows(is_warm: Column) -> Column:
        return F.sum(F.when(is_warm, 0).otherwise(F.col("n_rows")))

    user_counts = pair_counts.groupBy(split_column, "user_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count_cold_rows(F.col("business_known")).alias("n_cold_business"),
        count_cold_rows(F.col("business_known") & F.col("user_known")).alias(
            "n_cold_either"
        ),
    )
    totals = user_counts.groupBy(split_column).agg(
        F.count("user_id").alias("n_users"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("n_rows") >= min_rows)).alias(
            "n_active_users"
        ),
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_cold_business", "n_cold_either")
        ),
    )
    business_counts = ratings.groupBy(split_column).agg(
        F.count_distinct("business_id").alias("n_businesses")
    )
    return lookup_join(totals, business_counts, split_column).select(
        split_column,
        "n_rows",
        "n_users",
        "n_businesses",
        "n_active_users",
        "n_cold_business",
        "n_cold_either",
    )
