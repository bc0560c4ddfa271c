"""Skew-aware lookup joins for large fact tables, where a single key may account for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.columns import named

MAX_BROADCAST_BYTES = 64 * 2**20
# Per-row broadcast overhead, in addition to the size of the key string.
ROW_OVERHEAD_BYTES = 32

HOT_KEY_ROWS = 50_000
# Only the most frequent keys are salted; any other key has too small a fraction of the rows to cause skew.
MAX_HOT_KEYS = 10_000


def broadcast_if_small(
    df: DataFrame, size_bytes: int, limit: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the measured size is within ``limit``; otherwise leave the DataFrame to be shuffled."""
    return F.broadcast(df) if size_bytes <= limit else df


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key, allowing AQE to split skewed partitions.

    No broadcast is forced. Spark broadcasts a side if it is small enough, and otherwise splits skewed
    partitions across tasks. Splitting requires both sides to come directly from a shuffle, but a table
    just grouped by the join key reuses its existing partitioning. Rewriting the key as an equivalent
    expression forces the required shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return fact_df.join(
        lookup_df.withColumns({key: F.greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def skew_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join like ``lookup_join``, but salt hot keys explicitly to handle skew regardless of session settings.

    Key frequencies are computed first. Fact rows for keys with more than ``hot_key_rows`` rows are salted into
    buckets of about that size using a full-row hash, and lookup rows are replicated for each salt value. The
    result matches an unsalted join. Join keys must have the same types on both sides.

    :param counted_in: a DataFrame to count keys in, with a key distribution similar to ``fact_df``
        but cheaper to scan twice.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    counts_df = (
        (fact_df if counted_in is None else counted_in)
        .groupBy(key_hash.alias("_hot_key"))
        .count()
    )
    hot_df = (
        counts_df.filter(F.col("count") > hot_key_rows)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )
    buckets_df = F.broadcast(
        hot_df.select(
            "_hot_key", F.ceil(F.col("count") / hot_key_rows).alias("_shares")
        )
    )
    n_salts = F.coalesce("_shares", F.lit(1))

    salted_df, replicated_df = (
        df.join(buckets_df, key_hash == F.col("_hot_key"), "left")
        .withColumn("_share", salt)
        .drop(*buckets_df.columns)
        for df, salt in (
            (fact_df, F.pmod(F.xxhash64(*map(named, fact_df.columns)), n_salts)),
            (lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        )
    )
    return salted_df.join(replicated_df, [*join_keys, "_share"], how).drop("_share")


def semi_join(fact_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with a matching key in ``keys_df``. Null keys never match."""
    return lookup_join(fact_df, keys_df, keys_df.columns, "left_semi")


def anti_join(fact_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no matching key in ``keys_df`` (the complement of ``semi_join``)."""
    return lookup_join(fact_df, keys_df, keys_df.columns, "left_anti")


def flag_matching_keys(fact_df: DataFrame, keys_df: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``keys_df``, which may contain duplicates."""
    lookup_df = keys_df.distinct().withColumn(flag, F.lit(True))
    return lookup_join(fact_df, lookup_df, keys_df.columns, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )
