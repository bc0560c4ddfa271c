"""Byte-balanced sharding that co-locates similar documents, using the leaves of a k-d tree over their metadata."""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ratingflow.errors import require_columns
from ratingflow.functions.columns import named
from ratingflow.joins import skew_lookup_join
from ratingflow.llm.documents import sanitize_text
from ratingflow.llm.kd_tree import build_kd_tree
from ratingflow.matrices import to_matrix
from ratingflow.operators.ordering import add_row_numbers
from ratingflow.sources.scratch import materialize, materialize_with_metrics

TARGET_BYTES = 2**30
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# Duplicates are co-located unless their total size exceeds both this fraction of a shard and the largest document.
MAX_GROUP_SHARE = 0.1
# Shards with more documents than this are written by multiple tasks.
SLOTS_PER_TASK = 500_000

# A coordinate holds a dimension's scaled value in its high bits and a pseudorandom tiebreaker in its low bits.
_VALUE_BITS, _TIE_BITS, _COPY_BITS = 24, 38, 28


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source"),
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32`` and zero-based ``shard`` and ``slot`` for each row of ``docs``.

    ``size`` is the text's UTF-8 byte length (0 for null) plus ``RECORD_OVERHEAD_BYTES``. Shard sizes deviate from
    the mean by little more than the largest document or unsplit duplicate group; with very few documents, some
    shards are empty. Slots are ordered by ``doc_id``, nulls first. Metadata ties are broken by a hash of the text.
    Duplicate rows each get a slot, and empty input returns no rows.

    :param dimensions: metadata columns to split on, in addition to log size. Numeric values keep their order, with
        null and non-finite values lowest. Other values, including null, are grouped by equality only.
    :param target_bytes: upper bound on the average shard size.
    :param n_shards: fixed number of shards, overriding ``target_bytes``.
    """
    return _plan_shards(docs, dimensions, target_bytes, n_shards)[1].drop("serial")


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str] = ("lang", "source"),
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
) -> DataFrame:
    """Write ``docs`` to a new Parquet directory in ``shard=<number>`` partitions, sharded as in ``assign_shards``.

    Every row is written once with all its columns and nulls preserved, and each file is sorted by ``slot``. Existing
    ``slot`` and ``shard`` columns are replaced. Empty shards and empty input produce no partition directories.

    :return: one row per written ``shard``, with its ``n_documents`` and ``size``.
    """
    data_cols = (
        named(name) for name in docs.columns if name.lower() not in ("shard", "slot")
    )
    metadata_df, assignments = _plan_shards(
        docs, dimensions, target_bytes, n_shards, F.struct(*data_cols).alias("row")
    )
    sharded_df = (
        metadata_df.select("serial", "row")
        .join(assignments, "serial")
        .select("row.*", "slot", "shard")
    )
    partitioned_df = sharded_df.repartition(
        "shard", F.floor(F.col("slot") / SLOTS_PER_TASK)
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return assignments.groupBy("shard").agg(
        F.count("*").alias("n_documents"), F.sum("size").alias("size")
    )


def _plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int,
    n_shards: int | None,
    *passthrough_cols: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return materialized metadata with ``passthrough_cols``, and shard assignments. The join key is ``serial``."""
    require_columns(
        docs.columns, ["doc_id", "text", *dimensions], "a table of documents"
    )
    if target_bytes < 1 or n_shards is not None and n_shards < 1:
        raise ValueError("there must be at least one shard, of at least one byte")
    size = F.octet_length(sanitize_text()).cast("long") + RECORD_OVERHEAD_BYTES
    axes = [*(_dimension_value(docs, name) for name in dimensions), F.log(size)]
    axis_cols = {f"value_{i}": axis for i, axis in enumerate(axes)}
    df = docs.select(
        F.col("doc_id").cast("long"),
        size.alias("size"),
        F.crc32(sanitize_text().cast("binary")).alias("text_crc32"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
        F.monotonically_increasing_id().alias("serial"),
        *(axis.alias(name) for name, axis in axis_cols.items()),
        *passthrough_cols,
    )
    bounds = {name: F.array(F.min(name), F.max(name)) for name in axis_cols}
    df, metrics = materialize_with_metrics(
        df, "metadata", total=F.sum("size"), largest=F.max("size"), **bounds
    )
    total_bytes = metrics["total"] or 0
    n_shards = n_shards or max(1, ceil(total_bytes / target_bytes))

    max_group_bytes = max(
        metrics["largest"] or 0, MAX_GROUP_SHARE * total_bytes / n_shards
    )
    points = materialize(
        _with_coordinates(
            df, {name: list(metrics[name]) for name in axis_cols}, max_group_bytes
        ),
        "points",
    )
    tree = build_kd_tree(
        points.withColumn("weight", F.col("size")), len(axis_cols), n_shards
    )

    @F.arrow_udf("int")
    def find_shard(coordinates: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(to_matrix(coordinates, np.int64)), pa.int32())

    sharded_df = points.withColumn("shard", find_shard("coordinates")).drop(
        "coordinates"
    )
    numbered_df = add_row_numbers(
        sharded_df, ["shard"], ["doc_id", "text_crc32", "serial"]
    )
    slot = (F.col("position") - 1).alias("slot")
    return df, numbered_df.select(
        "doc_id", "size", "text_crc32", "shard", slot, "serial"
    )


def _dimension_value(docs: DataFrame, name: str) -> Column:
    if not isinstance(docs.schema[name].dataType, NumericType):
        return F.xxhash64(named(name)).cast("double")
    # Halve the values so that the difference between any two cannot overflow to infinity.
    value = named(name).cast("double") / 2
    return F.when(F.abs(value) < float("inf"), value)


def _with_coordinates(
    df: DataFrame, bounds: dict[str, list], max_group_bytes: float
) -> DataFrame:
    """Add ``coordinates``. Duplicates share a point; groups over ``max_group_bytes`` are salted to nearby points."""
    groups = df.groupBy("text_hash").agg(
        F.count("*").alias("copies"),
        (F.sum("size") > max_group_bytes).alias("heavy"),
        F.struct(*(F.min(name).alias(name) for name in bounds)).alias("shared"),
    )
    salt = F.when(
        F.col("heavy"), F.pmod(F.xxhash64("serial"), F.lit(2**_COPY_BITS))
    ).otherwise(0)
    tiebreaker = F.pmod("text_hash", F.lit(2**_TIE_BITS - 2**_COPY_BITS)) + salt
    coordinates = []
    for name, (low, high) in bounds.items():
        scaled = (
            (F.coalesce(f"shared.{name}", name, F.lit(low)) - low) / (high - low)
            if low != high
            else F.lit(0)
        )
        coordinates.append(
            F.shiftleft((scaled * (2**_VALUE_BITS - 1)).cast("long"), _TIE_BITS)
            + tiebreaker
        )
    joined_df = skew_lookup_join(df, groups.filter("copies > 1"), "text_hash", "left")
    return joined_df.select(
        "doc_id",
        "size",
        "text_crc32",
        "serial",
        F.array(*coordinates).alias("coordinates"),
    )
