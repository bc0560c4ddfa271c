"""Row numbers and running totals that scale to skewed groups.

A window function sorts each group in a single task. Groups that are too large for that are
range-partitioned into consecutive slices. Running totals are computed per slice and then offset by
the totals of the preceding slices. The result matches that of a plain window function.
"""

from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    anti_join,
    semi_join,
    lookup_join,
)
from ratingflow.session import get_shuffle_partitions, get_task_slots
from ratingflow.sources.scratch import materialize, materialize_with_metrics

MAX_GROUP_ROWS = 100_000
_SLICES_PER_PARTITION = 4


class _SkewedGroupStats(NamedTuple):
    """Group count, total row count and maximum key size of the groups too large for one task."""

    groups: int
    rows: int
    key_bytes: int


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
    max_group_rows: int = MAX_GROUP_ROWS,
    stored_rows: int | None = None,
) -> DataFrame:
    """For each weight, add its inclusive running total ``<name>_upto`` and group total ``<name>_total``.

    Keys must not be null, and ``order_by`` must be unique within each group. Without keys the whole
    table is one group. The input is evaluated once, eagerly.

    :param stored_rows: row count, or an upper bound, of an already materialized input; skips materialization.
    """
    df, metrics = (
        materialize_with_metrics(df, "ordering")
        if stored_rows is None
        else (df, {"rows": stored_rows})
    )
    if metrics["rows"] <= max_group_rows:
        return _add_windowed_totals(df, keys, order_by, weights)
    if not keys:
        return _add_sliced_totals(
            df,
            keys,
            order_by,
            weights,
            _SkewedGroupStats(groups=1, rows=metrics["rows"], key_bytes=0),
        )

    skewed_groups, skew_metrics = materialize_with_metrics(
        df.groupBy(*keys).count().filter(F.col("count") > max_group_rows),
        "hot-groups",
        held=F.sum("count"),
        key_bytes=F.max(F.octet_length(F.struct(*keys).cast("string"))),
    )
    if not skew_metrics["rows"]:
        return _add_windowed_totals(df, keys, order_by, weights)
    skew_stats = _SkewedGroupStats(
        groups=skew_metrics["rows"],
        rows=skew_metrics["held"],
        key_bytes=skew_metrics["key_bytes"],
    )
    skewed_keys = broadcast_if_small(
        skewed_groups.select(*keys),
        skew_stats.groups * (skew_stats.key_bytes + ROW_OVERHEAD_BYTES),
    )
    skewed_totals = _add_sliced_totals(
        semi_join(df, skewed_keys), keys, order_by, weights, skew_stats
    )
    return _add_windowed_totals(
        anti_join(df, skewed_keys), keys, order_by, weights
    ).unionByName(skewed_totals)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_group_rows: int = MAX_GROUP_ROWS,
    stored_rows: int | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``n``, the group size."""
    numbered = add_running_totals(
        df, keys, order_by, {"_row": F.lit(1)}, max_group_rows, stored_rows
    )
    return numbered.withColumnsRenamed({"_row_upto": "position", "_row_total": "n"})


def _add_windowed_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "upto": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(weight).over(frame)
            for name, weight in weights.items()
            for suffix, frame in frames.items()
        }
    )


def _add_sliced_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
    skew_stats: _SkewedGroupStats,
) -> DataFrame:
    n_tasks = max(
        ceil(skew_stats.rows / MAX_GROUP_ROWS), get_task_slots(df.sparkSession)
    )
    # Slices are hash-partitioned, so each partition needs several to balance the load.
    n_slices = _SLICES_PER_PARTITION * min(
        n_tasks, get_shuffle_partitions(df.sparkSession)
    )
    # Range boundaries are nondeterministic, so materialize the slice ids before using them.
    partitioned = df.repartitionByRange(n_slices, *keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    df = materialize(partitioned, "slices")
    slice_keys = [*keys, "_slice"]

    slice_sums = df.groupBy(*slice_keys).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    offsets = _add_windowed_totals(
        slice_sums, keys, ["_slice"], {name: F.col(name) for name in weights}
    ).select(
        *slice_keys,
        *(f"{name}_total" for name in weights),
        *(
            (F.col(f"{name}_upto") - F.col(name)).alias(f"{name}_before")
            for name in weights
        ),
    )
    # Groups are contiguous, so there is at most one offset row per group plus one per slice.
    offset_row_bytes = skew_stats.key_bytes + ROW_OVERHEAD_BYTES * (1 + len(weights))
    offsets = broadcast_if_small(
        offsets, (skew_stats.groups + n_slices) * offset_row_bytes
    )
    local_totals = _add_windowed_totals(df, slice_keys, order_by, weights).drop(
        *(f"{name}_total" for name in weights)
    )
    # Every slice has an offset; the left join only stops Spark from moving the large side to the offsets.
    return (
        lookup_join(local_totals, offsets, slice_keys, "left")
        .withColumns(
            {
                f"{name}_upto": F.col(f"{name}_upto") + F.col(f"{name}_before")
                for name in weights
            }
        )
        .drop("_slice", *(f"{name}_before" for name in weights))
    )
