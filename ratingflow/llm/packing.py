"""Pack documents into training sequences with little padding, splitting only those longer than one sequence.

Every partition gets the same length distribution and is packed with best-fit decreasing. Its sequence count is then
checked against a lower bound. Partitions above their bound pool the pieces of their least-filled sequences for
repacking. This repeats until every partition meets its bound or only one pool remains.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.errors import InputError, require_columns
from ratingflow.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from ratingflow.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from ratingflow.llm.documents import select_keyed_texts
from ratingflow.llm.tokenization import encode_batches
from ratingflow.llm.vocabulary import Vocabulary
from ratingflow.operators.ordering import add_row_numbers
from ratingflow.sources.scratch import materialize_with_metrics

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2
PARTITION_PIECES = 50_000
# Number of partitions that share a pool. Each contributes at most an equal fraction of ``PARTITION_PIECES``.
PARTITIONS_PER_POOL = 4

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = [
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
]
_IDENTITY_COLUMNS = ["serial", "position", "length"]
_PACKED_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _IDENTITY_COLUMNS + _PLACEMENT_COLUMNS),
        "pooled boolean",
    ]
)


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    separator: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize each document, add the ``separator`` and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document that fits in a sequence yields one piece, and a null or empty one yields only the separator. A longer
    document is split into full-length pieces, with the remainder first. Duplicate rows each yield their own pieces,
    and null ids are preserved.
    """

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encode_batches(
            batches, vocabulary, separator
        ):
            n_tokens = np.diff(offsets)
            n_pieces = -(-n_tokens // capacity)
            doc_index = segment_ids(n_pieces)
            piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            end = (
                n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(end, capacity)
            piece_columns = {
                "doc_id": doc_ids.take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
            }
            yield pa.record_batch(
                {
                    **piece_columns,
                    "length": length,
                    "ids": to_binary_array(token_ids, lengths_to_offsets(length)),
                }
            )

    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(split_documents, _PIECE_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PARTITION_PIECES,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence. Empty input returns no rows.

    Also adds an optimality certificate: the ``partition`` that packed the piece, its ``partition_sequences`` count
    (including pooled sequences), and ``partition_bound``, a lower bound on that count. These five columns overwrite
    any of the same name, and all others pass through. Ties in length are broken by ``doc_id`` and ``piece``, so the
    result does not depend on how the input is partitioned.
    """
    require_columns(pieces.columns, ["doc_id", "piece", "length"], "a table of pieces")
    rows = pieces.drop(*_PLACEMENT_COLUMNS).select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
    )
    rows, input_metrics = materialize_with_metrics(
        rows, "pieces", fitting=F.count_if(F.col("row.length").between(1, capacity))
    )
    if input_metrics["fitting"] != input_metrics["rows"]:
        raise InputError(f"every piece must have 1 to {capacity} tokens")

    lengths = rows.select(
        "serial",
        "row.doc_id",
        "row.piece",
        F.col("row.length").cast("long").alias("length"),
    )
    ranked = add_row_numbers(
        lengths,
        [],
        ["length", "doc_id", "piece", "serial"],
        stored_rows=input_metrics["rows"],
    )
    first_partition = 0
    n_partitions = max(1, ceil(input_metrics["rows"] / partition_pieces))
    # Start with one sequence per piece, distributed round-robin across partitions in length order.
    pending = ranked.withColumns(
        {
            "sequence_id": F.col("position"),
            "partition": F.col("position") % n_partitions,
        }
    )
    placements = []
    while True:
        max_pooled_pieces = (
            partition_pieces // PARTITIONS_PER_POOL if n_partitions > 1 else 0
        )
        packed = _repack(pending, capacity, max_pooled_pieces)
        packed, round_metrics = materialize_with_metrics(
            packed, "packed", pooled=F.count_if("pooled")
        )
        placements.append(
            packed.filter("NOT pooled").select("serial", *_PLACEMENT_COLUMNS)
        )
        if not round_metrics["pooled"]:
            return rows.join(reduce(DataFrame.union, placements), "serial").select(
                "row.*", *_PLACEMENT_COLUMNS
            )
        pool_index = F.floor(
            (F.col("partition") - first_partition) / PARTITIONS_PER_POOL
        )
        first_partition = first_partition + n_partitions
        n_partitions = ceil(n_partitions / PARTITIONS_PER_POOL)
        pending = packed.filter("pooled").withColumn(
            "partition", first_partition + pool_index
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``split_into_pieces`` output into one row per sequence.

    Each row has the sequence's token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        token_ids,
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.offset AS offsets"),
    )


def _repack(pending: DataFrame, capacity: int, max_pooled_pieces: int) -> DataFrame:
    """Repack each partition, keeping its current packing if that uses fewer sequences.

    A partition that exceeds its lower bound marks the pieces of its least-filled sequences as ``pooled``.
    """

    def repack_partition(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        lengths = rows["length"].to_numpy()
        partition = rows["partition"].to_numpy()
        current_bins = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)[1]
        bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)
        loads = np.bincount(bins, lengths).astype(np.int64)
        lower_bound = bin_count_lower_bound(lengths, capacity)

        pieces_by_bin = np.argsort(bins, kind="stable")
        offsets = np.empty_like(lengths)
        offsets[pieces_by_bin] = (
            lengths_to_offsets(lengths[pieces_by_bin])[:-1]
            - lengths_to_offsets(loads)[bins[pieces_by_bin]]
        )
        bins_by_load = np.argsort(loads, kind="stable")
        is_pooled = (loads < capacity) & (len(loads) > lower_bound)
        is_pooled[
            bins_by_load[np.cumsum(np.bincount(bins)[bins_by_load]) > max_pooled_pieces]
        ] = False
        result_columns = {
            "sequence_id": partition << 32 | bins,
            "offset": offsets,
            "partition": partition,
            "partition_sequences": np.full(len(bins), len(loads)),
            "partition_bound": np.full(len(bins), lower_bound),
            "pooled": is_pooled[bins],
        }
        return pa.table(
            {name: rows[name] for name in _IDENTITY_COLUMNS} | result_columns
        )

    by_partition = pending.select(
        *_IDENTITY_COLUMNS, "sequence_id", "partition"
    ).groupBy("partition")
    return by_partition.applyInArrow(repack_partition, _PACKED_SCHEMA)
