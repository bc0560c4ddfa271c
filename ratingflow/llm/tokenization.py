"""Encode texts to token ids and decode them back, without a shuffle.

Ids are stored in the format training data loaders read: a binary column of little-endian unsigned 32-bit
integers, which ``numpy.frombuffer(ids, "<u4")`` converts to an array.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import to_binary_array, concat_bytes, split_batches
from ratingflow.llm.documents import select_keyed_texts
from ratingflow.llm.transducer import Decoder, Encoder
from ratingflow.llm.vocabulary import END_OF_TEXT, Vocabulary

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 4 * 2**20
CHUNK_IDS = 2**16


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full text of each row in ``docs``, returning ``doc_id`` and ``ids``.

    No tokens are added, and special tokens that appear in the text are encoded as their ids. Null or empty
    texts produce no ids. Merges of equal rank are applied left to right. Duplicate rows get identical ids, a
    null ``doc_id`` stays null, and empty input returns no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in encode_batches(batches, vocabulary):
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": to_binary_array(ids, offsets)}
            )

    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(encode, "doc_id bigint, ids binary")
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` of each row in ``encoded`` with a ``Decoder``, returning ``doc_id`` and ``text``.

    Special tokens are included in the output, and null ``ids`` decode to an empty string.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode_packed_ids(batch["ids"], vocabulary),
                }
            )

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return ids_df.mapInArrow(decode, "doc_id bigint, text string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the ``text`` that a model will see."""

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in encode_batches(batches, vocabulary):
            packed = to_binary_array(ids, offsets)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "ids": packed,
                    "text": _decode_packed_ids(packed, vocabulary),
                }
            )

    texts = select_keyed_texts(docs).select("doc_id", "text")
    return texts.mapInArrow(encode_and_decode, "doc_id bigint, ids binary, text string")


def encode_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    separator: int | None = None,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode texts in chunks, yielding each batch's ``doc_id`` column, flat token ids and per-text offsets.

    :param separator: optional token id to append to each text.
    """
    encoder = Encoder(vocabulary)
    for batch in split_batches(batches, max_bytes=CHUNK_BYTES):
        stream, _ = concat_bytes(batch["text"], END_OF_TEXT)
        chunks = np.split(stream, range(CHUNK_BYTES, len(stream), CHUNK_BYTES))
        ids = np.concatenate(
            [encoder.feed(chunk.tobytes()) for chunk in chunks], dtype=ID_TYPE
        )
        ends = np.flatnonzero(ids == vocabulary.end_id)
        if separator is None:
            yield batch["doc_id"], np.delete(ids, ends), np.append(
                0, ends - np.arange(len(ends))
            )
        else:
            ids[ends] = separator
            yield batch["doc_id"], ids, np.append(0, ends + 1)


def _decode_packed_ids(packed: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    decoder, texts = Decoder(vocabulary), []
    for value in packed.to_pylist():
        ids = np.frombuffer(value, ID_TYPE)
        parts = [
            decoder.feed(ids[start : start + CHUNK_IDS])
            for start in range(0, len(ids), CHUNK_IDS)
        ]
        texts.append("".join([*parts, decoder.finish()]))
    return pa.array(texts, pa.string())
