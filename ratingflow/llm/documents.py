"""Helpers for selecting operator inputs from a document DataFrame and filtering it by operator results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.errors import require_columns
from ratingflow.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from ratingflow.sources.scratch import materialize_with_metrics

# Composite key that identifies rows even when an ID is null or reused. Rows with the same key are duplicates.
ROW_KEY = ["doc_id", "text_hash"]
ROW_KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_hash`` and the sanitized ``text``, to avoid collisions with output columns."""
    require_columns(docs.columns, ["doc_id", "text"], "a table of documents")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``ROW_KEY`` appears in ``rejected``, preserving all columns."""
    rejected, metrics = materialize_with_metrics(
        rejected.select(*ROW_KEY).distinct(), "rejected"
    )
    return _join_on_row_key(docs, rejected, metrics["rows"], "left_anti")


def filter_and_deduplicate(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept``, deduplicated by row key and with all columns preserved.

    :param keep_flags: one row per document, with its ``ROW_KEY`` and ``kept`` flag.
    """
    key_stats = keep_flags.groupBy(*ROW_KEY).agg(
        F.count("*").alias("repeats"), F.bool_or("kept").alias("kept")
    )
    affected_keys = key_stats.filter((F.col("repeats") > 1) | ~F.col("kept"))
    affected_keys, metrics = materialize_with_metrics(
        affected_keys, "exceptions", repeated=F.count_if("kept")
    )
    unaffected_docs = _join_on_row_key(
        docs, affected_keys, metrics["rows"], "left_anti"
    )
    if not metrics["repeated"]:
        return unaffected_docs
    duplicate_docs = _join_on_row_key(
        docs, affected_keys.filter("kept"), metrics["repeated"], "left_semi"
    )
    return unaffected_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _join_on_row_key(
    docs: DataFrame, keys: DataFrame, n_keys: int, how: str
) -> DataFrame:
    keys = broadcast_if_small(keys.select(*ROW_KEY), n_keys * (16 + ROW_OVERHEAD_BYTES))
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        F.xxhash64(sanitize_text()) == keys["text_hash"]
    )
    return docs.join(keys, join_condition, how)
