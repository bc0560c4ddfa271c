"""Exact deduplication using a stateful stream that tracks every text seen so far.

State is stored in RocksDB and never expires. For each digest it holds the first document's ID and source location
(file and row), but not its text. A later document with the same digest is a candidate, and only counts as a
duplicate once both texts have been fetched and compared in full.

An index is a directory. Each run ingests the files added since the previous run, and an interrupted run can simply
be restarted. Source files must not be moved or modified.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.errors import InputError
from ratingflow.joins import (
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
    semi_join,
    skew_lookup_join,
)
from ratingflow.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    filter_and_deduplicate,
    select_keyed_texts,
    sanitize_text,
)
from ratingflow.session import temporary_defaults
from ratingflow.sources import filesystem
from ratingflow.sources.scratch import (
    materialize_with_cleanup,
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)
from ratingflow.sources.tables import FILE_STREAM_OPTIONS
from ratingflow.streaming.sinks import STATE_PARTITIONS, use_rocksdb_state_store

_SOURCE_SCHEMA = "doc_id bigint, text string"
_LOCATOR_COLUMNS = ["file", "row"]
_ARRIVAL_SCHEMA = f"{ROW_KEY_SCHEMA}, digest binary, file string, row bigint"
# ``variant`` holds the text if it differs from the first text with that digest (a hash collision), else it is empty.
_LEDGER_SCHEMA = f"{_ARRIVAL_SCHEMA}, first_id bigint, variant string"
# A run accesses each state partition once, so executors neither keep it loaded nor preallocate disk space for it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalize_text(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


def update_index(
    spark: SparkSession,
    source_path: str,
    index_path: str,
    digest: Callable[[Column], Column] = sha256,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Index new files from ``source_path``, a Parquet file or directory with ``doc_id`` and ``text`` columns.

    :param digest: hashes normalized text to bytes. A weak hash slows the job but never merges different texts.
    :param state_partitions: see ``use_rocksdb_state_store``.
    """
    if not filesystem.exists(spark, source_path):
        raise InputError(f"there are no documents at {source_path}")
    if filesystem.escape_glob_paths([source_path]) != [source_path]:
        raise InputError(
            f"{source_path} looks like a pattern, and Spark's file stream would read its files many times over"
        )
    parent_dir, sep, basename = source_path.rstrip("/").rpartition("/")
    source_reader = spark.readStream.schema(_SOURCE_SCHEMA).options(
        **FILE_STREAM_OPTIONS
    )
    # The file stream requires a plain path to be a directory, whereas a glob can also match a single file.
    texts = _with_source_location(
        source_reader.parquet(
            parent_dir + sep + "{" + basename.replace(",", r"\,") + "}"
        )
    )
    text_hash = F.xxhash64("text").alias("text_hash")
    text_digest = digest(normalize_text(F.col("text"))).alias("digest")
    digest_writer = texts.select(
        "doc_id", text_hash, text_digest, *_LOCATOR_COLUMNS
    ).writeStream.trigger(availableNow=True)
    digest_writer.start(
        f"{index_path}/arrivals", "parquet", checkpointLocation=f"{index_path}/progress"
    ).awaitTermination()

    # Use a separate stream because it reads its input twice. Tasks pre-aggregate duplicates before accessing state.
    reader = spark.readStream.schema(_ARRIVAL_SCHEMA).option(
        "maxFileAge", FILE_STREAM_OPTIONS["maxFileAge"]
    )
    arrivals = reader.parquet(f"{index_path}/arrivals")
    entries = arrivals.withColumn(
        "entry",
        F.struct(F.current_timestamp().alias("since"), "doc_id", *_LOCATOR_COLUMNS),
    )
    state = entries.groupBy("digest").agg(F.min("entry").alias("first"))
    writer = arrivals.unionByName(
        state, allowMissingColumns=True
    ).writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch, batch_id: _write_ledger_batch(
            spark, batch, f"{index_path}/ledger/{batch_id}"
        )
    )
    with use_rocksdb_state_store(spark, state_partitions), temporary_defaults(
        spark, _STATE_STORE_CONF
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{index_path}/state"
        )
    query.awaitTermination()


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Return one row per indexed document, including dropped duplicates.

    Texts are duplicates if they are identical after ``normalize_text``, with null treated as empty. In each group,
    the row with the largest ``doc_id`` is marked ``kept``. Null IDs rank lowest, and ties go to the last row. The
    columns are ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``first_id``.
    ``first_id`` is the document the digest was first recorded for and, unlike ``keep_id``, never changes.
    """
    batch_paths = [
        f"{index_path}/ledger/{name}"
        for name in filesystem.list_complete_subfolders(spark, f"{index_path}/ledger")
    ]
    ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(*batch_paths)
    sort_key = F.struct("doc_id", *_LOCATOR_COLUMNS)
    groups = ledger.groupBy("digest", "variant").agg(
        F.max(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    with_groups = skew_lookup_join(
        ledger, groups.filter("group_size > 1"), ["digest", "variant"], "left"
    )
    max_sort_key = F.coalesce("best", sort_key)
    return with_groups.select(
        *ROW_KEY,
        max_sort_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        max_sort_key.eqNullSafe(sort_key).alias("kept"),
        "digest",
        "first_id",
    )


def find_exact_duplicates(spark: SparkSession, source_path: str) -> DataFrame:
    """Build a temporary index of one Parquet file or directory and return its ``read_index`` output.

    Empty input produces no rows.
    """
    index_path = scratch_path(spark, "copy-index")
    update_index(spark, source_path, index_path)
    return read_index(spark, index_path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, preserving all columns.

    The stream needs a file source, so the texts are staged in scratch storage for the duration of the search.
    """
    spark = docs.sparkSession

    def compute_keep_flags() -> DataFrame:
        staging_path = scratch_path(spark, "texts")
        select_keyed_texts(docs).select("doc_id", "text").write.parquet(staging_path)
        return find_exact_duplicates(spark, staging_path).select(*ROW_KEY, "kept")

    return filter_and_deduplicate(
        docs, materialize_with_cleanup(spark, "exact-copies", compute_keep_flags)
    )


def _with_source_location(docs: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path").alias("file")
    row_index = F.col("_metadata.row_index").alias("row")
    return docs.select("doc_id", sanitize_text().alias("text"), file_path, row_index)


def _write_ledger_batch(
    spark: SparkSession, batch: DataFrame, output_path: str
) -> None:
    """Write a micro-batch to the ledger by joining its new records to their state entries."""
    with scratch_scope(spark):
        # Stage the batch so state is committed once. The rest runs in the caller's session, with its configuration.
        batch.write.parquet(staging_path := scratch_path(spark, "batch"))
        rows = spark.read.schema(batch.schema).parquet(staging_path)
        first_seen = F.col("first")
        state_entries = rows.filter(first_seen.isNotNull()).select("digest", "first")
        matched = skew_lookup_join(
            rows.filter(first_seen.isNull()).drop("first"), state_entries, "digest"
        )
        is_candidate = (F.col("file") != first_seen["file"]) | (
            F.col("row") != first_seen["row"]
        )
        matched, metrics = materialize_with_metrics(
            matched,
            "matched",
            hits=F.count_if(is_candidate),
            path_bytes=F.max(F.octet_length("file")),
        )
        ledger = matched.withColumn("variant", F.lit(""))
        if metrics["hits"]:
            locator_bytes = (
                2 * metrics["hits"] * (metrics["path_bytes"] + 3 * ROW_OVERHEAD_BYTES)
            )
            texts = _fetch_texts(matched.filter(is_candidate), locator_bytes)
            # Grouping compares the full texts, and partial aggregation collapses duplicates before the shuffle.
            variants = texts.groupBy("digest", "text").agg(
                F.bool_or("is_first").alias("is_first")
            )
            collisions, collision_metrics = materialize_with_metrics(
                variants.filter("NOT is_first").drop("is_first"), "false-hits"
            )
            if collision_metrics["rows"]:
                collision_rows = semi_join(texts, collisions).select(
                    *_LOCATOR_COLUMNS, F.concat(F.lit("="), "text").alias("variant")
                )
                ledger = matched.join(collision_rows, _LOCATOR_COLUMNS, "left").fillna(
                    {"variant": ""}
                )
        ledger.withColumn("first_id", first_seen["doc_id"]).drop("first").write.parquet(
            output_path, "overwrite"
        )
        filesystem.mark_complete(spark, output_path)


def _fetch_texts(candidates: DataFrame, locator_bytes: int) -> DataFrame:
    """Fetch the normalized text of each candidate and its first-seen match, reading only their files."""
    candidate_locators = candidates.select(
        "digest", *_LOCATOR_COLUMNS, F.lit(False).alias("is_first")
    )
    first_locators = candidates.select(
        "digest", "first.file", "first.row", F.lit(True).alias("is_first")
    )
    files = [
        unquote(row.file)
        for row in candidate_locators.union(first_locators)
        .select("file")
        .distinct()
        .collect()
    ]
    docs = _with_source_location(
        candidates.sparkSession.read.schema(_SOURCE_SCHEMA).parquet(
            *filesystem.escape_glob_paths(files)
        )
    )
    locators = broadcast_if_small(
        candidate_locators.union(first_locators.distinct()), locator_bytes
    )
    return docs.join(locators, _LOCATOR_COLUMNS).withColumn(
        "text", normalize_text(F.col("text"))
    )
