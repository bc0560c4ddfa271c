"""Serve streaming recommendation requests and keep the user vector table up to date."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.errors import InputError
from ratingflow.operators.vector_tables import (
    RANK,
    get_latest_per_id,
    parse_valid_vectors,
)
from ratingflow.recommend.responses import answer_requests
from ratingflow.recommend.top_k import open_catalogue
from ratingflow.session import run_concurrently
from ratingflow.sources.csv_files import CSV_FILES
from ratingflow.sources.exports import read_vector_export
from ratingflow.sources.keyed_table import KeyedTable
from ratingflow.sources.scratch import (
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)
from ratingflow.sources.tables import FILE_STREAM_OPTIONS
from ratingflow.streaming.events import deduplicate_events
from ratingflow.streaming.sinks import LiveTable, start_table_stream

log = logging.getLogger(__name__)

_RESPONSE_SCHEMA = "request_id bigint, user_id string, status string, business_ids array<string>, scores array<double>"
_VECTOR_SCHEMA = "user_id string, row_no bigint, vector array<float>"


def serve_requests(
    requests: DataFrame,
    user_vectors_path: str,
    item_vectors_path: str,
    output_path: str,
    rank: int = RANK,
    lateness: str | None = None,
    every: str | None = None,
) -> LiveTable:
    """Load user and item vectors from CSV and write exactly one response per request to ``output_path``.

    Malformed vector rows are skipped.

    :param user_vectors_path: a CSV directory, or the table maintained by ``ingest_vector_exports``. With a table,
        each micro-batch is served from its latest snapshot.
    :raises InputError: if there are no valid user vectors or no valid business vectors.
    """
    spark = requests.sparkSession
    is_keyed_table = KeyedTable.is_at(requests.sparkSession, user_vectors_path)

    def read_exported_vectors(export_dir: str, id_column: str) -> DataFrame:
        valid_vectors = parse_valid_vectors(
            read_vector_export(spark, export_dir, id_column), id_column, rank
        )
        return get_latest_per_id(valid_vectors, id_column, "vector")

    def read_user_table() -> DataFrame:
        return (
            KeyedTable.open(spark, user_vectors_path)
            .read()
            .filter(F.size("vector") == rank)
            .select("user_id", "vector")
        )

    (users, user_metrics), catalogue = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            (
                read_user_table()
                if is_keyed_table
                else read_exported_vectors(user_vectors_path, "user_id")
            ),
            "users",
        ),
        lambda: open_catalogue(read_exported_vectors(item_vectors_path, "business_id")),
    )
    report = {"user_vectors": user_metrics["rows"], "business_vectors": catalogue.size}
    log.info("loaded %s", report)
    if not user_metrics["rows"] or not catalogue.size:
        raise InputError(
            f"cannot serve with {user_metrics['rows']} user vectors and {catalogue.size} business vectors"
        )

    table = KeyedTable(
        spark, output_path, ["request_id"], StructType.fromDDL(_RESPONSE_SCHEMA)
    )

    def upsert_responses(batch: DataFrame, batch_id: int) -> None:
        # Stateful streams run without adaptive query execution, which the join needs to handle user skew.
        # Materialize the batch and process it in the application's own session instead.
        with scratch_scope(spark):
            batch.write.parquet(batch_path := scratch_path(spark, "requests"))
            batch_requests = spark.read.schema(batch.schema).parquet(batch_path)
            table.upsert(
                answer_requests(
                    batch_requests,
                    read_user_table() if is_keyed_table else users,
                    catalogue,
                ),
                batch_id,
            )

    unique_requests = deduplicate_events(
        requests, "request_id", "user_id", "k", lateness=lateness
    )
    return replace(
        start_table_stream(unique_requests, table, upsert_responses, every),
        report=report,
    )


def ingest_vector_exports(
    spark: SparkSession,
    export_dir: str,
    table_path: str,
    versioned: bool = False,
    every: str | None = None,
) -> LiveTable:
    """Upsert valid user vectors from each new CSV file in ``export_dir`` into the table at ``table_path``.

    Only file paths are streamed. The files are then read separately to resolve columns by header,
    because Spark's streaming CSV source would resolve them by position.

    :param versioned: if true, the files have a ``row_no`` column and each user's highest ``row_no`` is kept,
        regardless of arrival order. Otherwise the last vector read is kept.
    """
    schema = StructType.fromDDL(_VECTOR_SCHEMA)
    table = KeyedTable(
        spark, table_path, ["user_id"], schema, version="row_no" if versioned else None
    )
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter=CSV_FILES, **FILE_STREAM_OPTIONS)
        .load(export_dir)
        .select("path", "length")
    )

    def upsert_vectors(files: DataFrame, batch_id: int) -> None:
        if paths := [file.path for file in files.collect() if file.length]:
            vectors = parse_valid_vectors(
                read_vector_export(spark, paths, "user_id"), "user_id"
            )
            table.upsert(
                get_latest_per_id(vectors, "user_id", "row_no", "vector"), batch_id
            )

    return start_table_stream(file_stream, table, upsert_vectors, every)
