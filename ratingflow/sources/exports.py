"""Files exchanged between pipeline stages: ratings, latent vectors, embeddings and the vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ratingflow.errors import require_columns
from ratingflow.functions.vectors import (
    format_bracketed,
    format_vector,
    parse_bracketed,
)
from ratingflow.sources.csv_files import read_csv, write_csv
from ratingflow.sources.json_lines import write_json_lines
from ratingflow.sources.schemas import get_table_schema

CATEGORY_PREFIX = "category_"
# Columns of a prepared rating file that are strings even if their values look numeric.
PREPARED_TEXT_COLUMNS = ("review_id", "user_id", "business_id", "city")
EMBEDDING_COLUMNS = (
    "review_id",
    "user_id",
    "business_id",
    "date",
    "stars",
    "embedding",
)


def read_ratings(
    spark: SparkSession, paths: str | Sequence[str], numbered: bool = True
) -> DataFrame:
    """Read rating CSV files, each of which must have ``user_id``, ``business_id`` and ``stars``.

    :param numbered: ensure a ``row_no`` column, generated from the read order if any file lacks it.
    """
    required = ("user_id", "business_id", "stars")
    order_column = "row_no" if numbered else None
    return read_csv(
        spark,
        paths,
        get_table_schema("rating_files"),
        required=required,
        order_column=order_column,
    )


def read_vector_export(
    spark: SparkSession, paths: str | Sequence[str], id_column: str
) -> DataFrame:
    """Read CSV exports of vectors as ``row_no``, the id and the unparsed ``features`` string."""
    schema = StructType.fromDDL(f"row_no bigint, {id_column} string, features string")
    return read_csv(
        spark, paths, schema, required=(id_column, "features"), order_column="row_no"
    ).select(*schema.names)


def read_vector_exports(
    spark: SparkSession, users_path: str, businesses_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read a model's user and business vector exports."""
    return read_vector_export(spark, users_path, "user_id"), read_vector_export(
        spark, businesses_path, "business_id"
    )


def write_vector_export(vectors: DataFrame, id_map: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with each id's numeric index, its comma-separated vector and the id itself."""
    id_column, index_column = id_map.columns
    indexed_vectors = vectors.join(id_map, id_column)
    write_csv(
        indexed_vectors.select(
            index_column, format_vector("vector").alias("features"), id_column
        ),
        path,
    )


def write_embeddings(embeddings: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with ``EMBEDDING_COLUMNS``, formatting each vector as a bracketed list."""
    require_columns(embeddings.columns, EMBEDDING_COLUMNS, "the embedding table")
    write_csv(
        embeddings.select(*EMBEDDING_COLUMNS).withColumn(
            "embedding", format_bracketed("embedding")
        ),
        path,
    )


def read_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_embeddings``, parsing the vectors into numeric arrays."""
    schema = get_table_schema("review_embeddings", *EMBEDDING_COLUMNS[:-1]).add(
        "embedding", StringType()
    )
    df = read_csv(spark, path, schema).select(*EMBEDDING_COLUMNS)
    return df.withColumn("embedding", parse_bracketed(F.col("embedding")))


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Overwrite a folder with one JSON object: the category-to-index map, category count and column names."""
    entries = vocabulary.agg(
        F.sort_array(F.collect_list(F.struct("idx", "category"))).alias("entries")
    )
    metadata = entries.select(
        F.map_from_arrays("entries.category", "entries.idx").alias("category_to_idx"),
        F.size("entries").alias("n_categories"),
        F.transform(
            "entries.idx", lambda idx: F.concat(F.lit(CATEGORY_PREFIX), idx)
        ).alias("category_columns"),
    )
    write_json_lines(metadata, path)
