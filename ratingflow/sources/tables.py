"""Read and write Parquet tables."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingflow.session import run_concurrently
from ratingflow.sources.schemas import TABLE_SCHEMAS

# Process a backlog in bounded micro-batches, and never skip a file because of its age.
FILE_STREAM_OPTIONS = {"maxFilesPerTrigger": 10_000, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that picks up new files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    # The streaming source requires a literal path to be a folder; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads from it."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Call ``write_table`` for several tables concurrently, writing each to ``<output_dir>/<name>``."""
    write_steps = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return run_concurrently(next(iter(tables.values())).sparkSession, *write_steps)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
