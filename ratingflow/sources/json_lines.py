"""Read and write JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from ratingflow.functions.columns import prevent_filter_pushdown
from ratingflow.sources.reading_order import (
    add_read_order_number,
    file_position_columns,
)
from ratingflow.sources.schemas import get_table_schema

_STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "allowSingleQuotes": "false"}
_END_OF_LINE_SENTINEL = "_end_of_line"


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one record per line with an explicit schema. A malformed line fails the job.

    Spark's JSON source silently drops whatever follows the first record on a line. To detect this, each
    line is parsed inside an array and must be followed directly by a sentinel. Blank lines are skipped.
    """
    lines = spark.read.text(path).filter(F.col("value").rlike(r"\S"))
    json_array = F.concat(
        F.lit("["), "value", F.lit(f',{{"{_END_OF_LINE_SENTINEL}":true}}]')
    )
    records = F.from_json(
        json_array,
        ArrayType(
            StructType([*schema, StructField(_END_OF_LINE_SENTINEL, BooleanType())])
        ),
        _STRICT_JSON_OPTIONS,
    )
    record = F.get("records", 0)
    sentinel = F.get("records", 1)
    parse_error = F.raise_error(F.concat(F.lit("not one JSON object: "), "value"))
    validated_record = F.when(
        record.isNotNull() & sentinel[_END_OF_LINE_SENTINEL], record
    ).otherwise(parse_error)
    return (
        lines.withColumn("records", prevent_filter_pushdown(records))
        .select(F.inline_outer(F.array(validated_record)))
        .drop(_END_OF_LINE_SENTINEL)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite a folder of JSON Lines files."""
    df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(
        path, mode="overwrite"
    )


def read_raw_lines(spark: SparkSession, path: str, wrapped: bool = False) -> DataFrame:
    """Read input files unparsed, as ``line_no`` (1-based, across files), ``file_name`` and ``line``.

    :param wrapped: whether a forwarder wrapped each line in a JSON envelope with those three fields, used as is.
    """
    if wrapped:
        return read_json_lines(spark, path, get_table_schema("review_lines"))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
        *file_position_columns(),
    )
    return add_read_order_number(lines, "line_no").select(
        "line_no", "file_name", "line"
    )
