"""Read and write CSV with a header row, escaping quotes by doubling them and preserving whitespace."""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratingflow.errors import InputError, require_columns
from ratingflow.functions.columns import named
from ratingflow.session import temporary_defaults
from ratingflow.sources import filesystem
from ratingflow.sources.reading_order import (
    add_read_order_number,
    file_position_columns,
)

log = logging.getLogger(__name__)

CSV_FILES = "*.{csv,csv.gz,csv.bz2}"
# Whether values may contain line breaks (default "true"). Multiline files are not splittable and take one task each,
# so set this to "false" for very large files with no multiline values.
MULTILINE_SETTING = "spark.ratingflow.csv.multiline"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    # A null sentinel that never occurs in real text distinguishes a quoted empty string from an empty field.
    "nullValue": f"{chr(0xFFFF)}null",
    # This defaults to the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
}
_MAX_HEADER_READERS = 16
# Part files from the same Spark write share a header, and their names differ only in this number.
_PART_NUMBER_PATTERN = re.compile(r"(?<=/part-)\d+(?=-[0-9a-f-]{36})")


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a CSV folder. Null is written as an empty field and the empty string as ``""``."""
    writer = rows.write.options(**_WRITE_OPTIONS, partitionOverwriteMode="static").mode(
        "overwrite"
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    *,
    required: Sequence[str] | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Read CSV files or folders with a shared schema, matching columns by name.

    Spark binds CSV columns by position, so files are grouped by header and the groups are then
    unioned by name. Columns outside the schema are read as strings, and columns missing from a file
    are filled with nulls. A malformed row fails the job.

    :param required: columns that every file must have; defaults to all columns in the schema.
    :param order_column: if any file lacks this column, it is populated with row numbers in read order.
    """
    file_sizes = _find_files(spark, paths)
    files_by_header = _group_by_header(spark, file_sizes)
    for header, files in files_by_header.items():
        require_columns(
            header, schema.names if required is None else required, files[0]
        )
    headers = [set(header) for header in files_by_header]
    common_columns = set.intersection(*headers)
    if missing_columns := set.union(*headers) - common_columns:
        log.warning(
            "columns missing from some files: %s", ", ".join(sorted(missing_columns))
        )

    column_types = {field.name: field.dataType for field in schema}
    dfs = [
        spark.read.schema(
            StructType(
                [
                    StructField(name, column_types.get(name, StringType()))
                    for name in header
                ]
            )
        )
        .options(**_get_read_options(spark))
        .csv(filesystem.escape_glob_paths(files))
        for header, files in files_by_header.items()
    ]
    if order_column is None or order_column in common_columns:
        return _union_by_name(dfs)
    return add_read_order_number(
        _union_by_name(df.select("*", *file_position_columns()) for df in dfs),
        order_column,
    )


def read_csv_inferred(
    spark: SparkSession, path: str, text_columns: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files that share a header, inferring the schema at the cost of an extra pass.

    :param text_columns: columns to read as strings regardless of the inferred type, so that an id such as
        ``007`` keeps its leading zeros.
    """
    file_sizes = _find_files(spark, path)
    files = filesystem.escape_glob_paths(file_sizes)
    options = _get_read_options(spark)
    with temporary_defaults(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        inferred_schema = (
            spark.read.options(**options, inferSchema=True).csv(files).schema
        )
    fields = [
        StructField(field.name, StringType()) if field.name in text_columns else field
        for field in inferred_schema
    ]
    return spark.read.schema(StructType(fields)).options(**options).csv(files)


def check_inferred_types(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate the inferred types and select the expected columns. All-null columns are cast to the expected type."""
    require_columns(df.columns, expected_schema.names, "the CSV files")
    for field in expected_schema:
        inferred_type = df.schema[field.name].dataType
        if (
            inferred_type != field.dataType
            and not df.filter(F.isnotnull(named(field.name))).isEmpty()
        ):
            raise InputError(
                f"{field.name} reads as {inferred_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    return df.select(
        *(named(field.name).cast(field.dataType) for field in expected_schema)
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _find_files(spark: SparkSession, paths: str | Sequence[str]) -> dict[str, int]:
    file_sizes = {}
    for path in [paths] if isinstance(paths, str) else paths:
        matched_files = filesystem.get_file_sizes(spark, path, CSV_FILES)
        if not matched_files:
            raise InputError(f"no CSV file at {path}")
        file_sizes |= matched_files
    if not file_sizes:
        raise InputError("no CSV file was named")
    return file_sizes


def _group_by_header(
    spark: SparkSession, files: Iterable[str]
) -> dict[tuple[str, ...], list[str]]:
    files_by_write = defaultdict(list)
    for file in files:
        files_by_write[_PART_NUMBER_PATTERN.sub("", file)].append(file)
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(_MAX_HEADER_READERS) as pool:
        header_lines = pool.map(
            lambda part_files: filesystem.read_first_line(spark, part_files[0]),
            files_by_write.values(),
        )
        for part_files, line in zip(files_by_write.values(), header_lines):
            files_by_header[
                tuple(
                    name or f"_c{i}" for i, name in enumerate(next(csv.reader([line])))
                )
            ] += part_files
    return files_by_header


def _get_read_options(spark: SparkSession) -> dict:
    return {**_READ_OPTIONS, "multiLine": spark.conf.get(MULTILINE_SETTING, "true")}
