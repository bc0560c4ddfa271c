"""Data profiling for any table: column types, missing values, duplicate rows, previews and samples."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, NumericType

from ratingflow.errors import require_columns
from ratingflow.functions.columns import named
from ratingflow.functions.numbers import is_finite, nan_to_null, percentage, shuffle_key

# Bytes per value of the fixed-width types.
_TYPE_SIZES_BYTES = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
}


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, so missing values have one representation."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: nan_to_null(named(name)) for name in float_columns})


def _size_bytes(value: Column, data_type: DataType) -> Column:
    if width := _TYPE_SIZES_BYTES.get(data_type.simpleString()):
        return F.lit(width)
    if isinstance(data_type, ArrayType) and (
        width := _TYPE_SIZES_BYTES.get(data_type.elementType.simpleString())
    ):
        return F.array_size(value) * width
    return F.octet_length(value.cast("string"))


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, non-null and missing counts and estimated size, in one pass."""
    type_counts = Counter(data_type for _, data_type in df.dtypes)
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(type_counts[field.dataType.simpleString()]).alias("n_of_type"),
            F.count(named(field.name)).alias("n_filled"),
            (F.count("*") - F.count(named(field.name))).alias("n_missing"),
            percentage(F.count("*") - F.count(named(field.name)), F.count("*")).alias(
                "missing_pct"
            ),
            F.coalesce(
                F.sum(_size_bytes(named(field.name), field.dataType)), F.lit(0)
            ).alias("size_bytes"),
        )
        for field in df.schema
    ]
    return (
        nans_to_nulls(df)
        .agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as ``weight``. NaN is treated as null."""
    return (
        nans_to_nulls(df)
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("weight"))
    )


def count_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Count total, distinct and duplicate rows, optionally grouped by ``keys``."""
    n_rows = F.coalesce(F.sum("weight"), F.lit(0))
    return (
        count_row_occurrences(df)
        .groupBy(*keys)
        .agg(
            n_rows.alias("n_rows"),
            F.count("*").alias("n_distinct"),
            (n_rows - F.count("*")).alias("n_duplicates"),
        )
    )


def first_rows(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the first ``n`` rows ordered by a unique column, with their 1-based ``position``."""
    return (
        df.orderBy(order_by)
        .limit(n)
        .withColumn("position", F.row_number().over(Window.orderBy(order_by)))
    )


def sample_rows(df: DataFrame, row_key: str, n: int, seed: int) -> DataFrame:
    """Uniformly sample exactly ``n`` rows, or all if there are fewer, independently of input order."""
    return df.orderBy(shuffle_key(row_key, seed), row_key).limit(n)


def count_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Count rows as ``n_rows`` per distinct pair of numeric ``x`` and ``y`` values where both are finite."""
    require_columns(numeric_columns(df), [x, y], "the numeric part of the table")
    points = df.select(
        named(x).cast("double").alias("x"), named(y).cast("double").alias("y")
    )
    return (
        points.filter(is_finite("x") & is_finite("y"))
        .groupBy("x", "y")
        .agg(F.count("*").alias("n_rows"))
    )
