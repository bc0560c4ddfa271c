"""Assign row numbers that match a sequential read of the input files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.joins import broadcast_if_small
from ratingflow.session import set_default, get_task_slots
from ratingflow.sources.scratch import materialize_with_metrics

_FILE_SPLIT_KEYS = ["_file", "_split_start"]


def file_position_columns() -> list[Column]:
    """Return the columns that ``add_read_order_number`` requires. Select them directly from a file scan."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_serial"),
    ]


def add_read_order_number(df: DataFrame, output_column: str) -> DataFrame:
    """Replace ``file_position_columns`` with a 1-based row number, ordered by file path and position in the file.

    A first pass counts the rows in each file split. Only the list of splits is sorted, and Spark
    already holds such a list to plan the scan.
    """
    # By default, Spark sizes file splits based on the cores currently available. Both passes must use
    # the same splits, even if executors are added or removed in between.
    set_default(
        df.sparkSession,
        "spark.sql.files.minPartitionNum",
        str(get_task_slots(df.sparkSession)),
    )
    row_id = F.col("_serial")
    first_id = F.col("_first")
    last_id = F.col("_last")
    splits = df.groupBy(*_FILE_SPLIT_KEYS).agg(
        F.min(row_id).alias("_first"), F.max(row_id).alias("_last")
    )
    cumulative_window = Window.orderBy(*_FILE_SPLIT_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = splits.withColumn(
        "_shift", F.sum(last_id - first_id + 1).over(cumulative_window) - last_id
    )
    offsets, metrics = materialize_with_metrics(
        offsets, "splits", size=F.sum(F.octet_length("_file") + 56)
    )

    mismatch_error = F.raise_error(
        F.concat(
            "_file", F.lit(" has changed or been cut anew since its rows were counted")
        )
    )
    row_number = F.when(
        row_id.between(first_id, last_id), row_id + F.col("_shift")
    ).otherwise(mismatch_error)
    with_offsets = df.join(
        broadcast_if_small(offsets, metrics["size"] or 0), _FILE_SPLIT_KEYS, "left"
    )
    return with_offsets.withColumn(output_column, row_number).drop(
        "_serial", *offsets.columns
    )
