"""Jobs that write the tables for the data quality dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.errors import require_columns
from ratingflow.operators import distributions, profile
from ratingflow.operators.correlations import pairwise_correlations
from ratingflow.operators.quality import quality_report
from ratingflow.plans.result import JobResult, finalize_job
from ratingflow.sources.csv_files import read_csv, read_csv_inferred
from ratingflow.sources.exports import PREPARED_TEXT_COLUMNS
from ratingflow.sources.schemas import get_table_schema
from ratingflow.sources.scratch import (
    materialize,
    materialize_with_metrics,
    run_with_metrics,
)
from ratingflow.sources.tables import write_table, write_tables


def data_quality_report(
    spark: SparkSession, rating_file: str, output_dir: str
) -> JobResult:
    """Compute the dashboard's summary metrics over an entire rating CSV file.

    Overwrites the Parquet table ``quality_report`` in ``output_dir``. All input columns are optional.
    """
    report = quality_report(
        read_csv(spark, rating_file, get_table_schema("rating_files"), required=())
    )
    saved_report, metrics = run_with_metrics(
        report, lambda observed: write_table(observed, f"{output_dir}/quality_report")
    )
    return finalize_job(
        "data_quality_report", saved_report, {"figures": metrics["rows"]}
    )


def profile_file(spark: SparkSession, csv_file: str, output_dir: str) -> JobResult:
    """Profile every column of any CSV file for the dashboard's distribution and correlation charts.

    Overwrites the Parquet table ``columns`` in ``output_dir`` and, if there are numeric columns,
    ``summary``, ``histograms``, ``boxes`` and ``correlations``.
    """
    df, metrics = materialize_with_metrics(
        read_csv_inferred(spark, csv_file), "profiled"
    )
    if numeric_columns := profile.numeric_columns(df):
        _write_distributions(df, numeric_columns, output_dir)
    column_profiles = write_table(profile.describe_columns(df), f"{output_dir}/columns")
    return finalize_job(
        "profile_file",
        column_profiles,
        {**metrics, "columns": len(df.columns), "numeric": len(numeric_columns)},
    )


def profile_prepared_file(
    spark: SparkSession, csv_file: str, output_dir: str
) -> JobResult:
    """Profile every numeric column of a prepared rating file, including its correlation with ``stars``.

    Overwrites the Parquet table ``profile`` in ``output_dir``, which also contains bin edges and whiskers, and the
    numeric tables of ``profile-file``, including the pairwise ``correlations``.
    """
    input_df = read_csv_inferred(spark, csv_file, PREPARED_TEXT_COLUMNS)
    require_columns(input_df.columns, ["stars"], csv_file)
    input_df = input_df.drop(*PREPARED_TEXT_COLUMNS).withColumn(
        "stars", F.col("stars").cast("double")
    )
    df, metrics = materialize_with_metrics(input_df, "profiled")
    numeric_columns = profile.numeric_columns(df)
    summary, histograms, box_stats, correlations = _write_distributions(
        df, numeric_columns, output_dir
    )

    bins = F.sort_array(
        F.collect_list(F.struct("bin", "n", "bin_low", "bin_high"))
    ).alias("bins")
    n_outliers = (F.col("n_low_outliers") + F.col("n_high_outliers")).alias(
        "n_outliers"
    )
    for stats_df in (
        histograms.groupBy("column_name").agg(bins),
        box_stats.select("column_name", n_outliers, "whisker_low", "whisker_high"),
        correlations.filter("column_b = 'stars'").selectExpr(
            "column_a AS column_name", "r AS r_stars"
        ),
    ):
        summary = summary.join(stats_df, "column_name", "left")
    column_profiles = summary.select(
        "column_name",
        "n",
        (metrics["rows"] - F.col("n")).alias("n_missing"),
        *("mean", "stddev", "min_value", *distributions.QUARTILES, "max_value"),
        F.coalesce("n_outliers", F.lit(0)).alias("n_outliers"),
        F.coalesce("bins.n", F.array()).alias("bin_counts"),
        "r_stars",
        F.array_append("bins.bin_low", F.array_max("bins.bin_high")).alias("bin_edges"),
        "whisker_low",
        "whisker_high",
    )
    result_df = write_table(column_profiles, f"{output_dir}/profile").drop(
        "bin_edges", "whisker_low", "whisker_high"
    )
    return finalize_job(
        "profile_prepared_file", result_df, {**metrics, "numeric": len(numeric_columns)}
    )


def _write_distributions(
    df: DataFrame, numeric_columns: list[str], output_dir: str
) -> list[DataFrame]:
    value_counts = materialize(
        distributions.count_column_values(df, numeric_columns), "values"
    )
    means = value_counts.groupBy("column_name").agg(
        F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    )
    return write_tables(
        output_dir,
        summary=distributions.summarize(value_counts, numeric_columns),
        histograms=distributions.histograms(value_counts),
        boxes=distributions.box_statistics(value_counts),
        correlations=pairwise_correlations(
            df, numeric_columns, means=dict(means.collect())
        ),
    )
