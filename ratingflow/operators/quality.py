"""Summary metrics for the data quality dashboard, as one long-format table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.columns import named
from ratingflow.functions.numbers import finite_or_null, percentage
from ratingflow.operators.profile import count_row_occurrences
from ratingflow.operators.rating_stats import (
    TOP_CITIES,
    city_means,
    city_shares,
    get_best_and_worst_cities,
    monthly_trend,
    star_statistics,
)
from ratingflow.sources.scratch import materialize

# Accepted names for the city column, in order of preference.
CITY_COLUMNS = ("city", "City", "business_city")


def quality_report(df: DataFrame) -> DataFrame:
    """Compute quality metrics for a rating table as rows of ``section``, ``item`` and ``value``.

    ``overview`` and ``missing`` are always included. ``stars``, ``trend``, ``top_cities``,
    ``best_cities`` and ``worst_cities`` are omitted when a column they require is absent.
    """
    has_stars = "stars" in df.columns
    if has_stars:
        df = df.withColumn("stars", finite_or_null("stars"))
    row_counts = materialize(count_row_occurrences(df), "row-tally")

    sections = [_compute_overview_and_missing_metrics(row_counts, df.columns)]
    if has_stars:
        metrics = {
            ("stars", item): F.col(f"{item}_stars")
            for item in ("mean", "mode", "variance")
        }
        sections.append(
            star_statistics(row_counts).select(F.inline(_build_metrics_array(metrics)))
        )
    if has_stars and "date" in df.columns:
        sections.append(
            monthly_trend(row_counts).select(
                *_build_metric_columns(
                    F.lit("trend"), F.col("year_month"), F.col("mean_stars")
                )
            )
        )
    if city_column := next((name for name in CITY_COLUMNS if name in df.columns), None):
        city_ratings = row_counts.withColumnRenamed(city_column, "city")
        top_cities = city_shares(city_ratings).filter(F.col("rank") <= TOP_CITIES)
        sections.append(
            top_cities.select(
                *_build_metric_columns(
                    F.lit("top_cities"), F.col("city"), F.col("review_count")
                )
            )
        )
        if has_stars:
            metric_columns = _build_metric_columns(
                F.concat("side", F.lit("_cities")), F.col("city"), F.col("mean_stars")
            )
            sections.append(
                get_best_and_worst_cities(city_means(city_ratings)).select(
                    *metric_columns
                )
            )
    return reduce(DataFrame.unionByName, sections)


def _build_metric_columns(section: Column, item: Column, value: Column) -> list[Column]:
    return [
        section.alias("section"),
        item.alias("item"),
        value.cast("double").alias("value"),
    ]


def _build_metrics_array(metrics: dict[tuple[str, str], Column]) -> Column:
    return F.array(
        *(
            F.struct(*_build_metric_columns(*map(F.lit, key), value))
            for key, value in metrics.items()
        )
    )


def _compute_overview_and_missing_metrics(
    row_counts: DataFrame, columns: list[str]
) -> DataFrame:
    n_rows = F.coalesce(F.sum("weight"), F.lit(0))
    metrics = {
        ("overview", "rows"): n_rows,
        ("overview", "columns"): F.lit(len(columns)),
        ("overview", "duplicates"): n_rows - F.count("*"),
    }
    for name in columns:
        metrics["missing", name] = percentage(
            F.sum(named(name).isNull().cast("long") * F.col("weight")), n_rows
        )
    return row_counts.agg(_build_metrics_array(metrics).alias("entries")).select(
        F.inline("entries")
    )
