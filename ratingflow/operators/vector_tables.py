"""Latent vector tables, parsed from exports with one ``features`` string per row.

Serving uses strict parsing and drops malformed rows. Model input uses lenient parsing and zero-fills them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.columns import prevent_filter_pushdown
from ratingflow.functions.vectors import (
    all_finite,
    dot,
    is_decimal_list,
    pad_with_zeros,
    parse_decimal_list,
    parse_vector_lenient,
)
from ratingflow.joins import flag_matching_keys, lookup_join
from ratingflow.sources.scratch import materialize_with_metrics

RANK = 10


@dataclass(frozen=True)
class Factors:
    """Factor tables ``(user_id, vector)`` and ``(business_id, vector)``, with one vector of ``rank`` floats per id."""

    users: DataFrame
    businesses: DataFrame
    rank: int = RANK

    @classmethod
    def from_exports(
        cls, user_export: DataFrame, item_export: DataFrame, rank: int = RANK
    ) -> "Factors":
        """Strictly parse the user and item exports, keeping the latest valid row per id."""
        users, businesses = (
            get_latest_per_id(
                parse_valid_vectors(df, id_column, rank), id_column, "vector"
            )
            for df, id_column in (
                (user_export, "user_id"),
                (item_export, "business_id"),
            )
        )
        return cls(users, businesses, rank)

    def attach(self, pairs: DataFrame, how: str = "left") -> DataFrame:
        """Join ``user_vector`` and ``item_vector`` onto user-business pairs."""
        with_user = lookup_join(
            pairs,
            self.users.select("user_id", F.col("vector").alias("user_vector")),
            "user_id",
            how,
        )
        items = self.businesses.select(
            "business_id", F.col("vector").alias("item_vector")
        )
        return lookup_join(with_user, items, "business_id", how)

    def predict(self, pairs: DataFrame, column: str = "prediction") -> DataFrame:
        """Add the dot product of the user and item vectors, or null if either is missing."""
        predictions = self.attach(pairs).withColumn(
            column, dot("user_vector", "item_vector", self.rank)
        )
        return predictions.select(*pairs.columns, column)


def get_latest_per_id(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Return each non-null id with ``columns`` from its row with the highest ``row_no``.

    A table without ``row_no`` is assumed to be a single export, whose ids are already unique.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if "row_no" not in df.columns:
        return df.select(id_column, *columns)
    return df.groupBy(id_column).agg(
        *(F.max_by(name, "row_no").alias(name) for name in columns)
    )


def _parse_and_validate_vectors(
    df: DataFrame, id_column: str, width: int | None
) -> DataFrame:
    is_parseable = F.col(id_column).isNotNull() & is_decimal_list("features", width)
    parsed = df.withColumn(
        "vector",
        prevent_filter_pushdown(F.when(is_parseable, parse_decimal_list("features"))),
    )
    return parsed.withColumn("usable", all_finite("vector"))


def parse_valid_vectors(
    df: DataFrame, id_column: str, width: int | None = None
) -> DataFrame:
    """Parse ``features`` into ``vector``, keeping rows with an id and only finite decimals (``width`` if given)."""
    return (
        _parse_and_validate_vectors(df, id_column, width)
        .filter("usable")
        .drop("features", "usable")
    )


def summarize_export_health(df: DataFrame, id_column: str) -> DataFrame:
    """Return a one-row export summary: total rows, valid rows, distinct valid ids and vector width consistency."""
    is_valid = F.col("usable")
    width = F.when(is_valid, F.size("vector"))
    metrics = _parse_and_validate_vectors(df, id_column, width=None).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_valid).alias("n_valid"),
        F.count_distinct(F.when(is_valid, F.col(id_column))).alias("n_ids"),
        F.min(width).alias("min_width"),
        F.max(width).alias("max_width"),
    )
    return metrics.withColumn(
        "uniform", F.coalesce(F.col("min_width") == F.col("max_width"), F.lit(False))
    )


def pad_to_common_width(df: DataFrame) -> tuple[DataFrame, int]:
    """Parse an export leniently into ``n_parsed`` and ``components``, zero-padded to the longest vector.

    Returns the DataFrame and the padded width. Each string is parsed only once.
    """
    parsed = df.withColumn("components", parse_vector_lenient("features")).drop(
        "features"
    )
    parsed, metrics = materialize_with_metrics(
        parsed, "vectors", width=F.max(F.size("components"))
    )
    width = metrics["width"] or 0
    with_size = parsed.withColumn("n_parsed", F.size("components"))
    return (
        with_size.withColumn(
            "components", pad_with_zeros("components", width, "double")
        ),
        width,
    )


def vector_coverage(
    reviews: DataFrame, business_cities: DataFrame, factors: Factors
) -> DataFrame:
    """Count the reviews per city that have a user vector, a business vector or both."""
    by_business = (
        flag_matching_keys(reviews, factors.users.select("user_id"), "has_user")
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if("has_user").alias("n_user_vector"),
        )
    )
    with_city = lookup_join(
        by_business, business_cities.filter(F.col("city").isNotNull()), "business_id"
    )
    has_item = F.col("has_item").cast("long")
    by_city = (
        flag_matching_keys(
            with_city, factors.businesses.select("business_id"), "has_item"
        )
        .groupBy("city")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("n_user_vector").alias("n_user_vector"),
            F.sum(has_item * F.col("n_reviews")).alias("n_item_vector"),
            F.sum(has_item * F.col("n_user_vector")).alias("n_both"),
        )
    )
    return by_city.withColumn("coverage", F.col("n_both") / F.col("n_reviews"))
