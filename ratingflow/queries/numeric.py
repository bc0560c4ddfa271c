"""Distributions and correlations of numeric review columns and business coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.joins import lookup_join
from ratingflow.operators import categories, correlations, distributions
from ratingflow.operators.profile import numeric_columns, count_row_occurrences
from ratingflow.operators.rating_stats import count_ratings_by_stars
from ratingflow.queries.sql_parts import VOCABULARY_CTE
from ratingflow.sources.tables import read_table

COORDINATE_COLUMNS = ("latitude", "longitude")

_NUMERIC_VALUES_CTE = """
cells AS MATERIALIZED (
    SELECT review, column_name, CASE WHEN isfinite(value) THEN value END AS value FROM (
        SELECT review, unnest(['stars', 'useful', 'funny', 'cool', 'latitude', 'longitude']) AS column_name,
            unnest([stars, useful, funny, cool, latitude, longitude]) AS value
        FROM (
            SELECT row_number() OVER () AS review, * FROM reviews LEFT JOIN businesses USING (business_id)
            UNION ALL BY NAME SELECT 0 AS review
        )
    )
),
numbers AS (FROM cells WHERE value IS NOT NULL)"""
_QUARTILE_EXPRS = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"


def _read_business_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses").select(
        "business_id", *COORDINATE_COLUMNS
    )


def _get_numeric_column_names(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        *numeric_columns(read_table(spark, data_dir, "reviews")),
        *COORDINATE_COLUMNS,
    ]


def _read_weighted_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read business coordinates weighted by review count, to avoid joining them to every review."""
    review_counts = (
        read_table(spark, data_dir, "reviews").groupBy("business_id").count()
    )
    return distributions.unpivot_values(
        review_counts.join(_read_business_coordinates(spark, data_dir), "business_id"),
        COORDINATE_COLUMNS,
        weight="count",
    )


def _read_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews")
    return distributions.unpivot_values(reviews, numeric_columns(reviews)).unionByName(
        _read_weighted_coordinates(spark, data_dir)
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of each numeric column."""
    return distributions.summarize(
        _read_numeric_values(spark, data_dir),
        _get_numeric_column_names(spark, data_dir),
    )


NUMERIC_SUMMARY_SQL = f"""
WITH {_NUMERIC_VALUES_CTE}
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, {_QUARTILE_EXPRS}, max(value) AS max_value
FROM cells GROUP BY column_name
"""


def numeric_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column without shuffling review rows."""
    reviews = read_table(spark, data_dir, "reviews")
    coordinate_quartiles = distributions.weighted_percentiles(
        _read_weighted_coordinates(spark, data_dir), COORDINATE_COLUMNS
    )
    return distributions.approximate_percentiles(
        reviews, numeric_columns(reviews)
    ).unionByName(coordinate_quartiles)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric column."""
    return distributions.histograms(_read_numeric_values(spark, data_dir))


NUMERIC_HISTOGRAMS_SQL = f"""
WITH {_NUMERIC_VALUES_CTE},
ranges AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM numbers GROUP BY column_name),
counts AS (
    SELECT column_name, if(hi = lo, 1, least(10, floor(10 * (value - lo) / (hi - lo)) + 1)) AS bin, count(*) AS n
    FROM numbers JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 10 AS bin_low, lo + bin * (hi - lo) / 10 AS bin_high,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(generate_series(1, if(hi = lo, 1, 10))) AS bin FROM ranges)
LEFT JOIN counts USING (column_name, bin)
"""


def numeric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column."""
    return distributions.box_statistics(_read_numeric_values(spark, data_dir))


NUMERIC_BOX_STATS_SQL = f"""
WITH {_NUMERIC_VALUES_CTE},
boxes AS (
    SELECT column_name, {_QUARTILE_EXPRS}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM numbers GROUP BY column_name
)
SELECT column_name, q1, median, q3,
    min(value) FILTER (value >= low) AS whisker_low, max(value) FILTER (value <= high) AS whisker_high,
    count(*) FILTER (value < low) AS n_low_outliers, count(*) FILTER (value > high) AS n_high_outliers
FROM numbers JOIN boxes USING (column_name) GROUP BY ALL
"""


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns, for plotting as a heatmap."""
    reviews = read_table(spark, data_dir, "reviews")
    row_counts = count_row_occurrences(
        reviews.select("business_id", *numeric_columns(reviews))
    )
    counts_with_coordinates = lookup_join(
        row_counts, _read_business_coordinates(spark, data_dir), "business_id", "left"
    )
    return correlations.pairwise_correlations(
        counts_with_coordinates,
        _get_numeric_column_names(spark, data_dir),
        weight="weight",
    )


NUMERIC_CORRELATIONS_SQL = f"""
WITH {_NUMERIC_VALUES_CTE}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN') AS r
FROM cells a JOIN cells b USING (review) GROUP BY ALL
"""


def category_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among stars and category flags across all restaurant ratings."""
    businesses = read_table(spark, data_dir, "businesses")
    vocabulary = categories.build_vocabulary(businesses)
    category_indices = categories.index_categories(
        categories.restaurants(businesses), vocabulary
    )
    rating_counts = count_ratings_by_stars(
        read_table(spark, data_dir, "reviews"), "business_id"
    ).filter(F.col("stars").isNotNull())
    return correlations.flag_correlations(
        lookup_join(rating_counts, category_indices, "business_id"), vocabulary.count()
    )


CATEGORY_CORRELATIONS_SQL = f"""
WITH {VOCABULARY_CTE},
rated AS (
    SELECT flags, stars, count(*) AS weight
    FROM reviews JOIN flagged USING (business_id) WHERE isfinite(stars) GROUP BY ALL
    UNION ALL
    SELECT coalesce(list(0), []), 0, 0 FROM vocabulary
),
cells AS MATERIALIZED (
    SELECT id, weight, unnest(['stars'] || ['category_' || i FOR i IN range(len(flags))]) AS name,
        unnest([stars] || flags) AS value
    FROM (SELECT row_number() OVER () AS id, * FROM rated)
),
sums AS (
    SELECT a.name AS column_a, b.name AS column_b, sum(weight) AS n,
        sum(weight * a.value) AS x, sum(weight * b.value) AS y, sum(weight * a.value * b.value) AS xy,
        sum(weight * a.value * a.value) AS xx, sum(weight * b.value * b.value) AS yy
    FROM cells a JOIN cells b USING (id, weight) GROUP BY ALL
)
SELECT column_a, column_b, (n * xy - x * y) / nullif(sqrt((n * xx - x * x) * (n * yy - y * y)), 0) AS r FROM sums
"""
