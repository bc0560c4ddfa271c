"""Tests for data profiling, distributions, correlations and error metrics."""

from datetime import datetime, timedelta
from math import nan

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from ratingflow.operators import (
    correlations,
    distributions,
    evaluation,
    profile,
    rating_stats,
    traffic,
)
from ratingflow.operators.quality import quality_report
from ratingflow.queries import dashboard, numeric
from ratingflow.sources.schemas import TABLE_SCHEMAS
from tests.brute_force import within_rank_error
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def test_summary_statistics_ignore_null_and_nan_ratings(table):
    stars_df = table("stars double", *zip([1.0, 1.0, 2.0, 2.0, 5.0, nan, None]))
    assert_same_rows(
        collect_sorted_rows(
            rating_stats.star_statistics(rating_stats.count_ratings_by_stars(stars_df))
        ),
        [(5, 2.2, 1.0, 2.7)],
    )
    summary_df = distributions.summarize(
        distributions.unpivot_values(stars_df, ["stars"]), ["stars", "absent"]
    )
    assert_same_rows(
        collect_sorted_rows(summary_df),
        [("stars", 5, 2.2, 2.7**0.5, 1, 1, 2, 2, 5), ("absent", 0, *[None] * 7)],
    )


def test_quartiles_are_exact_above_single_task_sort_limit(spark):
    squares_df = spark.range(300_002).selectExpr("double(id * id) AS x")
    summary = distributions.summarize(
        distributions.unpivot_values(squares_df, ["x"]), ["x"]
    ).first()
    assert [summary.q1, summary.median, summary.q3] == list(
        np.quantile(np.arange(300_002) ** 2, [0.25, 0.5, 0.75])
    )


def test_histogram_has_one_bin_for_constant_column_and_max_in_last_bin(table):
    values_df = distributions.unpivot_values(
        table("a int, c int", (0, 7), (1, 7), (9, 7)), ["a", "c"]
    )
    expected = [
        ("a", 1, 0, 3, 2),
        ("a", 2, 3, 6, 0),
        ("a", 3, 6, 9, 1),
        ("c", 1, 7, 7, 3),
    ]
    assert collect_sorted_rows(distributions.histograms(values_df, bins=3)) == expected


def test_correlation_uses_pairwise_complete_rows(table):
    df = table(
        "a int, b int, c double", (1, 1, 0.1), (2, 5, 0.1), (4, 2, 0.1), (None, 9, 0.1)
    ).repartition(3)
    matrix = {
        (a, b): (n, r)
        for a, b, n, r in collect_sorted_rows(
            correlations.pairwise_correlations(df, df.columns)
        )
    }
    assert (
        matrix["a", "b"] == matrix["b", "a"] == (3, pytest.approx(0.052414, abs=1e-6))
    )
    assert (matrix["b", "b"], matrix["b", "c"], matrix["c", "c"]) == (
        (4, 1.0),
        (4, None),
        (4, None),
    )


def test_wide_matrix_correlations_match_narrow_implementation(spark):
    df = spark.range(0, 500, 1, 4).selectExpr(
        "1e9 + sin(id) AS large",
        "if(id % 5 = 0, NULL, sin(id) + cos(3 * id)) AS gaps",
        "if(id % 7 = 0, double('inf'), id % 2) AS flag",
        "if(id % 5 = 0, id, 0.3D) AS constant_beside_gaps",
        "0.1D AS constant",
        "double('nan') AS nothing",
    )
    narrow, wide = (
        collect_sorted_rows(correlations.pairwise_correlations(df, df.columns, limit))
        for limit in (6, 5)
    )
    assert_same_rows(wide, narrow, tolerance=1e-6)


@pytest.mark.parametrize("max_narrow", [3, 2])
def test_frequency_weighted_correlations_match_unaggregated_rows(spark, max_narrow):
    df = spark.range(900).selectExpr("if(id % 3 = 0, 1, id) AS id")
    df = df.selectExpr(
        "1e9 + id % 7 AS a", "nullif(id % 14, 3) AS b", "int(sqrt(id)) % 4 AS c"
    )
    weighted_df = correlations.pairwise_correlations(
        profile.count_row_occurrences(df), df.columns, max_narrow, "weight"
    )
    expected = df.toPandas().astype(float).corr().stack()
    assert_same_rows(
        collect_sorted_rows(weighted_df.drop("n")),
        [(*pair, r) for pair, r in expected.items()],
        tolerance=1e-6,
    )


def test_sparse_flag_correlations_match_dense_columns(table):
    rows = [(1.0, [0, 2], 3), (4.5, [1, 2], 1), (5.0, [0, 1, 2], 2), (2.0, [2], 4)]
    sparse_corr_df = correlations.flag_correlations(
        table("stars double, category_idxs array<int>, weight int", *rows), 4
    )
    dense_rows = [
        (stars, *(int(i in idxs) for i in range(4)))
        for stars, idxs, weight in rows
        for _ in range(weight)
    ]
    dense_df = table(
        "stars double, " + ", ".join(f"category_{i} int" for i in range(4)), *dense_rows
    )
    assert_same_rows(
        collect_sorted_rows(sparse_corr_df),
        collect_sorted_rows(
            correlations.pairwise_correlations(dense_df, dense_df.columns).drop("n")
        ),
    )


def test_column_profile_counts_nan_but_not_empty_string_as_missing(table):
    df = table("`a.b` string, x double, y double", ("", nan, 1.0), ("abc", None, 2.0))
    expected = [
        ("a.b", "string", 1, 2, 0, 0, 3),
        ("x", "double", 2, 0, 2, 100, 16),
        ("y", "double", 2, 2, 0, 0, 16),
    ]
    assert collect_sorted_rows(profile.describe_columns(df)) == expected
    assert (
        collect_sorted_rows(
            profile.describe_columns(df.limit(0)), "missing_pct", "size_bytes"
        )
        == [(None, 0)] * 3
    )


def test_column_profile_query_accounts_for_every_row(spark, odd_dir):
    ((n_total, n_rated),) = run_sql(
        odd_dir, "SELECT count(*), count(*) FILTER (NOT isnan(stars)) FROM reviews"
    )[1]
    column_profiles = {
        row.column_name: row
        for row in dashboard.profile_columns(spark, odd_dir).collect()
    }
    assert len(column_profiles) == 9 and column_profiles["stars"].n_filled == n_rated
    assert all(
        row.n_filled + row.n_missing == n_total for row in column_profiles.values()
    )


@pytest.mark.parametrize(
    ("schema", "row", "sections"),
    [
        ("name string", ("x",), set()),
        ("stars double", (4.0,), {"stars"}),
        ("City string", ("x",), {"top_cities"}),
        (
            "stars double, business_city string",
            (4.0, "x"),
            {"stars", "top_cities", "best_cities", "worst_cities"},
        ),
    ],
)
def test_quality_report_omits_sections_missing_required_columns(
    table, schema, row, sections
):
    report_df = quality_report(table(schema, *[row] * 20))
    assert {entry.section for entry in report_df.collect()} == {
        "overview",
        "missing",
        *sections,
    }


def test_approx_distinct_counts_are_within_tolerance(spark, odd_dir):
    exact_sql = """
        SELECT coalesce(year(date)::VARCHAR, 'all'), count(*), count(DISTINCT user_id), count(DISTINCT business_id)
        FROM reviews GROUP BY ROLLUP (year(date)) HAVING grouping(year(date)) = 1 OR year(date) IS NOT NULL"""
    estimates = collect_sorted_rows(dashboard.distinct_counts_approx(spark, odd_dir))
    for actual, expected in zip(
        estimates, sorted(run_sql(odd_dir, exact_sql)[1]), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_approx_distinct_counts_are_zero_for_empty_input(spark, empty_dir):
    assert collect_sorted_rows(dashboard.distinct_counts_approx(spark, empty_dir)) == [
        ("all", 0, 0, 0)
    ]


def test_approx_quartiles_are_within_rank_error(spark, odd_dir):
    rows = collect_sorted_rows(numeric.numeric_quartiles_approx(spark, odd_dir))
    assert len(rows) == 18
    for name, percentile, n, estimate in rows:
        values_sql = f"SELECT {name} FROM reviews LEFT JOIN businesses USING (business_id) WHERE isfinite({name})"
        values = [value for (value,) in run_sql(odd_dir, values_sql)[1]]
        assert n == len(values) and within_rank_error(
            values, estimate, percentile / 100, 0.001
        )


def test_map_points_are_reproducible_sample_of_eligible_reviews(spark, odd_dir):
    population, sample = (
        collect_sorted_rows(dashboard.sample_map_points(spark, odd_dir, n))
        for n in (100_000, 1000)
    )
    assert len(set(sample)) == 1000 and set(sample) < set(population)
    assert np.isfinite([row[1:] for row in population]).all()
    assert np.mean([row[3] for row in sample]) == pytest.approx(
        np.mean([row[3] for row in population]), abs=0.1
    )
    assert collect_sorted_rows(dashboard.sample_map_points(spark, odd_dir)) == sample


def test_error_metrics_match_mllib(table):
    rows = [(2.5, 2.0), (3.5, 4.0), (4.0, 5.0), (1.0, 1.0)]
    schema = "prediction double, stars double"
    metrics = (
        table(schema, *rows, (nan, 1.0), (3.0, None))
        .agg(*evaluation.error_metrics())
        .first()
    )
    assert (metrics.n_scored, metrics.accuracy_pct) == (4, 75)
    for name in ("mse", "rmse", "mae", "r2"):
        expected = RegressionEvaluator(labelCol="stars", metricName=name).evaluate(
            table(schema, *rows)
        )
        assert metrics[name] == pytest.approx(expected)


def test_frequency_weighted_error_metrics_match_unaggregated_rows(table):
    df = table(
        "prediction double, stars double",
        *[(2.5, 2.0)] * 5,
        (4.0, 5.0),
        (1.2, 3.0),
        *[(nan, 1.0)] * 2,
    )
    weighted_df = profile.count_row_occurrences(df).agg(
        *evaluation.error_metrics(weight="weight")
    )
    assert_same_rows(
        collect_sorted_rows(weighted_df),
        collect_sorted_rows(df.agg(*evaluation.error_metrics())),
    )


def test_ranking_quality_with_fewer_than_k_recommendations(table):
    ranked_df = table(
        "user_id string, rank int, business_id int", ("u", 1, 1), ("u", 2, 2)
    )
    relevant_df = table(
        "user_id string, business_id int", *(("u", item) for item in (1, 3, 4, 5))
    )
    assert_same_rows(
        collect_sorted_rows(evaluation.ranking_quality(ranked_df, relevant_df, [3])),
        [(3, 1, 1 / 3, 1 / 4, 1 / 3)],
    )


def test_counter_reset_counts_new_value_as_increase(table):
    start = datetime(2025, 3, 1, 11, 59, 30)
    labels = ("requests", "job", "web", None, None, None)
    samples = [
        (start + timedelta(seconds=15 * i), *labels, value)
        for i, value in enumerate([10.0, 40.0, 5.0, 35.0])
    ]
    rates_df = traffic.sliding_rates(
        table(TABLE_SCHEMAS["metric_samples"], *samples, samples[1])
    )
    expected = [
        (2, 30, 2),
        (3, 35, 35 / 30),
        (4, 65, 65 / 45),
        (3, 35, 35 / 30),
        (2, 30, 2),
    ]
    assert [row[-3:] for row in collect_sorted_rows(rates_df)] == expected
