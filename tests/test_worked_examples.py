"""Tests for reports on small inputs with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from ratingflow.errors import InputError
from ratingflow.operators import (
    distributions,
    evaluation,
    profile,
    splits,
    traffic,
    vector_tables,
)
from ratingflow.plans.preparation import keep_warm_holdout
from tests.support import assert_same_rows, collect_sorted_rows

PAIRS_SCHEMA = "user_id string, business_id string"


def make_january_datetime(day: int, hour: int = 0) -> datetime:
    """Return a datetime in January 2024, which starts on a Monday."""
    return datetime(2024, 1, day, hour)


@pytest.fixture
def factors(table):
    users_df = table("user_id string, vector array<float>", ("u", [2.0]))
    return vector_tables.Factors(
        users_df, table("business_id string, vector array<float>", ("a", [1.5])), rank=1
    )


def test_daily_drift_is_ks_statistic_against_first_day(table):
    rows = [
        ("v", make_january_datetime(day), value)
        for day, value in [(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (2, 4.0), (2, 5.0)]
    ]
    drift_df = evaluation.daily_drift(
        table("model_version string, ts timestamp_ntz, prediction double", *rows)
    )
    assert collect_sorted_rows(drift_df) == [
        ("v", date(2024, 1, 2), 2, 4, 4.5, 2.5, 0.75)
    ]


def test_retention_counts_only_users_active_in_following_week(table):
    rows = [
        (user, make_january_datetime(day))
        for user, day in [("a", 1), ("a", 7), ("b", 2), ("a", 8), ("b", 15), (None, 1)]
    ]
    assert collect_sorted_rows(
        traffic.weekly_retention(table("user_id string, ts timestamp_ntz", *rows))
    ) == [
        (date(2024, 1, 1), 3, 2, 2, 1, 0.5),
        (date(2024, 1, 8), 1, 1, 0, 0, 0.0),
        (date(2024, 1, 15), 1, 1, 0, 0, 0.0),
    ]


def test_hourly_service_levels(table):
    rows = [
        (make_january_datetime(1), 200, 0.01),
        (make_january_datetime(1), 503, 0.11),
        (make_january_datetime(1, 1), 404, 0.02),
        (make_january_datetime(1, 1), 200, -1.0),
    ]
    service_levels_df = traffic.hourly_service_levels(
        table("ts timestamp_ntz, status int, duration_s double", *rows)
    )
    expected = [
        (make_january_datetime(1), 2, 1, 50, False, 105, False),
        (make_january_datetime(1, 1), 2, 0, 100, True, 20, True),
    ]
    assert_same_rows(collect_sorted_rows(service_levels_df), expected)


def test_candidate_model_is_compared_with_highest_traffic_version(table):
    errors = [
        ("main", 1),
        ("main", 1),
        ("main", 3),
        ("main", 3),
        ("trial", 0),
        ("trial", 2),
    ]
    rows = [
        (n, make_january_datetime(1), version, 1.0 + error, 1.0)
        for n, (version, error) in enumerate(errors)
    ]
    predictions_df = table(
        "prediction_id int, ts timestamp_ntz, model_version string, prediction double, stars double",
        *rows,
    )
    # The pooled variance of the squared errors is (64 + 8) / 4.
    z_score = (2 - 5) / (18 * (1 / 2 + 1 / 4)) ** 0.5
    assert_same_rows(
        collect_sorted_rows(evaluation.compare_with_main_version(predictions_df)),
        [("trial", "main", 1, 2, 4, 2, 5, z_score)],
    )


def test_box_plot_whiskers_end_at_extreme_values_within_iqr_fences(table):
    values_df = distributions.unpivot_values(
        table("x int", *zip([-9, 1, 2, 3, 4, 5, 6, 12, 13])), ["x"]
    )
    assert collect_sorted_rows(distributions.box_statistics(values_df)) == [
        ("x", 2, 4, 6, 1, 12, 1, 1)
    ]


def test_split_report_and_warm_holdout_filter(table):
    rows = [
        *[("training", "u", "a")] * 3,
        *(("validation", *pair) for pair in ("ua", "va", "ub")),
    ]
    ratings_df = table(f"file_name string, {PAIRS_SCHEMA}", *rows)
    report_df = splits.summarize_splits(ratings_df, "file_name", "training")
    assert collect_sorted_rows(report_df) == [
        ("training", 3, 1, 1, 1, 0, 0),
        ("validation", 3, 2, 2, 0, 1, 2),
    ]
    assert keep_warm_holdout(ratings_df).report == {"rows_removed": {"validation": 1}}


def test_vector_export_health_summary(table):
    rows = [
        ("u", "1,2"),
        ("u", "3,4"),
        ("v", "1,2,3"),
        ("w", "1,NaN"),
        (None, "1,2"),
        ("x", None),
    ]
    health_df = vector_tables.summarize_export_health(
        table("user_id string, features string", *rows), "user_id"
    )
    assert collect_sorted_rows(health_df) == [(6, 3, 2, 2, 3, False)]


def test_scatter_point_counts(table):
    df = table(
        "a double, b int, note string",
        (0.0, 1, None),
        (-0.0, 1, ""),
        (float("nan"), 1, ""),
        (-2.0, None, ""),
    )
    assert collect_sorted_rows(profile.count_points(df, "a", "b")) == [(0, 1, 2)]
    assert collect_sorted_rows(profile.count_points(df, "a", "a")) == [
        (-2, -2, 1),
        (0, 0, 2),
    ]
    with pytest.raises(InputError, match="note"):
        profile.count_points(df, "a", "note")
