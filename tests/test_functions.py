"""Tests for column expressions using hand-picked inputs."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from ratingflow.functions import latency, numbers, text, times, vectors


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate(expression, data_type, values):
        return [
            row[0]
            for row in table(f"x {data_type}", *zip(values))
            .select(expression)
            .collect()
        ]

    return evaluate


def test_is_restaurant_matches_substrings_case_insensitively(apply):
    values = ["Seafood", "RESTAURANTS", "Bars", "", None]
    assert apply(text.is_restaurant("x"), "string", values) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_category_tokens_trims_whitespace_and_keeps_empty_tokens(apply):
    values = [" Pizza ,,Bars", "\tA b\N{NO-BREAK SPACE},A b\n", "", ",", None]
    expected = [["Pizza", "", "Bars"], ["A b", "A b"], [""], ["", ""], []]
    assert apply(text.category_tokens("x"), "string", values) == expected


def test_lenient_parse_returns_empty_array_for_malformed_vector(apply):
    valid_cases = {
        "1, 2": [1, 2],
        "3": [3],
        "-NaN,+inf,-Infinity,.5e1": [0, inf, -inf, 5],
    }
    malformed_inputs = ["1,x", "1,", "", " ", None, "0.5f", "[1]", "1 2", "infinit"]
    assert apply(
        vectors.parse_vector_lenient("x"), "string", [*valid_cases, *malformed_inputs]
    ) == [*valid_cases.values(), *[[]] * 9]


def test_parses_very_long_vector(apply):
    assert apply(
        F.size(vectors.parse_vector_lenient("x")),
        "string",
        [",".join(["1.5"] * 50_000)],
    ) == [50_000]


def test_is_decimal_list_validates_length_and_format(apply):
    values = ["1,2", " 1e3 ,\t-.2\n", "1", "1,2,3", "1,NaN", "1,2,"]
    assert apply(vectors.is_decimal_list("x", 2), "string", values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_all_finite(apply):
    values = [[1.0, -2.0], [1.0, nan], [inf], [-inf, 0.0], [1.0, None], None]
    assert apply(vectors.all_finite("x"), "array<float>", values) == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_dot_product(table):
    df = table(
        "a array<float>, b array<float>",
        ([0.1, 0.2, 0.3, 0.4, 0.5], [0.5, 0.4, 0.3, 0.2, 0.1]),
    )
    assert df.select(vectors.dot("a", "b", 5)).first()[0] == pytest.approx(0.35)


def test_parse_bracketed_allows_spaces(apply):
    assert apply(vectors.parse_bracketed("x"), "string", ["[1.5, -2]", "[]", None]) == [
        [1.5, -2],
        [],
        None,
    ]


def test_rounds_half_to_even(apply):
    assert apply(numbers.round_to_stars("x"), "double", [0.5, 1.5, 2.5, 2.51]) == [
        0,
        2,
        2,
        3,
    ]
    assert apply(numbers.rounded_percentage("x", F.lit(800)), "int", [1, 3]) == [
        0.12,
        0.38,
    ]


def test_parse_review_time_requires_valid_timestamp_in_exact_format(apply):
    invalid_inputs = [
        "2025-02-29 00:00:00",
        "2025-1-02 03:04:05",
        "2025-01-02T03:04:05",
        "2025-01-02 24:00:00",
        "2025-01-02",
    ]
    invalid_inputs += [
        "2025-01-02 03:04:05\n",
        "0000-01-02 03:04:05",
        "2025-01-02 03:04:60",
    ]
    parsed = apply(
        times.parse_review_time("x"), "string", ["2024-02-29 23:59:59", *invalid_inputs]
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), *[None] * len(invalid_inputs)]


def test_ntz_timestamps_ignore_session_time_zone(apply, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    dst_gap_times = [datetime(2025, 3, 9, 2, 45, 7)]
    assert (
        apply(
            times.timestamp_to_ntz(times.ntz_to_timestamp("x")),
            "timestamp_ntz",
            dst_gap_times,
        )
        == dst_gap_times
    )
    assert apply(times.hour_start("x"), "timestamp_ntz", dst_gap_times) == [
        datetime(2025, 3, 9, 2)
    ]
    assert apply(times.week_start("x"), "timestamp_ntz", dst_gap_times) == [
        date(2025, 3, 3)
    ]


def test_status_classes(apply):
    assert apply(latency.status_class("x"), "int", [100, 599, 99, 600, None]) == [
        "1xx",
        "5xx",
        "none",
        "none",
        "none",
    ]


def test_quantiles_from_buckets(apply):
    quantiles = F.array(
        *latency.quantile_columns((0.1, 0.5, 1.0), [F.col("x")[i] for i in range(4)])
    )
    results = apply(
        quantiles, "array<int>", [[50, 90, 98, 100], [0, 0, 0, 0], [50, None, 98, 100]]
    )
    assert results == [pytest.approx([100, 812.5, 1000]), [None] * 3, [None] * 3]


@pytest.mark.parametrize("bounds", [(), (0.5, 0.1), (0.0, 1.0), (1.0, inf)])
def test_rejects_invalid_bucket_bounds(bounds):
    with pytest.raises(ValueError):
        latency.bucket_labels(bounds)
