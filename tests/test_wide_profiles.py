"""Tests for profiling files with many numeric columns."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratingflow.operators import distributions
from ratingflow.plans.reporting import profile_prepared_file
from tests.support import collect_sorted_rows


def test_batched_value_counts_match_unpivoted_counts(table):
    rows = (
        (1, 0.0, None),
        (1, -0.0, None),
        (None, float("nan"), None),
        (2, float("inf"), None),
        (1, 2.5, None),
    )
    wide_df = table("a int, `b.c` double, empty double", *rows)
    expected_df = distributions.count_values(
        distributions.unpivot_values(wide_df, wide_df.columns)
    )
    assert collect_sorted_rows(
        distributions.count_column_values(wide_df, wide_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_profiles_wide_file_without_unpivoting(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    wide_pdf = pd.DataFrame(rng.integers(2, size=(200, 20))).add_prefix("category_")
    wide_pdf["stars"] = rng.choice([1, 2, 5, np.nan], 200)
    wide_pdf.to_csv(tmp_path / "wide.csv", index=False)
    for generator in ("inline", "posexplode"):
        monkeypatch.setattr(
            F, generator, lambda col: pytest.fail("cells were turned into rows")
        )
    profile_rows = profile_prepared_file(
        spark, f"{tmp_path}/wide.csv", f"{tmp_path}/out"
    ).rows.collect()
    assert sorted(row.column_name for row in profile_rows) == sorted(wide_pdf.columns)
    for row in profile_rows:
        column = wide_pdf[row.column_name]
        expected = (
            column.count(),
            column.mean(),
            column.median(),
            column.corr(wide_pdf["stars"]),
        )
        assert (row.n, row.mean, row.median, row.r_stars) == pytest.approx(expected)
