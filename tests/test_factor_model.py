"""Tests for latent factor model training and related jobs."""

import csv
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratingflow.operators.vector_tables import Factors
from ratingflow.plans import factors as jobs
from ratingflow.queries.inputs import read_rating_file
from ratingflow.sources.csv_files import write_csv
from ratingflow.sources.exports import read_vector_exports
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def training_files(spark, odd_dir, tmp_path_factory):
    """Write a training CSV without row numbers, build its ID maps and return both paths."""
    base_dir = tmp_path_factory.mktemp("training")
    write_csv(
        read_rating_file(spark, odd_dir, "training").drop("row_no"),
        f"{base_dir}/ratings",
    )
    jobs.build_id_maps(spark, f"{base_dir}/ratings", f"{base_dir}/maps")
    return f"{base_dir}/ratings", f"{base_dir}/maps"


def solve_brute_force(matrix, target, nonnegative):
    """Solve the normal equations; if ``nonnegative``, try every active set and return the best feasible solution."""
    solutions = []
    for free_mask in product(
        [True, False] if nonnegative else [True], repeat=len(target)
    ):
        solutions.append(np.zeros(len(target)))
        solutions[-1][list(free_mask)] = np.linalg.solve(
            matrix[np.ix_(free_mask, free_mask)], target[list(free_mask)]
        )
    feasible = [x for x in solutions if not nonnegative or x.min() >= 0]
    return min(feasible, key=lambda x: x @ matrix @ x - 2 * x @ target)


def test_exported_vectors_round_trip_exactly(spark, training_files, tmp_path):
    exported_df = jobs.export_latent_vectors(spark, *training_files, str(tmp_path)).rows
    loaded_factors = Factors.from_exports(
        *read_vector_exports(
            spark, f"{tmp_path}/user_vectors", f"{tmp_path}/item_vectors"
        )
    )
    for kind, loaded_df in (
        ("user", loaded_factors.users),
        ("business", loaded_factors.businesses),
    ):
        assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
            exported_df.filter(F.col("kind") == kind), "entity_id", "features"
        )
    with next((tmp_path / "user_vectors").glob("*.csv")).open() as file:
        assert next(csv.reader(file)) == ["user_col", "features", "user_id"]


def test_expands_vector_strings_to_wide_table(spark, tmp_path):
    (tmp_path / "users.csv").write_text('features,user_id\n"1, 2",a\n3,b\n"1,x",c\n,\n')
    jobs.expand_latent_vectors(spark, str(tmp_path), str(tmp_path))
    wide_df = spark.read.parquet(f"{tmp_path}/wide_vectors")
    assert wide_df.columns == ["row_no", "user_id", "user_vec_0", "user_vec_1"]
    assert collect_sorted_rows(wide_df) == [
        (1, "a", 1, 2),
        (2, "b", 3, 0),
        (3, "c", 0, 0),
        (4, None, 0, 0),
    ]
