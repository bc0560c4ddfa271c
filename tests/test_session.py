"""Tests for running independent steps concurrently."""

from threading import Barrier

import pytest

from ratingflow.session import run_concurrently
from ratingflow.sources.scratch import scratch_path, scratch_scope


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(2, timeout=30)

    def run_step(result: str) -> str:
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: run_step("first"), lambda: run_step("second")
    ) == ["first", "second"]


def test_steps_inherit_job_description_and_scratch_dir(spark):
    def get_job_context() -> tuple[str, str]:
        return (
            spark.sparkContext.getLocalProperty("spark.job.description"),
            scratch_path(spark, "x").rpartition("/")[0],
        )

    spark.sparkContext.setJobDescription("nightly")
    try:
        with scratch_scope(spark):
            assert (
                run_concurrently(spark, get_job_context, get_job_context)
                == [get_job_context()] * 2
            )
    finally:
        spark.sparkContext.setJobDescription(None)


def test_exception_propagates_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
