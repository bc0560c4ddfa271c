"""Materialize intermediate results in the cluster's shared folder, so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from posixpath import normpath
from threading import Lock
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratingflow.sources.filesystem import resolve_hadoop_path
from ratingflow.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_name = ContextVar("scratch_name", default=f"ratingflow-{uuid.uuid4().hex}")
_shared_folder_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _shared_folder_lock:
        active_dir = sc.getCheckpointDir() or ""
        if configured_dir and normpath(urlparse(configured_dir).path) not in active_dir:
            sc.setCheckpointDir(configured_dir)
        elif not active_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingflow-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{_scratch_name.get()}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a dedicated scratch folder for a ``with`` block, and delete it on exit.

    DataFrames created in the block may read from it, so write or collect any results before exiting.
    """
    name = f"ratingflow-{uuid.uuid4().hex}"
    fs, scratch_dir = resolve_hadoop_path(spark, f"{get_shared_folder(spark)}/{name}")
    fs.mkdirs(scratch_dir)
    token = _scratch_name.set(name)
    try:
        yield
    finally:
        _scratch_name.reset(token)
        fs.delete(scratch_dir, True)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    Compared with a cache or a checkpoint, later reads benefit from column pruning and the planner sees
    the table's actual size when it chooses a join strategy.
    """
    return write_table(rows, scratch_path(rows.sparkSession, label), partition_by)


def materialize_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, and delete the intermediate scratch tables that it created."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return write_table(compute(), path)


def run_with_metrics[T](
    rows: DataFrame, action: Callable[[DataFrame], T], **figures: Column
) -> tuple[T, dict]:
    """Run an action on a DataFrame and observe aggregate metrics in the same pass.

    The metrics always include the row count, as ``rows``. The action must not shuffle: Spark only
    counts a retried task exactly once in a job's final stage.
    """
    observation = Observation()
    metric_columns = [
        column.alias(name) for name, column in {"rows": F.count("*"), **figures}.items()
    ]
    result = action(rows.observe(observation, *metric_columns))
    return result, observation.get


def materialize_with_metrics(
    rows: DataFrame, label: str, **figures: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame, observing the row count and any other metrics during the write."""
    return run_with_metrics(
        rows, lambda observed: materialize(observed, label), **figures
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Use this when partitioning must be preserved."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
