"""The result type returned by batch jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output, its reported metrics, and an error message if it failed."""

    rows: DataFrame
    report: dict
    error: str | None = None


def finalize_job(
    job_name: str, df: DataFrame, report: dict, error: str | None = None
) -> JobResult:
    """Log a job's report and any error, and return a ``JobResult``."""
    log.info("%s: %s", job_name, report)
    if error:
        log.error("%s: %s", job_name, error)
    return JobResult(df, report, error)
