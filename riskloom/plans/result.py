"""The result type returned by batch jobs."""

import logging
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Overwrites the table at a path and returns its row count, as `write_csv` does.
Writer = Callable[[DataFrame, str], int]


class JobResult(NamedTuple):
    """A job's main output table and its run metrics for monitoring."""

    table: DataFrame
    report: dict[str, Any]


def finish_job(job_name: str, table: DataFrame, **report: Any) -> JobResult:
    """Log the job's report and return it with the table."""
    log.info("%s finished: %s", job_name, report)
    return JobResult(table, report)
