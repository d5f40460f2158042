"""Side reports of a job: small result tables written beside its main output."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame

log = logging.getLogger("tabwright")


def write_report(df: DataFrame, job_dir: str, name: str) -> str:
    """Write a small report table as JSON Lines under ``job_dir/reports/name``. Reports are
    aggregates of a few rows (a correlation, per-segment statistics), so they are written
    as a single file."""
    path = os.path.join(job_dir, "reports", name)
    df.coalesce(1).write.option("ignoreNullFields", "false").json(path)
    log.info("report %s written to %s", name, path)
    return path
