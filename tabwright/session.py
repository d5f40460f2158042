"""Session-level helpers: where tables live and where jobs write their outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``.

    Parquet keeps column pruning and filter pushdown available to every plan built on it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Job outputs, snapshots and streaming checkpoints go below it, so every executor sees
    them. In local mode with nothing configured a private folder is created and registered;
    on a cluster the setting is required, because a machine-local folder would be invisible
    to the other executors.
    """
    context = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current
    if context is None or not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tabwright-")
    context.setCheckpointDir(local)
    return local


def _context(spark: SparkSession):
    """The SparkContext behind a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job`` below the shared folder."""
    return os.path.join(shared_dir(spark), "tabwright", job, uuid.uuid4().hex)
