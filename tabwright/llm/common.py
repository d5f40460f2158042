"""Column and table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.session import fresh_dir

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def text_of(column: str = "text") -> Column:
    """The text, a null one taken as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` names it inside a
    lambda that runs for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def written(df: DataFrame, job: str, partition_by: list[str] | None = None, **options) -> DataFrame:
    """``df`` stored below the shared folder and read back, so that a lost executor costs a
    read and nothing upstream runs twice. ``options`` go to the Parquet writer."""
    path = fresh_dir(df.sparkSession, job)
    df.write.options(**options).partitionBy(*(partition_by or [])).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, most: str) -> Iterator[None]:
    """Jobs that run inside hand at most ``most`` bytes (such as ``4m``) or one row at a time to
    Python. Large rows otherwise pile up in memory, in Spark and in Python."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def join_hot(rows: DataFrame, table: DataFrame, key: str, uses: str, many: int = 100_000) -> DataFrame:
    """``rows`` joined to ``table``, which holds each ``key`` once and in ``uses`` how many of the
    rows have it; that column goes.

    Keys with more than ``many`` rows would crowd a task. There is at most one of them for every
    ``many`` rows, so they are broadcast, and only the other rows are shuffled by key.
    """
    hot = table.where(F.col(uses) > many).drop(uses)
    cold = table.where(F.col(uses) <= many).drop(uses)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(cold, key))


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def id_fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: the CRC-32 of its id as text, modulo ``folds``. Rows
    without an id fall into the fold of the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
