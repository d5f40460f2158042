"""Ordered series per key: running totals, next rows, an even axis, block downsampling and
the straight-line envelope. Per-key order is worked out in bounded (key, bucket) groups
(see ``tabwright.operators.tracks``), so one long series never lands in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.tracks import block_summary, running_sum, sequence_track


def _bucketed(df: DataFrame, order_by: Sequence[str], bucket_width: float) -> DataFrame:
    return df.withColumn("__bucket", F.floor(F.col(order_by[0]) / F.lit(bucket_width)))


def with_sequence(df: DataFrame, by: Sequence[str], order_by: Sequence[str], bucket_width: float) -> DataFrame:
    """Add ``seq`` (1, 2, ... per key in ``order_by`` order). The first order column is
    numeric; ``bucket_width`` of it bounds each group a window sorts."""
    return sequence_track(_bucketed(df, order_by, bucket_width), by, order_by, "__bucket").drop("__bucket")


def with_next(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], cols: Sequence[str], bucket_width: float
) -> DataFrame:
    """Pair each row with the same key's next row: ``next_<c>`` for each of ``cols`` (NULL
    at the last row), plus ``seq``."""
    t = sequence_track(_bucketed(df, order_by, bucket_width), by, order_by, "__bucket", carry=cols)
    return t.drop("__bucket")


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    bucket_width: float,
    start: float = 0.0,
    out: str = "running_total",
) -> DataFrame:
    """``start`` plus the sum of ``value`` over the key's rows up to and including this
    one, in ``order_by`` order (NULL values count as 0). Adds ``seq`` too."""
    t = sequence_track(_bucketed(df, order_by, bucket_width), by, order_by, "__bucket")
    t = running_sum(t, by, ["seq"], "__bucket", value, "__sum", include_current=True)
    return t.withColumn(out, F.lit(start) + F.col("__sum")).drop("__sum", "__bucket")


def with_axis(df: DataFrame, by: Sequence[str], seq: str, lo: float, hi: float, out: str = "x") -> DataFrame:
    """Spread each key's n samples evenly over [lo, hi] by their ``seq`` (1..n): sample i
    at lo + (hi - lo)(i - 1)/(n - 1), and lo when n = 1. The per-key counts are one row
    per key."""
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    x = F.when(
        F.col("__n") > 1, F.lit(lo) + F.lit(hi - lo) * (F.col(seq) - 1) / (F.col("__n") - 1)
    ).otherwise(F.lit(lo))
    return df.join(sizes, list(by)).withColumn(out, x).drop("__n")


def downsample(
    df: DataFrame, by: Sequence[str], seq: str, x: str, y: str, size: int, strict: bool = False
) -> DataFrame:
    """Blocks of ``size`` consecutive samples per key: block_size, least x, mean of y and
    range of y (max - min). The last block may be shorter; with ``strict`` a short block
    fails the job instead."""
    blocks = block_summary(
        df,
        by,
        seq,
        size,
        [
            F.count(F.lit(1)).alias("block_size"),
            F.min(x).alias("x_min"),
            F.avg(y).alias("y_mean"),
            (F.max(y) - F.min(y)).alias("y_range"),
        ],
    )
    if strict:
        short = F.concat(F.lit("block of "), F.col("block_size").cast("string"), F.lit(f" samples, not {size}"))
        blocks = blocks.withColumn(
            "block_size",
            F.when(F.col("block_size") != size, F.raise_error(short).cast("bigint")).otherwise(F.col("block_size")),
        )
    return blocks


def envelope(
    blocks: DataFrame,
    by: Sequence[str],
    x_max: float = 30.0,
    points: int = 50,
    slopes: tuple = (2.3, 1.2),
    mean: str = "y_mean",
    spread: str = "y_range",
) -> DataFrame:
    """Two straight lines per key from its first block (``block_no`` 1): at ``points`` x
    values spread over [0, x_max], upper = mean + spread + slopes[0] x and lower =
    mean - spread + slopes[1] x. A drawing aid, not a forecast."""
    first = blocks.filter(F.col("block_no") == 1)
    pts = first.select(*by, mean, spread, F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = F.lit(x_max) * (F.col("point") - 1) / F.lit(max(points - 1, 1))
    return pts.select(
        *by,
        F.col("point").cast("int"),
        x.alias("x"),
        (F.col(mean) + F.col(spread) + F.lit(slopes[0]) * x).alias("upper"),
        (F.col(mean) - F.col(spread) + F.lit(slopes[1]) * x).alias("lower"),
    )
