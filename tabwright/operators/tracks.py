"""Ordered tracks per key (an aircraft's positions, a stored series) without putting a whole
key into one task.

A key may hold a large share of all rows (one aircraft circling all week). Rows are
therefore split into (key, bucket) groups, where ``bucket`` is a column that never decreases
along the order, such as a slice of the fix time sized per key. Windows run inside those
bounded groups;
a small per-bucket table, ordered per key, carries what crosses a bucket border: the number
of earlier rows, the running total so far and the first row of the next bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_track(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    carry: Sequence[str] = (),
    seq: str = "seq",
    next_prefix: str = "next_",
    total: str | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Add ``seq`` (1 for the first row of each key) and ``next_<c>`` for each ``c`` in
    ``carry`` (the value at the following row of the same key; NULL at the last row), and
    with ``total`` a column of that name holding the key's number of rows.

    ``order`` must be a total order within a key for the result to be deterministic, and
    ``bucket`` must not decrease along it.

    Rows are shuffled once, by (key, bucket), for the window inside each bucket. Each
    bucket's size and first row are read off that window's output, which is already
    partitioned and sorted by bucket, so they cost neither another scan nor another
    shuffle of the rows. The per-bucket table (one row per non-empty bucket) is ordered
    per key to carry the count of earlier rows and the next bucket's first row across the
    border.

    With ``materialize`` the windowed rows are checkpointed to the shared checkpoint
    folder before the per-bucket table is taken from them, so the rows are scanned and
    shuffled once even when the result feeds several further steps.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    wb = Window.partitionBy(*keys, bucket).orderBy(*order)
    ranked = df.withColumn("__rn", F.row_number().over(wb))
    for c in carry:
        ranked = ranked.withColumn("__lead_" + c, F.lead(c).over(wb))
    if materialize:
        from tabwright.session import shared_dir

        shared_dir(df.sparkSession)
        ranked = ranked.checkpoint(eager=True)
    # The window output is already partitioned by (key, bucket) and sorted, so this
    # aggregation needs no further shuffle or sort; it reuses the window's exchange.
    per_bucket = ranked.groupBy(*keys, bucket).agg(
        F.max("__rn").alias("__n"),
        F.min_by(F.struct(*[F.col(c) for c in carry]), F.col("__rn")).alias("__head"),
    )
    wk = Window.partitionBy(*keys).orderBy(bucket)
    totals = [F.sum("__n").over(Window.partitionBy(*keys)).alias(total)] if total else []
    per_bucket = per_bucket.select(
        *keys,
        bucket,
        F.coalesce(
            F.sum("__n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__before"),
        F.lead("__head").over(wk).alias("__next_head"),
        *totals,
    )
    out = ranked.join(per_bucket, keys + [bucket]).withColumn(
        seq, (F.col("__before") + F.col("__rn")).cast("bigint")
    )
    for c in carry:
        out = out.withColumn(
            next_prefix + c,
            F.coalesce(F.col("__lead_" + c), F.col("__next_head").getField(c)),
        )
    return out.drop("__before", "__next_head", "__rn", *["__lead_" + c for c in carry])


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    value: str,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same key up to this one
    (``include_current``) or strictly before it. NULL values count as 0.

    ``order`` must be a total order (such as the ``seq`` of :func:`sequence_track`); with
    ties the rows frame may order tied rows differently from another window.
    """
    keys, order = list(keys), list(order)
    v = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    totals = df.groupBy(*keys, bucket).agg(F.sum(v).alias("__t"))
    wk = Window.partitionBy(*keys).orderBy(bucket)
    totals = totals.select(
        *keys,
        bucket,
        F.coalesce(
            F.sum("__t").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        ).alias("__carry"),
    )
    upto = -1 if not include_current else Window.currentRow
    wb = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, upto
    )
    return (
        df.join(totals, keys + [bucket])
        .withColumn(out, F.col("__carry") + F.coalesce(F.sum(v).over(wb), F.lit(0.0)))
        .drop("__carry")
    )


def block_summary(
    df: DataFrame, keys: Sequence[str], seq: str, size: int, aggs: Sequence
) -> DataFrame:
    """Group rows into blocks of ``size`` consecutive ``seq`` values (block 1 holds
    ``seq`` 1..size) and aggregate each block; the last block may be shorter."""
    block = (F.floor((F.col(seq) - 1) / F.lit(size)) + 1).cast("bigint").alias("block_no")
    return df.groupBy(*keys, block).agg(*aggs)
