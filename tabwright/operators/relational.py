"""Relational building blocks: conforming to a schema, splitting a wide table, joining
through a link table, summarising children per parent, conditional shares and flag
segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.jsonfields import json_bool_flag


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit rows to ``schema``: columns in schema order and type, extra columns dropped,
    absent ones NULL of the declared type."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def split_columns(df: DataFrame, key: str, groups: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """Split a wide table into narrow tables that each keep ``key``. Joining them back on
    a unique key restores the original columns."""
    return {
        name: df.select(*([key] if key not in cols else []), *cols) for name, cols in groups.items()
    }


def join_through(
    left: DataFrame,
    link: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    distinct_links: bool = True,
) -> DataFrame:
    """Many-to-many join through a link table: one row per (left, right) pair the link
    names. With ``distinct_links`` a link listed twice gives one row; links to missing rows
    drop out."""
    links = link.select(left_key, right_key)
    if distinct_links:
        links = links.dropDuplicates([left_key, right_key])
    return left.join(links, left_key).join(right, right_key)


def summarize_children(
    parent: DataFrame, child: DataFrame, key: str, by: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Join parents to their child rows on ``key`` and aggregate per ``by``; parents
    without children drop out."""
    return parent.join(child, key).groupBy(*by).agg(*aggs)


def share_by(df: DataFrame, keys: Sequence[str], condition: Column, name: str = "share") -> DataFrame:
    """Per group: rows, rows meeting ``condition`` (a NULL condition counts only among the
    rows) and their share, in one aggregation."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(condition, F.lit(1))).alias("meeting"),
    ).withColumn(name, F.try_divide(F.col("meeting"), F.col("rows")))


def segment_by_flags(
    df: DataFrame,
    a: str,
    b: str,
    labels: Sequence[str] = ("a_only", "b_only", "both", "neither"),
    out: str = "segment",
) -> DataFrame:
    """Label rows by two boolean flags: (true, false), (false, true), (true, true),
    (false, false) get the four ``labels``; a NULL flag gives no segment and the row is
    dropped."""
    fa, fb = F.col(a), F.col(b)
    seg = (
        F.when(fa & ~fb, F.lit(labels[0]))
        .when(~fa & fb, F.lit(labels[1]))
        .when(fa & fb, F.lit(labels[2]))
        .when(~fa & ~fb, F.lit(labels[3]))
    )
    return df.withColumn(out, seg).filter(F.col(out).isNotNull())


def extract_flags(df: DataFrame, map_col: str, keys: Mapping[str, str]) -> DataFrame:
    """Lift text attributes of a map column into nullable booleans: ``keys`` maps each
    attribute name to its output column; ``true``/``false`` in any case give the boolean,
    anything else (``None``, other text, absent key, NULL map) NULL."""
    return df.withColumns(
        {out: json_bool_flag(F.try_element_at(F.col(map_col), F.lit(k))) for k, out in keys.items()}
    )
