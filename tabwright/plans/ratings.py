"""How the ratings of businesses moved: levels that lasted, as opposed to noise."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.levels import best_levels
from tabwright.session import read_table

_LEVELS = "business_id string, from_month date, tallies long, mean_stars double"


def rating_levels(tallies: DataFrame, penalty: float = 3.0) -> DataFrame:
    """The levels of each business's ratings in order of time; every one but the first is a shift.

    ``tallies`` holds business_id, review_count, stars and recorded_at. Equal tallies count once,
    those without stars not at all, and a month's tallies stay together. They are summed up per
    month before the search, so a popular business is no larger than any other there.
    """
    counted = tallies.where(F.col("stars").isNotNull()).select(
        "business_id", "review_count", F.col("stars").cast("double").alias("stars"), "recorded_at"
    ).distinct()
    months = counted.groupBy("business_id", F.trunc("recorded_at", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("stars").alias("total"), F.sum(F.col("stars") ** 2).alias("squares")
    )
    series = months.groupBy("business_id").agg(
        F.sort_array(F.collect_list(F.struct("month", "n", "total", "squares"))).alias("months")
    )

    def divide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for business, *columns in frame.itertuples(index=False):
                month, n, total, squares = (np.asarray(c) for c in columns)
                starts = best_levels(n, total, squares, penalty)
                sizes, sums = np.add.reduceat(n, starts), np.add.reduceat(total, starts)
                rows += zip([business] * len(starts), month[starts], sizes, sums / sizes, strict=True)
            yield pd.DataFrame(rows, columns=["business_id", "from_month", "tallies", "mean_stars"])

    columns = ["months.month", "months.n", "months.total", "months.squares"]
    return series.select("business_id", *columns).mapInPandas(divide, _LEVELS)


def rating_shift_points(spark: SparkSession, tables_dir: str, penalty: float = 3.0) -> DataFrame:
    """The levels of every business's ratings, from its review tallies."""
    return rating_levels(read_table(spark, tables_dir, "business_reviews"), penalty)
