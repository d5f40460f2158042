"""Birth records: counts and weights per state, and what birth weight depends on."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.regression import linear_regression
from tabwright.plans.reports import write_report
from tabwright.operators.seasons import seasonal_trend
from tabwright.session import fresh_dir, read_table

log = logging.getLogger("tabwright")


def births_by_state(spark: SparkSession, tables_dir: str, report: bool = True) -> DataFrame:
    """Number of births per state, largest first, leaving out records without a state
    (every record from 2005 on has none).

    One aggregation counts every state including the NULL one, and its small result is
    written to the job folder; the NULL group's count is the number of skipped records,
    reported from there, so the births are scanned once.
    """
    out = fresh_dir(spark, "births_by_state")
    counts_path = os.path.join(out, "counts")
    read_table(spark, tables_dir, "births").groupBy("state").agg(
        F.count(F.lit(1)).alias("num_births")
    ).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    if report:
        skipped = counts.filter(F.col("state").isNull()).select(
            F.col("num_births").alias("skipped_without_state")
        )
        path = write_report(skipped, out, "skipped")
        log.info("births_by_state: records skipped for lack of a state are reported in %s", path)
    return counts.filter(F.col("state").isNotNull()).orderBy(
        F.col("num_births").desc(), F.col("state")
    )


BIRTHS_BY_STATE_SQL = """
SELECT state, count(*) AS num_births FROM births WHERE state IS NOT NULL
GROUP BY state ORDER BY num_births DESC
"""


def births_weight_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and birth year: births, how many have a weight, mean and sample standard
    deviation of the weight in pounds, mean mother's age and the share of boys. Records
    without a state are left out, as in the state counts."""
    w = F.col("weight_pounds")
    return (
        read_table(spark, tables_dir, "births")
        .filter(F.col("state").isNotNull())
        .groupBy("state", "birth_year")
        .agg(
            F.count(F.lit(1)).alias("births"),
            F.count(w).alias("weighed"),
            F.avg(w).alias("mean_weight_pounds"),
            F.stddev_samp(w).alias("stddev_weight_pounds"),
            F.avg("mother_age").alias("mean_mother_age"),
            F.avg(F.col("is_male").cast("double")).alias("male_share"),
        )
    )


BIRTHS_WEIGHT_BY_STATE_SQL = """
SELECT state, birth_year, count(*) AS births, count(weight_pounds) AS weighed,
       avg(weight_pounds) AS mean_weight_pounds, stddev_samp(weight_pounds) AS stddev_weight_pounds,
       avg(mother_age) AS mean_mother_age, avg(CAST(is_male AS DOUBLE)) AS male_share
FROM births WHERE state IS NOT NULL GROUP BY state, birth_year
"""


def birth_weight_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How birth weight depends on the mother's age, the number of children born together and the
    child's sex (1 for a boy): coefficients, standard errors and t values of a linear
    regression over all births for which these are known."""
    births = read_table(spark, tables_dir, "births").select(
        "weight_pounds", "mother_age", "plurality", F.col("is_male").cast("int").alias("is_male")
    )
    fit = linear_regression(births, "weight_pounds", ["mother_age", "plurality", "is_male"])
    return fit.withColumnRenamed("n", "births")


_SEASONAL = "state string, month date, births long, trend double, season double, remainder double"


def births_seasonal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's monthly births as trend, yearly season and remainder, months without births
    between the first and the last included. A state with fewer than 24 months is not split."""
    counts = (
        read_table(spark, tables_dir, "births")
        .where(F.col("state").isNotNull() & F.col("birth_month").between(1, 12))
        .groupBy("state", (F.col("birth_year") * 12 + F.col("birth_month") - 1).alias("at"))
        .agg(F.count(F.lit(1)).alias("births"))
    )
    series = counts.groupBy("state").agg(F.collect_list(F.struct("at", "births")).alias("months"))

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for state, at, births in frame.itertuples(index=False):
                first = int(min(at))
                values = np.zeros(int(max(at)) - first + 1)
                values[np.asarray(at) - first] = births
                months = first + np.arange(len(values))
                trend = season = np.full(len(values), np.nan)
                if len(values) >= 24:
                    trend, season = seasonal_trend(values, first % 12 + 1)
                yield pd.DataFrame(
                    {
                        "state": state,
                        "month": [date(m // 12, m % 12 + 1, 1) for m in months.tolist()],
                        "births": values.astype("int64"),
                        "trend": trend,
                        "season": season,
                        "remainder": values - trend - season,
                    }
                )

    found = series.select("state", "months.at", "months.births").mapInPandas(split, _SEASONAL)
    return found.withColumns({c: F.nanvl(c, F.lit(None)) for c in ("trend", "season", "remainder")})
