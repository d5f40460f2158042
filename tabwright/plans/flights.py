"""Flight paths behind the position reports: what an aircraft can really have flown, and how many
aircraft were about."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.geo import EARTH_RADIUS_KM
from tabwright.operators.chains import longest_chains
from tabwright.plans.aircraft import hour_start, positions
from tabwright.session import fresh_dir


def aircraft_plausible_track(
    spark: SparkSession, tables_dir: str, max_kmh: float = 1200.0, radius: float = EARTH_RADIUS_KM
) -> DataFrame:
    """Which reports make up the longest track that each aircraft could have flown at up to
    ``max_kmh``; the others are stray fixes. Reports without a time or a possible place are left
    out, repeated ones count once, and transponder codes are compared in upper case."""
    found = positions(spark, tables_dir).where(
        F.col("pos_time").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    )
    reports = found.select(
        F.upper("icao").alias("key"), F.col("pos_time").alias("at"), F.col("pos_id").alias("id"), "lat", "lon"
    )
    return longest_chains(reports, max_kmh, radius).select(
        F.col("id").alias("pos_id"),
        F.col("key").alias("icao"),
        F.col("at").alias("pos_time"),
        F.col("in_chain").alias("on_track"),
        F.col("chain_size").alias("track_reports"),
    )


# ---------------------------------------------------------------- distinct aircraft

#: Size of the stored summaries: 2 ** 14 registers, under 1 % error.
SKETCH_BITS = 14


def write_hourly_aircraft(reports: DataFrame, path: str) -> None:
    """Add one summary per clock hour of ``reports`` to the table at ``path``. Summaries of one hour
    from several runs complete each other, so hours may come in any order and more than once."""
    hours = reports.where(F.col("pos_time").isNotNull()).groupBy(hour_start("pos_time").alias("hour_start"))
    hours.agg(F.hll_sketch_agg("icao", SKETCH_BITS).alias("heard")).write.mode("append").parquet(path)


def aircraft_in_period(summaries: DataFrame, hours: int) -> DataFrame:
    """About how many distinct aircraft were heard in the ``hours`` clock hours that end with each
    hour in which any was. Only the stored summaries are read."""
    stored = summaries.groupBy("hour_start").agg(F.hll_union_agg("heard").alias("heard"))
    ends = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("later")
    spread = stored.select("hour_start", "heard", ends).select(
        F.timestamp_seconds(F.unix_seconds("hour_start") + F.col("later") * 3600).alias("hour_start"),
        F.col("later") == 0,
        "heard",
    ).toDF("hour_start", "own", "heard")
    periods = spread.groupBy("hour_start").agg(
        F.max("own").alias("own"), F.hll_sketch_estimate(F.hll_union_agg("heard")).alias("aircraft")
    )
    return periods.where("own").select("hour_start", "aircraft")


def distinct_aircraft_any_period(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Distinct aircraft heard in the day up to each hour, from summaries written once per hour."""
    path = os.path.join(fresh_dir(spark, "distinct_aircraft_any_period"), "hours")
    write_hourly_aircraft(positions(spark, tables_dir), path)
    return aircraft_in_period(spark.read.schema("hour_start timestamp, heard binary").parquet(path), hours)


#: The exact numbers that the summaries come close to.
DISTINCT_AIRCRAFT_ANY_PERIOD_SQL = """
WITH heard AS (
  SELECT DISTINCT icao, pos_time // 3600000 AS h FROM aircraft_positions WHERE pos_time IS NOT NULL)
SELECT to_timestamp(e.h * 3600) AS hour_start, count(DISTINCT heard.icao) AS aircraft
FROM (SELECT DISTINCT h FROM heard) e JOIN heard ON heard.h BETWEEN e.h - 23 AND e.h GROUP BY e.h
"""
