"""Sightings of aircraft: position reports cut into the stretches in which an aircraft was heard
without a long silence."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.geo import EARTH_RADIUS_KM, haversine_km
from tabwright.plans.aircraft import ORDER, SLICE_MS, positions, usable, validation_reason
from tabwright.session import fresh_dir

GAP_MS = 5 * 60_000


def sightings(
    reports: DataFrame, gap_ms: int = GAP_MS, radius: float = EARTH_RADIUS_KM, slice_ms: int = SLICE_MS
) -> DataFrame:
    """One row per sighting of an aircraft: its number, first and last fix time, distinct reports
    and distance. A report more than ``gap_ms`` after the one before starts a new sighting.

    The reports are shuffled once, by aircraft and time slice. Each slice is reduced to its
    unbroken pieces there; the pieces of an aircraft, few beside its reports, are then joined
    wherever no long silence lies between them. Repeated reports are neighbours in track order and
    are told apart without a shuffle of their own.
    """
    piece_keys = ["icao", "__bucket"]
    fix = F.struct(*ORDER)
    along = Window.partitionBy(*piece_keys).orderBy(*ORDER)

    def silence(before: str, after: str):
        """True after a silence, and at the first row, which has none before it."""
        return F.coalesce(F.col(f"{after}.pos_time") - F.col(f"{before}.pos_time") > gap_ms, F.lit(True))

    def km(a: str, b: str):
        return haversine_km(F.col(f"{a}.lon"), F.col(f"{a}.lat"), F.col(f"{b}.lon"), F.col(f"{b}.lat"), radius)

    pieces = (
        usable(reports, slice_ms)
        .select(*piece_keys, *ORDER, fix.alias("fix"), F.lag(fix).over(along).alias("before"))
        .withColumn("starts", silence("before", "fix"))
        .withColumn("piece", F.sum(F.col("starts").cast("int")).over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*piece_keys, "piece")
        .agg(
            F.min("fix").alias("first"),
            F.max("fix").alias("last"),
            F.count(F.when(~F.col("fix").eqNullSafe(F.col("before")), 1)).alias("reports"),
            F.sum(F.when(~F.col("starts"), km("before", "fix"))).alias("km"),
        )
    )
    in_time = Window.partitionBy("icao").orderBy("__bucket", "piece")
    joined = (
        pieces.withColumn("before", F.lag("last").over(in_time))
        .withColumn("starts", silence("before", "first"))
        .withColumn("border_km", F.when(~F.col("starts"), km("before", "first")))
        .withColumn("sighting_no", F.sum(F.col("starts").cast("bigint")).over(in_time))
    )
    return joined.groupBy("icao", "sighting_no").agg(
        F.min("first.pos_time").alias("first_time"),
        F.max("last.pos_time").alias("last_time"),
        F.sum("reports").alias("reports"),
        (F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum("border_km"), F.lit(0.0))).alias("distance_km"),
    )


def aircraft_sightings_job(spark: SparkSession, tables_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Log every aircraft's sightings. Reports without a time or a possible place go to
    ``quarantine`` with the reason; transponder codes are compared in upper case. Returns the
    log written to ``sightings``."""
    out = fresh_dir(spark, "aircraft_sightings_job")
    reports = positions(spark, tables_dir).withColumn("icao", F.upper("icao"))
    reason = validation_reason(check_code=False)
    reports.where(reason.isNotNull()).withColumn("reason", reason).write.parquet(os.path.join(out, "quarantine"))
    log = sightings(reports.where(reason.isNull()), gap_ms)
    log_path = os.path.join(out, "sightings")
    log.write.parquet(log_path)
    return spark.read.schema(log.schema).parquet(log_path)


AIRCRAFT_SIGHTINGS_JOB_SQL = """
WITH p AS (
  SELECT DISTINCT upper(icao) AS icao, pos_time, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon
  FROM aircraft_positions
  WHERE pos_time IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND NOT (lat = 0 AND lon = 0)),
lagged AS (
  SELECT *, lag(pos_time) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM p WINDOW w AS (PARTITION BY icao ORDER BY pos_time, lat, lon)),
marked AS (
  SELECT *, coalesce(pos_time - t0 > 300000, true) AS starts,
         2 * 6371 * asin(sqrt(least(1.0, pow(sin((radians(lat) - radians(lat0)) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(lon0)) / 2), 2)))) AS km
  FROM lagged),
numbered AS (
  SELECT *, sum(CAST(starts AS BIGINT)) OVER (PARTITION BY icao ORDER BY pos_time, lat, lon) AS sighting_no
  FROM marked)
SELECT icao, CAST(sighting_no AS BIGINT) AS sighting_no, min(pos_time) AS first_time, max(pos_time) AS last_time,
       count(*) AS reports, coalesce(sum(km) FILTER (NOT starts), 0.0) AS distance_km
FROM numbered GROUP BY icao, sighting_no
"""
