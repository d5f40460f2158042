"""Aircraft position reports: typed load, validation, de-duplication, legs and distances,
downsampled tracks, hourly traffic, and stand-in random-walk series built from tracks.

One aircraft may hold a large share of all reports (one circles all week), so no step
puts a whole aircraft into one task: per-aircraft order is worked out inside (aircraft,
time slice) groups of bounded size and stitched across slices through a small per-slice
table (``tabwright.operators.tracks``). Totals per aircraft are plain aggregations, which
combine partial results before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.geo import EARTH_RADIUS_KM, haversine_km
from tabwright.operators.series import envelope
from tabwright.operators.tracks import block_summary, running_sum, sequence_track
from tabwright.session import fresh_dir, read_table
from tabwright.sources.schemas import POSITION_REPORT

KEYS = ["icao"]
ORDER = ["pos_time", "lat", "lon"]
HOUR_MS = 3_600_000
# Length of the time slices into which every track is cut.
SLICE_MS = 6 * 3_600_000


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aircraft_positions")


def usable(df: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Positions with a fix time and both coordinates, with ``__bucket``, the slice of time
    they lie in. Nothing else is filtered: fixes at (0, 0) and repeated reports count, and
    icao is compared exactly.

    Slices are fixed stretches of the clock, so an aircraft that flies all week is spread over
    many tasks without looking at its track first, and a report with a stray time only gets a
    slice of its own.
    """
    return df.filter(
        F.col("pos_time").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).withColumn("__bucket", F.floor(F.col("pos_time") / F.lit(slice_ms)))


def flown(fixes: DataFrame, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """Positions, legs and distance of each aircraft over its :func:`usable` fixes.

    The legs inside a slice are summed there, after the only shuffle of the fixes; the legs
    between slices come from the last fix of one and the first of the next.
    """
    slice_keys = ["icao", "__bucket"]
    following = Window.partitionBy(*slice_keys).orderBy(*ORDER)
    fix = F.struct(*ORDER)
    slices = (
        fixes.select(*slice_keys, *ORDER, F.lead(fix).over(following).alias("next"))
        .withColumn("km", haversine_km("lon", "lat", F.col("next.lon"), F.col("next.lat"), radius))
        .groupBy(*slice_keys)
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.sum("km").alias("km"),
            F.min(fix).alias("first"),
            F.max(fix).alias("last"),
        )
    )
    later = F.lead("first").over(Window.partitionBy("icao").orderBy("__bucket"))
    joined = slices.withColumn("next", later).withColumn(
        "border_km",
        haversine_km(F.col("last.lon"), F.col("last.lat"), F.col("next.lon"), F.col("next.lat"), radius),
    )
    return joined.groupBy("icao").agg(
        F.sum("positions").alias("positions"),
        (F.sum("positions") - 1).alias("legs"),
        (F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum("border_km"), F.lit(0.0))).alias("distance_km"),
    )


def tracked(df: DataFrame, radius: float = EARTH_RADIUS_KM, slice_ms: int = SLICE_MS) -> DataFrame:
    """Usable positions in track order (pos_time, then lat, then lon) with ``seq`` from 1
    per aircraft, the next position, and ``leg_km``, the length of the leg starting here
    (NULL at an aircraft's last position)."""
    t = sequence_track(usable(df, slice_ms), KEYS, ORDER, "__bucket", carry=ORDER, materialize=True)
    return t.withColumn(
        "leg_km",
        F.when(
            F.col("next_pos_time").isNotNull(),
            haversine_km("lon", "lat", "next_lon", "next_lat", radius),
        ),
    )


def aircraft_position_load(
    spark: SparkSession, tables_dir: str, output_files: int | None = None
) -> DataFrame:
    """Read position reports by their declared schema (icao text, epoch-millisecond times
    as 64-bit integers, coordinates as 32-bit floats) and store them typed, unchanged: no
    row dropped, merged or corrected. ``output_files`` repartitions the rows first to size
    the stored files; by default the scan's partitioning is kept. Returns the stored
    table."""
    out = os.path.join(fresh_dir(spark, "aircraft_position_load"), "positions")
    typed = read_table(spark, tables_dir, "aircraft_positions", POSITION_REPORT)
    if output_files:
        typed = typed.repartition(output_files)
    typed.write.parquet(out)
    return spark.read.parquet(out)


AIRCRAFT_POSITION_LOAD_SQL = """
SELECT pos_id, icao, f_seen, pos_time, lat, lon FROM aircraft_positions
"""


def aircraft_legs(
    spark: SparkSession, tables_dir: str, radius: float = EARTH_RADIUS_KM, slice_ms: int = SLICE_MS
) -> DataFrame:
    """One row per leg between consecutive usable positions of an aircraft, with its
    great-circle length."""
    t = tracked(positions(spark, tables_dir), radius, slice_ms)
    return t.filter(F.col("leg_km").isNotNull()).select(
        "icao",
        F.col("seq").alias("leg_no"),
        F.col("pos_time").alias("from_time"),
        F.col("next_pos_time").alias("to_time"),
        F.col("leg_km").alias("distance_km"),
    )


_USABLE_SQL = """
SELECT icao, pos_time, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon,
       row_number() OVER (PARTITION BY icao ORDER BY pos_time, lat, lon) AS seq
FROM aircraft_positions
WHERE pos_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
"""

_HAVERSINE_SQL = """2 * 6371 * asin(sqrt(least(1.0,
    pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))))"""

AIRCRAFT_LEGS_SQL = f"""
WITH p AS ({_USABLE_SQL})
SELECT a.icao, a.seq AS leg_no, a.pos_time AS from_time, b.pos_time AS to_time,
       {_HAVERSINE_SQL} AS distance_km
FROM p a JOIN p b ON a.icao = b.icao AND b.seq = a.seq + 1
"""


def aircraft_leg_speeds(
    spark: SparkSession,
    tables_dir: str,
    max_kmh: float = 1200.0,
    radius: float = EARTH_RADIUS_KM,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Implied ground speed of every leg: its great-circle length over the time between its
    fixes. A leg is flagged ``implausible`` when that speed exceeds ``max_kmh`` or when the
    aircraft moves without time passing; such legs point at bad fixes or mixed-up codes.
    ``speed_kmh`` is NULL for a leg of zero duration."""
    t = tracked(positions(spark, tables_dir), radius, slice_ms)
    hours = (F.col("next_pos_time") - F.col("pos_time")) / F.lit(float(HOUR_MS))
    speed = F.when(hours > 0, F.col("leg_km") / hours)
    implausible = F.coalesce(speed > max_kmh, (hours == 0) & (F.col("leg_km") > 0))
    return t.filter(F.col("leg_km").isNotNull()).select(
        "icao",
        F.col("seq").alias("leg_no"),
        F.col("pos_time").alias("from_time"),
        F.col("next_pos_time").alias("to_time"),
        F.col("leg_km").alias("distance_km"),
        speed.alias("speed_kmh"),
        implausible.alias("implausible"),
    )




_LEG_SPEEDS_TEMPLATE = """
SELECT icao, leg_no, from_time, to_time, distance_km,
       CASE WHEN to_time > from_time THEN distance_km / ((to_time - from_time) / 3600000.0) END AS speed_kmh,
       coalesce(CASE WHEN to_time > from_time THEN distance_km / ((to_time - from_time) / 3600000.0) END > 1200,
                to_time = from_time AND distance_km > 0) AS implausible
FROM ({legs})
"""

AIRCRAFT_LEG_SPEEDS_SQL = _LEG_SPEEDS_TEMPLATE.format(legs=AIRCRAFT_LEGS_SQL)


def aircraft_distance(
    spark: SparkSession, tables_dir: str, radius: float = EARTH_RADIUS_KM, slice_ms: int = SLICE_MS
) -> DataFrame:
    """Total great-circle distance per aircraft over the legs between consecutive usable
    positions: positions, legs = positions - 1, distance_km (0 for one position)."""
    return flown(usable(positions(spark, tables_dir), slice_ms), radius)


AIRCRAFT_DISTANCE_SQL = f"""
WITH p AS ({_USABLE_SQL}),
legs AS (SELECT a.icao, {_HAVERSINE_SQL} AS d FROM p a JOIN p b ON a.icao = b.icao AND b.seq = a.seq + 1)
SELECT p.icao, count(*) AS positions, count(*) - 1 AS legs,
       coalesce((SELECT sum(d) FROM legs WHERE legs.icao = p.icao), 0.0) AS distance_km
FROM p GROUP BY p.icao
"""


def aircraft_cumulative_distance(
    spark: SparkSession, tables_dir: str, radius: float = EARTH_RADIUS_KM, slice_ms: int = SLICE_MS
) -> DataFrame:
    """Distance flown so far at every usable position: the sum of the legs ending at or
    before it (0 at the first position)."""
    t = tracked(positions(spark, tables_dir), radius, slice_ms)
    # Order by the assigned seq: repeated reports tie on (pos_time, lat, lon), and the sum
    # must follow the same order as the numbering.
    c = running_sum(t, KEYS, ["seq"], "__bucket", "leg_km", "cumulative_km", include_current=False)
    return c.select("icao", "seq", "pos_time", "cumulative_km")


AIRCRAFT_CUMULATIVE_DISTANCE_SQL = f"""
WITH p AS ({_USABLE_SQL}),
legs AS (SELECT a.icao, a.seq, {_HAVERSINE_SQL} AS d FROM p a JOIN p b ON a.icao = b.icao AND b.seq = a.seq + 1)
SELECT p.icao, p.seq, p.pos_time,
       coalesce(sum(legs.d) OVER (PARTITION BY p.icao ORDER BY p.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS cumulative_km
FROM p LEFT JOIN legs ON p.icao = legs.icao AND p.seq = legs.seq
"""


def aircraft_track_downsample(
    spark: SparkSession, tables_dir: str, size: int = 100, slice_ms: int = SLICE_MS
) -> DataFrame:
    """Each aircraft's track in blocks of ``size`` consecutive positions (the last may be
    shorter): positions, time span, mean place and spread per block."""
    t = sequence_track(usable(positions(spark, tables_dir), slice_ms), KEYS, ORDER, "__bucket")
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    return block_summary(
        t,
        KEYS,
        "seq",
        size,
        [
            F.count(F.lit(1)).alias("n"),
            F.min("pos_time").alias("start_time"),
            F.max("pos_time").alias("end_time"),
            F.avg(lat).alias("mean_lat"),
            F.avg(lon).alias("mean_lon"),
            (F.max(lat) - F.min(lat)).alias("lat_range"),
            (F.max(lon) - F.min(lon)).alias("lon_range"),
        ],
    )


AIRCRAFT_TRACK_DOWNSAMPLE_SQL = f"""
WITH p AS ({_USABLE_SQL})
SELECT icao, CAST(floor((seq - 1) / 100) + 1 AS BIGINT) AS block_no, count(*) AS n,
       min(pos_time) AS start_time, max(pos_time) AS end_time,
       avg(lat) AS mean_lat, avg(lon) AS mean_lon,
       max(lat) - min(lat) AS lat_range, max(lon) - min(lon) AS lon_range
FROM p GROUP BY 1, 2
"""


def validation_reason(check_code: bool = True):
    """The first rule a position report fails, or NULL: no_time, no_place, null_island,
    out_of_range and, with ``check_code``, bad_icao (not exactly six characters of 0-9 and
    upper-case A-F)."""
    lat, lon = F.col("lat"), F.col("lon")
    reason = (
        F.when(F.col("pos_time").isNull(), F.lit("no_time"))
        .when(lat.isNull() | lon.isNull(), F.lit("no_place"))
        .when((lat == 0) & (lon == 0), F.lit("null_island"))
        .when(~lat.between(-90, 90) | ~lon.between(-180, 180), F.lit("out_of_range"))
    )
    good_code = F.coalesce(F.col("icao").rlike(r"\A[0-9A-F]{6}\z"), F.lit(False))
    return reason.when(~good_code, F.lit("bad_icao")) if check_code else reason


def aircraft_position_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check position reports and quarantine the failing ones with their first failed rule.
    Valid rows are written unchanged to ``clean``, failing rows with their reason to
    ``quarantine``; returns the quarantine's (pos_id, reason)."""
    out = fresh_dir(spark, "aircraft_position_validation")
    reports = positions(spark, tables_dir)
    reason = validation_reason()
    reports.where(reason.isNull()).write.parquet(os.path.join(out, "clean"))
    failing = reports.where(reason.isNotNull()).withColumn("reason", reason)
    quarantine = os.path.join(out, "quarantine")
    failing.write.parquet(quarantine)
    return spark.read.schema(failing.schema).parquet(quarantine).select("pos_id", "reason")


AIRCRAFT_POSITION_VALIDATION_SQL = """
SELECT pos_id, reason FROM (
  SELECT pos_id, CASE
    WHEN pos_time IS NULL THEN 'no_time'
    WHEN lat IS NULL OR lon IS NULL THEN 'no_place'
    WHEN lat = 0 AND lon = 0 THEN 'null_island'
    WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range'
    WHEN NOT regexp_full_match(icao, '[0-9A-F]{6}') THEN 'bad_icao' END AS reason
  FROM aircraft_positions) WHERE reason IS NOT NULL
"""


def aircraft_position_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one copy of each report heard more than once: rows equal in icao, f_seen,
    pos_time, lat and lon (NULL equal to NULL) are the same report, and the one with the
    smallest pos_id is kept. ``min`` and ``min_by`` keep fixed-width buffers, so the
    aggregation is hash-based and merges repeated reports before the shuffle."""
    report = ["icao", "f_seen", "pos_time", "lat", "lon"]
    kept = positions(spark, tables_dir).groupBy(*report).agg(
        F.min("pos_id").alias("pos_id"),
        F.min_by("received_at", "pos_id").alias("received_at"),
    )
    return kept.select("pos_id", "icao", "pos_time", "lat", "lon", "received_at")


AIRCRAFT_POSITION_DEDUP_SQL = """
SELECT pos_id, icao, pos_time, lat, lon, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY icao, f_seen, pos_time, lat, lon ORDER BY pos_id) AS rn
  FROM aircraft_positions) WHERE rn = 1
"""


def hour_start(epoch_ms_col: str):
    """The UTC clock hour containing an epoch-millisecond time, as a timestamp. Computed on
    the number, so it does not depend on the session time zone."""
    return F.timestamp_millis(F.floor(F.col(epoch_ms_col) / F.lit(HOUR_MS)) * F.lit(HOUR_MS))


def distinct_aircraft_per_hour_approx(
    spark: SparkSession, tables_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Approximate number of distinct aircraft reporting in each UTC hour, from mergeable
    HyperLogLog++ sketches with relative standard deviation ``rsd``."""
    return (
        positions(spark, tables_dir)
        .filter(F.col("pos_time").isNotNull())
        .groupBy(hour_start("pos_time").alias("hour_start"))
        .agg(F.approx_count_distinct("icao", rsd).alias("aircraft"))
    )


# ---------------------------------------------------------------- stand-in series


def track_series(
    df: DataFrame,
    start: float = 15.0,
    lo: float = 0.0,
    hi: float = 24.0,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """One series per aircraft: sample i is its i-th usable position and its step is the
    latitude. ``level`` = start + sum of steps 1..i; ``x`` spreads the n samples evenly over
    [lo, hi] (lo when n = 1); ``n`` is the series length."""
    t = sequence_track(
        usable(df, slice_ms), KEYS, ORDER, "__bucket", total="n", materialize=True
    )
    t = t.withColumn("step", F.col("lat").cast("double"))
    t = running_sum(t, KEYS, ["seq"], "__bucket", "step", "__cum", include_current=True)
    x = F.when(
        F.col("n") > 1,
        F.lit(lo) + F.lit(hi - lo) * (F.col("seq") - 1) / (F.col("n") - 1),
    ).otherwise(F.lit(lo))
    return t.select(*KEYS, "seq", "n", (F.lit(start) + F.col("__cum")).alias("level"), x.alias("x"))


def series_blocks(series: DataFrame, size: int = 100, lo: float = 0.0, hi: float = 24.0) -> DataFrame:
    """Blocks of ``size`` samples: block_size, least x, mean and range of the level, and the
    centre = x_min + width/2, width being the x distance of ``size`` samples (NULL when a
    series has one block)."""
    blocks = block_summary(
        series,
        KEYS,
        "seq",
        size,
        [
            F.count(F.lit(1)).alias("block_size"),
            F.min("x").alias("x_min"),
            F.avg("level").alias("y_mean"),
            (F.max("level") - F.min("level")).alias("y_range"),
            F.first("n").alias("__n"),
        ],
    )
    width = F.when(F.col("__n") > size, F.lit(hi - lo) * F.lit(size) / (F.col("__n") - 1))
    return blocks.select(
        *KEYS,
        "block_no",
        "block_size",
        "x_min",
        "y_mean",
        "y_range",
        (F.col("x_min") + width / 2).alias("centre"),
    )


def series_summary(
    spark: SparkSession,
    tables_dir: str,
    start: float = 15.0,
    size: int = 100,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Summarise each aircraft's stand-in random walk: running level from ``start``, an even
    axis from 0 to 24, and blocks of ``size`` samples."""
    series = track_series(positions(spark, tables_dir), start, slice_ms=slice_ms)
    return series_blocks(series, size)


SERIES_SUMMARY_SQL = f"""
WITH p AS ({_USABLE_SQL}),
s AS (SELECT icao, seq, 15 + sum(lat) OVER (PARTITION BY icao ORDER BY seq) AS level,
             count(*) OVER (PARTITION BY icao) AS n FROM p),
x AS (SELECT *, CASE WHEN n > 1 THEN 24.0 * (seq - 1) / (n - 1) ELSE 0.0 END AS x FROM s)
SELECT icao, CAST(floor((seq - 1) / 100) + 1 AS BIGINT) AS block_no, count(*) AS block_size,
       min(x) AS x_min, avg(level) AS y_mean, max(level) - min(level) AS y_range,
       min(x) + CASE WHEN max(n) > 100 THEN 24.0 * 100 / (max(n) - 1) END / 2 AS centre
FROM x GROUP BY 1, 2
"""


def series_envelope(
    spark: SparkSession,
    tables_dir: str,
    start: float = 15.0,
    size: int = 100,
    x_max: float = 30.0,
    points: int = 50,
    slopes: tuple = (2.3, 1.2),
) -> DataFrame:
    """The made-up straight-line envelope drawn beside each series' blocks (not a
    forecast): from the first block's mean m0 and range r0 of the level, at ``points`` x
    values spread over [0, x_max], upper = m0 + r0 + slope_up x and lower = m0 - r0 +
    slope_down x.

    Only each series' first ``size`` samples matter, so they are picked with a per-aircraft
    row limit, which Spark applies within each partition before the shuffle; the levels
    are then a window over at most ``size`` rows per aircraft.
    """
    w = Window.partitionBy(*KEYS).orderBy(*ORDER)
    first = (
        positions(spark, tables_dir)
        .filter(F.col("pos_time").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .filter(F.col("__rn") <= size)
    )
    levels = first.withColumn(
        "level",
        F.lit(start)
        + F.sum(F.col("lat").cast("double")).over(
            Window.partitionBy(*KEYS).orderBy("__rn").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    blocks = levels.groupBy(*KEYS).agg(
        F.lit(1).alias("block_no"),
        F.avg("level").alias("y_mean"),
        (F.max("level") - F.min("level")).alias("y_range"),
    )
    return envelope(blocks, KEYS, x_max, points, slopes)


SERIES_ENVELOPE_SQL = f"""
WITH b AS (SELECT * FROM ({SERIES_SUMMARY_SQL}) WHERE block_no = 1),
k AS (SELECT unnest(range(1, 51)) AS point)
SELECT b.icao, CAST(k.point AS INT) AS point, 30.0 * (k.point - 1) / 49 AS x,
       b.y_mean + b.y_range + 2.3 * (30.0 * (k.point - 1) / 49) AS upper,
       b.y_mean - b.y_range + 1.2 * (30.0 * (k.point - 1) / 49) AS lower
FROM b, k
"""
