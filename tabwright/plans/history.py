"""How businesses changed over time: versions of their records in the raw export, and monthly
review volume and rating from the tallies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.jsonfields import json_number, json_text
from tabwright.session import fresh_dir, read_table
from tabwright.sources import business_lines as bl

TRACKED_TEXT = ("name", "address", "city", "state")
TRACKED_NUMBERS = (("stars", "double"), ("review_count", "bigint"), ("is_open", "int"))
TRACKED = [*TRACKED_TEXT, *(name for name, _ in TRACKED_NUMBERS)]


def versions(records: DataFrame) -> DataFrame:
    """The versions of each business: from which line to which each held, and its tracked fields.

    ``records`` has line_no, business_id and the tracked fields. A missing field keeps the last
    value known for the business; a record that then changes nothing starts no version.
    """
    in_order = Window.partitionBy("business_id").orderBy("line_no")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = records.select(
        "business_id",
        "line_no",
        F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in TRACKED]).alias("state"),
    )
    changed = known.withColumn("before", F.lag("state").over(in_order)).where(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    return changed.select(
        "business_id",
        F.row_number().over(in_order).cast("bigint").alias("version_no"),
        F.col("line_no").alias("valid_from"),
        F.lead("line_no").over(in_order).alias("valid_to"),
        "state.*",
    )


def business_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the raw export, in which changed businesses appear again, into a version table.

    Every line is parsed once. Lines that are no record or name no business are written to the
    partition ``kind=reject`` of ``lines`` with their text; the version table goes to
    ``versions`` and is returned.
    """
    out = fresh_dir(spark, "business_history_job")

    def text(field: str):
        value = json_text(bl.RECORD, field)
        return F.when(~value.isin("", "None"), value)

    lines = bl.with_record(read_table(spark, tables_dir, "business_lines"))
    rejected = text("business_id").isNull()
    parsed = lines.select(
        "line_no",
        F.when(rejected, F.col("line")).alias("line"),
        *[text(c).alias(c) for c in ("business_id", *TRACKED_TEXT)],
        *[json_number(bl.RECORD, c, t).alias(c) for c, t in TRACKED_NUMBERS],
        F.when(rejected, "reject").otherwise("record").alias("kind"),
    )
    lines_path, versions_path = os.path.join(out, "lines"), os.path.join(out, "versions")
    parsed.write.partitionBy("kind").parquet(lines_path)
    stored = spark.read.schema(parsed.schema).parquet(lines_path).where(F.col("kind") == "record")
    history = versions(stored)
    history.write.parquet(versions_path)
    return spark.read.schema(history.schema).parquet(versions_path)


BUSINESS_HISTORY_JOB_SQL = r"""
WITH j AS (SELECT line_no, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS r
           FROM business_lines),
texts AS (
  SELECT line_no, r ->> '$.business_id' AS business_id, r ->> '$.name' AS name, r ->> '$.address' AS address,
         r ->> '$.city' AS city, r ->> '$.state' AS state, TRY_CAST(r ->> '$.stars' AS DOUBLE) AS stars,
         CAST(TRY_CAST(r ->> '$.review_count' AS DOUBLE) AS BIGINT) AS review_count,
         CAST(TRY_CAST(r ->> '$.is_open' AS DOUBLE) AS INT) AS is_open
  FROM j WHERE r IS NOT NULL),
cleaned AS (
  SELECT line_no, business_id, stars, review_count, is_open,
         CASE WHEN name NOT IN ('', 'None') THEN name END AS name,
         CASE WHEN address NOT IN ('', 'None') THEN address END AS address,
         CASE WHEN city NOT IN ('', 'None') THEN city END AS city,
         CASE WHEN state NOT IN ('', 'None') THEN state END AS state
  FROM texts WHERE business_id NOT IN ('', 'None')),
filled AS (
  SELECT business_id, line_no,
         {'name': last_value(name IGNORE NULLS) OVER w, 'address': last_value(address IGNORE NULLS) OVER w,
          'city': last_value(city IGNORE NULLS) OVER w, 'state': last_value(state IGNORE NULLS) OVER w,
          'stars': last_value(stars IGNORE NULLS) OVER w,
          'review_count': last_value(review_count IGNORE NULLS) OVER w,
          'is_open': last_value(is_open IGNORE NULLS) OVER w} AS s
  FROM cleaned
  WINDOW w AS (PARTITION BY business_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
compared AS (
  SELECT *, lag(s) OVER (PARTITION BY business_id ORDER BY line_no) AS s0 FROM filled)
SELECT business_id, row_number() OVER v AS version_no, line_no AS valid_from, lead(line_no) OVER v AS valid_to,
       s.name, s.address, s.city, s.state, s.stars, s.review_count, s.is_open
FROM compared WHERE s0 IS NULL OR s IS DISTINCT FROM s0
WINDOW v AS (PARTITION BY business_id ORDER BY line_no)
"""


def monthly_ratings(tallies: DataFrame) -> DataFrame:
    """Reviews and weighted mean stars of each business per UTC month and up to its end, for
    every month from the first tally to the last.

    Tallies are summed per month before anything is ordered, so a much-reviewed business is a
    few rows by then. A month without tallies repeats the running figures of the one before.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86_400).cast("int"))
    months = (
        tallies.dropDuplicates(["business_id", "review_count", "stars", "recorded_at"])
        .groupBy("business_id", F.trunc(day, "month").alias("month"))
        .agg(
            F.sum("review_count").alias("reviews"),
            F.sum(F.col("stars") * F.col("review_count")).alias("weight"),
        )
    )
    in_order = Window.partitionBy("business_id").orderBy("month")
    running = months.select(
        "*",
        F.sum("reviews").over(in_order).alias("total_reviews"),
        F.sum("weight").over(in_order).alias("total_weight"),
        F.coalesce(F.add_months(F.lead("month").over(in_order), -1), "month").alias("until"),
    )
    filled = running.withColumnRenamed("month", "first").withColumn(
        "month", F.explode(F.sequence("first", "until", F.expr("INTERVAL 1 MONTH")))
    )
    has_tallies = F.col("month") == F.col("first")
    return filled.select(
        "business_id",
        "month",
        F.when(has_tallies, F.col("reviews")).otherwise(0).alias("reviews"),
        F.when(has_tallies, F.col("weight") / F.col("reviews")).alias("month_stars"),
        "total_reviews",
        (F.col("total_weight") / F.col("total_reviews")).alias("overall_stars"),
    )


def rating_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every listed business's monthly review volume and rating. Tallies of businesses
    that are not listed go to ``rejects`` unchanged; the history is written to ``history`` and
    returned. Tallies without stars or reviews do not count."""
    out = fresh_dir(spark, "rating_history_job")
    tallies = read_table(spark, tables_dir, "business_reviews")
    names = read_table(spark, tables_dir, "business_listing").select("business_id", "name")
    tallies.join(names, "business_id", "left_anti").write.parquet(os.path.join(out, "rejects"))
    counted = tallies.where(F.col("stars").isNotNull() & (F.col("review_count") >= 1))
    history = (
        monthly_ratings(counted)
        .join(names, "business_id")
        .select("business_id", "month", "name", "reviews", "month_stars", "total_reviews", "overall_stars")
    )
    path = os.path.join(out, "history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


RATING_HISTORY_JOB_SQL = """
WITH t AS (
  SELECT DISTINCT business_id, review_count, stars, recorded_at FROM business_reviews
  WHERE stars IS NOT NULL AND review_count >= 1
    AND business_id IN (SELECT business_id FROM business_listing)),
m AS (SELECT *, CAST(date_trunc('month', recorded_at) AS DATE) AS month FROM t),
spans AS (SELECT business_id, min(month) AS first, max(month) AS last FROM m GROUP BY 1),
axis AS (SELECT business_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT a.business_id, a.month, any_value(l.name) AS name,
       CAST(coalesce(sum(m.review_count) FILTER (m.month = a.month), 0) AS BIGINT) AS reviews,
       sum(m.stars * m.review_count) FILTER (m.month = a.month)
         / sum(m.review_count) FILTER (m.month = a.month) AS month_stars,
       CAST(sum(m.review_count) AS BIGINT) AS total_reviews,
       sum(m.stars * m.review_count) / sum(m.review_count) AS overall_stars
FROM axis a JOIN m ON m.business_id = a.business_id AND m.month <= a.month
JOIN business_listing l ON l.business_id = a.business_id
GROUP BY a.business_id, a.month
"""
