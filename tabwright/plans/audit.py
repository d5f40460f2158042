"""Where the raw business export and the warehouse table disagree."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.jsonfields import json_number, json_text
from tabwright.plans.business import listing
from tabwright.plans.reports import write_report
from tabwright.plans.wrangle import business_id_is_text, latest_records, raw_lines
from tabwright.session import fresh_dir
from tabwright.sources.business_lines import RECORD, with_record

TEXTS = ("name", "address", "city", "state", "postal_code", "categories")
#: Numbers with the type in which they are compared; the warehouse keeps stars in single precision.
NUMBERS = {"latitude": "double", "longitude": "double", "stars": "float", "review_count": "double", "is_open": "double"}


def _exported_text(field: str):
    text = json_text(RECORD, field)
    return F.when(~text.isin("", "None"), text)


def disagreements(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """``business_id``, ``field`` and ``finding`` for every field that the latest exported record
    of a business and its listing do not share.

    A finding is ``differs``, ``not_exported`` or ``not_listed``; a business that one side lacks
    gives one row for its ``business_id``. Each side is one row per business, so they meet in one join.
    """
    exported = {f: _exported_text(f) for f in TEXTS} | {f: json_number(RECORD, f, t) for f, t in NUMBERS.items()}
    types = dict.fromkeys(TEXTS, "string") | NUMBERS
    latest = latest_records(lines, exported).alias("exported")
    table = listed.select("business_id", *(F.col(f).cast(t).alias(f) for f, t in types.items())).alias("listed")
    sides = latest.join(table, F.col("exported.business_id") == F.col("listed.business_id"), "full_outer")

    def compared(field: str):
        one, other = F.col(f"exported.{field}"), F.col(f"listed.{field}")
        finding = (
            F.when(one.isNull() & other.isNotNull(), "not_exported")
            .when(one.isNotNull() & other.isNull(), "not_listed")
            .when(one != other, "differs")
        )
        return F.struct(F.lit(field).alias("field"), finding.alias("finding"))

    whole = compared("business_id")
    found = F.when(whole["finding"].isNotNull(), F.array(whole)).otherwise(F.array(*map(compared, types)))
    return (
        sides.select(F.coalesce("exported.business_id", "listed.business_id").alias("business_id"), F.inline(found))
        .where(F.col("finding").isNotNull())
        .distinct()
    )


def warehouse_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the export with the warehouse. Lines that are not records of a business go to
    ``rejects``, the findings to ``findings``, and ``reports/fields`` counts the businesses per field
    and finding. Returns the findings."""
    out = fresh_dir(spark, "warehouse_audit_job")
    lines = raw_lines(spark, tables_dir)
    bad = F.col(RECORD).isNull() | ~business_id_is_text()
    with_record(lines).where(bad).select("line_no", "line").write.parquet(os.path.join(out, "rejects"))
    path = os.path.join(out, "findings")
    found = disagreements(lines, listing(spark, tables_dir))
    found.write.parquet(path)
    findings = spark.read.schema(found.schema).parquet(path)
    per_field = findings.groupBy("field", "finding").agg(F.count(F.lit(1)).alias("businesses"))
    write_report(per_field.orderBy("field", "finding"), out, "fields")
    return findings


WAREHOUSE_AUDIT_JOB_SQL = """
WITH r AS (
  SELECT line_no, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM business_lines),
e AS (
  SELECT j ->> '$.business_id' AS id, j FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.business_id') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY j ->> '$.business_id' ORDER BY line_no DESC) = 1),
sent AS (
  SELECT e.id, f.field, CASE
    WHEN f.kind = 'text' THEN nullif(nullif(j ->> f.field, ''), 'None')
    WHEN f.kind = 'float' THEN CAST(TRY_CAST(j ->> f.field AS FLOAT) AS VARCHAR)
    ELSE CAST(TRY_CAST(j ->> f.field AS DOUBLE) AS VARCHAR) END AS v
  FROM e, (VALUES ('name', 'text'), ('address', 'text'), ('city', 'text'), ('state', 'text'),
    ('postal_code', 'text'), ('categories', 'text'), ('latitude', 'double'), ('longitude', 'double'),
    ('stars', 'float'), ('review_count', 'double'), ('is_open', 'double')) AS f(field, kind)),
kept AS (
  SELECT business_id AS id, unnest(['name', 'address', 'city', 'state', 'postal_code', 'categories',
      'latitude', 'longitude', 'stars', 'review_count', 'is_open']) AS field,
    unnest([name, address, city, state, postal_code, categories, CAST(CAST(latitude AS DOUBLE) AS VARCHAR),
      CAST(CAST(longitude AS DOUBLE) AS VARCHAR), CAST(CAST(stars AS FLOAT) AS VARCHAR),
      CAST(CAST(review_count AS DOUBLE) AS VARCHAR), CAST(CAST(is_open AS DOUBLE) AS VARCHAR)]) AS v
  FROM business_listing)
SELECT DISTINCT id AS business_id, field,
  CASE WHEN sent.v IS NULL THEN 'not_exported' WHEN kept.v IS NULL THEN 'not_listed' ELSE 'differs' END AS finding
FROM sent JOIN kept USING (id, field) WHERE sent.v IS DISTINCT FROM kept.v
UNION ALL
SELECT DISTINCT id, 'business_id', 'not_listed' FROM e WHERE id NOT IN (SELECT business_id FROM business_listing)
UNION ALL
SELECT DISTINCT business_id, 'business_id', 'not_exported' FROM business_listing WHERE business_id NOT IN (SELECT id FROM e)
"""
