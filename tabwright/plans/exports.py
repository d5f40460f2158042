"""Exports of the business listing, each written to a fresh folder and read back: CSV,
JSON array documents of bounded size, keyed JSON objects made through CSV, and JSON Lines
with nested maps. Returning what was read back lets a caller check the round trip."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.text import ordinal_label
from tabwright.operators.ordering import ordinal_by_sort
from tabwright.session import fresh_dir, read_table
from tabwright.sources.files import (
    read_csv,
    read_json_arrays,
    read_json_lines,
    read_keyed_json,
    write_csv,
    write_json_arrays,
    write_json_lines,
    write_keyed_json,
)
from tabwright.sources.schemas import BUSINESS_FLAT, BUSINESS_LISTING


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "business_listing")


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the listing's flat columns as CSV (header, no index column, minimal quoting,
    quotes doubled) and read them back with the declared types. Commas, quotes, line
    breaks, padding and non-ASCII text survive; NULL and the empty text stay apart."""
    path = os.path.join(fresh_dir(spark, "csv_round_trip"), "csv")
    write_csv(_listing(spark, tables_dir).select(*BUSINESS_FLAT.fieldNames()), path)
    return read_csv(spark, path, schema=BUSINESS_FLAT, multi_line=True)


CSV_ROUND_TRIP_SQL = f"""
SELECT {", ".join(BUSINESS_FLAT.fieldNames())} FROM business_listing
"""

JSON_ARRAY_FIELDS = ["business_id", "name", "state", "city", "review_count", "stars"]
JSON_ARRAY_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("stars", T.DoubleType()),
    ]
)


def json_array_export(
    spark: SparkSession, tables_dir: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write business records as JSON array files of at most ``rows_per_file`` objects in
    business_id order, and read them back."""
    path = os.path.join(fresh_dir(spark, "json_array_export"), "json")
    records = _listing(spark, tables_dir).select(
        *JSON_ARRAY_FIELDS[:-1], F.col("stars").cast("double").alias("stars")
    )
    write_json_arrays(records, path, "business_id", rows_per_file)
    return read_json_arrays(spark, path, JSON_ARRAY_SCHEMA)


JSON_ARRAY_EXPORT_SQL = """
SELECT business_id, name, state, city, review_count, CAST(stars AS DOUBLE) AS stars
FROM business_listing
"""

KEYED_FIELDS = ["business_id", "name", "state", "city", "review_count"]


def keyed_json_export(
    spark: SparkSession, tables_dir: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Export business records through an intermediate CSV as JSON objects keyed
    ``Business 01``, ``Business 02``, ... in business_id order, every value the text a CSV
    reader gives (NULL becomes the empty text), and read the labelled records back."""
    out = fresh_dir(spark, "keyed_json_export")
    csv_path = os.path.join(out, "csv")
    write_csv(_listing(spark, tables_dir).select(*KEYED_FIELDS), csv_path)
    text_schema = T.StructType([T.StructField(f, T.StringType()) for f in KEYED_FIELDS])
    back = read_csv(spark, csv_path, schema=text_schema, multi_line=True)
    numbered = ordinal_by_sort(back, "business_id", out="__ord")
    keyed = numbered.select(
        ordinal_label("Business", "__ord").alias("label"),
        "__ord",
        *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in KEYED_FIELDS],
    )
    json_path = os.path.join(out, "keyed_json")
    write_keyed_json(keyed, json_path, "label", "__ord", rows_per_file)
    return read_keyed_json(spark, json_path, KEYED_FIELDS)


KEYED_JSON_EXPORT_SQL = """
SELECT printf('Business %02d', row_number() OVER (ORDER BY business_id)) AS label,
       coalesce(business_id, '') AS business_id, coalesce(name, '') AS name,
       coalesce(state, '') AS state, coalesce(city, '') AS city,
       coalesce(CAST(review_count AS VARCHAR), '') AS review_count
FROM business_listing
"""


def json_lines_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the whole listing, maps included, as JSON Lines with nulls written out, and
    read it back with the declared schema."""
    path = os.path.join(fresh_dir(spark, "json_lines_export"), "jsonl")
    write_json_lines(_listing(spark, tables_dir), path)
    return read_json_lines(spark, path, schema=BUSINESS_LISTING)


JSON_LINES_EXPORT_SQL = """
SELECT * FROM business_listing
"""
