"""Raw business export: ingest, quarantine, cleaning, coercion, latest versions, upserts,
ordinals, and the wrangling jobs that cut the first clean records into extracts and export
them as CSV, JSON arrays and keyed JSON.

A line is a record only if it parses as one JSON object. A record is "clean" when no
top-level value is exactly the text ``""`` or ``"None"``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.jsonfields import has_sentinel_value, json_number, json_text, json_text_map
from tabwright.functions.text import ordinal_label
from tabwright.operators import stats
from tabwright.operators.ordering import first_n, last_n, with_ordinal
from tabwright.operators.relational import extract_flags
from tabwright.plans.reports import write_report
from tabwright.session import fresh_dir, read_table
from tabwright.sources import business_lines as bl
from tabwright.sources.schemas import BUSINESS_LINE
from tabwright.sources.files import (
    read_csv,
    with_file_order,
    write_csv,
    write_json_arrays,
    write_keyed_json,
)

REC = bl.RECORD


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "business_lines")


def clean_records(lines: DataFrame) -> DataFrame:
    """Records with no top-level ``""`` or ``"None"`` value, with their parsed map."""
    return bl.without_sentinels(bl.records(lines))


# ---------------------------------------------------------------- ingest and quarantine


def ingest_lines(lines: DataFrame, path: str, extra_partitions=()) -> None:
    """Parse raw lines once and write typed records and rejected lines in the same pass,
    as the two partitions ``kind=record`` and ``kind=reject`` of one output.

    ``extra_partitions`` names further partition columns of ``lines`` (a stream's batch
    id); the partitions a write produces then replace any earlier copy of themselves.
    """
    parsed = bl.with_record(lines)
    is_record = F.col(REC).isNotNull()
    extra = list(extra_partitions)
    writer = parsed.select(
        "line_no",
        F.when(~is_record, F.col("line")).alias("line"),
        *bl.typed_fields(),
        *extra,
        F.when(is_record, F.lit("record")).otherwise(F.lit("reject")).alias("kind"),
    ).write.partitionBy("kind", *extra)
    if extra:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def ingested_records(spark: SparkSession, path: str) -> DataFrame:
    """The typed records that :func:`ingest_lines` wrote to ``path``; none where no line was a
    record."""
    fields = bl.with_record(spark.createDataFrame([], BUSINESS_LINE)).select("line_no", *bl.typed_fields())
    stored = spark.read.schema(fields.withColumn("kind", F.lit("record")).schema).parquet(path)
    return stored.where(F.col("kind") == "record").select(*fields.columns)


def business_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw export into a typed business table keyed by line_no, writing the
    lines that are not JSON records (line_no and text) to a reject output. Every record
    line gives one row: nothing is dropped for sentinel text, repetition or age."""
    out = fresh_dir(spark, "business_lines_ingest")
    ingest_lines(raw_lines(spark, tables_dir), out)
    return ingested_records(spark, out)


def business_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines that cannot be read as records, with their line_no, unchanged."""
    return bl.rejects(raw_lines(spark, tables_dir)).select("line_no", "line")


def drop_sentinel_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records in which no top-level value is the empty text or the text None."""
    return clean_records(raw_lines(spark, tables_dir)).select("line_no", "line")


NUMERIC_FIELDS = (
    ("stars", "double"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("review_count", "bigint"),
    ("is_open", "int"),
)


def coerce_numbers(recs: DataFrame, strict: bool = False) -> DataFrame:
    """Numeric fields from JSON numbers or numeric text. Lenient mode gives NULL for an
    absent, null or non-numeric value; strict mode fails the job, naming the line."""
    cols = []
    for name, type_ in NUMERIC_FIELDS:
        value = json_number(REC, name, type_)
        if strict:
            message = F.concat(
                F.lit("line "), F.col("line_no").cast("string"), F.lit(f": {name} is not a number")
            )
            value = F.when(value.isNull(), F.raise_error(message).cast(type_)).otherwise(value)
        cols.append(value.alias(name))
    return recs.select("line_no", *cols)


def coerce_business_numbers(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Convert the numeric fields of raw business records, sent as numbers or quoted text,
    to numbers (``"7"`` and ``7`` both give 7)."""
    return coerce_numbers(bl.records(raw_lines(spark, tables_dir)), strict)


FLAG_KEYS = (
    ("RestaurantsDelivery", "restaurants_delivery"),
    ("RestaurantsTakeOut", "restaurants_take_out"),
    ("BusinessAcceptsCreditCards", "business_accepts_credit_cards"),
)


def business_flags_from_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lift the delivery, takeout and card attributes of raw records into nullable
    booleans: ``true``/``false`` in any case, as text or JSON boolean; anything else, an
    absent key or absent attributes give NULL."""
    recs = bl.records(raw_lines(spark, tables_dir)).select(
        "line_no",
        json_text(REC, "business_id").alias("business_id"),
        json_text_map(REC, "attributes").alias("__attrs"),
    )
    return extract_flags(recs, "__attrs", dict(FLAG_KEYS)).drop("__attrs")


# ---------------------------------------------------------------- latest versions


def business_id_is_text() -> F.Column:
    """True when business_id is a JSON string. The text-valued map cannot tell "123" from
    123, so for the few ids whose text could also be a number, boolean, object or array the
    JSON type is read from the line's variant encoding; other ids skip that second parse."""
    text = json_text(REC, "business_id")
    ambiguous = (
        text.rlike(r"^-?[0-9]")
        | text.isin("true", "false")
        | text.startswith("{")
        | text.startswith("[")
    )
    variant_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(F.col("line")), "$.business_id", "variant")
    )
    return F.when(text.isNull(), F.lit(False)).when(ambiguous, variant_type == "STRING").otherwise(F.lit(True))


def latest_records(lines: DataFrame, fields) -> DataFrame:
    """Per business_id (exact text), the record with the highest line_no. ``fields`` maps
    output names to Columns computed from the record. ``max`` over a struct led by line_no
    picks the latest with a partial aggregation, so a business exported many times is
    reduced before the shuffle."""
    recs = bl.records(lines).filter(business_id_is_text())
    latest = recs.groupBy(json_text(REC, "business_id").alias("business_id")).agg(
        F.max(F.struct(F.col("line_no"), *[c.alias(n) for n, c in fields.items()])).alias("__r")
    )
    return latest.select("business_id", "__r.*")


def business_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record of each business (highest line_no wins, even if an earlier one
    looks more complete): line_no, review_count and stars."""
    return latest_records(
        raw_lines(spark, tables_dir),
        {
            "review_count": json_number(REC, "review_count", "bigint"),
            "stars": json_number(REC, "stars", "double"),
        },
    )


UPSERT_TEXT = ("name", "address", "city", "state", "postal_code")
UPSERT_NUMBERS = (("stars", "double"), ("review_count", "bigint"), ("is_open", "int"))


def _present_text(key: str) -> F.Column:
    v = json_text(REC, key)
    return F.when(~v.isin("", "None"), v)


def _present_number(key: str, type_: str) -> F.Column:
    return F.when(~json_text(REC, key).isin("", "None"), json_number(REC, key, type_))


def upsert_listing(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge each business's latest raw record into the listing: a present field replaces
    the listed value, a missing one (absent, null, ``""``, ``"None"``, non-numeric) keeps
    it; businesses only in the lines become new rows; listed businesses without records
    stay unchanged. Both sides hold one row per business, so the full outer join on
    business_id is one-to-one."""
    fields = {k: _present_text(k) for k in UPSERT_TEXT}
    fields.update({k: _present_number(k, t) for k, t in UPSERT_NUMBERS})
    latest = latest_records(lines, fields).drop("line_no")
    cur = listing.select(
        "business_id",
        *UPSERT_TEXT,
        F.col("stars").cast("double").alias("stars"),
        F.col("review_count").cast("bigint").alias("review_count"),
        F.col("is_open").cast("int").alias("is_open"),
    )
    merged = cur.alias("c").join(latest.alias("n"), "business_id", "full_outer")
    cols = [F.coalesce(F.col(f"n.{c}"), F.col(f"c.{c}")).alias(c) for c in UPSERT_TEXT]
    cols += [F.coalesce(F.col(f"n.{c}"), F.col(f"c.{c}")).alias(c) for c, _ in UPSERT_NUMBERS]
    return merged.select("business_id", *cols)


def business_listing_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest raw records into the typed listing, written as a new snapshot; the
    inputs stay unchanged and a rerun gives the same snapshot."""
    out = fresh_dir(spark, "business_listing_upsert")
    merged = upsert_listing(read_table(spark, tables_dir, "business_listing"), raw_lines(spark, tables_dir))
    merged.write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- order and previews


def business_ordinal_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the clean records in line order from 1 without gaps over the whole table and
    label them ``Business 01``, ``Business 02``, ..."""
    clean = clean_records(raw_lines(spark, tables_dir)).select("line_no")
    numbered = with_ordinal(clean, "line_no", materialize=True)
    return numbered.select("line_no", "ordinal", ordinal_label("Business", "ordinal").alias("label"))


def last_businesses(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """The last ``n`` clean records in line order: line_no, business_id and name."""
    clean = clean_records(raw_lines(spark, tables_dir)).select(
        "line_no",
        json_text(REC, "business_id").alias("business_id"),
        json_text(REC, "name").alias("name"),
    )
    return last_n(clean, "line_no", n)


# ---------------------------------------------------------------- wrangling jobs


def first_clean(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` clean records in line order, typed: line_no, business_id, name,
    state, city, review_count and stars. Repeated lines and later versions of a business
    are separate records."""
    clean = clean_records(lines).select("line_no", *_extract_fields())
    return first_n(clean, ["line_no"], n)


def _extract_fields() -> list:
    return [
        json_text(REC, "business_id").alias("business_id"),
        json_text(REC, "name").alias("name"),
        json_text(REC, "state").alias("state"),
        json_text(REC, "city").alias("city"),
        json_number(REC, "review_count", "bigint").alias("review_count"),
        json_number(REC, "stars", "double").alias("stars"),
    ]


def export_extract(extract: DataFrame, out: str, name: str, fields: list[str]) -> str:
    """Export one extract table (bounded by the extract size) three ways under
    ``out/name``: CSV with a header and no index column (one file, in line order); JSON
    arrays of typed records in line order; and one JSON object keyed ``Business 01``, ...
    whose values are the text read back from that CSV. Returns the CSV folder."""
    spark = extract.sparkSession
    csv_path = os.path.join(out, name, "csv")
    write_csv(extract.orderBy("line_no").select(*fields).coalesce(1), csv_path)
    write_json_arrays(
        extract.select("line_no", *fields),
        os.path.join(out, name, "json_array"),
        "line_no",
        rows_per_file=100_000,
        fields=fields,
    )
    text_schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    back = with_file_order(read_csv(spark, csv_path, schema=text_schema), "__ord")
    keyed = back.select(
        ordinal_label("Business", "__ord").alias("label"),
        "__ord",
        *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields],
    )
    write_keyed_json(keyed, os.path.join(out, name, "keyed_json"), "label", "__ord", 100_000)
    return csv_path


def _wrangle(spark: SparkSession, tables_dir: str, job: str, n: int) -> tuple[str, DataFrame]:
    """Parse the raw lines once: one pass writes the narrow typed records, marked clean or
    not, and the rejected lines (``kind=clean``, ``kind=dropped``, ``kind=reject``). The
    first ``n`` clean records are then taken from the typed output, which is far cheaper to
    read again than raw JSON. Returns the job folder and the extract as written."""
    out = fresh_dir(spark, job)
    parsed = bl.with_record(raw_lines(spark, tables_dir))
    is_record = F.col(REC).isNotNull()
    kind = (
        F.when(~is_record, F.lit("reject"))
        .when(has_sentinel_value(F.col(REC)), F.lit("dropped"))
        .otherwise(F.lit("clean"))
    )
    parsed_path = os.path.join(out, "parsed")
    parsed.select(
        "line_no",
        F.when(~is_record, F.col("line")).alias("line"),
        *_extract_fields(),
        kind.alias("kind"),
    ).write.partitionBy("kind").parquet(parsed_path)
    clean = spark.read.parquet(parsed_path).filter(F.col("kind") == "clean").drop("kind", "line")
    first_n(clean, ["line_no"], n).write.parquet(os.path.join(out, "extract"))
    return out, spark.read.parquet(os.path.join(out, "extract"))


EXTRACT_FIELDS = ["name", "state", "city", "review_count"]
DETAIL_FIELDS = ["name", "business_id", "state", "city"]
REVIEW_FIELDS = ["business_id", "review_count", "stars"]


def _extract_csv(spark: SparkSession, tables_dir: str, n: int) -> tuple[str, DataFrame]:
    out, extract = _wrangle(spark, tables_dir, "business_wrangle_extract", n)
    csv_path = export_extract(extract, out, "extract", EXTRACT_FIELDS)
    return csv_path, extract


def business_wrangle_extract(spark: SparkSession, tables_dir: str, n: int = 300) -> DataFrame:
    """Clean the raw lines (rejects written aside), keep the first ``n`` clean records as
    name, state, city and review count, and export them as CSV, JSON array and keyed JSON.
    Returns the extract with its line_no."""
    _, extract = _extract_csv(spark, tables_dir, n)
    return extract.select("line_no", *EXTRACT_FIELDS)


def business_wrangle_split(spark: SparkSession, tables_dir: str, n: int = 300) -> DataFrame:
    """Clean the raw lines (rejects written aside), keep the first ``n`` clean records,
    split them into details (name, business_id, state, city) and reviews (business_id,
    review_count, stars), and export both as CSV, JSON array and keyed JSON. Returns the
    kept records."""
    out, extract = _wrangle(spark, tables_dir, "business_wrangle_split", n)
    export_extract(extract, out, "details", DETAIL_FIELDS)
    export_extract(extract, out, "reviews", REVIEW_FIELDS)
    return extract.select("line_no", "business_id", "name", "state", "city", "review_count", "stars")


def review_exploration_of(extract: DataFrame) -> DataFrame:
    """Join the details and reviews of an extract on business_id (NULL ids never match,
    and a business on two kept lines meets both review rows twice), then total per
    (business_id, name, state, city)."""
    details = extract.select(*DETAIL_FIELDS)
    reviews = extract.select(*REVIEW_FIELDS)
    return (
        details.join(reviews, "business_id", "inner")
        .groupBy("business_id", "name", "state", "city")
        .agg(
            F.sum("review_count").cast("bigint").alias("ReviewCount"),
            F.avg("stars").alias("AverageStars"),
        )
    )


def review_exploration_job(spark: SparkSession, tables_dir: str, n: int = 300) -> DataFrame:
    """Wrangle the first ``n`` clean records into details and reviews (written as CSV),
    join and total them per business, and report the review-rating correlation."""
    out, extract = _wrangle(spark, tables_dir, "review_exploration_job", n)
    write_csv(extract.orderBy("line_no").select(*DETAIL_FIELDS).coalesce(1), os.path.join(out, "details_csv"))
    write_csv(extract.orderBy("line_no").select(*REVIEW_FIELDS).coalesce(1), os.path.join(out, "reviews_csv"))
    totals_path = os.path.join(out, "totals")
    review_exploration_of(extract).write.parquet(totals_path)
    totals = spark.read.parquet(totals_path)
    write_report(stats.pearson(totals, "ReviewCount", "AverageStars"), out, "review_rating_correlation")
    return totals


EXTRACT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("review_count", T.LongType()),
    ]
)


def extract_profile_job(spark: SparkSession, tables_dir: str, n: int = 300) -> DataFrame:
    """Profile the wrangled extract: read its CSV back (header, review_count as a number),
    preview its first and last six rows, count rows per (state, name), and summarise review
    counts per state beside the overall mean and deviation."""
    csv_path, _ = _extract_csv(spark, tables_dir, n)
    out = os.path.dirname(os.path.dirname(csv_path))
    extract = read_csv(spark, csv_path, schema=EXTRACT_CSV_SCHEMA)
    ordered = with_file_order(extract, "row")
    write_report(first_n(ordered, ["row"], 6), out, "preview_first")
    write_report(last_n(ordered, "row", 6), out, "preview_last")
    write_report(
        extract.groupBy("state", "name").agg(F.count(F.lit(1)).alias("total_count")),
        out,
        "name_counts_by_state",
    )
    return stats.log_summary_with_overall(extract, ["state"], "review_count")


# ---------------------------------------------------------------- the same results in SQL

_RECORDS_SQL = """
SELECT line_no, line, json_transform(line, '"MAP(VARCHAR, VARCHAR)"') AS m
FROM business_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT'
"""

_CLEAN_SQL = f"""
SELECT * FROM ({_RECORDS_SQL})
WHERE NOT coalesce(list_bool_or(list_transform(json_keys(line),
      lambda k: json_extract(line, '$."' || k || '"')::VARCHAR IN ('""', '"None"'))), false)
"""

BUSINESS_LINE_REJECTS_SQL = """
SELECT line_no, line FROM business_lines
WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) END, '') <> 'OBJECT'
"""

DROP_SENTINEL_LINES_SQL = f"SELECT line_no, line FROM ({_CLEAN_SQL})"

COERCE_BUSINESS_NUMBERS_SQL = f"""
SELECT line_no, try_cast(trim(m['stars']) AS DOUBLE) AS stars,
       try_cast(trim(m['latitude']) AS DOUBLE) AS latitude,
       try_cast(trim(m['longitude']) AS DOUBLE) AS longitude,
       try_cast(trim(m['review_count']) AS BIGINT) AS review_count,
       try_cast(trim(m['is_open']) AS INTEGER) AS is_open
FROM ({_RECORDS_SQL})
"""

BUSINESS_LINES_INGEST_SQL = f"""
SELECT line_no, m['business_id'] AS business_id, m['name'] AS name, m['address'] AS address,
       m['city'] AS city, m['state'] AS state, m['postal_code'] AS postal_code,
       try_cast(trim(m['latitude']) AS DOUBLE) AS latitude,
       try_cast(trim(m['longitude']) AS DOUBLE) AS longitude,
       try_cast(trim(m['stars']) AS DOUBLE) AS stars,
       try_cast(trim(m['review_count']) AS BIGINT) AS review_count,
       try_cast(trim(m['is_open']) AS INTEGER) AS is_open,
       m['categories'] AS categories,
       json_transform(m['attributes'], '"MAP(VARCHAR, VARCHAR)"') AS attributes,
       json_transform(m['hours'], '"MAP(VARCHAR, VARCHAR)"') AS hours
FROM ({_RECORDS_SQL})
"""


def _flag_sql(key: str) -> str:
    v = f"lower(trim(json_transform(m['attributes'], '\"MAP(VARCHAR, VARCHAR)\"')['{key}']))"
    return f"CASE {v} WHEN 'true' THEN true WHEN 'false' THEN false END"


BUSINESS_FLAGS_FROM_ATTRIBUTES_SQL = f"""
SELECT line_no, m['business_id'] AS business_id,
       {_flag_sql('RestaurantsDelivery')} AS restaurants_delivery,
       {_flag_sql('RestaurantsTakeOut')} AS restaurants_take_out,
       {_flag_sql('BusinessAcceptsCreditCards')} AS business_accepts_credit_cards
FROM ({_RECORDS_SQL})
"""

BUSINESS_LATEST_RECORDS_SQL = f"""
SELECT business_id, line_no, review_count, stars FROM (
  SELECT m['business_id'] AS business_id, line_no,
         try_cast(trim(m['review_count']) AS BIGINT) AS review_count,
         try_cast(trim(m['stars']) AS DOUBLE) AS stars,
         row_number() OVER (PARTITION BY m['business_id'] ORDER BY line_no DESC) AS rn
  FROM ({_RECORDS_SQL}) WHERE json_type(line, '$.business_id') = 'VARCHAR')
WHERE rn = 1
"""

BUSINESS_ORDINAL_LABELS_SQL = f"""
SELECT line_no, ordinal, printf('Business %02d', ordinal) AS label FROM (
  SELECT line_no, row_number() OVER (ORDER BY line_no) AS ordinal FROM ({_CLEAN_SQL}))
"""

LAST_BUSINESSES_SQL = f"""
SELECT line_no, m['business_id'] AS business_id, m['name'] AS name
FROM ({_CLEAN_SQL}) ORDER BY line_no DESC LIMIT 6
"""

_FIRST_CLEAN_SQL = f"""
SELECT line_no, m['business_id'] AS business_id, m['name'] AS name, m['state'] AS state,
       m['city'] AS city, try_cast(trim(m['review_count']) AS BIGINT) AS review_count,
       try_cast(trim(m['stars']) AS DOUBLE) AS stars
FROM ({_CLEAN_SQL}) ORDER BY line_no LIMIT 300
"""

BUSINESS_WRANGLE_EXTRACT_SQL = f"""
SELECT line_no, name, state, city, review_count FROM ({_FIRST_CLEAN_SQL})
"""

BUSINESS_WRANGLE_SPLIT_SQL = f"""
SELECT line_no, business_id, name, state, city, review_count, stars FROM ({_FIRST_CLEAN_SQL})
"""

REVIEW_EXPLORATION_JOB_SQL = f"""
WITH e AS ({_FIRST_CLEAN_SQL})
SELECT d.business_id, d.name, d.state, d.city,
       CAST(sum(r.review_count) AS BIGINT) AS ReviewCount, avg(r.stars) AS AverageStars
FROM e d JOIN e r ON d.business_id = r.business_id
GROUP BY d.business_id, d.name, d.state, d.city
"""

EXTRACT_PROFILE_JOB_SQL = f"""
WITH v AS (SELECT state, CAST(review_count AS DOUBLE) AS rc FROM ({_FIRST_CLEAN_SQL})
           WHERE review_count IS NOT NULL)
SELECT state, count(*) AS businesses,
       sum(CASE WHEN rc > 0 THEN log10(rc) END) AS log_review_sum,
       avg(CASE WHEN rc > 0 THEN log10(rc) END) AS log_review_mean,
       avg(rc) AS review_mean,
       (SELECT avg(rc) FROM v) AS overall_mean,
       (SELECT stddev_samp(rc) FROM v) AS overall_stddev
FROM v GROUP BY state
"""

BUSINESS_LISTING_UPSERT_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT m, m['business_id'] AS business_id,
           row_number() OVER (PARTITION BY m['business_id'] ORDER BY line_no DESC) AS rn
    FROM ({_RECORDS_SQL}) WHERE json_type(line, '$.business_id') = 'VARCHAR') WHERE rn = 1),
n AS (
  SELECT business_id,
         CASE WHEN m['name'] NOT IN ('', 'None') THEN m['name'] END AS name,
         CASE WHEN m['address'] NOT IN ('', 'None') THEN m['address'] END AS address,
         CASE WHEN m['city'] NOT IN ('', 'None') THEN m['city'] END AS city,
         CASE WHEN m['state'] NOT IN ('', 'None') THEN m['state'] END AS state,
         CASE WHEN m['postal_code'] NOT IN ('', 'None') THEN m['postal_code'] END AS postal_code,
         CASE WHEN m['stars'] NOT IN ('', 'None') THEN try_cast(trim(m['stars']) AS DOUBLE) END AS stars,
         CASE WHEN m['review_count'] NOT IN ('', 'None') THEN try_cast(trim(m['review_count']) AS BIGINT) END AS review_count,
         CASE WHEN m['is_open'] NOT IN ('', 'None') THEN try_cast(trim(m['is_open']) AS INTEGER) END AS is_open
  FROM latest)
SELECT coalesce(n.business_id, c.business_id) AS business_id,
       coalesce(n.name, c.name) AS name,
       coalesce(n.address, c.address) AS address,
       coalesce(n.city, c.city) AS city,
       coalesce(n.state, c.state) AS state,
       coalesce(n.postal_code, c.postal_code) AS postal_code,
       coalesce(n.stars, CAST(c.stars AS DOUBLE)) AS stars,
       coalesce(n.review_count, CAST(c.review_count AS BIGINT)) AS review_count,
       coalesce(n.is_open, CAST(c.is_open AS INTEGER)) AS is_open
FROM business_listing c FULL OUTER JOIN n ON c.business_id = n.business_id
"""
