"""File formats: CSV, JSON Lines, JSON array documents and keyed JSON objects.

Document-shaped outputs (one JSON array or one JSON object per file) are cut into shards of
a bounded number of rows, so no task ever holds more than one shard, however large the
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.jsonfields import json_record
from tabwright.operators.ordering import ordinal_by_sort

# CSV options that make a round trip lossless: a quote inside a field is doubled (not
# backslash-escaped), padding is kept, and an empty text is written as "" while NULL is
# written as nothing, so the two stay apart.
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
}
# On reading, an unquoted empty field is NULL and a quoted one ("") the empty text. The
# reader turns any field equal to ``nullValue`` into NULL, so it gets a marker that text
# does not hold (U+0000) instead of the empty text, which would fold "" into NULL.
_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "\u0000",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write CSV with a header row and no index column, quoting only where needed (or every
    field with ``quote_all``)."""
    df.write.options(**_CSV_WRITE).option("quoteAll", str(quote_all).lower()).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema=None, infer: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header. With ``schema`` the columns get those types; otherwise every
    column is text unless ``infer``. ``multi_line`` lets quoted fields hold line breaks."""
    reader = spark.read.options(**_CSV_READ).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; NULL values written out as ``null``; maps and structs
    nested."""
    df.write.option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema=None, mode: str = "FAILFAST") -> DataFrame:
    """Read one JSON object per line; blank lines are skipped.

    ``FAILFAST`` stops at any other line that is not exactly one object, so also at text or a second
    object after the first and at single quotes, all of which the JSON reader lets pass.
    """
    reader = spark.read.option("mode", mode).option("allowSingleQuotes", "false")
    if mode.upper() != "FAILFAST":
        return (reader if schema is None else reader.schema(schema)).json(path)
    schema = schema or reader.json(path).schema
    line = F.col("value")
    broken = F.raise_error(F.concat(F.lit("not one JSON object: "), F.substring(line, 1, 200)))
    lines = spark.read.text(path).where(F.trim(line) != "")
    whole = lines.where(F.when(json_record(line).isNull(), broken.cast("boolean")).otherwise(True))
    return whole.select(F.from_json(line, schema, {"mode": mode}).alias("r")).select("r.*")


def _write_documents(docs: DataFrame, path: str) -> None:
    # One document row per file: the text writer would otherwise put several in one file.
    docs.select("doc").write.option("maxRecordsPerFile", 1).text(path)


def write_json_arrays(
    df: DataFrame, path: str, order_by: str, rows_per_file: int, fields=None
) -> None:
    """Write JSON array documents of at most ``rows_per_file`` objects, each file in
    ``order_by`` order. Objects hold ``fields`` (default: every column); numbers stay JSON
    numbers and NULL is written as ``null``.

    Rows are numbered in ``order_by`` order without a single-partition sort, cut into
    shards of ``rows_per_file`` consecutive rows, and each shard is gathered into one text
    row, so memory per task is bounded by the shard size.
    """
    fields = list(fields or df.columns)
    numbered = ordinal_by_sort(df, order_by, out="__ord", checkpoint=True)
    obj = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    shard = F.floor((F.col("__ord") - 1) / F.lit(rows_per_file))
    docs = numbered.groupBy(shard.alias("__shard")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("__ord"), obj.alias("j")))).alias("__items")
    )
    docs = docs.select(
        F.concat(
            F.lit("[\n"),
            F.array_join(F.transform("__items", lambda s: s["j"]), ",\n"),
            F.lit("\n]"),
        ).alias("doc")
    )
    _write_documents(docs, path)


def read_json_arrays(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files that each hold one JSON array of objects; one row per object."""
    return spark.read.option("multiLine", "true").option("mode", "FAILFAST").schema(schema).json(path)


def write_keyed_json(
    df: DataFrame, path: str, label: str, order: str, rows_per_file: int
) -> None:
    """Write JSON objects mapping ``label`` to the row's other columns, at most
    ``rows_per_file`` entries per file, in ``order`` (a 1-based ordinal) within a file.

    Rows are cut into shards of consecutive ordinals; each shard becomes one map from
    label to record, kept in ordinal order, which ``to_json`` renders as one object.
    """
    fields = [c for c in df.columns if c not in (label, order)]
    record = F.struct(*[F.col(c) for c in fields])
    shard = F.floor((F.col(order) - 1) / F.lit(rows_per_file))
    docs = df.groupBy(shard.alias("__shard")).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col(order).alias("o"), F.col(label).alias("k"), record.alias("v")))
        ).alias("__items")
    )
    entries = F.transform("__items", lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value")))
    docs = docs.select(
        F.to_json(F.map_from_entries(entries), {"ignoreNullFields": "false"}).alias("doc")
    )
    _write_documents(docs, path)


def read_keyed_json(spark: SparkSession, path: str, fields: list[str], label: str = "label") -> DataFrame:
    """Read keyed JSON files (each one object of label -> record, values as text) back into
    one row per label."""
    record = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    whole = spark.read.text(path, wholetext=True)
    parsed = whole.select(
        F.from_json("value", T.MapType(T.StringType(), record), {"mode": "FAILFAST"}).alias("m")
    )
    return parsed.select(F.explode("m").alias(label, "r")).select(label, *[F.col("r")[f].alias(f) for f in fields])


def with_file_order(df: DataFrame, out: str = "file_ordinal") -> DataFrame:
    """Number rows 1, 2, 3, ... in the order they stand in their files (files by name).

    Meant for small extracts read back from a CSV written as one file: the numbering is a
    window over the whole input, which is only reasonable when the input is bounded.
    """
    tagged = df.withColumn("__file", F.col("_metadata.file_path")).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    return tagged.withColumn(
        out, F.row_number().over(Window.orderBy("__file", "__mid")).cast("bigint")
    ).drop("__file", "__mid")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Read every column of a database table. With a numeric ``partition_column`` and its
    bounds, ``num_partitions`` parallel range queries read it; rows outside the bounds are
    still read, by the first and last partition."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def flatten_responses(responses: DataFrame, body: str, envelope_schema, items: str) -> DataFrame:
    """Saved API responses (one JSON envelope per row in ``body``) to one row per element
    of the envelope's ``items`` array, beside the envelope's other fields. Envelopes with an
    empty or missing array give no rows."""
    env = responses.select(F.from_json(F.col(body), envelope_schema).alias("__e"))
    others = [f.name for f in envelope_schema.fields if f.name != items]
    item_fields = envelope_schema[items].dataType.elementType.fieldNames()
    exploded = env.select(
        *[F.col("__e")[o].alias(o) for o in others],
        F.explode(F.col("__e")[items]).alias("__item"),
    )
    return exploded.select(*others, *[F.col("__item")[f].alias(f) for f in item_fields])
