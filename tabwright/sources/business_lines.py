"""Raw business export lines: telling records from broken lines and typing the records.

Each line is parsed once into a text-valued map (see ``tabwright.functions.jsonfields``);
the map is NULL exactly when the line is not one JSON object. Everything else is typed from
that map with native expressions, so the parse runs inside whole-stage code generation and
needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.jsonfields import (
    has_sentinel_value,
    json_number,
    json_record,
    json_text,
    json_text_map,
)

RECORD = "record"

TEXT_FIELDS = ("business_id", "name", "address", "city", "state", "postal_code", "categories")
NUMBER_FIELDS = (
    ("latitude", "double"),
    ("longitude", "double"),
    ("stars", "double"),
    ("review_count", "bigint"),
    ("is_open", "int"),
)
MAP_FIELDS = ("attributes", "hours")


def with_record(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed ``record`` map (NULL for a line that is not a JSON object)."""
    return lines.withColumn(RECORD, json_record(line_col))


def records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are JSON records, with their parsed ``record`` map."""
    return with_record(lines, line_col).filter(F.col(RECORD).isNotNull())


def rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that cannot be read as records (empty, cut off, not JSON, not an object),
    unchanged, for quarantine."""
    return with_record(lines, line_col).filter(F.col(RECORD).isNull()).drop(RECORD)


def without_sentinels(recs: DataFrame, sentinels=("", "None")) -> DataFrame:
    """Drop records in which any top-level value is exactly one of ``sentinels``.

    Every top-level key counts, known or not; JSON null, numbers and nested values never
    cause a drop. Case and spaces matter (``"none"`` and ``" "`` stay).
    """
    return recs.filter(~has_sentinel_value(F.col(RECORD), sentinels))


def typed_fields(rec: str = RECORD) -> list:
    """Typed columns of the business record: text fields as text, numbers from JSON
    numbers or numeric text, and the two maps as text-to-text maps."""
    cols = [json_text(rec, f).alias(f) for f in TEXT_FIELDS[:6]]
    cols += [json_number(rec, f, t).alias(f) for f, t in NUMBER_FIELDS]
    cols.append(json_text(rec, "categories").alias("categories"))
    cols += [json_text_map(rec, f).alias(f) for f in MAP_FIELDS]
    return cols


def typed_records(recs: DataFrame) -> DataFrame:
    """One typed row per record, keyed by ``line_no``."""
    return recs.select("line_no", *typed_fields())
