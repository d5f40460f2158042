"""Typing the fields of raw JSON text records.

A raw line is parsed once into ``map<string,string>``: the map is NULL when the line is not
one JSON object (empty, cut off, an array, plain text), each top-level value keeps its text
(nested objects and arrays become their JSON text, numbers their digits, ``null`` a NULL).
Fields are then typed from that text, so a number sent as ``"57"`` and as ``57`` both
arrive, which a typed ``from_json`` would turn into NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_TYPE = "map<string,string>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# An object put after a line's own, to see that the parser read the line to its end.
_END = '{"end of line":"reached"}'

# A number as JSON or plain text writes it.
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def json_record(line) -> Column:
    """The line as a text-valued map, or NULL when it is not exactly one JSON object.

    The parser stops after the first value, so the line is read as an array that it shares with
    an end mark: text after the object, a second object or a closing bracket loses the mark.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit("["), _col(line), F.lit(f",{_END}]")), f"array<{RECORD_TYPE}>", strict)
    whole = (F.size(both) == 2) & F.map_contains_key(F.get(both, F.lit(1)), F.lit("end of line"))
    return F.when(whole, F.get(both, F.lit(0)))


def json_text(record, key: str) -> Column:
    """Top-level value ``key`` as text; absent key or JSON null give NULL."""
    return F.try_element_at(_col(record), F.lit(key))


def json_number(record, key: str, type_: str) -> Column:
    """Top-level value ``key`` as a number of ``type_`` (``double``, ``bigint``, ``int``),
    from a JSON number or from text holding one; anything else gives NULL.

    Integral types also take a whole number written with a fraction (``"57.0"``).
    """
    text = F.trim(json_text(record, key))
    text = F.when(text.rlike(_NUMBER), text)
    direct = text.try_cast(type_)
    if type_ in ("double", "float"):
        return direct
    as_double = text.try_cast("double")
    whole = F.when(
        as_double.isNotNull() & (as_double == F.floor(as_double)), as_double.try_cast(type_)
    )
    return F.coalesce(direct, whole)


def json_text_map(record, key: str) -> Column:
    """Top-level object ``key`` as ``map<string,string>``; NULL when absent, null or not an
    object. Non-text values inside become their JSON text."""
    return F.from_json(json_text(record, key), RECORD_TYPE)


def json_bool_flag(text_value) -> Column:
    """``true``/``false`` ignoring case and surrounding spaces, as text or JSON boolean;
    anything else (``None``, other text, NULL) gives NULL."""
    v = F.lower(F.trim(_col(text_value)))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def has_sentinel_value(record, sentinels: Iterable[str] = ("", "None")) -> Column:
    """True when any top-level value of the record is exactly one of ``sentinels``.

    JSON null, numbers, booleans and nested values never match: a nested value's text
    starts with a brace or bracket, and null is NULL, which ``coalesce`` turns into false.
    """
    values = list(sentinels)
    return F.exists(
        F.map_values(_col(record)), lambda v: F.coalesce(v.isin(values), F.lit(False))
    )


def to_json_records(df_columns) -> Column:
    """Every column of a row as one JSON object, NULL written as ``null`` and numbers kept
    as numbers: ``to_json_records(df.columns)``."""
    return F.to_json(F.struct(*[F.col(c) for c in df_columns]), {"ignoreNullFields": "false"})
