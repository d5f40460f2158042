"""Column expressions used across the jobs. All are native Spark expressions, so they stay
inside whole-stage code generation."""

from tabwright.functions.geo import haversine_km
from tabwright.functions.jsonfields import (
    json_record,
    json_text,
    json_number,
    json_bool_flag,
    json_text_map,
    has_sentinel_value,
    to_json_records,
)
from tabwright.functions.text import (
    equals_ignore_case,
    contains_in_order,
    ordinal_label,
    list_contains_item,
)

__all__ = [
    "haversine_km",
    "json_record",
    "json_text",
    "json_number",
    "json_bool_flag",
    "json_text_map",
    "has_sentinel_value",
    "to_json_records",
    "equals_ignore_case",
    "contains_in_order",
    "ordinal_label",
    "list_contains_item",
]
