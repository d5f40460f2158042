"""Declared schemas of the warehouse tables. Reading with a declared schema skips inference
and fixes every column's type, whatever the files hold."""

from __future__ import annotations

from pyspark.sql import types as T

BUSINESS_LISTING = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.FloatType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("restaurants_delivery", T.BooleanType()),
        T.StructField("restaurants_take_out", T.BooleanType()),
        T.StructField("business_accepts_credit_cards", T.BooleanType()),
        T.StructField("categories", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("hours", T.MapType(T.StringType(), T.StringType())),
    ]
)

# The flat columns of the listing (everything but the two maps).
BUSINESS_FLAT = T.StructType(
    [f for f in BUSINESS_LISTING.fields if f.name not in ("attributes", "hours")]
)

# Position reports as declared by the tracking job: icao text, epoch-millisecond times as
# 64-bit integers, coordinates as 32-bit floats, all nullable.
POSITION_REPORT = T.StructType(
    [
        T.StructField("pos_id", T.LongType()),
        T.StructField("icao", T.StringType()),
        T.StructField("f_seen", T.LongType()),
        T.StructField("pos_time", T.LongType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
    ]
)

POSITION_ARRIVAL = T.StructType(
    POSITION_REPORT.fields + [T.StructField("received_at", T.TimestampType())]
)

BUSINESS_REVIEW_TALLY = T.StructType(
    [
        T.StructField("tally_id", T.LongType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

BUSINESS_LINE = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

# The typed table made from raw business lines.
BUSINESS_RECORD = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("categories", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("hours", T.MapType(T.StringType(), T.StringType())),
    ]
)
