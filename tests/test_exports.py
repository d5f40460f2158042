"""File-level checks of the writers: every document file is valid JSON of bounded size, and
CSV round trips keep awkward text intact. Rows here are made up for the test."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.sources.files import (
    read_csv,
    read_json_arrays,
    read_keyed_json,
    write_csv,
    write_json_arrays,
    write_keyed_json,
)

AWKWARD = [
    ("a", "comma, inside", 1.5),
    ("b", 'quote " inside', None),
    ("c", "  padded  ", 2.0),
    ("d", "Müller’s Café", 3.25),
    ("e", "line\nbreak", 4.0),
    ("f", "", 5.0),
    ("g", None, 6.0),
]
SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("x", T.DoubleType()),
    ]
)


def fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="export-"), "out")


def data_files(path: str) -> list[str]:
    return [f for f in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(f) > 0]


def test_csv_round_trip_keeps_awkward_text(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = fresh()
    write_csv(df, path)
    back = read_csv(spark, path, schema=SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_arrays_are_valid_bounded_and_ordered(spark):
    df = spark.range(0, 1050).select(
        F.format_string("id%05d", F.col("id")).alias("k"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id")).alias("n"),
    )
    path = fresh()
    write_json_arrays(df, path, "k", rows_per_file=100)
    files = data_files(path)
    assert len(files) == 11
    seen = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            doc = json.load(fh)
        assert isinstance(doc, list) and 0 < len(doc) <= 100
        keys = [o["k"] for o in doc]
        assert keys == sorted(keys)
        assert all(set(o) == {"k", "n"} for o in doc)
        seen.extend(doc)
    assert len(seen) == 1050 and sum(o["n"] is None for o in seen) == 150
    back = read_json_arrays(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_keyed_json_files_are_single_objects(spark):
    df = spark.range(1, 251).select(
        F.format_string("Business %02d", F.col("id")).alias("label"),
        F.col("id").alias("ord"),
        F.col("id").cast("string").alias("value"),
    )
    path = fresh()
    write_keyed_json(df, path, "label", "ord", rows_per_file=100)
    files = data_files(path)
    assert len(files) == 3
    labels = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            doc = json.load(fh)
        assert isinstance(doc, dict) and len(doc) <= 100
        labels.extend(doc)
    assert {"Business 01", "Business 99", "Business 100", "Business 250"} <= set(labels)
    back = {r.label: r.value for r in read_keyed_json(spark, path, ["value"]).collect()}
    assert back["Business 07"] == "7" and len(back) == 250


def test_saved_response_folder_flattens_to_products(spark):
    from tabwright.plans.api import product_rows, read_saved_responses

    folder = tempfile.mkdtemp(prefix="responses-")
    # Made-up saved search responses, one document per file, pretty-printed over lines.
    docs = [
        {"type": "product", "products": [{"id": 7, "title": "Tea, green", "image": "a.jpg", "imageType": "jpg"}],
         "offset": 0, "number": 1, "totalProducts": 2, "processingTimeMs": 130, "expires": 1700000000000, "isStale": False},
        {"type": "product", "products": [{"id": 8, "title": 'Café "noir"'}], "offset": 1, "number": 1,
         "totalProducts": 2, "processingTimeMs": 90, "expires": 1700000000000, "isStale": True},
        {"type": "product", "products": [], "offset": 2, "number": 0, "totalProducts": 2},
    ]
    for i, doc in enumerate(docs):
        with open(os.path.join(folder, f"response-{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(doc, fh, indent=2)
    rows = product_rows(read_saved_responses(spark, folder)).collect()
    assert sorted((r.id, r.title, r.offset, r.isStale) for r in rows) == [
        (7, "Tea, green", 0, False),
        (8, 'Café "noir"', 1, True),
    ]


def test_listing_json_arrays_respect_the_shard_size(spark, data_root):
    from tabwright.plans import exports
    from tabwright.session import shared_dir

    tables = os.path.join(data_root, "sf0.01")
    root = os.path.join(shared_dir(spark), "tabwright", "json_array_export", "*")
    before = set(glob.glob(root))
    back = exports.json_array_export(spark, tables, rows_per_file=50)
    (run,) = set(glob.glob(root)) - before
    files = data_files(os.path.join(run, "json"))
    total = spark.read.parquet(os.path.join(tables, "business_listing.parquet")).count()
    assert len(files) == -(-total // 50)
    ids = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            doc = json.load(fh)
        assert 0 < len(doc) <= 50
        keys = [o["business_id"] for o in doc]
        assert keys == sorted(keys) and all(len(o) == 6 for o in doc)
        ids.extend(keys)
    assert len(ids) == len(set(ids)) == total == back.count()


def test_listing_keyed_json_labels_follow_business_ids_across_files(spark, data_root):
    from tabwright.plans import exports
    from tabwright.session import shared_dir

    tables = os.path.join(data_root, "sf0.01")
    root = os.path.join(shared_dir(spark), "tabwright", "keyed_json_export", "*")
    before = set(glob.glob(root))
    exports.keyed_json_export(spark, tables, rows_per_file=100)
    (run,) = set(glob.glob(root)) - before
    entries = {}
    for f in data_files(os.path.join(run, "keyed_json")):
        with open(f, encoding="utf-8") as fh:
            doc = json.load(fh)
        assert isinstance(doc, dict) and 0 < len(doc) <= 100
        entries.update(doc)
    ids = sorted(r.business_id for r in spark.read.parquet(os.path.join(tables, "business_listing.parquet")).collect())
    assert len(entries) == len(ids)
    for i, business_id in enumerate(ids, 1):
        record = entries[f"Business {i:02d}"]
        assert record["business_id"] == business_id
        assert all(isinstance(v, str) for v in record.values())
