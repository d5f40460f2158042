"""The general forms of the operators, on rows made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.jsonfields import to_json_records
from tabwright.operators.relational import (
    conform,
    extract_flags,
    join_through,
    segment_by_flags,
    share_by,
    split_columns,
    summarize_children,
)
from tabwright.operators.series import (
    downsample,
    envelope,
    running_total,
    with_axis,
    with_next,
    with_sequence,
)
from tabwright.sources.tables import create_table, read_source


def test_conform_drops_extra_and_fills_missing(spark):
    df = spark.createDataFrame([("7", "x")], "n string, extra string")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("gone", T.DoubleType())])
    out = conform(df, schema)
    assert out.schema == schema and out.first() == (7, None)


def test_split_then_join_restores_the_table(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", None)], "k long, name string, v double")
    parts = split_columns(df, "k", {"details": ["name"], "values": ["k", "v"]})
    back = parts["details"].join(parts["values"], "k").select("k", "name", "v")
    assert sorted(back.collect()) == sorted(df.collect())


def test_join_through_counts_each_pair_once(spark):
    actors = spark.createDataFrame([(1, "A"), (2, "B")], "actor_id long, who string")
    links = spark.createDataFrame([(1, 10), (1, 10), (2, 11), (2, 99)], "actor_id long, film_id long")
    films = spark.createDataFrame([(10, "X"), (11, "Y")], "film_id long, title string")
    got = sorted((r.who, r.title) for r in join_through(actors, links, films, "actor_id", "film_id").collect())
    assert got == [("A", "X"), ("B", "Y")]


def test_children_summary_drops_childless_parents(spark):
    parent = spark.createDataFrame([(1, "p"), (2, "q")], "id long, name string")
    child = spark.createDataFrame([(1, 3), (1, 4)], "id long, c long")
    out = summarize_children(parent, child, "id", ["id", "name"], [F.sum("c").alias("total")])
    assert out.collect() == [(1, "p", 7)]


def test_share_counts_null_conditions_in_the_rows_only(spark):
    df = spark.createDataFrame([("c", True), ("c", None), ("c", False), ("d", False)], "g string, f boolean")
    rows = {r.g: r for r in share_by(df, ["g"], F.col("f")).collect()}
    assert rows["c"].share == pytest.approx(1 / 3) and rows["d"].share == 0.0


def test_segments_and_flags(spark):
    df = spark.createDataFrame(
        [({"A": "True", "B": "false"},), ({"A": "None", "B": "True"},), (None,), ({"A": "TRUE", "B": " true "},)],
        "m map<string,string>",
    )
    flagged = extract_flags(df, "m", {"A": "a", "B": "b"})
    assert [(r.a, r.b) for r in flagged.collect()] == [(True, False), (None, True), (None, None), (True, True)]
    segs = segment_by_flags(flagged, "a", "b", ("a_only", "b_only", "both", "neither"))
    assert sorted(r.segment for r in segs.collect()) == ["a_only", "both"]


def test_rows_as_json_keep_nulls_and_numbers(spark):
    df = spark.createDataFrame([(1, None, 2.5)], "a long, b string, c double")
    assert df.select(to_json_records(df.columns).alias("j")).first().j == '{"a":1,"b":null,"c":2.5}'


def test_series_operators_match_plain_windows(spark):
    rows = [("s", t, float(t % 5)) for t in range(250)] + [("t", 0, 3.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    seq = with_sequence(df, ["k"], ["t", "v"], bucket_width=17)
    nxt = with_next(df, ["k"], ["t", "v"], ["v"], bucket_width=17)
    tot = running_total(df, ["k"], ["t", "v"], "v", bucket_width=17, start=15.0)
    w = Window.partitionBy("k").orderBy("t", "v")
    plain = df.select(
        "k", "t", F.row_number().over(w).alias("seq"), F.lead("v").over(w).alias("nv"),
        (F.lit(15.0) + F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))).alias("tot"),
    )
    expected = {(r.k, r.t): r for r in plain.collect()}
    assert all(expected[(r.k, r.t)].seq == r.seq for r in seq.collect())
    assert all(expected[(r.k, r.t)].nv == r.next_v for r in nxt.collect())
    assert all(expected[(r.k, r.t)].tot == pytest.approx(r.running_total) for r in tot.collect())
    axis = {(r.k, r.seq): r.x for r in with_axis(seq, ["k"], "seq", 0.0, 24.0).collect()}
    assert axis[("s", 1)] == 0.0 and axis[("s", 250)] == pytest.approx(24.0) and axis[("t", 1)] == 0.0


def test_downsample_and_envelope(spark):
    df = spark.range(1, 251).select(F.lit("s").alias("k"), F.col("id").alias("seq"), (F.col("id") / 10).alias("x"), F.col("id").cast("double").alias("y"))
    blocks = downsample(df, ["k"], "seq", "x", "y", 100)
    got = sorted((r.block_no, r.block_size, r.x_min, r.y_mean, r.y_range) for r in blocks.collect())
    assert got == [(1, 100, 0.1, 50.5, 99.0), (2, 100, 10.1, 150.5, 99.0), (3, 50, 20.1, 225.5, 49.0)]
    with pytest.raises(Exception, match="block of 50 samples"):
        downsample(df, ["k"], "seq", "x", "y", 100, strict=True).collect()
    env = {r.point: r for r in envelope(blocks, ["k"]).collect()}
    assert len(env) == 50 and env[1].upper == pytest.approx(50.5 + 99.0)
    assert env[50].x == pytest.approx(30.0) and env[50].lower == pytest.approx(50.5 - 99.0 + 1.2 * 30)


def test_tables_by_name_and_by_path(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    create_table(
        spark,
        "reviews_made_up",
        schema,
        database="tabwright_test",
        path=os.path.join(folder, "t"),
        database_location=os.path.join(folder, "db"),
    )
    assert read_source(spark, "tabwright_test.reviews_made_up").schema == schema
    assert read_source(spark, "tabwright_test.reviews_made_up").count() == 0
    spark.createDataFrame([(1, "a")], schema).write.json(os.path.join(folder, "j"))
    assert read_source(spark, os.path.join(folder, "j"), "json", schema=schema).collect() == [(1, "a")]
    spark.catalog.setCurrentDatabase("default")
