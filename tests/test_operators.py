"""Hand-sized edge cases for the column functions and operators. All rows here are made up
for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwright.functions.geo import haversine_km
from tabwright.functions.jsonfields import json_bool_flag, json_number, json_record, json_text
from tabwright.functions.text import contains_in_order, list_contains_item, ordinal_label
from tabwright.operators import stats
from tabwright.operators.changes import delete_where, insert_rows, lookup, update_where
from tabwright.operators.ordering import ordinal_by_sort, top_n_per_group, with_ordinal
from tabwright.operators.tracks import block_summary, running_sum, sequence_track
from tabwright.sources import business_lines as bl


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")


def test_sentinel_records_are_dropped_and_others_kept(spark):
    # Made-up raw lines: sentinels at top level are dropped; null, "none", " ", 0 and
    # nested "None" are kept.
    lines = [
        '{"a": "", "b": 1}',
        '{"a": "None"}',
        '{"unknown": "None", "a": "x"}',
        '{"a": null}',
        '{"a": "none"}',
        '{"a": " "}',
        '{"a": 0}',
        '{"a": {"b": "None"}}',
        "",
        '{"a": "cut',
    ]
    kept = bl.without_sentinels(bl.records(lines_df(spark, lines)))
    assert sorted(r.line_no for r in kept.collect()) == [4, 5, 6, 7, 8]
    rejected = bl.rejects(lines_df(spark, lines))
    assert sorted(r.line_no for r in rejected.collect()) == [9, 10]


def test_numbers_arrive_as_text_or_numbers(spark):
    lines = ['{"n": "7"}', '{"n": 7}', '{"n": "x"}', '{"n": null}', "{}", '{"n": "7.0"}']
    df = lines_df(spark, lines).select(
        "line_no", json_number(json_record("line"), "n", "bigint").alias("n")
    )
    assert [r.n for r in df.orderBy("line_no").collect()] == [7, 7, None, None, None, 7]


def test_strict_coercion_names_the_failing_line(spark):
    from tabwright.plans.wrangle import coerce_numbers

    recs = bl.records(lines_df(spark, ['{"stars": 1, "latitude": 1, "longitude": 1, "review_count": 1, "is_open": 1}', '{"stars": "x"}']))
    with pytest.raises(Exception, match="line 2"):
        coerce_numbers(recs, strict=True).collect()
    assert coerce_numbers(recs, strict=False).count() == 2


def test_flags_are_three_valued(spark):
    values = ["True", "False", "None", " TRUE ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r.f for r in df.select(json_bool_flag("v").alias("f")).collect()] == [
        True,
        False,
        None,
        True,
        None,
    ]


def test_terms_in_order_ignore_case_and_word_boundaries(spark):
    texts = ["A Robot and a Dog", "A Dog and a Robot", "dog robot dog", "robotdog", None, "Robotics Dogsled", "robot"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(contains_in_order("t", "robot", "dog").alias("m")).collect()]
    assert got == [True, False, True, True, None, True, False]


def test_ordinal_labels_keep_at_least_two_digits(spark):
    df = spark.range(1, 1001).select(ordinal_label("Business", "id").alias("l"), "id")
    labels = {r.id: r.l for r in df.collect()}
    assert labels[1] == "Business 01" and labels[99] == "Business 99"
    assert labels[100] == "Business 100" and labels[1000] == "Business 1000"


def test_list_items_are_trimmed_and_exact(spark):
    df = spark.createDataFrame([("Food, Restaurants",), ("restaurants",), (None,), ("Restaurantsx",)], "c string")
    assert [r.x for r in df.select(list_contains_item("c", "Restaurants").alias("x")).collect()] == [
        True,
        False,
        False,
        False,
    ]


def test_haversine_known_values(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 180.0, 0.0), (0.0, 0.0, None, 0.0)],
        "lon1 double, lat1 double, lon2 double, lat2 double",
    )
    got = [r.d for r in df.select(haversine_km("lon1", "lat1", "lon2", "lat2").alias("d")).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(111.194927, abs=1e-6)
    assert got[2] == pytest.approx(20015.086796, abs=1e-6)
    assert got[3] is None


def test_haversine_is_symmetric(spark):
    df = spark.createDataFrame([(10.0, 20.0, -30.5, 45.25), (179.9, -89.0, -179.9, 89.0)], "a double, b double, c double, d double")
    rows = df.select(
        haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")
    ).collect()
    for r in rows:
        assert r.x == pytest.approx(r.y, rel=1e-12)


def test_pearson_edge_cases(spark):
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x double, y double")
    assert stats.pearson(line, "x", "y").first().r == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert stats.pearson(const, "x", "y").first().r is None
    one = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "x double, y double")
    row = stats.pearson(one, "x", "y").first()
    assert row.r is None and row.pairs == 1


def test_anova_matches_closed_form(spark):
    rows = [(g, float(v)) for g, vs in (("a", [1, 2, 3]), ("b", [2, 3, 4]), ("c", [6, 7, 8])) for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    r = stats.one_way_anova(df, "g", "v").first()
    assert r.f_statistic == pytest.approx(21.0)
    assert (r.df1, r.df2) == (2, 6)
    assert r.p_value == pytest.approx(1 / 512, rel=1e-9)


def test_anova_is_invariant_to_shift_and_scale(spark):
    rows = [("a", 1.0), ("a", 2.5), ("b", 4.0), ("b", 3.0), ("c", 9.0), ("c", 7.5), ("c", 8.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    base = stats.one_way_anova(df, "g", "v").first().f_statistic
    moved = stats.one_way_anova(df.withColumn("v", F.col("v") * 3 + 100), "g", "v").first().f_statistic
    assert moved == pytest.approx(base, rel=1e-9)


def test_anova_degenerate_inputs_give_null(spark):
    one_group = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double")
    assert stats.one_way_anova(one_group, "g", "v").first().f_statistic is None
    no_spread = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 2.0)], "g string, v double")
    r = stats.one_way_anova(no_spread, "g", "v").first()
    assert r.f_statistic is None and r.p_value is None


def test_box_summary_example(spark):
    df = spark.createDataFrame([("s", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    r = stats.box_summary(df, ["g"], "v").first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.lower_whisker, r.upper_whisker, r.outliers, r.n) == (1.0, 4.0, 1, 5)


def test_approx_quartiles_stay_within_one_percent_of_ranks(spark):
    n = 20000
    df = spark.range(n).select(F.lit("g").alias("g"), ((F.col("id") * 7919) % n).alias("v"))
    r = stats.approx_quartiles(df, ["g"], "v").first()
    for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        at_most = q + 1
        assert at_most >= (p - 0.01) * n and n - q >= (1 - p - 0.01) * n


def test_describe_nulls_and_single_values(spark):
    df = spark.createDataFrame([("a", None), ("b", 3.0), ("c", 1.0), ("c", 3.0)], "g string, v double")
    rows = {r.g: r for r in stats.describe_by(df, ["g"], "v").collect()}
    assert rows["a"].n == 0 and rows["a"].mean is None
    assert rows["b"].n == 1 and rows["b"].stddev is None
    assert rows["c"].stddev == pytest.approx(math.sqrt(2))


def test_top_n_tie_rules(spark):
    df = spark.createDataFrame([("s", v) for v in (9, 9, 8, 8, 7)], "g string, v int")
    order = [F.col("v").desc()]
    assert top_n_per_group(df, ["g"], order, 3, "row_number").count() == 3
    assert top_n_per_group(df, ["g"], order, 3, "rank").count() == 4
    assert top_n_per_group(df, ["g"], order, 3, "dense_rank").count() == 5


def test_lookup_zero_one_and_two_rows(spark):
    planets = spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "BETA")], "planet_id long, name string")
    people = spark.createDataFrame([(10, "x")], "person_id long, n string")

    def looked_up(name):
        where = F.lower(F.col("name")) == F.lower(F.lit(name))
        return people.withColumn("hw", lookup(planets, "planet_id", where)).first().hw

    assert looked_up("Gamma") is None
    assert looked_up("alpha") == 1
    with pytest.raises(Exception, match="TOO_MANY_ROWS|more than one row"):
        looked_up("beta")


def test_table_changes_keep_rows_with_null_predicates(spark):
    table = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "id long, hw long")
    assert sorted(r.id for r in delete_where(table, F.col("hw") > 6).collect()) == [1, 2]
    updated = update_where(table, F.col("hw") > 6, {"hw": F.lit(None)})
    assert {r.id: r.hw for r in updated.collect()} == {1: None, 2: 5, 3: None}
    added = insert_rows(table, spark.createDataFrame([(9,)], "hw long"))
    assert [(r.id, r.hw) for r in added.collect() if r.id is None] == [(None, 9)]
    assert added.count() == 4


def _plain_track(df):
    w = Window.partitionBy("k").orderBy("t", "v")
    return df.select(
        "k",
        F.row_number().over(w).alias("seq"),
        F.lead("v").over(w).alias("next_v"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )


@pytest.mark.parametrize("width", [1, 7, 50, 10_000])
def test_bucketed_track_equals_one_window_per_key(spark, width):
    # Made-up tracks: one hot key holding most rows, with repeated times.
    rows = [("hot", t // 3, float((t * 37) % 101)) for t in range(600)]
    rows += [("cold", t, float(t)) for t in range(5)] + [("one", 0, 1.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double").withColumn(
        "b", F.floor(F.col("t") / width)
    )
    t = sequence_track(df, ["k"], ["t", "v"], "b", carry=["v"])
    t = running_sum(t, ["k"], ["seq"], "b", "v", "cum")
    got = sorted((r.k, r.seq, r.next_v, r.cum) for r in t.collect())
    expected = sorted((r.k, r.seq, r.next_v, r.cum) for r in _plain_track(df).collect())
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    for g, e in zip(got, expected):
        assert g[3] == pytest.approx(e[3])


def test_blocks_keep_a_short_tail(spark):
    df = spark.range(1, 251).select(F.lit("s").alias("k"), F.col("id").alias("seq"))
    sizes = sorted(
        (r.block_no, r.n)
        for r in block_summary(df, ["k"], "seq", 100, [F.count(F.lit(1)).alias("n")]).collect()
    )
    assert sizes == [(1, 100), (2, 100), (3, 50)]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_ordinals_do_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 3000, 3).repartition(parts).withColumn("key", F.format_string("k%06d", F.col("id")))
    by_number = {r.id: r.ordinal for r in with_ordinal(df, "id", bucket_width=100).collect()}
    by_text = {r.id: r.ordinal for r in ordinal_by_sort(df, "key", num_partitions=parts).collect()}
    expected = {i: n for n, i in enumerate(range(0, 3000, 3), 1)}
    assert by_number == expected and by_text == expected


def test_text_fields_keep_unicode_and_escapes(spark):
    lines = ['{"name": "M\\u00fcller\\u2019s", "city": "Saint Louis "}', '{"name": "Café"}']
    rows = lines_df(spark, lines).select(
        json_text(json_record("line"), "name").alias("n"), json_text(json_record("line"), "city").alias("c")
    ).collect()
    assert rows[0].n == "Müller’s" and rows[0].c == "Saint Louis "
    assert rows[1].n == "Café" and rows[1].c is None


def test_latest_records_skip_ids_that_are_not_text(spark):
    from tabwright.plans.wrangle import latest_records

    # Made-up export lines: numeric, boolean, object and null ids are left out; numeric-
    # looking text ids stay.
    lines = [
        '{"business_id": 123, "stars": 1}',
        '{"business_id": "123", "stars": 2}',
        '{"business_id": true}',
        '{"business_id": {"x": 1}}',
        '{"business_id": null}',
        '{"stars": 3}',
        '{"business_id": "abc", "stars": 4}',
        '{"business_id": "abc", "stars": 5}',
        '{"business_id": "[x"}',
    ]
    got = latest_records(lines_df(spark, lines), {"stars": json_number(json_record("line"), "stars", "double")})
    assert sorted((r.business_id, r.line_no, r.stars) for r in got.collect()) == [
        ("123", 2, 2.0),
        ("[x", 9, None),
        ("abc", 8, 5.0),
    ]
