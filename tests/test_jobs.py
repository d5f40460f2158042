"""Side effects of the jobs: snapshots stay intact when a later step fails, reports are
written, and exports land in fresh folders."""

from __future__ import annotations

import glob
import json
import os

import pytest

from tabwright.plans import business, people
from tabwright.session import shared_dir


def test_failed_lookup_keeps_earlier_snapshots(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    before = set(glob.glob(os.path.join(shared_dir(spark), "tabwright", "people_changes_snapshot", "*")))
    # Two planets share the name Veltara up to case, so looking it up must fail.
    with pytest.raises(Exception, match="TOO_MANY_ROWS|more than one row"):
        people.people_changes_snapshot(spark, tables, renamed=("A", "B", "veltara"))
    runs = set(glob.glob(os.path.join(shared_dir(spark), "tabwright", "people_changes_snapshot", "*"))) - before
    assert len(runs) == 1
    run = runs.pop()
    for step in ("1_insert", "2_insert_with_lookup", "3_delete"):
        assert os.path.exists(os.path.join(run, step, "_SUCCESS"))
    assert not os.path.exists(os.path.join(run, "4_update", "_SUCCESS"))


def test_lookup_of_a_present_planet_sets_the_homeworld(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    planets = spark.read.parquet(os.path.join(tables, "planets.parquet")).collect()
    lowered = [p.name.lower() for p in planets]
    pick = min((p for p in planets if lowered.count(p.name.lower()) == 1), key=lambda p: p.planet_id)
    unique, name = pick.planet_id, pick.name
    out = people.insert_person_with_planet(spark, tables, "Ada", "Quill", name.upper())
    added = out.filter(out.person_id.isNull()).collect()
    assert [(r.fname, r.lname, r.homeworld) for r in added] == [("Ada", "Quill", unique)]


def test_ratings_job_writes_its_reports(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    before = set(glob.glob(os.path.join(shared_dir(spark), "tabwright", "business_ratings_job", "*")))
    cities = business.business_ratings_job(spark, tables)
    run = (set(glob.glob(os.path.join(shared_dir(spark), "tabwright", "business_ratings_job", "*"))) - before).pop()
    reports = sorted(os.path.basename(p) for p in glob.glob(os.path.join(run, "reports", "*")))
    assert reports == [
        "rating_card_correlation",
        "service_segment_anova",
        "service_segment_box",
        "service_segment_describe",
        "service_segment_means",
    ]
    (anova_file,) = glob.glob(os.path.join(run, "reports", "service_segment_anova", "part-*"))
    with open(anova_file, encoding="utf-8") as fh:
        anova = json.loads(fh.readline())
    assert set(anova) == {"f_statistic", "df1", "df2", "p_value"}
    assert cities.count() <= 50


def test_distinct_aircraft_per_hour_is_within_five_percent(spark, data_root):
    from pyspark.sql import functions as F

    from tabwright.plans import aircraft

    tables = os.path.join(data_root, "sf0.01")
    approx = {r.hour_start: r.aircraft for r in aircraft.distinct_aircraft_per_hour_approx(spark, tables).collect()}
    exact = {
        r.h: r.n
        for r in aircraft.positions(spark, tables)
        .filter(F.col("pos_time").isNotNull())
        .groupBy(aircraft.hour_start("pos_time").alias("h"))
        .agg(F.countDistinct("icao").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_approximate_quartiles_are_values_within_one_percent_of_ranks(spark, data_root):
    from tabwright.plans import business

    tables = os.path.join(data_root, "sf0.01")
    values = {}
    for r in business.listing(spark, tables).select("state", "review_count").collect():
        if r.review_count is not None:
            values.setdefault(r.state, []).append(r.review_count)
    rows = business.review_count_box_approx(spark, tables).collect()
    assert {r.state for r in rows} == set(values)
    for r in rows:
        vals = values[r.state]
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in vals
            assert sum(v <= q for v in vals) >= (p - 0.01) * n
            assert sum(v >= q for v in vals) >= (1 - p - 0.01) * n


def _f_survival(f: float, d1: int, d2: int) -> float:
    """P(F(d1, d2) > f) by integrating the F density numerically."""
    import math

    import numpy as np

    log_c = (
        math.lgamma((d1 + d2) / 2)
        - math.lgamma(d1 / 2)
        - math.lgamma(d2 / 2)
        + (d1 / 2) * math.log(d1 / d2)
    )
    # Integrate in u = x / (1 + x) to cover the infinite tail; x = u / (1 - u).
    u = np.linspace(f / (1 + f), 1 - 1e-12, 400_001)
    x = u / (1 - u)
    dens = np.exp(log_c + (d1 / 2 - 1) * np.log(x) - ((d1 + d2) / 2) * np.log1p(d1 * x / d2))
    return float(np.trapezoid(dens / (1 - u) ** 2, u))


def test_segment_anova_equals_a_direct_computation(spark, data_root):
    import numpy as np

    from tabwright.plans import business
    from tests.conftest import duck_for

    tables = os.path.join(data_root, "sf0.01")
    got = business.service_segment_anova(spark, tables).first()
    rows = duck_for(tables).execute(business.SERVICE_SEGMENTS_SQL).fetchall()
    groups = {}
    for _, segment, stars in rows:
        if stars is not None:
            groups.setdefault(segment, []).append(stars)
    allv = np.concatenate([np.array(v) for v in groups.values()])
    ssb = sum(len(v) * (np.mean(v) - allv.mean()) ** 2 for v in groups.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values())
    k, n = len(groups), len(allv)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    assert (got.df1, got.df2) == (k - 1, n - k)
    assert got.f_statistic == pytest.approx(f, rel=1e-9)
    assert got.p_value == pytest.approx(_f_survival(f, k - 1, n - k), abs=1e-6)


def test_ratings_reports_equal_the_standalone_queries(spark, data_root):
    from tests.conftest import bag

    tables = os.path.join(data_root, "sf0.01")
    before = set(glob.glob(os.path.join(shared_dir(spark), "tabwright", "business_ratings_job", "*")))
    business.business_ratings_job(spark, tables)
    run = (set(glob.glob(os.path.join(shared_dir(spark), "tabwright", "business_ratings_job", "*"))) - before).pop()
    pairs = {
        "service_segment_means": business.service_segment_means,
        "service_segment_describe": business.service_segment_describe,
        "service_segment_anova": business.service_segment_anova,
        "service_segment_box": business.service_segment_box,
        "rating_card_correlation": business.rating_card_correlation,
    }
    for report, query in pairs.items():
        expected = query(spark, tables)
        written = spark.read.schema(expected.schema).json(os.path.join(run, "reports", report))
        assert bag(written.collect()) == bag(expected.collect()), report


def test_strict_coercion_stops_on_the_real_export(spark, data_root):
    from tabwright.plans import wrangle

    tables = os.path.join(data_root, "sf0.01")
    with pytest.raises(Exception, match=r"line \d+: \w+ is not a number"):
        wrangle.coerce_business_numbers(spark, tables, strict=True).collect()
    assert wrangle.coerce_business_numbers(spark, tables).count() > 0


def test_listing_upsert_is_repeatable_and_leaves_inputs_alone(spark, data_root):
    from tabwright.plans import wrangle
    from tests.conftest import bag

    tables = os.path.join(data_root, "sf0.001")
    listing_before = bag(business.listing(spark, tables).drop("attributes", "hours").collect())
    first = bag(wrangle.business_listing_upsert(spark, tables).collect())
    second = bag(wrangle.business_listing_upsert(spark, tables).collect())
    assert first == second
    assert bag(business.listing(spark, tables).drop("attributes", "hours").collect()) == listing_before


def test_births_report_the_records_skipped_for_lack_of_a_state(spark, data_root):
    from tabwright.plans import births

    tables = os.path.join(data_root, "sf0.01")
    root = os.path.join(shared_dir(spark), "tabwright", "births_by_state", "*")
    before = set(glob.glob(root))
    counted = sum(r.num_births for r in births.births_by_state(spark, tables).collect())
    (run,) = set(glob.glob(root)) - before
    (report_file,) = glob.glob(os.path.join(run, "reports", "skipped", "part-*"))
    with open(report_file, encoding="utf-8") as fh:
        skipped = json.loads(fh.readline())["skipped_without_state"]
    all_rows = spark.read.parquet(os.path.join(tables, "births.parquet"))
    assert skipped == all_rows.filter(all_rows.state.isNull()).count() > 0
    assert counted + skipped == all_rows.count()


def test_validation_splits_every_report_into_clean_or_quarantine(spark, data_root):
    from tabwright.plans import aircraft

    tables = os.path.join(data_root, "sf0.01")
    root = os.path.join(shared_dir(spark), "tabwright", "aircraft_position_validation", "*")
    before = set(glob.glob(root))
    failing = aircraft.aircraft_position_validation(spark, tables)
    (run,) = set(glob.glob(root)) - before
    clean = spark.read.parquet(os.path.join(run, "clean"))
    total = aircraft.positions(spark, tables)
    assert clean.count() + failing.count() == total.count()
    assert clean.columns == total.columns
    assert clean.select("pos_id").intersect(failing.select("pos_id")).count() == 0
    columns = [c for c in total.columns]
    assert sorted(clean.select(*columns).collect()) == sorted(
        total.join(failing.select("pos_id"), "pos_id", "left_anti").select(*columns).collect()
    )


def test_split_tables_join_back_to_the_listing(spark, data_root):
    from pyspark.sql import functions as F

    from tests.conftest import bag

    tables = os.path.join(data_root, "sf0.01")
    root = os.path.join(shared_dir(spark), "tabwright", "business_split_tables", "*")
    before = set(glob.glob(root))
    details = business.business_split_tables(spark, tables)
    (run,) = set(glob.glob(root)) - before
    reviews = spark.read.parquet(os.path.join(run, "reviews"))
    cols = ["business_id", "name", "state", "city", "review_count", "stars"]
    joined = details.join(reviews, "business_id").select(*cols)
    original = business.listing(spark, tables).select(
        *cols[:-1], F.col("stars").cast("double").alias("stars")
    )
    assert bag(joined.collect()) == bag(original.collect())


def test_exploration_job_writes_extracts_and_its_correlation(spark, data_root):
    from tabwright.operators import stats
    from tabwright.plans import wrangle

    tables = os.path.join(data_root, "sf0.01")
    root = os.path.join(shared_dir(spark), "tabwright", "review_exploration_job", "*")
    before = set(glob.glob(root))
    totals = wrangle.review_exploration_job(spark, tables)
    (run,) = set(glob.glob(root)) - before
    for name, header in (("details_csv", "name,business_id,state,city"), ("reviews_csv", "business_id,review_count,stars")):
        (csv_file,) = glob.glob(os.path.join(run, name, "part-*.csv"))
        with open(csv_file, encoding="utf-8") as fh:
            assert fh.readline().strip() == header
    (report,) = glob.glob(os.path.join(run, "reports", "review_rating_correlation", "part-*"))
    with open(report, encoding="utf-8") as fh:
        written = json.loads(fh.readline())
    expected = stats.pearson(totals, "ReviewCount", "AverageStars").first()
    assert written["pairs"] == expected.pairs
    assert written["r"] == pytest.approx(expected.r)


def test_extract_job_exports_three_formats_in_line_order(spark, data_root):
    from tabwright.plans import wrangle

    tables = os.path.join(data_root, "sf0.01")
    root = os.path.join(shared_dir(spark), "tabwright", "business_wrangle_extract", "*")
    before = set(glob.glob(root))
    extract = wrangle.business_wrangle_extract(spark, tables).orderBy("line_no").collect()
    (run,) = set(glob.glob(root)) - before
    (csv_file,) = glob.glob(os.path.join(run, "extract", "csv", "part-*.csv"))
    with open(csv_file, encoding="utf-8") as fh:
        assert fh.readline().strip() == "name,state,city,review_count"
    (array_file,) = [f for f in glob.glob(os.path.join(run, "extract", "json_array", "part-*")) if os.path.getsize(f)]
    with open(array_file, encoding="utf-8") as fh:
        objects = json.load(fh)
    assert [o["name"] for o in objects] == [r.name for r in extract]
    assert [o["review_count"] for o in objects] == [r.review_count for r in extract]
    (keyed_file,) = [f for f in glob.glob(os.path.join(run, "extract", "keyed_json", "part-*")) if os.path.getsize(f)]
    with open(keyed_file, encoding="utf-8") as fh:
        keyed = json.load(fh)
    assert list(keyed) == [f"Business {i:02d}" for i in range(1, len(extract) + 1)]
    assert [keyed[f"Business {i:02d}"]["name"] for i in range(1, len(extract) + 1)] == [r.name or "" for r in extract]
    assert all(isinstance(v, str) for rec in keyed.values() for v in rec.values())
