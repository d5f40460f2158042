"""Column functions and statistics checked row by row against plain Python on many random
rows, all made up for the test (odd rows included: NULLs, empty text, constant groups)."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from tabwright.functions.geo import haversine_km
from tabwright.functions.text import contains_in_order
from tabwright.operators import stats


def test_terms_in_order_equal_a_regular_expression(spark):
    rng = random.Random(7)
    alphabet = "robtdgROBTDG x"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += ["robot", "dog", "robotdog", "dogrobot", "ROBOTDOG", "", None, "robo tdog", "robotrobotdog"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.m for r in df.select("i", contains_in_order("t", "robot", "dog").alias("m")).collect()}
    pattern = re.compile("robot.*dog", re.IGNORECASE | re.DOTALL)
    for i, t in enumerate(texts):
        expected = None if t is None else bool(pattern.search(t))
        assert got[i] == expected, t


def _haversine(lon1, lat1, lon2, lat2, r=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(h, 1.0)))


def test_haversine_equals_python_math(spark):
    rng = random.Random(11)
    pts = [
        (rng.uniform(-180, 180), rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-90, 90))
        for _ in range(2000)
    ]
    pts += [(0.0, 0.0, 180.0, 0.0), (10.0, 89.9, -170.0, -89.9), (5.0, 5.0, 5.0, 5.0)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pts)], "i long, a double, b double, c double, d double")
    got = {r.i: r.km for r in df.select("i", haversine_km("a", "b", "c", "d").alias("km")).collect()}
    for i, p in enumerate(pts):
        assert got[i] == pytest.approx(_haversine(*p), rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    rows = []
    for g in range(40):
        n = int(rng.integers(1, 60))
        if g % 10 == 0:
            values = [2.5] * n
        else:
            values = list(np.round(rng.normal(3, 1, n) * 2) / 2)
        rows += [(f"g{g}", float(v), float(v) * 1.7 + float(rng.normal(0, 0.3))) for v in values]
    rows += [("g_null", None, 1.0), ("g_null", 4.0, None)]
    return rows


def test_group_statistics_equal_numpy(spark, groups):
    df = spark.createDataFrame(groups, "g string, x double, y double")
    desc = {r.g: r for r in stats.describe_by(df, ["g"], "x").collect()}
    box = {r.g: r for r in stats.box_summary(df, ["g"], "x").collect()}
    corr = {r.g: r for r in stats.pearson(df, "x", "y", by=["g"]).collect()}
    by_group = {}
    for g, x, y in groups:
        by_group.setdefault(g, []).append((x, y))
    for g, pairs in by_group.items():
        xs = np.array([x for x, _ in pairs if x is not None])
        assert desc[g].n == len(xs) and desc[g].mean == pytest.approx(xs.mean())
        if len(xs) > 1:
            assert desc[g].stddev == pytest.approx(xs.std(ddof=1), abs=1e-12)
        q1, med, q3 = np.percentile(xs, [25, 50, 75])
        b = box[g]
        assert (b.q1, b.median, b.q3) == (pytest.approx(q1), pytest.approx(med), pytest.approx(q3))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = xs[(xs >= lo) & (xs <= hi)]
        assert b.lower_whisker == inside.min() and b.upper_whisker == inside.max()
        assert b.outliers == int(((xs < lo) | (xs > hi)).sum())
        full = np.array([(x, y) for x, y in pairs if x is not None and y is not None])
        if len(full) == 0:
            assert g not in corr
            continue
        r = corr[g]
        assert r.pairs == len(full)
        if len(full) >= 2 and full[:, 0].std() > 0 and full[:, 1].std() > 0:
            assert r.r == pytest.approx(np.corrcoef(full[:, 0], full[:, 1])[0, 1], abs=1e-9)
        else:
            assert r.r is None


def test_anova_equals_the_textbook_sums(spark, groups):
    df = spark.createDataFrame(groups, "g string, x double, y double")
    got = stats.one_way_anova(df, "g", "x").first()
    by_group = {}
    for g, x, _ in groups:
        if x is not None:
            by_group.setdefault(g, []).append(x)
    allv = np.concatenate([np.array(v) for v in by_group.values()])
    grand = allv.mean()
    ssb = sum(len(v) * (np.mean(v) - grand) ** 2 for v in by_group.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in by_group.values())
    k, n = len(by_group), len(allv)
    assert (got.df1, got.df2) == (k - 1, n - k)
    assert got.f_statistic == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)), rel=1e-9)
    assert 0.0 <= got.p_value <= 1.0


def test_scatter_counts_equal_a_counter(spark, groups):
    from collections import Counter

    df = spark.createDataFrame([(i, x) for i, (_, x, _) in enumerate(groups)], "n long, x double")
    got = {(r.n_bin, r.x): r["count"] for r in stats.scatter_points(df, "n", "x", bin_width=50).collect()}
    expected = Counter((i // 50 * 50, x) for i, (_, x, _) in enumerate(groups) if x is not None)
    assert got == dict(expected)


def test_log_summary_equals_python(spark):
    rows = [("a", 10), ("a", 100), ("a", 0), ("b", None), ("b", 1), (None, 1000), (None, -5)]
    df = spark.createDataFrame(rows, "s string, v long")
    got = {r.s: r for r in stats.log_summary_with_overall(df, ["s"], "v").collect()}
    vals = [v for _, v in rows if v is not None]
    assert got["a"].businesses == 3 and got["a"].log_review_sum == pytest.approx(3.0)
    assert got["a"].log_review_mean == pytest.approx(1.5) and got[None].log_review_sum == pytest.approx(3.0)
    assert got["b"].overall_mean == pytest.approx(np.mean(vals))
    assert got["b"].overall_stddev == pytest.approx(np.std(vals, ddof=1))
