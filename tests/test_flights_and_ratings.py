"""Plausible tracks, silences, rating levels and hourly summaries against plain versions, on rows
made up for the tests."""

from __future__ import annotations

import math
import os
import random
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.operators.chains import longest_chains
from tabwright.operators.levels import best_levels
from tabwright.plans import flights, ratings
from tabwright.session import fresh_dir
from tests.conftest import duck_for


def km_between(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def plain_longest(reports, kmh):
    """The size of the longest chain, by comparing every report with all before it."""
    longest = []
    for i, (at, *place) in enumerate(reports):
        before = [n for n, (t, *p) in zip(longest, reports[:i], strict=True)
                  if t < at and km_between(p, place) <= kmh * (at - t) / 3_600_000]
        longest.append(1 + max(before, default=0))
    return max(longest)


def test_longest_chains_equal_a_full_comparison(spark):
    made = random.Random(8)
    tracks = {}
    for key in range(40):
        lat, lon, at, reports = made.uniform(-80, 80), made.uniform(-180, 180), 0, set()
        hours = made.choice([0.05, 0.5, 6])  # the longest are spread over more than the horizon
        for _ in range(made.randint(1, 90)):
            at += made.choice([0, 1, 1, 2]) * int(made.uniform(0, hours * 3_600_000))
            lat, lon = max(-90.0, min(90.0, lat + made.gauss(0, hours))), (lon + made.gauss(0, hours) + 180) % 360 - 180
            stray = made.random() < made.choice([0.05, 0.5])
            reports.add((at, *((made.uniform(-90, 90), made.choice([0.0, lon])) if stray else (lat, lon))))
        tracks[f"k{key}"] = sorted(reports)
    rows = [(k, at, 100 * i + n, lat, lon) for k, t in tracks.items() for i, (at, lat, lon) in enumerate(t) for n in (0, 7)]
    made.shuffle(rows)
    frame = spark.createDataFrame(rows, "key string, at long, id long, lat double, lon double").repartition(5)
    found = {k: [] for k in tracks}
    for r in longest_chains(frame, 900).collect():
        assert r.id % 100 == 0  # of a repeated report the smallest id
        found[r.key].append(r)
    for key, reports in tracks.items():
        assert sorted(r.id // 100 for r in found[key]) == list(range(len(reports)))
        chain = sorted((reports[r.id // 100] for r in found[key] if r.in_chain))
        assert {r.chain_size for r in found[key]} == {len(chain)} == {plain_longest(reports, 900)}
        for (t, *p), (u, *q) in zip(chain, chain[1:]):
            assert t < u and km_between(p, q) <= 900 * (u - t) / 3_600_000


def plain_levels(values, penalty):
    """The best division of monthly lists of stars, by trying every one."""
    options = []
    for cuts in range(len(values)):
        for starts in combinations(range(1, len(values)), cuts):
            starts = (0, *starts)
            cost = penalty * cuts
            for a, b in zip(starts, (*starts[1:], len(values))):
                level = [v for month in values[a:b] for v in month]
                cost += sum((v - sum(level) / len(level)) ** 2 for v in level)
            options.append((cost, cuts, starts))
    least = min(options)[0]
    return list(min((cuts, starts) for cost, cuts, starts in options if cost <= least + 1e-6)[1])


def test_levels_equal_the_best_of_all_divisions():
    made = random.Random(2)
    for case in range(150):
        months = [[made.choice([1, 2, 4.5, 5][: 2 + case % 3]) for _ in range(made.randint(1, 4))] for _ in range(made.randint(1, 9))]
        n, s, q = (np.array([f(m) for m in months]) for f in (len, sum, lambda m: sum(v * v for v in m)))
        assert best_levels(n, s, q, 3.0) == plain_levels(months, 3.0)


def test_rating_levels_count_equal_tallies_once(spark):
    day = lambda month: datetime(2024, month, 15)
    rows = [("a", 5, 1.0, day(m)) for m in (1, 1, 2, 3)] + [("a", n, 5.0, day(m)) for m in (6, 7) for n in (1, 2, None, None)]
    rows += [("a", 1, None, day(9)), ("b", 1, None, day(1)), ("c", None, 3.5, day(12))]
    frame = spark.createDataFrame(rows, "business_id string, review_count long, stars double, recorded_at timestamp")
    assert sorted(map(tuple, ratings.rating_levels(frame).collect())) == [
        ("a", date(2024, 1, 1), 3, 1.0), ("a", date(2024, 6, 1), 6, 5.0), ("c", date(2024, 12, 1), 1, 3.5),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_distinct_aircraft_come_close_to_the_exact_numbers(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = dict(duck_for(tables).execute(flights.DISTINCT_AIRCRAFT_ANY_PERIOD_SQL).fetchall())
    found = {r.hour_start: r.aircraft for r in flights.distinct_aircraft_any_period(spark, tables).collect()}
    exact = {k.replace(tzinfo=None): v for k, v in exact.items()}
    assert found.keys() == exact.keys()
    assert all(abs(found[h] - n) <= 0.05 * n for h, n in exact.items())


def test_hourly_summaries_can_be_extended(spark, data_root):
    reports = flights.positions(spark, os.path.join(data_root, "sf0.001"))
    path = fresh_dir(spark, "test-hours")
    for part in (0, 1):
        flights.write_hourly_aircraft(reports.where(F.col("pos_id") % 2 == part), path)
    twice = flights.aircraft_in_period(spark.read.parquet(path), 24)
    once = flights.distinct_aircraft_any_period(spark, os.path.join(data_root, "sf0.001"))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
