"""Odd cases of the jobs on places, histories, sightings and the product catalogue, on rows made
up for the tests."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from tabwright.operators.proximity import spots_within
from tabwright.operators.regression import linear_regression
from tabwright.operators.separation import degrees_from
from tabwright.plans import api, history, places, sightings


def km_between(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_neighbours_are_found_everywhere_on_the_globe(spark):
    rng = random.Random(5)
    centres = [(0, 180), (0, -180), (90, 10), (-90, 0), (45.5, 7.25), (60, -0.001)]
    spots = {
        (max(-90.0, min(90.0, lat + rng.gauss(0, 0.006))), (lon + rng.gauss(0, 0.01) + 180) % 360 - 180)
        for lat, lon in centres
        for _ in range(25)
    }
    found = spots_within(spark.createDataFrame(sorted(spots), "lat double, lon double"), 1.0).collect()
    pairs = {((r.lat, r.lon), (r.near.lat, r.near.lon)) for r in found}
    assert len(pairs) == len(found) > 100
    assert pairs == {(a, b) for a in spots for b in spots if a != b and km_between(a, b) <= 1.0}


def test_districts_equal_a_search_over_all_pairs(spark):
    rng = random.Random(11)
    street = [(40 + i * 0.004, 180 - i * 0.0001) for i in range(12)]  # a chain far longer than the reach
    crowd = [(10 + rng.gauss(0, 0.01), 20 + rng.gauss(0, 0.01)) for _ in range(60)]
    places_of = {f"b{i:03}": spot for i, spot in enumerate([*street, *crowd, *[(0.0, 0.0)] * 4, (5.0, 5.0), (5.0, 5.001)])}
    near = {a: [b for b in places_of if km_between(places_of[a], places_of[b]) <= 1.0] for a in places_of}
    central = {a for a in near if len(near[a]) >= 4}
    district = {}
    for start in sorted(central):
        queue = [start] if start not in district else []
        while queue:
            at = queue.pop()
            if at not in district:
                district[at] = start
                queue += [b for b in near[at] if b in central]
    for a in sorted(set(near) - central):
        options = [(km_between(places_of[a], places_of[b]), b) for b in near[a] if b in central]
        district[a] = district[min(options)[1]] if options else None
    sizes = Counter(district.values())
    rows = [(a, *spot) for a, spot in places_of.items()]
    found = places.districts(spark.createDataFrame(rows, "business_id string, lat double, lon double"), 1.0, 4).collect()
    assert {r.business_id: (r.district, r.restaurants) for r in found} == {
        a: (d, sizes[d] if d else None) for a, d in district.items()
    }
    assert len(found) == len(places_of) and None in sizes and len(sizes) > 3


def test_regression_equals_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(1e6, 5, 300)
    z = rng.integers(0, 2, 300).astype(float)
    y = 4 + 0.5 * x - 2 * z + rng.normal(0, 1, 300)
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(y, x, z, strict=True)] + [(None, 1.0, 1.0), (1.0, None, 0.0)]
    fit = {r.term: r for r in linear_regression(spark.createDataFrame(rows, "y double, x double, z double"), "y", ["x", "z"]).collect()}
    design = np.column_stack([np.ones(300), x - 1e6, z])
    beta, squares, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * squares[0] / 297)
    assert fit["x"].coefficient == pytest.approx(beta[1]) and fit["z"].coefficient == pytest.approx(beta[2])
    assert fit["x"].std_error == pytest.approx(errors[1]) and fit["z"].std_error == pytest.approx(errors[2])
    assert fit["intercept"].coefficient == pytest.approx(beta[0] - 1e6 * beta[1], rel=1e-6)
    assert fit["x"].r_squared == pytest.approx(1 - squares[0] / ((y - y.mean()) ** 2).sum())
    assert {r.n for r in fit.values()} == {300}


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0, 4.0)], [(float(i * i), float(i), 2.0 * i) for i in range(9)]])
def test_regression_without_a_unique_fit_gives_only_the_count(spark, rows):
    fit = linear_regression(spark.createDataFrame(rows, "y double, x double, z double"), "y", ["x", "z"]).collect()
    assert [(r.term, r.coefficient, r.n) for r in fit] == [(t, None, len(rows)) for t in ("intercept", "x", "z")]


def test_degrees_along_a_long_chain(spark):
    # member i shares group i with member i + 1; 90 and 91 are apart from them
    links = [(i, g) for g in range(7) for i in (g, g + 1)] * 2 + [(90, 50), (91, 50), (None, 3), (4, None)]
    members = spark.createDataFrame(links, "m int, g int")
    found = degrees_from(spark.createDataFrame([(0,)], "m int"), members, "m", "g").collect()
    assert sorted((r.m, r.degree) for r in found) == [(i, i) for i in range(8)]


def test_sightings_across_slices(spark):
    minute = 60_000
    times = [0, 4 * minute, 4 * minute, 9 * minute, 15 * minute, 40 * minute]
    rows = [("A", t, 1.0 + t / 1e8, 2.0) for t in times] + [("B", 5, 1.0, 1.0)]
    reports = spark.createDataFrame(rows, "icao string, pos_time long, lat float, lon float")
    for slice_ms in (minute, 7 * minute, 600 * minute):
        found = sightings.sightings(reports, slice_ms=slice_ms).orderBy("icao", "sighting_no").collect()
        assert [tuple(r)[:5] for r in found] == [
            ("A", 1, 0, 9 * minute, 3),  # a gap of exactly five minutes does not split
            ("A", 2, 15 * minute, 15 * minute, 1),
            ("A", 3, 40 * minute, 40 * minute, 1),
            ("B", 1, 5, 5, 1),
        ]
        assert found[0].distance_km == pytest.approx(0.6, rel=0.01) and found[1].distance_km == 0


def test_missing_fields_keep_the_last_known_value(spark):
    columns = "line_no long, business_id string, " + ", ".join(
        [f"{c} string" for c in history.TRACKED_TEXT] + [f"{c} {t}" for c, t in history.TRACKED_NUMBERS]
    )
    rows = [
        (1, "a", "N", None, "C", "S", 3.0, 5, 1),
        (2, "a", None, None, None, "S", None, 5, 1),  # nothing new
        (5, "a", "N", "Road", "C", "S", 3.0, 5, 1),
        (9, "a", "N", None, "C", "S", 3.5, 5, 1),
    ]
    found = history.versions(spark.createDataFrame(rows, columns)).orderBy("version_no").collect()
    assert [(r.version_no, r.valid_from, r.valid_to, r.address, r.stars) for r in found] == [
        (1, 1, 5, None, 3.0),
        (2, 5, 9, "Road", 3.0),
        (3, 9, None, "Road", 3.5),
    ]


def test_standard_cities_are_stable(spark):
    names = ["St. Ives", "Saint  Ives", "Saint Ives ", "saint ives", "St", "Saint", "Stow", " Stow", "Övik", "övik", None]
    businesses = spark.createDataFrame([(s, n) for s in ("X", None) for n in names], "state string, city string")
    found = places.standard_cities(businesses)
    assert {(r.city, r.standard_city) for r in found.collect()} == {
        ("St. Ives", "Saint Ives"), ("Saint  Ives", "Saint Ives"), ("Saint Ives ", "Saint Ives"),
        ("saint ives", "Saint Ives"), ("St", "Saint"), ("Saint", "Saint"), ("Stow", "Stow"), (" Stow", "Stow"),
        ("Övik", "Övik"), ("övik", "Övik"),
    }
    again = places.standard_cities(found.select("state", found["standard_city"].alias("city")))
    assert again.where("city <> standard_city").count() == 0


def test_open_hours_run_past_midnight(spark):
    cases = [
        ({"Sunday": "22:30-1:0"}, {167, 0}),
        ({"Monday": "0:0-0:0", "Sunday": "20:0-2:0"}, {*range(24), *range(164, 168)}),
        ({"Monday": "9:10-9:50"}, set()),
        ({"Monday": "24:0-25:0", "Tuesday": "closed", "Someday": "1:0-2:0", "Friday": None}, set()),
    ]
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, hours map<string,string>")
    for row in rows.select("i", places.open_hours().alias("open")).collect():
        assert sorted(row.open) == sorted(cases[row.i][1])


def test_responses_are_told_from_other_bodies(spark):
    # made-up answers of a search service
    entries = [{"id": 1, "title": "a"}, {"title": "no id"}, {"id": 1, "title": None, "image": "é"}, 5, None]
    bodies = [
        json.dumps({"products": entries, "totalProducts": 3}),
        json.dumps({"products": []}),
        json.dumps({"products": "[]"}),
        json.dumps({"status": 402}),
        json.dumps({"products": entries})[:-5],
        json.dumps({"products": entries}) + "{}",
        json.dumps([{"products": entries}]),
        "",
    ]
    rows = [(i, "s", b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "response_id long, search string, body string").selectExpr(
        "*", "timestamp_seconds(response_id) AS saved_at"
    )
    parsed = api.parsed_responses(responses)
    kept = {r.response_id: r for r in parsed.where("products IS NOT NULL").collect()}
    assert set(kept) == {0, 1} and kept[0].total_products == 3
    (product,) = api.catalogue(api.products_by_search(parsed)).collect()
    assert (product.product_id, product.title, product.image, product.responses, product.searches) == (1, None, "é", 1, 1)
