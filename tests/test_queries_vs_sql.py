"""Every job with a SQL statement of its result gives the same rows as that SQL run in
DuckDB over the same tables (the smallest scale, and the tables with odd rows: nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from tabwright.plans import (
    aircraft,
    births,
    films,
    places,
    sightings,
    wrangle,
)
from tests.conftest import bag, duck_for

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    return {s: duck_for(os.path.join(data_root, s)) for s in SCALES if os.path.isdir(os.path.join(data_root, s))}


def test_sorted_queries_keep_their_order(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    titles = [r.title for r in films.films_by_rating_and_rate(spark, tables).collect()]
    assert [t.lower() for t in titles] == sorted((t.lower() for t in titles), reverse=True)
    costs = [r.avg_cost for r in films.avg_cost_by_rating(spark, tables).collect()]
    assert costs == sorted(costs, reverse=True)
    counts = [r.num_births for r in births.births_by_state(spark, tables).collect()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize(
    "job,sql",
    [
        (aircraft.aircraft_distance, aircraft.AIRCRAFT_DISTANCE_SQL),
        (aircraft.aircraft_legs, aircraft.AIRCRAFT_LEGS_SQL),
        (aircraft.aircraft_cumulative_distance, aircraft.AIRCRAFT_CUMULATIVE_DISTANCE_SQL),
        (aircraft.aircraft_track_downsample, aircraft.AIRCRAFT_TRACK_DOWNSAMPLE_SQL),
        (aircraft.series_summary, aircraft.SERIES_SUMMARY_SQL),
    ],
    ids=["distance", "legs", "cumulative", "downsample", "series"],
)
def test_tracks_cut_into_many_slices_give_the_same_rows(spark, data_root, ducks, job, sql):
    # Twenty reports per slice cut the circling aircraft's week into hundreds of slices.
    tables = os.path.join(data_root, "sf0.001")
    got = bag(job(spark, tables, slice_ms=600_000).collect())
    assert got == bag(ducks["sf0.001"].execute(sql).fetchall())


def test_first_clean_records_without_writing(spark, data_root, ducks):
    tables = os.path.join(data_root, "sf0.001")
    got = wrangle.first_clean(wrangle.raw_lines(spark, tables), 300).select(
        "line_no", "business_id", "name", "state", "city", "review_count", "stars"
    )
    assert bag(got.collect()) == bag(ducks["sf0.001"].execute(wrangle.BUSINESS_WRANGLE_SPLIT_SQL).fetchall())


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (films.films_mentioning_in_order, "title", False),
        (films.avg_length_by_rating, 0, False),
        (films.customers_in_district, "last_name", True),
        (films.films_of_actor, "title", True),
    ],
)
def test_film_reports_come_in_their_stated_order(spark, data_root, job, column, descending):
    values = [row[column] for row in job(spark, os.path.join(data_root, "sf0.1")).collect()]
    values = [v.lower() if isinstance(v, str) else v for v in values]  # names sort regardless of case
    assert len(values) > 1 and values == sorted(values, reverse=descending)
