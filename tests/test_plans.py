"""Physical plans of the batch jobs: native expressions only, no pair-producing joins, and
reduction before the shuffles where a key can be hot."""

from __future__ import annotations

import os

import pytest

from tabwright.operators.groups import linked_groups
from tabwright.operators.proximity import spots_within
from tabwright.plans import aircraft, births, business, films, places, wrangle

JOBS = [
    business.top_cities,
    business.business_review_totals,
    business.state_review_profile,
    business.service_segment_anova,
    business.service_segment_box,
    business.top_restaurants_per_state,
    business.category_counts,
    films.films_of_actor,
    films.customers_in_district,
    births.births_by_state,
    aircraft.aircraft_distance,
    aircraft.series_summary,
    aircraft.aircraft_position_dedup,
    wrangle.business_ordinal_labels,
    wrangle.business_latest_records,
]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_stay_native_and_pair_free(spark, data_root, job):
    plan = executed_plan(job(spark, os.path.join(data_root, "sf0.001")))
    for banned in ("EvalPython", "CartesianProduct", "NestedLoopJoin"):
        assert banned not in plan, banned


def test_review_tallies_are_reduced_before_the_shuffle(spark, data_root):
    plan = executed_plan(business.business_review_totals(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_sum(review_count" in plan


def test_top_restaurants_limit_each_state_before_the_shuffle(spark, data_root):
    df = business.top_restaurants_per_state(spark, os.path.join(data_root, "sf0.001"))
    plan = executed_plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


INVARIANT_JOBS = [
    business.top_cities,
    business.state_review_profile,
    business.business_review_totals,
    aircraft.aircraft_cumulative_distance,
    aircraft.series_summary,
    wrangle.business_ordinal_labels,
    wrangle.business_latest_records,
]


@pytest.mark.parametrize("job", INVARIANT_JOBS, ids=[j.__name__ for j in INVARIANT_JOBS])
def test_results_do_not_depend_on_partition_count(spark, data_root, job):
    from tests.conftest import bag

    tables = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(bag(job(spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_growing_tables_of_places_and_links_are_not_broadcast(spark, data_root):
    spots = spark.createDataFrame([(1.0, 1.0), (1.0, 1.001)], "lat double, lon double")
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    for df in (
        places.restaurant_districts(spark, os.path.join(data_root, "sf0.001")),
        spots_within(spots, 1.0),
        linked_groups(links),
    ):
        assert "Broadcast" not in executed_plan(df)
