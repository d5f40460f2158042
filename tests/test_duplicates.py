"""Duplicate listings and linked groups, on rows made up for the tests."""

import random

from tabwright.operators import groups
from tabwright.operators.groups import linked_groups
from tabwright.plans.duplicates import _meeting_points, publish_businesses, same_businesses
from tabwright.session import fresh_dir

COLUMNS = "listing_id string, name string, address string, city string, state string"


def test_groups_equal_a_plain_search(spark):
    made = random.Random(6)
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 200)]
    links += [(made.randint(300, 400), made.randint(300, 400)) for _ in range(60)] + [(500, n) for n in range(501, 560)]
    made.shuffle(links)
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = linked_groups(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert len(found) == len(root) and {r.node: r.group for r in found} == root
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_to_nothing_are_ignored(spark):
    links = [("b", "a"), ("b", None), (None, "c"), (None, None), ("d", "d"), ("b", "a")]
    found = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert sorted((r.node, r.group) for r in found) == [("a", "a"), ("b", "a"), ("d", "d")]


def test_long_chains_take_little_more_than_one_pass(spark, monkeypatch):
    names = list(range(300))
    random.Random(3).shuffle(names)
    links = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "a long, b long")
    rows, kept = [], groups._kept

    def counted(*args):
        rows.append((found := kept(*args)).count())
        return found

    monkeypatch.setattr(groups, "_kept", counted)
    assert {r.group for r in linked_groups(links).collect()} == {0}
    assert rows[0] == 598 and sum(rows) < 4 * rows[0]


def test_spellings_of_a_business_are_told_from_branches(spark):
    rows = [
        ("a", "Harbor Books", "1497 Union Ave", "Halbrook", "FL"),
        ("b", "HARBRO  BKS.", "Union Avenue 1497", "halbrook", "fl "),
        ("c", "Harbor Books", "2650 Union Ave", "Halbrook", "FL"),  # another branch
        ("d", "Harbor Books", "1497 Union Ave", "Halbrook", "GA"),
        ("e", None, "1497 Union Ave", "Halbrook", "FL"),
        ("f", "Harbor Books", None, "Halbrook", "FL"),
        ("g", "Harbor Books", None, "Halbrook", "FL"),
        ("h", "", "", None, None),
        *((f"z{i}", "Harbor Boks", "1497 Union Ave", "Halbrook", "FL") for i in range(30)),
    ]
    listings = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = {r.listing_id: r.entity_id for r in same_businesses(listings).collect()}
    assert found == {r[0]: "a" if r[0][0] in "abz" else r[0] for r in rows}
    out = fresh_dir(spark, "test-businesses")
    publish_businesses(listings, out)
    published = [r.listing_id for r in spark.read.parquet(f"{out}/businesses").collect()]
    assert sorted(published) == sorted(set(found.values()))
    assert same_businesses(listings.limit(0)).count() == 0


def test_only_spellings_with_words_in_common_meet(spark):
    # made-up listings: "b" shares first letters and all but one digit with "a", "c" is "a" misspelled
    rows = [
        ("a", "FL", ["books", "harbor"], ["1497", "ave", "union"]),
        ("b", "FL", ["bakery", "hilltop"], ["1498", "alley", "upper"]),
        ("c", "FL", ["bks", "harbor"], ["1498", "avenue", "union"]),
    ]
    listed = spark.createDataFrame(rows, "id string, state string, name_words array<string>, address_words array<string>")
    keys = {r.id: set(r["keys"]) for r in listed.select("id", _meeting_points().alias("keys")).collect()}
    assert keys["a"] & keys["c"] and not keys["a"] & keys["b"]
