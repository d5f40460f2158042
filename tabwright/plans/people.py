"""Roster changes: append people, append a person whose planet is looked up by name,
delete people without a home planet, and set the home planet of people found by name.
Every change writes a new snapshot; inputs are never modified."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.text import equals_ignore_case
from tabwright.operators.changes import (
    delete_where,
    insert_rows,
    lookup,
    update_where,
    write_snapshot,
)
from tabwright.session import fresh_dir, read_table

# Default parameters of the roster changes: the batch of new people, the person whose
# planet is looked up, and the name whose planet is set.
NEW_PEOPLE = (("Felix", "Gaeta", 28),)
NEW_PERSON = ("Anastasia", "Dualla", "Sagittaron")
RENAMED_HOME = ("Gaius", "Baltar", "Caprica")


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def planet_id_by_name(planets: DataFrame, name: str) -> Column:
    """The id of the one planet named ``name`` (ignoring case, not spaces): NULL when none
    matches, and the job fails when two do."""
    return lookup(planets, "planet_id", equals_ignore_case("name", name))


def with_new_people(people: DataFrame, batch: Sequence[tuple]) -> DataFrame:
    spark = people.sparkSession
    rows = spark.createDataFrame(list(batch), "fname string, lname string, age int")
    return insert_rows(people, rows)


def with_looked_up_person(people: DataFrame, planets: DataFrame, fname: str, lname: str, planet: str) -> DataFrame:
    spark = people.sparkSession
    row = spark.createDataFrame([(fname, lname)], "fname string, lname string").withColumn(
        "homeworld", planet_id_by_name(planets, planet)
    )
    return insert_rows(people, row)


def without_homeworld(people: DataFrame) -> DataFrame:
    return delete_where(people, F.col("homeworld").isNull())


def with_homeworld_set(people: DataFrame, planets: DataFrame, fname: str, lname: str, planet: str) -> DataFrame:
    match = equals_ignore_case("fname", fname) & equals_ignore_case("lname", lname)
    return update_where(people, match, {"homeworld": planet_id_by_name(planets, planet)})


def insert_people_rows(spark: SparkSession, tables_dir: str, batch=NEW_PEOPLE) -> DataFrame:
    """Append people naming only fname, lname and age; person_id and homeworld are NULL."""
    out = fresh_dir(spark, "insert_people_rows")
    return write_snapshot(with_new_people(_people(spark, tables_dir), batch), out)


def insert_person_with_planet(
    spark: SparkSession, tables_dir: str, fname=NEW_PERSON[0], lname=NEW_PERSON[1], planet=NEW_PERSON[2]
) -> DataFrame:
    """Append a person whose home planet is looked up by planet name."""
    planets = read_table(spark, tables_dir, "planets")
    out = fresh_dir(spark, "insert_person_with_planet")
    return write_snapshot(
        with_looked_up_person(_people(spark, tables_dir), planets, fname, lname, planet), out
    )


def delete_people_without_homeworld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every person whose homeworld IS NULL (a homeworld naming no planet stays)."""
    out = fresh_dir(spark, "delete_people_without_homeworld")
    return write_snapshot(without_homeworld(_people(spark, tables_dir)), out)


DELETE_PEOPLE_WITHOUT_HOMEWORLD_SQL = """
SELECT person_id, fname, lname, age, homeworld FROM people WHERE homeworld IS NOT NULL
"""


def update_homeworld_by_name(
    spark: SparkSession, tables_dir: str, fname=RENAMED_HOME[0], lname=RENAMED_HOME[1], planet=RENAMED_HOME[2]
) -> DataFrame:
    """Set the homeworld of everyone named ``fname lname`` (ignoring case) to the planet
    looked up by name; NULL when no planet has that name."""
    planets = read_table(spark, tables_dir, "planets")
    out = fresh_dir(spark, "update_homeworld_by_name")
    return write_snapshot(
        with_homeworld_set(_people(spark, tables_dir), planets, fname, lname, planet), out
    )


def people_changes_snapshot(
    spark: SparkSession,
    tables_dir: str,
    batch=NEW_PEOPLE,
    new_person=NEW_PERSON,
    renamed=RENAMED_HOME,
) -> DataFrame:
    """Apply the four changes in order (insert, insert with lookup, delete without
    homeworld, update by name), writing each intermediate snapshot and the final one to new
    locations. A failing lookup stops the job and leaves the earlier snapshots intact."""
    out = fresh_dir(spark, "people_changes_snapshot")
    planets = read_table(spark, tables_dir, "planets")
    step = write_snapshot(with_new_people(_people(spark, tables_dir), batch), os.path.join(out, "1_insert"))
    step = write_snapshot(
        with_looked_up_person(step, planets, *new_person), os.path.join(out, "2_insert_with_lookup")
    )
    step = write_snapshot(without_homeworld(step), os.path.join(out, "3_delete"))
    return write_snapshot(
        with_homeworld_set(step, planets, *renamed), os.path.join(out, "4_update")
    )


_PEOPLE_COLS = "person_id, fname, lname, age, homeworld"

INSERT_PEOPLE_ROWS_SQL = f"""
SELECT {_PEOPLE_COLS} FROM people
UNION ALL SELECT NULL, 'Felix', 'Gaeta', 28, NULL
"""

INSERT_PERSON_WITH_PLANET_SQL = f"""
SELECT {_PEOPLE_COLS} FROM people
UNION ALL SELECT NULL, 'Anastasia', 'Dualla', NULL,
                 (SELECT planet_id FROM planets WHERE lower(name) = lower('Sagittaron'))
"""

UPDATE_HOMEWORLD_BY_NAME_SQL = """
SELECT person_id, fname, lname, age,
       CASE WHEN lower(fname) = lower('Gaius') AND lower(lname) = lower('Baltar')
            THEN (SELECT planet_id FROM planets WHERE lower(name) = lower('Caprica'))
            ELSE homeworld END AS homeworld
FROM people
"""

PEOPLE_CHANGES_SNAPSHOT_SQL = f"""
WITH added AS ({INSERT_PERSON_WITH_PLANET_SQL} UNION ALL SELECT NULL, 'Felix', 'Gaeta', 28, NULL),
kept AS (SELECT * FROM added WHERE homeworld IS NOT NULL)
SELECT person_id, fname, lname, age,
       CASE WHEN lower(fname) = lower('Gaius') AND lower(lname) = lower('Baltar')
            THEN (SELECT planet_id FROM planets WHERE lower(name) = lower('Caprica'))
            ELSE homeworld END AS homeworld
FROM kept
"""
