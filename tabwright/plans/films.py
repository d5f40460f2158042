"""Film-rental catalogue queries: films by rating and rate, films whose description
mentions terms in order, average cost and length per rating, customers in a district and
the films of an actor.

Text comparisons of values ignore case (not spaces or accents), as the catalogue's
database collation does; ids and grouping keys stay exact. Money columns are exact
decimals, so ``= 19.99`` compares exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.text import contains_in_order, equals_ignore_case
from tabwright.operators.influence import company, influence
from tabwright.operators.separation import degrees_from
from tabwright.session import read_table


def _film(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "film")


def films_by_rating_and_rate(
    spark: SparkSession, tables_dir: str, rating: str = "R", min_rate: str = "1.00"
) -> DataFrame:
    """Title and rental duration of every film with the given rating whose rental rate
    exceeds ``min_rate``, by title descending (ignoring case)."""
    return (
        _film(spark, tables_dir)
        .filter(
            equals_ignore_case("rating", rating)
            & (F.col("rental_rate") > F.lit(Decimal(min_rate)))
        )
        .select("title", "rental_duration")
        .orderBy(F.lower("title").desc(), F.col("title").desc())
    )


FILMS_BY_RATING_AND_RATE_SQL = """
SELECT title, rental_duration FROM film
WHERE lower(rating) = 'r' AND rental_rate > 1.00
ORDER BY lower(title) DESC
"""


def films_mentioning_in_order(
    spark: SparkSession, tables_dir: str, terms=("robot", "dog")
) -> DataFrame:
    """Films whose description mentions the terms in order (each may sit inside a longer
    word), by title ascending (ignoring case)."""
    return (
        _film(spark, tables_dir)
        .filter(contains_in_order("description", *terms))
        .select("title", "description")
        .orderBy(F.lower("title"), F.col("title"))
    )


FILMS_MENTIONING_IN_ORDER_SQL = """
SELECT title, description FROM film
WHERE lower(description) LIKE '%robot%dog%'
ORDER BY lower(title)
"""


def avg_cost_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean replacement cost per rating (NULL rating is a group), highest first. The mean
    is taken on the exact decimals and returned as a double."""
    return (
        _film(spark, tables_dir)
        .groupBy("rating")
        .agg(
            # The decimal sum is exact; dividing it as a double avoids the six-place
            # rounding of a decimal average.
            (F.sum("replacement_cost").cast("double") / F.count("replacement_cost")).alias("avg_cost")
        )
        .select("avg_cost", "rating")
        .orderBy(F.col("avg_cost").desc(), F.col("rating"))
    )


AVG_COST_BY_RATING_SQL = """
SELECT CAST(avg(replacement_cost) AS DOUBLE) AS avg_cost, rating FROM film
GROUP BY rating ORDER BY avg_cost DESC
"""


def avg_length_by_rating(
    spark: SparkSession,
    tables_dir: str,
    max_rate: str = "2.00",
    max_length: int = 110,
    rating: str = "G",
    cost: str = "19.99",
) -> DataFrame:
    """Mean length per rating over films that are cheap to rent, short, or of the given
    rating at the given replacement cost; shortest first. A NULL part of the condition is
    simply not true."""
    keep = (
        (F.col("rental_rate") < F.lit(Decimal(max_rate)))
        | (F.col("length") < max_length)
        | (equals_ignore_case("rating", rating) & (F.col("replacement_cost") == F.lit(Decimal(cost))))
    )
    return (
        _film(spark, tables_dir)
        .filter(keep)
        .groupBy("rating")
        .agg(F.avg("length").cast("double").alias("avg_len"))
        .select("avg_len", "rating")
        .orderBy(F.col("avg_len").asc_nulls_last(), F.col("rating"))
    )


AVG_LENGTH_BY_RATING_SQL = """
SELECT avg(length) AS avg_len, rating FROM film
WHERE rental_rate < 2.00 OR length < 110 OR (lower(rating) = 'g' AND replacement_cost = 19.99)
GROUP BY rating ORDER BY avg_len
"""


def customers_in_district(
    spark: SparkSession, tables_dir: str, district: str = "California"
) -> DataFrame:
    """First name, last name and district of every renter whose address lies in the given
    district (ignoring case, not spaces), by last name descending (ignoring case).

    The district filter runs on the address side before the join, so only matching
    addresses are shuffled or broadcast.
    """
    renter = read_table(spark, tables_dir, "renter")
    address = read_table(spark, tables_dir, "address").filter(
        equals_ignore_case("district", district)
    )
    return (
        renter.join(address.select("address_id", "district"), "address_id", "inner")
        .select("first_name", "last_name", "district")
        .orderBy(F.lower("last_name").desc(), F.col("last_name").desc(), "first_name")
    )


CUSTOMERS_IN_DISTRICT_SQL = """
SELECT r.first_name, r.last_name, a.district
FROM renter r JOIN address a ON r.address_id = a.address_id
WHERE lower(a.district) = 'california'
ORDER BY lower(r.last_name) DESC
"""


def films_of_actor(
    spark: SparkSession, tables_dir: str, last_name: str = "Cage"
) -> DataFrame:
    """Every film acted in by an actor with the given last name (ignoring case), one row per
    distinct (actor, film) pair, by title descending (ignoring case). Link rows listed twice
    count once; links to films missing from the catalogue drop out."""
    actor = read_table(spark, tables_dir, "actor").filter(
        equals_ignore_case("last_name", last_name)
    )
    links = read_table(spark, tables_dir, "film_actor").select("actor_id", "film_id")
    film = _film(spark, tables_dir).select("film_id", "title")
    # Actor names depend on actor_id, so a distinct over the joined columns is a distinct
    # (actor, film) pair, computed by hash aggregation after the actor filter.
    pairs = actor.select("actor_id", "first_name", "last_name").join(links, "actor_id").distinct()
    return (
        pairs.join(film, "film_id")
        .select("first_name", "last_name", "title")
        .orderBy(F.lower("title").desc(), F.col("title").desc())
    )


FILMS_OF_ACTOR_SQL = """
SELECT a.first_name, a.last_name, f.title
FROM actor a
JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa ON a.actor_id = fa.actor_id
JOIN film f ON f.film_id = fa.film_id
WHERE lower(a.last_name) = 'cage'
ORDER BY lower(f.title) DESC
"""


def actor_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shared films separate every actor from the busiest one, NULL where no chain of
    films leads there. The busiest actor has the most distinct films, ties going to the smallest
    id; chains may pass through people whom the actor table lacks."""
    actor = read_table(spark, tables_dir, "actor").select("actor_id", "first_name", "last_name")
    cast = read_table(spark, tables_dir, "film_actor").select("actor_id", "film_id")
    films = cast.groupBy("actor_id").agg(F.count_distinct("film_id").alias("films"))
    busiest = (
        actor.join(films, "actor_id", "left")
        .orderBy(F.col("films").desc_nulls_last(), "actor_id")
        .select("actor_id")
        .limit(1)
    )
    degrees = degrees_from(busiest, cast, "actor_id", "film_id")
    return actor.join(degrees, "actor_id", "left")


ACTOR_SEPARATION_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
busiest AS (
  SELECT a.actor_id FROM actor a LEFT JOIN links l ON l.actor_id = a.actor_id
  GROUP BY a.actor_id ORDER BY count(l.film_id) DESC, a.actor_id LIMIT 1),
met AS (SELECT DISTINCT a.actor_id AS a, b.actor_id AS b FROM links a JOIN links b USING (film_id)),
walk AS (
  SELECT actor_id, 0 AS degree FROM busiest
  UNION
  SELECT met.b, walk.degree + 1 FROM walk JOIN met ON met.a = walk.actor_id
  WHERE walk.degree < (SELECT count(DISTINCT actor_id) FROM links))
SELECT a.actor_id, a.first_name, a.last_name, min(walk.degree) AS degree
FROM actor a LEFT JOIN walk ON walk.actor_id = a.actor_id GROUP BY ALL
"""


def actor_influence(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """How central every actor is in the cast network, where playing with influential actors counts
    for more, and with how many others each has played. Influences add up to 1."""
    actor = read_table(spark, tables_dir, "actor").select("actor_id", "first_name", "last_name")
    members = actor.select(F.col("actor_id").alias("member")).distinct()
    cast = read_table(spark, tables_dir, "film_actor").select(
        F.col("actor_id").alias("member"), F.col("film_id").alias("group")
    )
    links = cast.dropna().distinct().join(members, "member", "left_semi")
    return (
        actor.join(influence(members, links, damping).withColumnRenamed("member", "actor_id"), "actor_id")
        .join(company(links).select(F.col("member").alias("actor_id"), F.col("others").alias("co_actors")), "actor_id", "left")
        .fillna(0, ["co_actors"])
        .select(F.col("actor_id").cast("bigint").alias("actor_id"), "first_name", "last_name", "influence", "co_actors")
    )
