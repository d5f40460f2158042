"""Where and when businesses are found: standard city names, opening hours, nearby rivals, dining
districts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.groups import linked_groups
from tabwright.operators.proximity import close_cell, spots_within
from tabwright.plans.business import listing
from tabwright.session import fresh_dir

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


# ---------------------------------------------------------------- city names


def standard_cities(businesses: DataFrame) -> DataFrame:
    """One row per state and stored city text with its standard spelling and its businesses.

    Spellings that differ in case, white space or ``St.`` for ``Saint`` are one city within a
    state; the one most businesses use is its standard, ties going to the first in code-point
    order. Only the counts per spelling are compared, never the businesses themselves.
    """
    counts = businesses.where(F.col("city").isNotNull()).groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("businesses")
    )
    spelling = F.trim(F.regexp_replace("city", r"\s+", " "))
    same_city = F.regexp_replace(F.lower("spelling"), r"\Ast\.?(?= |\z)", "saint")
    spelled = counts.withColumn("spelling", spelling).withColumn("same_city", same_city)
    uses = F.sum("businesses").over(Window.partitionBy("state", "same_city", "spelling"))
    best = F.min(F.struct(-F.col("uses"), F.col("spelling"))).over(Window.partitionBy("state", "same_city"))
    return spelled.withColumn("uses", uses).select(
        "state", "city", best["spelling"].alias("standard_city"), "businesses"
    )


def city_standard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the business table with standard city names. The names are written to ``cities``
    and returned; the whole table, with ``standard_city`` added (NULL where the city is), goes to
    ``businesses``."""
    out = fresh_dir(spark, "city_standard_job")
    businesses = listing(spark, tables_dir)
    path = os.path.join(out, "cities")
    found = standard_cities(businesses)
    found.write.parquet(path)
    cities = spark.read.schema(found.schema).parquet(path)
    names = cities.select(F.col("state").alias("s"), F.col("city").alias("c"), "standard_city")
    same = businesses["state"].eqNullSafe(names["s"]) & (businesses["city"] == names["c"])
    published = businesses.join(names, same, "left").drop("s", "c")
    published.write.parquet(os.path.join(out, "businesses"))
    return cities


CITY_STANDARD_JOB_SQL = r"""
WITH s AS (
  SELECT state, city, trim(regexp_replace(city, '\s+', ' ', 'g')) AS spelling
  FROM business_listing WHERE city IS NOT NULL),
k AS (SELECT *, regexp_replace(lower(spelling), '^st\.?( |$)', 'saint\1') AS k FROM s),
uses AS (SELECT state, k, spelling, count(*) AS n FROM k GROUP BY ALL),
best AS (SELECT state, k, spelling FROM uses
         QUALIFY row_number() OVER (PARTITION BY state, k ORDER BY n DESC, encode(spelling)) = 1)
SELECT k.state, k.city, best.spelling AS standard_city, count(*) AS businesses
FROM k JOIN best ON k.k = best.k AND k.state IS NOT DISTINCT FROM best.state GROUP BY ALL
"""


# ---------------------------------------------------------------- opening hours


def open_hours(hours: str = "hours"):
    """The hours of the week (0 is Monday 0:00) at whose start a business is open, each once.

    ``hours`` maps weekdays to ``H:M-H:M``. A closing time not later than the opening time is the
    next day's, and Sunday runs on into Monday. Other keys and texts open nothing.
    """
    time = r"([01]?[0-9]|2[0-3]):([0-5]?[0-9])"

    def of_day(entry):
        def minute(group: int):
            part = F.regexp_extract(entry["value"], rf"\A{time}-{time}\z", group)
            return F.when(part != "", part).cast("int")

        opens = minute(1) * 60 + minute(2)
        closes = minute(3) * 60 + minute(4)
        closes = F.when(closes <= opens, closes + 1440).otherwise(closes)
        day = F.array_position(F.array(*map(F.lit, WEEKDAYS)), entry["key"]).cast("int") - 1
        first, last = F.ceil(opens / 60).cast("int"), F.ceil(closes / 60).cast("int") - 1
        return F.when(
            (day >= 0) & (first <= last),
            F.transform(F.sequence(first, last), lambda hour: (day * 24 + hour) % 168),
        ).otherwise(F.array().cast("array<int>"))

    return F.array_distinct(F.flatten(F.transform(F.map_entries(hours), of_day)))


def open_businesses_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many businesses are open in each state at every hour of the week."""
    open_at = (
        listing(spark, tables_dir)
        .where(F.col("is_open") == 1)
        .select("state", F.explode(open_hours()).alias("at"))
        .groupBy("state", "at")
        .agg(F.count(F.lit(1)).alias("open_businesses"))
    )
    weekday = F.get(F.array(*map(F.lit, WEEKDAYS)), F.floor(F.col("at") / 24).cast("int"))
    return open_at.select("state", weekday.alias("weekday"), (F.col("at") % 24).alias("hour"), "open_businesses")


OPEN_BUSINESSES_BY_HOUR_SQL = r"""
WITH days AS (
  SELECT * FROM (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3), ('Friday', 4),
                        ('Saturday', 5), ('Sunday', 6)) AS d(weekday, d)),
entries AS (
  SELECT business_id, state, days.d, regexp_extract_all(hours[days.weekday], '[0-9]+') AS t
  FROM business_listing, days
  WHERE is_open = 1 AND regexp_full_match(hours[days.weekday],
    '([01]?[0-9]|2[0-3]):[0-5]?[0-9]-([01]?[0-9]|2[0-3]):[0-5]?[0-9]')),
spans AS (
  SELECT business_id, state, d, CAST(t[1] AS INT) * 60 + CAST(t[2] AS INT) AS o,
         CAST(t[3] AS INT) * 60 + CAST(t[4] AS INT) AS c FROM entries),
hit AS (
  SELECT DISTINCT business_id, state, (d * 24 + h) % 168 AS week_hour
  FROM spans, range(0, 48) AS r(h)
  WHERE h * 60 >= o AND h * 60 < CASE WHEN c <= o THEN c + 1440 ELSE c END)
SELECT state, weekday, CAST(week_hour % 24 AS INT) AS hour, count(*) AS open_businesses
FROM hit JOIN days ON days.d = week_hour // 24 GROUP BY ALL
"""


# ---------------------------------------------------------------- rivals


def open_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id``, ``lat``, ``lon`` and ``stars`` of the open restaurants whose place is known."""
    items = F.transform(F.split("categories", ","), lambda item: F.lower(F.trim(item)))
    return (
        listing(spark, tables_dir)
        .where((F.col("is_open") == 1) & F.array_contains(items, "restaurants"))
        .select("business_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("stars").cast("double").alias("stars"))
        .dropna(subset=["lat", "lon"])
    )


def restaurant_rivals(spark: SparkSession, tables_dir: str, km: float = 1.0) -> DataFrame:
    """For every open restaurant: how many others lie within ``km`` kilometres, how near the
    closest is and the mean of their stars (both NULL without rivals).

    Restaurants at one spot are counted together first, so a food hall is one place however many
    it holds, and only different places are compared.
    """
    restaurants = open_restaurants(spark, tables_dir)
    spots = restaurants.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"), F.sum("stars").alias("stars")
    )
    around = (
        spots_within(spots, km)
        .groupBy("lat", "lon")
        .agg(
            F.sum("near.n").alias("near_n"),
            F.sum("near.rated").alias("near_rated"),
            F.sum("near.stars").alias("near_stars"),
            F.min("distance_km").alias("near_km"),
        )
    )
    totals = spots.join(around, ["lat", "lon"], "left").select(
        "lat",
        "lon",
        (F.col("n") + F.coalesce("near_n", F.lit(0)) - 1).alias("rivals"),
        F.when(F.col("n") > 1, 0.0).otherwise(F.col("near_km")).alias("nearest_km"),
        (F.col("rated") + F.coalesce("near_rated", F.lit(0))).alias("all_rated"),
        (F.coalesce("stars", F.lit(0.0)) + F.coalesce("near_stars", F.lit(0.0))).alias("all_stars"),
    )
    others_rated = F.col("all_rated") - F.col("stars").isNotNull().cast("int")
    others_stars = F.col("all_stars") - F.coalesce("stars", F.lit(0.0))
    return restaurants.join(totals, ["lat", "lon"]).select(
        "business_id", "rivals", "nearest_km", F.try_divide(others_stars, others_rated).alias("rival_stars")
    )


RESTAURANT_RIVALS_SQL = """
WITH r AS (
  SELECT business_id, latitude AS lat, longitude AS lon, CAST(stars AS DOUBLE) AS stars FROM business_listing
  WHERE is_open = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND list_contains(list_transform(string_split(categories, ','), lambda s: lower(trim(s))), 'restaurants')),
pairs AS (
  SELECT a.business_id, b.stars, 2 * 6371 * asin(sqrt(least(1.0,
           pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS km
  FROM r a JOIN r b ON a.business_id <> b.business_id)
SELECT r.business_id, count(p.km) AS rivals, min(p.km) AS nearest_km, avg(p.stars) AS rival_stars
FROM r LEFT JOIN pairs p ON p.business_id = r.business_id AND p.km <= 1 GROUP BY r.business_id
"""


# ---------------------------------------------------------------- districts


def districts(restaurants: DataFrame, km: float, size: int) -> DataFrame:
    """``business_id``, ``district`` and ``restaurants`` for every row of ``restaurants``.

    A restaurant is central if at least ``size``, itself included, lie within ``km``. Central ones within
    ``km`` of each other share a district, named after the first of them; others join their nearest central
    restaurant within reach, and are in no district (NULL) without one.

    Central restaurants of one small cell are all within reach of each other, so districts are put together
    from cells: a crowded street adds a few links between cells, not one for each pair of restaurants.
    Every joined table grows with the restaurants, so all are merged rather than broadcast by the driver.
    """
    spots = restaurants.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.min("business_id").alias("first"))
    around = spots_within(spots, km).groupBy("lat", "lon").agg(F.sum("near.n").alias("near_n"))
    central = F.col("n") + F.coalesce("near_n", F.lit(0)) >= size
    path = os.path.join(fresh_dir(restaurants.sparkSession, "districts"), "spots")
    ranked = spots.join(around.hint("merge"), ["lat", "lon"], "left").select(
        "lat", "lon", "n", "first", central.alias("central"), close_cell(km).alias("cell")
    )
    heads = ranked.where("central").groupBy("cell").agg(F.min("first").alias("head"))
    ranked = ranked.join(heads.hint("merge"), "cell", "left").drop("cell")
    ranked.write.parquet(path)
    spots = restaurants.sparkSession.read.schema(ranked.schema).parquet(path)

    centre = spots.where("central")
    near = spots_within(spots, km, own=["head", "central"]).where("near.central")
    links = near.where("central").select(F.col("head").alias("a"), F.col("near.head").alias("b"))
    groups = linked_groups(links.unionByName(centre.select(F.col("head").alias("a"), F.col("head").alias("b"))).distinct())
    nearest = F.min_by("near.head", F.struct("distance_km", "near.first")).alias("head")
    joined = near.where("NOT central").groupBy("lat", "lon").agg(nearest)
    placed = (
        centre.select("lat", "lon", "head")
        .unionByName(joined)
        .join(groups.select(F.col("node").alias("head"), F.col("group").alias("district")).hint("merge"), "head")
        .join(spots.select("lat", "lon", "n").hint("merge"), ["lat", "lon"])
    )
    sizes = placed.groupBy("district").agg(F.sum("n").alias("restaurants"))
    return (
        restaurants.join(placed.select("lat", "lon", "district").hint("merge"), ["lat", "lon"], "left")
        .join(sizes.hint("merge"), "district", "left")
        .select("business_id", "district", "restaurants")
    )


def restaurant_districts(spark: SparkSession, tables_dir: str, km: float = 1.0, size: int = 4) -> DataFrame:
    """The dining district of every open restaurant, across city and state borders, and its size."""
    return districts(open_restaurants(spark, tables_dir), km, size)


RESTAURANT_DISTRICTS_SQL = """
WITH RECURSIVE r AS (
  SELECT business_id AS id, radians(latitude) AS lat, radians(longitude) AS lon FROM business_listing
  WHERE is_open = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND list_contains(list_transform(string_split(categories, ','), lambda s: lower(trim(s))), 'restaurants')),
pairs AS (
  SELECT a.id AS a, b.id AS b, 2 * 6371 * asin(sqrt(least(1.0,
           pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS km
  FROM r a, r b),
near AS (SELECT * FROM pairs WHERE km <= 1),
central AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 4),
links AS (SELECT a, b FROM near WHERE a IN (FROM central) AND b IN (FROM central)),
chains AS (SELECT a, b FROM links UNION SELECT c.a, l.b FROM chains c JOIN links l ON l.a = c.b),
heads AS (SELECT a AS id, min(b) AS district FROM chains GROUP BY a),
placed AS (
  FROM heads UNION ALL
  SELECT a, district FROM near JOIN heads ON heads.id = b WHERE a NOT IN (FROM central)
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY km, b) = 1)
SELECT r.id AS business_id, district, CASE WHEN district IS NOT NULL THEN count(*) OVER (PARTITION BY district) END AS restaurants
FROM r LEFT JOIN placed ON placed.id = r.id
"""
