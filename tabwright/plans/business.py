"""Business ratings: top cities, card acceptance, service segments and their statistics,
review totals, state profiles and per-state rankings, all over the typed business listing.

Each ``*_SQL`` constant states the same result in plain SQL over tables named as in the
warehouse; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.text import list_contains_item
from tabwright.operators import stats
from tabwright.operators.ordering import top_n_per_group
from tabwright.operators.relational import segment_by_flags
from tabwright.plans.reports import write_report
from tabwright.session import fresh_dir, read_table
from tabwright.sources.schemas import BUSINESS_LISTING

SEGMENT_LABELS = ("delivery_only", "takeout_only", "both", "neither")


def listing(spark: SparkSession, tables_dir: str, declared: bool = False) -> DataFrame:
    """The business listing; with ``declared`` it is read by its declared schema."""
    return read_table(
        spark, tables_dir, "business_listing", BUSINESS_LISTING if declared else None
    )


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "business_reviews")


# ---------------------------------------------------------------- top cities


def _kept_restaurants(df: DataFrame, min_reviews: int) -> DataFrame:
    # Three-valued logic: a NULL flag or count makes the condition NULL, which fails.
    return df.filter(
        F.col("restaurants_delivery")
        & F.col("restaurants_take_out")
        & (F.col("review_count") >= min_reviews)
    )


def city_card_stats(df: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Per city (as stored, NULL a group) over delivery-and-takeout businesses with at
    least ``min_reviews`` reviews: mean stars, business count and card-accepting count,
    in one aggregation."""
    return (
        _kept_restaurants(df, min_reviews)
        .groupBy("city")
        .agg(
            F.avg(F.col("stars").cast("double")).alias("avg_stars"),
            F.count(F.lit(1)).alias("restaurant_count"),
            F.count(F.when(F.col("business_accepts_credit_cards"), 1)).alias("accepting"),
        )
    )


def top_cities_of(df: DataFrame, min_reviews: int = 50, k: int = 50) -> DataFrame:
    """The ``k`` best cities by mean stars (NULL last; ties by city, NULL first); then the
    NULL city and cities with no card-accepting business drop out and nothing replaces
    them. ``card_accepting_proportion`` counts NULL card flags only in the denominator."""
    top = city_card_stats(df, min_reviews).orderBy(
        F.col("avg_stars").desc_nulls_last(), F.col("city").asc_nulls_first()
    ).limit(k)
    return top.filter(F.col("city").isNotNull() & (F.col("accepting") > 0)).select(
        "city",
        "avg_stars",
        F.col("restaurant_count").cast("bigint"),
        F.try_divide(F.col("accepting"), F.col("restaurant_count")).alias("card_accepting_proportion"),
    )


def top_cities(spark: SparkSession, tables_dir: str, min_reviews: int = 50, k: int = 50) -> DataFrame:
    """Best-rated cities among delivery-and-takeout restaurants with many reviews, with the
    share of them that accept cards."""
    return top_cities_of(listing(spark, tables_dir), min_reviews, k)


TOP_CITIES_SQL = """
WITH kept AS (
  SELECT * FROM business_listing
  WHERE restaurants_delivery = true AND restaurants_take_out = true AND review_count >= 50),
city_stats AS (
  SELECT city, avg(CAST(stars AS DOUBLE)) AS avg_stars, count(*) AS restaurant_count
  FROM kept GROUP BY city
  ORDER BY avg_stars DESC NULLS LAST, city ASC NULLS FIRST LIMIT 50),
accepting AS (
  SELECT city, count(*) AS accepting FROM kept
  WHERE business_accepts_credit_cards = true GROUP BY city)
SELECT c.city, c.avg_stars, c.restaurant_count,
       CAST(a.accepting AS DOUBLE) / c.restaurant_count AS card_accepting_proportion
FROM city_stats c JOIN accepting a ON c.city = a.city
"""


def card_share_by_city(spark: SparkSession, tables_dir: str, min_reviews: int = 50) -> DataFrame:
    """For every city, the share of its delivery-and-takeout restaurants with many reviews
    that accept cards (no top-k cut; a city with no accepting business has share 0)."""
    return city_card_stats(listing(spark, tables_dir), min_reviews).select(
        "city",
        F.col("restaurant_count").cast("bigint"),
        F.col("accepting").cast("bigint"),
        F.try_divide(F.col("accepting"), F.col("restaurant_count")).alias("share"),
    )


CARD_SHARE_BY_CITY_SQL = """
SELECT city, count(*) AS restaurant_count,
       count(*) FILTER (WHERE business_accepts_credit_cards = true) AS accepting,
       CAST(count(*) FILTER (WHERE business_accepts_credit_cards = true) AS DOUBLE) / count(*) AS share
FROM business_listing
WHERE restaurants_delivery = true AND restaurants_take_out = true AND review_count >= 50
GROUP BY city
"""


def rating_card_correlation(
    spark: SparkSession, tables_dir: str, min_reviews: int = 50, k: int = 50
) -> DataFrame:
    """Pearson r, over the top cities, of mean stars and card-accepting share; each city
    weighs the same. One row: ``r`` and ``pairs``."""
    return stats.pearson(
        top_cities_of(listing(spark, tables_dir), min_reviews, k),
        "avg_stars",
        "card_accepting_proportion",
    )


RATING_CARD_CORRELATION_SQL = f"""
SELECT CASE WHEN count(*) >= 2 AND stddev_samp(avg_stars) > 0 AND stddev_samp(card_accepting_proportion) > 0
            THEN covar_samp(avg_stars, card_accepting_proportion)
                 / (stddev_samp(avg_stars) * stddev_samp(card_accepting_proportion)) END AS r,
       count(*) AS pairs
FROM ({TOP_CITIES_SQL}) WHERE avg_stars IS NOT NULL AND card_accepting_proportion IS NOT NULL
"""


# ---------------------------------------------------------------- service segments


def segmented(df: DataFrame) -> DataFrame:
    """Businesses with a service segment: business_id, segment and stars as a double. A
    business with either flag NULL is in no segment."""
    return segment_by_flags(
        df, "restaurants_delivery", "restaurants_take_out", SEGMENT_LABELS
    ).select("business_id", "segment", F.col("stars").cast("double").alias("stars"))


def service_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every business by the service it offers: delivery only, takeout only, both or
    neither."""
    return segmented(listing(spark, tables_dir))


_SEGMENT_SQL_EXPR = """CASE WHEN restaurants_delivery AND NOT restaurants_take_out THEN 'delivery_only'
            WHEN NOT restaurants_delivery AND restaurants_take_out THEN 'takeout_only'
            WHEN restaurants_delivery AND restaurants_take_out THEN 'both'
            WHEN NOT restaurants_delivery AND NOT restaurants_take_out THEN 'neither' END"""

SERVICE_SEGMENTS_SQL = f"""
SELECT business_id, segment, stars FROM (
  SELECT business_id, {_SEGMENT_SQL_EXPR} AS segment, CAST(stars AS DOUBLE) AS stars
  FROM business_listing) WHERE segment IS NOT NULL
"""


def segment_means_of(df: DataFrame) -> DataFrame:
    return segmented(df).groupBy("segment").agg(
        F.count(F.lit(1)).alias("businesses"), F.avg("stars").alias("avg_stars")
    )


def service_segment_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average star rating of the businesses in each service segment."""
    return segment_means_of(listing(spark, tables_dir))


SERVICE_SEGMENT_MEANS_SQL = f"""
SELECT segment, count(*) AS businesses, avg(stars) AS avg_stars
FROM ({SERVICE_SEGMENTS_SQL}) GROUP BY segment
"""


def service_segment_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of star ratings across the four service segments."""
    return stats.one_way_anova(segmented(listing(spark, tables_dir)), "segment", "stars")


SERVICE_SEGMENT_ANOVA_SQL = f"""
WITH g AS (
  SELECT segment, count(stars) AS n, avg(stars) AS m, var_pop(stars) AS vp
  FROM ({SERVICE_SEGMENTS_SQL}) WHERE stars IS NOT NULL GROUP BY segment),
t AS (SELECT count(*) AS k, sum(n) AS nn, sum(n * m) / sum(n) AS gm, sum(n * vp) AS ssw FROM g),
s AS (SELECT t.k, t.nn, t.ssw, (SELECT sum(g.n * (g.m - t.gm) * (g.m - t.gm)) FROM g) AS ssb FROM t)
SELECT CASE WHEN k >= 2 AND nn > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (nn - k)) END AS f_statistic,
       CAST(k - 1 AS BIGINT) AS df1, CAST(nn - k AS BIGINT) AS df2
FROM s
"""


def service_segment_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of star ratings per
    service segment, typed."""
    return stats.describe_by(segmented(listing(spark, tables_dir)), ["segment"], "stars")


SERVICE_SEGMENT_DESCRIBE_SQL = f"""
SELECT segment, count(stars) AS n, avg(stars) AS mean, stddev_samp(stars) AS stddev,
       min(stars) AS min, max(stars) AS max
FROM ({SERVICE_SEGMENTS_SQL}) GROUP BY segment
"""


def service_segment_box(spark: SparkSession, tables_dir: str, whis: float = 1.5) -> DataFrame:
    """Box-plot statistics of star ratings per service segment."""
    seg = segmented(listing(spark, tables_dir))
    return stats.box_summary(seg, ["segment"], "stars", whis)


SERVICE_SEGMENT_BOX_SQL = f"""
WITH v AS (SELECT segment, stars FROM ({SERVICE_SEGMENTS_SQL}) WHERE stars IS NOT NULL),
q AS (SELECT segment, count(*) AS n,
             quantile_cont(stars, 0.25) AS q1, quantile_cont(stars, 0.5) AS median,
             quantile_cont(stars, 0.75) AS q3 FROM v GROUP BY segment),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.segment, f.n, f.q1, f.median, f.q3,
       min(v.stars) FILTER (WHERE v.stars >= f.lo AND v.stars <= f.hi) AS lower_whisker,
       max(v.stars) FILTER (WHERE v.stars >= f.lo AND v.stars <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE v.stars < f.lo OR v.stars > f.hi) AS outliers
FROM f JOIN v ON f.segment = v.segment
GROUP BY f.segment, f.n, f.q1, f.median, f.q3
"""


def business_ratings_job(
    spark: SparkSession, tables_dir: str, min_reviews: int = 50, k: int = 50
) -> DataFrame:
    """Whole ratings job: read the listing by its declared schema, write the top cities,
    and report their rating-card correlation and the star statistics per service segment
    (means, ANOVA, description and box statistics). Returns the top cities as written.

    The correlation reads the written top cities; means, description and ANOVA come from
    one per-segment moment table written once; the box statistics take one more pass for
    the quartiles. Nothing large is cached between the reports.
    """
    out = fresh_dir(spark, "business_ratings_job")
    base = listing(spark, tables_dir, declared=True)
    cities = top_cities_of(base, min_reviews, k)
    cities_path = os.path.join(out, "top_cities")
    cities.write.parquet(cities_path)
    result = spark.read.parquet(cities_path)
    write_report(
        stats.pearson(result, "avg_stars", "card_accepting_proportion"),
        out,
        "rating_card_correlation",
    )
    seg = segmented(base)
    # One aggregation gives the moments behind three reports; its few rows are written
    # once and the means, description and ANOVA are read off them.
    moments_path = os.path.join(out, "segment_moments")
    stats.group_moments(seg, "segment", "stars").write.parquet(moments_path)
    moments = spark.read.parquet(moments_path)
    write_report(
        moments.select("segment", F.col("rows").alias("businesses"), F.col("m").alias("avg_stars")),
        out,
        "service_segment_means",
    )
    write_report(stats.anova_from_moments(moments), out, "service_segment_anova")
    write_report(
        moments.select(
            "segment",
            "n",
            F.col("m").alias("mean"),
            F.col("sd").alias("stddev"),
            F.col("lo").alias("min"),
            F.col("hi").alias("max"),
        ),
        out,
        "service_segment_describe",
    )
    write_report(stats.box_summary(seg, ["segment"], "stars"), out, "service_segment_box")
    return result


# ---------------------------------------------------------------- review totals


def review_totals_of(details: DataFrame, tallies: DataFrame) -> DataFrame:
    """Total reviews and unweighted mean tally rating per listed business with a tally.

    Tallies are first reduced per business (partial aggregation runs before the shuffle,
    so a business holding many tallies costs no more than others); the reduced table has
    one row per business and joins one-to-one with the listing, whose ids are unique.
    """
    per_business = tallies.groupBy("business_id").agg(
        F.sum("review_count").alias("ReviewCount"),
        F.avg(F.col("stars").cast("double")).alias("AverageStars"),
    )
    return details.select("business_id", "name", "state", "city").join(
        per_business, "business_id", "inner"
    ).select(
        "business_id",
        "name",
        "state",
        "city",
        F.col("ReviewCount").cast("bigint"),
        "AverageStars",
    )


def business_review_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total reviews and average tally rating per listed business."""
    return review_totals_of(listing(spark, tables_dir), reviews(spark, tables_dir))


BUSINESS_REVIEW_TOTALS_SQL = """
SELECT d.business_id, d.name, d.state, d.city,
       CAST(sum(r.review_count) AS BIGINT) AS ReviewCount, avg(r.stars) AS AverageStars
FROM business_listing d JOIN business_reviews r ON d.business_id = r.business_id
GROUP BY d.business_id, d.name, d.state, d.city
"""


def review_rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of each business's total review count and its average tally rating."""
    return stats.pearson(
        business_review_totals(spark, tables_dir), "ReviewCount", "AverageStars"
    )


REVIEW_RATING_CORRELATION_SQL = f"""
SELECT CASE WHEN count(*) >= 2 AND stddev_samp(ReviewCount) > 0 AND stddev_samp(AverageStars) > 0
            THEN covar_samp(ReviewCount, AverageStars) / (stddev_samp(ReviewCount) * stddev_samp(AverageStars)) END AS r,
       count(*) AS pairs
FROM ({BUSINESS_REVIEW_TOTALS_SQL}) WHERE ReviewCount IS NOT NULL AND AverageStars IS NOT NULL
"""


# ---------------------------------------------------------------- state summaries


def state_review_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: sum and mean of log10 review counts and the plain mean, beside the overall
    mean and sample standard deviation of review counts."""
    return stats.log_summary_with_overall(listing(spark, tables_dir), ["state"], "review_count")


STATE_REVIEW_PROFILE_SQL = """
WITH v AS (SELECT state, CAST(review_count AS DOUBLE) AS rc FROM business_listing WHERE review_count IS NOT NULL)
SELECT state, count(*) AS businesses,
       sum(CASE WHEN rc > 0 THEN log10(rc) END) AS log_review_sum,
       avg(CASE WHEN rc > 0 THEN log10(rc) END) AS log_review_mean,
       avg(rc) AS review_mean,
       (SELECT avg(rc) FROM v) AS overall_mean,
       (SELECT stddev_samp(rc) FROM v) AS overall_stddev
FROM v GROUP BY state
"""


def name_counts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many business rows carry each name in each state (NULL is a group)."""
    return listing(spark, tables_dir).groupBy("state", "name").agg(
        F.count(F.lit(1)).alias("total_count")
    )


NAME_COUNTS_BY_STATE_SQL = """
SELECT state, name, count(*) AS total_count FROM business_listing GROUP BY state, name
"""


def stars_review_scatter(spark: SparkSession, tables_dir: str, bin_width: int = 50) -> DataFrame:
    """Counted points of a review-count-against-stars scatter, review counts binned."""
    pts = stats.scatter_points(listing(spark, tables_dir), "review_count", "stars", bin_width)
    return pts.select(
        F.col("review_count_bin").alias("review_bin"),
        "stars",
        F.col("count").cast("bigint").alias("businesses"),
    )


STARS_REVIEW_SCATTER_SQL = """
SELECT CAST(floor(review_count / 50) * 50 AS BIGINT) AS review_bin, CAST(stars AS DOUBLE) AS stars,
       count(*) AS businesses
FROM business_listing WHERE review_count IS NOT NULL AND stars IS NOT NULL
GROUP BY 1, 2
"""


def review_count_box_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of review counts per state, from mergeable sketches."""
    return stats.approx_quartiles(listing(spark, tables_dir), ["state"], "review_count", accuracy)


def top_restaurants_per_state(
    spark: SparkSession,
    tables_dir: str,
    n: int = 3,
    states=("FL", "IN", "MO", "PA", "TN"),
) -> DataFrame:
    """The ``n`` most-reviewed restaurants in each chosen state with their three flags and
    rank (review count descending, NULL last, ties by business_id). Flags are shown as they
    are, false and NULL included."""
    df = listing(spark, tables_dir)
    if states is not None:
        df = df.filter(F.col("state").isin(list(states)))
    df = df.filter(list_contains_item("categories", "Restaurants"))
    ranked = top_n_per_group(
        df,
        ["state"],
        [F.col("review_count").desc_nulls_last(), F.col("business_id").asc()],
        n,
        rank_col="restaurant_rank",
    )
    return ranked.select(
        "state",
        F.col("restaurant_rank").cast("int"),
        "business_id",
        "name",
        "restaurants_delivery",
        "restaurants_take_out",
        "business_accepts_credit_cards",
        "review_count",
    )


TOP_RESTAURANTS_PER_STATE_SQL = """
SELECT * FROM (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY review_count DESC NULLS LAST, business_id) AS INT) AS restaurant_rank,
         business_id, name, restaurants_delivery, restaurants_take_out, business_accepts_credit_cards, review_count
  FROM business_listing
  WHERE state IN ('FL', 'IN', 'MO', 'PA', 'TN')
    AND list_contains(list_transform(string_split(categories, ','), lambda x: trim(x)), 'Restaurants'))
WHERE restaurant_rank <= 3
"""


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category item (the comma-separated categories, each trimmed; exact case): the
    number of businesses listing it and their mean stars. A business counts once per
    distinct item; empty items are ignored. Common items such as Restaurants are large
    groups, which the partial aggregation before the shuffle absorbs."""
    items = F.array_distinct(
        F.filter(F.transform(F.split("categories", ","), lambda c: F.trim(c)), lambda c: c != "")
    )
    return (
        listing(spark, tables_dir)
        .select(F.explode(items).alias("category"), F.col("stars").cast("double").alias("stars"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("businesses"), F.avg("stars").alias("avg_stars"))
    )


CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS businesses, avg(CAST(stars AS DOUBLE)) AS avg_stars
FROM (SELECT unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda c: trim(c)),
                                              lambda c: c <> ''))) AS category, stars
      FROM business_listing WHERE categories IS NOT NULL)
GROUP BY category
"""


def business_split_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the wide listing into a details table (business_id, name, state, city) and a
    reviews table (business_id, review_count, stars as double) sharing the key. Both are
    written; the details table is returned as written."""
    out = fresh_dir(spark, "business_split_tables")
    df = listing(spark, tables_dir)
    details_path = os.path.join(out, "details")
    df.select("business_id", "name", "state", "city").write.parquet(details_path)
    df.select(
        "business_id", "review_count", F.col("stars").cast("double").alias("stars")
    ).write.parquet(os.path.join(out, "reviews"))
    return spark.read.parquet(details_path)


BUSINESS_SPLIT_TABLES_SQL = """
SELECT business_id, name, state, city FROM business_listing
"""
