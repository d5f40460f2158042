"""Saved product-search responses: each response is an envelope holding an array of products.
One job flattens them into a row per product beside the envelope's fields, another merges them
into one current catalogue."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.jsonfields import json_number, json_record, json_text
from tabwright.session import fresh_dir, read_table
from tabwright.sources.files import flatten_responses

PRODUCT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("imageType", T.StringType()),
    ]
)

PRODUCT_SEARCH_ENVELOPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("products", T.ArrayType(PRODUCT)),
        T.StructField("offset", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("totalProducts", T.LongType()),
        T.StructField("processingTimeMs", T.LongType()),
        T.StructField("expires", T.LongType()),
        T.StructField("isStale", T.BooleanType()),
    ]
)


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of saved responses, one JSON document per file, as rows of ``body``."""
    return spark.read.text(folder, wholetext=True).withColumnRenamed("value", "body")


def product_rows(responses: DataFrame, body: str = "body") -> DataFrame:
    """One row per product: the envelope's type, offset, number, totalProducts,
    processingTimeMs, expires and isStale, then the product's id, title, image and
    imageType. Envelopes with no products give no rows."""
    return flatten_responses(responses, body, PRODUCT_SEARCH_ENVELOPE, "products")


def api_product_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products of all saved search responses, beside their response's fields."""
    return product_rows(read_table(spark, tables_dir, "product_responses").select("body"))


_RESPONSES_SQL = """
SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.products') = 'ARRAY'
               THEN body END AS r
FROM product_responses
"""

API_PRODUCT_FLATTEN_SQL = f"""
SELECT r ->> '$.type' AS type, CAST(r ->> '$.offset' AS BIGINT) AS "offset", CAST(r ->> '$.number' AS BIGINT) AS number,
       CAST(r ->> '$.totalProducts' AS BIGINT) AS totalProducts,
       CAST(r ->> '$.processingTimeMs' AS BIGINT) AS processingTimeMs, CAST(r ->> '$.expires' AS BIGINT) AS expires,
       CAST(r ->> '$.isStale' AS BOOLEAN) AS isStale, CAST(p ->> '$.id' AS BIGINT) AS id, p ->> '$.title' AS title,
       p ->> '$.image' AS image, p ->> '$.imageType' AS imageType
FROM (SELECT r, unnest(CAST(json_extract(r, '$.products[*]') AS JSON[])) AS p FROM ({_RESPONSES_SQL}))
"""


# ---------------------------------------------------------------- catalogue


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Saved responses with ``total_products`` and ``products``, an array of (id, title, image).

    A body is a response if it is one JSON object whose products is an array; for others
    ``products`` is NULL. Entries without a number as id are left out.
    """
    envelope = F.when(
        json_record("body").isNotNull(), F.from_json("body", "products array<string>, totalProducts long")
    )
    entry = F.transform(envelope["products"], lambda p: F.from_json(p, "map<string,string>"))
    products = F.transform(
        entry,
        lambda p: F.struct(
            json_number(p, "id", "bigint").alias("id"), json_text(p, "title").alias("title"), json_text(p, "image").alias("image")
        ),
    )
    return responses.select(
        "response_id",
        "search",
        "saved_at",
        "body",
        envelope["totalProducts"].alias("total_products"),
        F.filter(products, lambda p: p["id"].isNotNull()).alias("products"),
    )


def products_by_search(responses: DataFrame) -> DataFrame:
    """One row per search text and product it found: the responses that hold the product, its
    first and last appearance, and its title and image at the last."""
    ids = F.transform("products", lambda p: p["id"])
    found = responses.select("response_id", "search", "saved_at", ids.alias("ids"), F.posexplode("products").alias("place", "p"))
    # a response that lists a product twice counts once for it
    first_in_response = F.array_position("ids", F.col("p.id")) == F.col("place") + 1
    return found.groupBy("search", F.col("p.id").alias("product_id")).agg(
        F.count(F.when(first_in_response, 1)).alias("responses"),
        F.min("saved_at").alias("first_saved_at"),
        F.max(F.struct("saved_at", "response_id", "place", "p.title", "p.image")).alias("latest"),
    )


def catalogue(by_search: DataFrame) -> DataFrame:
    """One current row per product from its rows per search."""
    return (
        by_search.groupBy("product_id")
        .agg(
            F.max("latest").alias("latest"),
            F.min("first_saved_at").alias("first_saved_at"),
            F.sum("responses").alias("responses"),
            F.count(F.lit(1)).alias("searches"),
        )
        .select(
            "product_id",
            "latest.title",
            "latest.image",
            "first_saved_at",
            F.col("latest.saved_at").alias("last_saved_at"),
            "responses",
            "searches",
        )
    )


def product_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all saved product searches into one current catalogue.

    Bodies are parsed once; those that are no response go to the partition ``kind=reject`` of
    ``responses``. ``searches`` reports for every search how many products were saved beside the
    total its latest response names. The catalogue is written to ``catalogue`` and returned.
    """
    out = fresh_dir(spark, "product_catalogue_job")

    def stored(df: DataFrame, name: str, *partitions: str) -> DataFrame:
        path = os.path.join(out, name)
        df.write.partitionBy(*partitions).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    parsed = parsed_responses(read_table(spark, tables_dir, "product_responses"))
    rejected = F.col("products").isNull()
    parsed = parsed.withColumn("body", F.when(rejected, F.col("body"))).withColumn(
        "kind", F.when(rejected, "reject").otherwise("response")
    )
    responses = stored(parsed, "responses", "kind").where(F.col("kind") == "response")
    by_search = stored(products_by_search(responses), "products_by_search")
    totals = responses.groupBy("search").agg(
        F.max_by("total_products", F.struct("saved_at", "response_id")).alias("total_products")
    )
    saved = by_search.groupBy("search").agg(F.count(F.lit(1)).alias("saved_products"))
    report = totals.join(saved, "search", "left").fillna(0, ["saved_products"])
    stored(report, "searches")
    return stored(catalogue(by_search), "catalogue")


PRODUCT_CATALOGUE_JOB_SQL = f"""
WITH r AS ({_RESPONSES_SQL}),
listed AS (
  SELECT response_id, search, saved_at, unnest(CAST(json_extract(r, '$.products[*]') AS JSON[])) AS p,
         generate_subscripts(CAST(json_extract(r, '$.products[*]') AS JSON[]), 1) AS place
  FROM r WHERE r IS NOT NULL),
seen AS (SELECT *, TRY_CAST(p ->> '$.id' AS BIGINT) AS product_id, p ->> '$.title' AS title, p ->> '$.image' AS image
         FROM listed),
latest AS (SELECT * FROM seen WHERE product_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY saved_at DESC, response_id DESC, place DESC) = 1)
SELECT l.product_id, l.title, l.image, min(s.saved_at) AS first_saved_at, max(s.saved_at) AS last_saved_at,
       count(DISTINCT s.response_id) AS responses, count(DISTINCT s.search) AS searches
FROM latest l JOIN seen s ON s.product_id = l.product_id GROUP BY l.product_id, l.title, l.image
"""
