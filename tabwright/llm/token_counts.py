"""Token counts of documents, kept in a cache so that known content is never encoded again.

Content is known by its SHA-256 digest together with the digest of the tokenizer file, so a
changed tokenizer starts its own counts. Documents are joined to the cache; the texts it misses
are encoded once per distinct content, and their counts are appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import text_of, written
from tabwright.llm.tokens import encoder, tokenizer_path

CACHE = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; a cache that does not exist yet is created empty."""
    spark.createDataFrame([], CACHE).write.mode("append").parquet(path)
    return spark.read.schema(CACHE).parquet(path)


def count_tokens(
    docs: DataFrame,
    cache: str,
    tokenizer: str | None = None,
    normalise: Callable[[Column], Column] = lambda text: text,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` of UTF-8 and ``n_tokens``.

    ``cache`` is the folder of the stored counts. ``normalise`` may unify contents that the
    tokenizer does not tell apart; byte-level tokenizers tell all apart, so by default texts
    stay as they are. Null texts count as empty; repeated rows give repeated results, whatever
    their ids; an empty table gives no rows. Only the two named columns are read.
    """
    spark = docs.sparkSession
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    version = tokenizer_version(path)
    content = docs.select(F.col(doc_id).alias("doc_id"), normalise(text_of(text)).alias("text"))
    content = content.withColumn("digest", F.unhex(F.sha2("text", 256)))
    keyed = written(
        content.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")),
        "token-counts",
    )

    def known() -> DataFrame:
        stored = read_cache(spark, cache).where(F.col("tokenizer") == version)
        # runs that overlap in time may have stored the same count twice
        return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # one document stands for each missing content; its id and digest together find its text
    missing = (
        keyed.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(known(), "digest", "left_anti")
    )
    texts = content.join(
        missing.hint("shuffle_hash"),
        (content["digest"] == missing["digest"]) & content["doc_id"].eqNullSafe(missing["doc_id"]),
        "left_semi",
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_one = encoder(path)
        for batch in batches:
            counts = [len(encode_one(value.as_py())) // 4 for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"]
            )

    found = texts.select("digest", "text").mapInArrow(encode, "digest binary, n_tokens long")
    found = found.dropDuplicates(["digest"])  # rows repeated with their id come in twice
    found.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode(
        "append"
    ).parquet(cache)
    return keyed.join(known(), "digest").select("doc_id", "n_bytes", "n_tokens")
