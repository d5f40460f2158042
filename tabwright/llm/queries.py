"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes the session and the folder that holds ``documents.parquet`` and the other
tables, and returns one row per document or piece of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import (
    collocations,
    decontamination,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from tabwright.llm.common import id_fold
from tabwright.session import fresh_dir, read_table


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *(c for c in scores.columns if c not in ("doc_id", "score")),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity and toxic spans of every document. A fifth of the ids is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return _scored(toxicity.score_toxicity(docs, model), held_out)


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document other documents hold already, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item, its edits and its place."""
    return decontamination.find_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in windows of 2048 tokens."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        packing.checksum().alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counts = token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), fresh_dir(spark, "token-count-cache")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", simhash.hex_digits().alias("fingerprint"), "component_id"
    )


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum as read back from coded token files."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", packing.checksum().alias("ids_crc32")
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules for every document, and their verdict."""
    measured = quality_rules.measure(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    quality = F.col("quality")
    return measured.select(
        "doc_id",
        "quality.n_words",
        "quality.word_chars",
        "quality.n_symbols",
        "quality.n_dup_lines",
        "quality.n_repeat_words",
        quality_rules.base_failed(quality).alias("base_failed"),
        quality_rules.is_kept(quality).alias("kept"),
        "quality.lost_chars",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality of every document. A third of the ids is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_fold(F.col("doc_id"), 3) == 1
    model = quality_classifier.fit_quality(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return _scored(quality_classifier.score_quality(docs, model), held_out)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of every language, with the counts behind their scores."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
