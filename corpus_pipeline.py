"""From raw documents to packed training windows.

``run(spark, tables_dir)`` applies the stages to ``documents`` one after the other. Each stage is
written as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm import decontamination, line_dedup, packing, quality_rules, simhash
from tabwright.llm.common import written
from tabwright.session import read_table


def rejected_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail the quality rules go; the others lose their failing lines."""
    return quality_rules.clean_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that a document with a smaller id holds too are removed."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates one document stays."""
    return simhash.keep_one(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """What is left, as token ids placed in windows of 2048."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", rejected_by_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("decontamination", benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
