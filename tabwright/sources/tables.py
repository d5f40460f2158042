"""Whole tables: reading a catalog table or an exported folder, and creating an empty typed
table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_source(
    spark: SparkSession, source: str, format: str | None = None, schema=None, **options
) -> DataFrame:
    """Read a whole table: a catalog table by name when ``format`` is None, otherwise an
    exported folder or file of that format (parquet, json, csv, orc ...) with ``options``.
    A declared ``schema`` skips inference."""
    if format is None:
        return spark.table(source)
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    database: str | None = None,
    path: str | None = None,
    database_location: str | None = None,
) -> None:
    """Create an empty Parquet table ``name`` with ``schema`` in ``database`` (created if
    missing, at ``database_location`` when given; the current database otherwise). With
    ``path`` the table's files live there."""
    if database is not None:
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        spark.catalog.setCurrentDatabase(database)
    options = {"path": path} if path else {}
    spark.catalog.createTable(name, source="parquet", schema=schema, **options)
