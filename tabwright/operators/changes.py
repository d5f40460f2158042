"""Table changes as snapshots.

Plain Parquet tables cannot be updated in place, and a query may not overwrite the table it
reads. Each change is therefore a transform from one snapshot to the next, written to a new
location; earlier snapshots stay intact, so a failed step loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(dim: DataFrame, value: str, where: Column) -> Column:
    """Uncorrelated scalar subquery: ``value`` of the one ``dim`` row matching ``where``.

    No matching row gives NULL; more than one fails the job, as a SQL scalar subquery does,
    rather than silently losing or multiplying rows the way a join would.
    """
    return dim.filter(where).select(value).scalar()


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows``, which may name only some of the table's columns; the others are
    NULL. Values are cast to the table's column types."""
    fitted = rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema.fields
        ]
    )
    return table.unionByName(fitted)


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Remove rows for which ``condition`` is true; a NULL condition keeps the row."""
    return table.filter(~F.coalesce(condition, F.lit(False)))


def update_where(table: DataFrame, condition: Column, assignments: dict) -> DataFrame:
    """Set columns on rows for which ``condition`` is true; other rows are unchanged."""
    hit = F.coalesce(condition, F.lit(False))
    out = table
    for name, value in assignments.items():
        dtype = table.schema[name].dataType
        out = out.withColumn(name, F.when(hit, value.cast(dtype)).otherwise(F.col(name)))
    return out


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back, which also
    cuts the lineage of a chain of changes."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
