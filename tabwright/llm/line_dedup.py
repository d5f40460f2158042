"""Removal of lines that other documents hold already.

An index keeps the hash of every line seen so far with the document that owns it, in sorted runs
on levels, as log-structured stores do. Documents arrive in batches of ascending ids. The new
lines of a batch are those that a merge join does not find in any run; they become a run of their
own, and when a level is full its runs are merged into one on the next. A line stays only in the
document that owns it. Runs are bucketed and sorted by hash, so a batch is shuffled to them and
they are never shuffled themselves. All of it is native DataFrame work.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import bind, text_of, union_all, unused_name, written
from tabwright.session import fresh_dir

HASH = ["high", "low"]

#: What each document keeps, as SQL over a table ``documents`` (doc_id, text).
KEPT_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), line AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM line
), owner AS (
    SELECT key, min(doc_id) AS owner FROM keyed WHERE length(key) >= 10 GROUP BY key
), judged AS (
    SELECT doc_id, line, place, coalesce(owner <> doc_id, false) AS dropped
    FROM keyed LEFT JOIN owner USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


class LineIndex:
    """Levelled sorted runs of line hashes (``high``, ``low``) and their ``owner``.

    ``runs_per_level`` runs on one level are merged into one on the next. ``buckets`` should let
    a bucket of the largest run fit a task; by default it is the number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, runs_per_level: int = 2, buckets: int | None = None):
        self.spark = spark
        self.runs_per_level = runs_per_level
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.names: list[str] = []

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines``, one for each hash, whose hash no run holds."""
        for run in (name for level in self.levels for name in level):
            lines = lines.join(self.spark.table(run).select(*HASH).hint("merge"), HASH, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> DataFrame:
        """Store new lines as a run and return what was stored."""
        run = self._write(lines)
        stored = self.spark.table(run)
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) <= self.runs_per_level:
                return stored
            full, self.levels[level] = self.levels[level], []
            run = self._write(union_all([self.spark.table(name) for name in full]))
            level += 1

    def forget(self) -> None:
        """Take the runs' names out of the session's catalog; their files stay."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")
        self.names, self.levels = [], []

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            lines.select(*HASH, "owner")
            .repartition(self.buckets, *HASH)
            .write.bucketBy(self.buckets, *HASH)
            .sortBy(*HASH)
            .option("path", fresh_dir(self.spark, "line-runs"))
            .saveAsTable(name, format="parquet")
        )
        self.names.append(name)
        return name


def _keys(text: Column) -> Column:
    """The lines of a text as they are compared: stripped of white space, A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")))


def repeated_lines(
    docs: DataFrame, min_chars: int = 10, batches: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """For each text that loses lines: ``owner`` (its id), ``version`` (its hash) and ``places``
    (the lines' positions from 0, ascending).

    Lines of at least ``min_chars`` characters lose all copies outside the smallest id that holds
    them. ``batches`` is how many ranges of ids are added to the index one after the other.
    """
    source = docs.select(_owner(doc_id).alias("owner"), text_of(text).alias("text"))
    cuts = source.approxQuantile("owner", [i / batches for i in range(1, batches)], 0.01)
    batch = sum((F.when(F.col("owner") > int(c), 1).otherwise(0) for c in cuts), F.lit(0))
    lines = written(
        source.select(
            "owner",
            F.xxhash64("text").alias("version"),
            batch.alias("batch"),
            F.posexplode(_keys(F.col("text"))).alias("place", "key"),
        )
        .where(F.length("key") >= min_chars)
        .select(
            "owner",
            "version",
            "place",
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low"),
            "batch",
        ),
        "lines",
        partition_by=["batch"],
    )
    index = LineIndex(docs.sparkSession)
    found = []
    for i in range(batches):
        arrived = lines.where(F.col("batch") == i)
        first = arrived.groupBy(*HASH).agg(F.min("owner").alias("owner"))
        owned = index.add(index.new_lines(first))
        # the owner is part of the key, so a line that many documents share is spread out
        found.append(arrived.join(owned, [*HASH, "owner"], "left_anti"))
    places = F.sort_array(F.collect_set("place")).alias("places")
    dropped = written(union_all(found).groupBy("owner", "version").agg(places), "lines")
    index.forget()
    return dropped


def _owner(doc_id: str) -> Column:
    """The id; rows without one come before all others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))


def _without(lines: Column, places: Column) -> Column:
    """The lines outside ``places``, taken as the stretches between them."""
    ends = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    return bind(
        ends,
        lambda e: F.flatten(
            F.transform(
                F.slice(e, 2, F.size(e)),
                lambda end, i: F.slice(lines, F.get(e, i) + 2, end - F.get(e, i) - 1),
            )
        ),
    )


def without_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
    out: str = "lines",
) -> DataFrame:
    """Every row of ``docs`` with one more column ``out``: a struct of ``n_lines`` before,
    ``n_dropped`` and the ``kept`` text.

    Null and empty texts are one empty line. Rows that share an id count as one document, so
    equal rows keep equal lines; rows without an id are one document before all others. An empty
    table gives no rows. An existing column ``out`` is replaced.
    """
    dropped = repeated_lines(docs, min_chars, batches, doc_id, text)
    names = {c: unused_name(docs, f"{c}_of_line") for c in dropped.columns}
    dropped = dropped.withColumnsRenamed(names)
    owner, version, places = (F.col(names[c]) for c in ("owner", "version", "places"))
    joined = docs.join(dropped, (_owner(doc_id) == owner) & (F.xxhash64(text_of(text)) == version), "left")

    def result(lines: Column) -> Column:
        kept = F.when(places.isNull(), text_of(text)).otherwise(
            F.array_join(_without(lines, places), "\n")
        )
        n_dropped = F.coalesce(F.size(places), F.lit(0)).cast("long")
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.when(places.isNull(), F.lit(0)).otherwise(n_dropped).cast("long").alias("n_dropped"),
            kept.alias("kept"),
        )

    return joined.withColumn(out, bind(F.split(text_of(text), "\n"), result)).drop(*names.values())


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` with the repeated lines removed from ``text``, and ``n_chars`` set to the new
    length where there is such a column. Every row stays, also one that loses all its lines."""
    out = unused_name(docs, "lines")
    done = without_repeated_lines(docs, min_chars, batches, out=out)
    kept = F.col(out)["kept"]
    return done.select(
        *(
            kept.alias(c)
            if c == "text"
            else F.length(kept).cast(docs.schema[c].dataType).alias(c)
            if c == "n_chars"
            else F.col(f"`{c}`")
            for c in docs.columns
        )
    )
