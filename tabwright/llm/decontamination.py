"""Removal of documents that hold passages of an evaluation set, also slightly changed ones.

The evaluation items are the query set: they are split into blocks of bounded size, and every
document is searched for all items of a block in one pass, so nothing is shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import union_all, unused_name
from tabwright.llm.edit_match import PhraseFinder, RewordedPassageFinder

LEAKS = "doc_id long, item_id long, distance int, start long, end long, passage string"

_PLAIN = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_MARKS = string.punctuation.encode()


def plain(text: str | None) -> str:
    """A text as it is compared: without ASCII punctuation, A-Z in lower case, and one space
    between words."""
    return b" ".join((text or "").encode().translate(_PLAIN, _MARKS).split()).decode()


def _blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[dict]:
    """The items' plain texts, a bounded share of them at a time."""
    rows = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where(
        F.length("text") > 0
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    for block in range(n):
        some = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == block).collect()
        texts = {i: plain(row["text"]) for i, row in enumerate(some)}
        texts = {i: t for i, t in texts.items() if t}
        if texts:
            yield {"ids": [row["id"] for row in some], "texts": texts}


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.06,
    min_chars: int = 40,
    block_bytes: int = 4_000_000,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """One row for each document and item whose text it holds with few edits.

    ``distance`` counts the edits, at most ``error_rate`` for each character of the item
    or those of one word, however long, replaced, added or left out;
    ``start`` and ``end`` place ``passage`` in the plain text of the document (lower case, no
    punctuation, single spaces). Items of fewer than ``min_chars`` plain characters are
    found as whole words only and with all their words, since without one they are other phrases;
    null and empty texts hold nothing.
    Repeated documents or items give repeated rows. ``block_bytes`` bounds the items that are
    sent to the tasks at once; documents are read once for each block.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def search(block: dict) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts, ids = shared.value["texts"], shared.value["ids"]
            finders = (
                RewordedPassageFinder({i: t for i, t in texts.items() if len(t) >= min_chars}, error_rate),
                PhraseFinder({i: t for i, t in texts.items() if len(t) < min_chars}, error_rate),
            )
            for batch in batches:
                found: list[dict] = []
                for doc, value in zip(batch.column(0), batch.column(1), strict=True):
                    compared = plain(value.as_py())
                    found.extend(
                        {
                            "doc_id": doc.as_py(),
                            "item_id": ids[match.item],
                            "distance": match.distance,
                            "start": match.start,
                            "end": match.end,
                            "passage": compared[match.start : match.end],
                        }
                        for finder in finders
                        for match in finder.find(compared)
                    )
                yield pa.RecordBatch.from_pylist(found, schema=schema)

        return rows.mapInArrow(run, LEAKS)

    longs = [(name, pa.int64()) for name in ("start", "end")]
    schema = pa.schema(
        [("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32()), *longs, ("passage", pa.string())]
    )
    searched = [search(block) for block in _blocks(items, item_id, text, block_bytes)]
    return union_all(searched) if searched else spark.createDataFrame([], LEAKS)


def without_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.06, doc_id: str = "doc_id") -> DataFrame:
    """The documents that hold no item. Columns stay as they are; rows that share an id go
    together, and rows without an id stay."""
    key = unused_name(docs, "leaked_id")
    leaked = find_leaks(docs, items, error_rate, doc_id=doc_id).select(F.col("doc_id").alias(key))
    return docs.join(leaked.distinct(), docs[doc_id].cast("long") == F.col(key), "left_anti")
