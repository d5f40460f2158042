"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Distinct fingerprints meet in groups that share one of ``max_bits + 1`` bands of bits: two
fingerprints at most ``max_bits`` apart agree in a band. Inside the groups a hierarchical index
in Gray order finds the links, and each task passes on only as many as connect its sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import unused_name, written
from tabwright.llm.components import components
from tabwright.llm.hamming import linked_groups

#: One bit in each byte of a 64-bit number.
_LANES = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)
    starts = np.arange(0, len(hashes), 255)  # a byte holds the sum of 255 bits
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(-1)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text over shingles of words, repeats included.

    A-Z count as lower case; words are runs of anything but ASCII white space. A text of fewer
    words is one shingle; without words the fingerprint is zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    majority = bit_counts(hashes) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(value.as_py(), shingle) for value in batch.column(1)]
            column = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def near_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` apart."""
    bands = max_bits + 1
    edges = [64 * i // bands for i in range(bands + 1)]

    def band(i: int) -> Column:
        width = edges[i + 1] - edges[i]
        bits = F.shiftrightunsigned("fingerprint", edges[i])
        return F.struct(
            F.lit(i).alias("band"),
            (bits if width == 64 else bits.bitwiseAND((1 << width) - 1)).alias("bits"),
        )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrived = list(batches)
        if not arrived:
            return
        table = pa.Table.from_batches(arrived)
        band, bits, codes = (column.to_numpy() for column in table.columns)
        _, groups = np.unique(np.stack([band.astype(np.int64), bits]), axis=1, return_inverse=True)
        a, b = linked_groups(groups.reshape(-1), codes.view(np.uint64), max_bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"]
        )

    return (
        distinct.select(F.explode(F.array(*map(band, range(bands)))).alias("key"), "fingerprint")
        .select("key.band", "key.bits", "fingerprint")
        .repartition("band", "bits")
        .mapInArrow(link, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id
    among the documents that a chain of links of at most ``max_bits`` bits reaches from it.

    Documents without words have fingerprint zero and are linked like any other. Repeated rows
    give repeated results. Rows without an id belong to their set but never name it; the name is
    null where no member has an id. An empty table gives no rows.
    """
    marked = written(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    distinct = written(distinct, "fingerprints")
    roots = components(near_links(distinct.select("fingerprint"), max_bits))
    members = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    members = written(members, "fingerprints")
    names = members.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(members.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def hex_digits(fingerprint: str = "fingerprint") -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id") -> DataFrame:
    """The documents without near duplicates: of each set the one with the smallest id stays.

    Columns stay as they are. Rows that share the kept id all stay; rows without an id stay only
    where their whole set has none.
    """
    sets = near_duplicates(docs, shingle, max_bits, doc_id)
    key = unused_name(docs, "kept_id")
    kept = sets.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(key))
    return docs.join(kept.distinct(), docs[doc_id].cast("long").eqNullSafe(F.col(key)), "left_semi")
