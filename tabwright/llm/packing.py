"""Packing of tokenised documents into training windows of a fixed length.

Documents longer than a window are first cut into full windows. What remains is packed best-fit
decreasing: longest piece first, each into the open window it fills most tightly, found through a
segment tree over the windows' free lengths. Each task packs the documents it reads, a bounded
number of tokens at a time, so ids are neither shuffled nor gathered; windows that are still
open stay open for the task's next documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.tokens import encoded, tokenizer_path

PACKED = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


class OpenWindows:
    """Windows by free length, in a segment tree whose nodes count the windows below them."""

    def __init__(self, size: int):
        self.size = size
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, window: int, free: int) -> None:
        self.by_free[free].append(window)
        self._change(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least free length of at least ``length``, and
        that free length; None if no window has room."""
        count, node = self.count, self.leaves + length
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return self.by_free[free].pop(), free

    def _change(self, free: int, by: int) -> None:
        node = self.leaves + free
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(
    lengths: list[int], size: int, windows: OpenWindows, new_window
) -> list[tuple[int, int]]:
    """(window, offset) of each length, placed longest first; windows with room stay open."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        window, free = windows.take(lengths[i]) or (new_window(), size)
        placed[i] = window, size - free
        if free > lengths[i]:
            windows.add(window, free - lengths[i])
    return placed


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    block_tokens: int = 4_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its place in a training window.

    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit integers, ``start`` the
    document's ids before it, ``offset`` its place in the window ``sequence_id``. ``end_id``
    closes every document. Null texts count as empty and give one piece holding ``end_id``;
    repeated rows are packed like any other; an empty table gives no rows. Only the two named
    columns are read. A task holds at most ``block_tokens`` ids and one document.
    """
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")

    def place(block: list[tuple[int, np.ndarray]], windows: OpenWindows, new_window) -> pa.RecordBatch:
        pieces = [
            (doc, start, ids[start : start + window], len(ids))
            for doc, ids in block
            for start in range(0, len(ids), window)
        ]
        placed = best_fit_decreasing([len(p[2]) for p in pieces], window, windows, new_window)
        columns = zip(
            *(
                (doc, start, len(ids), total, sequence, offset, ids.tobytes())
                for (doc, start, ids, total), (sequence, offset) in zip(pieces, placed, strict=True)
            ),
            strict=True,
        )
        types = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=[f.split()[0] for f in PACKED.split(", ")],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        windows, made = OpenWindows(window), iter(range(1 << 40))
        first = TaskContext.get().partitionId() << 40
        block: list[tuple[int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc, ids in zip(
                batch.column(0).to_pylist(), encoded(_texts(batch.column(1)), path), strict=True
            ):
                block.append((doc, np.append(ids, np.uint32(end_id))))
                held += len(ids) + 1
                if held >= block_tokens:
                    yield place(block, windows, lambda: first + next(made))
                    block, held = [], 0
        if block:
            yield place(block, windows, lambda: first + next(made))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, PACKED)


def _texts(column: pa.Array) -> Iterator[str | None]:
    """One text at a time, so that a batch is not held twice."""
    return (value.as_py() for value in column)


def checksum(token_ids: str = "token_ids") -> Column:
    """The unsigned CRC-32 of packed ids."""
    return F.crc32(F.col(token_ids))
