"""Files of token ids, Huffman-coded with one code for the whole corpus.

A folder holds ``code`` (the length of every id's code) and ``blocks``. A block holds whole
documents in ascending order of their ids: their ids and lengths, the coded tokens, and the bit
offset of every 256th token. Blocks are independent, so any of them can be read alone, and within
a block decoding starts at all the offsets at once. Both are Parquet tables with binary columns,
so they can lie in any store that Spark writes to.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.huffman import Code, code_lengths
from tabwright.llm.tokens import encoded, encoder, tokenizer_path
from tabwright.session import fresh_dir

BLOCKS = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "checkpoints array<long>, bits binary"
)
DOCUMENTS = "doc_id long, start long, n_tokens long, token_ids binary"


def _batch(schema: str, types: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in schema.split(", ")]
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    block_tokens: int = 1_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode every text and write the ids, each document closed by ``end_id``, to ``path``.

    Null texts count as empty; rows that share an id are written one after the other, rows
    without an id first; an empty table gives files without documents. Only the two named
    columns are read. A task holds a block of at least ``block_tokens`` ids at a time.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or tokenizer_path("byte_bpe_50k.json")
    packed = np.uint16 if encoder(tokenizer).vocabulary <= 1 << 16 else np.uint32

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (value.as_py() for value in batch.column(1))
            ids = [np.append(x, end_id).astype(packed).tobytes() for x in encoded(texts, tokenizer)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), packed)
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    staged_path = fresh_dir(spark, "token-ids")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    staged = rows.mapInArrow(encode, "doc_id long, ids binary")
    staged.write.option("compression", "zstd").parquet(staged_path)
    staged = spark.read.schema("doc_id long, ids binary").parquet(staged_path)

    # at most one row for each id of the vocabulary
    counts = (
        staged.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n"))
    ).toPandas()
    symbols = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts.iloc[:, 1].to_numpy(np.int64))
    spark.createDataFrame(
        list(zip(symbols.tolist(), lengths.tolist(), strict=True)), "id long, bits long"
    ).coalesce(1).write.parquet(os.path.join(path, "code"))
    code = spark.sparkContext.broadcast((symbols, lengths))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, huffman, start = TaskContext.get().partitionId(), Code(*code.value), 0
        doc_ids, ids, held = [], [], 0

        def block() -> pa.RecordBatch:
            bits, checkpoints = huffman.encode(np.concatenate(ids))
            row = (part, start, held, doc_ids, [len(x) for x in ids], checkpoints, bits)
            longs = pa.list_(pa.int64())
            types = [pa.int32(), pa.int64(), pa.int64(), longs, longs, longs, pa.binary()]
            return _batch(BLOCKS, types, [row])

        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc)
                ids.append(np.frombuffer(value.as_py(), packed))
                held += len(ids[-1])
                if held >= block_tokens:
                    yield block()
                    doc_ids, ids, start, held = [], [], start + held, 0
        if ids:
            yield block()

    ordered = staged.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(to_blocks, BLOCKS).write.option("compression", "none").parquet(
        os.path.join(path, "blocks")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (the ids of all documents before
    it), ``n_tokens`` and ``token_ids`` as little-endian unsigned 32-bit integers."""
    lengths = spark.read.parquet(os.path.join(path, "code")).toPandas()
    blocks = spark.read.schema(BLOCKS).parquet(os.path.join(path, "blocks"))
    # one row for each task that wrote blocks
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = dict(
        zip((p.part for p in parts), accumulate((p.n for p in parts), initial=0), strict=False)
    )
    shared = spark.sparkContext.broadcast((lengths["id"].to_numpy(), lengths["bits"].to_numpy(), starts))

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, bits_of, part_starts = shared.value
        code = Code(symbols, bits_of)
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, n, doc_ids, lengths, checkpoints, bits = (
                    column[i].as_py() for column in batch.columns
                )
                ids = code.decode(bits, np.array(checkpoints), n)
                start += part_starts[part]
                rows, at = [], 0
                for doc, length in zip(doc_ids, lengths, strict=True):
                    rows.append((doc, start + at, length, ids[at : at + length].tobytes()))
                    at += length
                yield _batch(DOCUMENTS, [pa.int64()] * 3 + [pa.binary()], rows)

    return blocks.mapInArrow(to_documents, DOCUMENTS)
