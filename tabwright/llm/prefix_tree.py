"""Which openings conversations share, and what storing each of them once would save.

Every turn becomes a digest and every opening of a conversation a name. The tree of openings is
then built like a van Emde Boas tree. All sequences are cut at half their greatest length; each
distinct upper part stays once, under the name of its end, and the lower parts hang below that
name. Both kinds are cut in half again, all of them in the same Spark job, until single turns are
left: the nodes. On the way back the totals below each cut are grafted onto the nodes above it,
shortest parts first, so a tree of depth d takes about log d steps in each direction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import join_hot, written

_ROOT = bytes(16)
_NAMED = "conv_id long, end binary, spine array<struct<name: binary, bytes: long>>"


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations with the names of all their openings; ``end`` names the whole."""
    for batch in batches:
        spines, ends = [], []
        for turns in batch.column(1):
            name, spine = _ROOT, []
            for turn in turns.as_py():
                name = hashlib.blake2b(name + turn["digest"], digest_size=16).digest()
                spine.append({"name": name, "bytes": turn["bytes"]})
            spines.append(spine)
            ends.append(name)
        spine_type = pa.list_(pa.struct([("name", pa.binary()), ("bytes", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(ends, pa.binary()), pa.array(spines, spine_type)],
            names=["conv_id", "end", "spine"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of equal names, in the order they come in. Only
    the hash state is kept, so a name may have any number of ids."""

    def batch_of(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        names, digests = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), pa.array(digests)], names=["end", "ends_sha256"]
        )

    name, state = None, None
    for batch in batches:
        done = []
        for end, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if end == name:
                state.update(b",%d" % conv)
                continue
            if state:
                done.append((name, state.hexdigest()))
            name, state = end, hashlib.sha256(b"%d" % conv)
        if done:
            yield batch_of(done)
    if state:
        yield batch_of([(name, state.hexdigest())])


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: its id and the digest and size of each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    said = F.struct(
        "turn", F.unhex(F.md5(content)).alias("digest"), F.octet_length(text).cast("long").alias("bytes")
    )
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    return gathered.select(
        F.col("conv_id").cast("long"), F.transform("turns", lambda t: F.struct(t.digest, t.bytes)).alias("turns")
    )


def _halved(rows: DataFrame, half: int) -> tuple[DataFrame, DataFrame]:
    """Sequences of up to ``half`` turns made from sequences of up to twice as many, and the
    distinct upper parts among them."""
    cut = rows.withColumn("head", F.slice("spine", 1, half))
    heads = cut.groupBy(F.element_at("head", -1)["name"].alias("end")).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("members").alias("members"),
        F.any_value("top").alias("top"),
        F.any_value("depth").alias("depth"),
        F.any_value("head").alias("spine"),
    )
    heads = written(heads, "openings")
    tails = cut.where(F.size("spine") > half).select(
        "end",
        "conv_id",
        "members",
        F.element_at("head", -1)["name"].alias("top"),
        (F.col("depth") + half).alias("depth"),
        F.slice("spine", half + 1, half).alias("spine"),
    )
    return heads.unionByName(tails), heads


def _grafted(totals: DataFrame, heads: DataFrame, half: int) -> DataFrame:
    """``totals`` with what lies below each cut added to the ``half`` nodes above it."""
    above = F.col("depth") - 1
    tops = totals.where(above.bitwiseAND(-above) == half)
    below = tops.groupBy(F.col("parent").alias("end")).agg(
        F.sum("n_leaves").alias("leaves_below"), F.sum("saved_bytes").alias("saved_below")
    )
    gained = (
        heads.join(below, "end")
        .select(F.explode("spine.name").alias("name"), "leaves_below", "saved_below")
        .groupBy("name")
        .agg(F.sum("leaves_below").alias("leaves_below"), F.sum("saved_below").alias("saved_below"))
    )
    more = {
        "n_leaves": F.col("n_leaves") + F.coalesce("leaves_below", F.lit(0)),
        "saved_bytes": F.col("saved_bytes") + F.coalesce("saved_below", F.lit(0)),
    }
    added = totals.join(gained, "name", "left").withColumns(more).drop("leaves_below", "saved_below")
    return written(added, "opening-totals")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` may name further conv_ids that
    have no turns. Returns ``conv_id`` (the smallest that starts so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` below or at the opening,
    ``saved_bytes`` (text of its last turn beyond the first copy, summed over all that start with
    it) and ``ends_sha256``, a digest of the ids that end there, ascending and comma-joined.

    Turns without a number come first, equal numbers in order of their digests; a repeated row is
    one more turn. Null roles and texts are empty, further columns are not read, an empty table
    gives no rows. A conversation's digests, 24 bytes a turn, have to fit a row.
    """
    named = written(_sequences(turns, conversations).mapInArrow(_named, _NAMED), "named-openings")
    ended = (
        named.select("end", "conv_id")
        .repartition("end")
        .sortWithinPartitions("end", "conv_id")
        .mapInArrow(_digests, "end binary, ends_sha256 string")
    )
    rows = named.where(F.size("spine") > 0).groupBy("end").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("members"), F.any_value("spine").alias("spine")
    )
    rows = written(rows.select("*", F.lit(_ROOT).alias("top"), F.lit(0).alias("depth")), "openings")
    longest = rows.agg(F.max(F.size("spine"))).first()[0] or 1
    half, levels = 1 << (longest - 1).bit_length(), {}
    while half > 1:
        half //= 2
        rows, levels[half] = _halved(rows, half)

    node = F.col("spine")[0]
    nodes = rows.select(
        node["name"].alias("name"),
        F.col("top").alias("parent"),
        "conv_id",
        (F.col("depth") + 1).alias("depth"),
        F.col("members").alias("n_convs"),
        ((F.col("members") - 1) * node["bytes"]).alias("saved_bytes"),
    )
    nodes = written(nodes, "openings")
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    totals = written(
        nodes.join(children, "name", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long")),
        "opening-totals",
    )
    for half in sorted(levels):
        totals = _grafted(totals, levels[half], half)

    first = totals.where(F.col("depth") == 1).agg(
        F.count("*").alias("n_children"),
        F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_bytes"), F.lit(0)).alias("saved_bytes"),
    ).first()
    everyone = named.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = everyone.where("n_convs > 0").select(
        "*",
        *(F.lit(value).cast("long").alias(name) for name, value in first.asDict().items()),
        F.lit(_ROOT).alias("name"),
        F.lit(None).cast("binary").alias("parent"),
        F.lit(0).alias("depth"),
    )
    parents = totals.unionByName(root).select(
        F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    placed = join_hot(totals, parents, "parent", "n_children").unionByName(root, allowMissingColumns=True)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return placed.join(ended.withColumnRenamed("end", "name"), "name", "left").select(
        "conv_id",
        F.col("depth").cast("long"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
