"""Conversations as training text, one for every chosen branch of a tree of replies.

Branches are found by self-joins of the reply table: every message learns its ancestors 1, 2, 4, 8
and more steps up, and from each message without replies the steps are combined, so that a branch
of n messages takes about log n joins over ids alone. The texts come in last. All of it is native
DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.common import written
from tabwright.operators.ordering import top_n_per_group

START, END = "<|im_start|>", "<|im_end|>\n"
MESSAGE = ["tree_id", "message_id"]


def escape(text: Column) -> Column:
    """``text`` without the opening of a control string: ``<|`` gets a backslash in between, and
    one that has backslashes there already gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_written(role: Column) -> Column:
    """A role ends at the line break, so its own line breaks are written as %0A."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_read(written_role: Column) -> Column:
    lines = F.replace(written_role, F.lit("%0A"), F.lit("\n"))
    return unescape(F.replace(lines, F.lit("%25"), F.lit("%")))


def threaded(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plain conversations (conv_id, turn, role, text) as messages and replies, each turn
    answering the one before. Turns without a number come first, and equal numbers are ordered
    by content; a turn that is repeated word for word is one message, said as often."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"),
        F.xxhash64(F.coalesce(F.col("turn").cast("string"), F.lit("")), role, text).alias("message_id"),
        "turn",
        "role",
        "text",
    )
    order = Window.partitionBy("tree_id").orderBy(F.asc_nulls_first("turn"), "message_id")
    replies = messages.select(*MESSAGE, "turn").distinct()
    return messages, replies.select(
        *MESSAGE, F.lag("message_id").over(order).alias("parent_id"), F.lit(0.0).alias("score")
    )


def _steps(replies: DataFrame) -> list[DataFrame]:
    """Each message's ancestor (``up``) 1, 2, 4, ... replies above it."""
    known = replies.select("tree_id", F.col("message_id").alias("up"))
    links = replies.select(*MESSAGE, F.col("parent_id").alias("up"))
    steps = [written(links.join(known, ["tree_id", "up"], "left_semi"), "reply-steps")]
    most = steps[0].count()
    while most >> len(steps):
        last = steps[-1]
        higher = last.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"))
        farther = written(
            last.join(higher, ["tree_id", "up"]).select(*MESSAGE, F.col("next").alias("up")), "reply-steps"
        )
        if farther.isEmpty():
            break
        steps.append(farther)
    return steps


def branches(replies: DataFrame, best: int | None = None) -> DataFrame:
    """The messages on every path from a first message to one without replies.

    ``replies`` holds tree_id, message_id, parent_id and score, one row per message. Returns
    tree_id, leaf_id, ``branch`` (from 1, by falling mean score of the path, null scores as zero),
    message_id and ``above``, its distance from the end of the path. ``best`` keeps that many
    branches of each tree. A message whose parent is null or unknown opens a conversation;
    messages that answer each other in a circle belong to none.
    """
    steps = _steps(replies)
    answered = steps[0].select("tree_id", F.col("up").alias("message_id"))
    paths = replies.join(answered, MESSAGE, "left_anti").select(
        *MESSAGE, F.col("message_id").alias("leaf_id"), F.lit(0).alias("above")
    )
    for k in reversed(range(len(steps))):
        here = F.struct("message_id", "above")
        there = F.struct(F.col("up").alias("message_id"), (F.col("above") + (1 << k)).alias("above"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        paths = paths.join(steps[k], MESSAGE, "left").select("tree_id", "leaf_id", F.inline(both))
    paths = written(paths, "branches")
    scores = (
        paths.join(replies.select(*MESSAGE, "score"), MESSAGE)
        .groupBy("tree_id", "leaf_id")
        .agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
    )
    chosen = top_n_per_group(
        scores, ["tree_id"], [F.desc("mean"), F.asc("leaf_id")], best or (1 << 31) - 1, rank_col="branch"
    )
    return paths.join(chosen.drop("mean"), ["tree_id", "leaf_id"])


def format_branches(messages: DataFrame, paths: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per branch: tree_id, branch, its conversation as ``text``, and ``loss``.

    ``messages`` holds tree_id, message_id, role and text, null ones taken as empty. ``loss``
    lists where the texts of the role ``learn`` lie, as ``start`` and ``length`` in UTF-8 bytes.
    A branch becomes one text, so it has to fit a row; a tree need not. An empty table gives no
    rows, and further columns are not read.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    said = messages.select(
        *MESSAGE,
        F.concat(F.lit(START), _role_written(role), F.lit("\n")).alias("head"),
        text.alias("body"),
        (role == learn).alias("learnt"),
    ).join(paths, MESSAGE)
    size = F.octet_length("head") + F.octet_length("body") + len(END)
    order = Window.partitionBy("tree_id", "branch").orderBy(F.desc("above"))
    placed = said.select(
        "tree_id",
        "branch",
        F.struct(
            F.row_number().over(order).alias("place"),
            F.concat("head", "body", F.lit(END)).alias("block"),
            "learnt",
            (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END) - F.octet_length("body")).alias("start"),
            F.octet_length("body").alias("length"),
        ).alias("said"),
    )
    gathered = placed.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return gathered.select(
        "tree_id",
        "branch",
        F.array_join("said.block", "").alias("text"),
        F.transform(
            F.filter("said", lambda s: s.learnt), lambda s: F.struct(s.start.alias("start"), s.length.alias("length"))
        ).alias("loss"),
    )


def read_turns(text: str = "text") -> Column:
    """The turns of a formatted conversation, each with its ``role`` and ``text``."""

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.struct(_role_read(role).alias("role"), unescape(body).alias("text"))

    blocks = F.split(text, START.replace("|", r"\|"))
    return F.transform(F.slice(blocks, 2, F.size(blocks)), turn)


def read_loss(text: str = "text", loss: str = "loss") -> Column:
    """The texts under the loss mask of a formatted conversation."""
    raw = F.encode(text, "UTF-8")
    return F.transform(
        loss, lambda span: unescape(F.decode(F.substring(raw, span.start + 1, span.length), "UTF-8"))
    )
