"""Labelled texts from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int, max_chars: int
) -> list[tuple[str, int]]:
    """At most ``rows`` texts with their label (0 or 1), the same ones on every run.

    Taken evenly over the ids of ``labels`` for which ``learn`` holds. Rows without a label are
    left out, and so are texts over ``max_chars``, so the sample fits the driver. An id labelled
    both ways counts as 1.
    """
    chosen = (
        labels.where(learn & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    return [(row["text"], int(row["label"])) for row in sorted(found, key=lambda r: (r["doc_id"], r["text"]))]


def scores_of(margins, positive: float = 1.0):
    """The logistic function, safe for large margins."""
    import numpy as np

    return positive / (1.0 + np.exp(-np.clip(margins, -30, 30)))
