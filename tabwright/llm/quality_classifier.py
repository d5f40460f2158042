"""Document quality from a factorisation machine.

A text is described by its distinct words, hashed into slots and weighted by their share of the
text, by statistics of its structure, and by its size. Every pair of features interacts through
the product of two short vectors; the sum over all pairs follows from the sum of the vectors and
the sum of their squares, so scoring takes time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.labelled import labelled_texts, scores_of

#: Slots for words; the statistics follow them.
WORDS = 1 << 15

#: Classes of bytes whose share of a text is a statistic.
CLASSES = ("lower", "upper", "digit", "symbol", "bar", "shout", "stop", "break")


def _byte_classes() -> np.ndarray:
    """The class of every byte, counted from 1; 0 for the others."""
    members = {
        "lower": range(ord("a"), ord("z") + 1),
        "upper": range(ord("A"), ord("Z") + 1),
        "digit": range(ord("0"), ord("9") + 1),
        "symbol": b"#$%&*<>@\\^_{}~=+",
        "bar": b"|",
        "shout": b"!?",
        "stop": b".,;:",
        "break": b"\n",
    }
    table = np.zeros(256, np.uint8)
    for number, name in enumerate(CLASSES, 1):
        table[list(members[name])] = number
    return table


_CLASS_OF = _byte_classes()
STATISTICS = len(CLASSES) + 5
SLOTS = WORDS + STATISTICS


def statistics(data: bytes, n_words: int, n_distinct: int) -> np.ndarray:
    """Structure and size of a text as numbers of about 0 to 1."""
    counts = np.bincount(_CLASS_OF[np.frombuffer(data, np.uint8)], minlength=len(CLASSES) + 1)[1:]
    lines = data.split(b"\n")
    return np.concatenate(
        [
            np.sqrt(counts / max(1, len(data))),
            [
                n_distinct / max(1, n_words),
                len(set(lines)) / len(lines),
                min(1.0, len(data) / max(1, n_words) / 20),
                np.log1p(len(data)) / 16,
                np.log1p(n_words) / 14,
            ],
        ]
    )


class Features:
    """Sparse features of texts; a word's slot is worked out once."""

    def __init__(self, max_words: int = 500_000):
        self.max_words = max_words
        self.slot_of: dict[bytes, int] = {}

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The slots that a text fills, each once, and their values."""
        data = (text or "").encode()
        words = data.lower().split()
        slot_of = self.slot_of
        if len(slot_of) > self.max_words:
            slot_of.clear()
        distinct = set(words)
        for word in distinct.difference(slot_of):
            slot_of[word] = crc32(word) % WORDS
        counts = np.bincount(np.fromiter(map(slot_of.__getitem__, words), np.int64, len(words)), minlength=1)
        slots = np.flatnonzero(counts)
        numbers = statistics(data, len(words), len(distinct))
        return (
            np.concatenate([slots, np.arange(WORDS, SLOTS)]),
            np.concatenate([counts[slots] / max(1, len(words)), numbers]),
        )


@dataclass
class FactorisationMachine:
    """A constant, a weight for each slot, and for each slot a vector by which it interacts."""

    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray):
        """The margin of each text and the sums of its weighted vectors. Texts lie one after the
        other in ``slots``, each from its start, and none is empty."""
        weighted = self.vectors[slots] * values[:, None]
        total = np.add.reduceat(weighted, starts, axis=0)
        squares = np.add.reduceat((weighted**2).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[slots] * values, starts)
        return self.constant + linear + ((total**2).sum(axis=1) - squares) / 2, total

    def score(self, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        slots, values, starts = _joined(found)
        return scores_of(self.sums(slots, values, starts)[0])


def _joined(found: list[tuple[np.ndarray, np.ndarray]]):
    sizes = np.array([len(slots) for slots, _ in found])
    slots, values = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return slots, values, np.cumsum(sizes) - sizes


def train(examples: list[tuple[str, int]], rank: int = 8, rounds: int = 40, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by the logistic loss, with Adam over the whole sample.

    Without examples of both kinds every text gets the share of good ones.
    """
    truth = np.array([label for _, label in examples], np.float64)
    share = truth.mean() if len(truth) else 0.0
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(SLOTS), random.normal(0, 0.05, (SLOTS, rank)))
    if share in (0, 1):
        model.constant, model.vectors = (30.0 if share else -30.0), np.zeros((SLOTS, rank))
        return model
    features = Features()
    slots, values, starts = _joined([features.of(text) for text, _ in examples])
    owner = np.repeat(np.arange(len(truth)), np.diff(np.append(starts, len(slots))))
    state = [np.zeros(1), model.weights, model.vectors]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    for done in range(1, rounds + 1):
        model.constant = float(state[0][0])
        margins, total = model.sums(slots, values, starts)
        error = (scores_of(margins) - truth) / len(truth)
        pull = error[owner] * values
        inner = total[owner] - model.vectors[slots] * values[:, None]
        gradients = [
            np.array([error.sum()]),
            np.bincount(slots, pull, SLOTS) + decay * model.weights,
            np.stack([np.bincount(slots, pull * inner[:, k], SLOTS) for k in range(rank)], axis=1)
            + decay * model.vectors,
        ]
        for x, g, (mean, square) in zip(state, gradients, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x -= 0.1 * (mean / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.99**done)) + 1e-8)
    model.constant = float(state[0][0])
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, block_chars: int = 2_000_000) -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` from 0 to 1, higher for better texts.

    Null texts count as empty, and an empty text is scored like any other; repeated rows give
    repeated results; an empty table gives no rows. Only ``doc_id`` and ``text`` are read. A task
    scores about ``block_chars`` characters, or one text, at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, features = shared.value, Features()
        for batch in batches:
            scores, found, held = [np.zeros(0)], [], 0
            for value in batch.column(1):
                text = value.as_py() or ""
                found.append(features.of(text))
                held += len(text)
                if held >= block_chars:
                    scores.append(machine.score(found))
                    found, held = [], 0
            if found:
                scores.append(machine.score(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores))], names=["doc_id", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, score double")


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = 4000, max_chars: int = 20_000) -> FactorisationMachine:
    """A model from at most ``rows`` labelled texts for which ``learn`` holds."""
    return train(labelled_texts(docs, labels, "quality", learn, rows, max_chars))
