"""Toxic spans and document scores from a linear-chain conditional random field.

Texts are labelled as a whole, so the tokens to learn from are labelled first: in toxic texts,
words whose spelling or beginning is found almost only there. The field learns from them which
words, beginnings and neighbours mark a toxic span. Its marginals give the spans, and their sum
over a text, calibrated on the labels, the text's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.chain import Chain
from tabwright.llm.labelled import labelled_texts, scores_of

SCORED = "doc_id long, score double, spans array<struct<start:int,end:int,probability:double>>"

#: Weights are shared by features that hash to the same of these slots.
SLOTS = 1 << 18
#: Beginnings of words, in characters.
BEGINNINGS = range(3, 8)
#: Features of a token: its word, its beginnings, and the words around it.
WIDTH = 1 + len(BEGINNINGS)

_EDGE = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def _word(token: str) -> str:
    """A token without the marks around it."""
    return token if token.isalpha() else _EDGE.sub("", token)


def spellings(token: str) -> list[str]:
    """A word without the marks around it, and its beginnings."""
    word = _word(token)
    return [word + "$", *(word[:n] for n in BEGINNINGS if n <= len(word))] if word else []


def _slots(tokens: list[str]) -> np.ndarray:
    """A row for each token: where the features of its :func:`spellings` lie, with the empty slot 0
    for those it does not have; then those by which it counts for the next token and for the one before."""
    words = [_word(token) for token in tokens]
    whole = [word.encode() for word in words]
    columns = [
        [crc32(word + b"$") for word in whole],
        *([crc32(word[:n].encode()) for word in words] for n in BEGINNINGS),
        *([crc32(side + word) for word in whole] for side in (b"<", b">")),
    ]
    found = 1 + np.array(columns, np.int64).T % (SLOTS - 1)
    missing = np.array([len(word) for word in words], np.int64)[:, None] < [1, *BEGINNINGS]
    found[:, :WIDTH][missing] = 0
    return found


@dataclass
class SpanModel:
    """Weights of the features, the chain, and the calibration of a text's evidence."""

    weights: np.ndarray
    chain: Chain
    slope: float
    offset: float

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return scores_of(self.slope * np.log(evidence + 1e-4) + self.offset)


class Tokens:
    """Feature slots of tokens, worked out once for each distinct one."""

    def __init__(self, max_words: int = 400_000):
        self.max_words = max_words
        self.places: dict[str, int] = {}
        self.slots = np.zeros((1 << 12, WIDTH + 2), np.int32)

    def features(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct tokens' slots by row, and the row of every token in order."""
        places = self.places
        if len(places) > self.max_words:
            places.clear()
        new = list(set().union(*texts).difference(places))
        while len(places) + len(new) > len(self.slots):
            self.slots = np.concatenate([self.slots, np.zeros_like(self.slots)])
        for at in range(0, len(new), 10_000):  # few at a time, so that little is held beside the slots
            some, known = new[at : at + 10_000], len(places)
            self.slots[known : known + len(some)] = _slots(some)
            places.update(zip(some, range(known, known + len(some)), strict=True))
        rows = [places[token] for text in texts for token in text]
        return self.slots[: len(places)], np.array(rows, np.int64)


def _neighbours(values_before, values_after, first: np.ndarray) -> np.ndarray:
    """What each token gets from the one before it and the one after it in its text."""
    got = np.zeros(len(first))
    got[1:] += np.where(first[1:], 0.0, values_before[:-1])
    got[:-1] += np.where(first[1:], 0.0, values_after[1:])
    return got


def _firsts(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts in the chain, and the marks of the first tokens."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    first = np.zeros(int(sizes.sum()), bool)
    first[starts[sizes > 0]] = True
    return starts, first


def _evidence(probability: np.ndarray, texts: list[list[str]], starts: np.ndarray) -> np.ndarray:
    """For each text, minus the logarithm of the chance that no token is toxic, were they
    independent; zero for a text without tokens."""
    totals = np.append(0.0, np.cumsum(-np.log1p(-np.clip(probability, 0, 1 - 1e-9))))
    return np.maximum(0.0, totals[starts + [len(t) for t in texts]] - totals[starts])


def token_labels(texts: list[list[str]], toxic: list[int]) -> list[np.ndarray]:
    """Marks the tokens of toxic texts whose word or beginning is found almost only there."""
    seen = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        seen[label].update({s for token in set(text) for s in spellings(token)})
    n_toxic = max(1, sum(toxic))
    ratio = max(1, len(toxic) - n_toxic) / n_toxic
    least = max(2, n_toxic // 100)
    markers = {s for s, n in seen[1].items() if n >= least and n * ratio > 20 * (seen[0][s] + 0.5)}
    return [
        np.array([bool(label) and not markers.isdisjoint(spellings(t)) for t in text], bool)
        for text, label in zip(texts, toxic, strict=True)
    ]


def train(examples: list[tuple[str, int]], held_back: int = 4) -> SpanModel:
    """Fit the field, and calibrate it on every ``held_back``-th text, which it was not fitted to.

    Copies of a text are on one side. Where the sample is too small for toxic and clean texts on both
    sides, all texts serve both ends. Without toxic and clean examples the model scores
    every text with the share of toxic ones.
    """
    share = sum(label for _, label in examples) / max(1, len(examples))
    if share in (0, 1):
        return SpanModel(np.zeros(SLOTS), Chain(), 0.0, 30.0 if share else -30.0)
    distinct = sorted(set(examples), key=lambda e: (e[1], crc32(e[0].encode()), e[0]))
    chosen = {text for text, _ in distinct[::held_back]}
    judged = [e for e in examples if e[0] in chosen]
    learned = [e for e in examples if e[0] not in chosen]
    if any(len({label for _, label in side}) < 2 for side in (judged, learned)):
        judged = learned = examples
    tokens = Tokens()
    words = lambda side: [text.lower().split() for text, _ in side]
    model = _fit(words(learned), [label for _, label in learned], tokens)
    texts = words(judged)
    blocks = [texts[i : i + 200] for i in range(0, len(texts), 200)]
    evidence = np.concatenate([_judge(model, tokens, block)[0] for block in blocks])
    model.slope, model.offset = _calibrate(np.log(evidence + 1e-4), np.array([label for _, label in judged]))
    return model


def _fit(texts: list[list[str]], toxic: list[int], tokens: Tokens, rounds: int = 40, decay: float = 1e-6) -> SpanModel:
    """The field that fits best by its likelihood (Adam over the whole sample), not calibrated.
    Clean texts beyond three for each toxic one are left out."""
    labels = token_labels(texts, toxic)
    clean = [i for i, label in enumerate(toxic) if not label][: 3 * sum(toxic)]
    used = sorted(clean + [i for i, label in enumerate(toxic) if label])
    chosen = [texts[i] for i in used]
    slots, rows = tokens.features(chosen)
    target = np.concatenate([labels[i] for i in used])
    _, first = _firsts(chosen)
    state = [np.zeros(SLOTS), np.zeros(2), np.zeros((2, 2))]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    before = np.append(False, target[:-1])
    inner = ~first
    observed = np.array([[np.sum(inner & (before == i) & (target == j)) for j in (0, 1)] for i in (0, 1)])
    n = len(target)
    for done in range(1, rounds + 1):
        weights, start, step = state
        by_word = weights[slots]
        emission = by_word[:, :WIDTH].sum(axis=1)[rows]
        emission += _neighbours(by_word[rows, WIDTH], by_word[rows, WIDTH + 1], first)
        p, pairs = Chain(start, step).marginals(emission, first)
        error = p - target
        own = np.bincount(rows, error, len(slots))
        after = np.append(np.where(first[1:], 0.0, error[1:]), 0.0)
        ahead = np.append(0.0, np.where(first[1:], 0.0, error[:-1]))
        slopes = np.bincount(slots[:, :WIDTH].ravel(), np.repeat(own, WIDTH), SLOTS)
        for column, part in ((WIDTH, after), (WIDTH + 1, ahead)):
            slopes += np.bincount(slots[:, column], np.bincount(rows, part, len(slots)), SLOTS)
        slopes[0] = 0.0
        start_slope = np.array([np.sum((1 - p)[first] - ~target[first]), np.sum(error[first])])
        gradients = [
            slopes / n + decay * weights,
            start_slope / n,
            (pairs[:, :, inner].sum(axis=2) - observed) / n,
        ]
        for x, g, (mean, square) in zip(state, gradients, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x -= 0.2 * (mean / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.99**done)) + 1e-9)
        state[0][0] = 0.0
    return SpanModel(state[0], Chain(state[1], state[2]), 1.0, 0.0)


def _calibrate(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through ``y``, by damped Newton steps."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = scores_of(design @ found)
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        found -= np.clip(np.linalg.solve(curve, design.T @ (p - y) + 1e-2 * found), -2, 2)
    return float(found[0]), float(found[1])


def _judge(model: SpanModel, tokens: Tokens, texts: list[list[str]]):
    """The evidence of each text, the probability of every token, and the texts' starts."""
    slots, rows = tokens.features(texts)
    starts, first = _firsts(texts)
    if not len(rows):
        return np.zeros(len(texts)), np.zeros(0), starts
    distinct, rows = np.unique(rows, return_inverse=True)
    by_word = model.weights[slots[distinct]]
    emission = by_word[:, :WIDTH].sum(axis=1)[rows]
    emission += _neighbours(by_word[rows, WIDTH], by_word[rows, WIDTH + 1], first)
    probability, _ = model.chain.marginals(emission, first)
    return _evidence(probability, texts, starts), probability, starts


def _spans(text: str, probability: np.ndarray, threshold: float) -> list[dict]:
    """Runs of toxic tokens as character offsets in the text."""
    spans: list[dict] = []
    last = -2
    for i, (token, p) in enumerate(zip(re.finditer(r"\S+", text), probability.tolist(), strict=False)):
        if p < threshold:
            continue
        if i == last + 1:
            spans[-1]["end"], spans[-1]["probability"] = token.end(), max(p, spans[-1]["probability"])
        else:
            spans.append({"start": token.start(), "end": token.end(), "probability": p})
        last = i
    return spans


def score_toxicity(docs: DataFrame, model: SpanModel, threshold: float = 0.5, block_tokens: int = 100_000) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` from 0 to 1, and the toxic ``spans``.

    A span is a run of tokens with a marginal of at least ``threshold``, given by its character
    offsets and highest marginal. Null and empty texts have no spans and the score of no
    evidence; repeated rows give repeated results; an empty table gives no rows. Only ``doc_id``
    and ``text`` are read. A task judges about ``block_tokens`` tokens, or one text, at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, tokens = shared.value, Tokens()

        def judged(ids: list, texts: list[str], split: list[list[str]]) -> pa.RecordBatch:
            evidence, probability, starts = _judge(fitted, tokens, split)
            toxic = np.append(0, np.cumsum(probability >= threshold))
            spans = []
            for text, words, start in zip(texts, split, starts, strict=True):
                end = start + len(words)
                found = toxic[end] > toxic[start]
                spans.append(_spans(text, probability[start:end], threshold) if found else [])
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(fitted.score(evidence)), pa.array(spans, spans_type)],
                names=["doc_id", "score", "spans"],
            )

        for batch in batches:
            ids, texts, split, held = [], [], [], 0
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py() or ""
                ids.append(doc)
                texts.append(text)
                split.append(text.lower().split())
                held += len(split[-1])
                if held >= block_tokens:
                    yield judged(ids, texts, split)
                    ids, texts, split, held = [], [], [], 0
            if ids:
                yield judged(ids, texts, split)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, SCORED)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = 4000, max_chars: int = 20_000) -> SpanModel:
    """A model from at most ``rows`` labelled texts for which ``learn`` holds."""
    return train(labelled_texts(docs, labels, "toxic", learn, rows, max_chars))
