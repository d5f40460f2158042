"""Phrases against a plain count of every stretch of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm.collocations import added_up, collocations, grouped, pair_counts


def plain_collocations(rows, top, min_count):
    times, total = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                times[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in times.items():
        phrases = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        covered = set()
        for p, a in phrases.items():
            inner = {p[i : i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}
            covered |= {part for part in inner if 100 * a >= 80 * f[part]}
        scored = []
        for p, a in phrases.items():
            if p not in covered:
                cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("chunk_tokens, ranked", [(300, 4), (1_000_000, 1 << 20)])
def test_phrases_equal_a_plain_count(spark, odd, chunk_tokens, ranked):
    made = random.Random(5)
    words = ["New", "york", "a", "É", "b-c", "i", " x"]
    rows = [
        (made.choice(["en", None, "de"]), "".join(made.choice(words) + made.choice([" ", " ", "\t ", ". ", "\n"]) for _ in range(40)))
        for _ in range(60)
    ]
    rows += [(None, None), ("en", ""), ("en", rows[0][1]), ("en", rows[0][1])]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = collocations(docs, top=25, min_count=4, chunk_tokens=chunk_tokens, ranked=ranked)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 25, 4)


def test_no_rows_and_other_column_names(spark, odd, none):
    assert collocations(none, lang="lines").count() == 0
    found = collocations(odd, lang="lines").where("lang = 'long'").collect()
    # only the longest phrase of one repeated word is left
    assert [(r.phrase, r.a, r.n) for r in found] == [("word word word word", 29_997, 30_000)]


def test_tiles_count_every_pair_once():
    made = np.random.default_rng(3)
    left = np.minimum(made.geometric(0.02, 20_000), 700) - 1
    right = np.minimum(made.geometric(0.01, 20_000), 900) - 1
    for side in (8, 64, 1024):
        rows, columns, counts = pair_counts(left, right, side)
        got = dict(zip(zip(rows.tolist(), columns.tolist(), strict=True), counts.tolist(), strict=True))
        assert len(rows) == len(got)
        assert got == Counter(zip(left.tolist(), right.tolist(), strict=True))


def test_phrases_travel_in_few_rows_and_frequent_words_in_several():
    made = np.random.default_rng(4)
    phrases = np.unique(made.geometric(0.001, (50_000, 2)) - 1, axis=0)
    phrases = np.concatenate([phrases, [[0, i] for i in range(20_000, 30_000)], [[-(1 << 62) - 5, 3], [7, -1]]])
    counts = np.arange(1, len(phrases) + 1)
    group, *halves, n = (column.to_pylist() for column in grouped(phrases, counts))
    assert len(group) == len(set(group)) <= 1024
    got, groups_of_first = {}, set()
    for g, low0, high0, low1, high1, times in zip(group, *halves, n, strict=True):
        for a, b, c, d, f in zip(low0, high0, low1, high1, times, strict=True):
            got[(b << 32) + a % (1 << 32), (d << 32) + c % (1 << 32)] = f
            if (a, b) == (0, 0):
                groups_of_first.add(g)
    assert got == dict(zip(map(tuple, phrases.tolist()), counts.tolist(), strict=True))
    assert len(groups_of_first) == 64
    assert all(len(column) == 0 for column in grouped(phrases[:0], counts[:0]))


def test_counts_of_many_chunks_become_one_row_for_each_frequent_phrase():
    made = np.random.default_rng(6)
    expected, batches = Counter(), []
    for _ in range(40):
        phrases = np.unique(made.integers(-3, 9, (200, 3)) * ((1 << 32) + 5), axis=0)
        counts = made.integers(1, 4, len(phrases))
        expected.update(dict(zip(map(tuple, phrases.tolist()), counts.tolist(), strict=True)))
        names = ["group", "low0", "high0", "low1", "high1", "low2", "high2", "n"]
        batches.append(pa.RecordBatch.from_arrays(grouped(phrases, counts), names=names))

    def rows(most):
        return [tuple(row.values()) for batch in added_up(3, 12, most)(iter(batches)) for row in batch.to_pylist()]

    frequent = {phrase: n for phrase, n in expected.items() if n >= 12}
    assert 0 < len(frequent) < len(expected)
    for most in (1_000_000, 4000):  # all at once, and several times over
        assert sorted(rows(most)) == sorted((*phrase, n) for phrase, n in frequent.items())
    parts = Counter()
    for *phrase, n in rows(500):  # too many phrases to hold: nothing is dropped before all is added up
        parts[tuple(phrase)] += n
    assert parts == expected
