"""Learned scores on held-out documents, and the chain's marginals against enumeration."""

from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm import quality_classifier, toxicity
from tabwright.llm.chain import Chain
from tabwright.llm.common import id_fold


def test_marginals_equal_the_sum_over_all_labellings():
    made = np.random.default_rng(1)
    for sizes in ([1], [3, 1, 4], [5, 5, 2]):
        starts = np.cumsum(sizes) - sizes
        emission, first = made.normal(size=sum(sizes)) * 2, np.isin(np.arange(sum(sizes)), starts)
        chain = Chain(made.normal(size=2), made.normal(size=(2, 2)))
        found, _ = chain.marginals(emission, first)
        for start, size in zip(starts, sizes, strict=True):
            total, ones = 0.0, np.zeros(size)
            for states in product((0, 1), repeat=size):
                score = chain.start[states[0]] + np.dot(states, emission[start : start + size])
                score += sum(chain.step[a, b] for a, b in zip(states, states[1:], strict=False))
                total += np.exp(score)
                ones += np.exp(score) * np.array(states)
            assert np.allclose(ones / total, found[start : start + size])


@pytest.mark.parametrize(
    ("label", "fit", "score", "least"),
    [
        ("toxic", toxicity.fit_toxicity, toxicity.score_toxicity, 0.95),
        ("quality", quality_classifier.fit_quality, quality_classifier.score_quality, 0.95),
    ],
)
def test_held_out_accuracy(spark, data_root, odd, none, label, fit, score, least):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = fit(docs, labels, ~held_out, rows=2000)
    judged = score(docs.where(held_out), model).join(labels, "doc_id")
    right = F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))
    assert judged.agg(right).first()[0] >= least
    scores = [r.score for r in score(odd, model).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)
    assert score(none, model).count() == 0
    unlabelled = fit(docs, labels.limit(0), ~held_out)
    assert score(odd, unlabelled).where("score between 0 and 1").count() == odd.count()


def test_spans_give_the_offsets_of_toxic_words(spark):
    # insults made up for the test
    clean = [(f"plain words number {i} about nothing", 0) for i in range(60)]
    rude = [(f"you utter blarghead {i} go away", 1) for i in range(20)]
    model = toxicity.train(clean + rude)
    text = "Well, what a blarghead he is"
    row = toxicity.score_toxicity(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert row.score > 0.5
    assert any("blarghead" in text[s.start : s.end] for s in row.spans)


def test_words_get_their_features_together():
    odd = ["", "a", "(abc)", "straße!", "12", "日本語日本語日本", "e\u0301te", "x_y"]

    def slots(token):
        own = [1 + crc32(s.encode()) % (toxicity.SLOTS - 1) for s in toxicity.spellings(token)]
        word = (toxicity.spellings(token) or ["$"])[0][:-1]
        around = [1 + crc32((side + word).encode()) % (toxicity.SLOTS - 1) for side in "<>"]
        return own + [0] * (toxicity.WIDTH - len(own)) + around

    assert toxicity._slots(odd).tolist() == [slots(t) for t in odd]
    texts = [[f"w{i}x" for i in range(12_000)], odd, [], odd]
    found, rows = toxicity.Tokens().features(texts)
    assert found[rows].tolist() == [slots(t) for text in texts for t in text]
