"""The stages of the corpus pipeline one after the other; all texts are made up."""

import random

import corpus_pipeline
from tabwright.llm.common import written
from tabwright.session import fresh_dir


def sentences(seed, count):
    made = random.Random(seed)
    words = ["".join(made.choice("aeioumnrstl") for _ in range(made.randint(3, 9))) for _ in range(400)]
    return [" ".join(made.choice(words) for _ in range(12)) + "." for _ in range(count)]


def test_stages_keep_columns_and_take_effect(spark):
    passage = " ".join(sentences(99, 3))
    clean = {n: "\n".join(sentences(n, 8)) for n in range(1, 9)}
    shared = "This very line stands in two of the documents."
    texts = clean | {
        3: clean[3] + "\n" + shared,
        4: clean[4] + "\n" + shared,
        20: clean[1],  # copies: all their lines belong to the first, and one empty text is left
        24: clean[1],
        21: "too short",
        22: "\n".join([*sentences(50, 6), passage]),  # holds a benchmark item
        23: None,
    }
    columns = "doc_id long, text string, Lines string, lines_before int, leaked_id long, kept_id string"
    rows = [(n, t, f"l{n}", n, -n, f"k{n}") for n, t in texts.items()]
    docs = spark.createDataFrame(rows, columns).repartition(3)
    tables = fresh_dir(spark, "test-pipeline")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, written(stage(spark, docs, tables), "test-stage")
        assert docs.columns == before.columns, name
    found = {r.doc_id: r for r in docs.collect()}
    (empty,) = (found.pop(n) for n in (20, 24) if n in found)
    assert empty.text == ""
    assert sorted(found) == list(range(1, 9))
    for n, r in found.items():
        assert (r.Lines, r.lines_before, r.leaked_id, r.kept_id) == (f"l{n}", n, -n, f"k{n}")
        assert r.text == clean[n] + ("\n" + shared if n == 3 else "")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r.doc_id for r in packed.collect()} == {*found, empty.doc_id}
