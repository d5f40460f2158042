"""Quality rules, repeated lines, near duplicates and benchmark passages against plain versions."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm import decontamination, line_dedup, quality_rules, simhash
from tabwright.llm.components import components
from tabwright.llm.edit_match import PassageFinder, RewordedPassageFinder, _positions, best_end
from tabwright.llm.hamming import linked_groups


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    full = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(full) - len(set(full)), len(covered)


def test_rule_counts_equal_plain_ones(spark, odd):
    made = random.Random(2)
    texts = ["".join(made.choice("ab| \n$") for _ in range(made.randint(0, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd.select("text"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality_rules.measure(docs).collect():
        assert tuple(row.quality[f] for f in fields) == plain_counts(row.text or "")


def test_cleaning_drops_failing_lines_and_lost_documents(spark, odd, none):
    good = "\n".join(" ".join(f"word{i}{j}" for j in range(12)) for i in range(5))
    menu = "Home | News | About | Contact"
    noise = " ".join(f"junk{i}$$$ &&&" for i in range(60))
    rows = [(1, f"{menu}\n{good}\nAll rights reserved."), (2, noise), (3, "too short")]
    kept = quality_rules.clean_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in kept.collect()] == [(1, good)]
    assert quality_rules.clean_documents(odd).columns == odd.columns
    assert quality_rules.clean_documents(none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_kept_lines_equal_their_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}/documents.parquet"
    got = line_dedup.without_repeated_lines(spark.read.parquet(path)).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256)
    )
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    assert sorted(map(tuple, got.collect())) == sorted(con.sql(line_dedup.KEPT_LINES_SQL).fetchall())


def test_odd_rows_lose_lines_held_before(odd, none):
    kept = {(r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(odd).collect()}
    assert (None, "a row without an id\nThe first line of all.") in kept
    assert {(1, "A second line here."), (2, "something else entirely"), (3, ""), (4, ""), (5, " \n\t\n ")} <= kept
    assert line_dedup.drop_repeated_lines(odd).count() == odd.count()
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_runs_merge_and_still_know_every_line(spark):
    index = line_dedup.LineIndex(spark, runs_per_level=1, buckets=2)
    for start in range(0, 50, 10):
        lines = spark.range(start, start + 15).select(
            F.col("id").alias("high"), F.col("id").alias("low"), F.lit(start).cast("long").alias("owner")
        )
        new = {r.high for r in index.add(index.new_lines(lines)).collect()}
        assert new == set(range(start + (5 if start else 0), start + 15))
    assert [len(level) for level in index.levels] == [1, 0, 1] or sum(map(len, index.levels)) < 5
    index.forget()


def sets_of(pairs):
    sets = defaultdict(set)
    for member, name in pairs:
        sets[name].add(member)
    return sorted(map(sorted, sets.values()))


def plain_sets(codes, radius):
    name = {c: c for c in codes}
    for _ in codes:
        for a in codes:
            name[a] = min(name[b] for b in codes if (a ^ b).bit_count() <= radius)
    return sets_of(name.items())


def test_index_finds_the_sets_of_a_full_comparison():
    made = np.random.default_rng(3)
    for trial in range(40):
        base = made.integers(0, 2**63, 1 + trial // 8, dtype=np.uint64)
        codes = base[made.integers(0, len(base), 60)]
        for _ in range(trial % 4):
            codes = codes ^ (np.uint64(1) << made.integers(0, 64, 60).astype(np.uint64))
        codes = np.unique(codes)
        a, b = linked_groups(np.zeros(len(codes), np.int64), codes, 3)
        name = {int(c): int(c) for c in codes} | dict(zip(a.tolist(), b.tolist(), strict=True))
        assert sets_of(name.items()) == plain_sets([int(c) for c in codes], 3)


def test_components_of_a_long_path(spark):
    order = list(range(40))
    random.Random(4).shuffle(order)
    links = [*zip(order, order[1:], strict=False), (100, 101), (101, 101)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {n: 0 for n in order} | {100: 100, 101: 100}


def test_near_duplicates_share_the_smallest_id(spark, odd, none):
    words = [f"w{i}" for i in range(400)]
    rows = [(5, " ".join(words)), (9, " ".join([*words, "more"])), (2, " ".join(reversed(words))), (7, None), (8, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {5: 5, 9: 5, 2: 2, 7: 7, 8: 7}
    assert {r.doc_id for r in simhash.keep_one(docs).collect()} == {5, 2, 7}
    assert simhash.near_duplicates(odd).count() == odd.count()
    assert simhash.keep_one(odd).columns == odd.columns
    assert simhash.keep_one(none).count() == 0


def table_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_equals_the_full_table():
    made = random.Random(5)
    for _ in range(500):
        pattern = "".join(made.choice("abc") for _ in range(made.randint(1, 12)))
        text = "".join(made.choice("abc") for _ in range(made.randint(0, 25)))
        assert best_end(_positions(pattern), len(pattern), text)[0] == table_distance(pattern, text)


def test_every_passage_within_the_budget_is_found():
    made = random.Random(6)
    for _ in range(300):
        passage = "".join(made.choice("abcd ") for _ in range(60))
        edited = list(passage)
        for _ in range(made.randint(0, 6)):
            at = made.randrange(len(edited))
            edited[at : at + 1] = made.choice([[], ["x"], [edited[at], "y"]])
        before = "".join(made.choice("abcd ") for _ in range(made.randint(0, 90)))
        text = before + "".join(edited) + before[::-1]
        found = PassageFinder({0: passage}, 0.1).find(text)
        assert found and found[0].distance <= 6


def test_passages_with_one_changed_word_are_found():
    passage = "which of these rivers made up for the test flows to the sea"
    words = passage.split()
    finder = RewordedPassageFinder({0: passage}, 0.06)
    for i in range(len(words)):
        for new in (["extraordinarily"], [], ["extraordinarily", words[i]]):
            reworded = " ".join(words[:i] + new + words[i + 1 :])
            for text in (reworded, f"before it {reworded} after it"):
                (match,) = finder.find(text)
                assert match.distance <= 16
                assert match.distance == table_distance(passage, text[match.start : match.end])
    clean = [
        " ".join(words[:7]),
        " ".join(words[7:]),
        passage.replace("rivers", "mountains").replace("flows", "belongs"),
        " ".join(words[7:] + words[:7]),
        "which of these rivers made up for the most part of the border",
    ]
    assert [finder.find(text) for text in clean] == [[]] * len(clean)


def test_leaking_documents_go_and_others_stay(spark, odd, none):
    item = "A question of some length, made up for this test, with an answer that nobody knows."
    items = spark.createDataFrame([(1, item), (2, "short"), (3, None)], "item_id long, text string")
    rows = [(1, f"Before. {item.upper()} After."), (2, f"x {item.replace('some', 'same')}"), (3, item[:40]), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    leaks = {(r.doc_id, r.item_id, r.distance) for r in decontamination.find_leaks(docs, items).collect()}
    assert leaks == {(1, 1, 0), (2, 1, 1)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {3, 4}
    assert decontamination.without_leaks(odd, items).count() == odd.count()
    assert decontamination.without_leaks(odd, items.limit(0)).count() == odd.count()
    assert decontamination.find_leaks(none, items).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    # questions and documents made up for this test
    asked = [(1, "Who wrote it?"), (2, "who wrote it"), (3, "\u8c01\u5199\u7684"), (4, "?!"), (5, "cafe"), (6, "")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    rows = [(1, "So: who wrote\nit?"), (2, "Who wrote items?"), (3, "\u4e66\u662f\u8c01\u5199\u7684\u5462"), (4, "cafe\u0301s ?!"), (5, "(Cafe).")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    leaks = decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.distance, r.passage) for r in leaks) == [
        (1, 1, 0, "who wrote it"),
        (1, 2, 0, "who wrote it"),
        (3, 3, 0, "\u8c01\u5199\u7684"),
        (5, 5, 0, "cafe"),
    ]
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {2, 4}


def test_a_short_item_is_found_with_a_changed_letter(spark):
    # questions and documents made up for this test
    item = "who wrote the first long poem"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [
        (1, "So who wrote the furst long poem?"),
        (2, "who wrote the first long poems"),
        (3, "He who wrote the first long poem, then who wrote the first longer poem"),
        (4, "who wrote the last long poem"),
        (5, "somewho wrote the first long poem"),
        (6, "who wrote the first longpoem"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    leaks = decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.distance, r.passage) for r in leaks) == [
        (1, 1, "who wrote the furst long poem"),
        (2, 1, "who wrote the first long poems"),
        (3, 0, item),
        (6, 1, "who wrote the first longpoem"),
    ]


def test_a_replaced_word_may_be_of_any_length():
    # a passage made up for this test
    words = "the old mill by the river was sold to a baker last spring".split()
    finder = RewordedPassageFinder({0: " ".join(words)}, 0.06)
    for size in (10, 80, 400, 5000):
        for place in range(len(words)):
            text = " ".join(["before", *words[:place], "x" * size, *words[place + 1 :], "after"])
            assert [m.item for m in finder.find(text)] == [0], (size, place)
    assert not finder.find(" ".join([*words[:3], "x" * 80, *words[4:8], "y" * 80, *words[9:]]))


def test_distance_to_a_whole_text_equals_the_table():
    made = random.Random(4)
    for _ in range(200):
        a, b = ("".join(made.choices("ab c", k=made.randint(1, 9))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert best_end(_positions(a), len(a), b, whole=True)[0] == row[-1]
