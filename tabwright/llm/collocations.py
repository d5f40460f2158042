"""Phrases whose words keep company more often than their parts explain.

Texts are cut into pieces at punctuation and line breaks, and stretches of documents become chunks
of word ids ranked by frequency. A chunk counts neighbouring ids in square tiles: a well filled
tile is an array that ``numpy.bincount`` addresses directly, the others are sorted coordinates.
Frequent pairs are ranked anew and paired with the next word, and so on for longer phrases. The
counts of all chunks travel as sorted arrays, which compress far better than rows, and are added up
where they meet, so that only frequent phrases become rows. Between lengths, a bitmap of fixed size
tells which shorter phrases are frequent; it may let a rare one through, which the next count drops,
but never loses one.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import arrow_batches, text_of, union_all, written
from tabwright.operators.ordering import top_n_per_group

#: Words are joined by line breaks; counts and word_ids are 64-bit, ids 32-bit integers. Plain bytes
#: take far less memory on their way through Spark than arrays do.
CHUNK = "lang string, words binary, counts binary, word_ids binary, ids binary"

#: A chunk takes 10 to 20 MB. Parquet holds a group of rows in memory, so each chunk is one.
_CHUNKS_A_GROUP = 1

#: Everything that ends a piece becomes a full stop, a tab becomes a space.
_ENDS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")

#: Bits of the frequency bitmap; 2 MB however many phrases there are.
_BITS = 1 << 24


#: Groups in which phrases travel; also the most tasks that can add up their counts.
_GROUPS = 1024

#: Counts of phrases that a task holds at once, up to 160 MB; larger groups are added up in parts.
_HELD = 4_000_000


class _Words(dict):
    """Numbers words from 1 in order of appearance; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_id(lang: str, word: bytes) -> int:
    """The 64-bit hash that stands for a word of a language, as ``_word_id`` computes it."""
    return xxhash.xxh64_intdigest(lang.encode() + b"\n" + word, 42)


def _word_id(lang: str, word: str) -> Column:
    return F.xxhash64(F.concat(F.col(lang).cast("binary"), F.lit(b"\n"), F.col(word)))


def _chunk(lang: str, numbers: _Words, tokens: array) -> pa.RecordBatch:
    """One row: the distinct words by falling frequency and the tokens as their ranks."""
    found = np.frombuffer(tokens, np.int32)
    counts = np.bincount(found, minlength=len(numbers))[1:]
    order = np.argsort(-counts, kind="stable")
    rank = np.full(len(numbers), -1, np.int32)
    rank[order + 1] = np.arange(len(order), dtype=np.int32)
    words = list(numbers)[1:]
    words = [words[i] for i in order]
    hashes = np.array([word_id(lang, w) for w in words], np.uint64)
    row = [lang, b"\n".join(words), counts[order].tobytes(), hashes.tobytes(), rank[found].tobytes()]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[0]], pa.string()), *(pa.array([value], pa.binary()) for value in row[1:])],
        names=["lang", "words", "counts", "word_ids", "ids"],
    )


def _chunks(chunk_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_chunks: dict[str, tuple[_Words, array]] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                numbers, tokens = open_chunks.setdefault(lang.as_py(), (_Words(), array("i")))
                before = len(tokens)
                pieces = text.as_py().lower().translate(_ENDS).replace(b".", b" . ")
                tokens.extend(map(numbers.__getitem__, pieces.split()))
                tokens.append(0)
                held += len(tokens) - before
                if held >= chunk_tokens:
                    yield from (_chunk(key, *chunk) for key, chunk in open_chunks.items())
                    open_chunks, held = {}, 0
        yield from (_chunk(key, *chunk) for key, chunk in open_chunks.items())

    return run


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, words, counts in zip(*batch.columns, strict=True):
            found = np.frombuffer(counts.as_py(), np.int64)
            if len(found):
                columns = [[lang.as_py()] * len(found), pa.array(words.as_py().split(b"\n"), pa.binary()), found]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "word", "f"])


def pair_counts(left: np.ndarray, right: np.ndarray, side: int = 1024) -> tuple[np.ndarray, ...]:
    """The distinct pairs (left[i], right[i]) as two arrays, and how often each occurs.

    Ids are small where words are frequent, so the tiles at the origin are full: those with a
    pair for every eighth cell are counted by direct address, all others as sorted coordinates.
    """
    if not len(left):
        return left, right, np.zeros(0, np.int64)
    across = int(right.max()) // side + 1
    tile = left // side * across + right // side
    dense = np.flatnonzero(np.bincount(tile) >= side * side // 8)
    codes, counts = [], []
    sparse = np.ones(len(left), bool)
    width = across * side
    for t in dense:
        inside = tile == t
        sparse &= ~inside
        cells = np.bincount(left[inside] % side * side + right[inside] % side)
        filled = np.flatnonzero(cells)
        rows, columns = t // across * side + filled // side, t % across * side + filled % side
        codes.append(rows * width + columns)
        counts.append(cells[filled])
    ordered = np.sort(left[sparse] * width + right[sparse])
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    codes.append(ordered[starts])
    counts.append(np.diff(starts, append=len(ordered)))
    code = np.concatenate(codes)
    return code // width, code % width, np.concatenate(counts)


class Ranks:
    """Numbers for words: the ``most`` frequent ones get their rank, which packs well on its way
    through a shuffle, and any other its hash, below zero."""

    def __init__(self, words: DataFrame, most: int):
        best = words.select("id", "f").orderBy(F.desc("f"), "id").limit(most).select("id").toArrow()
        hashes = best["id"].to_numpy().view(np.uint64)
        self.rank = np.argsort(hashes)
        self.hashes = hashes[self.rank]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        other = (hashes | np.uint64(1 << 63)).view(np.int64)
        if not len(self.hashes):
            return other
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, self.rank[place], other)

    def numbered(self, words: DataFrame) -> DataFrame:
        """``words`` with their numbers in place of their hashes in ``id``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers = self(batch["id"].to_numpy().view(np.uint64))
                yield batch.set_column(batch.schema.get_field_index("id"), "id", pa.array(numbers))

        return words.mapInArrow(run, words.schema)


def _bit(phrases: np.ndarray) -> np.ndarray:
    """The bit of each row of word numbers in the bitmap."""
    key = np.zeros(len(phrases), np.uint64)
    for column in phrases.view(np.uint64).T:
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key & np.uint64(_BITS - 1)


class _Seen:
    """Which phrases may be frequent: a bitmap over hashes of their word numbers."""

    def __init__(self, phrases: DataFrame, words: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bit = _bit(batch.column(0).flatten().to_numpy().reshape(-1, words))
                one = np.uint64(1) << (bit & np.uint64(63))
                columns = [(bit >> np.uint64(6)).view(np.int64), one.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["slot", "bits"])

        slots = phrases.select("phrase").mapInArrow(run, "slot long, bits long")
        slots = slots.groupBy("slot").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
        self.bits = np.zeros(_BITS // 64, np.uint64)
        self.bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)

    def __call__(self, phrases: np.ndarray) -> np.ndarray:
        bit = _bit(phrases)
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrase_counts(
    ids: np.ndarray, numbers: np.ndarray, words: int, seen: list[Callable[[np.ndarray], np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``words`` words in a chunk, as rows of word numbers, and their counts.

    ``ids`` holds places in ``numbers``, -1 at the end of a piece. ``seen[k]`` tells which phrases of k + 1 words
    may be frequent; a phrase is counted where both shorter phrases inside it are.
    """
    table = numbers[:, None]
    known = np.append(seen[0](table), False)  # the last entry answers for -1
    word = np.where(known[ids], ids, -1).astype(np.int64)
    symbol = word
    for length in range(2, words + 1):
        at = np.flatnonzero((symbol[:-1] >= 0) & (symbol[1:] >= 0))
        first, last = symbol[at], word[at + length - 1]
        left, right, counts = pair_counts(first, last)
        phrases = np.column_stack([table[left], numbers[right]])
        if length == words:
            return phrases, counts
        frequent = np.flatnonzero(seen[length - 1](phrases))
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")]
        table = phrases[frequent]
        symbol = np.full(len(word), -1, np.int64)
        if len(frequent):
            codes = left[frequent] * len(numbers) + right[frequent]
            order = np.argsort(codes)
            wanted = first * len(numbers) + last
            place = np.minimum(np.searchsorted(codes, wanted, sorter=order), len(codes) - 1)
            found = codes[order[place]] == wanted
            symbol[at[found]] = order[place[found]]
    raise ValueError("phrases have at least two words")


def grouped(phrases: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
    """The phrases of a chunk in at most ``_GROUPS`` rows: the group, then as arrays the lower and the upper 32
    bits of each word's number and the counts, sorted by phrase.

    Phrases with one first word share a group, where they compress best. Those of the most frequent
    words are dealt over several groups by their second word, so that no task gets all of them.
    """
    first, second = phrases[:, 0], phrases[:, 1]
    parts = np.where((first >= 0) & (first < 64), 64 // (first % 64 + 1), 1)
    group = (first % _GROUPS + second % parts * 17) % _GROUPS
    order = np.lexsort([*phrases.T[::-1], group])
    group = group[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    offsets = pa.array(np.append(starts, len(group)), pa.int32())
    words = phrases[order].T
    lists = [*(half for word in words for half in (word, word >> 32)), counts[order]]
    return [
        pa.array(group[starts]),
        *(pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in lists),
    ]


def added_up(
    words: int, min_count: int, most: int = _HELD
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that adds up the rows of one group, as ``grouped`` makes them: the phrases found at
    least ``min_count`` times as word numbers ``w0``, ``w1`` and so on, and their counts ``n``.

    A group with more than ``most`` different phrases gives all of them, in parts still to be added up.
    """
    names = [f"w{i}" for i in range(words)]

    def unpacked(batch: pa.RecordBatch) -> pa.Table:
        values = lambda column: batch[column].flatten().to_numpy().astype(np.int64)
        numbers = [values(f"high{i}") << 32 | values(f"low{i}") & 0xFFFFFFFF for i in range(words)]
        return pa.table([*numbers, values("n")], names=[*names, "n"])

    def summed(parts: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(parts).group_by(names, use_threads=False).aggregate([("n", "sum")])
        return sums.select([*names, "n_sum"]).rename_columns([*names, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, whole = [], True
        for batch in batches:
            held.append(unpacked(batch))
            if sum(map(len, held)) > most:
                held = [summed(held)]
                if len(held[0]) > most // 2:
                    yield from held[0].to_batches()
                    held, whole = [], False
        if held:
            sums = summed(held)
            yield from (sums.filter(pc.field("n") >= min_count) if whole else sums).to_batches()

    return run


def _counted(chunks: DataFrame, words: int, ranks: Ranks, seen: list[_Seen], min_count: int) -> DataFrame:
    """``phrase`` (its word numbers) and ``f`` of all phrases of a length found often enough."""
    halves = [f"{half}{i}" for i in range(words) for half in ("low", "high")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, ids in zip(*batch.columns, strict=True):
                numbers = ranks(np.frombuffer(hashes.as_py(), np.uint64))
                found = phrase_counts(np.frombuffer(ids.as_py(), np.int32), numbers, words, seen)
                yield pa.RecordBatch.from_arrays(grouped(*found), names=["group", *halves, "n"])

    schema = ", ".join(["group long", *(f"{c} array<int>" for c in [*halves, "n"])])
    rows = chunks.select("word_ids", "ids").mapInArrow(run, schema)
    names = [f"w{i}" for i in range(words)]
    sums = rows.groupBy("group").applyInArrow(added_up(words, min_count), ", ".join(f"{c} long" for c in [*names, "n"]))
    found = sums.groupBy(*names).agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
    return written(found.select(F.array(*names).alias("phrase"), "f"), "phrases")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: how often both parts occur, and the score."""
    part = lambda side: counts.select(F.col("phrase").alias(side), F.col("f").alias(side[0]))
    size = F.size("phrase")
    cuts = (
        phrases.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
        .withColumn("left", F.slice("phrase", F.lit(1), F.col("k")))
        .withColumn("right", F.slice("phrase", F.col("k") + 1, size - F.col("k")))
        .join(part("left"), "left")
        .join(part("right"), "right")
    )
    score = F.expr("cast(2000000 as decimal(38,0)) * a div (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "a", "l", "r"))
    return cuts.groupBy("phrase").agg(weakest.alias("cut")).select("phrase", "cut.*").drop("k")


def _covering(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, how often the most frequent of those occurs."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), n ->"
        " transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))"
    )
    longer = phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), "f")
    return longer.groupBy("phrase").agg(F.max("f").alias("longer"))


def collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 30,
    longest: int = 4,
    covered_percent: int = 80,
    chunk_tokens: int = 2_000_000,
    ranked: int = 1 << 20,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase (of two to ``longest`` words, at least ``min_count`` times), ``l`` and
    ``r`` the parts at its weakest cut, ``n`` all words of the language. The score is two million
    times ``a`` over ``l + r``, rounded down. A phrase that a longer one covers in at least
    ``covered_percent`` of its occurrences is left out. A-Z count as a-z. Null texts are empty, a
    null language is ``und``, repeated rows count each time, ties go to the more frequent and then
    the smaller phrase, an empty table gives no rows. Only the two named columns are read.
    """
    rows = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
        text_of(text).cast("binary").alias("text"),
    )
    groups = {"parquet.block.row.count.limit": _CHUNKS_A_GROUP}
    with arrow_batches(docs.sparkSession, "4m"):
        chunks = written(rows.mapInArrow(_chunks(chunk_tokens), CHUNK), "phrase-chunks", **groups)
        counted = chunks.select("lang", "words", "counts").mapInArrow(_word_counts, "lang string, word binary, f long")
        words = written(counted.groupBy("lang", "word").agg(F.sum("f").alias("f")), "words")
        totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
        known = words.where(F.col("f") >= min_count).withColumn("id", _word_id("lang", "word"))
        ranks = Ranks(known, ranked)
        known = written(ranks.numbered(known), "words")

        levels = [known.select(F.array("id").alias("phrase"), "f")]
        seen: list[_Seen] = []
        for length in range(2, longest + 1):
            seen.append(_Seen(levels[-1], length - 1))
            levels.append(_counted(chunks, length, ranks, seen, min_count))
    phrases = union_all(levels[1:])
    covered = F.col("longer") * F.lit(100).cast("decimal(38,0)") >= F.col("a") * covered_percent
    best = (
        _scored(phrases, union_all(levels))
        .join(_covering(phrases), "phrase", "left")
        .where(~F.coalesce(covered, F.lit(False)))
        .drop("longer")
    )
    spelled = (
        best.select("*", F.posexplode("phrase").alias("place", "id"))
        .join(known.select("id", "lang", "word"), "id")
        .groupBy("phrase", "a", "l", "r", "score")
        .agg(
            F.first("lang").alias("lang"),
            F.sort_array(F.collect_list(F.struct("place", F.col("word").cast("string").alias("word")))).alias("words"),
        )
        .withColumn("phrase", F.array_join("words.word", " "))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return (
        top_n_per_group(spelled, ["lang"], order, top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
    )
