"""Ids, counts, windows and files against the tokenizer library."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabwright.llm.huffman import Code, code_lengths
from tabwright.llm.packing import checksum, pack
from tabwright.llm.token_counts import count_tokens
from tabwright.llm.token_files import read_token_files, write_token_files
from tabwright.llm.tokens import Encoder, encoded, tokenizer_path
from tabwright.session import fresh_dir


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_librarys_for_any_white_space(library):
    encode = Encoder(tokenizer_path("byte_bpe_50k.json"), max_pieces=500)
    made = random.Random(1)
    texts = ["".join(made.choice("ab1,'s  \n\té ") for _ in range(made.randint(0, 16))) for _ in range(4000)]
    for text in [*texts, None, "it's a<|endoftext|> b", "  ", "x.\nY z,\nw", "a\x01b\nc", "a \nb", "\nb\n"]:
        assert np.frombuffer(encode(text), np.uint32).tolist() == library(text), repr(text)


def test_many_lines_without_spaces_are_encoded_and_not_kept(library):
    encode = Encoder(tokenizer_path("byte_bpe_50k.json"))
    lines = [f"word{i % 700}" for i in range(5000)]
    for text in ["\n".join(lines), "a " + "\n".join(lines), "\n".join(["\u8a9e\u6587\u3002" * 50] * 1200), "x" * 5000 + "!"]:
        assert np.frombuffer(encode(text), np.uint32).tolist() == library(text)
    assert sum(map(len, [*encode.plain, *encode.spaced])) < 10_000


def test_texts_encoded_together_equal_the_librarys(library, monkeypatch):
    made = random.Random(2)
    texts = ["".join(made.choice("ab1,'s  \n\té\xa0 ") for _ in range(made.randint(0, 16))) for _ in range(4000)]
    texts += [None, "", "a<|endoftext|> b", "a\x01b\nc", "\nb\n", "one two,\nthree. éé two!", "long " * 200]
    for together in (100, 1_000_000):
        monkeypatch.setattr("tabwright.llm.tokens._TOGETHER", together)
        got = [ids.tolist() for ids in encoded(texts, tokenizer_path("byte_bpe_50k.json"))]
        assert got == [library(text) for text in texts]
    assert not list(encoded([], tokenizer_path("byte_bpe_50k.json")))


def test_new_words_are_merged_many_in_a_call(library):
    encode = Encoder(tokenizer_path("byte_bpe_50k.json"), max_pieces=3000)
    calls, merges = [], encode.spaced.merges

    class Counted:
        def tokenize(self, piece):
            calls.append(piece)
            return merges.tokenize(piece)

    encode.spaced.merges = Counted()
    letters = "abcdefghij"
    words = [a + b + c + "é" * (a == b) for a in letters for b in letters for c in letters]
    for _ in range(3):
        texts = ["x " + " ".join(words[i::10]) + "." for i in range(10)]
        assert [ids.tolist() for ids in encode.many(texts)] == [library(text) for text in texts]
    assert len(calls) < len(words) / 20


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_encode_whole_texts(name):
    path = tokenizer_path(name)
    if name.endswith(".json"):
        want = Tokenizer.from_file(path).encode("Two  Words,", add_special_tokens=False).ids
    else:
        import sentencepiece

        want = sentencepiece.SentencePieceProcessor(model_file=path).encode("Two  Words,")
    assert np.frombuffer(Encoder(path)("Two  Words,"), np.uint32).tolist() == want
    assert [ids.tolist() for ids in encoded(["Two  Words,", None], path)] == [want, []]


def test_windows_hold_every_id_once_without_gaps(odd, none, library):
    rows = pack(odd, window=64, block_tokens=500).withColumn("crc", checksum()).collect()
    wanted = Counter((r.doc_id, tuple(library(r.text)) + (1,)) for r in odd.collect())
    windows, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.token_ids, np.uint32)
        assert len(ids) == r.length <= 64 and r.crc == zlib.crc32(ids.tobytes())
        windows[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, tuple(ids.tolist())))
    for window in windows.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end
            end += length
        assert end <= 64
    for (doc, ids), n in wanted.items():
        got = sorted(pieces[doc, len(ids)])
        assert [x for _, part in got[::n] for x in part] == list(ids)
    assert pack(none).count() == 0


def test_counts_are_stored_once_per_content(spark, odd, none, library):
    cache = fresh_dir(spark, "test-cache")
    wanted = Counter((r.doc_id, len((r.text or "").encode()), len(library(r.text))) for r in odd.collect())
    for _ in range(2):
        assert Counter(map(tuple, count_tokens(odd, cache).collect())) == wanted
        assert spark.read.parquet(cache).count() == len({r.text or "" for r in odd.collect()})
    assert count_tokens(none, cache).count() == 0


def test_files_give_back_all_documents_in_order(spark, odd, none, library):
    for docs in (odd, none):
        path = fresh_dir(spark, "test-files")
        write_token_files(docs, path, block_tokens=50)
        rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
        assert Counter((r.doc_id, r.token_ids) for r in rows) == Counter(
            (r.doc_id, np.array([*library(r.text), 0], np.uint32).tobytes()) for r in docs.collect()
        )
        assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


@pytest.mark.parametrize("n", [1, 2, 3, 300, 5000])
def test_code_is_a_limited_prefix_code_and_reverses(n):
    made = np.random.default_rng(n)
    symbols = made.choice(60_000, n, replace=False)
    counts = np.maximum(1, (1e9 / np.arange(1, n + 1) ** 3).astype(np.int64))
    lengths = code_lengths(counts)
    assert lengths.max() <= max(12, int(n).bit_length() + 2)
    assert n == 1 or (0.5 ** lengths.astype(float)).sum() == 1
    code = Code(symbols, lengths)
    text = made.choice(symbols, 3000)
    bits, checkpoints = code.encode(text)
    assert np.array_equal(code.decode(bits, checkpoints, len(text)), text)


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_path("a.json") == os.path.join(os.environ["TOKENIZER_DIR"], "a.json")
