"""Token ids of whole texts, as the ``tokenizers`` and ``sentencepiece`` libraries give them.

Byte-level BPE never merges across a space that follows a non-space character, nor between a
word's letters and the punctuation after them. Texts are cut there, and the library encodes each
distinct piece once per Python worker. Words repeat so often that this takes a small part of the
time of encoding every text anew; the ids are the same. Of many texts, each distinct word is looked
up once and new words are merged many in one call; Arrow puts the ids together.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from operator import attrgetter
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space between white space and more white space or the end: its token depends on both sides.
_TANGLED = re.compile(r"\s (?:\s|\Z)")

#: A line break with no other white space beside it: always a token piece of its own.
_LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")

#: Stands for a line break at the start of a word, so that both sides of it are looked up alone.
_BREAK = "\x01"

#: Longer pieces, in characters, hardly repeat; they are encoded each time, so that the number of
#: cached pieces bounds the memory they take.
_LONGEST_KEPT = 100

#: Texts are encoded together up to this many characters.
_TOGETHER = 16_000_000

#: New words merged in one call.
_MERGED_AT_ONCE = 200

_ID = attrgetter("id")

#: The visible characters by which byte-level vocabularies write white space and control bytes:
#: printable Latin-1 bytes stand for themselves, the others follow from code point 256 on.
_WRITTEN = {
    byte: 256 + i
    for i, byte in enumerate([*range(0, 33), *range(127, 161), 173])
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for a file and Python process, kept with the pieces it has seen."""
    return Encoder(path)


class Encoder:
    """Encodes texts to ids packed as little-endian unsigned 32-bit integers.

    No begin, end or other special tokens are added. Strings of special tokens inside a text are
    encoded as the library does by default. ``max_pieces`` bounds the memory of the cache; when it
    is full, the pieces not asked for since it was last half full go.
    """

    def __init__(self, path: str, max_pieces: int = 1_400_000):
        self.max_pieces = max_pieces
        self.special: list[str] = []
        self.spaced: _Pieces | None = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.vocabulary = model.get_piece_size()
            self._library = lambda text: model.encode(text, num_threads=1)
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = [t["content"] for t in described.get("added_tokens", [])]
        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        self.vocabulary = library.get_vocab_size()
        self._library = lambda text: library.encode(text, add_special_tokens=False).ids
        pre = described.get("pre_tokenizer") or {}
        if (
            described.get("normalizer") is None
            and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True)
            and not pre.get("add_prefix_space")
        ):
            self.spaced = _Pieces(" ", self._whole, library.model)
            self.plain = _Pieces("", self._whole, library.model)
            self.spaced.after_break = self.plain.after_break = self.plain
            self.spaced.openers = _openers(library.get_vocab(), described["model"])

    def _whole(self, text: str) -> bytes:
        return array("I", self._library(text)).tobytes()

    def __call__(self, text: str | None) -> bytes:
        """The ids of one text; a null text counts as empty."""
        text = text or ""
        if self._uncut(text):
            return self._whole(text)
        self._make_room()
        first, *words = text.replace("\n", " " + _BREAK).split(" ")
        try:
            return self.plain.of(first) + b"".join(map(self.spaced.__getitem__, words))
        except _BlankEdge:
            if _TANGLED.search(text):
                return self._whole(text)
            first, *words = text.split(" ")
            return self.plain.of(first) + b"".join(map(self.spaced.of, words))

    def many(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, for texts of a few million characters altogether."""
        self._make_room()
        # every text starts like a line, so that its first word has no space before it either
        marked = [None if self._uncut(t or "") else _BREAK + (t or "").replace("\n", " " + _BREAK) for t in texts]
        words = pc.split_pattern(pa.array(marked, pa.string()), " ")
        found = words.values.dictionary_encode()
        pieces = [] if self.spaced is None else self.spaced.each(found.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(pieces, pa.binary()).take(found.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1) // 4
        joined = np.frombuffer(ids.buffers()[2] or b"", np.uint32, ends[-1])
        bounds = words.offsets.to_numpy()
        unknown = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
        alone = np.array([m is None for m in marked], bool)
        alone[np.searchsorted(bounds, unknown, "right") - 1] = True
        for text, by_itself, start, end in zip(texts, alone, ends[bounds[:-1]], ends[bounds[1:]], strict=True):
            if by_itself:
                yield np.frombuffer(self(text), np.uint32)
            else:
                yield joined[start + len(self.spaced.line_break) // 4 : end]

    def _uncut(self, text: str) -> bool:
        """Whether the library has to encode the text as a whole."""
        return self.spaced is None or _BREAK in text or any(s in text for s in self.special)

    def _make_room(self) -> None:
        if self.spaced is not None and 2 * (len(self.spaced) + len(self.plain)) > self.max_pieces:
            self.spaced.age()
            self.plain.age()


def _openers(vocabulary: dict[str, int], model: dict) -> np.ndarray | None:
    """Which ids stand for a space and what follows it. None if the ids of a word can depend on
    the words beside it, so that several words cannot be merged in one call."""
    space = chr(_WRITTEN[32])
    settings = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if space not in vocabulary or any(map(model.get, settings)):
        return None
    read = {written: byte for byte, written in _WRITTEN.items()}
    inside = (token.translate(read) for token in vocabulary if space in token.lstrip(space))
    if any(re.search(r"\S ", text.encode("latin-1").decode(errors="replace")) for text in inside):
        return None
    found = np.zeros(max(vocabulary.values()) + 1, bool)
    found[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
    return found


class _BlankEdge(Exception):
    """A word is empty or has white space at an end, so several spaces may belong together."""


class _Pieces(dict):
    """The ids of words, each with ``prefix`` before it, worked out when first asked for."""

    after_break: _Pieces
    openers: np.ndarray | None = None

    def __init__(self, prefix: str, whole: Callable[[str], bytes], merges):
        self.prefix, self.whole, self.merges = prefix, whole, merges
        self.marks: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.line_break = whole("\n")

    def age(self) -> None:
        """Keep the pieces as the older half, from which those asked for again come back."""
        self.older = self.copy()
        self.clear()
        self.marks = {"": b""}

    def each(self, words: list[str]) -> list[bytes | None]:
        """The ids of every word; None for a word that has white space at an end or is empty."""
        found = list(map(self.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        letters = [words[i].rstrip(punctuation) for i in new]
        self._merge_together(letters)
        for i, start in zip(new, letters, strict=True):
            word = words[i]
            mark = self.marks.get(word[len(start) :])
            if mark is not None and start in self and start.isalpha():
                found[i] = self[start] + mark
                continue
            try:
                found[i] = self[word]
            except _BlankEdge:
                pass
        return found

    def _merge_together(self, words: list[str]) -> None:
        """Work out those of ``words`` that are all letters, many in a call."""
        if self.openers is None:
            return
        new = {w for w in words if w not in self and w.isalpha() and len(w) <= _LONGEST_KEPT}
        again = new & self.older.keys()
        self.update((word, self.older[word]) for word in again)
        new = sorted(new - again, key=str.isascii)  # other letters take longer to write as bytes
        for at in range(0, len(new), _MERGED_AT_ONCE):
            some = new[at : at + _MERGED_AT_ONCE]
            ids = self._merged(self.prefix + self.prefix.join(some))
            starts = 4 * np.flatnonzero(self.openers[np.frombuffer(ids, np.uint32)])
            for word, (start, end) in zip(some, pairwise([*starts.tolist(), len(ids)]), strict=True):
                self[word] = ids[start:end]

    def __missing__(self, word: str) -> bytes:
        if word.startswith(_BREAK):
            return self.line_break + self.after_break[word[1:]]
        kept = len(word) <= _LONGEST_KEPT
        if word in self.older:
            ids = self.older[word]
        elif word.isalpha():
            ids = self._merged(self.prefix + word)
        elif not word.strip() or word[0].isspace() or word[-1].isspace():
            raise _BlankEdge
        elif "\n" in word and len(lines := _LINE_BREAK.split(word)) > 1:
            ids = self.line_break.join([self[lines[0]], *map(self.after_break.__getitem__, lines[1:])])
        elif not kept or not (letters := word.rstrip(punctuation)).isalpha():
            ids = self.whole(self.prefix + word)
        else:
            mark = word[len(letters) :]
            if mark not in self.marks:
                self.marks[mark] = self._merged(mark)
            ids = self[letters] + self.marks[mark]
        if kept:
            self[word] = ids
        return ids

    def of(self, word: str) -> bytes:
        """The ids of any word, also of one with white space at an end."""
        try:
            return self[word]
        except _BlankEdge:
            return self.whole(self.prefix + word)

    def _merged(self, piece: str) -> bytes:
        """The ids of text whose pieces, as the library would cut it, do not merge with each other."""
        if piece.isascii():
            written = piece.replace(" ", chr(_WRITTEN[32]))
        else:
            written = piece.encode().decode("latin-1").translate(_WRITTEN)
        return array("I", list(map(_ID, self.merges.tokenize(written)))).tobytes()


def encoded(texts: Iterable[str | None], path: str) -> Iterator[np.ndarray]:
    """The ids of each text as an unsigned 32-bit array."""
    encode = encoder(path)
    together, size = [], 0
    for text in texts:
        if size + len(text or "") > _TOGETHER:
            yield from encode.many(together)
            together, size = [], 0
        if len(text or "") > _TOGETHER:
            yield np.frombuffer(encode(text), np.uint32)
            continue
        together.append(text)
        size += len(text or "")
    yield from encode.many(together)
