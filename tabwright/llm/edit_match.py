"""Approximate search for known passages: exact pieces first, then bit-parallel edit distance."""

from __future__ import annotations

import re
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple
from unicodedata import category

import ahocorasick

#: Characters of scripts that write no spaces between words: South-East Asian ones, kana and Han.
_UNSPACED = re.compile(
    r"[฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]"
)


class Match(NamedTuple):
    item: int
    distance: int
    start: int
    end: int


def best_end(pattern_bits: dict[str, int], length: int, text: str, whole: bool = False) -> tuple[int, int]:
    """The least edit distance between a pattern and any stretch of ``text``, and where the
    first such stretch ends; with ``whole``, the distance to all of ``text``.

    Myers' algorithm: one column of the distance table is kept as two bit vectors of its vertical
    steps, so a character costs a few operations on whole numbers. ``pattern_bits`` maps a
    character to the pattern's positions that hold it.
    """
    every = (1 << length) - 1
    last = 1 << (length - 1)
    up, down = every, 0
    distance, best, end = length, length, 0
    for place, character in enumerate(text, 1):
        same = pattern_bits.get(character, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up)
        right_down = up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        # the top row stays at zero where a match may start anywhere
        right_up = right_up << 1 | whole
        right_down <<= 1
        up = (right_down | ~(diagonal | right_up)) & every
        down = right_up & diagonal & every
        if distance < best:
            best, end = distance, place
    return (distance, len(text)) if whole else (best, end)


def _positions(pattern: str) -> dict[str, int]:
    bits: dict[str, int] = {}
    for i, character in enumerate(pattern):
        bits[character] = bits.get(character, 0) | 1 << i
    return bits


class PassageFinder:
    """Finds passages in texts with at most ``error_rate`` edits for each of their characters.

    With a budget of k edits a passage is split into k + 1 pieces. Edits can spoil at most k of
    them, so one piece is found as it stands; around it the distance is worked out.
    """

    def __init__(self, passages: dict[int, str], error_rate: float):
        self.passages = passages
        self.budget = {item: int(len(text) * error_rate) for item, text in passages.items()}
        self.bits = {item: _positions(text) for item, text in passages.items()}
        self.reversed = {item: _positions(text[::-1]) for item, text in passages.items()}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item, text in passages.items():
            n = self.budget[item] + 1
            cuts = [len(text) * i // n for i in range(n + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((item, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[Match]:
        """The best match of each passage that the text holds."""
        if not self.passages:
            return []
        found: dict[int, Match] = {}
        tried: dict[int, tuple[int, int]] = {}
        for last, (size, places) in self.pieces.iter(text):
            for item, offset in places:
                begin = last + 1 - size - offset
                passage, budget = self.passages[item], self.budget[item]
                if item in found and found[item].distance == 0:
                    continue
                if begin >= 0 and text.startswith(passage, begin):
                    found[item] = Match(item, 0, begin, begin + len(passage))
                    continue
                low, high = max(0, begin - budget), begin + len(passage) + budget
                tried_from, tried_to = tried.get(item, (0, -1))
                if tried_from <= low and high <= tried_to:
                    continue
                # other pieces of the same copy lie at most the budget away
                low, high = max(0, low - budget), high + budget
                tried[item] = low, high
                distance, end = best_end(self.bits[item], len(passage), text[low:high])
                if distance <= budget and (item not in found or distance < found[item].distance):
                    end += low
                    back = text[max(0, end - len(passage) - budget) : end][::-1]
                    _, length = best_end(self.reversed[item], len(passage), back)
                    found[item] = Match(item, distance, end - length, end)
        return list(found.values())


def changed_word(passage: str, text: str) -> int:
    """The length of the stretch at the start of ``text`` that is ``passage`` with one word
    replaced, added or left out; 0 if there is none. The passage's word is at most half of it."""
    length = len(text)
    text += " "  # the last word may be left out where the text ends
    same = len(commonprefix([passage, text]))
    start = passage.rfind(" ", 0, same) + 1
    # where a space is missing the word ends with the string
    end = passage.find(" ", same) % (len(passage) + 1)
    text_end = text.find(" ", start) % (len(text) + 1)
    if same == len(passage) or 2 * (end - start) > len(passage):
        return 0
    for rest, place in ((passage[end:], text_end), (passage[end + 1 :], start), (passage[start:], text_end + 1)):
        if text.startswith(rest, place):
            return min(place + len(rest), length)
    return 0


class RewordedPassageFinder(PassageFinder):
    """Finds also passages with one word replaced, added or left out, however long the word is.

    A passage is cut between two words near its middle. Such a change leaves one of the halves
    as it stands, with a space beside it, and from there the rest is compared.
    """

    def __init__(self, passages: dict[int, str], error_rate: float):
        super().__init__(passages, error_rate)
        halves: dict[str, list[tuple[int, bool]]] = {}
        for item, text in passages.items():
            spaces = [i for i, character in enumerate(text) if character == " "]
            if spaces:
                cut = min(spaces, key=lambda i: abs(2 * i - len(text)))
                halves.setdefault(text[:cut], []).append((item, True))
                halves.setdefault(text[cut + 1 :], []).append((item, False))
        self.halves = ahocorasick.Automaton()
        for half, places in halves.items():
            self.halves.add_word(half, (len(half), places))
        self.halves.make_automaton()

    def find(self, text: str) -> list[Match]:
        """The best match of each passage within the budget, or else the first reworded one."""
        found = {match.item: match for match in super().find(text)}
        for last, (size, places) in self.halves.iter(text) if len(self.halves) else ():
            for item, first in places:
                if item in found:
                    continue
                passage = self.passages[item]
                start, end = last + 1 - size, last + 1
                if (text[end : end + 1] if first else text[max(0, start - 1) : start]).strip():
                    continue
                # the changed word begins at most a passage away and may be of any length
                reach = len(passage) + 1
                if first:
                    word_end = text.find(" ", start + reach) % (len(text) + 1)
                    end = start + changed_word(passage, text[start : word_end + reach + 1])
                else:
                    word_start = text.rfind(" ", 0, max(0, end - reach)) + 1
                    start = end - changed_word(passage[::-1], text[max(0, word_start - reach - 1) : end][::-1])
                if start < end:
                    distance, length = best_end(self.bits[item], len(passage), text[start:end])
                    end = start + length
                    _, length = best_end(self.reversed[item], len(passage), text[start:end][::-1])
                    found[item] = Match(item, distance, end - length, end)
        return list(found.values())


def _between_words(text: str, place: int) -> bool:
    """Whether no word goes on across ``place``."""
    beside = text[max(0, place - 1) : place + 1]
    return (
        place in (0, len(text))
        or any(category(c)[0] not in "LMN" for c in beside)
        or _UNSPACED.search(beside) is not None
    )


class PhraseFinder(PassageFinder):
    """Finds short passages as whole words, since inside longer words they mean something else."""

    def find(self, text: str) -> list[Match]:
        """The best match of each passage that the text holds."""
        if not self.passages:
            return []
        found: dict[int, Match] = {}
        for last, (size, places) in self.pieces.iter(text):
            for item, offset in places:
                if item in found and found[item].distance == 0:
                    continue
                for match in self._whole_words(item, last + 1 - size - offset, text):
                    if item not in found or match.distance < found[item].distance:
                        found[item] = match
        return list(found.values())

    def _whole_words(self, item: int, begin: int, text: str) -> Iterator[Match]:
        """The matches that start near ``begin`` and neither start nor end inside a word."""
        length, budget = len(self.passages[item]), self.budget[item]
        for start in range(max(0, begin - budget), begin + budget + 1):
            if not _between_words(text, start):
                continue
            for end in range(start + length - budget, min(len(text), start + length + budget) + 1):
                if _between_words(text, end):
                    distance, _ = best_end(self.bits[item], length, text[start:end], whole=True)
                    if distance <= budget:
                        yield Match(item, distance, start, end)
