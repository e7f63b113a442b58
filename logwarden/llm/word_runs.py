"""Runs of hashed words from Arrow text columns, in bounded memory however long a text is."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logwarden.llm.arrow_text import find_words, utf8_slices

RUN_BYTES = 2 << 20
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True


def byte_table(characters: str) -> np.ndarray:
    """For each byte value, whether it is one of these ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode("ascii"))] = True
    return table


@dataclass
class Run:
    """Hashed words with their row in the column and their place in the text (or in the piece of it).

    The first ``repeated`` words also ended the run before and only serve as context. ``starts`` are
    the places in ``data`` of the words of the texts themselves, without repeated and added ones.
    """

    words: np.ndarray
    rows: np.ndarray
    place: np.ndarray
    repeated: int
    data: np.ndarray
    starts: np.ndarray

    def back(self, values: np.ndarray, steps: int, outside) -> np.ndarray:
        """For each word the one of ``values`` that lies ``steps`` words earlier in the same text or piece."""
        if not steps:
            return values
        moved = np.full_like(values, outside)
        moved[steps:] = values[:-steps]
        moved[self.place < steps] = outside
        return moved


def _cuts(data: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut one text into parts of about ``size`` bytes that begin with white space; no word is cut."""
    begin = 0
    while len(data) - begin > size:
        white = np.flatnonzero(_WHITE[data[begin + 1:begin + size]])
        end = begin + 1 + int(white[-1]) if len(white) else begin + size
        while not len(white) and end < len(data):
            white = np.flatnonzero(_WHITE[data[end:end + size]])
            end = end + int(white[0]) if len(white) else min(end + size, len(data))
        yield begin, end
        begin = end
    if begin < len(data) or not len(data):
        yield begin, len(data)


def word_runs(column: pa.Array, is_word: np.ndarray, is_break: np.ndarray | None = None, end: np.uint64 | None = None,
              overlap: int = 0, size: int = RUN_BYTES) -> Iterator[Run]:
    """The words of all texts of a string column, A-Z lower-cased, as 64-bit hashes.

    ``is_break`` names bytes that end a piece: places are counted anew after them. ``end`` is a word
    to add after each text, for columns without pieces. A text of more than ``size`` bytes comes in several runs; each repeats
    the last ``overlap`` words of the one before. Null counts as empty.
    """
    for row, data, offsets in utf8_slices(column, size):
        alone = len(offsets) == 2
        none = np.zeros(0, np.int64)
        last = Run(none.view(np.uint64), none, none, 0, data, none)
        broken = True
        for begin, stop in _cuts(data, size) if alone else [(0, len(data))]:
            part, bounds = data[begin:stop], np.array([0, stop - begin]) if alone else offsets
            words, starts, before = find_words(part, bounds, is_word)
            rows = np.repeat(np.arange(row, row + len(bounds) - 1), np.diff(before))
            breaks = np.cumsum(is_break[part], dtype=np.int32) if is_break is not None else np.zeros(0, np.int32)
            seen = breaks[starts] if len(breaks) else np.zeros(len(words), np.int32)
            if end is not None and stop == len(data):
                words = np.insert(words, before[1:], end)
                rows = np.insert(rows, before[1:], np.arange(row, row + len(bounds) - 1))
                seen = np.zeros(len(words), np.int32)
            first = np.ones(len(words), dtype=bool)
            first[1:] = (rows[1:] != rows[:-1]) | (seen[1:] != seen[:-1])
            if len(words):
                first[0] = broken or seen[0] > 0
            index = np.arange(len(words))
            begun = np.maximum.accumulate(np.where(first, index, -1))
            carried = last.place[-1] + 1 if len(last.place) else 0
            place = np.where(begun < 0, index + carried, index - begun)
            keep = min(overlap, len(last.words)) if begin else 0
            run = Run(*[np.concatenate([old[len(old) - keep:], new]) for old, new in
                        ((last.words, words), (last.rows, rows), (last.place, place))], keep, part, starts)
            if len(words):
                yield run
                broken = len(breaks) > 0 and bool(breaks[-1] > seen[-1])
                last = run
            elif len(breaks):
                broken = broken or bool(breaks[-1] > 0)
