"""Vectorised work on the UTF-8 bytes of Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_BYTES_AT_ONCE = 2 << 20
_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_POSITION = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))
_WORD_FACTORS = _RNG.integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False


def utf8_slices(column: pa.Array, at_once: int = _BYTES_AT_ONCE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``at_once`` bytes; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + at_once, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(data: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash and the first byte of every word, in order, and the number of words before each document.

    ``is_word`` tells for each of the 256 byte values whether it belongs to words.
    """
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    before = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, before
    # Each byte's place in its word; bytes before the first word are white space and count as nothing.
    # Arrays with eight bytes per byte of text are changed in place, so that few of them exist at once.
    place = np.arange(len(data), dtype=np.int32)
    place[starts[0]:] -= np.repeat(starts.astype(np.int32), np.diff(np.append(starts, len(data))))
    values = _POSITION[place & 0xFFFF]
    if place.max() > 0xFFFF:
        values += (place >> 16).astype(np.uint64) * np.uint64(2)
    del place
    values *= _BYTE_VALUES[data]
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts)), starts, before


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, _, before = find_words(data, offsets)
    return words, before


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set of word shingles as sorted distinct 64-bit hashes.

    Words are runs of bytes other than white space, A-Z lower-cased. A shingle is five
    consecutive words; a text of one to four words is one shingle as a whole; a text without
    words has an empty set. Two shingles collide with a chance of about 2**-64.
    """
    for _, data, offsets in utf8_slices(column):
        words, before = _word_hashes(data, offsets)
        for first, end in zip(before[:-1].tolist(), before[1:].tolist()):
            n = min(SHINGLE_WORDS, end - first)
            if not n:
                yield np.zeros(0, np.uint64)
                continue
            total = np.full(end - first - n + 1, n, np.uint64) * _WORD_FACTORS[-1]
            for k in range(n):
                total += words[first + k:end - n + k + 1] * _WORD_FACTORS[k]
            yield np.unique(mix(total))


def set_digest(shingles: np.ndarray) -> int | None:
    """A signed 64-bit digest of a non-empty set of shingles; None for the empty set."""
    if not len(shingles):
        return None
    mixed = mix(shingles + np.uint64(len(shingles)))
    return int(mix(np.array([np.add.reduce(mixed) ^ np.bitwise_xor.reduce(mix(mixed))]))[0].view(np.int64))


_CLASSES = np.zeros((256, 7))
_CLASSES[65:91, 0] = 1                                     # capitals
_CLASSES[48:58, 1] = 1                                     # digits
_CLASSES[[ord(c) for c in "#*$%&|<>@^~=+_\\{}[]/"], 2] = 1  # symbols
_CLASSES[[ord(c) for c in "!?"], 3] = 1
_CLASSES[[ord(c) for c in ".,;:"], 4] = 1
_CLASSES[10, 5] = 1                                        # line ends
_CLASSES[128:, 6] = 1                                      # bytes of other alphabets


def text_statistics(column: pa.Array) -> np.ndarray:
    """Per text: length, word length, shares of character classes, and how much of it repeats."""
    out = []
    for _, data, offsets in utf8_slices(column):
        words, before = _word_hashes(data, offsets)
        sizes, counts = np.diff(offsets), np.diff(before)
        filled = np.flatnonzero(sizes)
        values = np.zeros((len(sizes), 11))
        inside = np.zeros(len(sizes))
        if len(filled):
            at = offsets[:-1][filled]
            inside[filled] = np.add.reduceat(_IS_WORD[data].astype(np.int64), at)
            for k in range(_CLASSES.shape[1]):
                values[filled, k] = np.add.reduceat(_CLASSES[data, k], at) / sizes[filled]
        values[:, 7] = np.log1p(counts)
        values[:, 8] = np.minimum(inside / np.maximum(counts, 1), 50)
        for row in np.flatnonzero(counts).tolist():
            own = words[before[row]:before[row + 1]]
            values[row, 9] = len(np.unique(own)) / len(own)
            if len(own) > 1:
                values[row, 10] = len(np.unique(own[:-1] * _WORD_FACTORS[0] + own[1:])) / (len(own) - 1)
        out.append(values)
    return np.concatenate(out) if out else np.zeros((0, 11))
