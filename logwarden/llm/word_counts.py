"""Distributed counts of words and word sequences: words are numbered, sequences travel as arrays of numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logwarden.llm.arrow_text import mix
from logwarden.llm.sorted_arrays import SortedArrays, shard_of, sum_by_key, write_arrays

COUNTS = "kind string, shard int, words binary, counts binary"
FILES = "kind string, shard int, path string, sizes array<long>"


def ngram_keys(words: np.ndarray) -> np.ndarray:
    """A hash of each column of word numbers, oldest word first; 0 if there are no words."""
    keys = np.zeros(words.shape[1], np.uint64)
    for row in words:
        keys = mix((keys << np.uint64(32) | keys >> np.uint64(32)) + row)
    return keys


# Counts travel as arrays per shard, ordered by the first word, whose numbers are stored as differences.
def packed(kind: str, shards: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((words[0], shards)) if len(words) else np.argsort(shards, kind="stable")
    shards, words, counts = shards[order], words[:, order], counts[:, order]
    used, starts = np.unique(shards, return_index=True)
    rows = []
    for shard, a, b in zip(used, starts, [*starts[1:], len(shards)]):
        own = words[:, a:b].copy()
        if len(own):
            own[0, 1:] = np.diff(own[0])
        rows.append((kind, shard, own.tobytes(), counts[:, a:b].tobytes()))
    columns = list(zip(*rows)) or [[]] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.binary(), pa.binary()))],
                           names=["kind", "shard", "words", "counts"])


def unpacked(table: pa.Table, length: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, counts = [], []
    for row in zip(table.column("words").to_pylist(), table.column("counts").to_pylist()):
        counts.append(np.frombuffer(row[1], np.int64).reshape(width, -1))
        own = np.frombuffer(row[0], np.uint32).reshape(length, counts[-1].shape[1])
        words.append(np.concatenate([np.cumsum(own[:1], axis=1, dtype=np.uint32), own[1:]]))
    return np.concatenate(words, axis=1), np.concatenate(counts, axis=1)


def file_row(shard: int, path: str, sizes: list[int]) -> pa.Table:
    return pa.table({"kind": ["file"], "shard": pa.array([shard], pa.int32()), "path": [path],
                     "sizes": pa.array([sizes], pa.list_(pa.int64()))})


@dataclass
class Vocabulary:
    """Words by hash: their numbers and counts. ``tokens`` counts all words, ``size`` the numbered ones."""

    words: SortedArrays
    before: np.ndarray
    tokens: int
    size: int

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word; unknown ones have the number ``size`` and no count."""
        found = self.words.find(words, place=np.int64(-1), count=np.int64(0))
        numbers = self.before[shard_of(words, len(self.before))] + found["place"]
        return np.where(found["place"] < 0, self.size, numbers).astype(np.uint32), found["count"]


def written_files(rows: DataFrame) -> list:
    """Paths and totals of the files that tasks wrote: one small row per shard."""
    return rows.checkpoint().collect()


def count_words(docs: DataFrame, words_of: Callable, folder: str, shards: int, least: int = 1) -> Vocabulary:
    """Number and count the different words of ``docs``, leaving out those seen less than ``least`` times.

    ``words_of`` turns an Arrow batch of ``docs`` into arrays of hashed words.
    """
    def count(batches):
        for batch in batches:
            found = [np.unique(words, return_counts=True) for words in words_of(batch)]
            if not found:
                continue
            keys, _, (counts,) = sum_by_key(*[np.concatenate(parts) for parts in zip(*found)])
            parts = np.append(np.searchsorted(shard_of(keys, shards), np.arange(shards)), len(keys))
            used = np.flatnonzero(np.diff(parts))
            yield pa.record_batch([pa.array(used, pa.int32()),
                                   pa.array([keys[parts[s]:parts[s + 1]].tobytes() for s in used], pa.binary()),
                                   pa.array([counts[parts[s]:parts[s + 1]].tobytes() for s in used], pa.binary())],
                                  names=["shard", "words", "counts"])

    def merge(key, table):
        keys, counts = [np.concatenate([np.frombuffer(b, t) for b in table.column(c).to_pylist()])
                        for c, t in (("words", np.uint64), ("counts", np.int64))]
        keys, _, (counts,) = sum_by_key(keys, counts)
        total, often = int(counts.sum()), counts >= least
        path = write_arrays(folder, key=keys[often], place=np.arange(often.sum()), count=counts[often])
        return file_row(key[0].as_py(), path, [int(often.sum()), total])

    rows = written_files(docs.mapInArrow(count, "shard int, words binary, counts binary")
                  .groupBy("shard").applyInArrow(merge, FILES))
    sizes = np.zeros(shards, np.int64)
    for row in rows:
        sizes[row["shard"]] = row["sizes"][0]
    size = int(sizes.sum())
    if size >= 2**32 - 2:
        raise ValueError(f"{size} different words don't fit into 32-bit word numbers")
    return Vocabulary(SortedArrays({r["shard"]: r["path"] for r in rows}, shards), np.cumsum(sizes) - sizes,
                      sum(r["sizes"][1] for r in rows), size)
