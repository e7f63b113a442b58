"""Byte-pair encoding and decoding of documents with contiguous rank arrays.

Text is split into short words. For each word not seen lately, an array holds its parts and one the
merge ranks of adjacent parts. Again and again the smallest rank is found, the boundary there is
deleted, and the ranks on both sides are refreshed, until no pair can merge. All new words of one
length are worked on side by side, a row of the arrays each.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logwarden.llm.tables import corpus_table, tokenizer_file
from logwarden.llm.vocabulary import SPLIT_PATTERN, fast_encoding, load_vocabulary

#: Longer words, such as runs of one character, are merged with a heap.
SHORT_WORD = 48
#: Words whose ids a worker remembers, about 40 MB.
REMEMBERED_WORDS = 250_000
RUN_BYTES = 1 << 20
# Unicode white space; re would count \x1c-\x1f too.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Spaced words with their punctuation, and white space between them. Each is one or more whole short words.
_SPACED = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_NONE = np.int32(2**31 - 1)


def _without(rows: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``rows`` with one element deleted from each."""
    keep = np.ones(rows.shape, bool)
    keep[np.arange(len(rows)), column] = False
    return rows[keep].reshape(len(rows), rows.shape[1] - 1)


class BpeCodec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, path: str):
        vocabulary = load_vocabulary(path)
        self.special = vocabulary.special
        self.split = regex.compile(SPLIT_PATTERN)
        self.split_special = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self.of_byte = np.array([vocabulary.ids[bytes([b])] for b in range(256)], np.int64)
        tokens = {i: t for t, i in vocabulary.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_begins = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        pairs = np.array([(vocabulary.ids[a] << 32) | vocabulary.ids[b] for a, b in vocabulary.merges], np.int64)
        merged = np.array([vocabulary.ids[a + b] for a, b in vocabulary.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.rank_of_pair, self.merged = pairs[order], order.astype(np.int32), merged
        self.rank_by_pair = dict(zip(self.pairs.tolist(), self.rank_of_pair.tolist()))
        self.remembered: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_of_pair[at], _NONE)

    def _merge_short(self, words: np.ndarray) -> list[bytes]:
        """Ids of words of one length, given as rows of bytes. All unfinished words have equally many parts."""
        parts = self.of_byte[words]
        ranks = np.full(parts.shape, _NONE)  # the last part has no right neighbour to merge with
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        places, out = np.arange(len(parts)), [b""] * len(parts)
        while True:
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(parts)), at]
            done = least == _NONE
            if done.any():
                for place, ids in zip(places[done].tolist(), parts[done].astype("<u4")):
                    out[place] = ids.tobytes()
                parts, ranks, places, at, least = (x[~done] for x in (parts, ranks, places, at, least))
            if not len(parts):
                return out
            rows = np.arange(len(parts))
            parts[rows, at] = self.merged[least]
            parts, ranks = _without(parts, at + 1), _without(ranks, at)
            ranks[:, -1] = _NONE
            for left, there in ((at - 1, at > 0), (at, at < parts.shape[1] - 1)):
                row, left = rows[there], left[there]
                ranks[row, left] = self._ranks(parts[row, left], parts[row, left + 1])

    def _merge_long(self, word: bytes) -> bytes:
        parts = self.of_byte[np.frombuffer(word, np.uint8)]
        ranks = self._ranks(parts[:-1], parts[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks < _NONE)]
        heapq.heapify(heap)
        parts = parts.tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        known = {i: rank for rank, i in heap}
        rank_of = self.rank_by_pair

        def refresh(i: int) -> None:
            known.pop(i, None)
            if i >= 0 and after[i] < len(parts):
                rank = rank_of.get(parts[i] << 32 | parts[after[i]])
                if rank is not None:
                    known[i] = rank
                    heapq.heappush(heap, (rank, i))

        while heap:
            rank, i = heapq.heappop(heap)
            if known.get(i) != rank:
                continue
            gone = after[i]
            known.pop(gone, None)
            parts[i], parts[gone], after[i] = int(self.merged[rank]), -1, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            refresh(i)
            refresh(before[i])
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def _learn(self, spaced: set[str]) -> None:
        """Remember the ids of spaced words and of the short words that they consist of."""
        parts = {word: self.split.findall(word) for word in spaced}
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in {w for found in parts.values() for w in found} - self.remembered.keys():
            raw = word.encode()
            if len(raw) > SHORT_WORD:
                self.remembered[word] = self._merge_long(raw)
            else:
                by_length.setdefault(len(raw), []).append((word, raw))
        for length, group in by_length.items():
            rows = np.frombuffer(b"".join(raw for _, raw in group), np.uint8).reshape(-1, length)
            self.remembered.update(zip((word for word, _ in group), self._merge_short(rows)))
        for word, found in parts.items():
            if len(found) > 1:
                self.remembered[word] = b"".join(map(self.remembered.__getitem__, found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words: list[list[str]] = []
        for text in texts:
            found = []
            for place, part in enumerate(self.split_special.split(text) if self.split_special else [text]):
                found += [part] if place % 2 else _SPACED.findall(part)
            words.append(found)
        if len(self.remembered) > REMEMBERED_WORDS:
            self.remembered.clear()
        self.remembered.update((text, np.array([i], "<u4").tobytes()) for text, i in self.special.items())
        self._learn(set().union(*words) - self.remembered.keys())
        return [b"".join(map(self.remembered.__getitem__, found)) for found in words]

    def decode(self, ids: bytes) -> str:
        """Text of ids in the form that ``encode`` gives; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(ids, "<u4")
        sizes = self.token_sizes[ids]
        ends = np.cumsum(sizes)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.token_begins[ids] - ends + sizes, sizes)
        return self.token_bytes[source].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(path: str) -> BpeCodec:
    return BpeCodec(path)


def token_ids(path: str, text: str) -> np.ndarray:
    """Ids of one text of any kind, special tokens included.

    The fast encoder gives up on texts with hundreds of thousands of white-space characters in a row;
    the codec encodes these.
    """
    try:
        return fast_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.frombuffer(load_codec(path).encode([text])[0], "<u4")


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about a megabyte of ``column``, so that a task holds little at once."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < batch.num_rows:
        used = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, used + RUN_BYTES)))
        yield batch.slice(begin, end - begin)
        begin = end


def _with_columns(docs: DataFrame, source: str, added: dict[str, str], function) -> DataFrame:
    """``docs`` with columns that ``function`` computes from the values of ``source``, run by run."""
    docs = docs.drop(*added)

    def extend(batches):
        for batch in batches:
            for run in _runs(batch, source):
                values = function(run.column(source).to_pylist())
                yield pa.record_batch([*run.columns, *values], names=[*run.schema.names, *added])
    schema = StructType(list(docs.schema.fields))
    for name, kind in added.items():
        schema.add(name, kind)
    return docs.mapInArrow(extend, schema)


def encode_documents(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """Add ``token_ids``, the ids as little-endian unsigned 32-bit integers, to ``docs(text, ...)``.

    A null text counts as empty. Special tokens are recognised inside texts, none are added. Rows
    and other columns stay as they are; a column named ``token_ids`` is replaced. With ``decoded``,
    the text that the ids stand for is added as ``decoded`` in the same pass.
    """
    def encode(texts: list[str | None]) -> list[pa.Array]:
        codec = load_codec(tokenizer)
        ids = codec.encode([t or "" for t in texts])
        return [pa.array(ids, pa.binary()), *([pa.array(map(codec.decode, ids), pa.string())] if decoded else [])]
    return _with_columns(docs, "text", {"token_ids": "binary"} | ({"decoded": "string"} if decoded else {}), encode)


def decode_documents(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; null where that is null."""
    def decode(ids: list[bytes | None]) -> list[pa.Array]:
        codec = load_codec(tokenizer)
        return [pa.array([None if i is None else codec.decode(i) for i in ids], pa.string())]
    return _with_columns(tokens, "token_ids", {"decoded": "string"}, decode)


def document_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json"), decoded=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
