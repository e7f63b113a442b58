"""Token counts of documents, with huge texts encoded in overlapping chunks.

A huge text isn't encoded in one go. Its chunks overlap; in the overlap, the encodings of both
chunks are held against each other at *stable* places, where a space follows another visible
character. Splitting never crosses such a place, so what lies before it doesn't depend on what
follows and the other way round. The counts are spliced at the last such place where both encodings
start a token. If an overlap has none, it is widened.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.bpe_codec import token_ids
from logwarden.llm.tables import corpus_table, tokenizer_file
from logwarden.llm.vocabulary import fast_encoding, load_vocabulary

CHUNK_CHARACTERS = 1 << 16
OVERLAP_CHARACTERS = 1 << 8
TOKEN_LIMIT = 512

_STABLE = re.compile(r"(?<=[^\W_]) ")


class TokenCounter:
    def __init__(self, path: str, chunk: int = CHUNK_CHARACTERS, overlap: int = OVERLAP_CHARACTERS):
        self.path = path
        vocabulary = load_vocabulary(path)
        if any(" " in token for token in vocabulary.special):
            raise ValueError(f"{path}: a special token holds a space, so spaces aren't stable places")
        self.sizes = np.zeros(fast_encoding(path).n_vocab, np.int64)
        for token, i in [*vocabulary.ids.items(), *((t.encode(), i) for t, i in vocabulary.special.items())]:
            self.sizes[i] = len(token)
        self.chunk, self.overlap = chunk, overlap

    def _starts(self, text: str) -> np.ndarray:
        """Byte offsets at which the tokens of ``text`` start, and its end."""
        ids = token_ids(self.path, text)
        return np.append(0, np.cumsum(self.sizes[ids]))

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return len(token_ids(self.path, text))
        total, begin, end = 0, 0, self.chunk
        starts, counted_from = self._starts(text[:end]), 0
        while end < len(text):
            overlap = self.overlap
            while True:
                following = max(begin, end - overlap)
                next_end = min(len(text), following + max(self.chunk, 2 * overlap))
                more = self._starts(text[following:next_end])
                shift = len(text[begin:following].encode())
                splice = self._splice(text, following, end, starts - shift, more)
                if splice is not None:
                    break
                if following == begin:  # the whole chunk has no stable place: encode it anew with more text
                    splice = 0 if counted_from == 0 else int(more[counted_from])
                    break
                overlap *= 2
            total += int(np.searchsorted(starts, splice + shift)) - counted_from
            counted_from = int(np.searchsorted(more, splice))
            begin, end, starts = following, next_end, more
        return total + len(starts) - 1 - counted_from

    @staticmethod
    def _splice(text: str, begin: int, end: int, left: np.ndarray, right: np.ndarray) -> int | None:
        """Offset in bytes from ``begin`` of the last stable place at which tokens of both sides start."""
        for found in reversed(list(_STABLE.finditer(text, begin + 1, end))):
            at = len(text[begin:found.start()].encode())
            if left[np.searchsorted(left, at)] == at == right[np.searchsorted(right, at)]:
                return at
        return None


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT,
                 chunk: int = CHUNK_CHARACTERS, overlap: int = OVERLAP_CHARACTERS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs(doc_id, text, ...)``.

    Special tokens inside texts count as one token, none are added. Null texts count as empty, with
    no tokens. Repeated rows are counted each; other columns are ignored.
    """
    def counts(batches):
        counter = TokenCounter(tokenizer, chunk, overlap)
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                                   pa.array([counter.count(t) for t in texts], pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (docs.mapInArrow(counts, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return count_tokens(corpus_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
