"""An interpolated modified Kneser-Ney n-gram model, counted by Spark and scored from mapped arrays.

Tasks count n-grams of word numbers and exchange the counts by hash. From the counts of the longest
n-grams follow those of the shorter ones: how many different words precede them. Every length is
stored as sorted arrays of hashes and counts in the shared folder. Scoring tasks map these into
memory, one shard at a time, so neither a task nor the driver ever holds the model.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.sorted_arrays import SortedArrays, shard_of, sum_by_key, write_arrays
from logwarden.llm.tables import WHITE_SPACE, corpus_table
from logwarden.llm.word_counts import (COUNTS, FILES, Vocabulary, count_words, file_row, ngram_keys, packed, unpacked,
                                       written_files)
from logwarden.llm.word_runs import Run, byte_table, word_runs
from logwarden.session import run_dir

#: Words per n-gram.
ORDER = 2
#: Training tokens per shard of the n-gram counts, and distinct n-grams that a task gathers before it passes them on.
SHARD_TOKENS = 2_000_000
TASK_NGRAMS = 2_000_000

_END = np.uint64(0x9D5C0FB1E2A74F63)  # stands for the end of a text
_IS_WORD = ~byte_table(WHITE_SPACE)


def _texts(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(F.col("text").cast("string").alias("text"), *more)


def _runs(batch: pa.RecordBatch, order: int):
    return word_runs(batch.column("text"), _IS_WORD, end=_END, overlap=order - 1)


def _ngrams(run: Run, numbers: np.ndarray, order: int, start: int) -> np.ndarray:
    """Word numbers of the n-gram that ends at each word, oldest first; ``start`` stands before a text."""
    return np.stack([run.back(numbers, k, np.uint32(start)) for k in range(order - 1, -1, -1)])


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2, and 3 or more, from the number of n-grams seen 1 to 4 times."""
    n = counts_of_counts.astype(float)
    usual = np.array([0, 0.5, 1.0, 1.5])
    if not n.all():
        return usual
    found = np.array([0, *[k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] for k in (1, 2, 3)]])
    return np.where((found >= 0) & (found <= np.arange(4)), found, usual)


@dataclass
class LanguageModel:
    """Counts and contexts of each n-gram length (from 1), with the discounts of that length."""

    order: int
    vocabulary: Vocabulary
    counts: list[SortedArrays]
    contexts: list[SortedArrays]
    discounts: list[np.ndarray]

    def log10_probabilities(self, run: Run, numbers: np.ndarray) -> np.ndarray:
        """Of each word of a run, given the words before it."""
        words = _ngrams(run, numbers, self.order, self.vocabulary.size + 1)
        chance = np.full(len(numbers), 1 / (self.vocabulary.size + 1))
        for n in range(1, self.order + 1):
            own = words[self.order - n:]
            context = self.contexts[n - 1].find(ngram_keys(own[:-1]), total=0.0, rest=1.0)
            count = self.counts[n - 1].find(ngram_keys(own), count=0.0)["count"]
            taken = self.discounts[n - 1][np.minimum(count, 3).astype(int)]
            chance = (count - taken) / np.maximum(context["total"], 1) + context["rest"] * chance
        return np.log10(chance)


def train(docs: DataFrame, order: int = ORDER, shard_tokens: int = SHARD_TOKENS) -> LanguageModel:
    """Learn a model of ``order`` words from all texts of ``docs(text, ...)``.

    Words are runs of characters other than white space, A-Z lower-cased; each text has an end as
    last word. Null and empty texts consist of the end alone. Without any text every word is
    equally unlikely.
    """
    if order < 1:
        raise ValueError("an n-gram has at least one word")
    spark, docs = docs.sparkSession, _texts(docs)
    folder = run_dir(spark, "language-model")
    arrays = os.path.join(folder, "arrays")
    vocabulary = count_words(docs, lambda batch: (run.words for run in _runs(batch, 1)), arrays,
                             int(spark.conf.get("spark.sql.shuffle.partitions")))
    shards = vocabulary.tokens // shard_tokens + 1

    def count(batches):
        gathered, size = [], 0
        for batch in batches:
            for run in _runs(batch, order):
                words = _ngrams(run, vocabulary.find(run.words)[0], order, vocabulary.size + 1)[:, run.repeated:]
                keys, at, (counts,) = sum_by_key(ngram_keys(words), np.ones(words.shape[1], np.int64))
                gathered.append((keys, words[:, at], counts))
                size += len(keys)
                if size >= TASK_NGRAMS:
                    yield flush(gathered)
                    gathered, size = [], 0
        if gathered:
            yield flush(gathered)

    def flush(gathered):
        keys, words, counts = [np.concatenate(parts, axis=-1) for parts in zip(*gathered)]
        keys, at, (counts,) = sum_by_key(keys, counts)
        return packed("ngrams", shard_of(keys, shards), words[:, at], counts[None])

    def merge_ngrams(n):
        def merge(key, table):
            words, (counts,) = unpacked(table, n, 1)
            keys, at, (counts,) = sum_by_key(ngram_keys(words), counts)
            words = words[:, at]
            path = write_arrays(arrays, key=keys, count=counts.astype(np.float32))
            seen = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
            files = file_row(key[0].as_py(), path, seen)
            # How n-grams continue their contexts, and how many words precede the shorter n-gram.
            context, at, sums = sum_by_key(ngram_keys(words[:-1]), counts,
                                           *[(np.minimum(counts, 3) == k).astype(np.int64) for k in (1, 2, 3)])
            parts = [packed("contexts", shard_of(context, shards), words[:-1, at], np.stack(sums))]
            if n > 1:
                shorter, at, (before,) = sum_by_key(ngram_keys(words[1:]), np.ones(len(keys), np.int64))
                parts.append(packed("ngrams", shard_of(shorter, shards), words[1:, at], before[None]))
            return pa.concat_tables([files, pa.Table.from_batches(parts)], promote_options="default").select(
                ["kind", "shard", "words", "counts", "path", "sizes"])
        return merge

    def merge_contexts(n, taken):
        def merge(key, table):
            words, counts = unpacked(table, n - 1, 4)
            keys, _, (total, *seen) = sum_by_key(ngram_keys(words), *counts)
            path = write_arrays(arrays, key=keys, total=total.astype(np.float32),
                                rest=(np.stack(seen, axis=1) @ taken[1:] / total).astype(np.float32))
            return file_row(key[0].as_py(), path, [])
        return merge

    level = docs.mapInArrow(count, COUNTS)
    model = LanguageModel(order, vocabulary, [], [], [])
    for n in range(order, 0, -1):
        path = os.path.join(folder, f"counts-{n}")
        (level.groupBy("shard").applyInArrow(merge_ngrams(n), COUNTS + ", path string, sizes array<long>")
         .write.parquet(path))
        merged = spark.read.parquet(path)
        files = merged.where("kind = 'file'").select("shard", "path", "sizes").collect()
        taken = discounts(np.sum([r["sizes"] for r in files] or [[0] * 4], axis=0))
        contexts = written_files(merged.where("kind = 'contexts'").select("kind", "shard", "words", "counts")
                          .groupBy("shard").applyInArrow(merge_contexts(n, taken), FILES))
        model.counts.insert(0, SortedArrays({r["shard"]: r["path"] for r in files}, shards))
        model.contexts.insert(0, SortedArrays({r["shard"]: r["path"] for r in contexts}, shards))
        model.discounts.insert(0, taken)
        level = merged.where("kind = 'ngrams'").select("kind", "shard", "words", "counts")
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the model's log10 probability of each text of ``docs(doc_id, text, held_out)`` and what it rests on.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``base_score`` (the text's log10 probability by single words with add-one smoothing)
    and ``score``. Null texts count as empty; repeated rows are scored each.
    """
    vocabulary = model.vocabulary

    def scores(batches):
        for batch in batches:
            sums = np.zeros((4, batch.num_rows))
            for run in _runs(batch, model.order):
                numbers, counts = vocabulary.find(run.words)
                base = np.log10((counts + 1) / (vocabulary.tokens + vocabulary.size + 1))
                values = (np.ones(len(counts)), counts > 0, base, model.log10_probabilities(run, numbers))
                for total, value in zip(sums, values):
                    total += np.bincount(run.rows[run.repeated:], value[run.repeated:], batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), pa.array(sums[0].astype(np.int64)),
                                   pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3])],
                                  names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    rows = _texts(docs, F.col("doc_id").cast("long").alias("doc_id"), F.col("held_out"))
    return rows.mapInArrow(scores, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                   "base_score double, score double")


def document_perplexity(spark: SparkSession, data_dir: str, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """Score all documents with a model of those outside the held-out fold; a null doc_id counts as held out."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    docs = corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(fold == held_out_fold, F.lit(True)).alias("held_out"))
    model = train(docs.where("not held_out"))
    return (score(docs, model).withColumn("train_tokens", F.lit(model.vocabulary.tokens).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
