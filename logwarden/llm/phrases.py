"""Phrases that belong together, mined from a weighted de Bruijn graph of all texts.

Each word with the three before it is an edge between two overlapping nodes of three words. Tasks
add up equal edges before they are exchanged. How often a shorter phrase occurs follows from the
edges that flow into it, plus the short ones at the beginning of a piece; the texts aren't counted
again. Words too rare for any phrase end a piece, which changes no count that matters.
"""

from __future__ import annotations

import os
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.arrow_text import mix
from logwarden.llm.sorted_arrays import shard_of, sum_by_key
from logwarden.llm.tables import corpus_table
from logwarden.llm.word_counts import Vocabulary, count_words, ngram_keys, packed, unpacked
from logwarden.llm.word_runs import Run, byte_table, word_runs
from logwarden.session import run_dir

LONGEST = 4
LEAST_COUNT = 30
#: A phrase is dropped if a longer one covers at least this share of its occurrences, in percent.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP_PHRASES = 2000
NO_LANGUAGE = "und"
#: Words per shard of the edges, and distinct edges that a task gathers before it passes them on.
SHARD_WORDS = 2_000_000
TASK_EDGES = 2_000_000

_BREAKS = ".,;:!?\n\x0b\x0c\r"
_IS_BREAK = byte_table(_BREAKS)
_IS_WORD = ~byte_table(" \t" + _BREAKS)
_PARTS = "kind string, shard int, words binary, counts binary, lang string, texts binary"
_FOUND = "phrase array<long>, n long, lang string, text string"


def _salted_runs(batch: pa.RecordBatch, overlap: int):
    """Runs of words that are hashed together with their text's language."""
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")
                      for lang in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    for run in word_runs(batch.column("text"), _IS_WORD, _IS_BREAK, overlap=overlap):
        run.words = mix(run.words + salts[run.rows])
        yield run


def _edges(run: Run, numbers: np.ndarray, rare: int) -> np.ndarray:
    """Each word with the three before it, oldest first; ``rare`` stands for what lies before the piece."""
    columns = [numbers]
    for k in range(1, LONGEST):
        before = run.back(numbers, k, np.uint32(rare))
        columns.append(np.where(columns[-1] == rare, np.uint32(rare), before))
    return np.stack(columns[::-1])[:, run.repeated:]


def _with_texts(batch: pa.RecordBatch, lang: str | None = None, texts: bytes | None = None) -> pa.RecordBatch:
    return pa.record_batch([*batch.columns, pa.array([lang] * batch.num_rows, pa.string()),
                            pa.array([texts] * batch.num_rows, pa.binary())],
                           names=[*batch.schema.names, "lang", "texts"])


class _EdgeCounter:
    """Adds up the edges of one task and notes the texts of the words it meets."""

    def __init__(self, vocabulary: Vocabulary, shard_words: int):
        self.vocabulary, self.shard_words = vocabulary, shard_words
        self.shards = vocabulary.tokens // shard_words + 1
        self.gathered, self.size = [], 0
        self.met = np.zeros(vocabulary.size + 1, dtype=bool)
        self.met[-1] = True

    def __call__(self, batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            words = np.zeros(batch.num_rows, np.int64)
            for run in _salted_runs(batch, LONGEST - 1):
                words += np.bincount(run.rows[run.repeated:], minlength=batch.num_rows)
                numbers, counts = self.vocabulary.find(run.words)
                yield from self._new_words(run, numbers[run.repeated:], counts[run.repeated:], langs)
                self._add(_edges(run, numbers, self.vocabulary.size), run, counts)
                if self.size >= TASK_EDGES:
                    yield from self._flush()
            for lang in set(langs):
                total = packed("total", np.array([TaskContext.get().partitionId() % self.shards], np.int32),
                               np.zeros((1, 1), np.uint32), np.array([[words[langs == lang].sum()]]))
                yield _with_texts(total, lang)
        yield from self._flush()

    def _add(self, edges: np.ndarray, run: Run, counts: np.ndarray):
        """Gather edges of two words and more with the number of last words that choose their shard.

        Usually two, so that all counts of phrases with this ending come together. Where all these
        words are so common that a shard might overflow, more words share out the ending.
        """
        common = counts > self.shard_words
        ending = np.full(len(counts), 2, np.uint8)
        for k in range(2, LONGEST):
            all_common = np.all([run.back(common, j, False) for j in range(k)], axis=0)
            ending[all_common] = k + 1
        kept = (edges[-1] < self.vocabulary.size) & (edges[-2] < self.vocabulary.size)
        edges, ending = edges[:, kept], ending[run.repeated:][kept]
        keys, at, (sums,) = sum_by_key(ngram_keys(edges), np.ones(edges.shape[1], np.int64))
        self.gathered.append((keys, edges[:, at], sums, ending[at]))
        self.size += len(keys)

    def _flush(self):
        if not self.size:
            return
        keys, edges, sums, ending = [np.concatenate(parts, axis=-1) for parts in zip(*self.gathered)]
        self.gathered, self.size = [], 0
        keys, at, (sums,) = sum_by_key(keys, sums)
        edges, ending = edges[:, at], ending[at]
        for k in np.unique(ending).tolist():
            own = ending == k
            shards = shard_of(ngram_keys(edges[LONGEST - k:, own]), self.shards)
            yield _with_texts(packed(f"edges {k}", shards, edges[:, own], sums[None, own]))

    def _new_words(self, run: Run, numbers: np.ndarray, counts: np.ndarray, langs: np.ndarray):
        new, first = np.unique(numbers, return_index=True)
        first = first[~self.met[new]]
        self.met[new] = True
        if not len(first):
            return
        outside = np.append(np.flatnonzero(~_IS_WORD[run.data]), len(run.data))
        begins = run.starts[first]
        # A text's last word ends where the next text begins, at the latest where that has a word.
        ends = np.minimum(outside[np.searchsorted(outside, begins)], np.append(run.starts[1:], len(run.data))[first])
        rows = run.rows[run.repeated:][first]
        for lang in set(langs[rows]):
            shards = numbers[first] % self.shards
            for shard in np.unique(shards[langs[rows] == lang]):
                own = np.flatnonzero((langs[rows] == lang) & (shards == shard))
                texts = b"\n".join(run.data[a:b].tobytes().lower() for a, b in zip(begins[own], ends[own]))
                batch = packed("words", np.full(len(own), shard, np.int32), np.zeros((0, len(own)), np.uint32),
                               np.stack([numbers[first[own]].astype(np.int64), counts[first[own]]]))
                yield _with_texts(batch, lang, texts)


def _found(phrases: np.ndarray, counts: np.ndarray, langs: list | None = None, texts: list | None = None) -> pa.Table:
    """Rows of one phrase length; ``phrases`` holds a word number per phrase and column."""
    size, n = phrases.shape
    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * size, pa.int32()), pa.array(phrases.T.ravel().astype(np.int64)))
    return pa.table({"phrase": lists, "n": pa.array(counts, pa.int64()), "lang": pa.array(langs or [None] * n, pa.string()),
                     "text": pa.array(texts or [None] * n, pa.string())})


def _merger(rare: int, least: int):
    def merge(key, table):
        kind = key[0].as_py()
        if kind == "total":
            totals = [int(np.frombuffer(c, np.int64)[0]) for c in table.column("counts").to_pylist()]
            return _found(np.zeros((0, len(totals)), np.int64), totals, table.column("lang").to_pylist())
        if kind == "words":
            words = {}
            for counts, lang, texts in zip(*[table.column(c).to_pylist() for c in ("counts", "lang", "texts")]):
                numbers, sums = np.frombuffer(counts, np.int64).reshape(2, -1).tolist()
                words.update(zip(numbers, zip(sums, [lang] * len(sums), texts.decode("utf-8", "replace").split("\n"))))
            counts, langs, texts = zip(*words.values())
            return _found(np.array([list(words)]), counts, list(langs), list(texts))
        edges, (counts,) = unpacked(table, LONGEST, 1)
        found = []
        for size in range(2, LONGEST + 1):
            own = edges[LONGEST - size] != rare
            phrases = edges[LONGEST - size:, own]
            _, at, (sums,) = sum_by_key(ngram_keys(phrases), counts[own])
            # Phrases shorter than the ending that chose the shard go on elsewhere: no count is dropped yet.
            enough = sums >= (least if size >= int(kind[-1]) else 1)
            found.append(_found(phrases[:, at[enough]], sums[enough]))
        return pa.concat_tables(found)
    return merge


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Counts of all words and of all phrases of 2 to 4 words seen ``least`` times in ``docs(text, lang)``.

    ``phrase`` holds word numbers, which differ by language. Single words also have their ``text``
    and ``lang``; a row without any word gives part of a language's number of words.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")
    vocabulary = count_words(docs, lambda batch: (run.words for run in _salted_runs(batch, 0)),
                             os.path.join(folder, "words"), int(spark.conf.get("spark.sql.shuffle.partitions")), least)
    edges = docs.mapInArrow(lambda batches: _EdgeCounter(vocabulary, shard_words)(batches), _PARTS)
    path = os.path.join(folder, "counts")
    (edges.groupBy("kind", "shard").applyInArrow(_merger(vocabulary.size, least), _FOUND).write.parquet(path))
    return spark.read.parquet(path)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT,
                 top: int = TOP_PHRASES, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The phrases of 2 to 4 words whose parts occur together most, per language.

    ``docs(text, lang, ...)``: texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and
    those into words at spaces and tabs. Null texts count as empty, a null lang as ``und``, repeated
    rows each. A phrase scores by its occurrences ``a`` over those of its two parts, ``l`` + ``r``, at
    the cut where this is least. Phrases that mostly occur within one longer phrase are left out.
    """
    docs = docs.select(F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    found = phrase_counts(docs, least, shard_words)
    size = F.size("phrase")
    totals = found.where(size == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    words = found.where(size == 1).select(F.col("phrase")[0].alias("word"), "lang", "text")
    phrases = (found.where(size > 1).groupBy("phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)).checkpoint()
    counts = found.where(size == 1).select("phrase", "n").unionByName(phrases.select("phrase", F.col("a").alias("n")))

    # Parts of longer phrases: two words and more, but not the whole.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("phrase", start, length))))
    covers = (phrases.where(size > 2).select(F.explode(inner).alias("phrase"), "a")
              .groupBy("phrase").agg(F.max("a").alias("longer")))
    kept = phrases.join(covers, "phrase", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))

    cuts = kept.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"),
                       F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right"))
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (l + r)")
    scored = (cuts.join(counts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
              .join(counts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
              .groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("phrase", "a", "cut.l", "cut.r", "cut.score", F.col("phrase")[0].alias("word"))
              .join(words.select("word", "lang"), "word"))
    # Texts are only needed for phrases that can reach the list; ties at its end all stay until then.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    listed = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place", "word")
    spelled = (listed.select("*", F.posexplode("phrase").alias("at", "word")).join(words.select("word", "text"), "word")
               .groupBy("phrase", "a", "l", "r", "score", "lang")
               .agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("texts"))
               .withColumn("phrase", F.array_join(F.col("texts.text"), " ")))
    ranked = spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in the documents."""
    return collocations(corpus_table(spark, data_dir, "documents"))
