"""The n-gram model against a plain dictionary version, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logwarden.llm.language_model import discounts, document_perplexity, score, train
from logwarden.llm.tables import WHITE_SPACE
from logwarden.llm.word_runs import byte_table, word_runs

WORDS = [a + b for a in "ka lo mi nu te ras vin".split() for b in "ba de fi go hu".split()]


def _words(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "</s>"]


class PlainModel:
    """Interpolated modified Kneser-Ney as in the textbook, on dictionaries."""

    def __init__(self, texts, order):
        grams = Counter()
        for text in texts:
            words = ["<s>"] * (order - 1) + _words(text)
            grams.update(tuple(words[i:i + order]) for i in range(len(words) - order + 1))
        self.vocabulary = {w for t in texts for w in _words(t)}
        self.levels = []
        while True:
            n_of = Counter(grams.values())
            taken = discounts(np.array([n_of[k] for k in (1, 2, 3, 4)]))
            contexts = defaultdict(list)
            for gram, count in grams.items():
                contexts[gram[:-1]].append(count)
            self.levels.insert(0, (grams, contexts, taken))
            if len(next(iter(grams), ("",))) == 1:
                break
            grams = Counter(gram[1:] for gram in grams)

    def score(self, text):
        order, total = len(self.levels), 0.0
        words = ["<s>"] * (order - 1) + _words(text)
        for i in range(order - 1, len(words)):
            chance = 1 / (len(self.vocabulary) + 1)
            for n, (grams, contexts, taken) in enumerate(self.levels, 1):
                gram = tuple(words[i - n + 1:i + 1])
                seen = contexts.get(gram[:-1])
                if seen:
                    count = grams.get(gram, 0)
                    rest = sum(taken[min(c, 3)] for c in seen) / sum(seen)
                    chance = max(count - taken[min(count, 3)], 0) / sum(seen) + rest * chance
            total += math.log10(chance)
        return total


def _texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "Kaba", "KABA kaba", "a\x1cb  é漢字🙂"]
    for _ in range(60):
        texts.append(" ".join(rng.choices(WORDS, range(1, len(WORDS) + 1), k=rng.randint(1, 60))))
    return [*texts, texts[-1], texts[-1]]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_plain_model(spark, order):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i % 4 == 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, held_out boolean, words string").repartition(5)
    training = [t for i, t in enumerate(texts) if i % 4 != 1]
    plain, known = PlainModel(training, order), Counter(w for t in training for w in _words(t))
    # Tiny shards: every length of n-gram is spread over many of them.
    model = train(docs.where("not held_out"), order, shard_tokens=100)
    rows = score(docs, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = _words(texts[row["doc_id"]])
        assert row["n_tokens"] == len(words) and row["n_known"] == sum(w in known for w in words)
        base = sum(math.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] == pytest.approx(plain.score(texts[row["doc_id"]]), rel=1e-5)


def test_probabilities_of_all_words_add_up_to_one(spark):
    docs = spark.createDataFrame([(t,) for t in _texts()], "text string")
    model = train(docs)
    known = sorted({w for t in _texts() for w in _words(t)} - {"</s>"})
    probes = [("kaba " + w, w) for w in [*known, "never-seen"]] + [("kaba", "")]
    rows = spark.createDataFrame([(i, t, True) for i, (t, _) in enumerate(probes)],
                                 "doc_id long, text string, held_out boolean")
    plain = PlainModel(_texts(), 2)
    found = {r["doc_id"]: r["score"] for r in score(rows, model).collect()}
    assert found == {i: pytest.approx(plain.score(t), rel=1e-5) for i, (t, _) in enumerate(probes)}
    # The chance of each next word after "kaba", from the plain model that the scores equal.
    grams, contexts, taken = plain.levels[1]
    single, all_counts, single_taken = plain.levels[0]
    total = 0.0
    for word in [*plain.vocabulary, None]:
        chance = 1 / (len(plain.vocabulary) + 1)
        for counts, seen, off, gram in ((single, all_counts[()], single_taken, (word,)),
                                        (grams, contexts[("kaba",)], taken, ("kaba", word))):
            count = counts.get(gram, 0)
            chance = (count - off[min(count, 3)]) / sum(seen) + sum(off[min(c, 3)] for c in seen) / sum(seen) * chance
        total += chance
    assert total == pytest.approx(1)


def test_empty_training_makes_all_words_equally_unlikely(spark):
    docs = spark.createDataFrame([(1, "a b", True), (None, None, None)], "doc_id long, text string, held_out boolean")
    rows = {r["doc_id"]: r for r in score(docs, train(docs.where("false"))).collect()}
    assert (rows[1]["n_tokens"], rows[1]["n_known"], rows[1]["base_score"], rows[1]["score"]) == (3, 0, 0.0, 0.0)
    assert rows[None]["n_tokens"] == 1


def test_held_out_texts_are_more_likely_than_by_single_words(spark, dataset):
    rows = document_perplexity(spark, dataset[0]).where("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert rows[2] and rows[0] > rows[1]


def test_long_texts_come_in_runs_without_cutting_words():
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, k=400)), "short", None, "x" * 900 + " y", " " * 700, "a. b, " * 200]
    end, is_word, is_break = np.uint64(7), ~byte_table(WHITE_SPACE + ".,"), byte_table(".,")
    column = pa.array(texts)
    whole, = word_runs(column, ~byte_table(WHITE_SPACE), end=end)
    parts = list(word_runs(column, ~byte_table(WHITE_SPACE), end=end, overlap=2, size=100))
    assert len(parts) > 10
    for name in ("words", "rows", "place"):
        joined = np.concatenate([getattr(p, name)[p.repeated:] for p in parts])
        assert (joined == getattr(whole, name)).all()
        before = [w for p in parts for w in p.back(p.words, 2, end)[p.repeated:]]
        assert before == whole.back(whole.words, 2, end).tolist()
    whole, = word_runs(column, is_word, is_break)
    parts = list(word_runs(column, is_word, is_break, overlap=3, size=100))
    assert np.concatenate([p.place[p.repeated:] for p in parts]).tolist() == whole.place.tolist()
    assert whole.place[-400:].max() == 0
