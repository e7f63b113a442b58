"""Phrase mining against plain counting, on made-up texts and the stored documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from logwarden.llm.phrases import collocations, document_collocations


def _plain(rows, least, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        totals[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3, 4):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i:i + size]] = max(covered[p[i:i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, t.decode(), -a, l, r, totals[lang], -s) for i, (s, a, t, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def _texts():
    rng = random.Random(8)
    words = "the of New york city é漢 don't - a b c d e".split()
    rows = [(None, "en"), ("", None), ("...", "x"), ("The\x1cend the\x1cend", "en"), ("a " * 60, "en"), ("a\tb\va b\x0cA b", None)]
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\t"]) for _ in range(rng.randint(0, 40)))
        rows.append((text + " New York City hall" * (i % 3), rng.choice(["en", "de", None])))
    return [*rows, rows[-1], rows[-1]]


@pytest.mark.parametrize("shard_words", [2_000_000, 40])
def test_phrases_equal_plain_counting(spark, shard_words):
    """Small shards make most words common, so that endings are shared out."""
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in _texts()],
                                 "text string, lang string, n long, phrase string").repartition(6)
    found = collocations(docs, least=5, shard_words=shard_words).collect()
    assert len(found) > 100
    assert sorted(map(tuple, found)) == _plain(_texts(), 5)


def test_list_ends_at_the_limit(spark):
    docs = spark.createDataFrame(_texts(), "text string, lang string")
    assert sorted(map(tuple, collocations(docs, least=5, top=7).collect())) == _plain(_texts(), 5, 7)


def test_stored_documents(spark, dataset):
    path, duck = dataset
    rows = duck.execute("SELECT text, lang FROM read_parquet(?)", [f"{path}/documents.parquet"]).fetchall()
    assert sorted(map(tuple, document_collocations(spark, path).collect())) == _plain(rows, 30)


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
