"""Corpus operators on small made-up documents, against plain brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import apply_quality_model
from logwarden.llm.bpe_codec import decode_documents, encode_documents
from logwarden.llm.exact_duplicates import exact_duplicates
from logwarden.llm.packing import dual_feasible_sums, best_fit_decreasing, pack_documents, pack_pieces
from logwarden.llm.quality_model import keep_good_documents, score_quality
from logwarden.llm.quality_rules import order_rules, quality_cascade, style_rules
from logwarden.llm.tables import likely_rows, tokenizer_file
from logwarden.llm.text_statistics import duplicate_lines, repeated_words, with_text_basics
from logwarden.llm.token_counts import TokenCounter, count_tokens
from logwarden.session import run_dir

SCHEMA = "doc_id long, text string, class string, host string"
WORDS = [a + b for a in "ka lo mi nu te ras vin".split() for b in "ba de fi go hu".split()]


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _documents() -> list[tuple]:
    """Made-up texts with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "Word", "word", "one two three", "ONE two three", "é漢字🙂 don't", "x" * 3000,
             "<|endoftext|> a<|endoftext|>", "a b\x1cc  \n d"]
    passage = _prose(rng, 60)
    for _ in range(12):
        base = _prose(rng, rng.randint(20, 300)).split()
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8, 16):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(_prose(rng, 200) + " " + passage)
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)]
    return [*rows, rows[12], (None, texts[12], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def _lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_duplicates_match_grouping_by_text(docs, rows, bits):
    # Three bits make almost all fingerprints ambiguous, so the verified part decides.
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[_lower(text)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, digest) for i in ids]
    assert sorted(map(tuple, exact_duplicates(docs, bits).collect()), key=str) == sorted(expected, key=str)


def _components(rows):
    sets, root = {}, {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            words = _words(_lower(text))
            sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
            root[doc_id] = doc_id
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    return {(i, len(sets[i]), root[i]) for i in sets}


def test_codec_and_counts_match_the_tokenizer_library(docs, rows, library):
    path = tokenizer_file("byte_bpe_50k.json")
    expected = sorted((str(i), np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes())
                      for i, t, *_ in rows)
    encoded = encode_documents(docs, path)
    assert encoded.columns == [*docs.columns, "token_ids"]
    found = decode_documents(encoded, path).collect()
    assert sorted((str(r.doc_id), bytes(r.token_ids)) for r in found) == expected
    assert all(r.decoded == (r.text or "") for r in found)
    counts = count_tokens(docs, path, limit=100, chunk=50, overlap=4).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in counts) == sorted((i, len(t) // 4) for i, t in expected)
    assert all(r.over_limit == (r.n_tokens > 100) for r in counts)


def test_overlaps_widen_until_chunks_align(library):
    rng = random.Random(5)
    parts = ["a", " ", "  ", "'s", "é", "\n", "1", "!", "漢", "the ", "<|endoftext|>", " ", "long" * 9]
    for chunk, overlap in ((17, 2), (40, 8)):
        counter = TokenCounter(tokenizer_file("byte_bpe_50k.json"), chunk, overlap)
        for _ in range(150):
            text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 200)))
            assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_packing_is_gapless_and_whole(docs, rows, library):
    path, capacity = tokenizer_file("byte_bpe_50k.json"), 128
    found = pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, capacity).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows if i is not None}
    places, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes())
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for doc_id, own in pieces.items():
        own.sort()
        assert [p[0] for p in own] == list(range(len(own))) and sum(p[2] for p in own) == len(ids[doc_id])
        assert all(p[2] == capacity for p in own[1:])
    for own in places.values():
        own.sort()
        assert [p[0] for p in own] == [sum(q[1] for q in own[:k]) for k in range(len(own))]
        assert sum(p[1] for p in own) <= capacity
    assert pieces.keys() == ids.keys()


def test_exchange_saves_sequences_and_loses_no_piece(spark):
    rows = [(i, 0, 1 + i * 37 % 90) for i in range(600)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    found = pack_pieces(pieces, 100, task_pieces=60).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in found) == rows
    apart = sum(best_fit_decreasing(np.array([r[2] for r in rows[k::10]]), 100)[2] for k in range(10))
    assert len({r.sequence_id for r in found}) <= apart


def test_lower_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 65, rng.integers(1, 80))
        assert max(dual_feasible_sums(lengths, 64)) <= best_fit_decreasing(lengths, 64)[2] + 1e-9
    assert max(dual_feasible_sums(np.full(10, 33), 64)) == 10


def test_repetition_statistics_match_brute_force(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 40))) for _ in range(80)]
    texts += ["a b c d e a b c d e f", "x\nx\n \n \ny\nx", "", None, "a a a a a a a"]
    docs = with_text_basics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = docs.select("doc_id", repeated_words(F.col("words")), duplicate_lines(F.col("text"))).collect()
    for doc_id, repeated, lines in found:
        words, seen, inside = _words(texts[doc_id]), defaultdict(list), set()
        for i in range(len(words) - 4):
            seen[tuple(words[i:i + 5])].append(i)
        for starts in seen.values():
            inside |= {i + k for i in starts for k in range(5)} if len(starts) > 1 else set()
        full = [line for line in (texts[doc_id] or "").split("\n") if _words(line)]
        assert (repeated, lines) == (len(inside), len(full) - len(set(full)))


def test_cascade_keeps_prose_and_rejects_junk(spark):
    rng = random.Random(1)
    good = [_prose(rng, 80) for _ in range(20)]
    junk = ["### ".join(good[0].split()), " | ".join(good[1].split()), good[2].upper(), "too short", None, "", "a b " * 50]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good + junk)], "doc_id long, text string, words string")
    found = quality_cascade(docs)
    assert found.columns == ["doc_id", "text", "words", "rejected_by"]
    assert {r.doc_id for r in found.collect() if r.rejected_by is None} == set(range(len(good)))


def test_quality_model_separates_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, _prose(rng, 60) if i % 2 else "### ".join(_prose(rng, 60).split())) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None), (9000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(7, None), (99999, 1)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert len(found) == len(rows) + 2 and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id < 600]
    assert held_out and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found if r.doc_id is not None)
    assert sum(r.predicted == r.doc_id % 2 for r in held_out) >= 0.98 * len(held_out)
    assert keep_good_documents(docs, labels.limit(0)).count() == docs.count()


def test_classifier_stage_rejects_poor_documents_after_the_rules(spark):
    # Made-up texts. The rules are taken to have dropped all poor documents but those with a doc_id divisible by 100.
    rng = random.Random(5)
    rows = [(i, _prose(rng, 60) if i % 4 else "### ".join(_prose(rng, 60).split())) for i in range(1200)]
    folder = run_dir(spark, "classifier-test")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id % 100 <> 0").selectExpr("doc_id", "int(doc_id % 4 <> 0) as quality").write.parquet(f"{folder}/labels.parquet")
    passed = docs.where("doc_id % 4 <> 0 or doc_id % 100 = 0")
    kept = [r.doc_id for r in apply_quality_model(spark, passed, folder).collect()]
    assert not [i for i in kept if i % 4 == 0] and len(kept) >= 0.98 * 900


def test_endless_white_space_is_encoded_like_other_text(spark):
    """Two million equal white-space characters in a row, made up for the test."""
    path = tokenizer_file("byte_bpe_50k.json")
    texts = ["a" + white * 2_000_000 + end for white, end in ((" ", "b"), ("\n", "b"), ("\t", ""), (" ", ""))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(path)
    ids = [library.encode(text, add_special_tokens=False).ids for text in texts]
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, path).collect()}
    assert counts == {i: len(found) for i, found in enumerate(ids)}
    closed = [np.array([*found, 0], "<u4") for found in ids]
    for row in pack_documents(docs, path).collect():
        assert zlib.crc32(closed[row["doc_id"]][row["start"]:row["start"] + row["length"]]) == row["ids_crc32"]


def test_rule_sample_reads_few_partitions(spark):
    """Each of 40 partitions could fill the sample; a counter sees how many are read."""
    read = spark.sparkContext.accumulator(0)

    def mark(batches):
        read.add(1)
        yield from batches
    docs = spark.range(8000, numPartitions=40).select(F.lit("some words in a row ").alias("text"))
    staged = with_text_basics(docs.mapInArrow(mark, "text string"))
    ordered = order_rules(staged, style_rules(), sample_documents=100)
    assert {r.name for r in ordered} == {r.name for r in style_rules()}
    assert read.value <= len(ordered) + 3


def test_likely_rows_keep_every_match_and_few_others(spark):
    ids = spark.range(0, 60_000, 6).selectExpr("int(id) as doc_id").unionByName(spark.sql("select int(null) as doc_id"))
    rows = spark.range(-30_000, 60_000).withColumnRenamed("id", "doc_id")
    found = {r.doc_id for r in likely_rows(rows, ids).collect()}
    assert found >= set(range(0, 60_000, 6)) and len(found) < 10_000 + 0.15 * 80_000
    assert likely_rows(rows, ids.limit(0)).count() == 0


def _texts_shuffled(frame) -> list[str]:
    """The outputs of exchanges in the plan of ``frame`` that hold a text column."""
    plan = frame._jdf.queryExecution().explainString(
        frame.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [s for s in re.findall(r"Exchange[^\n]*\nInput \[\d+\]: \[([^\]]*)\]", plan) if "text#" in s]
