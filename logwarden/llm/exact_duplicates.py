"""Exact duplicates by content-defined chunk recipes.

Each text is cut where its own bytes say so, and every chunk is named by a short fingerprint. All
chunks with one fingerprint are then checked against each other by their SHA-256; a fingerprint
that stands for different chunks is widened by it. With identifiers verified like that, texts are
equal exactly when their ordered lists of identifiers are. Only these lists are shuffled, never
the texts, which are read once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.arrow_text import utf8_slices
from logwarden.llm.tables import corpus_table, join_small
from logwarden.session import ensure_checkpoint_dir

WINDOW = 32
MIN_CHUNK = 1 << 10
MAX_CHUNK = 1 << 16
#: A boundary follows a window whose hash has this many leading zero bits: every 4 KB on average.
BOUNDARY_BITS = 12
FINGERPRINT_BITS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)

_RECIPE = "doc_id long, text_sha256 string, chunks array<struct<fingerprint:long,digest:binary>>"


def _boundaries(data: np.ndarray) -> np.ndarray:
    """Places after which the rolling hash of the last 32 bytes asks for a cut."""
    rolled, width = _GEAR[data], 1
    while width < WINDOW:
        older = np.zeros_like(rolled)
        older[width:] = rolled[:-width] << np.uint32(width)
        rolled, width = rolled + older, 2 * width
    return np.flatnonzero(rolled >> np.uint32(32 - BOUNDARY_BITS) == 0) + 1


def chunk_ends(places: np.ndarray, begin: int, end: int) -> list[int]:
    """Ends of the chunks of the text at ``begin:end``; the same text gives the same chunks anywhere."""
    ends, last = [], begin
    for place in [*places[np.searchsorted(places, begin):np.searchsorted(places, end)].tolist(), end]:
        while place - last > MAX_CHUNK:
            last += MAX_CHUNK
            ends.append(last)
        if place - last >= MIN_CHUNK or place == end and place > last:
            ends.append(place)
            last = place
    return ends


def _recipes(batches, bits):
    kind = pa.list_(pa.struct([("fingerprint", pa.int64()), ("digest", pa.binary())]))
    for batch in batches:
        digests, recipes = [], []
        for _, data, offsets in utf8_slices(batch.column("text")):
            data = _LOWER[data]
            places, whole = _boundaries(data), memoryview(data)
            for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                digests.append(hashlib.sha256(whole[begin:end]).hexdigest())
                recipe, last = [], begin
                for stop in chunk_ends(places, begin, end):
                    chunk = whole[last:stop]
                    fingerprint = (xxhash.xxh3_64_intdigest(chunk) >> (64 - bits)) - (1 << (bits - 1))
                    recipe.append((fingerprint, hashlib.sha256(chunk).digest()))
                    last = stop
                recipes.append(recipe)
        yield pa.record_batch([batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(recipes, kind)],
                              names=["doc_id", "text_sha256", "chunks"])


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS) -> DataFrame:
    """Group the rows of ``docs(doc_id, text, ...)`` by equal text, A-Z and a-z being the same.

    Returns one row per row: ``doc_id``, ``keep_id`` (the largest doc_id of the group, whose row
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text. A null text equals
    an empty one. Rows without a doc_id stay only if their whole group has none; rows that repeat
    the doc_id that stays are all marked as kept. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    recipes = docs.mapInArrow(lambda batches: _recipes(batches, fingerprint_bits), _RECIPE).checkpoint()
    # With 64 bits, even 10^11 different chunks share a fingerprint only a few hundred times.
    shared = (recipes.select(F.inline("chunks")).groupBy("fingerprint")
              .agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
              .where("low <> high").select("fingerprint").collect())
    ambiguous = F.array(*[F.lit(row[0]) for row in shared]).cast("array<bigint>")
    verified = F.transform("chunks", lambda c: F.struct(
        c["fingerprint"].alias("fingerprint"),
        F.when(F.array_contains(ambiguous, c["fingerprint"]), c["digest"]).otherwise(F.lit(b"")).alias("more")))
    named = recipes.select("doc_id", "text_sha256", verified.alias("recipe"))
    groups = (named.groupBy("recipe").agg(F.first("text_sha256").alias("text_sha256"), F.max("doc_id").alias("largest"),
                                          F.count("*").alias("copies")).where("copies > 1").drop("recipe"))
    # Equal recipes have one SHA-256, which leads each row to its group without moving the recipes.
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("largest"))
    return join_small(recipes.select("doc_id", "text_sha256"), groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
