"""Packing of token sequences into as few fixed-size sequences as possible.

Documents become pieces of at most ``capacity`` tokens. Partitions pack their pieces on their own,
best fit in falling length. Dual-feasible functions give lower bounds that prove how few sequences
can do; while the total exceeds the bound, partitions with a gap hand over the pieces of their
unfilled sequences, which are dealt out to fewer partitions and packed again.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.bpe_codec import token_ids
from logwarden.llm.tables import corpus_table, tokenizer_file
from logwarden.session import ensure_checkpoint_dir

CAPACITY = 2048
END_OF_DOCUMENT = 0
#: Pieces that one task packs.
TASK_PIECES = 20_000
#: Rounds of exchange at most; each deals out far fewer pieces than the one before.
MAX_ROUNDS = 6

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(batches, path, capacity, end_id):
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.append(token_ids(path, text or ""), end_id).astype("<u4")
            first = len(ids) % capacity or capacity
            cuts = [0, *range(first, len(ids) + 1, capacity)]
            rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)],
                              names=["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokens of each row of ``docs(doc_id, text, ...)`` and a closing ``end_id``, cut into pieces.

    Only documents of more than ``capacity`` tokens are cut; then all pieces but the first are
    full. Null and empty texts are one piece with ``end_id`` alone.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(lambda batches: _pieces(batches, tokenizer, capacity, end_id), _PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of every length, and the number of bins."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    spaces, count = 0, 0                                            # bit s is set if a bin has s free
    for place in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[place])
        fitting = spaces >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[free].pop()
            if not open_bins[free]:
                spaces ^= 1 << free
        else:
            free, chosen, count = capacity, count, count + 1
        bins[place], offsets[place] = chosen, capacity - free
        if free > size:
            open_bins[free - size].append(chosen)
            spaces |= 1 << (free - size)
    return bins, offsets, count


def dual_feasible_sums(lengths: np.ndarray, capacity: int) -> list[float]:
    """Sums of dual-feasible functions of the lengths; each is a lower bound of the number of bins.

    The first is the plain total. The next round ``(k + 1) * length / capacity`` down to whole
    k-ths; the last count lengths over ``capacity - e`` as whole bins and those under e as nothing.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(float)
    size = np.arange(capacity + 1)
    sums = [float(counts @ size) / capacity]
    for k in range(1, 21):
        scaled = (k + 1) * size
        sums.append(float(counts @ np.where(scaled % capacity == 0, size / capacity, scaled // capacity / k)))
    for e in range(capacity // 32, capacity // 2 + 1, max(1, capacity // 32)):
        sums.append(float(counts @ np.where(size > capacity - e, 1.0, np.where(size >= e, size / capacity, 0.0))))
    return sums


def _packer(capacity: int, turn: int):
    return lambda rows: _pack(rows, capacity, turn)


def _pack(rows: pd.DataFrame, capacity: int, turn: int) -> pd.DataFrame:
    """Pack one partition; its first row carries the number of bins and the bounds."""
    lengths = rows["length"].to_numpy()
    bins, rows["offset"], count = best_fit_decreasing(lengths, capacity)
    filled = np.bincount(bins, lengths)
    sums = dual_feasible_sums(lengths, capacity)
    rows["sequence_id"] = (turn << 56) + (int(rows["part"].iloc[0]) << 24) + bins
    rows["unfilled"] = (filled[bins] < capacity) & (count > max(sums) + 1e-9)
    rows["bins"] = [count] + [None] * (len(rows) - 1)
    rows["bounds"] = [sums] + [None] * (len(rows) - 1)
    return rows.drop(columns="part")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, task_pieces: int = TASK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``.

    Pieces of a sequence follow each other without a gap from offset 0. Lengths are 1 to
    ``capacity``. Pieces are packed once each, repeated rows included; no piece is dropped.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    schema += ", offset long, sequence_id long, unfilled boolean, bins long, bounds array<double>"
    result, last, rest, left = None, None, pieces, pieces.count()
    settled_bins, replaced_bins, bound = 0, math.inf, None
    for turn in range(MAX_ROUNDS):
        parts = -(-left // task_pieces) or 1
        dealt = rest.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts)))
        packed = dealt.groupBy("part").applyInPandas(_packer(capacity, turn), schema).checkpoint()
        bins, left, unfilled_bins = packed.agg(
            F.coalesce(F.sum("bins"), F.lit(0)), F.count_if("unfilled"),
            F.count_distinct(F.when(F.col("unfilled"), F.col("sequence_id")))).first()
        if bins >= replaced_bins:
            break  # the exchange saved nothing: the packing before it stays
        if last is not None:
            closed = last.where("not unfilled")
            result = closed if result is None else result.unionByName(closed)
        last = packed
        if bound is None:
            sums = packed.select(F.posexplode("bounds")).groupBy("pos").agg(F.sum("col")).collect()
            bound = max((math.ceil(s[1] - 1e-6) for s in sums), default=0)
        if settled_bins + bins <= bound or parts == 1:
            break
        settled_bins, replaced_bins = settled_bins + bins - unfilled_bins, unfilled_bins
        rest = packed.where("unfilled").select(columns)
    result = last if result is None else result.unionByName(last)
    return result.select(*columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs(doc_id, text, ...)`` and place every piece in a sequence of ``capacity`` tokens."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
