"""Readers of the corpus tables and small column helpers shared by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters \x20 and \x09-\x0D, which separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

#: Greatest size of the bitmap that stands for a set of ids: 16 MB.
MOST_ID_BITS = 1 << 27


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``<data_dir>/<name>.parquet``, through Spark's own file systems."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def join_small(rows: DataFrame, other: DataFrame, on: str, how: str, broadcast_rows: int = 100_000) -> DataFrame:
    """Join ``rows`` with a table that is mostly small, without shuffling ``rows`` if it is.

    ``other`` is written to the shared folder and counted; only up to ``broadcast_rows`` rows are
    broadcast. Beyond that both sides are shuffled, and adaptive execution splits skewed keys.
    """
    other = other.checkpoint()
    return rows.join(F.broadcast(other) if other.count() <= broadcast_rows else other, on, how)


def likely_rows(rows: DataFrame, ids: DataFrame, on: str = "doc_id") -> DataFrame:
    """``rows`` without most of those whose ``on`` is not in ``ids(on)``, for a join with ``ids`` that follows.

    The join then shuffles few rows in vain. Hashed ids are looked up in a broadcast bitmap with at least
    eight bits per id, so every row with a match stays, and about a tenth of the others. Beyond 16
    million ids the bitmap grows no further and lets more of the others through.
    """
    bits = min(MOST_ID_BITS, 1 << max(15, (8 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64(F.col(on).cast("long")), F.lit(bits)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = (ids.select(part.alias("_part"), bit.alias("_bit")).repartition("_part")
              .groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("long")
    return (rows.join(F.broadcast(bitmap), part == F.col("_part"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns))
