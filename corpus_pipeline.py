"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as read back from Parquet. All but the
last return them with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.exact_duplicates import exact_duplicates
from logwarden.llm.near_duplicates import near_duplicate_components
from logwarden.llm.packing import pack_documents
from logwarden.llm.quality_model import keep_good_documents
from logwarden.llm.quality_rules import quality_cascade
from logwarden.llm.tables import ascii_lower, corpus_table, join_small, tokenizer_file
from logwarden.session import run_dir

def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``; rows that have none stay."""
    ids = dropped.select("doc_id").where("doc_id is not null").distinct()
    return join_small(docs, ids, "doc_id", "left_anti", broadcast_rows=500_000)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects, empty ones among them."""
    return quality_cascade(docs).where("rejected_by is null").select(docs.columns)


def apply_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model scores as poor; it learns from all labelled documents, dropped ones too."""
    labels, examples = corpus_table(spark, data_dir, "labels"), corpus_table(spark, data_dir, "documents")
    return keep_good_documents(docs, labels, examples).select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest doc_id, once."""
    found = exact_duplicates(docs)
    kept = _without(docs, found.where("not kept"))
    if not found.where("kept").groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.withColumn("_text", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))
        kept = kept.dropDuplicates(["doc_id", "_text"])
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id."""
    return _without(docs, near_duplicate_components(docs).where("doc_id <> component_id")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_model),
    ("exact dedup", drop_exact_duplicates),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table; each result is written to the shared folder and read again."""
    folder = run_dir(spark, "corpus")
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
