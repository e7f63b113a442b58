"""Heuristic quality rules, applied as a short-circuit cascade of built-in expressions.

A document is rejected by the first rule that fires; later rules aren't evaluated for it. So the
order decides the cost, not the verdict. It comes from a sample: rules that reject much per second
of work go first.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import corpus_table
from logwarden.llm.text_statistics import (SYMBOLS, characters_in, duplicate_lines, repeated_words,
                                           with_text_basics, word_characters)

#: Documents on which the rules' cost and selectivity are measured. The sample only orders the rules.
SAMPLE_DOCUMENTS = 1000

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition over ``text``, ``words`` and ``n_words``."""

    name: str
    rejects: Column


def short_text() -> Rule:
    return Rule("few_words", F.col("n_words") < MIN_WORDS)


def repetitive_text() -> Rule:
    return Rule("repeated_phrases", 100 * repeated_words(F.col("words")) > MAX_REPEATED_PERCENT * F.col("n_words"))


def style_rules() -> list[Rule]:
    """Signs of text that isn't prose: symbols, shouting, lists of links, repeated lines, odd words."""
    text, words, n_words = F.col("text"), F.col("words"), F.col("n_words")
    lettered = F.size(F.filter(words, lambda w: w.rlike(r"\p{L}")))
    lines = F.size(F.split(text, "\n"))
    return [
        Rule("many_symbols", 10 * characters_in(text, SYMBOLS) > n_words),
        Rule("few_lettered_words", 10 * lettered < 7 * n_words),
        Rule("shouting", 10 * characters_in(text, r"\p{Lu}") > 3 * characters_in(text, r"\p{L}")),
        Rule("word_length", ~word_characters(words).between(2 * n_words, 15 * n_words)),
        Rule("repeated_lines", 10 * duplicate_lines(text) > 4 * lines),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_documents: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """Rules in falling order of documents rejected per second, measured on the first documents of ``docs``.

    ``docs`` has the columns the rules read. Only verdicts are fetched, so Spark stops reading after the
    first partition that fills the sample. What a run takes without any rule isn't charged to the
    rules. A rule that the sample never triggers goes last, the cheapest of them first. An empty
    table leaves the order as it is.
    """
    def run(rejects: Column) -> tuple[int, float]:
        began = time.perf_counter()
        hits = docs.select(F.coalesce(rejects, F.lit(False)), "n_words").limit(sample_documents).collect()
        return sum(hit for hit, _ in hits), time.perf_counter() - began

    if docs.isEmpty():
        return rules
    run(F.lit(False))
    idle = run(F.lit(False))[1]
    measured = []
    for rule in rules:
        rejected, seconds = run(rule.rejects)
        seconds = max(seconds - idle, 0.001)
        measured.append((-rejected / seconds, seconds, rule))
    return [rule for *_, rule in sorted(measured, key=lambda m: m[:2])]


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the document, null if none does; stops at the first hit."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, rule.name).otherwise(verdict)
    return verdict


def quality_cascade(docs: DataFrame, rules: list[Rule] | None = None,
                    sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Add ``rejected_by`` to ``docs``: the rule that rejected the document, null for kept ones.

    Null texts count as empty and are rejected as too short. All other columns and all rows stay
    as they are, repeated rows too; a column named ``rejected_by`` is replaced.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    staged = with_text_basics(docs.select(own.alias("row"), F.col("text")))
    chosen = order_rules(staged, rules or [short_text(), repetitive_text(), *style_rules()], sample_documents)
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "rejected_by"]
    return staged.select(*columns, first_rejection(chosen).alias("rejected_by"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's base statistics, the base rules' verdict and whether the whole cascade keeps it."""
    docs = with_text_basics(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.col("text")
    failed = (F.col("n_words") < MIN_WORDS) | repetitive_text().rejects
    rules = order_rules(docs.where(~failed), style_rules())
    counted = docs.select(
        "doc_id", "n_words", word_characters(F.col("words")).alias("word_chars"), characters_in(text, SYMBOLS).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"), repeated_words(F.col("words")).alias("n_repeat_words"),
        "text", "words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("rejected_by", F.when(F.col("base_failed"), "base").otherwise(first_rejection(rules)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.col("rejected_by").isNull().alias("kept"), "rejected_by"))
