"""Statistics of a text as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.tables import WHITE_SPACE

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than white space; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def characters_in(text: Column, characters: str) -> Column:
    """How many characters of ``text`` belong to ``characters``, written as a regex character class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def word_characters(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more in the text, the first one included.

    Windows are compared by 64-bit hashes. Texts without a repeat end there; in the others the
    windows are sorted, so that equal ones are neighbours, and their places are merged in order.
    """
    def places(sorted_windows: Column) -> Column:
        last = F.size(sorted_windows) - 1
        repeats = F.filter(sorted_windows, lambda w, i: (
            ((i > 0) & (F.get(sorted_windows, i - 1)["hash"] == w["hash"]))
            | ((i < last) & (F.get(sorted_windows, i + 1)["hash"] == w["hash"]))))
        return F.array_sort(F.transform(repeats, lambda w: w["place"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, i: F.least(
            F.coalesce(F.get(starts, i + 1) - at, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def in_words(found: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(found) - REPEAT_WINDOW), lambda i: F.xxhash64(
            *[F.get(found, i + k) for k in range(REPEAT_WINDOW)]))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            let(F.sort_array(F.transform(h, lambda value, i: F.struct(value.alias("hash"), i.alias("place")))),
                lambda windows: let(places(windows), covered))))

    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(let(words, in_words)).cast("long")


def with_text_basics(docs: DataFrame) -> DataFrame:
    """Add ``text`` with null as empty, its ``words`` and their number, for the functions above.

    ``inline`` holds the split words in one place: later filters on them stay above it, instead of
    being moved below and splitting the text again for every mention.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "words", "n_words")]
    split = F.inline(F.array(F.struct(text.alias("text"), words_of(text).alias("words"))))
    return docs.select(*others, split).withColumn("n_words", F.size("words").cast("long"))
