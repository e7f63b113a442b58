"""Text helpers expressed as Spark column expressions (no Python per row)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a shipped line before parsing.
LINE_TRIM_CHARS = " \t\r\n"


def strip_line(col: Column) -> Column:
    """Remove spaces, tabs, CR and LF at both ends (``trim`` alone only drops spaces)."""
    return F.trim(col, F.lit(LINE_TRIM_CHARS))


def blank_to_null(col: Column) -> Column:
    """Empty text counts as missing."""
    return F.nullif(col, F.lit(""))


def first_present(*cols: Column) -> Column:
    """First argument that is neither null nor empty text."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def percent_decode(col: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8 bytes, keeping ``+`` and stray ``%`` literal.

    ``url_decode`` alone would turn ``+`` into a space and fail on a lone
    ``%``; escaping both first leaves only well-formed escapes to decode.
    Invalid UTF-8 byte sequences decode to U+FFFD.
    """
    lone_pct = F.regexp_replace(col, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(F.regexp_replace(lone_pct, r"\+", "%2B"))


def contains_any(text: Column, patterns: Sequence[str]) -> Column:
    """``array<string>`` of the patterns found in lower(text), in list order."""
    lowered = F.lower(text)
    return F.filter(F.array(*[F.lit(p) for p in patterns]),
                    lambda p: F.contains(lowered, F.lower(p)))


def glob_to_regex(glob: str) -> str:
    """Translate a shell glob to an anchored Java regex.

    ``*`` matches any text including ``/``, ``?`` one character; everything
    else is literal and case-sensitive. The pattern matches the whole text.
    """
    out = []
    for part in re.split(r"([*?])", glob):
        if part == "*":
            out.append(".*")
        elif part == "?":
            out.append(".")
        elif part:
            out.append(re.escape(part))
    return r"(?s)\A" + "".join(out) + r"\z"


def matches_any_glob(col: Column, globs: Sequence[str]) -> Column:
    """True when the text matches a glob; null text never matches."""
    regex = "|".join(f"(?:{glob_to_regex(g)})" for g in globs)
    return F.coalesce(col.rlike(regex), F.lit(False))
