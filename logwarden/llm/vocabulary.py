"""Byte-level BPE vocabularies, read from tokenizer JSON files."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache

import tiktoken

# How byte-level BPE vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """``ids`` by token bytes, ``merges`` in rank order as pairs of token bytes, ``special`` ids by text."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]


def _printable_bytes() -> dict[str, int]:
    """Characters that stand for bytes in vocabulary files: printable Latin-1 as is, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer; other kinds raise ValueError."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    split, model = data.get("pre_tokenizer") or {}, data["model"]
    if (split.get("type"), split.get("add_prefix_space"), data.get("normalizer")) != ("ByteLevel", False, None):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    table = _printable_bytes()
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    raw = lambda token: bytes(table[c] for c in token)
    ids = {raw(t): i for t, i in model["vocab"].items() if t not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return Vocabulary(ids, [(raw(a), raw(b)) for a, b in pairs], special)


@lru_cache(maxsize=4)
def fast_encoding(path: str) -> tiktoken.Encoding:
    """The same tokenizer for tiktoken, which merges by id: ids of merged tokens must rise with rank."""
    words = load_vocabulary(path)
    merged = [words.ids[a + b] for a, b in words.merges]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids don't follow the merge ranks")
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=words.ids,
                             special_tokens=words.special)
