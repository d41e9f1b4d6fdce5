"""First matching text rule for batches of texts.

A LIKE pattern can only match a text that holds the pattern's longest plain piece, and so any four bytes of
that piece. Of these, the four that fewest rules share are the rule's key. One pass over the bytes of a batch
finds where keys occur, and each rule is then tested on the texts that hold its key. Rules without a piece of
four bytes are tested on every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.functions.text import like_to_regex

SIGN_ANY, SIGN_NEG, SIGN_POS = "any", "neg", "pos"
KEY_BYTES = 4


@dataclass(frozen=True)
class Rule:
    priority: int
    tag: str
    pattern: str
    sign: str


def _keys(patterns: list[str]) -> list[int | None]:
    """For each pattern four bytes of its longest plain piece, as a number; None if that is shorter."""
    pieces = [max(re.split("[%_]", p), key=len).encode() for p in patterns]
    parts = [[int.from_bytes(p[i : i + KEY_BYTES], "little") for i in range(len(p) - KEY_BYTES + 1)] for p in pieces]
    rules_with = Counter(key for keys in parts for key in set(keys))
    return [min(keys, key=rules_with.__getitem__, default=None) for keys in parts]


def like_test(pattern: str) -> Callable[[pa.Array], pa.Array]:
    """A function that tests texts against a LIKE pattern without escape character."""
    plain = pattern.strip("%")
    if not plain or re.search("[%_]", plain):
        regex = like_to_regex(pattern)
        return lambda texts: pc.match_substring_regex(texts, regex)
    if not pattern.startswith("%"):
        return (lambda texts: pc.starts_with(texts, plain)) if pattern.endswith("%") else (lambda texts: pc.equal(texts, plain))
    return (lambda texts: pc.match_substring(texts, plain)) if pattern.endswith("%") else (lambda texts: pc.ends_with(texts, plain))


def _slot(keys: np.ndarray) -> np.ndarray:
    """A 16-bit hash of four-byte numbers."""
    return (keys * np.uint32(2654435761)) >> np.uint32(16)


class RuleSearch:
    """Rules in order of priority, prepared for :meth:`priorities`."""

    def __init__(self, rules: list[Rule]):
        self.rules = [(key, r.sign, like_test(r.pattern)) for key, r in zip(_keys([r.pattern for r in rules]), rules, strict=True)]
        self.of_rule = np.array([r.priority for r in rules], dtype=np.int32)
        self.keys = np.array(sorted({key for key, _, _ in self.rules if key is not None}), dtype=np.uint32)
        self.known = np.zeros(1 << 16, dtype=bool)
        self.known[_slot(self.keys)] = True

    def _texts_with(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """For each key, the texts that hold it (and perhaps a few that do not)."""
        texts = texts.cast(pa.large_string())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(bounds[-1] - bounds[0]) if len(texts) else 0
        if size < KEY_BYTES:
            return {}
        at_byte = np.ndarray(size - KEY_BYTES + 1, dtype="<u4", buffer=data, offset=int(bounds[0]), strides=(1,))
        places = np.flatnonzero(self.known[_slot(at_byte)])
        found = at_byte[places]
        order = np.argsort(found, kind="stable")
        found, rows = found[order], np.searchsorted(bounds[1:] - bounds[0], places[order], side="right")
        first, last = (np.searchsorted(found, self.keys, side=side) for side in ("left", "right"))
        return {int(key): rows[a:b] for key, a, b in zip(self.keys, first, last, strict=True) if b > a}

    def priorities(self, texts: pa.Array, signs: pa.Array) -> pa.Array:
        """Priority of the first rule that matches each text and the sign of its amount; NULL if none does."""
        signs = signs.to_numpy(zero_copy_only=False)
        winner = np.full(len(texts), -1)
        holding, every, none = self._texts_with(texts), np.arange(len(texts)), np.empty(0, dtype=np.int64)
        for k, (key, sign, matches) in enumerate(self.rules):
            rows = every if key is None else holding.get(key, none)
            rows = rows[winner[rows] < 0]
            if sign != SIGN_ANY:
                rows = rows[signs[rows] == {SIGN_NEG: -1, SIGN_POS: 1}.get(sign, 2)]
            if len(rows):
                hit = matches(texts.take(pa.array(rows))).fill_null(False).to_numpy(zero_copy_only=False)
                winner[rows[hit]] = k
        return pa.array(self.of_rule[winner], mask=winner < 0)
