"""Adaptive context-mixing range coder for blocks of token ids.

Three predictors share the work. Order 2 remembers which id last followed the two ids before,
order 1 which id last followed the one before, and order 0 counts all ids seen so far. Each id is
coded in a mixture of the three: the shares of orders 2 and 1 are learned from how often they were
right at their present confidence, and order 0 spreads the rest over the whole vocabulary.

A block is cut into lanes that are coded side by side, so that every step is a few NumPy calls over
all lanes instead of Python work per id. The lanes share one model, which starts empty in each
block: a block can be read without any other, and damage stays inside it (``zlib.crc32`` of the ids
is checked on reading).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER = struct.Struct("<IIII")  # ids, lanes, largest id + 1, crc32 of the ids
MAX_LANES, LANE_IDS = 8192, 128
SHARE_BITS = 12  # resolution of the orders' shares
LEAST_SHARE = 16
CONTEXT_BITS = 16
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)
GAIN = np.array([0, 1, 2, 2])  # confidence above 1 after another right guess, by the confidence before


class Mixture:
    """The predictions after the ids seen so far; encoder and decoder feed it the same ids."""

    def __init__(self, vocabulary: int, lanes: int):
        self.vocabulary = vocabulary
        self.total_bits = max(14, int(vocabulary - 1).bit_length() + 1)
        self.counts = np.zeros(vocabulary, dtype=np.int64)
        self.fresh: list[np.ndarray] = []
        # By context: (id + 1) * 4 + confidence; zero where the context is new.
        self.after2, self.after1 = (np.zeros(1 << CONTEXT_BITS, dtype=np.int64) for _ in range(2))
        # By state (both confidences, and whether the guesses agree): order 2, order 1 or neither was right.
        self.right = np.ones((32, 3), dtype=np.int64)
        self.key1 = self.key2 = np.zeros(lanes, dtype=np.int64)
        self.steps = 0
        self.refresh()

    def refresh(self) -> None:
        """Order-0 frequencies: one for every id, the rest in proportion to the counts."""
        if self.fresh:
            self.counts += np.bincount(np.concatenate(self.fresh), minlength=self.vocabulary)
            self.fresh = []
        total = 1 << self.total_bits
        width = 1 + self.counts * (total - self.vocabulary) // max(1, int(self.counts.sum()))
        width[int(self.counts.argmax())] += total - int(width.sum())
        # Behind the last id stands the whole range, for ids that a higher order has coded.
        self.edges = np.concatenate([[0], np.cumsum(width), [0, total]]).astype(np.uint64)
        self.width, self.owner = width, None

    def id_at(self, position: np.ndarray) -> np.ndarray:
        """The ids whose order-0 intervals hold ``position``."""
        if self.owner is None:
            self.owner = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.width)
        return self.owner[position]

    def predict(self) -> None:
        """Looks up each lane's two guesses and sets the bounds of the orders' shares."""
        self.found2, self.found1 = self.after2[self.key2], self.after1[self.key1]
        self.guess2, self.guess1 = self.found2 >> 2, self.found1 >> 2  # id + 1
        self.sure2, self.sure1 = self.found2 & 3, self.found1 & 3
        self.state = (self.guess2 == self.guess1) * 16 + self.sure2 * 4 + self.sure1
        spare = (1 << SHARE_BITS) - 3 * LEAST_SHARE
        share = LEAST_SHARE + self.right[:, :2] * spare // self.right.sum(axis=1, keepdims=True)
        bounds = np.zeros((32, 4), dtype=np.uint64)
        bounds[:, 1:3], bounds[:, 3] = np.cumsum(share, axis=1), 1 << SHARE_BITS
        self.bounds = bounds.reshape(-1)

    def learn(self, ids: np.ndarray) -> None:
        """Moves on by one id in each lane."""
        self.right += np.bincount(self.state * 3 + self.which, minlength=96).reshape(32, 3)
        new = ids * 4 + 5
        self.after2[self.key2] = new + self.right2 * GAIN[self.sure2]
        self.after1[self.key1] = new + self.right1 * GAIN[self.sure1]
        mask = (1 << CONTEXT_BITS) - 1
        self.key2 = (self.key1 * 40503 + ids * 69069) & mask
        self.key1 = ids & mask
        self.fresh.append(ids)
        self.steps += 1
        if self.steps % 64 == 0 or self.steps & (self.steps - 1) == 0:
            self.refresh()

    def code(self, ids: np.ndarray, interval: Interval) -> None:
        """Narrows each lane's interval to its id: first the order that knew it, then order 0 if none did."""
        self.right2, self.right1 = self.guess2 == ids + 1, self.guess1 == ids + 1
        self.which = 2 - np.maximum(self.right2 * 2, self.right1)
        share = self.state * 4 + self.which
        interval.narrow(self.bounds[share], self.bounds[share + 1], SHARE_BITS)
        place = np.where(self.which == 2, ids, self.vocabulary + 1)
        interval.narrow(self.edges[place], self.edges[place + 1], self.total_bits)


class Interval:
    """Each lane's current interval ``[low, low + width)`` of 64-bit numbers."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, dtype=np.uint64)
        self.width = np.full(lanes, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)

    def narrow(self, start: np.ndarray, end: np.ndarray, bits: int) -> None:
        unit = self.width >> np.uint64(bits)
        self.low += unit * start
        self.width = unit * (end - start)

    def settled(self) -> np.ndarray:
        """Lanes narrower than one 32-bit word; they are cut at the next word, which fixes their upper word."""
        lanes = np.flatnonzero(self.width <= LOW_WORD)
        self.width[lanes] = np.minimum(self.width[lanes], LOW_WORD - (self.low[lanes] & LOW_WORD) + np.uint64(1))
        return lanes

    def widen(self, lanes: np.ndarray) -> None:
        self.low[lanes] <<= WORD
        self.width[lanes] <<= WORD


def encode(ids: np.ndarray) -> bytes:
    """One block: header, two words for each lane, then the words in the order a reader needs them."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    size = len(ids)
    lanes = min(MAX_LANES, max(1, size // LANE_IDS))
    vocabulary = int(ids.max()) + 1 if size else 1
    header = HEADER.pack(size, lanes, vocabulary, zlib.crc32(ids.tobytes()))
    if not size:
        return header
    steps = -(-size // lanes)
    padded = np.zeros(steps * lanes, dtype=np.int64)
    padded[:size] = ids
    mixture, interval = Mixture(vocabulary, lanes), Interval(lanes)
    out_lanes, out_words = [], []
    for now in np.ascontiguousarray(padded.reshape(lanes, steps).T):
        mixture.predict()
        mixture.code(now, interval)
        done = interval.settled()
        out_lanes.append(done)
        out_words.append(interval.low[done] >> WORD)
        interval.widen(done)
        mixture.learn(now)
    every = np.arange(lanes)
    lane = np.concatenate([*out_lanes, every, every])
    word = np.concatenate([*out_words, interval.low >> WORD, interval.low & LOW_WORD])
    # A reader holds two words of each lane, so where the writer settled a lane's n-th word, it needs word n + 2.
    order = np.argsort(lane, kind="stable")
    words = word[order]
    first = np.searchsorted(lane[order], every)
    ahead = np.empty(len(lane), dtype=np.uint64)
    ahead[order[:-2]] = words[2:]
    body = np.concatenate([words[first], words[first + 1], ahead[: len(lane) - 2 * lanes]])
    return header + body.astype("<u4").tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged block raises ``ValueError``."""
    size, lanes, vocabulary, check = HEADER.unpack_from(block)
    if not size:
        return np.zeros(0, dtype="<u4")
    words = np.frombuffer(block, dtype="<u4", offset=HEADER.size).astype(np.uint64)
    code = (words[:lanes] << WORD) | words[lanes : 2 * lanes]
    at, steps = 2 * lanes, -(-size // lanes)
    out = np.empty((steps, lanes), dtype=np.int64)
    mixture, interval = Mixture(vocabulary, lanes), Interval(lanes)

    def position(width: np.ndarray, low: np.ndarray, bits: int) -> np.ndarray:
        return np.minimum((code - low) // (width >> np.uint64(bits)), np.uint64((1 << bits) - 1))

    for step in range(steps):
        mixture.predict()
        share, state = position(interval.width, interval.low, SHARE_BITS), mixture.state * 4
        bound2, bound1 = mixture.bounds[state + 1], mixture.bounds[state + 2]
        in2, in1 = share < bound2, share < bound1
        # Where neither guess was right, the place inside the rest of the interval gives the id.
        unit = interval.width >> np.uint64(SHARE_BITS)
        rest = unit * (np.uint64(1 << SHARE_BITS) - bound1)
        place = position(rest, np.minimum(interval.low + unit * bound1, code), mixture.total_bits)
        now = np.where(in2, mixture.guess2 - 1, np.where(in1, mixture.guess1 - 1, mixture.id_at(place.astype(np.int64))))
        if int(now.max()) >= vocabulary or int(now.min()) < 0:
            raise ValueError("damaged block of token ids")
        mixture.code(now, interval)
        done = interval.settled()
        if at + len(done) > len(words):
            raise ValueError("damaged block of token ids")
        interval.widen(done)
        code[done] = (code[done] << WORD) | words[at : at + len(done)]
        at += len(done)
        mixture.learn(now)
        out[step] = now
    ids = np.ascontiguousarray(out.T).reshape(-1)[:size].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("damaged block of token ids")
    return ids
