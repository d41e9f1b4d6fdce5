"""Arrow batches as NumPy arrays, cut into slices of bounded text size.

A Spark task sees record batches with a fixed number of rows, which says nothing about their
bytes. Vectorised text code needs several temporary arrays per byte, so every function here works
on slices whose texts together stay near ``SLICE_BYTES`` (a single longer text is its own slice).
"""

from __future__ import annotations

import contextlib
import ctypes
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def release_memory() -> None:
    """Returns freed memory to the system, as all workers of an executor share its limit, idle ones too."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


@contextlib.contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Sets how many rows Spark sends to Python at once, for a job that runs inside the block."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def text_slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices with about ``most`` bytes of ``text``."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
        del batch
        release_memory()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of ``column`` as one byte array and its row offsets; null counts as empty."""
    values = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def byte_texts(column: pa.Array) -> list[bytes]:
    """Each text of ``column`` as UTF-8 bytes; null counts as empty."""
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and each row's first word number (one more entry)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges + 1]  # a word never crosses from one row into the next
    last[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any of their bits may serve as a key."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_HASH = mix64(np.arange(1, 257, dtype=np.uint64) * _ODD)


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    bases = int(_ODD), pow(int(_ODD), -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.full(1 << bits, base, dtype=np.uint64)) for base in bases)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``data[start:end]``; equal spans have equal hashes in any data."""
    power, inverse = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_HASH[data] * power[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * inverse[starts])
