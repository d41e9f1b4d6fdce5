"""A uniform random shuffle into shards whose row counts differ by at most one.

Rows are dealt to parts by a hash. How many rows of each part go to each shard is drawn exactly, as
a random communication matrix with the parts' sizes as row sums and the shards' sizes as column sums
(multivariate hypergeometric). Each part then permutes its rows and cuts them by its row of the
matrix, and each shard permutes what it received: every arrangement is equally likely, and no step
needs more than a part or a bin of a shard in one task.

Defined cases: equal rows are rows of their own; a null key is a key like any other; other columns are
kept, but for those named ``shard`` or ``slot``; an empty table gives empty shards. The order comes from hashes, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.ordering import running_total, uniform

LEAST_PARTS = 256
DRIVER_GROUPS = 64  # groups of parts whose rows are dealt to shards before tasks go on
PART_ROWS = 250_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` items drawn from ``good`` and ``bad`` ones are good.

    The probabilities follow from the most likely count by exact ratios of neighbours. Counts over
    twelve standard deviations away, beyond double precision, are left out. Works for any size.
    """
    low, high = max(0, sample - bad), min(good, sample)
    if low == high:
        return low
    total = good + bad
    likely = (sample + 1) * (good + 1) // (total + 2)
    spread = int(12 * (sample * (good / total) * (bad / total)) ** 0.5) + 40
    first, last = max(low, likely - spread), min(high, likely + spread)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) / (k + 1)) + np.log((sample - k) / (bad - sample + k + 1))
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    heap = np.cumsum(np.exp(chances - chances.max()))
    return first + int(np.searchsorted(heap, rng.random() * heap[-1], side="right"))


def halve(room: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """How many of the places in ``room``, one count for each shard, go to the first ``size`` rows."""
    taken, left = np.zeros_like(room), int(room.sum())
    for s, places in enumerate(room.tolist()):
        left -= places
        taken[s] = hypergeometric(rng, places, left, size)
        size -= int(taken[s])
    return taken


def deal(start: int, sizes: np.ndarray, room: np.ndarray, seed: int, most: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Halves the parts from number ``start`` on until groups of ``most`` remain: ``(start, sizes, room)``.

    Each halving draws from numbers of its own, so it does not matter where it is made.
    """
    if len(sizes) <= most:
        yield start, sizes, room
        return
    half = len(sizes) // 2
    first = halve(room, int(sizes[:half].sum()), np.random.default_rng([seed, start, len(sizes)]))
    yield from deal(start, sizes[:half], first, seed, most)
    yield from deal(start + half, sizes[half:], room - first, seed, most)


def communication_matrix(spark: SparkSession, sizes: np.ndarray, shards: int, seed: int) -> DataFrame:
    """``(part, bounds)``: running sums of the rows each part sends to each shard.

    Shard totals differ by at most one. The driver deals to a few groups of parts, and tasks do the rest.
    """
    total = int(sizes.sum())
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    groups = deal(0, sizes, room, seed, -(-len(sizes) // DRIVER_GROUPS))
    rows = [(start, own.tolist(), places.tolist()) for start, own, places in groups]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dealt = list(deal(row["start"], np.array(row["sizes"]), np.array(row["room"]), seed))
                parts = pa.array([part for part, _, _ in dealt], pa.int32())
                bounds = pa.array([np.cumsum(counts).tolist() for _, _, counts in dealt], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([parts, bounds], ["part", "bounds"])

    given = spark.createDataFrame(rows, "start int, sizes array<long>, room array<long>")
    return given.repartition("start").mapInArrow(finish, "part int, bounds array<long>")


def shuffle_to_shards(rows: DataFrame, key: str, shards: int, seed: int = 1) -> DataFrame:
    """``rows`` with ``shard`` and their ``slot`` in it, gapless from 0.

    ``key`` should tell most rows apart, since rows with equal keys share a part.
    """
    spark = rows.sparkSession
    parts = max(LEAST_PARTS, -(-rows.count() // PART_ROWS))
    given = F.struct(*(F.col(c) for c in rows.columns)).alias("given")
    # Rows with equal keys are told apart by their content, so a repeated task deals them alike.
    content = F.xxhash64(*(F.col(c) for c in rows.columns)).alias("content")
    part = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(parts)).cast("int").alias("part")
    dealt = rows.select(given, part, content, uniform(seed + 1, key).alias("draw"), uniform(seed + 2, key).alias("again"))
    # One count for each part reaches the driver.
    counts = dict(dealt.groupBy("part").count().collect())
    matrix = communication_matrix(spark, np.array([counts.get(p, 0) for p in range(parts)]), shards, seed)
    place = F.row_number().over(Window.partitionBy("part").orderBy("draw", "content")) - 1
    shard = F.size(F.filter("bounds", lambda bound: bound <= F.col("place")))
    sent = dealt.withColumn("place", place).join(matrix, "part").withColumn("shard", shard).drop("bounds")
    slots = running_total(sent, "shard", "again", ["part", "place"], F.lit(1), "slot")
    return slots.select(*(F.col("given")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")), "shard", "slot")
