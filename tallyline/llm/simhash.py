"""Near-duplicate documents by SimHash fingerprints, matched through sharded BK-trees.

Fingerprints within the radius agree fully in at least two of ``radius + 2`` bit pieces. For every
pair of pieces, fingerprints that agree there share a shard; each shard is searched through a
BK-tree, whose children are keyed by their Hamming distance to the parent, so that a search follows
only the edges within the radius of its own distance. Shards travel by shuffle, as fingerprints grow
with the corpus. So that shards do not grow with it, a larger corpus is cut into more pieces, of which
more must agree (three of ``radius + 3``, and so on). A shard larger than ``SHARD_SIZE`` is cut into chunks and every two chunks form a
tree of their own, which keeps all links and bounds each tree.

A tree returns no pairs but links that join the same groups, so large groups of copies stay small.
Groups are the connected components over all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.batches import byte_texts, text_slices
from tallyline.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARD_SIZE = 4096
USUAL_SHARD = 128  # fingerprints in a shard, on average, above which more pieces are used
MOST_AGREEING = 5
PAIRS_AT_ONCE = 1 << 20
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: each bit is the majority among its shingles' hashes.

    ASCII letters are lower-cased. A text shorter than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, key, fp)`` for every row; ``fp`` is the fingerprint as a signed integer. Null text is empty.

    ``key`` is a hash of ``doc_id`` and text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = [fingerprint(text, shingle_words) for text in byte_texts(batch.column("text"))]
            columns = [batch.column("doc_id"), batch.column("key"), pa.array(prints, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), _row_key().alias("key"), F.col("text").cast("string"))
    return rows.mapInArrow(digest, "doc_id long, key long, fp long")


def _lowest(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``label`` after joining the groups of linked members; each group has its lowest member as label."""
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def tree_groups(prints: np.ndarray, tree: np.ndarray, radius: int) -> np.ndarray:
    """The lowest member each fingerprint is linked to, directly or not, inside its own tree.

    ``tree`` numbers the trees and is sorted. All trees grow together, one level at a time: the first
    member of a node is its value, and the others move to the child of their distance. A member then
    searches its own child and the later ones whose distance is within the radius of its own.
    """
    label = np.arange(len(prints))
    members, node = np.arange(len(prints)), tree.astype(np.int64)
    # Searches waiting in a node besides the node's own members, which search it anyway.
    guests, visited = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    while len(members):
        first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        names, roots = node[first], members[first]
        at = np.searchsorted(names, node)
        far = np.bitwise_count(prints[members] ^ prints[roots[at]]).astype(np.int64)
        near = far <= radius
        label = _lowest(label, members[near], roots[at[near]])
        inner = np.ones(len(members), dtype=bool)
        inner[first] = False
        members, far, at = members[inner], far[inner], at[inner]
        child = at * 65 + far
        order = np.argsort(child, kind="stable")
        members, far, at, child = members[order], far[order], at[order], child[order]
        known = np.unique(child)
        next_guests, next_visited = [], []

        def follow(who: np.ndarray, where: np.ndarray, distance: np.ndarray, steps: range) -> None:
            for step in steps:
                to = distance + step
                edge = where * 65 + to
                spot = np.minimum(np.searchsorted(known, edge), max(0, len(known) - 1))
                ok = (to >= 0) & (to <= 64) & (known[spot] == edge) if len(known) else np.zeros(len(who), dtype=bool)
                next_guests.append(who[ok])
                next_visited.append(edge[ok])

        follow(members, at, far, range(1, radius + 1))
        for start in range(0, len(guests), PAIRS_AT_ONCE):
            who, place = guests[start : start + PAIRS_AT_ONCE], visited[start : start + PAIRS_AT_ONCE]
            where = np.searchsorted(names, place)
            distance = np.bitwise_count(prints[who] ^ prints[roots[where]]).astype(np.int64)
            near = distance <= radius
            label = _lowest(label, who[near], roots[where[near]])
            follow(who, where, distance, range(-radius, radius + 1))
        guests = np.concatenate(next_guests)
        visited = np.concatenate(next_visited)
        node = child
    return label


def agreeing_pieces(prints: int, radius: int) -> int:
    """How many bit pieces must agree, so that ``prints`` fingerprints make shards of the usual size."""
    fitting = (n for n in range(2, MOST_AGREEING) if prints >> n * (64 // (radius + n)) <= USUAL_SHARD)
    return next(fitting, MOST_AGREEING)


def shard_keys(radius: int, agreeing: int = 2) -> list[int]:
    """Bit masks, as signed integers: every ``agreeing`` of ``radius + agreeing`` pieces of 64 bits."""
    count = radius + agreeing
    cuts = [64 * k // count for k in range(count + 1)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(pieces, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, radius: int = MAX_BITS, agreeing: int = 2) -> DataFrame:
    """``(src, dst)`` links that connect all distinct fingerprints ``fp`` within ``radius`` bits of each other."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            tree = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
            label = tree_groups(values.view(np.uint64), tree, radius)
            moved = label != np.arange(len(values))
            yield pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[label[moved]])], ["src", "dst"])

    masks = enumerate(shard_keys(radius, agreeing))
    keys = F.array(*(F.struct(F.lit(n).alias("n"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for n, m in masks))
    rows = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.n", "k.bits")
    sizes = rows.groupBy("n", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / SHARD_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return (
        rows.join(sizes, ["n", "bits"])
        .withColumn("chunks", chunks)
        .withColumn("own", own)
        .withColumn("other", others)
        .groupBy("n", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list("fp").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(search, "src long, dst long")
        .distinct()
    )


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``(doc_id, key, fp, component, component_id)`` for every row."""
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("lowest"))
    agreeing = agreeing_pieces(prints.agg(F.approx_count_distinct("fp")).first()[0], radius)
    groups = connected_components(links(distinct.select("fp"), radius, agreeing))
    named = distinct.join(groups, distinct.fp == groups.vertex, "left").select(
        "fp", "lowest", F.coalesce("component", "fp").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return prints.join(named.join(lowest, "component").select("fp", "component", "component_id"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row; ``component_id`` is the smallest ``doc_id`` of its group.

    Null and blank texts share the fingerprint 0 and are one group. Repeated rows are returned as
    often as they occur. A row without ``doc_id`` belongs to its group but never names it.
    """
    return _grouped(docs, shingle_words, radius).select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest ``doc_id``.

    Different texts that share a ``doc_id`` are documents of their own. A row without ``doc_id`` is kept
    if its group has no other.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    keep = _grouped(docs, shingle_words, radius).groupBy("component").agg(first.alias("first"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _row_key().alias("key"))
    return keyed.join(keep.select("first.key"), "key").dropDuplicates(["key", "doc_id"]).select("row.*")
