"""The tree of all beginnings that conversations share.

A node is a distinct sequence of first turns; the conversations that start with it are its members. Equal
conversations are counted first, so each distinct one is sorted once, turn by turn. In that order, two
neighbours branch off where their common beginning ends. Every task builds the forest of its range:
starting from single conversations, neighbours are united in descending depth of their common beginning, and
each union at a depth is a branching node there. Between two unions, a component grows one turn shorter
at a time, which gives the nodes without a branch.

Only beginnings of a range's first or last conversation can go on in another range. They are left open and
contracted to one row each, with sums over what the range holds below them. Rows of the same beginning are
added up, and the small forest of open nodes is summed from its leaves to the root.

Defined cases: null roles and texts count as empty; turns without a number come first; turns with equal numbers
are ordered by role, then by a hash of their text; equal rows are turns of their own; a row whose ``present`` is
false only names a conversation and adds no turn; other columns are left out; an empty table gives no node.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.batches import WORD_PATTERN
from tallyline.session import materialize

NO_ENDS = hashlib.sha256().hexdigest()
BATCH = 10_000

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, key binary, parent_key binary, words long"
)
NODE_FIELDS = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("words", pa.int64())]
)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per distinct conversation: members, the smallest id, and the hash of all ids, which arrive in order."""
    fields = pa.schema([("turns_key", pa.binary()), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())])
    current, n, first, digest = None, 0, None, None
    for batch in batches:
        done = []
        for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != current:
                if n:
                    done.append((current, n, first, digest.hexdigest()))
                current, n, first, digest = key, 0, conv_id, hashlib.sha256()
            digest.update(b",%d" % conv_id if n else b"%d" % conv_id)
            n += 1
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), fields)], schema=fields)
    if n:
        yield pa.RecordBatch.from_pydict(dict(zip(fields.names, ([current], [n], [first], [digest.hexdigest()]))), schema=fields)


@dataclass(slots=True)
class Component:
    """Neighbours united so far, and their common beginning of ``depth`` turns, which may still gain members."""

    first: int  # range of conversations
    last: int
    depth: int
    n: int
    conv_id: int
    ends: str | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    below: list[int] = field(default_factory=list)  # finished nodes that wait for this one's ``conv_id``


def keys_of(turns: list[bytes]) -> list[bytes]:
    """A key for each beginning of a conversation, the empty one included."""
    keys = [b""]
    for turn in turns:
        keys.append(hashlib.md5(keys[-1] + turn).digest())
    return keys


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of distinct conversations, sorted by turns; open ones have a ``key``."""
    words, starts, shared, components = array("q"), array("q"), array("q"), []
    opening, before = None, None
    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
            turns = row["turns"]
            if before is not None:
                same = next((d for d, (a, b) in enumerate(zip(before, turns)) if a != b), min(len(before), len(turns)))
                shared.append(same)
            opening, before = (turns if opening is None else opening), turns
            number = len(components)
            components.append(Component(number, number, len(turns), row["n"], row["conv_id"], row["ends"]))
            starts.append(len(words))
            words.extend(row["words"])
    if not components:
        return
    last, left, right = len(components) - 1, keys_of(opening), keys_of(before)
    columns = [[] for _ in NODE_FIELDS]

    def shorten(part: Component, depth: int) -> None:
        """Finish the nodes of ``part`` that are deeper than ``depth``."""
        while part.depth > depth:
            spoken = words[starts[part.first] + part.depth - 1] if part.depth else 0
            keys = left if part.first == 0 else right if part.last == last else None
            place = len(columns[0])
            for child in part.below:
                columns[2][child] = part.conv_id
                columns[9][child] = keys[part.depth] if keys else None
            if keys:
                # Sums of an open node hold what is finished below it; the rest is added later.
                own = part.n_leaves, part.saved
                key, parent = keys[part.depth], keys[part.depth - 1] if part.depth else None
            else:
                own = part.n_leaves or 1, part.saved + (part.n - 1) * spoken
                key = parent = None
            row = part.conv_id, part.depth, None, part.n, part.n_children, *own, part.ends, key, parent, spoken
            for column, value in zip(columns, row):
                column.append(value)
            part.depth -= 1
            part.ends, part.below = None, [] if keys else [place]
            part.n_children, part.n_leaves, part.saved = (0, 0, 0) if keys else (1, *own)

    # Union-find: a component is known by its first conversation; ``owner`` leads there.
    owner = list(range(last + 1))

    def find(k: int) -> int:
        while owner[k] != k:
            owner[k] = k = owner[owner[k]]
        return k

    for edge in sorted(range(last), key=shared.__getitem__, reverse=True):
        a, b = components[find(edge)], components[edge + 1]
        for part in (a, b):
            shorten(part, shared[edge])
        owner[b.first], components[b.first] = a.first, None
        a.last, a.n, a.conv_id, a.ends = b.last, a.n + b.n, min(a.conv_id, b.conv_id), a.ends or b.ends
        a.n_children, a.n_leaves, a.saved = a.n_children + b.n_children, a.n_leaves + b.n_leaves, a.saved + b.saved
        small, large = sorted((a.below, b.below), key=len)
        large.extend(small)
        a.below = large
    shorten(components[0], -1)
    for k in range(0, len(columns[0]), BATCH):
        part = [pa.array(c[k : k + BATCH], f.type) for c, f in zip(columns, NODE_FIELDS)]
        yield pa.RecordBatch.from_arrays(part, schema=NODE_FIELDS)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of the open nodes, which arrive from the deepest to the root."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = below.pop(row["key"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = row["n_leaves"] + leaves or 1
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["words"]
            if row["parent_key"] is not None:
                above = below.setdefault(row["parent_key"], [0, 0, 0])
                for k, value in enumerate((1, row["n_leaves"], row["saved_tokens"])):
                    above[k] += value
        yield pa.RecordBatch.from_pylist(rows, schema=NODE_FIELDS)


def distinct_conversations(turns: DataFrame) -> DataFrame:
    """``(turns, words, n, conv_id, ends)`` of each distinct conversation in ``(conv_id, present, turn, role, text)``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", "present", "turn", role.alias("role"), text.alias("text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")))
    spoken = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    turn = F.when(F.col("present"), F.struct("turn", "role", F.sha2("text", 256).alias("order"), digest.alias("key"), spoken.alias("words")))
    # Nulls are left out by the list, so a conversation without turns has an empty one.
    convs = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("said"))
    convs = convs.select("conv_id", F.col("said.key").alias("turns"), F.col("said.words").alias("words"))
    convs = materialize(convs.withColumn("turns_key", F.unhex(F.sha2(F.array_join(F.transform("turns", F.hex), ""), 256))), "tree_conversations")
    members = convs.select("turns_key", "conv_id").repartition("turns_key").sortWithinPartitions("turns_key", "conv_id")
    members = members.mapInArrow(_ends, "turns_key binary, n long, conv_id long, ends string")
    return members.join(convs, ["turns_key", "conv_id"]).select("turns", "words", "n", "conv_id", "ends")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """All nodes of the tree over ``turns``: ``(conv_id, present, turn, role, text)``.

    A node is named by its smallest member and its depth. ``saved_tokens`` sums, over the node and all below it, the
    words of a node's last turn that need not be repeated for its other members. ``ends_sha256`` is the hash of
    the ids of the conversations that end there.
    """
    ordered = distinct_conversations(turns).repartitionByRange("turns").sortWithinPartitions("turns")
    nodes = materialize(ordered.mapInArrow(forest, NODE), "tree_nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = (
        nodes.where("key is not null")
        .groupBy("key", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"),
             F.max("parent_key").alias("parent_key"), F.max("words").alias("words"))
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
    )
    # At most two conversations for each range, so one task can sum them up.
    merged = merged.select(*NODE_FIELDS.names).repartition(1).sortWithinPartitions(F.desc("depth"))
    merged = materialize(merged.mapInArrow(_sum_up, NODE), "tree_open_nodes")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    every = nodes.where("key is null").unionByName(merged).join(above, "parent_key", "left")
    return every.select(
        "conv_id",
        "depth",
        F.coalesce("above", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
