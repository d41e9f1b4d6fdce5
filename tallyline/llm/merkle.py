"""A hash tree over a table, with a proof for every row.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of the tree above.
``ARITY`` neighbours at a time become their hash until one node remains. So one root stands for the whole
table, and a row can be checked against it with the hashes beside its path alone.

A tree is built in blocks of ``BLOCK`` neighbours. A block keeps each level as one string of hashes of
fixed width: parents are hashes of its substrings, and what stands on either side of a node in such a
substring are its siblings. The blocks' roots are the nodes of the next round, so the rounds grow with
the logarithm of the table. Going down again, a block adds its own siblings to those of the path above it.

Defined cases: a null group is a group of its own, before all others; rows without an id come first in their
group, and rows with equal ids are ordered by their hash; a group of one row has that row's hash as its
root; an empty table has no root and no proofs. Columns other than those named are hashed only if asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import materialize

ARITY = 8
LEVELS = 3
BLOCK = ARITY**LEVELS
WIDTH = 64  # characters of a hash

# The hashes on either side of a path, from the leaf upwards.
STEPS = "array<struct<left:string,right:string>>"


def row_hash(*values: Column) -> Column:
    """Hash of a row's values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(level: str) -> str:
    run = ARITY * WIDTH
    hashed = f"sha2(substr({level}, k * {run} + 1, {run}), 256)"
    return f"array_join(transform(sequence(0, (length({level}) - 1) div {run}), k -> {hashed}), '')"


def _siblings(level: int, place: str) -> str:
    """Hashes left and right of the node above ``place`` at ``level``, among its parent's children."""
    run, own = f"{place} div {ARITY ** (level + 1)}", f"{place} div {ARITY**level} % {ARITY}"
    start = f"({run}) * {ARITY * WIDTH}"
    return f"""named_struct(
      'left', substr(level{level}, cast({start} as int) + 1, cast({own} as int) * {WIDTH}),
      'right', substr(level{level}, cast({start} + ({own} + 1) * {WIDTH} as int) + 1, cast({ARITY - 1} - {own} as int) * {WIDTH}))"""


def with_levels(blocks: DataFrame) -> DataFrame:
    """``blocks`` with all levels above ``level0``, their ``height`` and ``top``, the remaining node.

    Blocks of a larger tree (``size`` nodes) always rise by ``LEVELS``; a tree of one block ends at one node.
    """
    height = F.lit(LEVELS)
    for levels in reversed(range(LEVELS)):
        height = F.when(F.col("size") <= ARITY**levels, F.lit(levels)).otherwise(height)
    for level in range(LEVELS):
        blocks = blocks.withColumn(f"level{level + 1}", F.expr(_parents(f"level{level}")))
    blocks = blocks.withColumn("height", height)
    tops = F.array(*(F.col(f"level{level}") for level in range(LEVELS + 1)))
    return blocks.withColumn("top", F.get(tops, F.col("height")))


def steps_up(place: str) -> Column:
    """The siblings on the way from ``place`` in a block to its top, as ``STEPS``."""
    levels = ", ".join(_siblings(level, place) for level in range(LEVELS))
    return F.expr(f"slice(array({levels}), 1, height)")


def _block(nodes: DataFrame) -> DataFrame:
    """Blocks of ``(tree, place, size, hash)``."""
    in_order = F.array_sort(F.collect_list(F.struct("place", "hash")))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(in_order.alias("nodes"))
    return with_levels(blocks.withColumn("level0", F.expr("array_join(nodes.hash, '')")))


def paths(nodes: DataFrame) -> DataFrame:
    """``(tree, place, steps, top)``: every node's siblings up to the top of its tree, and that top.

    ``nodes`` holds ``(tree, place, size, hash)``: places count from 0 in each tree of ``size`` nodes.
    """
    blocks = materialize(_block(nodes), "merkle_blocks")
    above = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("hash"))
    if above.where("size > 1").isEmpty():
        upper = above.select("tree", F.col("place").alias("block"), F.array().cast(STEPS).alias("rest"), F.col("hash").alias("root"))
    else:
        upper = paths(above).select("tree", F.col("place").alias("block"), F.col("steps").alias("rest"), F.col("top").alias("root"))
    spread = blocks.join(upper, ["tree", "block"]).select("*", F.posexplode("nodes").alias("at", "node"))
    return spread.select("tree", "node.place", F.concat(steps_up("at"), "rest").alias("steps"), F.col("root").alias("top"))


def places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree`` by ``doc_id``, and its ``size``.

    Rows are sorted in ranges, so a large group is spread over many tasks, and only counts are summed across.
    """
    order = ["tree", "doc_id", "leaf"]
    ranged = materialize(leaves.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "merkle_leaves")
    counts = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "tree",
        "range",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy("doc_id", "leaf")) - 1
    return ranged.withColumn("inside", inside).join(counts, ["tree", "range"]).select(
        *leaves.columns, (F.col("before") + F.col("inside")).alias("place"), "size"
    )


def prove(leaves: DataFrame) -> DataFrame:
    """``(doc_id, leaf, claimed, subroot, root, steps)`` for every row of ``(doc_id, group, leaf, claimed)``.

    ``leaf`` is the row's hash. ``claimed`` is kept as it is: the hash that someone claims for the row, to be
    folded up the same ``steps``.
    """
    tree = F.when(F.col("group").isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col("group").cast("string")))
    placed = places(leaves.select(tree.alias("tree"), "doc_id", "leaf", "claimed"))
    row = F.struct("place", F.col("leaf").alias("hash"), "doc_id", "claimed")
    blocks = placed.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(row)).alias("nodes")
    )
    blocks = materialize(with_levels(blocks.withColumn("level0", F.expr("array_join(nodes.hash, '')"))), "merkle_rows")

    # From the blocks to the root of each group, then from the groups to the root of all.
    tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("hash"))
    in_group = paths(tops)
    # One row for each group meets here.
    groups = in_group.select("tree", "top").distinct()
    everyone = Window.partitionBy()
    groups = materialize(
        groups.select(
            F.lit("").alias("tree"),
            F.col("tree").alias("group"),
            (F.row_number().over(Window.orderBy("tree")) - 1).alias("place"),
            F.count(F.lit(1)).over(everyone).alias("size"),
            F.col("top").alias("hash"),
        ),
        "merkle_groups",
    )
    to_root = groups.drop("tree").join(paths(groups.drop("group")), "place").select(
        F.col("group").alias("tree"), F.col("steps").alias("last"), F.col("top").alias("root")
    )
    above = in_group.join(to_root, "tree").select(
        "tree", F.col("place").alias("block"), F.concat("steps", "last").alias("rest"), F.col("top").alias("subroot"), "root"
    )
    spread = blocks.join(above, ["tree", "block"]).select("*", F.posexplode("nodes").alias("at", "node"))
    return spread.select(
        "node.doc_id", F.col("node.hash").alias("leaf"), "node.claimed", "subroot", "root", F.concat(steps_up("at"), "rest").alias("steps")
    )


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a row's hash and the siblings on its way."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def steps_hash(steps: Column) -> Column:
    """Hash of all siblings of a path, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)
