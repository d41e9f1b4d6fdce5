"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words (``source_targets``). It is met by whole epochs first:
if the target is 2.4 times the source, each document is taken twice, and the missing 0.4 is drawn.
Documents are drawn in the order of exponential keys ``-ln(u) / weight``, which is sampling without
replacement with chances in proportion to ``weight`` (Efraimidis and Spirakis), while their running
total of words stays within the rest. A document that does not fit is passed over and the draw goes on
behind it, up to ``PASSED_OVER`` times, so a long document does not end the draw far from the target.

Defined cases: a null text has size 0; null is a source of its own; a null or non-positive weight
counts as the least weight; rows with equal ``doc_id``, ``source`` and ``text`` are taken alike; columns of any name
are kept; an empty table gives an empty mix. The random numbers come from a hash of each row, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.batches import WORD_PATTERN
from tallyline.llm.ordering import running_total, uniform
from tallyline.session import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
LEAST_WEIGHT = 0.05
PASSED_OVER = 6


def text_size() -> Column:
    """Number of words of ``text``; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def letter_share() -> Column:
    """Document weight: the share of letters and spaces in its text, low for symbols and markup."""
    plain = F.length(F.regexp_replace("text", "[^\\p{L} ]+", ""))
    return plain / F.greatest(F.length("text"), F.lit(1))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """``(source_key, source_size, target)`` from the words of each source.

    Sources in order of their name take ``weights`` in turn and share all words by them. No target
    exceeds ``most`` times its source; what is cut off goes to the others by weight. With the
    sources sorted by the level at which they are full, the common level is the highest of "words
    left for me and all later sources, divided by our weights". ``sizes`` has one row per source.
    """
    by_name, by_level = Window.orderBy("source_key"), Window.orderBy("full_at", "source_key")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    later = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
        .withColumn("full_at", F.col("source_size") * most / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(everyone))
        .withColumn("spent", F.coalesce(F.sum(F.col("source_size") * most).over(earlier), F.lit(0)))
        .withColumn("level", (F.col("all_words") - F.col("spent")) / F.sum("weight").over(later))
        .withColumn("level", F.max("level").over(everyone))
        .select(
            "source_key",
            "source_size",
            F.least(F.col("source_size") * F.lit(float(most)), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _row_key(seed: int) -> list[Column]:
    """Two hashes, so that different rows never share both."""
    return [F.xxhash64(F.lit(seed + k), "doc_id", "source", "text").alias(f"key{k}") for k in (0, 1)]


def drawn(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """``placed`` rows of ``(source_key, before, size)`` with ``targets`` and ``copies``, the times each is taken.

    ``before`` sums the sizes of the rows drawn earlier. For each source, the first row that exceeds the target is
    looked up in turn, and the sums of all rows behind it are lowered by its size.
    """
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = (F.col("target") - epochs * F.col("source_size")).alias("rest")
    none = F.array().cast("array<bigint>").alias("passed")
    state = targets.select("*", epochs.alias("epochs"), rest, F.lit(0).cast("long").alias("lowered"), none, F.lit(-1).cast("long").alias("end"))
    # Written down, the few rows are known to be small, so rows of a large source stay where they are.
    state = materialize(state, "mix_targets")
    for _ in range(PASSED_OVER):
        # ``end`` is null once all remaining rows fit.
        beyond = placed.join(state, "source_key").where("size > 0 and before > end and before - lowered + size > rest")
        first = beyond.groupBy("source_key").agg(F.min(F.struct("before", "size")).alias("first"))
        state = state.join(first, "source_key", "left").select(
            *targets.columns,
            "epochs",
            "rest",
            (F.col("lowered") + F.coalesce("first.size", F.lit(0))).alias("lowered"),
            F.when(F.col("first").isNull(), F.col("passed")).otherwise(F.array_append("passed", F.col("first.before"))).alias("passed"),
            F.col("first.before").alias("end"),
        )
        state = materialize(state, "mix_targets")
    taken = (F.col("size") > 0) & F.coalesce(F.col("before") < F.col("end"), F.lit(True)) & ~F.array_contains("passed", F.col("before"))
    return placed.join(state, "source_key").withColumn("copies", (F.col("epochs") + taken.cast("int")).cast("int"))


def shares(docs: DataFrame, weight: Column, seed: int = 1) -> DataFrame:
    """``(key0, key1, n, doc_id, size, source_size, target, copies)``: what the mix takes of each document.

    ``n`` equal rows of ``docs`` are one row here. Texts are read once and not carried along.
    """
    source = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source").cast("string")))
    chance = F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(LEAST_WEIGHT))
    read = docs.select(*_row_key(seed), "doc_id", source.alias("source_key"), text_size().alias("words"), chance.alias("chance"))
    keys = ["key0", "key1", "doc_id", "source_key"]
    rows = read.groupBy(*keys).agg(F.first("words").alias("words"), F.first("chance").alias("chance"), F.count(F.lit(1)).alias("n"))
    # 1 - exp(-key) has the order of the exponential key and lies between 0 and 1.
    draw = F.least(F.lit(1.0) - F.pow(uniform(seed, "key0"), F.lit(1.0) / F.col("chance")), F.lit(1 - 2.0**-50))
    rows = rows.withColumn("size", F.col("words") * F.col("n")).withColumn("draw", draw)
    placed = materialize(running_total(rows, "source_key", "draw", ["key0", "key1"], F.col("size"), "before"), "mix_order")
    targets = source_targets(placed.groupBy("source_key").agg(F.sum("size").alias("source_size")))
    return drawn(placed, targets).select("key0", "key1", "n", "doc_id", F.col("words").alias("size"), "source_size", "target", "copies")


def mixed(docs: DataFrame, weight: Column, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    taken = shares(docs, weight, seed).where("copies > 0").select("key0", "key1", "copies")
    rows = docs.select(*_row_key(seed), F.struct(*(F.col(c) for c in docs.columns)).alias("given"))
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")
    return rows.join(taken, ["key0", "key1"]).select("given", repeats).select("given.*")
