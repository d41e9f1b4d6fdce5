"""Preference pairs for training: one shared prompt and two masked completions.

The turns that a chosen and a rejected conversation have in common at their start become the prompt,
which is rendered once. What follows becomes the two completions, as pieces of text that are marked
to be learned (answers of the assistant, with their end mark) or not (everything else).

Defined cases: pairs present on one side only have an empty other completion; conversations that are
equal throughout have two empty completions; exact repeats of a message within its turn count once;
differing messages of one turn all stay, ordered by role and text; messages without ``turn`` stand at the
end; a null text is rendered as empty; rows without ``pair_id`` are left out, as they belong to no
conversation. A pair becomes one row, so a conversation must fit a single value of Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, TAIL = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(HEAD), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TAIL))


def _completion(turns: Column, side: str) -> Column:
    """Two pieces for each turn that ``side`` has: its opening, and its text with the end mark."""

    def pieces(turn: Column) -> Column:
        said = turn[side]
        learned = F.coalesce(said["role"] == LEARNED_ROLE, F.lit(False))
        return F.array(
            F.struct(_opening(said).alias("text"), F.lit(False).alias("learn")),
            F.struct(_body(said).alias("text"), learned.alias("learn")),
        )

    return F.flatten(F.transform(F.filter(turns, lambda turn: turn[side].isNotNull()), pieces))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``(pair_id, prompt, chosen, rejected)`` from two tables of ``(pair_id, turn, role, text)``."""
    said = F.struct("role", "text")
    none = F.lit(None).cast("struct<role:string,text:string>")
    columns = "pair_id", "turn"
    sides = chosen.select(*columns, said.alias("chosen"), none.alias("rejected")).union(
        rejected.select(*columns, none.alias("chosen"), said.alias("rejected"))
    )
    turns = (
        sides.where("pair_id is not null")
        .groupBy(*columns)
        .agg(*(F.sort_array(F.collect_set(side)).alias(side) for side in ("chosen", "rejected")))
        .select(*columns, F.posexplode(F.arrays_zip("chosen", "rejected")).alias("n", "said"))
        .select("pair_id", F.struct(F.col("turn").isNull().alias("last"), "turn", "n").alias("turn"), "said.*")
        .withColumn("parted", F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn")))
    )
    pairs = turns.groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns"),
        F.min("parted").alias("parted"),
    )
    shared = F.filter("turns", lambda t: F.col("parted").isNull() | (t["turn"] < F.col("parted")))
    own = F.filter("turns", lambda t: t["turn"] >= F.col("parted"))
    return pairs.select("pair_id", shared.alias("shared"), own.alias("own")).select(
        "pair_id",
        F.array_join(F.transform("shared", lambda t: F.concat(_opening(t["chosen"]), _body(t["chosen"]))), "").alias("prompt"),
        _completion(F.col("own"), "chosen").alias("chosen"),
        _completion(F.col("own"), "rejected").alias("rejected"),
    )
