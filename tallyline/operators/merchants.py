"""One name for each merchant, whatever its spelling in bank texts.

A description becomes a name in two steps, both without a list of known words:

1. The part before a store number, a ``#`` or a wide gap is kept, upper-cased, in letters only.
2. Words that banks put in front ("POS PURCHASE ...") are found from the data: a beginning is such a
   carrier when at least ``LEAST_CARRIED`` names consist of it and of another name that also stands alone.

Names within a few typing errors of each other are then linked. Their trigrams are ordered from rare to
frequent; ``k`` edits change at most ``3 * k`` of them, so two such names share one of their rarest
``3 * k + 1`` trigrams. Only names that meet in this index are compared by edit distance, and linked
names form one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.components import connected_components
from tallyline.schemas import TOTAL
from tallyline.session import materialize

NAME_PART = r"^(.*?)(?: {2,}|#|[0-9]|$)"
LEAST_CARRIED = 5
CARRIER_WORDS = 3
LETTERS_PER_EDIT = 8


def written_name(description: str = "description") -> Column:
    """The name part of a bank text: upper case, letters and single spaces."""
    part = F.regexp_extract(F.upper(F.col(description)), NAME_PART, 1)
    return F.trim(F.regexp_replace(part, r"[^\p{L}&']+", " "))


def without_carriers(names: DataFrame) -> DataFrame:
    """``(written, name)``: every written name, and what is left of it without a carrier."""
    words = F.split("written", " ")
    cuts = F.explode(F.sequence(F.lit(1), F.least(F.lit(CARRIER_WORDS), F.size(words) - 1)))
    cut = names.where("written like '% %'").select("written", words.alias("words"), cuts.alias("cut"))
    cut = cut.select(
        "written",
        "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("carrier"),
        F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("rest"),
    )
    alone = names.select(F.col("written").alias("rest"))
    carriers = cut.join(alone, "rest", "left_semi").groupBy("carrier").count().where(F.col("count") >= LEAST_CARRIED)
    shorter = cut.join(carriers, "carrier", "left_semi").groupBy("written").agg(F.max_by("rest", "cut").alias("rest"))
    return names.join(shorter, "written", "left").select("written", F.coalesce("rest", "written").alias("name"))


def near_names(names: DataFrame) -> DataFrame:
    """``(src, dst)``: pairs of names with at most one edit for each ``LETTERS_PER_EDIT`` characters."""
    edits = F.floor(F.length("name") / LETTERS_PER_EDIT).cast("int")
    grams = F.expr("array_distinct(transform(sequence(1, length(name) - 2), i -> substr(name, i, 3)))")
    parts = names.where(F.length("name") >= LETTERS_PER_EDIT).select(
        "name", F.explode(grams).alias("gram")
    )
    ranked = parts.join(parts.groupBy("gram").agg(F.count(F.lit(1)).alias("n")), "gram")
    rare = ranked.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    index = rare.select("name", F.explode(F.slice("grams", F.lit(1), 3 * edits + 1)).alias("g")).select("name", "g.gram")
    other = index.select("gram", F.col("name").alias("other"))
    size = F.least(F.length("name"), F.length("other"))
    most = F.floor(size / LETTERS_PER_EDIT).cast("int")
    pairs = index.join(other, "gram").where("name < other").select("name", "other").distinct()
    near = F.levenshtein("name", "other") <= most
    return pairs.where((F.abs(F.length("name") - F.length("other")) <= most) & near).select(
        F.col("name").alias("src"), F.col("other").alias("dst")
    )


def merchant_names(entries: DataFrame) -> DataFrame:
    """Every description with its merchant, the number of its transactions and their total.

    The merchant is the most frequent name of its group. Descriptions without a letter name no merchant.
    """
    texts = (
        entries.where("description is not null")
        .groupBy("description")
        .agg(F.count(F.lit(1)).alias("count_transactions"), F.sum("amount").cast(TOTAL).alias("total_transactions"))
        .withColumn("written", written_name())
        .where("written != ''")
    )
    texts = materialize(texts, "merchant_texts")
    names = materialize(without_carriers(texts.select("written").distinct()), "merchant_names")
    groups = connected_components(near_names(names.select("name").distinct()))
    uses = texts.join(names, "written").join(groups, F.col("name") == F.col("vertex"), "left").withColumn(
        "group", F.coalesce("component", "name")
    )
    by_name = uses.groupBy("group", "name").agg(F.sum("count_transactions").alias("n"))
    merchants = by_name.groupBy("group").agg(F.max_by("name", F.struct("n", "name")).alias("merchant"))
    return uses.join(merchants, "group").select("merchant", "description", "count_transactions", "total_transactions")
