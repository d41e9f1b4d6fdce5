"""New tag rules, proposed from phrases that tagged and untagged transactions share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators import tagging
from tallyline.session import spread


def phrases(description: Column) -> Column:
    """Distinct pairs of neighbouring words of a text, separated by exactly one blank.

    Words with digits are left out, since they name single purchases, and so are words with ``%`` or
    ``_``, which a pattern would read as wildcards.
    """
    words = F.split(description, " ", -1)
    plain = F.transform(words, lambda w: F.when((w != "") & ~w.rlike("[0-9%_]"), w))
    # Joining with a missing word gives NULL, as does the place behind the last word.
    pairs = F.zip_with(plain, F.slice(plain, F.lit(2), F.size(plain)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(pairs))


def propose_rules(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """One pattern per phrase of untagged entries that mostly carries one stored tag elsewhere.

    Rules see only the text and the sign of an entry, so equal ones are tagged and split once. Counts
    are summed per phrase and tag first, which spreads a frequent phrase over its tags.
    """
    texts = entries.groupBy(
        "description", F.signum("amount").cast("int").alias("amount"), F.col("merchant_tag").alias("tag")
    ).agg(F.count(F.lit(1)).alias("n"))
    tagged = tagging.apply_tags(spread(texts), tagging.load_rules(rules), "rule_tag")
    per_tag = (
        tagged.select(
            "tag",
            "n",
            F.when(F.col("rule_tag").isNull(), F.col("n")).otherwise(0).alias("untagged"),
            F.explode(phrases(F.upper("description"))).alias("phrase"),
        )
        .groupBy("phrase", "tag")
        .agg(F.sum("n").alias("n"), F.sum("untagged").alias("untagged"))
    )
    stored = F.when(F.col("tag").isNotNull(), F.col("n"))
    return (
        per_tag.groupBy("phrase")
        .agg(
            F.max_by("tag", stored).alias("tag"),
            F.sum("untagged").alias("n_untagged"),
            F.sum(stored).alias("n_stored"),
            F.max(stored).alias("n_agreeing"),
        )
        .where((F.col("n_untagged") > 0) & (2 * F.col("n_agreeing") > F.col("n_stored")))
        .select(F.concat(F.lit("%"), "phrase", F.lit("%")).alias("pattern"), "tag", "n_untagged", "n_stored", "n_agreeing")
        .orderBy(F.desc("n_untagged"), "pattern")
    )
