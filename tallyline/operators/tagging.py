"""Ordered text rules that tag transactions.

A rule is ``(priority, tag, pattern, sign)``. It matches a transaction when its LIKE pattern
matches the whole upper-cased description and its sign condition holds: ``any`` always,
``neg`` only for amount < 0, ``pos`` only for amount > 0 (zero meets neither). The matching rule
with the smallest priority sets the tag; no match (or a NULL description) gives NULL.

The rule table is configuration: it is small and does not grow with the ledger, so it is read
once on the driver and sent to every task. A task looks through each text once for short pieces of all
patterns and tests a rule only where its own piece occurs (:mod:`tallyline.operators.rule_search`).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import like_without_escape
from tallyline.operators.rule_search import SIGN_ANY, SIGN_NEG, SIGN_POS, Rule, RuleSearch
from tallyline.session import spread


SEARCHED_BATCHES = 8


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the rule table in priority order; it is configuration and becomes part of the plan."""
    rows = (
        rules.select("priority", "tag", "pattern", "sign")
        .where(F.col("priority").isNotNull() & F.col("pattern").isNotNull())
        .orderBy("priority")
        .collect()
    )
    return [Rule(int(r.priority), r.tag, r.pattern, r.sign) for r in rows]


def _sign_holds(sign: str, amount: Column) -> Column | None:
    if sign == SIGN_ANY:
        return None
    if sign == SIGN_NEG:
        return amount < 0
    if sign == SIGN_POS:
        return amount > 0
    return F.lit(False)


def rule_matches(rule: Rule, upper_description: Column, amount: Column) -> Column:
    """Boolean column: does ``rule`` match the row (NULL description gives NULL)."""
    cond = like_without_escape(upper_description, rule.pattern)
    sign = _sign_holds(rule.sign, amount)
    return cond if sign is None else cond & sign


UPPER_COLUMN = "_upper_description"


def search_batches(search: RuleSearch, batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The first matching priorities of texts and signs, in order.

    Each search has a cost for every rule, so several batches are searched at once.
    """
    while some := list(islice(batches, SEARCHED_BATCHES)):
        yield search.priorities(*(pa.concat_arrays(column) for column in zip(*some, strict=True)))


def winner_of(rules: list[Rule], upper_description: Column, amount: Column) -> Column:
    """Priority (INT) of the first matching rule, given the upper-cased description."""
    if not rules:
        return F.lit(None).cast("int")

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        yield from search_batches(RuleSearch(rules), batches)

    sign = F.when(amount < 0, -1).when(amount > 0, 1).otherwise(0)
    return F.arrow_udf(search, "int")(upper_description, sign)


def tag_of_priority(rules: list[Rule], priority: Column) -> Column:
    """Map a rule priority to its tag through a literal map."""
    if not rules:
        return F.lit(None).cast("string")
    pairs = []
    for rule in rules:
        pairs += [F.lit(rule.priority), F.lit(rule.tag).cast("string")]
    return F.element_at(F.create_map(*pairs), priority)


def with_upper_description(df: DataFrame, description: str = "description") -> DataFrame:
    """Add the upper-cased description once, so the rules do not recompute it per pattern.

    Rule matching is CPU-bound per row; callers pass inputs spread over all cores
    (:func:`tallyline.session.spread`).
    """
    return df.withColumn(UPPER_COLUMN, F.upper(F.col(description)))


def tag_expression(rules: list[Rule], amount: str = "amount") -> Column:
    """The tag of the first matching rule; needs :func:`with_upper_description` applied first."""
    return tag_of_priority(rules, winner_of(rules, F.col(UPPER_COLUMN), F.col(amount)))


def apply_tags(df: DataFrame, rules: list[Rule], out: str = "merchant_tag") -> DataFrame:
    """``df`` with column ``out`` set to the computed tag (replacing it if present)."""
    cols = [c for c in df.columns if c != out]
    tagged = with_upper_description(df).select(*cols, tag_expression(rules).alias(out))
    return tagged


def tag_merchants(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """``(transaction_id, merchant_tag)`` computed from the rules; stored tags are ignored."""
    compiled = load_rules(rules)
    return apply_tags(spread(entries.select("transaction_id", "description", "amount")), compiled).select(
        "transaction_id", "merchant_tag"
    )


def retag(entries: DataFrame, rules: DataFrame | list[Rule]) -> DataFrame:
    """Every entry with ``merchant_tag`` recomputed from the rules (stale and hand-set tags cleared)."""
    compiled = rules if isinstance(rules, list) else load_rules(rules)
    return apply_tags(spread(entries), compiled).select(*entries.columns)


def rule_hit_counts(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: rows it matches on its own (``matched``) and rows it actually tags (``won``).

    One pass: each row yields the array of matching priorities in ascending order; its first
    element is the winner. Exploding that short array and counting per priority gives both
    figures with map-side partial aggregation, so no per-rule pass over the ledger is needed.
    """
    compiled = load_rules(rules)
    upper = F.col(UPPER_COLUMN)
    amount = F.col("amount")
    hits = (
        F.array_compact(
            F.array(*[F.when(rule_matches(r, upper, amount), F.lit(r.priority)) for r in compiled])
        )
        if compiled
        else F.array().cast("array<int>")
    )
    # Rules see only the text and the sign of a row, so equal ones are tested once.
    texts = entries.groupBy("description", F.signum("amount").cast("int").alias("amount")).agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = (
        with_upper_description(spread(texts))
        .select("n", F.posexplode(hits).alias("pos", "priority"))
        .groupBy("priority")
        .agg(
            F.sum("n").alias("matched"),
            F.sum(F.when(F.col("pos") == 0, F.col("n"))).alias("won"),
        )
    )
    return (
        rules.select("priority", "tag", "pattern", "sign")
        .join(counts, "priority", "left")
        .select(
            "priority",
            "tag",
            "pattern",
            "sign",
            F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
            F.coalesce("won", F.lit(0)).cast("long").alias("won"),
        )
    )


def tag_changes(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Entries whose stored tag differs from the recomputed one (NULL on one side counts).

    The comparison is evaluated inside a one-element generator rather than as a filter: a filter
    would be pushed below the projection that computes the tag, evaluating the whole rule chain
    twice per row and before the rows are spread over the cores.
    """
    compiled = load_rules(rules)
    tagged = apply_tags(
        spread(entries.select("transaction_id", "description", "amount", "merchant_tag")), compiled, "new_tag"
    ).select(
        "transaction_id",
        F.col("merchant_tag").alias("old_tag"),
        "new_tag",
        (~F.col("merchant_tag").eqNullSafe(F.col("new_tag"))).alias("_changed"),
    )
    row = F.struct("transaction_id", "old_tag", "new_tag", "_changed")
    return tagged.select(F.inline(F.filter(F.array(row), lambda r: r["_changed"]))).drop("_changed")


def untagged_descriptions(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Descriptions no current rule tags, with frequency, money and date range.

    A rule sees only the text and the sign of an entry, so entries are summed by these first and the
    rule chain runs once for each description and sign. The sign stands in for the amount there.
    """
    by_sign = entries.groupBy("description", F.signum("amount").alias("amount")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"),
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    )
    # A filter on the tag would run the rule chain twice; it is counted instead.
    untagged = F.col("_tag").isNull()
    return (
        apply_tags(by_sign, load_rules(rules), "_tag")
        .groupBy("description")
        .agg(
            F.coalesce(F.sum(F.when(untagged, F.col("n"))), F.lit(0)).alias("count_transactions"),
            F.sum(F.when(untagged, F.col("total"))).cast("decimal(22,2)").alias("total_amount"),
            F.min(F.when(untagged, F.col("first"))).alias("first_date"),
            F.max(F.when(untagged, F.col("last"))).alias("last_date"),
        )
        .where(F.col("count_transactions") > 0)
    )
