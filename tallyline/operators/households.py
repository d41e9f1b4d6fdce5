"""Households: accounts that move money between each other, as connected components.

Two different accounts are linked when the ledger holds, on the same date, a row of one with
amount x and a row of the other with amount -x (x not zero), both descriptions containing
TRANSFER or PAYMENT (upper-cased). Households are the connected components of these links.

Links are never enumerated pairwise. Rows are grouped by (date, |amount|): when a group holds
an outgoing and an incoming row and at least two distinct accounts, all of its accounts are
connected with each other, so each is linked to the group's smallest account instead (a star
with the same components).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.components import connected_components

TRANSFER_WORDS = ("TRANSFER", "PAYMENT")


def transfer_rows(entries: DataFrame) -> DataFrame:
    """Entries that look like transfers: non-zero amount, description with a transfer word."""
    upper = F.upper(F.col("description"))
    word = None
    for w in TRANSFER_WORDS:
        cond = upper.contains(w)
        word = cond if word is None else word | cond
    return entries.where(word & (F.col("amount") != 0) & F.col("account_id").isNotNull())


def transfer_links(entries: DataFrame) -> DataFrame:
    """Star edges ``(src, dst)``: each account of a matched group to the group's smallest account."""
    members = (
        transfer_rows(entries)
        .select(
            "transaction_date",
            F.abs(F.col("amount")).alias("size"),
            "account_id",
            (F.col("amount") < 0).alias("out"),
        )
        .groupBy("transaction_date", "size", "account_id")
        .agg(F.max("out").alias("has_out"), F.max(~F.col("out")).alias("has_in"))
    )
    groups = (
        members.groupBy("transaction_date", "size")
        .agg(
            F.max("has_out").alias("any_out"),
            F.max("has_in").alias("any_in"),
            F.min("account_id").alias("rep"),
            F.max("account_id").alias("top"),
        )
        .where(F.col("any_out") & F.col("any_in") & (F.col("rep") != F.col("top")))
        .select("transaction_date", "size", "rep")
    )
    return (
        members.join(groups, ["transaction_date", "size"], "inner")
        .where(F.col("account_id") != F.col("rep"))
        .select(F.col("account_id").alias("src"), F.col("rep").alias("dst"))
        .distinct()
    )


def household_groups(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(account_id, group_id, group_size)`` for every stored account and every linked account."""
    comps = connected_components(transfer_links(entries))
    ids = (
        accounts.select("account_id")
        .where(F.col("account_id").isNotNull())
        .unionByName(comps.select(F.col("vertex").alias("account_id")))
        .distinct()
    )
    grouped = ids.join(comps, ids.account_id == comps.vertex, "left").select(
        "account_id", F.coalesce(F.col("component"), F.col("account_id")).alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select(
        F.col("account_id").cast("long"), F.col("group_id").cast("long"), F.col("group_size").cast("long")
    )
