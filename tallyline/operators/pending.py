"""Pending transactions that were delivered again as posted.

Banks list recent card payments with a ``PENDING `` prefix and later once more without it. Each
posted row replaces one pending row of the same account, date, amount and remaining text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.labels import dedupe_description

PREFIX = "pending "
PURCHASE = ["account_id", "transaction_date", "amount", "text"]


def is_pending() -> Column:
    """True for descriptions with the prefix, its letters in any case (never NULL)."""
    # The pattern's (?i) covers ASCII letters only, as banks write the prefix.
    return F.coalesce(F.col("description").rlike(f"\\A(?i){PREFIX}"), F.lit(False))


def with_purchase(ledger: DataFrame) -> DataFrame:
    """``ledger`` with ``pending`` and the description without the prefix as ``text``."""
    text = F.when(F.col("pending"), F.expr(f"substring(description, {len(PREFIX) + 1})")).otherwise(dedupe_description())
    return ledger.withColumn("pending", is_pending()).withColumn("text", text)


def settled_purchases(ledger: DataFrame) -> DataFrame:
    """Purchases held both pending and posted, with the number of pending rows to drop."""
    return (
        with_purchase(ledger)
        .groupBy(*PURCHASE)
        .agg(F.count_if("pending").alias("n_pending"), F.count_if(~F.col("pending")).alias("n_posted"))
        .where((F.col("n_pending") > 0) & (F.col("n_posted") > 0))
        .select(
            "account_id",
            "transaction_date",
            "amount",
            F.col("text").alias("description"),
            "n_pending",
            "n_posted",
            F.least("n_pending", "n_posted").alias("n_dropped"),
        )
    )


def settle(ledger: DataFrame, purchases: DataFrame) -> DataFrame:
    """``ledger`` without the replaced pending rows, those with the smallest ids of each purchase."""
    replaced = purchases.select("account_id", "transaction_date", "amount", F.col("description").alias("text"), "n_dropped")
    by_id = Window.partitionBy(*PURCHASE).orderBy("transaction_id")
    dropped = (
        with_purchase(ledger)
        .where("pending")
        .join(replaced, PURCHASE)
        .withColumn("place", F.row_number().over(by_id))
        .where(F.col("place") <= F.col("n_dropped"))
    )
    return ledger.join(dropped.select("transaction_id"), "transaction_id", "left_anti").select(*ledger.columns)
