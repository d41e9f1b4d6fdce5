"""The deduplication key and stored rows that share it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.labels import dedupe_description

# A transaction is "already stored" when a stored row has the same account, date, amount and
# description, a NULL description counting as ''. The transaction type is not part of the key.
KEY = ["account_id", "transaction_date", "amount", "dedupe_description"]


def with_dedupe_key(df: DataFrame) -> DataFrame:
    return df.withColumn("dedupe_description", dedupe_description())


def duplicate_ledger_rows(entries: DataFrame) -> DataFrame:
    """One row per key value held by more than one stored transaction."""
    return (
        with_dedupe_key(entries)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("transaction_id").alias("min_transaction_id"),
            F.max("transaction_id").alias("max_transaction_id"),
        )
        .where(F.col("n") > 1)
        .select(
            "account_id",
            "transaction_date",
            "amount",
            F.col("dedupe_description").alias("description"),
            F.col("n").cast("long").alias("n"),
            "min_transaction_id",
            "max_transaction_id",
        )
    )
