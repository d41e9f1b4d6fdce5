"""Accounts whose downloads carry the opposite sign of what the ledger holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.labels import dedupe_description

SAME = ["account_id", "transaction_date", "size", "dedupe_description"]


def inverted_signs(rows: DataFrame, entries: DataFrame, files: DataFrame) -> DataFrame:
    """Accounts and layouts where more downloaded rows conflict with a stored entry than agree with one.

    A row agrees with an entry of the same account, day, text and amount; it conflicts if only the
    amount with the other sign is stored. Stored entries are reduced to one row for each size of amount
    with the signs found, so one join answers both questions and repeated entries change nothing.
    """
    stored = (
        entries.withColumn("dedupe_description", dedupe_description())
        .withColumn("size", F.abs("amount"))
        .groupBy(*SAME)
        .agg(F.max(F.col("amount") > 0).alias("has_in"), F.max(F.col("amount") < 0).alias("has_out"))
    )
    compared = (
        rows.select("source_file", "account_id", "transaction_date", "amount", dedupe_description().alias("dedupe_description"))
        .withColumn("size", F.abs("amount"))
        .join(stored, SAME, "left")
        .join(files.select("source_file", "layout"), "source_file")
    )
    incoming = F.col("amount") > 0
    agrees = F.when(incoming, F.col("has_in")).otherwise(F.col("has_out"))
    other = F.when(incoming, F.col("has_out")).otherwise(F.col("has_in"))
    moves = F.col("amount") != 0
    return (
        compared.groupBy("account_id", "layout")
        .agg(
            F.count_if(moves & agrees).alias("n_agreeing"),
            F.count_if(moves & ~agrees & other).alias("n_conflicting"),
            F.count(F.lit(1)).alias("n_transactions"),
        )
        .where("n_conflicting > n_agreeing")
    )
