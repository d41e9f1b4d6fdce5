"""Periods of an account that neither the ledger nor any download covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stored_day(timestamp: str) -> F.Column:
    """Calendar date of a timestamp as it is stored, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def covered_spans(entries: DataFrame, rows: DataFrame) -> DataFrame:
    """``(account_id, first_day, last_day)``: one span per account's ledger and one per download file.

    A download holds everything up to the day it was made, so its span reaches to that day.
    """
    day = F.col("transaction_date")
    ledger = entries.groupBy("account_id").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    files = rows.groupBy("source_file", "account_id").agg(
        F.min(day).alias("first_day"), F.greatest(F.max(day), F.max(stored_day("loaded_at"))).alias("last_day")
    )
    return ledger.unionByName(files.drop("source_file"))


def coverage_gaps(spans: DataFrame) -> DataFrame:
    """Longest runs of days between an account's first and last covered day that no span covers."""
    # One span per account and first day is enough, which bounds an account's rows by its days.
    longest = spans.groupBy("account_id", "first_day").agg(F.max("last_day").alias("last_day"))
    earlier = Window.partitionBy("account_id").orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        longest.withColumn("gap_start", F.date_add(F.max("last_day").over(earlier), 1))
        .where(F.col("first_day") > F.col("gap_start"))
        .select(
            "account_id",
            "gap_start",
            F.date_sub("first_day", 1).alias("gap_end"),
            F.date_diff("first_day", "gap_start").alias("gap_days"),
        )
    )
