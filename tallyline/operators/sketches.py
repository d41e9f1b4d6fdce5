"""Cheap estimates over the ledger: distinct descriptions, amount quantiles, frequent labels.

All three are single aggregations with bounded per-group memory (HyperLogLog++, a quantile
summary, and a per-year top-k that Spark computes partially before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.labels import report_label, report_year

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 100000


def approx_distinct_descriptions(entries: DataFrame) -> DataFrame:
    """Per year: estimated number of distinct non-NULL descriptions, and the exact row count."""
    return (
        entries.select(report_year().alias("year"), "description")
        .groupBy("year")
        .agg(
            F.approx_count_distinct("description", DISTINCT_RSD).cast("double").alias(
                "distinct_descriptions"
            ),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def approx_amount_quantiles(entries: DataFrame) -> DataFrame:
    """Per stored tag: row count and estimated median and 90th percentile of absolute amounts."""
    q = F.percentile_approx(
        F.abs(F.col("amount")).cast("double"), [0.5, 0.9], QUANTILE_ACCURACY
    )
    return (
        entries.where(F.col("merchant_tag").isNotNull())
        .groupBy("merchant_tag")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "merchant_tag",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
        )
    )


def approx_top_labels(entries: DataFrame, accounts: DataFrame, k: int = 20) -> DataFrame:
    """Per year, the ``k`` most frequent report labels with their counts.

    Counts are exact (a partial aggregation per label). The per-year ranking filter lets Spark
    keep only the top ``k`` of each year inside every task before the shuffle, so the groups
    are never fully sorted.
    """
    labelled = entries.select(
        "account_id", report_year().alias("year"), report_label().alias("transaction_description")
    )
    per_account = labelled.groupBy("account_id", "year", "transaction_description").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = (
        per_account.join(accounts.select("account_id"), "account_id", "inner")
        .groupBy("year", "transaction_description")
        .agg(F.sum("n").alias("cnt"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("cnt"), F.asc_nulls_first("transaction_description"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "year",
            "transaction_description",
            F.col("cnt").cast("double").alias("est_count"),
            F.col("rank").cast("int").alias("rank"),
        )
    )
