"""Loading what is sound in rejected runs.

One bad file makes a load reject its whole run, and with it the transactions of every other account in
it. Recovery sets the faulty files aside and applies the others like a run of their own, in the usual
order and by the usual rule, so what the ledger holds already is not added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.plans.load import LedgerLoad, apply_load
from tallyline.plans.normalize import DownloadBatch


def rejected_files(batch: DownloadBatch) -> DataFrame:
    """Delivered files of rejected runs, with the reason if one is ``faulty``.

    A file is at fault if it holds a bad record, has no header, or lists the account of another file of its run.
    """
    bad = batch.bad_records.select("source_file").distinct().withColumn("bad", F.lit("bad_record"))
    short = batch.file_stats.where(~F.col("has_header")).select("source_file", F.lit("no_header").alias("short"))
    alike = F.count(F.lit(1)).over(Window.partitionBy("load_id", "account_id"))
    return (
        batch.delivered.join(batch.rejected_runs.select("load_id"), "load_id", "left_semi")
        .withColumn("shared", F.when(alike > 1, F.lit("shared_account")))
        .join(bad, "source_file", "left")
        .join(short, "source_file", "left")
        .select("source_file", "load_id", "account_id", F.coalesce("bad", "short", "shared").alias("faulty"))
    )


def recover(batch: DownloadBatch, entries: DataFrame, accounts: DataFrame, rules: DataFrame, root: str) -> DataFrame:
    """Apply the sound files of the batch's rejected runs to the ledger, below the new folder ``root``.

    Writes ``quarantine/files``, the ledger as version ``recovered`` and ``files``: one row per delivered file of
    a rejected run, with the rows it held and those it added. A recovery that fails its checks writes no ledger.
    """
    spark = entries.sparkSession
    rejected_files(batch).write.parquet(f"{root}/rejected_files")
    files = spark.read.parquet(f"{root}/rejected_files")
    files.where(F.col("faulty").isNotNull()).write.parquet(f"{root}/quarantine/files")

    load = LedgerLoad(batch.of_files(files.where(F.col("faulty").isNull())), entries, accounts, rules)
    apply_load(load, f"{root}/ledger", "recovered")
    held = load.batch.rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_transactions"))
    added = load.added_with_ids.groupBy("source_file").agg(F.count(F.lit(1)).alias("added_transactions"))
    result = files.join(held, "source_file", "left").join(added, "source_file", "left")
    result.select(
        "source_file",
        "load_id",
        "account_id",
        F.col("faulty").isNull().alias("recovered"),
        F.coalesce("n_transactions", F.lit(0)).alias("n_transactions"),
        F.coalesce("added_transactions", F.lit(0)).alias("added_transactions"),
    ).write.parquet(f"{root}/files")
    return spark.read.parquet(f"{root}/files")
