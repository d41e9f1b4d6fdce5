"""The flagship yearly report, kept current while ledger transactions stream in.

Entries stream in from a file source in any order; the account table is static. Each
micro-batch joins its entries to the accounts (a stream-static join) and updates the running
count and net total per (year, label) in the streaming state store. No watermark is set: rows
of any date are accepted whenever they arrive. The checkpoint keeps the source offsets and the state, so a restart continues
where it stopped and never counts a row twice.

Each trigger writes the report rows it changed, and only those (update mode), as its own folder
``batch=<id>`` (replaced if the trigger is replayed), so the cost of a trigger follows the new
rows, not the size of the report. The folders' numbers keep the order of changes: a dashboard that
replaces its row of a year and label by each change shows the current report.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions.labels import report_label, report_year
from tallyline.schemas import TOTAL


def as_stream_path(path: str) -> str:
    """A file source path for ``path``: a folder as is; a single file as a one-file glob.

    The streaming file source reads folders or glob patterns, not a bare file name.
    """
    if path.endswith(".parquet") and not path.endswith("/"):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


@contextlib.contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside the block keep their state in RocksDB, so it may outgrow the memory."""
    key, store = "spark.sql.streaming.stateStore.providerClass", "RocksDBStateStoreProvider"
    before = spark.conf.get(key)
    spark.conf.set(key, f"org.apache.spark.sql.execution.streaming.state.{store}")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_report_stream(
    spark: SparkSession,
    entries_path: str,
    accounts: DataFrame,
    result_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming aggregation; returns the running ``StreamingQuery``."""
    reader = spark.readStream.schema(schemas.LEDGER_ENTRIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    entries = reader.parquet(as_stream_path(entries_path))
    joined = entries.join(accounts.select("account_id"), "account_id", "inner")
    totals = (
        joined.select(report_year().alias("year"), report_label().alias("transaction_description"), "amount")
        .groupBy("year", "transaction_description")
        .agg(F.count(F.lit(1)).alias("count_transactions"), F.sum("amount").alias("total_transactions"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        report_rows(batch).write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return writer.start()


def report_rows(totals: DataFrame) -> DataFrame:
    """The report's rows of running totals: repeated labels only. Counts never fall, so a row stays."""
    return totals.where(F.col("count_transactions") > 1).select(
        F.col("year").cast("int").alias("year"),
        "transaction_description",
        F.col("count_transactions").cast("long").alias("count_transactions"),
        F.col("total_transactions").cast(TOTAL).alias("total_transactions"),
        F.abs(F.col("total_transactions")).cast(TOTAL).alias("absolute_total_transactions"),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last change of each year and label: the report over all entries read so far."""
    values = ["count_transactions", "total_transactions", "absolute_total_transactions"]
    last = F.max_by(F.struct(*values), "batch").alias("last")
    return changes.groupBy("year", "transaction_description").agg(last).select("year", "transaction_description", "last.*")


def in_report_order(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc("absolute_total_transactions"), "year", "transaction_description")
