"""Alerts for regular payments that fail to arrive, while ledger entries stream in.

Entries may come in any order and batch sizes. The stream keeps, in its state store, the payment days of
every payee of an account, and each account's latest entry. Both are bounded by the calendar, so state
doesn't grow with repeated entries, and nothing is dropped as late.

A series of payments is missed when no payment came up to the day the next one was due, and the account
has an entry dated after that day. The clock plays no part. Every micro-batch looks again at the accounts
it touched and writes what changed: an alert is raised, or withdrawn when a late entry disproves it. All
that a micro-batch writes lies in folders with its number, and it reads only those of earlier ones. One
that is repeated after a stop replaces its own folders, so no alert is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.operators.recurring import GROUP, payment_series, payments
from tallyline.session import path_exists
from tallyline.streaming.reports import as_stream_path, state_on_disk

SERIES = ["period", "first_date", "last_date", "due_by"]
ALERT = [*GROUP, *SERIES]
_GROUP_TYPE = "account_id bigint, payee string, direction string"
_SERIES_TYPE = "period string, first_date date, last_date date, due_by date"
TABLES = {
    "unpaid": f"{_GROUP_TYPE}, series array<struct<{_SERIES_TYPE.replace(' ', ':').replace(',:', ',')}>>",
    "alerts": f"{_GROUP_TYPE}, {_SERIES_TYPE}, raised boolean",
}


class PaymentAlerts:
    """Raised and withdrawn alerts below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, before: int | None = None) -> DataFrame:
        """Table ``name`` with its ``batch`` column, of micro-batches up to ``before`` only if given."""
        path, schema = f"{self.root}/{name}", f"{TABLES[name]}, batch bigint"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        table = self.spark.read.schema(schema).parquet(path)
        return table if before is None else table.where(F.col("batch") < before)

    def start(self, entries_path: str, available_now: bool = True, files_per_batch: int | None = None):
        """Start the stream over stored entries; returns the running query."""
        reader = self.spark.readStream.schema(schemas.LEDGER_ENTRIES)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        entries = reader.parquet(as_stream_path(entries_path))
        # An entry counts for its account (no payee) and, if it is a payment, for its payee.
        of_account = entries.select("account_id", F.lit(None).alias("payee"), F.lit(None).alias("direction"), "transaction_date")
        touched = (
            payments(entries)
            .drop("amount")
            .union(of_account)
            .groupBy(*GROUP)
            .agg(
                F.collect_set(F.when(F.col("payee").isNotNull(), F.col("transaction_date"))).alias("days"),
                F.max("transaction_date").alias("latest"),
            )
        )
        writer = touched.writeStream.outputMode("update").option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.foreachBatch(self.take)
        with state_on_disk(self.spark):
            return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def take(self, touched: DataFrame, batch: int) -> None:
        """Write what the payment days and latest entries of the touched groups change."""
        path = f"{self.root}/touched/batch={batch}"
        touched.write.mode("overwrite").parquet(path)
        touched = self.spark.read.parquet(path)
        groups = touched.where("payee is not null")
        days = groups.select(*GROUP, F.explode("days").alias("transaction_date"), F.lit(0).alias("total"))
        unpaid = payment_series(days).where("next_date is null or next_date > due_by")
        # Every touched group gets a row, also without an unpaid series, since it replaces its earlier row.
        unpaid = groups.select(*GROUP).join(unpaid.groupBy(*GROUP).agg(F.collect_list(F.struct(*SERIES)).alias("series")), GROUP, "left")
        unpaid.write.mode("overwrite").parquet(f"{self.root}/unpaid/batch={batch}")

        accounts = touched.where("payee is null").select("account_id", "latest")
        series = self._read("unpaid", before=batch + 1).join(accounts, "account_id")
        series = series.groupBy(*GROUP, "latest").agg(F.max_by("series", "batch").alias("series"))
        missed = series.select(*GROUP, "latest", F.inline("series")).where("latest > due_by").select(*ALERT)
        raised = standing(self._read("alerts", before=batch)).join(accounts, "account_id", "left_semi")
        new = missed.join(raised, ALERT, "left_anti").withColumn("raised", F.lit(True))
        disproved = raised.join(missed, ALERT, "left_anti").withColumn("raised", F.lit(False))
        new.unionByName(disproved).write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch}")

    def changes(self) -> DataFrame:
        """All alerts raised and withdrawn so far, with their micro-batch."""
        return self._read("alerts")

    def standing(self) -> DataFrame:
        """The alerts that no later entry has disproved."""
        return standing(self.changes())


def standing(alerts: DataFrame) -> DataFrame:
    """Alerts whose last change raised them."""
    return alerts.groupBy(*ALERT).agg(F.max_by("raised", "batch").alias("raised")).where("raised").drop("raised")
