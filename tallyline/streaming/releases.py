"""Release of load runs as soon as everything announced for them has arrived.

The manifest, the lines and the announced totals of each run are read as one stream. Every
micro-batch first writes what arrived, then decides:

- a run with exactly the announced numbers of files and lines is released: accepted runs get their
  canonical rows written once, rejected runs are quarantined
- a released run for which more arrives is taken back, since its totals no longer hold

Nothing is released because time has passed, and no run waits for another. All that a micro-batch
writes lies in folders with its number, and decisions read only folders of earlier ones. A micro-batch
that is repeated after a stop replaces its own folders, so no run is lost or released twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.plans.normalize import DownloadBatch
from tallyline.session import path_exists
from tallyline.streaming.reports import as_stream_path

INPUTS = ("download_files", "download_lines", "download_totals")
STATES = "load_id bigint, state string, files bigint, lines bigint, n_transactions bigint"
HELD, ACCEPTED, REJECTED, TAKEN_BACK = "held", "accepted", "rejected", "taken back"


class RunReleases:
    """Arrived input and released runs below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """Table ``name`` with its ``batch`` column, of micro-batches up to ``before`` only if given."""
        path = f"{self.root}/{name}"
        schema = f"{schema}, batch bigint"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        table = self.spark.read.schema(schema).parquet(path)
        return table if before is None else table.where(F.col("batch") < before)

    def _write(self, rows: DataFrame, name: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch}")

    def _arrived(self, name: str) -> DataFrame:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TABLES[name].fields)
        return self._read(name, fields)

    # ---- one micro-batch
    def take(self, arrived: DataFrame, batch: int) -> None:
        """Store what arrived and release the runs it completes."""
        arrived.persist()
        for name in INPUTS:
            rows = arrived.where(F.col("input") == name).select(*schemas.TABLES[name].fieldNames())
            self._write(rows, name, batch)
            if name == "download_lines":
                self._write(rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")), "line_counts", batch)
        arrived.unpersist()
        self._release(batch)

    def _release(self, batch: int) -> None:
        released = latest_states(self._read("states", STATES, before=batch)).where(F.col("state") != TAKEN_BACK)
        runs = self.progress().join(released.select("load_id", "state"), "load_id", "left")
        runs.write.mode("overwrite").parquet(f"{self.root}/decisions/batch={batch}")
        runs = self.spark.read.parquet(f"{self.root}/decisions/batch={batch}")
        counts = ["load_id", "files", "lines"]
        late = runs.where(F.col("state").isNotNull() & ~F.col("complete")).select(
            *counts, F.lit(TAKEN_BACK).alias("state"), F.lit(0).cast("long").alias("n_transactions")
        )
        ready = runs.where(F.col("state").isNull() & F.col("complete")).select(*counts)
        if ready.isEmpty():
            self._write(late, "states", batch)
            return
        downloads = self._downloads_of(ready)
        self._write(downloads.rows.drop("loaded_at"), "rows", batch)
        self._write(downloads.rejected_runs, "quarantine", batch)
        n_rows = self.spark.read.parquet(f"{self.root}/rows/batch={batch}").groupBy("load_id").agg(F.count(F.lit(1)).alias("n"))
        rejected = downloads.rejected_runs.select("load_id", F.lit(REJECTED).alias("verdict"))
        decided = (
            ready.join(n_rows, "load_id", "left")
            .join(rejected, "load_id", "left")
            .select(
                *counts,
                F.coalesce("verdict", F.lit(ACCEPTED)).alias("state"),
                F.coalesce("n", F.lit(0)).alias("n_transactions"),
            )
        )
        self._write(late.unionByName(decided), "states", batch)

    def _downloads_of(self, runs: DataFrame) -> DownloadBatch:
        """Manifest rows and lines of ``runs``, read only from the micro-batches that brought them."""
        manifest = self._arrived("download_files").drop("batch").join(runs.select("load_id"), "load_id", "left_semi")
        files = manifest.select("source_file")
        brought = self._read("line_counts", "source_file string, n bigint").join(files, "source_file", "left_semi")
        batches = [r.batch for r in brought.select("batch").distinct().collect()]
        lines = self._arrived("download_lines").where(F.col("batch").isin(batches)).drop("batch")
        return DownloadBatch(manifest, lines.join(files, "source_file", "left_semi"))

    # ---- results
    def progress(self) -> DataFrame:
        """Per announced run: files and lines that arrived, and whether they are all and no more."""
        lines = self._read("line_counts", "source_file string, n bigint").groupBy("source_file").agg(F.sum("n").alias("n"))
        arrived = (
            self._arrived("download_files")
            .join(lines, "source_file", "left")
            .groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines"))
        )
        files, lines = F.coalesce("files", F.lit(0)), F.coalesce("lines", F.lit(0))
        return (
            self._arrived("download_totals")
            .join(arrived, "load_id", "left")
            .select(
                "load_id",
                files.alias("files"),
                lines.alias("lines"),
                ((files == F.col("n_files")) & (lines == F.col("n_lines"))).alias("complete"),
            )
        )

    def states(self) -> DataFrame:
        """Every announced run with its state and what has arrived of it."""
        latest = latest_states(self._read("states", STATES)).where(F.col("state") != TAKEN_BACK)
        return (
            self.progress()
            .join(latest.select("load_id", "state", "n_transactions"), "load_id", "left")
            .select(
                "load_id",
                F.coalesce("state", F.lit(HELD)).alias("state"),
                "files",
                "lines",
                F.coalesce("n_transactions", F.lit(0)).alias("n_transactions"),
            )
        )

    def released_rows(self) -> DataFrame:
        """Canonical rows of all accepted runs that were not taken back."""
        fields = "load_id bigint, source_file string, record_no int, account_id bigint, transaction_date date, "
        rows = self._read("rows", fields + "amount decimal(12,2), transaction_type string, description string")
        valid = latest_states(self._read("states", STATES)).where(F.col("state") == ACCEPTED)
        return rows.join(valid.select("load_id", "batch"), ["load_id", "batch"], "left_semi").drop("batch")

    def late_runs(self) -> DataFrame:
        """Runs taken back because more arrived after their release, with the counts at that time."""
        return self._read("states", STATES).where(F.col("state") == TAKEN_BACK).select("load_id", "files", "lines", "batch")


def latest_states(states: DataFrame) -> DataFrame:
    """The last decision about each run."""
    last = F.max_by(F.struct("state", "n_transactions", "batch"), "batch").alias("last")
    return states.groupBy("load_id").agg(last).select("load_id", "last.*")


def start_releases(releases: RunReleases, paths: dict[str, str], available_now: bool = True, files_per_batch: int | None = None):
    """Start the stream over the three inputs (name to path); returns the running query."""

    def source(name: str) -> DataFrame:
        reader = releases.spark.readStream.schema(schemas.TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(as_stream_path(paths[name])).withColumn("input", F.lit(name))

    arriving = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(source, INPUTS))
    writer = arriving.writeStream.option("checkpointLocation", f"{releases.root}/checkpoint").foreachBatch(releases.take)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
