"""Continuous normalization and loading of downloads as manifest rows and lines arrive.

Both inputs are read with the streaming file source. Every micro-batch is appended to a bronze
table of its own (``batch=<id>``, replaced if the batch is replayed), and the checkpoint of each
stream records which batches are done, so a restart neither loses nor repeats input.

A run is held back until it is complete. The lines of a file carry no count, so completeness is
decided by time: a run is complete once the manifest has shown a run at least ``lateness``
newer than it, and every run is complete when the available input has been read to the end.
Complete runs are released strictly in ``(loaded_at, load_id)`` order, so a run never
overtakes an older one that is still open. Released runs are validated like batch loads;
rejected runs are written to a quarantine table and contribute nothing.

Every release notes how many files and lines the run had. When more of it arrives later, the counts
differ and the run is processed again as a whole. Its new rows replace the earlier ones, and the ledger is
loaded again from the version before that run. So no line is lost, however late it comes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.plans.load import LedgerLoad, apply_load
from tallyline.plans.normalize import DownloadBatch
from tallyline.session import materialize, path_exists, read_marker, stage_tables, write_marker
from tallyline.streaming.reports import as_stream_path


RUNS = "load_id bigint, loaded_at timestamp, files bigint, lines bigint"


class DownloadStream:
    """Bronze ingestion of the two download inputs and release of complete runs."""

    def __init__(self, spark: SparkSession, files_path: str, lines_path: str, root: str, lateness=dt.timedelta(days=1)):
        self.spark = spark
        self.files_path = files_path
        self.lines_path = lines_path
        self.root = root.rstrip("/")
        self.lateness = lateness

    def _ingest(self, path: str, schema, name: str, available_now: bool):
        target = f"{self.root}/bronze/{name}"

        def append(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
            if name == "download_lines":
                counts = self.spark.read.parquet(f"{target}/batch={batch_id}").groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
                counts.write.mode("overwrite").parquet(f"{self.root}/bronze/line_counts/batch={batch_id}")

        writer = (
            self.spark.readStream.schema(schema)
            .parquet(as_stream_path(path))
            .writeStream.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
            .foreachBatch(append)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def ingest(self, available_now: bool = True) -> None:
        """Run both bronze ingestion streams (to the end of the available input)."""
        queries = [
            self._ingest(self.files_path, schemas.DOWNLOAD_FILES, "download_files", available_now),
            self._ingest(self.lines_path, schemas.DOWNLOAD_LINES, "download_lines", available_now),
        ]
        if available_now:
            for q in queries:
                q.awaitTermination()

    def _bronze(self, name: str, schema) -> DataFrame:
        path = f"{self.root}/bronze/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    @property
    def manifest(self) -> DataFrame:
        return self._bronze("download_files", schemas.DOWNLOAD_FILES)

    @property
    def lines(self) -> DataFrame:
        return self._bronze("download_lines", schemas.DOWNLOAD_LINES)

    def of_steps(self, name: str, schema: str) -> DataFrame:
        """Table ``name`` of all committed steps, with the ``step`` that wrote each row."""
        paths = [f"{self.root}/{name}/step={k}" for k in range(self.steps())]
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, step int")
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths)

    def released_runs(self) -> DataFrame:
        """The last release of every run: ``load_id, loaded_at, files, lines, step``."""
        last = F.max_by(F.struct("loaded_at", "files", "lines", "step"), "step").alias("last")
        return self.of_steps("released", RUNS).groupBy("load_id").agg(last).select("load_id", "last.*")

    def arrived_runs(self) -> DataFrame:
        """Every run of the manifest with the files and lines that have arrived: ``RUNS``."""
        lines = self._bronze("line_counts", "source_file string, n bigint").groupBy("source_file").agg(F.sum("n").alias("n"))
        return (
            self.manifest.join(lines, "source_file", "left")
            .groupBy("load_id")
            .agg(
                F.min("loaded_at").alias("loaded_at"),
                F.count(F.lit(1)).alias("files"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
            )
        )

    def steps(self) -> int:
        """Number of committed steps. Folders of a step without its marker are leftovers of a stop."""
        step = 0
        while path_exists(self.spark, f"{self.root}/steps/{step}"):
            step += 1
        return step

    def next_runs(self, end_of_input: bool) -> DataFrame:
        """Complete runs not released with all that has arrived, older than every run that is still open."""
        runs = self.arrived_runs()
        pending = runs.join(self.released_runs(), ["load_id", "files", "lines"], "left_anti").select(runs.columns)
        if end_of_input:
            return pending
        newest = runs.agg(F.max("loaded_at").alias("m")).first().m
        if newest is None:
            return pending.where(F.lit(False))
        cutoff = newest - self.lateness
        open_runs = pending.where(F.col("loaded_at") > F.lit(cutoff))
        first_open = open_runs.agg(F.min(F.struct("loaded_at", "load_id")).alias("f")).first().f
        done = pending.where(F.col("loaded_at") <= F.lit(cutoff))
        if first_open is not None:
            done = done.where(F.struct("loaded_at", "load_id") < F.struct(F.lit(first_open[0]), F.lit(first_open[1]).cast("long")))
        return done

    def batch_for(self, runs: DataFrame) -> DownloadBatch:
        """The downloads of ``runs`` (staged, since many steps read them), picked from all that have arrived."""
        manifest = materialize(self.manifest.join(runs.select("load_id"), "load_id", "left_semi"), "run_files")
        lines = self.lines.join(manifest.select("source_file"), "source_file", "left_semi")
        return DownloadBatch(manifest, materialize(lines, "run_lines"))

    def mark_released(self, runs: DataFrame, step: int) -> None:
        runs.select("load_id", "loaded_at", "files", "lines").write.mode("overwrite").parquet(f"{self.root}/released/step={step}")

    def versions(self) -> list[tuple[int, str]]:
        """Steps whose runs the newest ledger version holds, oldest first, each with its own version.

        The marker of a step names its version and the step it was loaded on.
        """
        found, step = [], self.steps() - 1
        while step >= 0:
            version, base = read_marker(self.spark, f"{self.root}/steps/{step}").split()
            found.append((step, version))
            step = int(base)
        return found[::-1]


ROWS = (
    "load_id bigint, source_file string, record_no int, account_id bigint, transaction_date date, "
    "amount decimal(12,2), transaction_type string, description string"
)


def normalize_stream(stream: DownloadStream, end_of_input: bool = True) -> DataFrame:
    """Release complete runs: append their canonical rows and quarantine rejected runs.

    Returns the canonical rows of the last release of every run.
    """
    spark = stream.spark
    step = stream.steps()
    runs = stream.next_runs(end_of_input)
    if runs.limit(1).count() > 0:
        with stage_tables(spark):
            runs = materialize(runs, "runs")
            batch = stream.batch_for(runs)
            batch.rows.drop("loaded_at").write.mode("overwrite").parquet(f"{stream.root}/normalized/step={step}")
            batch.rejected_runs.write.mode("overwrite").parquet(f"{stream.root}/quarantine/step={step}")
            stream.mark_released(runs, step)
        write_marker(spark, f"{stream.root}/steps/{step}", "normalized")
    rows = stream.of_steps("normalized", ROWS)
    return rows.join(stream.released_runs().select("load_id", "step"), ["load_id", "step"], "left_semi").drop("step")


def load_stream(
    stream: DownloadStream,
    entries: DataFrame,
    accounts: DataFrame,
    rules: DataFrame,
    end_of_input: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Release complete runs and load them, in order, into the newest ledger version.

    A run that comes before runs already loaded, or changes one of them, is loaded on the last version that
    holds only earlier runs, together with all runs since. Transactions loaded before keep their ids.

    The step's marker is written last and names the version, so it commits the ledger and the released
    runs together. A stop before it leaves files that no later call reads, and the step is done anew.
    """
    spark = stream.spark
    ledger_root = f"{stream.root}/ledger"

    def ledger(versions: list[tuple[int, str]]) -> tuple[DataFrame, DataFrame]:
        if not versions:
            return entries, accounts
        return tuple(spark.read.parquet(f"{ledger_root}/version={versions[-1][1]}/{t}") for t in ("transactions", "accounts"))

    versions = stream.versions()
    current = ledger(versions)
    runs = stream.next_runs(end_of_input)
    first = runs.agg(F.min(F.struct("loaded_at", "load_id")).alias("first")).first().first
    if first is None:
        return current
    later = stream.of_steps("released", RUNS).where(F.struct("loaded_at", "load_id") >= F.struct(F.lit(first[0]), F.lit(first[1]).cast("long")))
    undone = {r.step for r in later.select("step").distinct().collect()}
    kept = versions
    while kept and undone & {step for step, _ in kept}:
        kept = kept[:-1]
    again = [step for step, _ in versions[len(kept) :]]
    loaded = stream.released_runs().where(F.col("step").isin(again)).drop("step")
    runs = runs.unionByName(loaded.join(runs.select("load_id"), "load_id", "left_anti"))

    step = stream.steps()
    version = f"{step}-{uuid.uuid4().hex}"
    with stage_tables(spark):
        runs = materialize(runs, "runs")
        batch = stream.batch_for(runs)
        batch.rejected_runs.write.mode("overwrite").parquet(f"{stream.root}/quarantine/step={step}")
        load = LedgerLoad(batch, *ledger(kept), rules, known=current[0] if again else None)
        loaded = apply_load(load, ledger_root, version)
        stream.mark_released(runs, step)
    write_marker(spark, f"{stream.root}/steps/{step}", f"{version} {kept[-1][0] if kept else -1}")
    return loaded
