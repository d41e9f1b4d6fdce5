"""Normalization of one or many load runs of downloads into canonical transaction rows.

A load run is the set of manifest rows sharing ``load_id``; runs apply in ``(loaded_at,
load_id)`` order. A run is rejected whole when any delivered known-layout file of it has a bad
data record, when a delivered file has no header record, or when two of its delivered files
list the same account. Never-delivered files only produce a warning row.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators import layouts
from tallyline.session import materialize
from tallyline.sources import downloads as D

RUN_ORDER = ["loaded_at", "load_id"]


class DownloadBatch:
    """All derived views of a manifest and its raw lines, built lazily and shared."""

    def __init__(self, manifest: DataFrame, lines: DataFrame):
        self.manifest = manifest
        self.lines = lines

    # ---- scanning
    @cached_property
    def records(self) -> DataFrame:
        """Every CSV record of every delivered listed file, with its manifest columns (staged)."""
        return materialize(D.scan_records(self.manifest, self.lines, stage=materialize), "records")

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file with a header record: its layout and header names (staged; one row per file)."""
        return materialize(D.file_headers(self.records), "headers")

    @cached_property
    def cells(self) -> DataFrame:
        """Data records of known-layout files with the cells their layout reads."""
        return layouts.read_cells(self.records, materialize(layouts.cell_places(self.records), "cell_places"))

    @property
    def parsed(self) -> DataFrame:
        """Data records of known-layout files with their cells, parsed values and the failing reason."""
        return layouts.interpret(self.cells)

    @cached_property
    def interpreted(self) -> DataFrame:
        """The parsed values and failing reasons, without the cells they come from.

        Written once as a staging table: bad records, run validation and the normalized rows
        all read it.
        """
        return materialize(self.parsed.select(*layouts.INTERPRETED_COLUMNS), "interpreted_records")

    @cached_property
    def file_stats(self) -> DataFrame:
        """Per delivered file: number of records and whether it has a header record (staged)."""
        return materialize(D.file_stats(self.records), "file_stats")

    @cached_property
    def present(self) -> DataFrame:
        """The ``source_file`` of every file with at least one line (staged, so the lines are read once for it)."""
        return materialize(self.lines.select("source_file").distinct(), "present_files")

    @cached_property
    def delivered(self) -> DataFrame:
        """Manifest rows of files that have at least one line."""
        return D.delivered_files(self.manifest, self.present)

    @cached_property
    def missing(self) -> DataFrame:
        """Manifest rows of files that were never delivered."""
        return D.missing_files(self.manifest, self.present)

    # ---- validation
    @cached_property
    def bad_records(self) -> DataFrame:
        """Data records that would abort a load, with the first failing reason."""
        return self.interpreted.where(F.col("reason").isNotNull()).select(
            "source_file", "record_no", "load_id", "reason"
        )

    @cached_property
    def runs(self) -> DataFrame:
        """One row per run of the manifest: ``load_id, loaded_at``."""
        return self.manifest.groupBy("load_id").agg(F.min("loaded_at").alias("loaded_at"))

    @cached_property
    def run_problems(self) -> DataFrame:
        """Per run: counts of bad records, short files and accounts listed twice (all runs).

        Staged: it has one row per run, and joins against it are planned by its true size.
        """
        bad = self.bad_records.groupBy("load_id").agg(F.count(F.lit(1)).alias("bad_records"))
        short = (
            self.file_stats.where(~F.col("has_header"))
            .groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("short_files"))
        )
        dup = (
            self.delivered.groupBy("load_id", "account_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("duplicate_accounts"))
        )
        problems = (
            self.runs.join(bad, "load_id", "left")
            .join(short, "load_id", "left")
            .join(dup, "load_id", "left")
            .select(
                "load_id",
                "loaded_at",
                F.coalesce("bad_records", F.lit(0)).cast("long").alias("bad_records"),
                F.coalesce("short_files", F.lit(0)).cast("long").alias("short_files"),
                F.coalesce("duplicate_accounts", F.lit(0)).cast("long").alias("duplicate_accounts"),
            )
        )
        return materialize(problems, "run_problems")

    @cached_property
    def rejected_runs(self) -> DataFrame:
        """Runs that must be rejected whole, with the counts of their fatal problems."""
        return self.run_problems.where(
            (F.col("bad_records") > 0) | (F.col("short_files") > 0) | (F.col("duplicate_accounts") > 0)
        )

    @cached_property
    def accepted_runs(self) -> DataFrame:
        """``load_id, loaded_at`` of every run that is not rejected."""
        return self.runs.join(self.rejected_runs.select("load_id"), "load_id", "left_anti")

    def only_accepted(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose ``load_id`` belongs to an accepted run."""
        return df.join(self.rejected_runs.select("load_id"), "load_id", "left_anti")

    # ---- results
    @cached_property
    def rows_all_runs(self) -> DataFrame:
        """Canonical rows of good records with money effect, in every run."""
        return layouts.canonical_rows(self.interpreted)

    @cached_property
    def rows(self) -> DataFrame:
        """Canonical rows of accepted runs: the normalized batch (with the run's ``loaded_at``)."""
        return self.only_accepted(self.rows_all_runs)

    def store_rows(self, path: str) -> DataFrame:
        """Write the normalized batch to ``path``; later steps read it from there."""
        self.rows.write.parquet(path)
        self.rows = self.rows.sparkSession.read.parquet(path)
        return self.rows

    def of_files(self, files: DataFrame) -> DownloadBatch:
        """The part of this batch that some of its delivered files make up; they are not scanned again."""

        def part(table: DataFrame) -> DataFrame:
            return table.join(files.select("source_file"), "source_file", "left_semi")

        batch = DownloadBatch(part(self.manifest), part(self.lines))
        batch.records, batch.interpreted = part(self.records), part(self.interpreted)
        batch.file_stats, batch.delivered = part(self.file_stats), part(self.delivered)
        return batch

    @cached_property
    def batch_accounts(self) -> DataFrame:
        """One account row per delivered file (all runs), manifest values unchanged."""
        return self.delivered.select(
            "load_id", "source_file", "account_id", "institution", "account_name", "account_type"
        )

    @cached_property
    def accepted_accounts(self) -> DataFrame:
        """Delivered files of accepted runs, with the run's ``loaded_at``."""
        return self.only_accepted(self.delivered)

    def layout_rows(self, layout: str) -> DataFrame:
        """Canonical rows of one layout in every run (rejected runs included)."""
        # Files of other layouts need no scan.
        batch = DownloadBatch(self.manifest.where(F.col("layout") == layout), self.lines)
        return batch.rows_all_runs.select(
            "source_file", "record_no", "account_id", "transaction_date", "amount", "transaction_type", "description"
        )

    # ---- file-level reports
    @cached_property
    def header_check(self) -> DataFrame:
        """Delivered known-layout files whose header lacks required names or is absent."""
        headers = self.delivered.select("source_file", "load_id", "layout").join(
            self.headers.drop("layout"), "source_file", "left"
        )
        return (
            headers.where(layouts.known_layout())
            .select("source_file", "load_id", "layout", layouts.missing_required(F.col("header")).alias("missing"))
            .where(F.size("missing") > 0)
        )

    @cached_property
    def route_counts(self) -> DataFrame:
        """Per layout value of the manifest (NULL included): delivered files and content records."""
        per_file = self.records.groupBy("source_file").agg(
            F.count(
                F.when(
                    (F.col("record_no") > F.col("skip_before_header")) & D.is_content_record(F.col("cells")),
                    True,
                )
            ).alias("n_data")
        )
        files = self.manifest.select("source_file", "layout").join(per_file, "source_file", "left")
        return files.groupBy("layout").agg(
            F.count("n_data").alias("n_files"),
            F.coalesce(F.sum("n_data"), F.lit(0)).cast("long").alias("n_data_records"),
        )

    @cached_property
    def run_counts(self) -> DataFrame:
        """Per accepted run: delivered files (accounts) and normalized rows."""
        accts = self.accepted_accounts.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_accounts"))
        txns = self.rows.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_transactions"))
        return (
            self.accepted_runs.select("load_id")
            .join(accts, "load_id", "left")
            .join(txns, "load_id", "left")
            .select(
                "load_id",
                F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"),
                F.coalesce("n_transactions", F.lit(0)).cast("long").alias("n_transactions"),
            )
        )
