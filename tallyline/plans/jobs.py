"""Entry points over a folder of stored tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` with fixed schemas, and returns the job's result DataFrame.
Jobs that must write (ledger versions, exports, quarantine tables, stream progress) write below
the session's shared checkpoint folder (see :mod:`tallyline.session`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import parse_amount
from tallyline.functions.text import is_blank
from tallyline.operators import (
    card_payments,
    charges,
    checks,
    coverage,
    duplicates,
    households,
    layouts,
    merchants,
    pending,
    phrases,
    recurring,
    signs,
    sketches,
    suggest,
    tagging,
    transfers,
)
from tallyline.plans import imports, recovery, reports
from tallyline.plans.load import LedgerLoad, apply_load
from tallyline.plans.normalize import DownloadBatch
from tallyline.session import checkpoint_root, folder_token, fresh_dir, output_dir, stage_tables
from tallyline.sinks import csv_export, staging
from tallyline.streaming import downloads as stream_downloads
from tallyline.streaming import payments as stream_payments
from tallyline.streaming import reports as stream_reports
from tallyline.streaming.downloads import DownloadStream
from tallyline.streaming.releases import INPUTS, RunReleases, start_releases
from tallyline.sources import downloads as D
from tallyline.sources import folders
from tallyline.sources import tables as T


def _new_output(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A new folder for what a job writes, so results of other calls and other inputs stay readable."""
    return fresh_dir(spark, f"{name}/{folder_token(tables_dir)}")


# ---------------------------------------------------------------- reports over the stored ledger


def report_top_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: yearly totals per label, repeated labels only, largest absolute first."""
    return reports.report_top_totals(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


def report_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly count and net total per institution, account name and label."""
    return reports.report_by_account(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


def report_top_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly count and net total per label, single rows included, most frequent first."""
    return reports.report_top_counts(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


def report_monthly_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly money in and out without transfers between own accounts."""
    return reports.monthly_cash_flow(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


def label_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report year and label of every stored transaction."""
    return reports.label_transactions(T.ledger_entries(spark, tables_dir))


def join_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions with their account's institution, name and type."""
    return reports.join_accounts(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


# ---------------------------------------------------------------- tagging


def tag_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag of the first matching rule for every stored transaction."""
    return tagging.tag_merchants(T.ledger_entries(spark, tables_dir), T.tag_rules(spark, tables_dir))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: rows matched and rows won, exposing dead and shadowed rules."""
    return tagging.rule_hit_counts(T.ledger_entries(spark, tables_dir), T.tag_rules(spark, tables_dir))


def tag_changes_after_retag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions whose tag a retag would change."""
    return tagging.tag_changes(T.ledger_entries(spark, tables_dir), T.tag_rules(spark, tables_dir))


def untagged_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions no current rule tags, with frequency, money and dates."""
    return tagging.untagged_descriptions(T.ledger_entries(spark, tables_dir), T.tag_rules(spark, tables_dir))


def propose_tag_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rule patterns from phrases that tagged transactions share with untagged ones."""
    return phrases.propose_rules(T.ledger_entries(spark, tables_dir), T.tag_rules(spark, tables_dir))


# ---------------------------------------------------------------- payments and charges


def find_recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions, bills and regular income, with the day by which the next payment is due."""
    return recurring.recurring_payments(T.ledger_entries(spark, tables_dir))


def find_double_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges that repeat an earlier one within days."""
    return charges.double_charges(T.ledger_entries(spark, tables_dir))


def explain_card_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchases that every payment to a credit card settles, the oldest first."""
    return card_payments.settled_purchases(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


def find_unusual_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges far above what the account usually pays under the same label."""
    return charges.unusual_charges(T.ledger_entries(spark, tables_dir))


def group_merchant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every description with the merchant it names, whatever the spelling."""
    checkpoint_root(spark)
    return merchants.merchant_names(T.ledger_entries(spark, tables_dir))


# ---------------------------------------------------------------- checks


def duplicate_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions sharing the deduplication key."""
    return duplicates.duplicate_ledger_rows(T.ledger_entries(spark, tables_dir))


def check_account_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions whose account is not stored."""
    return checks.orphan_transactions(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required ledger and manifest values that are NULL."""
    parts = [
        checks.null_required(T.ledger_accounts(spark, tables_dir), "ledger_accounts"),
        checks.null_required(T.ledger_entries(spark, tables_dir), "ledger_entries"),
        checks.null_required(T.download_files(spark, tables_dir), "download_files"),
    ]
    return reduce(DataFrame.unionByName, parts)


def ledger_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four gating checks of the stored ledger with their violation counts."""
    return checks.ledger_audit(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


# ---------------------------------------------------------------- estimates


def approx_distinct_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct descriptions per year."""
    return sketches.approx_distinct_descriptions(T.ledger_entries(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of absolute amounts per stored tag."""
    return sketches.approx_amount_quantiles(T.ledger_entries(spark, tables_dir))


def approx_top_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent report labels per year."""
    return sketches.approx_top_labels(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


# ---------------------------------------------------------------- downloads


def _batch(spark: SparkSession, tables_dir: str) -> DownloadBatch:
    return DownloadBatch(T.download_files(spark, tables_dir), T.download_lines(spark, tables_dir))


def scan_download_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV record of every delivered file, blank records included."""
    return _batch(spark, tables_dir).records.select("source_file", "account_id", "record_no", "cells")


def resolve_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header names mapped to the position of their last occurrence."""
    recs = _batch(spark, tables_dir).records
    header = recs.where(F.col("record_no") == F.col("skip_before_header"))
    return (
        header.select("source_file", F.posexplode(D.header_names(F.col("cells"))).alias("pos", "column_name"))
        .groupBy("source_file", "column_name")
        .agg(F.max("pos").cast("int").alias("cell_index"))
    )


def data_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records after the header that carry content."""
    return D.data_records(_batch(spark, tables_dir).records).select("source_file", "record_no", "cells")


def clean_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date cell of every known-layout data record and its strict parse."""
    return _batch(spark, tables_dir).parsed.select(
        "source_file", "record_no", "date_text", "transaction_date"
    )


def clean_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every amount cell of known-layout data records, as number and cents."""
    return layouts.amount_cells(_batch(spark, tables_dir).cells)


def sign_from_split_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed amounts of split debit/credit records with money effect."""
    it = _batch(spark, tables_dir).parsed

    def blank_or_valid(text: str):
        return F.col(text).isNotNull() & (is_blank(F.col(text)) | parse_amount(F.col(text)).isNotNull())

    ok = (F.col("mode") == F.lit(layouts.SPLIT)) & blank_or_valid("debit_text") & blank_or_valid("credit_text")
    return it.where(ok & F.col("has_effect")).select("source_file", "record_no", "amount")


def sign_from_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts signed by a debit/credit flag column."""
    it = _batch(spark, tables_dir).parsed
    ok = (
        (F.col("mode") == F.lit(layouts.FLAG))
        & F.col("flag_text").isNotNull()
        & parse_amount(F.col("amount_text")).isNotNull()
    )
    return it.where(ok).select("source_file", "record_no", F.col("flag_text").alias("flag"), "amount")


def route_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files and content records per layout, unknown layout included."""
    return _batch(spark, tables_dir).route_counts


def bad_download_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records that would abort a load, with the reason; written as a quarantine table."""
    path = _new_output(spark, tables_dir, "bad_download_records")
    with stage_tables(spark):
        _batch(spark, tables_dir).bad_records.write.parquet(path)
    return spark.read.parquet(path)


def build_batch_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One account row per delivered download file."""
    return _batch(spark, tables_dir).batch_accounts


def header_layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered known-layout files whose header lacks required columns."""
    return _batch(spark, tables_dir).header_check


def missing_download_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files that were never delivered."""
    return _batch(spark, tables_dir).missing.select(
        "source_file", "load_id", "account_id", "institution", "account_name"
    )


def rejected_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that must be rejected whole, with counts of their fatal problems; written as a quarantine table."""
    path = _new_output(spark, tables_dir, "rejected_loads")
    with stage_tables(spark):
        _batch(spark, tables_dir).rejected_runs.write.parquet(path)
    return spark.read.parquet(path)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and transactions each accepted run produces before deduplication."""
    return _batch(spark, tables_dir).run_counts


def normalize_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical transaction rows of every accepted run; also writes warnings, quarantine and exports."""
    with stage_tables(spark):
        return imports.normalize_downloads(_batch(spark, tables_dir), _new_output(spark, tables_dir, "normalized"))


def normalize_split_memo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split debit/credit downloads with a preamble, memo as description (layout L1)."""
    return _batch(spark, tables_dir).layout_rows("L1")


def normalize_type_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads whose sign is set by a type flag (layout L2)."""
    return _batch(spark, tables_dir).layout_rows("L2")


def normalize_signed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads with one signed amount column (layout L3)."""
    return _batch(spark, tables_dir).layout_rows("L3")


def normalize_processed_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads dated by processed date, signed by a credit-or-debit flag (layout L4)."""
    return _batch(spark, tables_dir).layout_rows("L4")


def normalize_posting_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit downloads dated by posting date (layout L5)."""
    return _batch(spark, tables_dir).layout_rows("L5")


def normalize_card_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card downloads naming the merchant in a name column (layout L6)."""
    return _batch(spark, tables_dir).layout_rows("L6")


def normalize_split_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card downloads with separate debit and credit columns (layout L7)."""
    return _batch(spark, tables_dir).layout_rows("L7")


def normalize_transaction_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card downloads dated by transaction date (layout L8)."""
    return _batch(spark, tables_dir).layout_rows("L8")


# ---------------------------------------------------------------- loads


def _load(spark: SparkSession, tables_dir: str) -> LedgerLoad:
    return LedgerLoad(
        _batch(spark, tables_dir),
        T.ledger_entries(spark, tables_dir),
        T.ledger_accounts(spark, tables_dir),
        T.tag_rules(spark, tables_dir),
    )


def _applied(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    root, _, version = _new_output(spark, tables_dir, "ledger").rpartition("/")
    load = _load(spark, tables_dir)
    with stage_tables(spark):
        staging.refresh_stage(*imports.latest_run(load.batch), f"{root}/stage/{version}")
        return apply_load(load, root, version)


def new_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of accepted runs whose id the stored ledger has never seen."""
    return _load(spark, tables_dir).new_accounts


def new_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded rows of all accepted runs that the stored ledger does not hold yet."""
    return _load(spark, tables_dir).unseen.select(
        "source_file", "record_no", "account_id", "transaction_date", "amount", "transaction_type", "description"
    )


def assign_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh id above every stored id for each new transaction."""
    return _load(spark, tables_dir).new_transactions_with_ids.select("source_file", "record_no", "transaction_id")


def import_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole import in one call; returns what each run held and added."""
    root = _new_output(spark, tables_dir, "imports")
    with stage_tables(spark):
        return imports.import_downloads(_load(spark, tables_dir), root, root.rpartition("/")[2])


def import_download_folder(spark: SparkSession, folder: str, manifest: str, tables_dir: str) -> DataFrame:
    """Import the CSV files below ``folder`` that the file ``manifest`` lists, into the ledger of ``tables_dir``.

    Does all that :func:`import_downloads` does, and returns the normalized rows of every accepted run.
    """
    root = _new_output(spark, folder, "imports")
    with stage_tables(spark):
        listed = folders.folder_manifest(spark, manifest)
        batch = DownloadBatch(listed.drop("file_name"), folders.folder_lines(spark, folder, listed))
        stored = T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir), T.tag_rules(spark, tables_dir)
        imports.import_downloads(LedgerLoad(batch, *stored), root, root.rpartition("/")[2])
        return batch.rows.drop("loaded_at")


def recover_rejected_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sound files of rejected runs on top of all accepted ones; one row per file of such a run."""
    root, load = _new_output(spark, tables_dir, "recovered"), _load(spark, tables_dir)
    with stage_tables(spark):
        ledger = apply_load(load, f"{root}/ledger", "loaded")
        return recovery.recover(load.batch, *ledger, load.rules, root)


def find_inverted_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose downloads carry the opposite sign of the stored ledger."""
    load = _load(spark, tables_dir)
    return signs.inverted_signs(load.batch.rows, load.entries_in_range, load.batch.manifest)


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize, stage and load every accepted run, retag, and write the ledger as a new version."""
    return _applied(spark, tables_dir)[0]


def load_ledger_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored accounts after all accepted runs (written with the ledger version)."""
    return _applied(spark, tables_dir)[1]


def report_top_totals_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report over the freshly loaded and retagged ledger."""
    txns, accts = _applied(spark, tables_dir)
    return reports.report_top_totals(txns, accts)


def settle_pending_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases loaded both pending and posted; writes a ledger for reports that holds them once.

    The loaded ledger stays whole beside it, since later loads compare with it.
    """
    ledger = _applied(spark, tables_dir)[0]
    path = _new_output(spark, tables_dir, "settled")
    pending.settled_purchases(ledger).write.parquet(f"{path}/purchases")
    purchases = spark.read.parquet(f"{path}/purchases")
    pending.settle(ledger, purchases).write.parquet(f"{path}/transactions")
    return purchases


def find_download_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods that no download covers for an account."""
    spans = coverage.covered_spans(T.ledger_entries(spark, tables_dir), _batch(spark, tables_dir).rows)
    return coverage.coverage_gaps(spans)


def overlap_blocked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and account: rows added and rows blocked as already stored."""
    return _load(spark, tables_dir).overlap


def lost_repeat_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical purchases whose extra copies the deduplication rule drops."""
    return _load(spark, tables_dir).lost_repeats


def backdated_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added rows dated before what the ledger already held for the account."""
    return _load(spark, tables_dir).backdated


def account_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads whose account attributes differ from the stored account."""
    return _load(spark, tables_dir).name_conflicts


def retag_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute every stored tag and write the retagged ledger as a new version."""
    entries = T.ledger_entries(spark, tables_dir)
    path = _new_output(spark, tables_dir, "retagged")
    tagging.retag(entries, T.tag_rules(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- exports and staging


def export_accounts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV export of each accepted run's accounts, read back as written."""
    with stage_tables(spark):
        accounts = _batch(spark, tables_dir).accepted_accounts.select("load_id", *csv_export.ACCOUNT_EXPORT_COLUMNS)
        return csv_export.export_accounts(accounts, _new_output(spark, tables_dir, "exports/accounts"))


def export_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV export of each accepted run's normalized transactions, read back as text."""
    path = _new_output(spark, tables_dir, "exports/transactions")
    with stage_tables(spark):
        return csv_export.export_transactions(_batch(spark, tables_dir).rows, path)


def refresh_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stage tables with the most recent accepted run; return the stage transactions."""
    with stage_tables(spark):
        accounts, rows = imports.latest_run(_batch(spark, tables_dir))
        return staging.refresh_stage(accounts, rows, _new_output(spark, tables_dir, "stage_tables"))[1]


# ---------------------------------------------------------------- streams


def _report_changes(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the stored entries to their end; all changes of the report so far, with their ``batch``."""
    entries_path = f"{tables_dir.rstrip('/')}/ledger_entries.parquet"
    root = f"{output_dir(spark, 'streams/' + name)}/{folder_token(tables_dir)}"
    query = stream_reports.start_report_stream(
        spark, entries_path, T.ledger_accounts(spark, tables_dir), f"{root}/changes", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/changes")


def stream_report_top_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored entries into the flagship report; return the report once all have arrived."""
    changes = _report_changes(spark, tables_dir, "report_top_totals")
    return stream_reports.in_report_order(stream_reports.latest_changes(changes))


def stream_report_top_totals_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream changed rows of the flagship report to dashboards; return the last change of each row."""
    return stream_reports.latest_changes(_report_changes(spark, tables_dir, "report_top_totals_changes"))


def stream_missed_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert while entries stream in when a regular payment fails to arrive; return the alerts that stand."""
    root = f"{output_dir(spark, 'streams/missed_payments')}/{folder_token(tables_dir)}"
    alerts = stream_payments.PaymentAlerts(spark, root)
    alerts.start(f"{tables_dir.rstrip('/')}/ledger_entries.parquet").awaitTermination()
    return alerts.standing()


def stream_release_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release each load run once all its announced files and lines have arrived; hold back the rest."""
    base = tables_dir.rstrip("/")
    releases = RunReleases(spark, f"{output_dir(spark, 'streams/release_runs')}/{folder_token(tables_dir)}")
    start_releases(releases, {name: f"{base}/{name}.parquet" for name in INPUTS}).awaitTermination()
    return releases.states()


# ---------------------------------------------------------------- analysis


def household_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households of accounts that move money between each other."""
    checkpoint_root(spark)
    return households.household_groups(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


def match_internal_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing transfers paired one to one with the incoming transfers they funded."""
    return transfers.match_transfers(T.ledger_entries(spark, tables_dir), T.ledger_accounts(spark, tables_dir))


def suggest_merchant_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested tags for untagged (and held-out) transactions, learned from tagged ones."""
    return suggest.suggest_tags(T.ledger_entries(spark, tables_dir))


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DownloadStream:
    base = tables_dir.rstrip("/")
    return DownloadStream(
        spark,
        f"{base}/download_files.parquet",
        f"{base}/download_lines.parquet",
        f"{output_dir(spark, 'streams/' + name)}/{folder_token(tables_dir)}",
    )


def stream_normalize_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize downloads as they stream in, releasing each complete accepted run once."""
    stream = _stream(spark, tables_dir, "normalize_downloads")
    stream.ingest()
    return stream_downloads.normalize_stream(stream, end_of_input=True)


def stream_download_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load streamed download runs into the ledger as each complete run lands."""
    stream = _stream(spark, tables_dir, "download_loads")
    stream.ingest()
    txns, _ = stream_downloads.load_stream(
        stream,
        T.ledger_entries(spark, tables_dir),
        T.ledger_accounts(spark, tables_dir),
        T.tag_rules(spark, tables_dir),
        end_of_input=True,
    )
    return txns


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values that occur more than once where the ledger and the manifest require uniqueness."""
    manifest = T.download_files(spark, tables_dir)
    delivered = D.delivered_files(manifest, T.download_lines(spark, tables_dir))
    parts = [
        checks.duplicate_keys(T.ledger_accounts(spark, tables_dir), "account_id", "ledger_accounts.account_id"),
        checks.duplicate_keys(T.ledger_entries(spark, tables_dir), "transaction_id", "ledger_entries.transaction_id"),
        checks.duplicate_keys(manifest, "source_file", "download_files.source_file"),
        checks.duplicate_run_accounts(delivered),
    ]
    return reduce(DataFrame.unionByName, parts)
