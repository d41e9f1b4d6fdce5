"""Incremental load of normalized runs into the stored ledger.

Semantics. Accepted runs apply in ``(loaded_at, load_id)`` order. A run's row is added unless
the ledger as it stands before that run holds a row with the same account, date, amount and
description (NULL description equal to ''; the transaction type is not compared). Identical
rows within one run are all added when none is stored, and none when one is.

Set-based form. For a key that is already stored, no run adds anything. For an unseen key, the
first run (in load order) that carries the key adds all its copies, and every later run is
blocked by them. So the whole ordered load is one anti join against the stored keys plus one window
that finds the earliest run of each key, instead of a loop over runs.

The stored side of the anti join is limited to the batch's date range (a literal filter that
reaches the Parquet scan), which is exact because the date is part of the key.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.labels import dedupe_description
from tallyline.operators import ids, tagging
from tallyline.operators.duplicates import KEY
from tallyline.plans.normalize import DownloadBatch
from tallyline.session import materialize, spread

RUN = "run_order"


def run_order() -> F.Column:
    """Sortable run position: (loaded_at, load_id)."""
    return F.struct(F.col("loaded_at"), F.col("load_id"))


class LedgerLoad:
    """The derived tables of applying a download batch to a stored ledger."""

    def __init__(
        self, batch: DownloadBatch, entries: DataFrame, accounts: DataFrame, rules: DataFrame, known: DataFrame | None = None
    ):
        """``known``: a ledger that was loaded before from ``entries``, whose transactions keep their ids."""
        self.batch = batch
        self.known = known
        self.entries = entries
        self.accounts = accounts
        self.rules = rules

    @cached_property
    def rows(self) -> DataFrame:
        """The normalized rows of accepted runs with the dedupe key and run order."""
        return self.batch.rows.withColumn("dedupe_description", dedupe_description()).withColumn(
            RUN, run_order()
        )

    @cached_property
    def date_range(self) -> tuple:
        """(min, max) transaction date of the batch: two values, computed once."""
        r = self.rows.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")).first()
        return (r.lo, r.hi)

    @property
    def entries_in_range(self) -> DataFrame:
        """Stored rows within the batch's date range; the filter reaches the scan."""
        lo, hi = self.date_range
        return self.entries.where(F.col("transaction_date").between(F.lit(lo), F.lit(hi)) if lo else F.lit(False))

    @cached_property
    def stored_keys(self) -> DataFrame:
        """Stored rows' dedupe keys within the batch's date range, with their copy count."""
        return (
            self.entries_in_range.withColumn("dedupe_description", dedupe_description())
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("stored_copies"))
        )

    @cached_property
    def unseen(self) -> DataFrame:
        """Batch rows whose key is not stored (all runs together)."""
        # Stored keys may repeat here: summing up a ledger of mostly different keys would cost more.
        stored = self.entries_in_range.withColumn("dedupe_description", dedupe_description()).select(*KEY)
        return self.rows.join(stored, KEY, "left_anti")

    @cached_property
    def added(self) -> DataFrame:
        """Rows the ordered load adds: the copies of each unseen key in its earliest run."""
        first_run = F.min(RUN).over(Window.partitionBy(*KEY))
        return self.unseen.withColumn("first_run", first_run).where(F.col(RUN) == F.col("first_run")).drop("first_run")

    @cached_property
    def max_stored_id(self) -> int:
        # A ledger loaded before holds all stored rows, too.
        r = (self.known or self.entries).agg(F.max("transaction_id").alias("m")).first()
        return int(r.m) if r.m is not None else 0

    def with_new_ids(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with fresh ids, written once as a staging table."""
        return materialize(ids.assign_ids(rows, self.max_stored_id, self.batch.file_stats), name)

    @cached_property
    def new_transactions_with_ids(self) -> DataFrame:
        """Every unseen batch row (all runs as one batch) with a fresh id."""
        return self.with_new_ids(self.unseen, "new_transactions")

    @cached_property
    def added_with_ids(self) -> DataFrame:
        """Added rows with fresh ids above every stored id, or with the ids they are known by."""
        added = self.with_new_ids(self.added, "added_transactions")
        if self.known is None:
            return added
        # Equal rows are told apart by their order, so each known id is used once.
        copy = F.row_number().over(Window.partitionBy(*KEY).orderBy("transaction_id"))
        known = self.known.join(self.entries.select("transaction_id"), "transaction_id", "left_anti")
        known = known.withColumn("dedupe_description", dedupe_description()).withColumn("copy", copy)
        known = known.select(*KEY, "copy", F.col("transaction_id").alias("known_id"))
        matched = added.withColumn("copy", copy).join(known, [*KEY, "copy"], "left")
        return materialize(
            matched.withColumn("transaction_id", F.coalesce("known_id", "transaction_id")).select(added.columns), "known_transactions"
        )

    @cached_property
    def compiled_rules(self) -> list[tagging.Rule]:
        return tagging.load_rules(self.rules)

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger after the load: stored rows keep their ids, added rows get new ones, all retagged."""
        cols = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "description"]
        combined = spread(self.entries.select(*cols)).unionByName(self.added_with_ids.select(*cols))
        return tagging.apply_tags(combined, self.compiled_rules).select(*cols, "merchant_tag")

    @cached_property
    def first_listings(self) -> DataFrame:
        """Accounts of accepted runs whose id is not stored, with the earliest run that lists them."""
        listed = self.batch.accepted_accounts.join(self.accounts.select("account_id"), "account_id", "left_anti")
        first = listed.groupBy("account_id").agg(
            F.min(
                F.struct(run_order().alias("run"), "institution", "account_name", "account_type", "source_file")
            ).alias("f")
        )
        return first.select(
            F.col("f.run.load_id").alias("load_id"),
            "account_id",
            F.col("f.institution").alias("institution"),
            F.col("f.account_name").alias("account_name"),
            F.col("f.account_type").alias("account_type"),
            F.col("f.source_file").alias("source_file"),
        )

    @cached_property
    def new_accounts(self) -> DataFrame:
        """The accounts a load adds, as listed by their earliest run."""
        return self.first_listings.drop("load_id")

    @cached_property
    def ledger_accounts(self) -> DataFrame:
        """Stored accounts unchanged plus the new ones."""
        cols = ["account_id", "institution", "account_name", "account_type", "source_file"]
        return self.accounts.select(*cols).unionByName(self.new_accounts.select(*cols))

    def audit_additions(self) -> DataFrame:
        """Checks of what the load adds, run before anything is written.

        The stored tables are audited separately; added ids are unique by construction and above
        every stored id. Added rows must have every required value and an account that exists
        after the load; new accounts must be complete and must not repeat an id.
        """
        from tallyline.operators import checks

        added = self.added_with_ids.select(
            "transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "description"
        )
        new_accts = self.new_accounts
        nulls = checks.null_count(added, "ledger_entries").unionByName(checks.null_count(new_accts, "ledger_accounts"))
        orphans = checks.orphan_transactions(added, self.ledger_accounts)
        dup_ids = checks.duplicate_keys(added, "transaction_id", "duplicate_transaction_id")
        dup_accts = checks.duplicate_keys(new_accts, "account_id", "duplicate_account_id")
        return (
            nulls.agg(F.sum("v").alias("violations")).select(F.lit("null_required").alias("check_name"), "violations")
            .unionByName(orphans.agg(F.count(F.lit(1)).alias("violations")).select(F.lit("orphan_transaction").alias("check_name"), "violations"))
            .unionByName(dup_ids.agg(F.count(F.lit(1)).alias("violations")).select(F.lit("duplicate_transaction_id").alias("check_name"), "violations"))
            .unionByName(dup_accts.agg(F.count(F.lit(1)).alias("violations")).select(F.lit("duplicate_account_id").alias("check_name"), "violations"))
        )

    # ---- load diagnostics
    @cached_property
    def overlap(self) -> DataFrame:
        """Per accepted run and account: rows downloaded, added and blocked."""
        n_rows = self.rows.groupBy("load_id", "account_id").agg(F.count(F.lit(1)).alias("n_rows"))
        n_added = self.added.groupBy("load_id", "account_id").agg(F.count(F.lit(1)).alias("n_added"))
        return n_rows.join(n_added, ["load_id", "account_id"], "left").select(
            "load_id",
            "account_id",
            F.col("n_rows").cast("long").alias("n_rows"),
            F.coalesce("n_added", F.lit(0)).cast("long").alias("n_added"),
            (F.col("n_rows") - F.coalesce("n_added", F.lit(0))).cast("long").alias("n_blocked"),
        )

    @cached_property
    def lost_repeats(self) -> DataFrame:
        """Run groups of identical rows whose extra copies the ledger's earlier copies block."""
        groups = self.rows.groupBy("load_id", RUN, *KEY).agg(F.count(F.lit(1)).alias("run_copies"))
        with_stored = groups.join(self.stored_keys, KEY, "left")
        first = (
            with_stored.where(F.col("stored_copies").isNull())
            .groupBy(*KEY)
            .agg(F.min(F.struct(F.col(RUN).alias("run"), F.col("run_copies").alias("copies"))).alias("first"))
        )
        earlier_added = F.when(F.col("first.run") < F.col(RUN), F.col("first.copies")).otherwise(F.lit(0))
        ledger_copies = F.coalesce(F.col("stored_copies"), earlier_added, F.lit(0))
        return (
            with_stored.join(first, KEY, "left")
            .withColumn("ledger_copies", ledger_copies.cast("long"))
            .where((F.col("ledger_copies") >= 1) & (F.col("run_copies") > F.col("ledger_copies")))
            .select(
                "load_id",
                "account_id",
                "transaction_date",
                "amount",
                F.col("dedupe_description").alias("description"),
                F.col("run_copies").cast("long").alias("run_copies"),
                "ledger_copies",
            )
        )

    @cached_property
    def backdated(self) -> DataFrame:
        """Added rows dated before the latest date the ledger held for the account before the run."""
        stored_latest = self.entries.groupBy("account_id").agg(F.max("transaction_date").alias("stored_latest"))
        per_run = self.added.groupBy("account_id", RUN).agg(F.max("transaction_date").alias("run_latest"))
        earlier = Window.partitionBy("account_id").orderBy(RUN).rowsBetween(Window.unboundedPreceding, -1)
        prior = per_run.withColumn("added_latest", F.max("run_latest").over(earlier)).join(
            stored_latest, "account_id", "left"
        )
        prior = prior.withColumn("previous_latest", F.greatest("stored_latest", "added_latest")).select(
            "account_id", RUN, "previous_latest"
        )
        return (
            self.added.join(prior, ["account_id", RUN], "inner")
            .where(F.col("transaction_date") < F.col("previous_latest"))
            .select("load_id", "source_file", "record_no", "account_id", "transaction_date", "previous_latest")
        )

    @cached_property
    def name_conflicts(self) -> DataFrame:
        """Delivered files of accepted runs whose account attributes differ from the ledger's."""
        stored = self.ledger_accounts.select(
            "account_id",
            F.col("institution").alias("stored_institution"),
            F.col("account_name").alias("stored_name"),
            F.col("account_type").alias("stored_type"),
        )
        files = self.batch.accepted_accounts.select(
            "source_file",
            "account_id",
            F.col("institution").alias("file_institution"),
            F.col("account_name").alias("file_name"),
            F.col("account_type").alias("file_type"),
        )
        differs = (
            ~F.col("stored_institution").eqNullSafe(F.col("file_institution"))
            | ~F.col("stored_name").eqNullSafe(F.col("file_name"))
            | ~F.col("stored_type").eqNullSafe(F.col("file_type"))
        )
        return files.join(stored, "account_id", "inner").where(differs).select(
            "source_file",
            "account_id",
            "stored_institution",
            "file_institution",
            "stored_name",
            "file_name",
            "stored_type",
            "file_type",
        )


def apply_load(
    load: LedgerLoad,
    ledger_root: str,
    version: str,
    report_runs=print,
) -> tuple[DataFrame, DataFrame]:
    """Validate, write and commit the loaded ledger as a new version; return both tables.

    The stored ledger and the additions are checked first (unique ids, required values, account
    references); any violation stops the load before anything is written. ``report_runs`` gets one line
    of counts per run. Both tables are then written to ``<ledger_root>/version=<version>/`` and the version gets its ``_COMMITTED``
    marker last, so readers never adopt a half-written version. The stored ledger is never modified, so a failed load leaves it as
    it was, and naming a committed version again just reads it back.
    """
    from tallyline.operators import checks
    from tallyline.session import path_exists, write_marker

    spark = load.entries.sparkSession
    base = f"{ledger_root.rstrip('/')}/version={version}"
    marker = f"{base}/_COMMITTED"
    if not path_exists(spark, marker):
        checks.assert_clean(checks.ledger_audit(load.entries, load.accounts).unionByName(load.audit_additions()))
        for r in load.batch.run_counts.orderBy("load_id").toLocalIterator():
            report_runs(f"load {r.load_id}: {r.n_accounts} accounts, {r.n_transactions} transactions")
        load.ledger.write.mode("overwrite").parquet(f"{base}/transactions")
        load.ledger_accounts.write.mode("overwrite").parquet(f"{base}/accounts")
        write_marker(spark, marker, version)
    return spark.read.parquet(f"{base}/transactions"), spark.read.parquet(f"{base}/accounts")
