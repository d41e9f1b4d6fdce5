"""Edge cases of deduplication, accounts, validation and failed loads, on tables built here.

All banks, accounts, dates and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.operators import checks
from tallyline.plans import recovery
from tallyline.plans.load import LedgerLoad, apply_load
from tallyline.plans.normalize import DownloadBatch
from tallyline.schemas import DOWNLOAD_FILES, DOWNLOAD_LINES, LEDGER_ACCOUNTS, LEDGER_ENTRIES, TAG_RULES

T1 = dt.datetime(2025, 1, 1, 9, 0)
T2 = dt.datetime(2025, 2, 1, 9, 0)
HEADER = "Date,Amount,Description"


def _batch(spark, files):
    """files: list of (name, load_id, loaded_at, account_id, account_name, skip, layout, lines)."""
    manifest = spark.createDataFrame(
        [(n, run, at, acct, "Bank", name, "Checking", skip, layout) for n, run, at, acct, name, skip, layout, _ in files],
        DOWNLOAD_FILES,
    )
    lines = spark.createDataFrame(
        [(n, i + 1, line) for n, *_, ls in files for i, line in enumerate(ls)], DOWNLOAD_LINES
    )
    return DownloadBatch(manifest, lines)


def _ledger(spark, rows, accounts=((1, "Bank", "Old name", "Checking", "old.csv"),)):
    entries = spark.createDataFrame(
        [(i + 1, acct, d, Decimal(a), "Checking", desc, None) for i, (acct, d, a, desc) in enumerate(rows)],
        LEDGER_ENTRIES,
    )
    return entries, spark.createDataFrame(list(accounts), LEDGER_ACCOUNTS)


def _rules(spark):
    return spark.createDataFrame([(1, "Dining", "%CAFE%", "any")], TAG_RULES)


def _added(spark, stored, files):
    entries, accounts = _ledger(spark, stored)
    load = LedgerLoad(_batch(spark, files), entries, accounts, _rules(spark))
    return load, sorted((r.transaction_date.isoformat(), str(r.amount), r.description) for r in load.added.collect())


def test_copies_in_one_run_are_all_added_when_none_is_stored(spark):
    files = [("a.csv", 1, T1, 1, "Acct", 0, "L3", [HEADER, "1/2/2025,-4.50,Cafe", "1/2/2025,-4.50,Cafe"])]
    _, added = _added(spark, [], files)
    assert added == [("2025-01-02", "-4.50", "Cafe"), ("2025-01-02", "-4.50", "Cafe")]


def test_one_stored_copy_blocks_every_downloaded_copy(spark):
    files = [("a.csv", 1, T1, 1, "Acct", 0, "L3", [HEADER, "1/2/2025,-4.50,Cafe", "1/2/2025,-4.50,Cafe"])]
    load, added = _added(spark, [(1, dt.date(2025, 1, 2), "-4.50", "Cafe")], files)
    assert added == []
    lost = load.lost_repeats.collect()
    assert [(r.run_copies, r.ledger_copies) for r in lost] == [(2, 1)]


def test_null_equals_empty_and_type_is_ignored_but_case_and_blanks_matter(spark):
    stored = [(1, dt.date(2025, 1, 2), "-1.00", None), (1, dt.date(2025, 1, 3), "-2.00", "Shop")]
    files = [
        (
            "a.csv", 1, T1, 1, "Acct", 0, "L3",
            [HEADER, "1/2/2025,-1.00,", "1/3/2025,-2.00,Shop", "1/3/2025,-2.00,SHOP", "1/3/2025,-2.00,Shop "],
        )
    ]
    _, added = _added(spark, stored, files)
    assert added == [("2025-01-03", "-2.00", "SHOP"), ("2025-01-03", "-2.00", "Shop ")]


def test_earliest_run_adds_and_later_runs_are_blocked(spark):
    files = [
        ("late.csv", 2, T2, 1, "Acct", 0, "L3", [HEADER, "1/2/2025,-4.50,Cafe", "1/2/2025,-4.50,Cafe", "1/2/2025,-4.50,Cafe"]),
        ("early.csv", 1, T1, 1, "Acct", 0, "L3", [HEADER, "1/2/2025,-4.50,Cafe"]),
    ]
    load, added = _added(spark, [], files)
    assert added == [("2025-01-02", "-4.50", "Cafe")]
    overlap = {r.load_id: (r.n_added, r.n_blocked) for r in load.overlap.collect()}
    assert overlap == {1: (1, 0), 2: (0, 3)}
    assert [(r.load_id, r.run_copies, r.ledger_copies) for r in load.lost_repeats.collect()] == [(2, 3, 1)]


def test_known_account_keeps_its_first_name(spark):
    files = [("a.csv", 1, T1, 1, "New name", 0, "L3", [HEADER, "1/2/2025,-4.50,Cafe"])]
    load, _ = _added(spark, [], files)
    names = {r.account_id: r.account_name for r in load.ledger_accounts.collect()}
    assert names == {1: "Old name"}
    assert [r.file_name for r in load.name_conflicts.collect()] == ["New name"]


def test_validation_rejects_whole_runs(spark):
    files = [
        # Repeated header name: the last column wins.
        ("dup_header.csv", 1, T1, 1, "Acct", 0, "L3", ["Date,Amount,Description,Amount", "1/2/2025,9.99,Cafe,-1.25"]),
        # Header only, with wrong names: an account without transactions, no error.
        ("header_only.csv", 1, T1, 2, "Acct", 0, "L3", ["Foo,Bar"]),
        # A required column is missing and a data row needs it.
        ("missing.csv", 2, T1, 3, "Acct", 0, "L3", ["Date,Amount", "1/2/2025,1.00"]),
        # A whitespace-only record is content and fails.
        ("blank_row.csv", 3, T1, 4, "Acct", 0, "L3", [HEADER, "1/2/2025,1.00,Ok", "   "]),
        # The file ends inside its preamble.
        ("short.csv", 4, T1, 5, "Acct", 3, "L1", ["Account export", ""]),
        # The same account delivered twice in one run.
        ("twice_a.csv", 5, T1, 6, "Acct", 0, "L3", [HEADER, "1/2/2025,1.00,A"]),
        ("twice_b.csv", 5, T1, 6, "Acct", 0, "L3", [HEADER, "1/3/2025,1.00,B"]),
        # An impossible date.
        ("bad_date.csv", 6, T1, 7, "Acct", 0, "L3", [HEADER, "2/30/2025,1.00,X"]),
        # Parenthesized amounts are not numbers.
        ("bad_amount.csv", 7, T1, 8, "Acct", 0, "L3", [HEADER, "2/3/2025,(12.50),X"]),
    ]
    batch = _batch(spark, files)
    rejected = {r.load_id: (r.bad_records, r.short_files, r.duplicate_accounts) for r in batch.rejected_runs.collect()}
    assert rejected == {2: (1, 0, 0), 3: (1, 0, 0), 4: (0, 1, 0), 5: (0, 0, 1), 6: (1, 0, 0), 7: (1, 0, 0)}
    reasons = {r.source_file: r.reason for r in batch.bad_records.collect()}
    assert reasons == {
        "missing.csv": "missing_column",
        "blank_row.csv": "bad_date",
        "bad_date.csv": "bad_date",
        "bad_amount.csv": "bad_amount",
    }
    rows = [(r.source_file, str(r.amount), r.description) for r in batch.rows.collect()]
    assert rows == [("dup_header.csv", "-1.25", "Cafe")]
    assert {r.source_file for r in batch.accepted_accounts.collect()} == {"dup_header.csv", "header_only.csv"}


def test_failed_load_leaves_no_version(spark, scratch):
    files = [("a.csv", 1, T1, 1, "Acct", 0, "L3", [HEADER, "1/2/2025,-4.50,Cafe"])]
    entries, _ = _ledger(spark, [])
    accounts = spark.createDataFrame(
        [(1, "Bank", "A", "Checking", "a.csv"), (1, "Bank", "B", "Checking", "b.csv")], LEDGER_ACCOUNTS
    )
    load = LedgerLoad(_batch(spark, files), entries, accounts, _rules(spark))
    with pytest.raises(ValueError, match="duplicate_account_id"):
        apply_load(load, f"{scratch}/ledger", "v1")
    from tallyline.session import path_exists

    assert not path_exists(spark, f"{scratch}/ledger/version=v1/_COMMITTED")
    assert not path_exists(spark, f"{scratch}/ledger/version=v1/transactions")


def test_a_card_record_needs_its_description_even_without_money(spark):
    files = [
        ("card.csv", 1, T1, 1, "Card", 0, "L7", ["Date,Debit,Credit", "1/2/2025,0,"]),
        ("memo.csv", 2, T1, 1, "Acct", 0, "L1", ["Date,Amount Debit,Amount Credit", "1/2/2025,0,"]),
    ]
    batch = _batch(spark, files)
    assert [tuple(r) for r in batch.bad_records.collect()] == [("card.csv", 1, 1, "missing_column")]
    assert [r.load_id for r in batch.rejected_runs.collect()] == [1]


def test_sound_files_of_rejected_runs_are_recovered(spark, scratch):
    row = "1/2/2025,-4.50,Cafe"
    files = [
        ("good.csv", 1, T1, 1, "Acct", 0, "L3", [HEADER, row, row]),
        ("bad.csv", 1, T1, 2, "Acct", 0, "L3", [HEADER, row, "1/99/2025,1,Cafe"]),
        ("other.csv", 1, T1, 5, "Acct", 0, None, ["anything"]),
        ("later.csv", 2, T2, 1, "Acct", 0, "L3", [HEADER, row, "1/3/2025,-1,Cafe"]),
        ("new.csv", 2, T2, 3, "Acct", 0, "L3", [HEADER, row]),
        ("twice.csv", 2, T2, 4, "Acct", 0, "L3", [HEADER, row]),
        ("again.csv", 2, T2, 4, "Acct", 0, "L3", [HEADER, row]),
        ("short.csv", 2, T2, 6, "Acct", 3, "L3", [HEADER]),
        ("loaded.csv", 3, T2, 1, "Acct", 0, "L3", [HEADER, "1/3/2025,-1,Cafe"]),
    ]
    batch = _batch(spark, files)
    load = LedgerLoad(batch, *_ledger(spark, []), _rules(spark))
    ledger = apply_load(load, f"{scratch}/ledger", "1")
    recover = lambda entries, accounts, name: {
        r.source_file: tuple(r)[3:] for r in recovery.recover(batch, entries, accounts, _rules(spark), f"{scratch}/{name}").collect()
    }
    faulty = dict.fromkeys(["bad.csv", "twice.csv", "again.csv", "short.csv"], (False, 0, 0))
    sound = {"good.csv": (True, 2, 2), "other.csv": (True, 0, 0), "later.csv": (True, 2, 0), "new.csv": (True, 1, 1)}
    assert recover(*ledger, "first") == {**faulty, **sound}
    after = [spark.read.parquet(f"{scratch}/first/ledger/version=recovered/{t}") for t in ("transactions", "accounts")]
    assert after[0].count() == 4 and {r.account_id for r in after[1].collect()} == {1, 3, 5}
    assert spark.read.parquet(f"{scratch}/first/quarantine/files").count() == 4
    assert not any(added for _, _, added in recover(*after, "second").values())


def test_stored_keys_are_not_summed_up_to_find_unseen_rows(spark, capsys):
    # Made-up rows: one stored twice, one new.
    key = "account_id int, transaction_date date, amount decimal(12,2), description string"
    day = dt.date(2025, 1, 2)
    stored, new = (1, day, Decimal("-4.50"), None), (1, day, Decimal("-4.50"), "Cafe")
    load = LedgerLoad(None, spark.createDataFrame([stored, stored], key), None, None)
    load.rows = spark.createDataFrame([(*stored[:3], ""), (*new[:3], "Cafe")], key.replace("description", "dedupe_description"))
    load.date_range = (day, day)
    assert [r.dedupe_description for r in load.unseen.collect()] == ["Cafe"]
    load.unseen.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_null_count_is_the_number_of_missing_values_listed(spark):
    # Made-up rows with missing values.
    rows = [(None, None, None), (1, None, "x"), (2, 3, None)]
    entries = spark.createDataFrame(rows, "transaction_id long, account_id int, description string")
    assert checks.null_count(entries, "ledger_entries").first().v == checks.null_required(entries, "ledger_entries").count() == 3
    assert checks.null_count(entries.limit(0), "ledger_entries").first().v == 0
