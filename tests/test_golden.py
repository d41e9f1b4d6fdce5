"""End to end on a small invented batch covering all eight layouts, through to the reports."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyline.operators.tagging import rule_hit_counts
from tallyline.plans.load import LedgerLoad
from tallyline.plans.normalize import DownloadBatch
from tallyline.schemas import DOWNLOAD_FILES, DOWNLOAD_LINES, LEDGER_ACCOUNTS, LEDGER_ENTRIES, TAG_RULES

AT = dt.datetime(2025, 7, 1, 12, 0, 0)

# Made-up banks, accounts and purchases.
MANIFEST = [
    ("a.csv", "Bank A", "Everyday", "Checking", 3, 1, "L1"),
    ("b.csv", "Bank B", "Saver", "Savings", 0, 2, "L2"),
    ("c.csv", "Bank C", "Card", "Credit Card", 0, 3, "L3"),
    ("d.csv", "Bank D", "Everyday", "Checking", 0, 4, "L4"),
    ("e.csv", "Bank E", "Reserve", "Money Market", 0, 5, "L5"),
    ("f.csv", "Bank E", "Card", "Credit Card", 0, 6, "L6"),
    ("g.csv", "Bank F", "Card", "Credit Card", 0, 7, "L7"),
    ("h.csv", "Bank G", "Card", "Credit Card", 0, 8, "L8"),
    ("i.csv", "Bank G", "Card", "Credit Card", 0, 9, "L8"),
    ("absent.csv", "Bank C", "Saver", "Savings", 0, 10, "L3"),
    ("j.csv", "Bank H", "Saver", "Savings", 0, 11, None),
]

FILES = {
    "a.csv": [
        "Account export",
        "",
        "Range,2025",
        "Date,Description,Memo,Amount Debit,Amount Credit",
        "01/05/2025,ignored,Corner Cafe,4.50,",
        "01/05/2025,ignored,Corner Cafe,-4.50,",
        "01/06/2025,ignored,Notice,,",
        ",,,,",
        '1/7/25,ignored,MEGAMART PAY,,"$2,000.00"',
    ],
    "b.csv": ['﻿" Date ",AMOUNT,Type,Description\r', "2025-02-01,30.00,DEBIT,Megamart 12\r", "2025-02-02,-3.00,Credit,Monthly fee\r"],
    "c.csv": ["Date,Amount,Description", "12/31/99,-9.99,Streamflix", "03/01/2025,0.00,Megamart hold"],
    "d.csv": [
        "Processed Date,Description,Credit or Debit,Amount",
        "2025-03-02,From my savings,Credit,100",
        '2025-03-03,Kiosk,"Debit ",2.00',
        "2025-03-04,Hardware,Debit,7.25",
    ],
    "e.csv": ["Posting Date,Amount,Description", "4/1/2025,-9.99,POS Streamflix"],
    "f.csv": ["Date,Name,Amount", "2025-04-02,,-1.00"],
    "g.csv": ["Date,Description,Debit,Credit", "05/01/2025,Payment thanks,,-250.00", '05/02/2025,"Cafe ""Sol"", Main St",6.00,1.00'],
    "h.csv": ["Transaction Date,Post Date,Description,Amount", "06/01/2025,06/03/2025,Megamart 12,-20.00"],
    "i.csv": ["Amount,Description,Transaction Date", "-5.00,Megamart 40,06/02/2025"],
    "j.csv": ["Date,Amount,Description", "not a date,1.00,Never converted"],
}

RULES = [
    (1, "Card payment", "%PAYMENT%", "pos"),
    (2, "Dining", "%CAFE%", "any"),
    (3, "Shopping", "%MEGAMART%", "neg"),
    (4, "Shopping", "ST%", "any"),
    (5, "Salary", "%MEGAMART%", "pos"),
    (6, "Media", "%STREAMFLIX%", "any"),
    (7, "Transfer", "%FROM%SAVINGS%", "any"),
    (8, "Fees", "%FEE", "any"),
    (9, "Unreachable", "%Kiosk%", "any"),
]

EXPECTED = [
    (1, "2025-01-05", "-4.50", "Corner Cafe", "Dining"),
    (1, "2025-01-05", "-4.50", "Corner Cafe", "Dining"),
    (1, "2025-01-07", "2000.00", "MEGAMART PAY", "Salary"),
    (2, "2025-02-01", "-30.00", "Megamart 12", "Shopping"),
    (2, "2025-02-02", "-3.00", "Monthly fee", "Fees"),
    (3, "1999-12-31", "-9.99", "Streamflix", "Shopping"),
    (3, "2025-03-01", "0.00", "Megamart hold", None),
    (4, "2025-03-02", "100.00", "From my savings", "Transfer"),
    (4, "2025-03-03", "2.00", "Kiosk", None),
    (4, "2025-03-04", "-7.25", "Hardware", None),
    (5, "2025-04-01", "-9.99", "POS Streamflix", "Media"),
    (6, "2025-04-02", "-1.00", "", None),
    (7, "2025-05-01", "250.00", "Payment thanks", "Card payment"),
    (7, "2025-05-02", "-6.00", 'Cafe "Sol", Main St', "Dining"),
    (8, "2025-06-01", "-20.00", "Megamart 12", "Shopping"),
    (9, "2025-06-02", "-5.00", "Megamart 40", "Shopping"),
]


@pytest.fixture(scope="module")
def golden(spark):
    manifest = spark.createDataFrame(
        [(f, 1, AT, acct, inst, name, kind, skip, layout) for f, inst, name, kind, skip, acct, layout in MANIFEST],
        DOWNLOAD_FILES,
    )
    lines = spark.createDataFrame(
        [(f, i + 1, line) for f, ls in FILES.items() for i, line in enumerate(ls)], DOWNLOAD_LINES
    )
    rules = spark.createDataFrame(RULES, TAG_RULES)
    entries = spark.createDataFrame([], LEDGER_ENTRIES)
    accounts = spark.createDataFrame([], LEDGER_ACCOUNTS)
    load = LedgerLoad(DownloadBatch(manifest, lines), entries, accounts, rules)
    return load


def test_golden_ledger(golden):
    got = sorted(
        (r.account_id, r.transaction_date.isoformat(), str(r.amount), r.description, r.merchant_tag)
        for r in golden.ledger.collect()
    )
    assert got == sorted(EXPECTED)
    types = {r.account_id: r.transaction_type for r in golden.ledger.collect()}
    assert types[3] == "Credit Card" and types[5] == "Money Market"


def test_golden_accounts_and_warnings(golden):
    ids = sorted(r.account_id for r in golden.ledger_accounts.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]
    assert [r.source_file for r in golden.batch.missing.collect()] == ["absent.csv"]
    assert golden.batch.rejected_runs.count() == 0


def test_golden_rule_hits(golden, spark):
    hits = {r.priority: (r.matched, r.won) for r in rule_hit_counts(golden.ledger, spark.createDataFrame(RULES, TAG_RULES)).collect()}
    assert hits[9] == (0, 0)  # lower-case pattern never matches upper-cased text
    assert hits[3][1] == 3 and hits[4][1] == 1
    assert sum(w for _, w in hits.values()) == 12
