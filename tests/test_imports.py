"""The one-call import and the load, against the ordered load of the Python model."""

import os
from collections import Counter
from pathlib import Path

import pytest

from conftest import data_dir
from model import Model
from tallyline.plans import jobs
from tallyline.plans.load import LedgerLoad
from tallyline.plans.normalize import DownloadBatch
from tallyline.sources import tables as T

VALUES = ["account_id", "transaction_date", "amount", "transaction_type", "description"]


def _load(spark, path, entries=None, accounts=None):
    return LedgerLoad(
        DownloadBatch(T.download_files(spark, path), T.download_lines(spark, path)),
        entries or T.ledger_entries(spark, path),
        accounts or T.ledger_accounts(spark, path),
        T.tag_rules(spark, path),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_adds_the_rows_of_an_ordered_load(spark, scale):
    path = data_dir(scale)
    stored = {r.transaction_id: r for r in T.ledger_entries(spark, path).collect()}
    loaded = jobs.load_ledger(spark, path).collect()
    kept = [r for r in loaded if r.transaction_id in stored]
    assert len(kept) == len(stored) and all(tuple(r)[:6] == tuple(stored[r.transaction_id])[:6] for r in kept)
    new = [r for r in loaded if r.transaction_id not in stored]
    assert len({r.transaction_id for r in new}) == len(new) and min(r.transaction_id for r in new) > max(stored)
    value = lambda r: tuple(str(r[c]) for c in VALUES)
    expected = Counter((str(r["account_id"]), str(r["transaction_date"]), f"{r['amount']:.2f}", r["transaction_type"], r["description"])
                       for r in Model(path).load()["added"])
    assert Counter(map(value, new)) == expected
