"""Transfers between own accounts: as many pairs as possible, and the cash flow without them."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from conftest import data_dir
from model import households
from tallyline.operators.transfers import match_transfers
from tallyline.plans import jobs
from tallyline.sources import tables as T


def _most_pairs(outs: Counter, ins: Counter) -> int:
    """Upper bound of pairs in a group, from rows per account: no account pairs with itself."""
    o, i = sum(outs.values()), sum(ins.values())
    return min([o, i, *(o - outs[a] + i - ins[a] for a in outs | ins)])


def _groups(rows):
    groups = defaultdict(lambda: (Counter(), Counter()))
    for account, day, amount in rows:
        groups[day, abs(amount)][amount > 0][account] += 1
    return groups


def _check(pairs, rows):
    """``rows``: transaction id -> (account, date, amount)."""
    used = [p.out_transaction_id for p in pairs] + [p.in_transaction_id for p in pairs]
    assert len(used) == len(set(used))
    for p in pairs:
        out, into = rows[p.out_transaction_id], rows[p.in_transaction_id]
        assert out[0] == p.out_account_id != p.in_account_id == into[0]
        assert out[1] == into[1] == p.transaction_date and -out[2] == into[2] == p.amount
    found = Counter((p.transaction_date, p.amount) for p in pairs)
    for group, (outs, ins) in _groups(rows.values()).items():
        assert found[group] == _most_pairs(outs, ins), (group, outs, ins)


def test_every_possible_pair_is_found(spark):
    # Made up: 400 small groups, one per day, with few accounts, so that accounts often meet themselves.
    rng = random.Random(5)
    rows = {}
    for day in range(400):
        accounts = rng.randint(1, 4)
        for _ in range(rng.randint(1, 12)):
            account = min(rng.randint(1, accounts), rng.randint(1, accounts))
            rows[len(rows)] = account, dt.date(2020, 1, 1) + dt.timedelta(day), Decimal(rng.choice([-5, 5]))
    entries = spark.createDataFrame(
        [(n, *row, "transfer") for n, row in rows.items()],
        "transaction_id long, account_id long, transaction_date date, amount decimal(12,2), description string",
    )
    accounts = spark.range(1, 5).withColumnRenamed("id", "account_id")
    _check(match_transfers(entries, accounts).collect(), rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cash_flow_leaves_out_own_transfers(spark, scale):
    path = data_dir(scale)
    known = {r.account_id for r in T.ledger_accounts(spark, path).collect()}
    entries = [r for r in T.ledger_entries(spark, path).collect() if r.account_id in known]
    months = defaultdict(lambda: [Decimal(0)] * 3)
    for r in entries:
        month = months[r.transaction_date.year, r.transaction_date.month]
        month[r.amount < 0] += abs(r.amount)
    moves = [
        (r.account_id, r.transaction_date, r.amount)
        for r in entries
        if r.amount and r.description and ("TRANSFER" in r.description.upper() or "PAYMENT" in r.description.upper())
    ]
    for (day, size), (outs, ins) in _groups(moves).items():
        months[day.year, day.month][2] += size * _most_pairs(outs, ins)
    expected = [(*k, i - t, o - t, t, i - o) for k, (i, o, t) in sorted(months.items())]
    assert [tuple(r) for r in jobs.report_monthly_cash_flow(spark, path).collect()] == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_households_equal_all_links(spark, scale):
    path = data_dir(scale)
    entries, accounts = T.ledger_entries(spark, path), T.ledger_accounts(spark, path)
    expected = {(r["account_id"], r["group_id"], r["group_size"]) for r in households(entries.toPandas(), accounts.toPandas())}
    assert {tuple(r) for r in jobs.household_account_groups(spark, path).collect()} == expected
