"""Settled card purchases against a plain queue that pays the oldest purchase first."""

from collections import defaultdict, deque

import pytest

from conftest import data_dir
from tallyline.operators.card_payments import settled_purchases
from tallyline.sources import tables as T


def by_queue(entries, cards):
    owed, paid = defaultdict(deque), defaultdict(deque)
    rows = [r for r in entries if r.account_id in cards and r.transaction_date and r.amount]
    for r in sorted(rows, key=lambda r: (r.transaction_date, r.transaction_id)):
        (owed if r.amount < 0 else paid)[r.account_id].append([r, abs(r.amount)])
    found = []
    for account, credits in paid.items():
        charges = owed[account]
        while credits and charges:
            (credit, left), (charge, due) = credits[0], charges[0]
            part = min(left, due)
            if any(word in (credit.description or "").upper() for word in ("PAYMENT", "TRANSFER")):
                found.append((credit.transaction_id, charge.transaction_id, account, credit.transaction_date, charge.transaction_date, part))
            for queue in (credits, charges):
                queue[0][1] -= part
                if not queue[0][1]:
                    queue.popleft()
    return sorted(found)


@pytest.mark.parametrize("one_day", [False, True])
def test_payments_settle_the_oldest_purchases(spark, one_day):
    entries, accounts = T.ledger_entries(spark, data_dir("sf0.01")), T.ledger_accounts(spark, data_dir("sf0.01"))
    if one_day:  # many entries of each card share a day
        entries = entries.selectExpr(*(f"date_trunc('year', {c})::date as {c}" if c == "transaction_date" else c for c in entries.columns))
    cards = {r.account_id for r in accounts.where("account_type = 'Credit Card'").collect()}
    expected = by_queue(entries.collect(), cards)
    assert expected and sorted(map(tuple, settled_purchases(entries, accounts).collect())) == expected


def test_no_entries(spark):
    entries, accounts = T.ledger_entries(spark, data_dir("sf0.01")), T.ledger_accounts(spark, data_dir("sf0.01"))
    assert settled_purchases(entries.limit(0), accounts).isEmpty()
