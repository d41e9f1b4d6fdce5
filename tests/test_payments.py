"""Charges and payments on small ledgers and in streams. All entries built here are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tallyline.operators import charges, merchants, recurring, signs
from tallyline.schemas import LEDGER_ENTRIES
from tallyline.sources import tables as T
from tallyline.streaming.payments import ALERT, PaymentAlerts

START = dt.date(2024, 1, 1)


def ledger(spark, rows):
    """Entries of account 1 from ``(day, amount, description)``, or with another account as a fourth value."""
    full = [
        (n, (*more, 1)[0], START + dt.timedelta(day), Decimal(str(amount)), "Checking", text, None)
        for n, (day, amount, text, *more) in enumerate(rows)
    ]
    return spark.createDataFrame(full, LEDGER_ENTRIES)


def test_a_day_may_end_one_series_and_begin_the_next(spark):
    entries = ledger(spark, [(d, -5, "Gym 77") for d in (0, 7, 14, 14, 44, 74)] + [(0, 0, "Gym"), (7, 3, "gym ")])
    found = {(r.period, r.n_payments, str(r.total), (r.due_by - START).days) for r in recurring.recurring_payments(entries).collect()}
    assert found == {("week", 3, "-20.00", 22), ("month", 3, "-20.00", 108)}


def test_usual_charges_are_those_of_the_days_before(spark):
    # A charge of the same day, or one more than 90 days ago, plays no part.
    rows = [(d, -10, "Cafe") for d in (0, 100, 110, 120, 130, 189)] + [(190, -31, "Cafe"), (190, -30, "Cafe"), (191, -31, "Cafe"), (90, -500, "Cafe")]
    found = {(r.transaction_id, str(r.typical_amount), r.n_earlier) for r in charges.unusual_charges(ledger(spark, rows)).collect()}
    assert found == {(6, "10.00", 5), (8, "10.00", 6)}
    assert charges.unusual_charges(ledger(spark, [])).isEmpty()


def test_signs_are_compared_per_account_and_layout(spark):
    stored = ledger(spark, [(0, -5, "A"), (0, -5, "A"), (1, 7, None), (2, 3, "B", 2)])
    rows = ledger(spark, [(0, 5, "A"), (0, 5, "A"), (1, 7, ""), (1, 0, "A"), (2, 3, "B", 2), (2, 3, "b", 2)])
    rows = rows.withColumn("source_file", F.concat(F.lit("f"), "account_id"))
    files = spark.createDataFrame([("f1", "L6"), ("f2", "L3")], "source_file string, layout string")
    assert [tuple(r) for r in signs.inverted_signs(rows, stored, files).collect()] == [(1, "L6", 1, 2, 4)]


def test_spellings_of_one_merchant_meet(spark):
    shops = ["LUCKY SPOON BISTRO", "AMBER OVEN DINER", "QUIET BEAN MARKET", "IRON FOX POWER CO", "RIVER OWL RAIL"]
    texts = [f"POS PURCHASE {s} #12{n} ASHBURY OH" for n, s in enumerate(shops)] + [f"{s.title()} 77{n} Oakmere" for n, s in enumerate(shops)]
    texts += ["POS PURCHASE NEW SHOP #1 X", "LUCKY SPON BISTRO      OAKMERE  IN", "LUCKY SPOON BISTRO      OAKMERE  IN", "1234", "", None]
    found = dict(map(tuple, merchants.merchant_names(ledger(spark, [(0, -1, t) for t in texts])).select("description", "merchant").collect()))
    assert {found[t] for t in texts if t and ("SPOON" in t.upper() or "SPON" in t)} == {"LUCKY SPOON BISTRO"}
    assert found["POS PURCHASE NEW SHOP #1 X"] == "NEW SHOP" and set(found.values()) == {*shops, "NEW SHOP"}
    assert len(found) == len(texts) - 3


def missed(entries):
    """Alerts by the definition, from all series and payment days at once."""
    days, latest = {}, {}
    for r in recurring.payments(entries).collect():
        days.setdefault(tuple(r)[:3], set()).add(r.transaction_date)
    for r in entries.collect():
        latest[r.account_id] = max(r.transaction_date, latest.get(r.account_id, r.transaction_date))
    return {
        tuple(r[c] for c in ALERT)
        for r in recurring.recurring_payments(entries).collect()
        if latest[r.account_id] > r.due_by and not any(r.last_date < d <= r.due_by for d in days[tuple(r)[:3]])
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_missed_payments_in_any_order_of_arrival(spark, scratch, scale, monkeypatch):
    entries = T.ledger_entries(spark, data_dir(scale))
    # Files arrive in the order they are written, so every run of the test sees the same one.
    for part in range(4):
        of_part = F.pmod(F.xxhash64("transaction_id"), F.lit(4)) == part
        entries.where(of_part).coalesce(1).write.mode("append").parquet(f"{scratch}/entries")
    alerts = PaymentAlerts(spark, f"{scratch}/alerts")

    # Stop in the third micro-batch before its alerts are written.
    take = PaymentAlerts.take

    def stop(self, touched, batch):
        if batch == 2:
            raise RuntimeError("stopped")
        take(self, touched, batch)

    with monkeypatch.context() as patch:
        patch.setattr(PaymentAlerts, "take", stop)
        with pytest.raises(Exception, match="stopped"):
            alerts.start(f"{scratch}/entries", files_per_batch=1).awaitTermination()
    alerts.start(f"{scratch}/entries", files_per_batch=1).awaitTermination()
    expected = missed(entries)
    assert expected and {tuple(r) for r in alerts.standing().collect()} == expected
    changes = alerts.changes()
    assert changes.where("batch < 3 and raised").count() and changes.where("not raised").count()
    assert changes.count() == changes.select(*ALERT, "batch").distinct().count()
