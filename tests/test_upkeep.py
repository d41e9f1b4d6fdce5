"""Upkeep of the ledger: pending rows, gaps between downloads, proposed rules, against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tallyline.operators import coverage, pending, phrases
from tallyline.plans import jobs
from tallyline.sources import tables as T

ENTRY = "transaction_id long, account_id long, transaction_date date, amount decimal(12,2), description string, merchant_tag string"


def _purchases(ledger):
    groups = defaultdict(lambda: [0, 0])
    for r in ledger:
        text = r.description or ""
        waits = text[:8].lower() == "pending "
        groups[r.account_id, r.transaction_date, r.amount, text[8:] if waits else text][not waits] += 1
    return {(*k, p, q, min(p, q)) for k, (p, q) in groups.items() if p and q}


def test_posted_rows_replace_pending_ones(spark):
    # Made up: card payments, some of them listed twice.
    texts = ["Pending shop", "PENDING shop", "pending shop", "shop", "shop", "pending Shop", "pending ", None, "pending", "pending  shop"]
    ledger = spark.createDataFrame([(n, 1, dt.date(2024, 1, 1), Decimal(-5), t, None) for n, t in enumerate(texts)], ENTRY)
    purchases = pending.settled_purchases(ledger)
    assert {tuple(r) for r in purchases.collect()} == _purchases(ledger.collect())
    left = sorted(r.transaction_id for r in pending.settle(ledger, purchases).collect())
    assert left == [2, 3, 4, 5, 7, 8, 9]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_settled_purchases_of_a_load(spark, scale):
    found = {tuple(r) for r in jobs.settle_pending_transactions(spark, data_dir(scale)).collect()}
    assert found == _purchases(jobs.load_ledger(spark, data_dir(scale)).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gaps_hold_the_days_no_span_covers(spark, scale):
    path = data_dir(scale)
    covered = defaultdict(set)

    def cover(account, first, last):
        covered[account].update(range(first.toordinal(), last.toordinal() + 1))

    days = defaultdict(list)
    for r in T.ledger_entries(spark, path).collect():
        days[r.account_id, None].append(r.transaction_date)
    for r in jobs.normalize_downloads(spark, path).collect():
        days[r.account_id, r.source_file].append(r.transaction_date)
    loaded = {r.source_file: r.loaded_at.date() for r in T.download_files(spark, path).collect()}
    for (account, file), dates in days.items():
        cover(account, min(dates), max(dates + ([loaded[file]] if file else [])))
    expected = {(a, d) for a, c in covered.items() for d in range(min(c), max(c)) if d not in c}
    gaps = jobs.find_download_gaps(spark, path).collect()
    found = [(g.account_id, d) for g in gaps for d in range(g.gap_start.toordinal(), g.gap_end.toordinal() + 1)]
    assert sorted(found) == sorted(expected)
    assert all(g.gap_days == (g.gap_end - g.gap_start).days + 1 for g in gaps)
    assert all(g.gap_end.toordinal() + 1 in covered[g.account_id] for g in gaps)


def test_touching_spans_leave_no_gap(spark):
    day = lambda n: dt.date(2024, 1, n)
    spans = [(1, day(1), day(9)), (1, day(2), day(3)), (1, day(10), day(11)), (1, day(13), day(13)), (2, day(5), day(5))]
    spans = spark.createDataFrame(spans, "account_id long, first_day date, last_day date")
    assert [tuple(r) for r in coverage.coverage_gaps(spans).collect()] == [(1, day(12), day(12), 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_proposed_rules(spark, scale):
    path = data_dir(scale)
    reached = {r.transaction_id for r in jobs.tag_merchants(spark, path).collect() if r.merchant_tag is not None}
    untagged, stored = Counter(), defaultdict(Counter)
    for r in T.ledger_entries(spark, path).collect():
        words = (r.description or "").upper().split(" ")
        plain = [bool(w) and not re.search("[0-9%_]", w) for w in words]
        for phrase in {f"{a} {b}" for a, b, p, q in zip(words, words[1:], plain, plain[1:]) if p and q}:
            untagged[phrase] += r.transaction_id not in reached
            if r.merchant_tag is not None:
                stored[phrase][r.merchant_tag] += 1
    expected = set()
    for phrase, tags in stored.items():
        (tag, n), total = tags.most_common(1)[0], sum(tags.values())
        if untagged[phrase] and 2 * n > total:
            expected.add((f"%{phrase}%", tag, untagged[phrase], total, n))
    found = [tuple(r) for r in jobs.propose_tag_rules(spark, path).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert [r[2] for r in found] == sorted((r[2] for r in found), reverse=True)


def test_phrases_of_odd_texts(spark):
    texts = ["A B A B", "A  B", " A B ", "A B1 C", "", "A", None, "A\tX B%"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(phrases.phrases(F.col("t")))
    assert [r[0] for r in df.collect()] == [["A B", "B A"], [], ["A B"], [], [], [], None, []]
