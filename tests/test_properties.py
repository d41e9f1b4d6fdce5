"""Laws the jobs must keep, on the stored tables."""

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import normalize_rows, spark_rows
from conftest import data_dir
from tallyline.plans import jobs

SCALE = "sf0.01"


def test_report_laws(spark):
    d = data_dir(SCALE)
    top = spark_rows(jobs.report_top_totals(spark, d))
    counts = spark_rows(jobs.report_top_counts(spark, d))
    by_account = spark_rows(jobs.report_by_account(spark, d))
    entries = jobs.join_accounts(spark, d).agg(F.sum("amount").alias("s")).first().s
    assert sum(r["total_transactions"] for r in counts) == entries
    assert sum(r["total_transactions"] for r in by_account) == entries
    repeated = [dict(r, absolute_total_transactions=abs(r["total_transactions"])) for r in counts if r["count_transactions"] > 1]
    cols = list(top[0])
    assert normalize_rows(top, cols) == normalize_rows(repeated, cols)


def test_reports_are_sorted(spark):
    d = data_dir(SCALE)
    totals = [r.absolute_total_transactions for r in jobs.report_top_totals(spark, d).collect()]
    assert totals == sorted(totals, reverse=True)
    counts = [r.count_transactions for r in jobs.report_top_counts(spark, d).collect()]
    assert counts == sorted(counts, reverse=True)
    counts = [r.count_transactions for r in jobs.report_by_account(spark, d).collect()]
    assert counts == sorted(counts, reverse=True)


def test_rule_hit_counts_laws(spark):
    d = data_dir(SCALE)
    hits = jobs.rule_hit_counts(spark, d).collect()
    assert all(r.won <= r.matched for r in hits)
    tagged = jobs.tag_merchants(spark, d).where(F.col("merchant_tag").isNotNull()).count()
    assert sum(r.won for r in hits) == tagged


def test_retag_is_idempotent(spark):
    d = data_dir(SCALE)
    once = jobs.retag_ledger(spark, d)
    from tallyline.operators import tagging
    from tallyline.sources import tables as T

    twice = tagging.retag(once, T.tag_rules(spark, d))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_new_ids_are_fresh_distinct_and_repeatable(spark):
    d = data_dir(SCALE)
    stored_max = pd.read_parquet(f"{d}/ledger_entries.parquet").transaction_id.max()
    first = {(r.source_file, r.record_no): r.transaction_id for r in jobs.assign_transaction_ids(spark, d).collect()}
    again = {(r.source_file, r.record_no): r.transaction_id for r in jobs.assign_transaction_ids(spark, d).collect()}
    assert first == again
    assert len(set(first.values())) == len(first)
    assert min(first.values()) > stored_max
    assert len(first) == jobs.new_transactions(spark, d).count()


def test_load_keeps_history_and_is_repeatable(spark):
    d = data_dir(SCALE)
    ledger = jobs.load_ledger(spark, d)
    stored = pd.read_parquet(f"{d}/ledger_entries.parquet")
    ids = ledger.select("transaction_id").distinct().count()
    assert ids == ledger.count()
    kept = ledger.join(spark.createDataFrame(stored[["transaction_id", "account_id", "amount"]]), ["transaction_id", "account_id"], "inner")
    assert kept.count() == len(stored)
    again = jobs.load_ledger(spark, d)
    assert again.count() == ledger.count()
    added = ledger.count() - len(stored)
    overlap = jobs.overlap_blocked_rows(spark, d).agg(F.sum("n_added").alias("a")).first().a
    assert added == overlap
    accounts = jobs.load_ledger_accounts(spark, d)
    assert accounts.select("account_id").distinct().count() == accounts.count()
    assert ledger.join(accounts, "account_id", "left_anti").count() == 0


def test_exports_read_back_as_written(spark):
    d = data_dir("sf0.001")
    rows = jobs.normalize_downloads(spark, d)
    rendered = rows.select(
        "load_id",
        F.col("account_id").cast("string").alias("account_id"),
        F.date_format("transaction_date", "yyyy-MM-dd").alias("transaction_date"),
        F.col("amount").cast("string").alias("amount"),
        "transaction_type",
        "description",
    )
    back = jobs.export_transactions_csv(spark, d)
    assert back.exceptAll(rendered).count() == 0 and rendered.exceptAll(back).count() == 0
    accounts = jobs.export_accounts_csv(spark, d)
    assert accounts.count() == jobs.run_counts(spark, d).agg(F.sum("n_accounts")).first()[0]


def test_refresh_staging_holds_latest_accepted_run(spark):
    d = data_dir("sf0.001")
    runs = jobs.rejected_loads(spark, d).select("load_id")
    manifest = pd.read_parquet(f"{d}/download_files.parquet")
    rejected = {r.load_id for r in runs.collect()}
    accepted = manifest[~manifest.load_id.isin(rejected)].sort_values(["loaded_at", "load_id"])
    latest = int(accepted.load_id.iloc[-1])
    staged = jobs.refresh_staging(spark, d)
    expected = jobs.normalize_downloads(spark, d).where(F.col("load_id") == latest).drop("load_id", "source_file", "record_no")
    assert staged.exceptAll(expected).count() == 0 and expected.exceptAll(staged).count() == 0


def test_estimates_within_tolerance(spark):
    d = data_dir(SCALE)
    e = pd.read_parquet(f"{d}/ledger_entries.parquet")
    e["year"] = pd.to_datetime(e.transaction_date).dt.year
    exact = e.dropna(subset=["description"]).groupby("year").description.nunique()
    for r in jobs.approx_distinct_descriptions(spark, d).collect():
        assert abs(r.distinct_descriptions - exact[r.year]) <= 0.05 * exact[r.year]
    tagged = e.dropna(subset=["merchant_tag"]).copy()
    tagged["a"] = tagged.amount.astype(float).abs()
    for r in jobs.approx_amount_quantiles(spark, d).collect():
        vals = sorted(tagged[tagged.merchant_tag == r.merchant_tag].a)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            import math

            exact_q = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert abs(est - exact_q) <= 0.02 * abs(exact_q) + 1e-9


def test_suggestions_reach_holdout_accuracy(spark):
    d = data_dir(SCALE)
    s = jobs.suggest_merchant_tags(spark, d).toPandas()
    e = pd.read_parquet(f"{d}/ledger_entries.parquet")[["transaction_id", "merchant_tag"]]
    held = s[s.holdout].merge(e, on="transaction_id")
    assert len(held) > 0
    assert (held.suggested_tag == held.merchant_tag).mean() >= 0.8
    assert s.confidence.between(0, 1).all()


@pytest.mark.parametrize("stream, batch", [
    ("stream_report_top_totals", "report_top_totals"),
    ("stream_normalize_downloads", "normalize_downloads"),
])
def test_streams_equal_batch(spark, stream, batch):
    d = data_dir("sf0.001")
    a = getattr(jobs, stream)(spark, d)
    b = getattr(jobs, batch)(spark, d)
    cols = b.columns
    assert a.select(*cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(*cols)).count() == 0


def test_stream_loads_equal_batch_load(spark):
    d = data_dir("sf0.001")
    a = jobs.stream_download_loads(spark, d).drop("transaction_id")
    b = jobs.load_ledger(spark, d).drop("transaction_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restarted_streams_count_nothing_twice(spark):
    d = data_dir("sf0.001")
    first = jobs.stream_report_top_totals(spark, d)
    again = jobs.stream_report_top_totals(spark, d)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    rows = jobs.stream_normalize_downloads(spark, d)
    rows_again = jobs.stream_normalize_downloads(spark, d)
    assert rows_again.count() == rows.count() == jobs.normalize_downloads(spark, d).count()
