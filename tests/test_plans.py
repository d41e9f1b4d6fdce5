"""Plan shape: built-in expressions only, pruned scans, pre-aggregation before the account join."""

import pytest

from conftest import data_dir
from tallyline.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_aggregate_before_the_account_join(spark):
    df = jobs.report_top_totals(spark, data_dir("sf0.001"))
    formatted = df._jdf.queryExecution().optimizedPlan().toString()
    # The per-account partial totals are aggregated below the join with the accounts.
    join_at = formatted.find("Join Inner")
    assert join_at >= 0 and formatted.find("Aggregate", join_at) > join_at


def test_ledger_scan_prunes_columns(spark):
    df = jobs.report_top_counts(spark, data_dir("sf0.001"))
    plan = _plan(df)
    schema = [line for line in plan.splitlines() if "ledger_entries" in line][0]
    assert "transaction_type" not in schema and "transaction_id" not in schema
