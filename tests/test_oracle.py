"""Every job with an SQL statement of its result matches DuckDB over the same tables."""

import duckdb
import pytest

from compare import diff, duck_rows, spark_rows
from conftest import data_dir
from tallyline.plans import jobs
from tallyline.plans.oracle import ORACLE_SQL

TABLES = ["ledger_entries", "ledger_accounts", "tag_rules", "download_files", "download_lines"]


def _duck(path):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, scale, name):
    path = data_dir(scale)
    df = getattr(jobs, name)(spark, path)
    assert diff(spark_rows(df), duck_rows(_duck(path), ORACLE_SQL[name]), df.columns) == ""
