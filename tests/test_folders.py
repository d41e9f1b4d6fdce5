"""Downloads read from a folder of files. Names, accounts and amounts are made up for the tests."""

import datetime as dt
import glob
import json
import os

import pytest

from conftest import data_dir
from tallyline.plans import jobs
from tallyline.session import checkpoint_root, remove_stage_tables

FILES = {
    "a.csv": b"\xef\xbb\xbfDate,Amount,Description\r\n1/2/2025,-4.50,Caf\xc3\xa9\r\n",
    "b c+d%20é.csv": b"Date,Amount,Description\n\n1/3/2025,1,\"two\nlines\"\n1/4/2025,2,no end",
    "sub/large.csv": b"Date,Amount,Description\n" + b"".join(b"1/%d/2025,%d,row %d\n" % (n % 28 + 1, n, n) for n in range(3000)),
    "unlisted.csv": b"Date,Amount,Description\n1/2/2025,-9,Nobody\n",
}


@pytest.fixture()
def folder(scratch):
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "wb") as file:
            file.write(text)
    listed = [name for name in FILES if name != "unlisted.csv"] + ["gone.csv"]
    with open(f"{scratch}/manifest.json", "w") as file:
        for n, name in enumerate(listed):
            row = {"source_file": f"source/{n}\n", "load_id": 1, "loaded_at": "2025-02-01T09:00:00.000001Z", "account_id": n + 1,
                   "institution": "Bank", "account_name": "Acct", "account_type": "Checking", "skip_before_header": 0,
                   "layout": "L3", "file_name": name}
            print(json.dumps(row), file=file)
    return f"{scratch}/in", f"{scratch}/manifest.json", listed


@pytest.fixture()
def small_blocks(spark):
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(key, "1000")
    yield
    spark.conf.set(key, before)


def test_import_of_a_folder(spark, folder, small_blocks):
    path, manifest, names = folder
    with pytest.warns(UserWarning, match="1 listed files were never delivered"):
        rows = jobs.import_download_folder(spark, path, manifest, data_dir("sf0.001")).collect()
    assert len(rows) == 1 + 2 + 3000
    assert {(r.record_no, r.description) for r in rows if r.account_id == 2} == {(2, "two\nlines"), (3, "no end")}
    assert [(r.transaction_date, r.description) for r in rows if r.account_id == 1] == [(dt.date(2025, 1, 2), "Café")]


def test_no_stage_table_is_left(spark):
    remove_stage_tables(spark)
    stage = f"{checkpoint_root(spark)}/tallyline/stage/*/*".removeprefix("file:")
    for job in (jobs.normalize_downloads, jobs.rejected_loads, jobs.load_ledger):
        assert job(spark, data_dir("sf0.001")).count()
        assert not glob.glob(stage)
    jobs.run_counts(spark, data_dir("sf0.001")).collect()
    assert glob.glob(stage)
    remove_stage_tables(spark)
    assert not glob.glob(stage)
