"""Jobs called again, on changed input, after a stop, or under other session settings."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tallyline.operators import tagging
from tallyline.plans import jobs
from tallyline.sources import tables as T
from tallyline.streaming import downloads as streams


@pytest.fixture()
def tables(tmp_path):
    folder = tmp_path / "tables"
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    return str(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_changed_text_of_equal_length_is_seen(spark, tables, scratch):
    before = jobs.normalize_downloads(spark, tables)
    old = _rows(before)
    lines = T.download_lines(spark, tables).withColumn("line", F.translate("line", "aeiou", "eioua")).toPandas()
    path = f"{tables}/download_lines.parquet"
    times = os.stat(path).st_atime_ns, os.stat(path).st_mtime_ns
    lines.to_parquet(path)
    os.utime(path, ns=times)
    spark.catalog.refreshByPath(path)
    assert _rows(jobs.normalize_downloads(spark, tables)) != old
    assert _rows(before) == old


def test_ids_do_not_depend_on_the_session(spark):
    found = []
    for partitions in ("4", "7"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append(_rows(jobs.assign_transaction_ids(spark, data_dir("sf0.001"))))
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and found[0]


def test_thousands_of_rules(spark):
    # Made up: one rule for each of 5,200 merchants.
    rules = spark.createDataFrame(
        [(n, f"tag{n}", f"%SHOP {n:05d}%", "any") for n in range(5200)], "priority int, tag string, pattern string, sign string"
    )
    entries = spark.createDataFrame(
        [(n, f"shop {n:05d} berlin", -1.0) for n in (0, 77, 5199, 6000)], "transaction_id long, description string, amount double"
    )
    tags = dict(map(tuple, tagging.tag_merchants(entries, rules).collect()))
    assert tags == {0: "tag0", 77: "tag77", 5199: "tag5199", 6000: None}


@pytest.mark.parametrize("stopped_at", ["mark_released", "write_marker"])
def test_stopped_stream_load_loses_no_run(spark, scratch, monkeypatch, stopped_at):
    source = data_dir("sf0.001")
    files, lines = T.download_files(spark, source), T.download_lines(spark, source)
    runs = sorted(r.loaded_at for r in files.select("loaded_at").distinct().collect())
    half = runs[len(runs) // 2]
    for name, table in (("files", files), ("lines", lines.join(files.select("source_file", "loaded_at"), "source_file"))):
        early = table.where(F.col("loaded_at") < half)
        (early if name == "files" else early.drop("loaded_at")).write.parquet(f"{scratch}/{name}/first")
    stream = streams.DownloadStream(spark, f"{scratch}/files/*", f"{scratch}/lines/*", f"{scratch}/progress", dt.timedelta(1))
    stored = T.ledger_entries(spark, source), T.ledger_accounts(spark, source), T.tag_rules(spark, source)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    stream.ingest()
    with monkeypatch.context() as patch:
        patch.setattr(streams.DownloadStream if stopped_at == "mark_released" else streams, stopped_at, stop)
        with pytest.raises(KeyboardInterrupt):
            streams.load_stream(stream, *stored)
    late = files.where(F.col("loaded_at") >= half)
    late.write.parquet(f"{scratch}/files/second")
    lines.join(late.select("source_file"), "source_file", "left_semi").write.parquet(f"{scratch}/lines/second")
    stream.ingest()
    loaded, _ = streams.load_stream(stream, *stored)
    assert _rows(loaded.drop("transaction_id")) == _rows(jobs.load_ledger(spark, source).drop("transaction_id"))
