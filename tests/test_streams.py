"""Streams fed in several pieces: released runs and changes of the report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tallyline import schemas, session
from tallyline.plans import jobs
from tallyline.sources import tables as T
from tallyline.streaming import releases as R
from tallyline.streaming.downloads import DownloadStream, load_stream, normalize_stream


def _expected(spark, path):
    files = T.download_files(spark, path).toPandas()
    lines = T.download_lines(spark, path).toPandas().groupby("source_file").size()
    rejected = {r.load_id for r in jobs.rejected_loads(spark, path).collect()}
    rows = jobs.normalize_downloads(spark, path).toPandas().groupby("load_id").size()
    out = set()
    for t in T.read_table(spark, path, "download_totals").collect():
        own = files[files.load_id == t.load_id].source_file
        n_lines = int(sum(lines.get(f, 0) for f in own))
        state = "held"
        if (len(own), n_lines) == (t.n_files, t.n_lines):
            state = "rejected" if t.load_id in rejected else "accepted"
        out.add((t.load_id, state, len(own), n_lines, int(rows.get(t.load_id, 0)) if state == "accepted" else 0))
    return out


def _states(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_released_runs(spark, scale):
    path = data_dir(scale)
    assert _states(jobs.stream_release_runs(spark, path)) == _expected(spark, path)


def test_runs_are_released_in_any_order_of_arrival(spark, scratch, monkeypatch):
    path = data_dir("sf0.001")
    tables = {name: T.read_table(spark, path, name) for name in R.INPUTS}
    inputs = {name: f"{scratch}/{name}" for name in R.INPUTS}
    for name, table in tables.items():
        table.repartition(3, F.rand(7)).write.parquet(inputs[name])
    releases = R.RunReleases(spark, f"{scratch}/progress")

    # Stop after the rows of a micro-batch are written, before its decisions are.
    write = R.RunReleases._write

    def stop(self, rows, name, batch):
        if name == "states" and batch == 2:
            raise RuntimeError("stopped")
        write(self, rows, name, batch)

    with monkeypatch.context() as patch:
        patch.setattr(R.RunReleases, "_write", stop)
        with pytest.raises(Exception, match="stopped"):
            R.start_releases(releases, inputs, files_per_batch=1).awaitTermination()
    R.start_releases(releases, inputs, files_per_batch=1).awaitTermination()
    expected = _expected(spark, path)
    assert _states(releases.states()) == expected
    assert releases.released_rows().count() == sum(r[4] for r in expected)

    # One more line for a released run takes it back.
    run = min(r[0] for r in expected if r[1] == "accepted" and r[4])
    file = tables["download_files"].where(F.col("load_id") == run).select("source_file")
    tables["download_lines"].join(file, "source_file", "left_semi").limit(1).write.mode("append").parquet(inputs["download_lines"])
    R.start_releases(releases, inputs).awaitTermination()
    assert {r[0] for r in _states(releases.states()) ^ expected} == {run}
    assert [r.load_id for r in releases.late_runs().collect()] == [run]
    assert releases.released_rows().where(F.col("load_id") == run).isEmpty()


def test_late_lines_of_released_runs_are_not_lost(spark, scratch):
    path = data_dir("sf0.001")
    files, lines = T.download_files(spark, path), T.download_lines(spark, path)
    stored = T.ledger_entries(spark, path), T.ledger_accounts(spark, path), T.tag_rules(spark, path)
    late = F.crc32(F.concat("source_file", F.col("line_no").cast("string")).cast("binary")) % 50 == 0
    streams = [DownloadStream(spark, f"{scratch}/files", f"{scratch}/lines", f"{scratch}/{name}") for name in ("rows", "ledger")]

    def feed(new_files, new_lines):
        new_files.write.mode("append").parquet(f"{scratch}/files")
        new_lines.write.mode("append").parquet(f"{scratch}/lines")
        for stream in streams:
            stream.ingest()
        return normalize_stream(streams[0]), load_stream(streams[1], *stored)[0]

    # First without some lines and without every tenth file in the manifest.
    listed = F.crc32(F.col("source_file").cast("binary")) % 10 > 0
    rows, before = feed(files.where(listed), lines.where(~late))
    assert rows.count() and before.count() > stored[0].count()
    ids = {tuple(r)[1:6]: r.transaction_id for r in before.collect()}
    rows, ledger = feed(files.where(~listed), lines.where(late))
    values = lambda df: sorted(map(repr, df.collect()))
    assert values(rows) == values(jobs.normalize_downloads(spark, path).select(rows.columns))
    assert values(ledger.drop("transaction_id")) == values(jobs.load_ledger(spark, path).drop("transaction_id"))
    after = {r.transaction_id: tuple(r)[1:6] for r in ledger.collect()}
    assert len(after) == ledger.count()
    moved = [key for key, number in ids.items() if key in after.values() and after.get(number) != key]
    assert not moved
    assert values(load_stream(streams[1], *stored)[0]) == values(ledger)


def test_released_downloads_are_staged_only_during_the_step(spark, scratch):
    # One made-up file with a single transaction.
    files = [("a.csv", 1, dt.datetime(2025, 1, 5), 7, "Bank", "Acct", "Checking", 0, "L3")]
    lines = [("a.csv", 1, "Date,Amount,Description"), ("a.csv", 2, "1/2/2025,-4.50,Cafe")]
    spark.createDataFrame(files, schemas.DOWNLOAD_FILES).write.parquet(f"{scratch}/files")
    spark.createDataFrame(lines, schemas.DOWNLOAD_LINES).write.parquet(f"{scratch}/lines")
    stream = DownloadStream(spark, f"{scratch}/files", f"{scratch}/lines", f"{scratch}/progress")
    stream.ingest()
    before = list(session._staged)
    rows = normalize_stream(stream).collect()
    assert [(r.source_file, r.description) for r in rows] == [("a.csv", "Cafe")]
    assert session._staged == before
