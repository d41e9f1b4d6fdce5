"""The download scanner against Python's csv module on small invented files with odd rows."""

import csv
import io
import re

import pytest

from tallyline.operators.layouts import cell_places, interpret
from tallyline.plans.normalize import DownloadBatch
from tallyline.sources import downloads
from tallyline.sources.downloads import scan_records
from tallyline.schemas import DOWNLOAD_FILES, DOWNLOAD_LINES

# Made-up files for the test; each is a list of physical lines.
FILES = {
    "plain.csv": ["Date,Amount,Description", "1/2/2025,-4.50,Cafe", "1/3/2025,5,Shop"],
    "crlf.csv": ["﻿Date,Amount,Description\r", "1/2/2025,-4.50,Cafe\r", "\r", ",,,,\r"],
    "quoted.csv": [
        "Date,Amount,Description",
        '1/2/2025,"1,000.00","Cafe ""Sol"", Main St"',
        '1/3/2025,2,"multi',
        'line, text"',
        '1/4/2025,3,12" PIPE',
        '"a"b,c',
        ",a",
        ",",
        "",
    ],
    "cr_inside.csv": ["a,b\rc,d", '"x\ry",z'],
    "open_end.csv": ["h1,h2", '1,"never closed', "still open"],
    "quote_flip.csv": ['a,"b', 'c"d,e', '"', '",f'],
}


def _tables(spark):
    manifest = spark.createDataFrame(
        [(name, 1, None, i + 1, "Bank", "Acct", "Checking", 0, "L3") for i, name in enumerate(FILES)],
        DOWNLOAD_FILES,
    )
    lines = spark.createDataFrame(
        [(name, n + 1, line) for name, ls in FILES.items() for n, line in enumerate(ls)], DOWNLOAD_LINES
    )
    return manifest, lines


def _expected():
    out = {}
    for name, ls in FILES.items():
        text = "".join(x + "\n" for x in ls)
        if text.startswith("﻿"):
            text = text[1:]
        for i, rec in enumerate(csv.reader(io.StringIO(text, newline=""))):
            out[(name, i)] = rec
    return out


def test_records_match_python_csv(spark):
    manifest, lines = _tables(spark)
    got = {(r.source_file, r.record_no): list(r.cells) for r in scan_records(manifest, lines).collect()}
    expected = _expected()
    # An unterminated quoted field runs to the end of the file; the final line feed is the
    # record terminator rather than part of the cell.
    expected[("open_end.csv", 1)] = ["1", "never closed\nstill open"]
    assert got == expected


@pytest.mark.parametrize("chunk_lines", [1, 2, 3])
def test_small_chunks_give_the_same_records(spark, chunk_lines):
    manifest, lines = _tables(spark)
    got = {
        (r.source_file, r.record_no): list(r.cells)
        for r in scan_records(manifest, lines, chunk_lines=chunk_lines).collect()
    }
    expected = _expected()
    expected[("open_end.csv", 1)] = ["1", "never closed\nstill open"]
    assert got == expected


def test_only_files_with_records_across_lines_need_line_states(spark):
    manifest, lines = _tables(spark)
    staged = {}
    scan_records(manifest, lines, stage=lambda table, name: staged.setdefault(name, table))
    files = {r.source_file for r in staged["line_states"].select("source_file").distinct().collect()}
    assert files == {"quoted.csv", "cr_inside.csv", "open_end.csv", "quote_flip.csv"}


def test_interpretation_is_short_enough_to_be_compiled(spark, capsys):
    # Java only interprets methods above 8,000 bytes of code, which makes every record several times slower.
    interpreted = DownloadBatch(*_tables(spark)).cells.transform(interpret)
    # An adaptive plan has no code before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        interpreted.explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_cells_are_looked_up_by_header_not_by_file(spark):
    # Made-up files: twenty with one header, and one with other columns, a preamble and a record across lines.
    names = [f"{n}.csv" for n in range(20)]
    files = [(name, 1, None, n, "Bank", "Acct", "Checking", 0, "L3") for n, name in enumerate(names)]
    manifest = spark.createDataFrame([*files, ("other.csv", 1, None, 99, "Bank", "Acct", "Checking", 1, "L3")], DOWNLOAD_FILES)
    texts = {name: ["Date,Amount,Description", f"1/2/2025,{n},Cafe"] for n, name in enumerate(names)}
    texts["other.csv"] = ["Export", "Description,Note,Date,Amount", '"two', 'lines",x,1/3/2025,7']
    lines = [(name, n + 1, line) for name, ls in texts.items() for n, line in enumerate(ls)]
    batch = DownloadBatch(manifest, spark.createDataFrame(lines, DOWNLOAD_LINES))
    assert cell_places(batch.records).count() == 2
    got = {(r.source_file, r.record_no, r.date_text, r.amount_text, r.description_text) for r in batch.cells.collect()}
    expected = {(name, 1, "1/2/2025", str(n), "Cafe") for n, name in enumerate(names)}
    assert got == expected | {("other.csv", 2, "1/3/2025", "7", "two\nlines")}


def test_unlisted_files_are_ignored(spark):
    manifest, lines = _tables(spark)
    extra = spark.createDataFrame([("other.csv", 1, "a,b")], DOWNLOAD_LINES)
    got = scan_records(manifest, lines.unionByName(extra)).select("source_file").distinct().collect()
    assert {r.source_file for r in got} == set(FILES)


def test_two_carriage_returns_at_the_end_of_a_line_end_two_records(spark):
    manifest, _ = _tables(spark)
    lines = spark.createDataFrame([("plain.csv", 1, "a,b\r\r"), ("plain.csv", 2, "c,d")], DOWNLOAD_LINES)
    rows = scan_records(manifest, lines).select("record_no", "cells").orderBy("record_no").collect()
    assert [tuple(r) for r in rows] == [(0, ["a", "b"]), (1, []), (2, ["c", "d"])]


def test_rows_of_one_layout_scan_only_its_files(spark, monkeypatch):
    manifest, lines = _tables(spark)
    manifest = manifest.replace({"L3": "L2"}, subset="layout").where("source_file = 'crlf.csv'").unionByName(
        manifest.where("source_file <> 'crlf.csv'")
    )
    scanned = []

    def scan(files, *args, **kwargs):
        scanned.extend(r.source_file for r in files.collect())
        return scan_records(files, *args, **kwargs)

    monkeypatch.setattr(downloads, "scan_records", scan)
    DownloadBatch(manifest, lines).layout_rows("L2").collect()
    assert scanned == ["crlf.csv"]
