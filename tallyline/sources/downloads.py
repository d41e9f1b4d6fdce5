"""Scan raw download files, stored one row per physical line, into CSV records.

Input: the manifest ``download_files`` (one row per listed file) and ``download_lines``
``(source_file, line_no, line)``. A file's text is its lines in ``line_no`` order, each followed by
a line feed, with one byte-order mark removed from the very start.

CSV rules: comma separator; a field that begins with a double quote is quoted, a doubled quote
inside it stands for one quote, and it may span line breaks, which are kept as written; a quote
inside an unquoted field is literal; after a closing quote the rest of the field is literal. A
record ends at LF, CR LF or CR outside quotes. An empty line is a record with zero cells.

How it runs on Spark, with no per-row Python: most files are short and have one record on every line, so
numbering their lines is enough. The others take these steps:

1. Lines are joined to the manifest and hash-partitioned once by (file, chunk), where a chunk
   is a run of ``CHUNK_LINES`` consecutive lines; ordinary files are a single chunk, and a file
   holding a large share of all lines is spread over many tasks.
2. Each line is classified by two regular expressions: does it end inside an open quoted field
   when it starts outside quotes, and when it starts inside one. That makes each line one of four
   state functions (keep, flip, always closed, always open).
3. Prefix passes give every line its start state and the number of records that end before it:
   a window inside each chunk computes both as functions of the chunk's start state, and a window
   over the small per-chunk summary fixes the start state and the record offset of every chunk.
4. A line that starts and ends outside quotes holds whole records only and is split in place with
   one regular expression (which also handles bare CR terminators). The rare lines of records that
   span line breaks are grouped into pieces with a shuffle of just those lines.
5. Records are split into cells with one more expression and unquoted with built-in string
   functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import strip_space

# ---- regular expressions of the CSV grammar (Java syntax) -----------------------------------
# Content of a quoted field: anything but a quote, or a doubled quote.
_QUOTED = r'(?:[^"]++|"")*+'
# A complete field inside one line (CR and comma end it outside quotes).
_LINE_FIELD = r'(?:"' + _QUOTED + r'"[^,\r]*+|[^",\r][^,\r]*+)?'
# The line ends inside an open quoted field, starting outside quotes.
OPEN_FROM_START = r"^(?:" + _LINE_FIELD + r"[,\r])*+\"" + _QUOTED + r"\z"
# The line ends inside an open quoted field, starting inside one.
OPEN_FROM_QUOTED = (
    r"^" + _QUOTED + r"\z|^" + _QUOTED + r'"[^,\r]*+[,\r](?:' + _LINE_FIELD + r"[,\r])*+\"" + _QUOTED + r"\z"
)
# A field inside a piece of text that may hold several records.
_TEXT_FIELD = r'(?:"' + _QUOTED + r'"[^,\r\n]*+|[^",\r\n][^,\r\n]*+)?'
# One record and its terminator; group 1 is the record text.
RECORD = r"(" + _TEXT_FIELD + r"(?:," + _TEXT_FIELD + r")*+)(?:\r\n|\n|\r)"
# One raw field of a record (group 1), quotes still in place. The record is matched with a
# comma in front, so every match starts with a comma and none is empty.
FIELD = r',((?:"' + _QUOTED + r'"[^,]*+|[^",][^,]*+)?)'
# A quoted raw field: group 1 is the content between the quotes, group 2 the literal rest.
_UNQUOTE = r'(?s)^"(' + _QUOTED + r')"(.*)\z'

_BOM = "﻿"

# What the steps after the scan need to know about a record's file.
FILE_COLUMNS = ["source_file", "load_id", "loaded_at", "account_id", "account_type", "skip_before_header", "layout"]


def _cell_value(raw: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(raw, _UNQUOTE, 1), '""', '"')
    rest = F.regexp_extract(raw, _UNQUOTE, 2)
    return F.when(raw.startswith('"'), F.concat(inner, rest)).otherwise(raw)


def record_cells(record: Column) -> Column:
    """ARRAY<STRING> of the cells of one record's text (zero cells for an empty record)."""
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1), _cell_value
    )
    return (
        F.when(record == F.lit(""), F.array().cast("array<string>"))
        .when(~record.contains('"'), F.split(record, ",", -1))
        .otherwise(fields)
    )


def text_lines(lines: DataFrame) -> DataFrame:
    """Numbered lines, without the byte-order mark at the start of a file."""
    text = F.when(
        (F.col("line_no") == 1) & F.col("line").startswith(_BOM), F.expr("substring(line, 2)")
    ).otherwise(F.col("line"))
    return lines.where(F.col("line_no").isNotNull()).select("source_file", "line_no", text.alias("line"))


# Lines per chunk: a file is cut into chunks of this many lines, so one very large file is
# scanned by many tasks. Files below this size are one chunk.
CHUNK_LINES = 100_000


def _state_prefix(df: DataFrame, part: list[str], order: str, f0: str, f1: str, prefix: str) -> DataFrame:
    """Start state of every row as a function of the state at the start of its partition.

    Each row is a function on {closed, open}: ``f0`` is its end state when it starts closed,
    ``f1`` when it starts open (True means open). A row is a flip (f0 and not f1), an identity
    (not f0 and f1) or a constant (f0 == f1). The composition of all earlier rows is fixed by
    the last constant row and the parity of flips after it. Adds ``<prefix>0`` and
    ``<prefix>1``: the row's start state when the partition starts closed or open.
    """
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flips = F.col(f0) & ~F.col(f1)
    df = df.withColumn("_flips", F.coalesce(F.sum(flips.cast("int")).over(before), F.lit(0)))
    fixed = F.when(F.col(f0) == F.col(f1), F.struct(F.col(f0).alias("open"), F.col("_flips").alias("flips")))
    df = df.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(before))
    odd_since = (F.col("_flips") - F.coalesce(F.col("_fixed.flips"), F.lit(0))) % 2 == 1
    after_fixed = F.col("_fixed.open") != odd_since
    odd_all = F.col("_flips") % 2 == 1
    no_fixed = F.col("_fixed").isNull()
    return (
        df.withColumn(prefix + "0", F.when(no_fixed, odd_all).otherwise(after_fixed))
        .withColumn(prefix + "1", F.when(no_fixed, ~odd_all).otherwise(after_fixed))
        .drop("_flips", "_fixed")
    )


def _has_inner_cr(line: Column) -> Column:
    """True for lines with a carriage return before their last character."""
    return F.instr(line, "\r").between(F.lit(1), F.length(line) - 1)


def _records_in(line: Column, start_open: Column, end_open: Column) -> Column:
    """Record texts of one line given its start and end state.

    A line that starts inside a quoted field is read with an opening quote in front; a line
    that ends inside one gets a closing quote before its line feed, so the partial record at
    its end is matched too (it is terminated in a later line).
    """
    text = F.concat(
        F.when(start_open, F.lit('"')).otherwise(F.lit("")),
        line,
        F.when(end_open, F.lit('"')).otherwise(F.lit("")),
        F.lit("\n"),
    )
    return F.regexp_extract_all(text, F.lit(RECORD), 1)


def scan_records(
    manifest: DataFrame,
    lines: DataFrame,
    chunk_lines: int = CHUNK_LINES,
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Every CSV record of every delivered file, with ``FILE_COLUMNS`` of its manifest row.

    Columns: ``FILE_COLUMNS``, ``record_no`` (0-based within the file), ``cells``, and from the header record on
    the text of that record as ``header``.

    Most files are short and have one record on every line, so their lines only need numbers. The others
    (:func:`involved_files`) are read by :func:`_scan_involved`.

    ``stage``, when given, writes a table under a name (e.g. as a staging table), so that steps that read it
    twice do not evaluate it twice.
    """
    stage = stage or (lambda table, name: table)
    files = manifest.select(*FILE_COLUMNS)
    texts = text_lines(lines)
    involved = stage(involved_files(texts, chunk_lines), "involved_files")

    # The lines are shuffled without the columns of their file. The files of a task fit in memory, since its lines do.
    plain = texts.join(involved, "source_file", "left_anti").join(files.hint("shuffle_hash"), "source_file")
    in_file = Window.partitionBy("source_file").orderBy("line_no")
    plain = plain.withColumns(
        {"record_no": F.row_number().over(in_file) - 1, "record": F.rtrim(F.col("line"), F.lit("\r"))}
    )
    # A file is whole in one task here, which spares a later join of all records with the headers of their files.
    header = F.when(F.col("record_no") == F.col("skip_before_header"), F.col("record"))
    so_far = in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = plain.withColumn("header", F.last(header, ignorenulls=True).over(so_far))

    listed = texts.join(involved, "source_file", "left_semi").join(files, "source_file")
    spanning = _scan_involved(listed, chunk_lines, stage)
    headers = spanning.select("source_file", header.alias("header")).where(F.col("header").isNotNull())
    spanning = spanning.join(headers, "source_file", "left")

    columns = [*FILE_COLUMNS, "record_no", "header"]
    records = plain.select(*columns, "record").unionByName(spanning.select(*columns, "record"))
    return records.select(*columns, record_cells(F.col("record")).alias("cells"))


def involved_files(texts: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The ``source_file`` of files with several chunks, or with a line that may not be exactly one record.

    A file starts outside quotes. If no line leaves a quoted field open, every line starts outside quotes, too.
    """
    line = F.col("line")
    opens = line.contains('"') & line.rlike(OPEN_FROM_START)
    other_chunk = ~F.col("line_no").between(1, chunk_lines)
    return texts.where(other_chunk | opens | _has_inner_cr(line)).select("source_file").distinct()


def _scan_involved(listed: DataFrame, chunk_lines: int, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Record texts, with ``FILE_COLUMNS`` and ``record_no``, of files whose records may span lines.

    Lines are hash-partitioned by (file, chunk of lines). Two prefix passes, each a window
    inside the chunk plus a window over the small per-chunk summary, give every line its start
    state (inside quotes or not) and the number of records that end before it. A line that
    starts and ends outside quotes holds only whole records and is split in place; the rare
    lines of records that span line breaks are grouped into pieces with a small shuffle.

    The per-line states are staged, since the chunk summary and the lines both read them.
    """
    chunk = F.floor((F.col("line_no") - F.lit(1)) / F.lit(chunk_lines)).cast("long")
    joined = listed.withColumn("chunk", chunk).repartition("source_file", "chunk")
    keys = ["source_file", "chunk"]
    # Most lines have no quote and keep the state they start in.
    quote = F.col("line").contains('"')
    classified = joined.withColumn("f0", quote & F.col("line").rlike(OPEN_FROM_START)).withColumn(
        "f1", ~quote | F.col("line").rlike(OPEN_FROM_QUOTED)
    )
    local = _state_prefix(classified, keys, "line_no", "f0", "f1", "s")
    # For both possible chunk start states: end state, records ended in the line, and the line
    # number if the line starts outside quotes (a possible start of a piece).
    local = local.select(
        "*", *[F.when(F.col("s" + k), F.col("f1")).otherwise(F.col("f0")).alias("e" + k) for k in ("0", "1")]
    )
    # Records ended in the line: only a line with a CR before its end can end more than one
    # record (or none while inside quotes); other lines end one record exactly when they end
    # outside quotes.
    inner_cr = _has_inner_cr(F.col("line"))
    before = Window.partitionBy(*keys).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for k in ("0", "1"):
        end = F.col("e" + k)
        counted = F.size(_records_in(F.col("line"), F.col("s" + k), end)) - end.cast("int")
        local = local.withColumn("t" + k, F.when(inner_cr, counted).otherwise((~end).cast("int")))
    # One window operator for all four running values.
    local = local.select(
        "*",
        *[F.coalesce(F.sum("t" + k).over(before), F.lit(0)).alias("tb" + k) for k in ("0", "1")],
        *[F.max(F.when(~F.col("s" + k), F.col("line_no"))).over(upto).alias("m" + k) for k in ("0", "1")],
    )
    local = stage(local, "line_states")

    # Only files of several chunks need a summary. It has one row per chunk, so it is sent to every task.
    large = local.where(F.col("chunk") > 0).select("source_file").distinct()
    summary = local.join(F.broadcast(large), "source_file", "left_semi").groupBy(*keys).agg(
        F.max_by(F.struct(F.col("e0").alias("c0"), F.col("e1").alias("c1")), F.col("line_no")).alias("end"),
        F.sum("t0").alias("T0"),
        F.sum("t1").alias("T1"),
        F.max(F.when(~F.col("s0"), F.col("line_no"))).alias("M0"),
        F.max(F.when(~F.col("s1"), F.col("line_no"))).alias("M1"),
    )
    summary = summary.withColumn("c0", F.col("end.c0")).withColumn("c1", F.col("end.c1")).drop("end")
    chunks = _state_prefix(summary, ["source_file"], "chunk", "c0", "c1", "S")
    chunks = chunks.withColumn("S", F.col("S0")).drop("S0", "S1")
    chunks = chunks.withColumn("T", F.when(F.col("S"), F.col("T1")).otherwise(F.col("T0"))).withColumn(
        "M", F.when(F.col("S"), F.col("M1")).otherwise(F.col("M0"))
    )
    by_chunk = Window.partitionBy("source_file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *keys,
        "S",
        F.coalesce(F.sum("T").over(by_chunk), F.lit(0)).alias("base_chunk"),
        F.max("M").over(by_chunk).alias("closed_before"),
    )

    def pick(name: str) -> Column:
        return F.when(F.col("S"), F.col(name + "1")).otherwise(F.col(name + "0"))

    first = F.col("S").isNull()
    states = local.join(F.broadcast(chunks.where(F.col("chunk") > 0)), keys, "left").select(
        *FILE_COLUMNS,
        "line_no",
        "line",
        pick("s").alias("start_open"),
        pick("e").alias("end_open"),
        (F.when(first, F.lit(0)).otherwise(F.col("base_chunk")) + pick("tb")).alias("base"),
        F.coalesce(pick("m"), F.col("closed_before")).alias("piece"),
    )

    simple = states.where(~F.col("start_open") & ~F.col("end_open")).select(
        *FILE_COLUMNS,
        "base",
        F.posexplode(
            F.when(_has_inner_cr(F.col("line")), _records_in(F.col("line"), F.lit(False), F.lit(False))).otherwise(
                F.array(F.rtrim(F.col("line"), F.lit("\r")))
            )
        ).alias("pos", "record"),
    )
    spanning = (
        states.where(F.col("start_open") | F.col("end_open"))
        .groupBy(*FILE_COLUMNS, "piece")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line", "end_open", "base"))).alias("parts"))
    )
    last_open = F.element_at(F.col("parts"), -1).getField("end_open")
    text = F.concat(
        F.array_join(F.transform("parts", lambda p: p.getField("line")), "\n"),
        F.when(last_open, F.lit('"')).otherwise(F.lit("")),
        F.lit("\n"),
    )
    spanning = spanning.select(
        *FILE_COLUMNS,
        F.element_at(F.col("parts"), 1).getField("base").alias("base"),
        F.posexplode(F.regexp_extract_all(text, F.lit(RECORD), 1)).alias("pos", "record"),
    )
    return simple.unionByName(spanning).select(
        *FILE_COLUMNS,
        (F.col("base") + F.col("pos")).cast("int").alias("record_no"),
        "record",
    )


def header_names(cells: Column) -> Column:
    """Header cells as matching names: surrounding white space removed, lower-cased."""
    return F.transform(cells, lambda c: F.lower(strip_space(c)))


def file_headers(records: DataFrame) -> DataFrame:
    """``(source_file, layout, header)``: each file's header names (files without a header record absent)."""
    return records.where(F.col("record_no") == F.col("skip_before_header")).select(
        "source_file", "layout", header_names(F.col("cells")).alias("header")
    )


def column_index(header: Column, name: Column) -> Column:
    """0-based position of the last header cell equal to ``name``; NULL when absent."""
    pos = F.array_position(F.reverse(header), name)
    return F.when(pos > 0, F.size(header) - pos)


def cell_at(cells: Column, index: Column) -> Column:
    """The cell at a 0-based index, NULL when the index is NULL or beyond the record."""
    return F.get(cells, index)


def is_content_record(cells: Column) -> Column:
    """At least one cell is not the empty string (a blank-only cell counts as content)."""
    return F.exists(cells, lambda c: c != F.lit(""))


def data_records(records: DataFrame) -> DataFrame:
    """Records after the header that carry content."""
    return records.where(
        (F.col("record_no") > F.col("skip_before_header")) & is_content_record(F.col("cells"))
    )


def file_stats(records: DataFrame) -> DataFrame:
    """Per delivered file: number of records and whether a header record exists."""
    return records.groupBy(*FILE_COLUMNS).agg(F.count(F.lit(1)).alias("n_records")).withColumn(
        "has_header", F.col("n_records") > F.col("skip_before_header")
    )


def delivered_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest rows whose file has at least one line."""
    present = lines.select("source_file").distinct()
    return manifest.join(present, "source_file", "left_semi")


def missing_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest rows whose file has no line at all (never delivered)."""
    present = lines.select("source_file").distinct()
    return manifest.join(present, "source_file", "left_anti")
