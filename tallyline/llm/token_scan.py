"""Token counts of documents in flat files of token ids that have no index.

A flat file is nothing but ids of fixed width, each document closed by a separator id. Files are
read in blocks by many tasks, which find the separators by one vectorised comparison. Documents that
cross block borders are stitched by a prefix scan over the blocks: a running maximum gives the last
separator before each block, and a running sum the number of documents before it.

Defined cases: ids behind the last separator are a document with ``closed`` false; two separators in a
row hold an empty document; an empty file has none; a file that ends inside an id is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def open_file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path on it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def separator_blocks(files: DataFrame, separator: int, width: int) -> DataFrame:
    """``(path, block, ends, ids)``: where separators end in each block, counted from the file's start."""
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['path']} ends inside a token id")
                store, path = open_file(row["path"])
                with store.open_input_file(path) as file:
                    begin = row["block"] * BLOCK_BYTES
                    ids = np.frombuffer(file.read_at(min(BLOCK_BYTES, row["length"] - begin), begin), dtype=kind)
                ends = np.flatnonzero(ids == separator) + begin // width + 1
                values = [row["path"]], [row["block"]], [ends], [row["length"] // width]
                types = pa.string(), pa.int64(), pa.list_(pa.int64()), pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, type=t) for v, t in zip(values, types)], names=["path", "block", "ends", "ids"]
                )

    last = F.greatest(F.lit(0), F.ceil(F.col("length") / BLOCK_BYTES) - 1)
    blocks = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    spread = blocks.repartition("path", "block")
    return spread.mapInArrow(search, "path string, block long, ends array<long>, ids long")


def document_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2) -> DataFrame:
    """``(path, document, start, n_tokens, closed)`` of every document in the flat files of ``folder``.

    ``document`` counts from 0 in each file, ``start`` in ids; ``n_tokens`` leaves out the separator.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "length")
    blocks = separator_blocks(files, separator, width).checkpoint()
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select("path", "block", "ids", F.size("ends").alias("found"), F.array_max("ends").alias("last"))
    stitched = stitched.select(
        "path",
        "block",
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open_from"),
    )
    ends = blocks.join(stitched, ["path", "block"]).select(
        "path", "documents", "open_from", "ends", F.posexplode("ends").alias("k", "end")
    )
    start = F.when(F.col("k") == 0, F.col("open_from")).otherwise(F.get("ends", F.col("k") - 1))
    closed = ends.select(
        "path",
        (F.col("documents") + F.col("k")).alias("document"),
        start.alias("start"),
        (F.col("end") - start - 1).alias("n_tokens"),
        F.lit(True).alias("closed"),
    )
    files_end = blocks.groupBy("path").agg(
        F.sum(F.size("ends")).alias("document"),
        F.coalesce(F.max(F.array_max("ends")), F.lit(0)).alias("start"),
        F.max("ids").alias("ids"),
    )
    rest = files_end.where("start < ids").select(
        "path", "document", "start", (F.col("ids") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed")
    )
    return closed.union(rest)
