"""Session helpers: recommended settings and the shared folder for written tables.

Jobs that must write (new ledger versions, exports, quarantine tables, stream progress) write
below the cluster's shared checkpoint folder, read from the session setting
``spark.checkpoint.dir``. A folder of our own is only created when that setting is missing and
Spark runs in local mode (tests, laptops); on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import contextlib
import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings the engine relies on; the session builder of an application may apply them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="tallyline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A stable folder below the checkpoint root for a named job's written tables."""
    return f"{checkpoint_root(spark)}/tallyline/{name}"


def folder_token(path: str) -> str:
    """A short stable name for a folder, from its path alone."""
    path = path.rstrip("/")
    return f"{path.rpartition('/')[2]}-{hashlib.sha1(path.encode()).hexdigest()[:10]}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root (one per call)."""
    return f"{checkpoint_root(spark)}/tallyline/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table below the checkpoint root and return it read back.

    Used for expensive intermediate results that several steps read: it cuts the lineage, so a lost
    executor does not recompute the whole upstream plan, and it gives the optimizer a plain scan with
    known sizes. Every call writes a table of its own, so no result can come from older input.

    The table is removed by :func:`stage_tables`, :func:`remove_stage_tables`, or when the application ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, f"stage/{name}")
    _staged.append(path)
    df.write.parquet(path)
    fs, hpath = _fs(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.parquet(path)


# Folders written by ``materialize`` in this process and not removed yet.
_staged: list[str] = []


def remove_stage_tables(spark: SparkSession, kept: int = 0) -> None:
    """Remove the tables that ``materialize`` wrote here, but for the first ``kept`` of them.

    Results that still read them must have been used or written before.
    """
    while len(_staged) > kept:
        fs, hpath = _fs(spark, _staged.pop())
        fs.delete(hpath, True)


@contextlib.contextmanager
def stage_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the stage tables written inside the block, whose results must be stored by its end."""
    before = len(_staged)
    try:
        yield
    finally:
        remove_stage_tables(spark, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_path(spark: SparkSession, path: str) -> str:
    """``path`` in full, without scheme and host."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().getPath()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (overwriting), e.g. to commit a written table version."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a marker file."""
    return "\n".join(r.value for r in spark.read.text(path).collect())


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over all cores before CPU-heavy per-row work.

    A small table may arrive as one or two partitions (one Parquet row group), which would run
    the work on one or two cores. Only when the input has fewer partitions than the cluster's
    default parallelism is it redistributed (round robin); large inputs are left untouched, so
    no extra shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


__all__ = [
    "RECOMMENDED_CONF",
    "checkpoint_root",
    "output_dir",
    "fresh_dir",
    "file_path",
    "path_exists",
    "materialize",
    "remove_stage_tables",
    "stage_tables",
    "spread",
    "write_marker",
    "read_marker",
    "folder_token",
]
