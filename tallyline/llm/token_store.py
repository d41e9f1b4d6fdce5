"""Token ids of a corpus as compressed, independently readable blocks.

Documents are range-partitioned and sorted by ``doc_id``, encoded, and stored in a Parquet table of
one row per block: partition and block number, the ids in the partition before it, the documents'
ids and lengths, and the coded token ids (``range_coder``). Parquet gives atomic commits when an
executor is lost, and readers may pick blocks by their document range.

Defined cases: a null text has only its end id; a null ``doc_id`` sorts first; repeated rows are
stored as often as they occur, in no fixed order among equals; other columns are left out. An empty
table gives an empty store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm import range_coder
from tallyline.llm.batches import release_memory, rows_per_batch, text_slices, utf8
from tallyline.llm.tokens import piece_ids

BLOCK_IDS = 1 << 19
SLICE_BYTES = 1 << 19
BATCH_ROWS = 1000
END_ID = 2

STORE = "part int, block int, before long, n_ids long, doc_ids array<long>, lengths array<long>, coded binary"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encodes every whole text of ``docs``, appends ``end_id`` to each and stores them by ``doc_id``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part = piece_ids(tokenizer), TaskContext.get().partitionId()
        doc_ids, lengths, ids, size, before, number = [], [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            coded = range_coder.encode(np.concatenate(ids))
            row = [part, number, before, size, np.concatenate(doc_ids).tolist(), np.concatenate(lengths), coded]
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, fields)], schema=fields)

        for batch in text_slices(batches, SLICE_BYTES):
            found, counts = pieces.texts(*utf8(batch.column("text")))
            ids.append(np.insert(found, np.cumsum(counts), end_id))
            lengths.append(counts + 1)
            doc_ids.append(np.array(batch.column("doc_id").to_pylist(), dtype=object))
            size += len(ids[-1])
            if size >= BLOCK_IDS:
                yield block()
                doc_ids, lengths, ids, before, size, number = [], [], [], before + size, 0, number + 1
        if size:
            yield block()

    fields = pa.schema(
        [
            ("part", pa.int32()),
            ("block", pa.int32()),
            ("before", pa.int64()),
            ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())),
            ("coded", pa.binary()),
        ]
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with rows_per_batch(docs.sparkSession, BATCH_ROWS):
        # The ids are coded already; another codec would only cost time and buffers.
        ordered.mapInArrow(blocks, STORE).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every stored document: ids before it in the corpus, and its own ids.

    ``ids`` holds little-endian unsigned 32-bit integers. Damaged blocks raise an error.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                raw = pa.py_buffer(range_coder.decode(row["coded"]))
                bounds = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
                starts = row["before"] + row["part_start"] + bounds[:-1]
                for k in range(0, len(starts), BATCH_ROWS):
                    cuts = 4 * bounds[k : k + BATCH_ROWS + 1]
                    places = pa.py_buffer((cuts - cuts[0]).astype(np.int32))
                    own = raw.slice(int(cuts[0]), int(cuts[-1] - cuts[0]))
                    ids = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, places, own])
                    doc_ids = pa.array(row["doc_ids"][k : k + BATCH_ROWS], type=pa.int64())
                    start = pa.array(starts[k : k + BATCH_ROWS])
                    yield pa.RecordBatch.from_arrays([doc_ids, start, ids], names=["doc_id", "start", "ids"])
                release_memory()

    store = spark.read.schema(STORE).parquet(path)
    # One row for each partition that wrote, so the running sum and the broadcast stay small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        store.groupBy("part")
        .agg(F.sum("n_ids").alias("size"))
        .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    )
    return store.join(F.broadcast(parts), "part").mapInArrow(documents, "doc_id long, start long, ids binary")


def digests(stored: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of stored documents, to compare stores without their ids."""
    return stored.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
