"""Passages that repeat across documents, found by suffix trees of memory-sized groups.

A repeat is a window of ``WINDOW`` words that also starts in a document with a smaller ``doc_id``.
The suffixes of a corpus never fit one tree, so they are split by prefixes of differing length:

1. The prefix of a suffix goes from its first word to the end of the run of ``PREFIX`` words with the
   smallest hash among its first ``WINDOW`` words. Suffixes that are equal for ``WINDOW`` words have the same
   prefix. Prefixes that end in the same run overlap in the text, so they form one group, named by
   that run's hash, and a few rows describe a whole text.
2. Only groups seen in more than one document go on. Their stretches of text are sent to one task, and
   many groups together fill one suffix tree. Its internal nodes of ``WINDOW`` words or more are the
   repeats; those that can't be extended to the left either are maximal, and the words to remove follow
   from them. A repeat longer than its stretch goes on in the next group.
3. Prefixes of a group with more than ``GROUP_WINDOWS`` suffixes, such as a notice on every page, are
   lengthened to ``WINDOW`` words. Below them there is nothing left to compare, so the first document of
   each is found by an ordinary aggregation, which Spark combines before the shuffle.

Defined cases: null text has no words; a row without ``doc_id`` neither loses words nor causes a loss;
rows that repeat a ``doc_id`` do not count as copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.batches import byte_texts, hash_spans, mix64, text_slices, utf8, word_spans

WINDOW = 50
PREFIX = 8
GROUP_WINDOWS = 1 << 18
LONGEST_RUN = 1024


def _rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive word hashes, built by doubling; the last ``size - 1`` are void."""
    base = 0x9E3779B97F4A7C15
    parts, done, total = words, 1, np.zeros_like(words)
    taken = 0
    while done <= size:
        if size & done:
            shifted = np.zeros_like(words)
            shifted[: len(words) - taken] = parts[taken:]
            total = total + shifted * np.uint64(pow(base, taken, 1 << 64))
            taken += done
        later = np.zeros_like(words)
        later[: max(0, len(words) - done)] = parts[done:]
        parts = parts + later * np.uint64(pow(base, done, 1 << 64))
        done *= 2
    return mix64(total)


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` consecutive values; shorter at the end."""
    low, done = values.copy(), 1
    while done < size:
        step = min(done, size - done)
        low[: max(0, len(low) - step)] = np.minimum(low[: max(0, len(low) - step)], low[step:])
        done += step
    return low


def _table(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, print, start, windows, prefix)``: neighbouring windows that share a prefix."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = utf8(batch.column("text"))
            starts, ends, first = word_spans(data, offsets)
            if len(starts) < WINDOW:
                continue
            prefix = _smallest(_rolling(hash_spans(data, starts, ends), PREFIX), WINDOW - PREFIX + 1).view(np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            place = np.arange(len(row)) - first[row]
            whole = np.flatnonzero(place + WINDOW <= np.diff(first)[row])
            if not len(whole):
                continue
            row, place, prefix = row[whole], place[whole], prefix[whole]
            new = np.ones(len(whole), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (prefix[1:] != prefix[:-1]) | (place[1:] % LONGEST_RUN == 0)
            head = np.flatnonzero(new)
            yield _table(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(row[head])),
                    "print": batch.column("print").take(pa.array(row[head])),
                    "start": place[head].astype(np.int32),
                    "windows": np.diff(np.append(head, len(whole))).astype(np.int32),
                    "prefix": prefix[head],
                }
            )

    return docs.mapInArrow(scan, "doc_id long, print long, start int, windows int, prefix long")


def _stretches(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The text of every chosen run: ``(prefix, doc_id, print, start, windows, words)``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = utf8(batch.column("text"))
            starts, ends, first = word_spans(data, offsets)
            lists = batch.column("runs")
            sizes = np.diff(lists.offsets.to_numpy())
            flat = pa.RecordBatch.from_struct_array(lists.flatten())
            row = np.repeat(np.arange(batch.num_rows), sizes)
            begin = first[row] + flat.column("start").to_numpy()
            last = begin + flat.column("windows").to_numpy() + WINDOW - 2
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(starts[begin].tolist(), ends[last].tolist())]
            yield _table(
                {
                    "prefix": flat.column("prefix"),
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "print": batch.column("print").take(pa.array(row)),
                    "start": flat.column("start"),
                    "windows": flat.column("windows"),
                    "words": pa.array(texts, type=pa.binary()),
                }
            )

    by_doc = chosen.groupBy("doc_id", "print").agg(F.collect_list(F.struct("start", "windows", "prefix")).alias("runs"))
    joined = docs.join(by_doc, ["doc_id", "print"]).select("doc_id", "print", "text", "runs")
    return joined.mapInArrow(cut, "prefix long, doc_id long, print long, start int, windows int, words binary")


def _suffixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all stretches; for every window its stretch, its place there, and its first word."""
    values = batch.column("words")
    data = np.frombuffer(b" ".join(values.to_pylist()), dtype=np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    windows = batch.column("windows").to_numpy().astype(np.int64)
    row = np.repeat(np.arange(batch.num_rows), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    first_word = np.cumsum(windows + WINDOW - 1) - (windows + WINDOW - 1)
    return hash_spans(data, starts, ends), row, place, first_word[row] + place


def _ranks(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4 ... words, and the place and stretch of every window.

    Each stretch ends in a word of its own, so no two suffixes are equal and no repeat leaves its stretch.
    """
    words, row, _, suffix = _suffixes(batch)
    sizes = batch.column("windows").to_numpy().astype(np.int64) + WINDOW - 1
    ranks = np.unique(words, return_inverse=True)[1]
    ranks = np.insert(ranks, np.cumsum(sizes), len(words) + np.arange(len(sizes)))
    levels, depth = [ranks.astype(np.int32)], 1
    while depth <= sizes.max():
        later = np.zeros_like(ranks)
        later[:-depth] = ranks[depth:]
        ranks = np.unique(ranks * (2 * len(ranks)) + later, return_inverse=True)[1]
        levels.append(ranks.astype(np.int32))
        depth *= 2
    return levels, suffix + row, row


def _shared_words(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``left`` and ``right`` have in common."""
    shared = np.zeros(len(left), dtype=np.int64)
    for power in reversed(range(len(levels))):
        shared += (levels[power][left + shared] == levels[power][right + shared]).astype(np.int64) << power
    return shared


def _deep_nodes(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Internal nodes of at least ``WINDOW`` words: first and last leaf, and depth, shallow nodes first.

    ``shared[k]`` is the number of words that leaves ``k`` and ``k + 1`` have in common.
    """
    nodes = [np.zeros((3, 0), dtype=np.int64)]
    inner = np.flatnonzero(shared >= WINDOW)
    for depth in np.unique(shared[inner]):
        inner = inner[shared[inner] >= depth]
        first = np.flatnonzero(np.append(True, np.diff(inner) != 1))
        last = np.append(first[1:], len(inner)) - 1
        own = np.minimum.reduceat(shared[inner], first) == depth
        nodes.append(np.stack([inner[first[own]], inner[last[own]] + 1, np.full(own.sum(), depth)]))
    return tuple(np.concatenate(nodes, axis=1))


def maximal_repeats(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Suffix tree over the stretches of ``batch``: its leaves and the nodes that are maximal repeats.

    Returns the place of every leaf among all words (each stretch followed by one more), its stretch, and
    first leaf, last leaf and depth of each node. A node's words can't go on to the right in all its
    leaves; it is kept if they can't to the left either. The start of a stretch counts as such an end.
    """
    levels, place, row = _ranks(batch)
    order = np.argsort(levels[-1][place])
    place, row = place[order], row[order]
    first, last, depth = _deep_nodes(_shared_words(levels, place[:-1], place[1:]))
    before = levels[0][place - 1]  # the word that ends another stretch is unique, and so is the last one
    differs = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    whole = differs[last] > differs[first]
    return place, row, (first[whole], last[whole], depth[whole])


def repeated_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Word spans to remove: maximal repeats in stretches of ``batch``, but for those of the first document."""
    place, row, (first, last, depth) = maximal_repeats(batch)
    docs = batch.column("doc_id").to_numpy()[row]
    length = np.zeros(len(place), dtype=np.int64)
    for words in np.unique(depth):  # nodes of one depth have no leaf in common, and deeper ones come later
        own = depth == words
        sizes = last[own] - first[own] + 1
        heads = np.cumsum(sizes) - sizes
        leaves = np.arange(sizes.sum()) + np.repeat(first[own] - heads, sizes)
        lowest = np.minimum.reduceat(docs[leaves], heads)
        length[leaves[docs[leaves] > np.repeat(lowest, sizes)]] = words
    bounds = np.cumsum(batch.column("windows").to_numpy().astype(np.int64) + WINDOW)
    change = np.bincount(place, length > 0, bounds[-1] + 1) - np.bincount(place + length, length > 0, bounds[-1] + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    own = np.searchsorted(bounds, starts, side="right")
    shift = batch.column("start").to_numpy()[own] - np.append(0, bounds)[own]
    return _table(
        {
            "doc_id": batch.column("doc_id").take(pa.array(own)),
            "print": batch.column("print").take(pa.array(own)),
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
        }
    )


SPANS = "doc_id long, print long, start int, end int"


def _tree_spans(stretches: DataFrame) -> DataFrame:
    """Spans from trees that each hold whole prefix groups, up to about ``GROUP_WINDOWS`` windows."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys = batch.column("prefix").to_numpy()
            total = np.cumsum(batch.column("windows").to_numpy(), dtype=np.int64)
            ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], False)) + 1  # the last group may go on
            if held and keys[0] != held[-1].column("prefix")[-1].as_py():
                ends = np.concatenate([[0], ends])
            start = 0
            for end in ends.tolist():
                upto = size + int(total[end - 1] if end else 0) - int(total[start - 1] if start else 0)
                if upto >= GROUP_WINDOWS // 2 and (held or end > start):
                    yield repeated_spans(pa.Table.from_batches([*held, batch.slice(start, end - start)]).combine_chunks().to_batches()[0])
                    held, size, start = [], 0, end
            held.append(batch.slice(start))
            size += int(total[-1]) - int(total[start - 1] if start else 0)
        if size:
            yield repeated_spans(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    return stretches.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(grow, SPANS)


def _common_spans(stretches: DataFrame) -> DataFrame:
    """Spans of windows whose prefix is too common for a tree; each window is a prefix of its own."""

    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                words, row, place, suffix = _suffixes(part)
                yield _table(
                    {
                        "window": _rolling(words, WINDOW)[suffix].view(np.int64),
                        "doc_id": part.column("doc_id").take(pa.array(row)),
                        "print": part.column("print").take(pa.array(row)),
                        "start": (part.column("start").to_numpy()[row] + place).astype(np.int32),
                    }
                )

    windows = stretches.mapInArrow(lengthen, "window long, doc_id long, print long, start int")
    lowest = windows.groupBy("window").agg(F.min("doc_id").alias("lowest"))
    return windows.join(lowest, "window").where("doc_id > lowest").select("doc_id", "print", "start", (F.col("start") + WINDOW).alias("end"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, print, text, spans)`` of every row; ``spans`` are word ranges to remove, maybe overlapping."""
    # Plain columns keep this scan and its shuffle the same in all joins below, so Spark runs them once.
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("print"))
    named = rows.where("doc_id is not null")
    found = runs(named).checkpoint()
    sizes = found.groupBy("prefix").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("windows").alias("size")
    )
    shared = found.join(sizes.where("low < high").select("prefix", "size"), "prefix")
    trees = _tree_spans(_stretches(named, shared.where(F.col("size") <= GROUP_WINDOWS)))
    common = _common_spans(_stretches(named, shared.where(F.col("size") > GROUP_WINDOWS)))
    spans = trees.union(common).groupBy("doc_id", "print").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    unnamed = rows.where("doc_id is null").withColumn("spans", F.lit(None).cast("array<struct<start:int,end:int>>"))
    return named.join(spans, ["doc_id", "print"], "left").unionByName(unnamed)


def without_repeats(passages: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``; ``kept`` is the text of the words that stay, single-spaced."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, removed, kept = [], [], []
            for text, spans in zip(byte_texts(batch.column("text")), batch.column("spans").to_pylist()):
                words = text.split()
                counts.append(len(words))
                if spans:
                    stays = np.ones(len(words), dtype=bool)
                    for span in spans:
                        stays[span["start"] : span["end"]] = False
                    words = [words[k] for k in np.flatnonzero(stays)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield _table(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": np.array(counts, dtype=np.int64),
                    "n_removed": np.array(removed, dtype=np.int64),
                    "kept": pa.array(kept, type=pa.binary()).cast(pa.string()),
                }
            )

    return passages.select("doc_id", "text", "spans").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
