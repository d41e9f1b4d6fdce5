"""Documents that hold a benchmark item, whole, with a bounded number of changed characters.

Pigeonhole matching: with at most ``k`` edits, one of ``k + 1`` pieces of the item stands unchanged in
the document. An automaton finds the pieces of all items in one pass over a text; around each hit the
item is compared by Myers' bit-parallel edit distance, and only matches within the budget count.

Texts are compared in lower case with every run of other characters than letters and digits as one
space. The budget is one edit for each ``CHARS_PER_EDIT`` characters of an item.

The items are searched in blocks of at most ``BLOCK_CHARS`` characters, which bounds what is sent to
each executor; a larger benchmark means more passes, not a larger automaton.

Defined cases: null texts and items without a letter or digit never match; repeated items or rows are
matched like others; an empty benchmark leaves all documents as they are.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.batches import text_slices

CHARS_PER_EDIT = 20
BLOCK_CHARS = 4_000_000
BETWEEN = re.compile(r"[\W_]+")

Item = tuple[int, str]  # number in the block, plain text


def plain(text: str | None) -> str:
    """Lower case, single spaces, no punctuation; a space at both ends, so that words match whole."""
    return " " + BETWEEN.sub(" ", (text or "").lower()).strip() + " "


def budget(item: str) -> int:
    """Edits allowed in an item."""
    return len(item) // CHARS_PER_EDIT


def pieces(item: str) -> list[tuple[int, str]]:
    """``(offset, piece)``: the item cut into one piece more than its edit budget."""
    count = budget(item) + 1
    cuts = [len(item) * n // count for n in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def edit_distance(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (Myers, one step for each character)."""
    mask, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for position, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << position
    up, down, score = mask, 0, len(item)
    best = score
    for char in text:
        match = where.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = (down | ~(diagonal | up)) & mask, up & diagonal
        score += bool(right & last) - bool(left & last)
        best = min(best, score)
        right, left = right << 1, left << 1
        up, down = (left | ~(diagonal | right)) & mask, right & diagonal
    return best


@functools.lru_cache(maxsize=2)
def automaton(items: tuple[str, ...]):
    """All pieces of all items; each leads to the items and offsets it comes from."""
    import ahocorasick

    owners: dict[str, list[tuple[int, int]]] = {}
    for number, item in enumerate(items):
        for offset, piece in pieces(item):
            owners.setdefault(piece, []).append((number, offset))
    found = ahocorasick.Automaton()
    for piece, own in owners.items():
        found.add_word(piece, (len(piece), own))
    found.make_automaton()
    return found


def leaks_in(text: str, items: tuple[str, ...]) -> dict[int, int]:
    """Edit distance of every item found in ``text``, by the item's number."""
    places: dict[int, set[int]] = {}
    for end, (length, owners) in automaton(items).iter(text):
        for number, offset in owners:
            places.setdefault(number, set()).add(end + 1 - length - offset)
    found = {}
    for number, starts in places.items():
        item = items[number]
        most = budget(item)
        best, reached = most + 1, -1
        for start in sorted(starts):
            if start <= reached:  # the last comparison covered this place too
                continue
            # Hits up to ``most`` characters further on are covered as well.
            reached = start + most
            best = min(best, edit_distance(item, text[max(0, start - most) : reached + len(item) + most]))
            if not best:
                break
        if best <= most:
            found[number] = best
    return found


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """``(item_id, plain text)`` of the benchmark's items, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        text = plain(row.text)
        if text.isspace():
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    if block:
        yield block


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, edits)`` for every benchmark item that a document holds."""
    schema = "doc_id long, item_id long, edits int"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        names, items = [name for name, _ in block], tuple(text for _, text in block)

        def search(batches: Iterator[pa.RecordBatch], names=names, items=items) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                out = [
                    (doc_id, names[number], edits)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for number, edits in leaks_in(plain(text), items).items()
                ]
                columns = list(zip(*out)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))],
                    names=["doc_id", "item_id", "edits"],
                )

        found = found.union(rows.mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whatever their ``doc_id``."""
    for block in item_blocks(benchmark):
        items = tuple(text for _, text in block)

        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                found = [bool(leaks_in(plain(text), items)) for text in batch.column("text").to_pylist()]
                yield batch.filter(pa.array([not leak for leak in found]))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
