"""Byte-level BPE with a rank file: texts to token ids and back.

The split pattern cuts a text into pieces, and ids never reach across pieces. A match depends on nothing
before it, so two scans of one text that share a single piece boundary agree from there on. A long text
is therefore cut into overlapping chunks, which are split and encoded by different tasks, each from its own
beginning. The chunks are joined at the first boundary that both find in their overlap; what a chunk has
before it, perhaps half a word, is dropped. An overlap always holds a place where a run of letters or
digits ends, or white space begins, which is a boundary for every scan.

Decoding puts the bytes of the ids one behind the other.

Defined cases: a null text has no ids; repeated rows are encoded as often as they occur; a null ``doc_id``
is kept; other columns are left out; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.batches import text_slices

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
SURE_BOUNDARY = regex.compile(r"\p{L}\P{L}|\p{N}\P{N}|\S\s")

CHUNK = 1 << 18  # characters
OVERLAP = 1 << 10
MOST_PIECES = 1 << 19
LONGEST_PIECE = 64


class Pieces(dict):
    """Ids of pieces, as little-endian unsigned 32-bit integers; short pieces are encoded once."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoding.encode_ordinary(piece)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST_PIECE and len(self) < MOST_PIECES:
            self[piece] = packed
        return packed


@functools.lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    """One table for each worker process and rank file."""
    return Pieces(path)


def unpacked(ids: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(ids) // 4}I", ids)


def chunks(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Overlapping chunks of ``text``, with the characters that each shares with the one before and behind it."""
    start = shared = 0
    while start + size < len(text):
        following = start + size
        sure = SURE_BOUNDARY.search(text, following)
        if not sure:
            break
        end = min(len(text), max(following + OVERLAP, sure.end()))
        yield text[start:end], shared, end - following
        start, shared = following, end - following
    yield text[start:], shared, 0


def boundaries(pieces: list[str], ids: list[bytes], first: int, last: int) -> tuple[list[int], list[int]]:
    """Where pieces begin between ``first`` and ``last``, counted from ``first``, and the bytes of ids before each."""
    places = zip(accumulate(map(len, pieces), initial=0), accumulate(map(len, ids), initial=0))
    found = [(place - first, before) for place, before in places if first <= place < last]
    return [place for place, _ in found], [before for _, before in found]


def stitched(parts: list[dict]) -> bytes:
    """The ids of a text from those of its chunks in order."""
    out, begin = [], 0
    for part, following in zip(parts, parts[1:]):
        heads = dict(zip(following["head"], following["head_before"]))
        end, begin_next = next((b, heads[p]) for p, b in zip(part["tail"], part["tail_before"]) if p in heads)
        out.append(part["ids"][begin:end])
        begin = begin_next
    return b"".join([*out, parts[-1]["ids"][begin:]])


_PART = "chunk int, ids binary, head array<int>, head_before array<int>, tail array<int>, tail_before array<int>"


def encode(docs: DataFrame, ranks: str, chunk_size: int = CHUNK) -> DataFrame:
    """``(doc_id, ids)`` of every whole text of ``docs``; ``ids`` are little-endian unsigned 32-bit integers."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces_of(ranks)
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            ids = [b"".join(map(known.__getitem__, SPLIT.findall(text or ""))) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for row in batch.to_pylist():
                for number, (chunk, before, behind) in enumerate(chunks(row["text"], chunk_size)):
                    part = {**row, "chunk": number, "text": chunk, "before": before, "behind": behind}
                    yield pa.RecordBatch.from_pylist([part], schema=cut_fields)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces_of(ranks)
        for batch in text_slices(batches):
            for row in batch.to_pylist():
                text, before, behind = row.pop("text"), row.pop("before"), row.pop("behind")
                pieces = SPLIT.findall(text)
                ids = [known[piece] for piece in pieces]
                row["head"], row["head_before"] = boundaries(pieces, ids, 0, before)
                row["tail"], row["tail_before"] = boundaries(pieces, ids, len(text) - behind, len(text))
                yield pa.RecordBatch.from_pylist([{**row, "ids": b"".join(ids)}], schema=part_fields)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                again = [stitched(row["parts"])] * row["copies"]
                yield pa.RecordBatch.from_pydict({"doc_id": [row["doc_id"]] * len(again), "ids": again}, schema=fields)

    numbers = pa.list_(pa.int32())
    key = [("doc_id", pa.int64()), ("text_key", pa.string())]
    fields = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
    cut_fields = pa.schema([*key, *((c, pa.int32()) for c in ("chunk", "before", "behind")), ("text", pa.string())])
    part_fields = pa.schema(
        [*key, ("chunk", pa.int32()), ("ids", pa.binary())]
        + [(name, numbers) for name in ("head", "head_before", "tail", "tail_before")]
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    long = F.coalesce(F.length("text") > chunk_size, F.lit(False))
    short = texts.where(~long).mapInArrow(whole, "doc_id long, ids binary")

    # Long texts are told apart by id and digest, so that a repeated task finds the same parts.
    keyed = texts.where(long).select("doc_id", F.sha2("text", 256).alias("text_key"), "text")
    dealt = keyed.mapInArrow(cut, "doc_id long, text_key string, chunk int, before int, behind int, text string")
    encoded = dealt.repartition("doc_id", "text_key", "chunk").mapInArrow(parts, f"doc_id long, text_key string, {_PART}")
    columns = [c.split()[0] for c in _PART.split(", ")]
    once = encoded.groupBy("doc_id", "text_key", "chunk").agg(
        F.first(F.struct(*columns)).alias("part"), F.count(F.lit(1)).cast("int").alias("copies")
    )
    whole_texts = once.groupBy("doc_id", "text_key").agg(
        F.max("copies").alias("copies"), F.sort_array(F.collect_list("part")).alias("parts")
    )
    return short.union(whole_texts.drop("text_key").mapInArrow(join, "doc_id long, ids binary"))


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the bytes that each row's ids stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = pieces_of(ranks).bytes_of.__getitem__
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                texts = [b"".join(map(bytes_of, unpacked(ids))) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, decoded binary")


def digests(decoded: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``, to compare encodings without their ids.

    ``ids_sha256`` is taken of the decimal ids, joined by commas.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            digest = [hashlib.sha256(",".join(map(str, unpacked(i.as_py()))).encode()).hexdigest() for i in ids]
            size = pa.array([len(i.as_buffer()) // 4 for i in ids], pa.int64())
            columns = [batch.column("doc_id"), size, pa.array(digest, pa.string()), batch.column("decoded_sha256")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    hashed = decoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
    return hashed.mapInArrow(listed, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
