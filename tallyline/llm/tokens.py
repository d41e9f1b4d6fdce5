"""Texts to token ids with a public byte-level tokenizer, encoding each distinct piece once.

Byte-level BPE first splits a text by a fixed pattern and never merges across the splits. Some of
them can be told from neighbouring bytes alone: a text may be cut before a space that begins a word,
behind an ASCII letter that ends one, and behind a single line feed. All cuts of many texts are found
at once, and each piece is looked up by a 64-bit hash in a table of pieces already encoded; only new
pieces reach the tokenizer. Names of added tokens, such as an end mark, are pieces of their own, and the
text on either side is cut like a text by itself. A full table keeps what it has, and is emptied once as many further pieces
were met; that changes the speed only.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np

from tallyline.llm.batches import hash_spans

TABLE_BITS = 21
MAX_PIECES = 3 << (TABLE_BITS - 2)
MAX_IDS = 1 << 23

# Byte-level vocabularies write a printable byte as itself and the others as signs from U+0100 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTED)}

_BYTES = np.arange(256)
LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
PRINTED_ASCII = (_BYTES > 32) & (_BYTES < 127)
# First bytes of characters that are surely no white space.
SOLID = PRINTED_ASCII | ((_BYTES >= 0xC3) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3]))

def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of all pieces of the texts that ``offsets`` marks in ``data``."""
    cut = np.zeros(len(data), dtype=bool)
    space = data[:-1] == 32
    cut[:-1] = space & SOLID[data[1:]]
    cut[offsets[1:][offsets[1:] > 0] - 1] = False  # a text's last space has no word behind it
    cut[1:] |= LETTER[data[:-1]] & (data[1:] < 128) & ~LETTER[data[1:]]
    cut[2:] |= PRINTED_ASCII[data[:-2]] & (data[1:-1] == 10) & SOLID[data[2:]]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


class PieceIds:
    """The tokenizer of one file, with the table of pieces it has encoded.

    With ``names_as_text``, the names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, names_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = names_as_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        names = sorted((t.content.encode() for t in added if not (names_as_text and t.special)), key=len, reverse=True)
        self.names = re.compile(b"|".join(map(re.escape, names))) if names else None
        self.model = self.tokenizer.model
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << TABLE_BITS, dtype=np.uint64)
        self.entry = np.zeros(1 << TABLE_BITS, dtype=np.int32)
        self.first = np.zeros(1 << TABLE_BITS, dtype=np.int32)  # where each piece's ids begin in the pool
        self.pool = np.zeros(1 << 20, dtype=np.uint32)
        self.count = self.passed = 0

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text or piece."""
        word = text[1:] if text[:1] == " " else text
        if word.isalpha():  # letters only: one piece, which the model takes byte by byte
            ids = [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(BYTE_SIGNS))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place in the table: its own, or the free one where it belongs."""
        slot = (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        held = self.keys[slot]
        open_ = np.flatnonzero((held != keys) & (held != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << TABLE_BITS) - 1)
            held = self.keys[slot[open_]]
            open_ = open_[(held != keys[open_]) & (held != 0)]
        return slot

    def add(self, texts: list[bytes]) -> None:
        """Encodes pieces and puts their ids behind those of the table's own pieces."""
        ids = [self.encode(text.decode()) for text in texts]
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        used = int(self.first[self.count])
        while used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[used : used + len(flat)] = flat
        if self.count + len(ids) >= len(self.first):
            self.first = np.concatenate([self.first, np.zeros(len(ids) + 1, dtype=np.int32)])
        self.first[self.count + 1 : self.count + 1 + len(ids)] = used + np.cumsum([len(i) // 4 for i in ids])

    def keep(self, keys: np.ndarray) -> None:
        """Enters the pieces just added."""
        numbers = np.arange(self.count, self.count + len(keys))
        self.count += len(keys)
        while len(keys):  # keys that want the same free place take turns
            slot = self.slots(keys)
            _, one = np.unique(slot, return_index=True)
            self.keys[slot[one]], self.entry[slot[one]] = keys[one], numbers[one]
            keys, numbers = np.delete(keys, one), np.delete(numbers, one)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of all pieces, with each name of an added token as one piece."""
        spans = [m.span() for m in self.names.finditer(data)] if self.names else []
        if not spans:
            return cut_pieces(data, offsets)
        begin, end = np.array(spans, dtype=offsets.dtype).T
        inside = np.searchsorted(offsets, begin, "right") == np.searchsorted(offsets, end, "left")
        begin, end = begin[inside], end[inside]  # not across two texts
        starts = cut_pieces(data, np.sort(np.concatenate([offsets, begin, end])))
        name = np.searchsorted(begin, starts, "left") - 1  # the last name that begins before the start
        return starts[(name < 0) | (starts >= np.append(end, 0)[name])]

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets) - 1, dtype=np.int64)
        starts = self.cut(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = hash_spans(data, starts, ends) | np.uint64(1)
        if self.passed > MAX_PIECES:
            self.clear()
        slot = self.slots(keys)
        entry = self.entry[slot]
        new = np.flatnonzero(self.keys[slot] == 0)
        if len(new):
            fresh, at, number = np.unique(keys[new], return_index=True, return_inverse=True)
            raw, which = data.tobytes(), new[at]
            self.add([raw[a:b] for a, b in zip(starts[which].tolist(), ends[which].tolist())])
            entry[new] = self.count + number
            if self.count + len(fresh) <= MAX_PIECES and self.first[self.count] < MAX_IDS:
                self.keep(fresh)
            else:
                self.passed += len(fresh)
        first = self.first[entry]
        sizes = self.first[entry + 1] - first
        bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ids = self.pool[np.repeat(first - bounds[:-1], sizes) + np.arange(bounds[-1])]
        return ids, np.diff(bounds[np.searchsorted(starts, offsets)])


@functools.lru_cache(maxsize=2)
def piece_ids(path: str, names_as_text: bool = False) -> PieceIds:
    """One table for each worker process, tokenizer file and reading of special names."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceIds(path, names_as_text)


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
