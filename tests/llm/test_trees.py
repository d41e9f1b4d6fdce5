"""Byte-pair encoding, hash trees and conversation trees against direct computations. All texts are made up."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tallyline.llm import byte_pairs, jobs, merkle, prefix_tree
from tallyline.llm.tokens import tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
SIGNS = ["a", "B", "é", "я", "字", "字字字，", " ", "  ", "\n", "\t\r\n", "'s", "'", "'ll", "7", "½", "!", "...", "😀", " ", "́", "\x1c", "\x00", " "]


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    salad = ["".join(rng.choices(SIGNS, k=rng.randint(1, 400))) for _ in range(150)]
    return [*salad, "", None, "x" * 5000, " " * 5000, "x " * 3000, "字" * 3000 + "。字", "<|endoftext|>", salad[0], salad[0]]


@pytest.mark.parametrize("size", [100, byte_pairs.CHUNK])
def test_encoding_equals_that_of_whole_texts(spark, odd_texts, size):
    rows = [(n % 155, text, "clash", n) for n, text in enumerate(odd_texts)] + [(None, "no id " * 60, "", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, chunk int").repartition(3)
    known = byte_pairs.pieces_of(tokenizer_file(RANKS)).encoding
    encoded = byte_pairs.decode(byte_pairs.encode(docs, tokenizer_file(RANKS), size), tokenizer_file(RANKS))
    found = sorted(((r.doc_id, byte_pairs.unpacked(r.ids), bytes(r.decoded)) for r in encoded.collect()), key=repr)
    expected = [(n, tuple(known.encode_ordinary(text or "")), (text or "").encode()) for n, text, *_ in rows]
    assert found == sorted(expected, key=repr)
    assert byte_pairs.encode(docs.limit(0), tokenizer_file(RANKS)).isEmpty()


def test_digests_of_encodings(spark, odd_texts, scratch):
    rows = list(enumerate(odd_texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    known = byte_pairs.pieces_of(tokenizer_file(RANKS)).encoding
    for r in jobs.encoded_texts(spark, scratch).collect():
        ids = known.encode_ordinary(odd_texts[r.doc_id] or "")
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(odd_texts[r.doc_id] or ""))


def tree(nodes):
    """Root, and each node's siblings level by level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, p in zip(paths, place):
            path.append((nodes[p // 8 * 8 : p], nodes[p + 1 : p // 8 * 8 + 8]))
        nodes, place = [sha(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], [p // 8 for p in place]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 4700, "de": 513, None: 65, "ü": 9, "": 2, **{f"l{n}": 1 for n in range(6)}}])
def test_proofs(spark, scratch, sizes):
    rng, rows = random.Random(1), []
    for lang, n in sizes.items():
        rows += [(len(rows) + k, rng.choice(["a", None]), lang, rng.choice([5, None]), rng.choice([None, "", "Ab é", "ab"])) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.repartition(7, F.rand(1)).write.parquet(f"{scratch}/documents.parquet")
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([sha(*map(value, row)) for row in groups[g]]) for g in names}
    root, last = tree([trees[g][0] for g in names])
    expected = set()
    for g, above in zip(names, last):
        for row, path in zip(groups[g], trees[g][1]):
            claimed = row
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4]:
                claimed = (*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4]))
            node = sha(*map(value, claimed))
            for left, right in path + above:
                node = sha(*left, node, *right)
            proof = sha(*(h for left, right in path + above for h in left + right))
            expected.add((row[0], sha(*map(value, row)), trees[g][0], root, proof, node, node == root))
    found = [tuple(r) for r in jobs.document_proofs(spark, scratch).collect()]
    assert set(found) == expected and len(found) == len(rows)


def test_proofs_of_odd_tables(spark):
    leaves = spark.createDataFrame([(None, "a", sha("x"), None), (1, "a", sha("y"), None), (1, "a", sha("y"), None)], "doc_id long, group string, leaf string, claimed string")
    proofs = merkle.prove(leaves).withColumn("folded", merkle.fold(F.col("leaf"), F.col("steps")))
    assert [r.folded for r in proofs.collect()] == [sha(sha("x"), sha("y"), sha("y"))] * 3
    assert merkle.prove(leaves.limit(0)).isEmpty()


def brute_tree(convs):
    """All nodes of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, own in members.items():
        under = {n: m for n, m in members.items() if n[: len(node)] == node}
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = sum(not any(n[:-1] == leaf for n in under if n) for leaf in under)
        saved = sum((len(m) - 1) * len(n[-1][1].encode().split()) for n, m in under.items() if n)
        ends = sorted(c for c in own if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(own), len(node), parent, len(own), len(children), leaves, saved, sha(",".join(map(str, ends)))))
    return out


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_tree_of_conversations(spark, partitions):
    rng = random.Random(partitions)
    said = [("user", "a b"), ("user", "a  b c"), ("assistant", ""), ("", "x " * 40)]
    convs = {c: rng.choices(said[: rng.randint(1, 4)], k=rng.choice([0, 1, 2, 3, 3, 6])) for c in rng.sample(range(1000), 120)}
    convs |= {c: said[:3] for c in range(2000, 2100)}
    rows = [(c, False, None, None, None) for c in convs]
    rows += [(c, True, n, r or None, t or None) for c, turns in convs.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, present boolean, turn long, role string, text string")
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    found = [tuple(r) for r in prefix_tree.prefix_tree(turns).collect()]
    for key, value in before.items():
        spark.conf.set(key, value)
    expected = brute_tree(convs)
    assert set(found) == expected and len(found) == len(expected)
    assert prefix_tree.prefix_tree(turns.limit(0)).isEmpty()
