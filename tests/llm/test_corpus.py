"""Corpus operators on small tables, against direct computations. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyline.llm import (
    decontaminate,
    jobs,
    language,
    mixing,
    preferences,
    quality,
    range_coder,
    repeats,
    sharding,
    simhash,
    token_scan,
    token_store,
)
from tallyline.llm.tokens import piece_ids, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, size long, spans string"
ODD = ["", " ", None, "one", "é " * 3, "a  b\n\n c\td", "x" * 300_000, "“Hm” — 3.5 it's\r\n", "# % #", "ab " * 20_000]


def texts(seed=0, count=60):
    """Word salad with exact copies, near copies, shared passages and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(1, 8))) for _ in range(400)]
    salad = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(count)]
    passage = " ".join(rng.choices(words, k=70))
    shared = [f"{t}\n{passage} {rng.choice(words)}" for t in salad[:15]]
    near = [salad[-1] + f" {w}" for w in words[:12]]
    return [*salad, *shared, *near, *salad[:10], *ODD, *ODD[:3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, ("en", None)[n % 2], (None, "a", "b", "c")[n % 4], n, "clash") for n, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def by_id(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def tables():
    """The smallest folder of given tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_fingerprints_and_groups(docs, by_id):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [words] if len(words) < 4 else [words[i : i + 4] for i in range(len(words) - 3)]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {n: fingerprint(t) for n, t in by_id.items()}
    group = {n: n for n in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed, group[a] = changed or low < group[a], min(low, group[a])
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fp % (1 << 64), r.component_id) for r in found} == {(n, prints[n], group[n]) for n in prints}
    kept = simhash.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*group.values()})


def test_one_document_of_each_group_with_odd_ids(spark):
    one, two, three = ("a b c d e f", "g h i j k l m", "n o p q r s t u")
    rows = spark.createDataFrame([(1, one), (1, two), (None, three), (None, three), (None, one), (2, two)], "doc_id long, text string")
    assert {tuple(r) for r in simhash.without_near_duplicates(rows).collect()} == {(1, one), (1, two), (None, three)}
    assert simhash.without_near_duplicates(rows).count() == 3


def test_groups_within_a_wider_radius(spark):
    words = [f"word{n}" for n in range(120)]
    base = " ".join(words)
    changed = (" ".join([*words[:n], "other", *words[n + 1 :]]) for n in range(120))
    far = lambda t: (simhash.fingerprint(t.encode()) ^ simhash.fingerprint(base.encode())) % (1 << 64)
    other = next(t for t in changed if 4 < far(t).bit_count() <= 7)
    rows = spark.createDataFrame([(1, base), (2, other)], "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicates(rows, radius=7).collect()} == {1}
    assert {r.component_id for r in simhash.near_duplicates(rows).collect()} == {1, 2}


def test_tree_search_finds_all_links_in_a_dense_group():
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(0, 64, (500, 5)).astype(np.uint64)
    prints = np.unique(np.concatenate([np.bitwise_xor.reduce(flips, axis=1), rng.integers(0, 1 << 60, 300).astype(np.uint64)]))
    label = simhash.tree_groups(prints, np.zeros(len(prints), dtype=np.int64), 4)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    expected = np.arange(len(prints))
    while True:
        low = np.where(near, expected[None], len(prints)).min(axis=1)
        if (low == expected).all():
            break
        expected = low
    assert (label == expected).all()


@pytest.mark.parametrize("agreeing", [3, 5])
def test_links_by_more_pieces(spark, agreeing):
    rng = random.Random(agreeing)
    prints = [rng.getrandbits(63) for _ in range(40)]
    prints += [p ^ sum({1 << rng.randrange(63) for _ in range(n % 7)}) for n, p in enumerate(prints)]
    rows = spark.createDataFrame([(p,) for p in {*prints}], "fp long")
    group = {p: p for p in prints}
    for link in simhash.links(rows, 4, agreeing).collect():
        old, new = group[link.src], group[link.dst]
        group = {p: new if g == old else g for p, g in group.items()}
    near = {(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4}
    assert all((group[a] == group[b]) == ((a, b) in near) for a in prints for b in prints)


def test_pieces_grow_with_the_corpus():
    assert [simhash.agreeing_pieces(10**n, 4) for n in (0, 6, 9, 11)] == [2, 2, 3, 4]


def test_quality_measurements(docs, by_id):
    for row in quality.ledger(docs).collect():
        text = by_id[row.doc_id] or ""
        words = text.encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.word_chars == len(b"".join(words).decode())
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert bool(row.failed & 3) == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert row.spans == "clash"


def test_quality_ablation(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (3,), (2,)], "failed long")
    found = {r.rule: (r.failing, r.only_failing) for r in quality.ablation(rows, "base").collect()}
    assert found == {"few_words": (3, 1), "repeated_windows": (3, 1)}


def test_toxic_words_of_every_language(spark):
    # Made-up words stand for insults: "grobnix" and "vilmot" occur in toxic texts only.
    plain = {"de": "der Tag war lang und das Haus am See blieb still", "fr": "la maison du lac est restée calme tout le jour"}
    bad = {"de": "Grobnix, grobnix!", "fr": "Vilmot (vilmot)"}
    rows = [(lang, f"{plain[lang]} {bad[lang] if n < 4 else n}", int(n < 4)) for lang in plain for n in range(12)]
    rows += [("it", "il giorno era lungo e la casa sul lago era quieta", 1)] * 4
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string, toxic int")
    words = quality.toxic_words(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert words == ["grobnix", "vilmot"]
    judged = quality.ledger(docs, words).select("lang", "toxic", quality.passes("prose-4").alias("kept")).collect()
    assert all(r.kept == (r.toxic == 0 or r.lang == "it") for r in judged)
    assert quality.ledger(docs).where(quality.passes("prose-4")).count() == docs.count()
    far = [F.col("doc_id") * 10**14 + 7]
    assert quality.toxic_words(docs.withColumn("doc_id", *far), docs.select(far[0].alias("doc_id"), "toxic")) == words


def test_quality_keeps_columns_of_any_name(spark):
    names = ["text", "lines", "windows", "repeats", "given", "t", "w"]
    docs = spark.createDataFrame([("a b", *names[1:])], names)
    (row,) = quality.ledger(docs).collect()
    assert [row[c] for c in names[1:]] == names[1:] and row.n_words == 2


def test_language_of_unseen_texts():
    rng = random.Random(5)
    ends = {"xx": "ka lo mi".split(), "yy": "sch ung est".split(), "zz": "éa ôt ñu".split()}
    made = [(k, " ".join("".join(rng.choices(v, k=3)) for _ in range(30))) for k, v in ends.items() for _ in range(40)]
    rng.shuffle(made)
    model = language.train([language.subword_shares(t.encode()) for _, t in made[:90]], [k for k, _ in made[:90]])
    raw = [t.encode() for _, t in made[90:]]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    best, score = model.predict(data, np.cumsum([0, *map(len, raw)]))
    assert [model.languages[b] for b in best] == [k for k, _ in made[90:]] and (score > 0.5).all()


def test_language_of_odd_texts(docs, by_id):
    model = language.train([language.subword_shares(t) for t in (b"abc def", b"xyz uvw")] * 10, ["a", "x"] * 10)
    for m in (model, None):
        for row in language.identify(docs, m).collect():
            letters = any(c.isalpha() for c in by_id[row.doc_id] or "")
            assert (row.lang_pred != "und") == (letters and m is not None) and 0 <= row.score <= 1


def test_scores_equal_plain_averages():
    rng = random.Random(8)
    known = ["alpha beta", "gamma delta", "épsilon zêta"] * 5
    model = language.train([language.subword_shares(t.encode()) for t in known], ["a", "b", "c"] * 5)
    tried = ["", "ab", "abc", "É1 x-yz", *("".join(rng.choices("abé -Z9", k=rng.randint(1, 90))) for _ in range(40))]
    raw = [t.encode() for t in tried]
    found = model.logits(np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum([0, *map(len, raw)]))
    for text, logits in zip(raw, found):
        plain = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in text)
        total, count = np.zeros(3), 0
        for size, factor in ((3, 2654435761), (4, 2246822519)):
            for k in range(len(plain) - size + 1):
                bucket = int.from_bytes(plain[k : k + size], "little") * factor % (1 << 32) >> 32 - language.BUCKET_BITS
                total += model.scores[bucket + (size - 3 << language.BUCKET_BITS)]
                count += 1
        assert logits == pytest.approx(total / max(count, 1) + model.bias, abs=1e-5)


def test_subwords_across_slices(monkeypatch):
    text = "Whole texts, é and ü, are counted in slices.".encode()
    whole = language.subword_shares(text)
    monkeypatch.setattr(language, "SLICE_BYTES", 5)
    for a, b in zip(whole, language.subword_shares(text)):
        assert (a == b).all()


def test_languages_of_documents_never_learned_from(spark):
    # The smallest folder has only 160 texts to learn from, with which a tenth of the predictions is wrong.
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    given = {r.doc_id: r for r in jobs.documents(spark, tables).collect()}
    found = jobs.document_languages(spark, tables).collect()
    assert sorted(r.doc_id for r in found) == sorted(given)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    tried = [r for r in found if r.held_out and given[r.doc_id].lang and len((given[r.doc_id].text or "").split()) >= 20]
    assert np.mean([r.lang_pred == given[r.doc_id].lang for r in tried]) > 0.95


def test_kept_words_of_documents(spark, tables):
    windows, expected = set(), {}
    for row in sorted(jobs.documents(spark, tables).collect(), key=lambda r: r.doc_id):
        words = re.findall("[^\\x20\\x09-\\x0D]+", row.text or "")
        own = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + n for k, window in enumerate(own) if window in windows for n in range(50)}
        windows.update(own)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[row.doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: tuple(r[1:4]) for r in jobs.repeated_passages(spark, tables).collect()} == expected


def test_preference_pairs_equal_a_plain_comparison(spark):
    # Made-up chat turns: conversations that part at random places, or have turns on one side only.
    rng = random.Random(6)
    sides = []
    for _ in range(2):
        turns = {(p, t): (rng.choice(["user", "assistant", None]), rng.choice(["a", "b c", None])) for p in range(60) for t in range(rng.randint(0, 5))}
        sides.append(turns)
    for key in [k for k in sides[0] if k[0] % 3 and k[1] < 3]:
        sides[1][key] = sides[0][key]
    tables = [spark.createDataFrame([(*k, *v) for k, v in side.items()], "pair_id long, turn int, role string, text string") for side in sides]
    found = {r.pair_id: r for r in preferences.preference_pairs(*tables).collect()}
    assert set(found) == {p for side in sides for p, _ in side}
    for pair, row in found.items():
        chosen, rejected = ([said for (p, _), said in sorted(side.items(), key=lambda s: s[0]) if p == pair] for side in sides)
        shared = 0
        while shared < min(len(chosen), len(rejected)) and chosen[shared] == rejected[shared]:
            shared += 1
        opening, body = (lambda said: f"<|im_start|>{said[0] or ''}\n"), (lambda said: f"{said[1] or ''}<|im_end|>\n")
        assert row.prompt == "".join(opening(said) + body(said) for said in chosen[:shared])
        for side, pieces in ((chosen, row.chosen), (rejected, row.rejected)):
            expected = [piece for said in side[shared:] for piece in ((opening(said), False), (body(said), said[0] == "assistant"))]
            assert [tuple(p) for p in pieces] == expected


def test_preference_pairs(spark):
    kind = "pair_id long, turn int, role string, text string"
    asked = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "2+2?")]
    chosen = spark.createDataFrame([*asked, asked[0], (1, 3, "assistant", "4"), (2, 0, "user", None), (None, 1, "user", "x")], kind)
    rejected = spark.createDataFrame([*asked, (1, 3, "assistant", "5"), (2, 0, "user", None)], kind)
    one, two = preferences.preference_pairs(chosen, rejected).orderBy("pair_id").collect()
    assert one.prompt == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for _, _, r, t in asked)
    assert [tuple(p) for p in one.chosen] == [("<|im_start|>assistant\n", False), ("4<|im_end|>\n", True)]
    assert [tuple(p) for p in one.rejected] == [("<|im_start|>assistant\n", False), ("5<|im_end|>\n", True)]
    assert two.prompt == "<|im_start|>user\n<|im_end|>\n" and two.chosen == two.rejected == []
    assert preferences.preference_pairs(chosen.limit(0), rejected.limit(0)).count() == 0


def test_odd_turns_lose_no_message(spark):
    # Made-up chat turns: one number for two messages, a null beside a text, and no number.
    said = [(1, 0, "user", "Hi"), (1, 0, "user", None), (1, 0, "user", "Hey"), (1, None, "user", "Bye"), (1, 1, "assistant", "Yes")]
    turns = spark.createDataFrame([*said, said[0]], "pair_id long, turn int, role string, text string")
    (pair,) = preferences.preference_pairs(turns, turns).collect()
    assert [p.split("\n")[1] for p in pair.prompt.split("<|im_start|>")[1:]] == [f"{t}<|im_end|>" for t in ("", "Hey", "Hi", "Yes", "Bye")]
    (pair,) = preferences.preference_pairs(turns, turns.where("turn is not null")).collect()
    assert [p.text for p in pair.chosen] == ["<|im_start|>user\n", "Bye<|im_end|>\n"] and pair.rejected == []


def test_leaks_with_and_without_edits(spark, docs):
    item = "The quick brown fox jumps over the lazy dog, while seven wizards brew a very odd potion at dawn."
    changed = item.replace("quick", "quack").replace("odd", "old")
    held = [f"Before. {item.upper()} After.", changed, item[: len(item) // 2], "nothing", None, changed.replace("wizards", "sorcerers")]
    rows = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")
    tests = spark.createDataFrame([(7, item), (8, None), (9, "...")], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.leaks(rows, tests).collect()} == {(0, 7, 0), (1, 7, 2)}
    assert sorted(r.doc_id for r in decontaminate.without_leaks(rows, tests).collect()) == [2, 3, 4, 5]
    assert decontaminate.without_leaks(docs, tests.limit(0)).count() == docs.count()
    # Without an id, or with the id of a leaking row, each row is judged by its own text.
    again = spark.createDataFrame([(None, item), (None, "clean"), (1, "clean"), (1, changed), (2, "x" * 300_000)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text[:5]) for r in decontaminate.without_leaks(again, tests).collect()) == [(0, "clean"), (1, "clean"), (2, "xxxxx")]


@pytest.mark.parametrize("group_windows", [repeats.GROUP_WINDOWS, 200])
def test_repeated_passages(docs, by_id, monkeypatch, group_windows):
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", group_windows)
    words = {n: (t or "").encode().split() for n, t in by_id.items()}
    first = {}
    for n in sorted(words):
        for i in range(len(words[n]) - 49):
            first.setdefault(hashlib.md5(b" ".join(words[n][i : i + 50])).digest(), n)
    for row in repeats.without_repeats(repeats.repeated_passages(docs)).collect():
        own = words[row.doc_id]
        stays = np.ones(len(own), dtype=bool)
        for i in range(len(own) - 49):
            if first[hashlib.md5(b" ".join(own[i : i + 50])).digest()] < row.doc_id:
                stays[i : i + 50] = False
        assert (row.n_words, row.n_removed) == (len(own), int((~stays).sum()))
        assert row.kept == b" ".join(own[i] for i in np.flatnonzero(stays)).decode()


@pytest.mark.parametrize("ids", [[], [5], [0] * 999, range(1000), [1 << 20] * 5 + [1, 2, 3] * 5000])
def test_coder_round_trip_and_damage(ids):
    ids = np.array(ids, dtype="<u4")
    block = range_coder.encode(ids)
    assert (range_coder.decode(block) == ids).all()
    if len(ids):
        damaged = bytearray(block)
        damaged[len(block) // 2 if len(block) > 24 else 12] ^= 0x55
        with pytest.raises(ValueError):
            range_coder.decode(bytes(damaged))


@pytest.mark.parametrize("names_as_text", [False, True])
def test_names_of_added_tokens(names_as_text):
    end = "<|endoftext|>"
    held = [end, f"one {end} two", f"a  {end}{end}\n b", "", "half <|endof", "text|> rest", f"x\n{end}\ny ", "plain words"]
    raw = [t.encode() for t in held]
    pieces = piece_ids(tokenizer_file(), names_as_text)
    ids, counts = pieces.texts(np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum([0, *map(len, raw)]))
    expected = [pieces.tokenizer.encode(t, add_special_tokens=False).ids for t in held]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert (expected[0] == [50256]) != names_as_text


def test_stored_tokens(spark, docs, by_id, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 500)
    token_store.write_tokens(docs, f"{scratch}/tokens", tokenizer_file())
    encode, start = piece_ids(tokenizer_file()).tokenizer, 0
    for row in token_store.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = [*encode.encode(by_id[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, bytes(row.ids)) == (start, np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    token_store.write_tokens(docs.limit(0), f"{scratch}/none", tokenizer_file())
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0


def test_mix_meets_targets(spark, docs, by_id):
    rows = mixing.shares(docs, mixing.letter_share()).collect()
    sizes = {n: len((t or "").encode().split()) for n, t in by_id.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    source = {n: (None, "a", "b", "c")[n % 4] for n in by_id}
    weights, total = {"a": 5, "b": 2, "c": 1, None: 5}, sum(sizes.values())
    full = {s: sum(sizes[n] for n in by_id if source[n] == s) for s in weights}
    level, open_, left = 0, dict(weights), total
    while open_:  # pour the words out by weight until no source is above three times its size
        level = left / sum(open_.values())
        above = [s for s, w in open_.items() if level * w > 3 * full[s]]
        if not above:
            break
        left -= sum(3 * full[s] for s in above)
        open_ = {s: w for s, w in open_.items() if s not in above}
    for s, weight in weights.items():
        own = [r for r in rows if source[r.doc_id] == s]
        assert own[0].target == pytest.approx(min(3 * full[s], level * weight)) and own[0].source_size == full[s]
        gap = own[0].target - sum(r["size"] * r.copies for r in own)
        # What is left out is too long for the gap, but for the end of a draw that passed over many.
        out = [r["size"] for r in own if r["size"] and r.copies == own[0].target // max(full[s], 1)]
        assert -1e-6 <= gap and (gap <= min(out, default=1) or len(out) > mixing.PASSED_OVER and gap < 0.05 * own[0].target)
        assert max(r.copies for r in own) <= 3
    odd = docs.union(docs).selectExpr("doc_id", "text", "source", "size as target", "size as source_size", "size", "lang as source_key", "lang as _copy")
    taken = mixing.mixed(odd, F.lit(None))
    assert taken.columns == odd.columns and taken.where("size = target and size = doc_id").count() == taken.count() > 0
    assert mixing.mixed(docs.limit(0), F.lit(1.0)).isEmpty()


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shuffle_to_shards(docs.union(docs), "doc_id", 7).collect()
    places = {}
    for r in rows:
        places.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 2 * docs.count() and len(places) == 7
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.shuffle_to_shards(docs.limit(0), "doc_id", 7).count() == 0
    # Different rows of one key keep their places when the input arrives in another order.
    same = docs.selectExpr("1 as doc_id", "text", "doc_id as part", "lang as bounds")
    runs = [sharding.shuffle_to_shards(same.repartition(n, "part"), "doc_id", 3).collect() for n in (2, 5)]
    assert sorted(map(repr, runs[0])) == sorted(map(repr, runs[1]))


def test_rows_of_the_communication_matrix(spark):
    sizes = np.array([5, 0, 1000, 17, *[3] * 200])
    bounds = {r.part: r.bounds for r in sharding.communication_matrix(spark, sizes, 6, 1).collect()}
    assert [bounds[p][-1] for p in range(len(sizes))] == sizes.tolist()
    columns = np.diff([[0, *bounds[p]] for p in range(len(sizes))], axis=1).sum(axis=0)
    assert columns.max() - columns.min() <= 1 and columns.sum() == sizes.sum()


def test_slots_are_long(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert dict(jobs.shuffled_shards(spark, scratch).dtypes)["slot"] == "bigint"


def test_hypergeometric_draws():
    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert np.mean(draws) == pytest.approx(6, abs=0.15) and np.var(draws) == pytest.approx(3.39, abs=0.35)
    assert abs(sharding.hypergeometric(rng, 10**12, 10**12, 10**11) / 10**11 - 0.5) < 1e-4


def test_documents_of_flat_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_scan, "BLOCK_BYTES", 8)
    files = {"a": [1, 2, 9, 9, 3, 3, 3, 3, 3, 3, 9, 4], "b": [9], "c": [5, 5, 5, 5, 5, 5], "d": []}
    for name, ids in files.items():
        with open(f"{scratch}/{name}.bin", "wb") as out:
            out.write(np.array(ids, dtype="<u2").tobytes())
    found = sorted((r.path[-5], *r[1:]) for r in token_scan.document_tokens(spark, scratch, 9).collect())
    assert found == [
        ("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 6, True), ("a", 3, 11, 1, False),
        ("b", 0, 0, 0, True), ("c", 0, 0, 6, False),
    ]


@pytest.mark.parametrize("width, block", [(2, 6), (4, 64), (2, 1 << 20)])
def test_flat_files_equal_a_plain_split(spark, scratch, monkeypatch, width, block):
    monkeypatch.setattr(token_scan, "BLOCK_BYTES", block)
    rng, expected = random.Random(block), set()
    for name in "abcdef":
        ids = rng.choices([7, 1, 2, 70 * 256 + 7, 7 * 256], k=rng.randint(0, 200))
        with open(f"{scratch}/{name}.bin", "wb") as out:
            out.write(np.array(ids, dtype=f"<u{width}").tobytes())
        start = document = 0
        for place, token in enumerate(ids):
            if token == 7:
                expected.add((name, document, start, place - start, True))
                start, document = place + 1, document + 1
        if start < len(ids):
            expected.add((name, document, start, len(ids) - start, False))
    found = [(r.path[-5], *r[1:]) for r in token_scan.document_tokens(spark, scratch, 7, width).collect()]
    assert len(found) == len(expected) and {*found} == expected


def test_maximal_repeats_of_a_tree(monkeypatch):
    monkeypatch.setattr(repeats, "WINDOW", 3)
    rng = random.Random(4)
    for _ in range(40):
        texts = [rng.choices("abc", k=rng.randint(3, 12)) for _ in range(rng.randint(1, 6))]
        rows = [{"doc_id": n, "print": 0, "start": 0, "windows": len(t) - 2, "words": " ".join(t).encode()} for n, t in enumerate(texts)]
        batch = pa.RecordBatch.from_pylist(rows)
        places = {}
        for n, t in enumerate(texts):
            for i in range(len(t)):
                for end in range(i + 3, len(t) + 1):
                    places.setdefault(tuple(t[i:end]), []).append((n, i))
        expected = set()
        for words, found in places.items():
            before = {texts[n][i - 1] if i else (n, "start") for n, i in found}
            after = {texts[n][i + len(words)] if i + len(words) < len(texts[n]) else (n, "end") for n, i in found}
            if len(before) > 1 and len(after) > 1:
                expected.add((words, tuple(sorted(found))))
        place, row, nodes = repeats.maximal_repeats(batch)
        shift = np.cumsum([0, *(len(t) + 1 for t in texts)])
        got = set()
        for first, last, depth in zip(*(c.tolist() for c in nodes)):
            found = sorted((int(row[k]), int(place[k] - shift[row[k]])) for k in range(first, last + 1))
            n, i = found[0]
            got.add((tuple(texts[n][i : i + depth]), tuple(found)))
        assert got == expected and len(got) == len(nodes[0])


def test_leaks_equal_a_comparison_with_every_place():
    def fewest_edits(item, text):
        row = [0] * (len(text) + 1)  # a match may start anywhere
        for i, char in enumerate(item, 1):
            before, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(before[j - 1] + (char != other), before[j] + 1, row[-1] + 1))
        return min(row)

    rng = random.Random(8)
    hits = 0
    for _ in range(150):
        items = tuple(decontaminate.plain("".join(rng.choices("abc ", k=rng.randint(20, 70)))) for _ in range(2))
        text = list("".join(rng.choices("abc ", k=30)) + items[0] + "".join(rng.choices("abc ", k=30)))
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(len(text))] = rng.choice(["", "x", "ab"])
        text = decontaminate.plain("".join(text))
        expected = {n: fewest_edits(item, text) for n, item in enumerate(items)}
        expected = {n: edits for n, edits in expected.items() if edits <= decontaminate.budget(items[n])}
        assert decontaminate.leaks_in(text, items) == expected
        hits += len(expected)
    assert 0 < hits < 300
