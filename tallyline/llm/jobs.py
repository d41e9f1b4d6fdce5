"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)`` and returns its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    byte_pairs,
    decontaminate,
    language,
    merkle,
    mixing,
    quality,
    repeats,
    sharding,
    simhash,
    token_store,
)
from tallyline.llm.tokens import tokenizer_file
from tallyline.session import fresh_dir

SHARDS = 24


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules, and whether it is kept."""
    docs = documents(spark, tables_dir)
    toxic = quality.toxic_words(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    base_failed = ~quality.passes("base")
    return quality.ledger(docs.select("doc_id", "text"), toxic).select(
        "doc_id",
        *quality.MEASUREMENTS,
        "failed",
        base_failed.alias("base_failed"),
        (~base_failed & quality.passes("prose-4")).alias("kept"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as compressed token ids, reads them back, and digests each document."""
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(documents(spark, tables_dir), path, tokenizer_file())
    return token_store.digests(token_store.read_tokens(spark, path))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words each document gives to a mix of all sources by their weights."""
    shares = mixing.shares(documents(spark, tables_dir), mixing.letter_share())
    return shares.withColumn("row", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int")))).select(
        "doc_id",
        "size",
        "source_size",
        F.col("target").cast("double"),
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order over shards of equal row counts."""
    placed = sharding.shuffle_to_shards(documents(spark, tables_dir), "doc_id", SHARDS)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return placed.select(
        "doc_id",
        (F.length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    return decontaminate.leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, those removed as repeats of earlier documents, and a digest of the rest."""
    kept = repeats.without_repeats(repeats.repeated_passages(documents(spark, tables_dir)))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the labels is never learned from."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    bags, labels = language.labelled_sample(docs.where(~held_out))
    model = language.train(bags, labels) if bags else None
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by a multilingual rank file and decoded again, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_pairs.digests(byte_pairs.decode(byte_pairs.encode(documents(spark, tables_dir), ranks), ranks))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof of membership, tried on a third of the documents with a changed text."""
    text = F.col("text")
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf, changed = (merkle.row_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars")), t) for t in (text, lowered))
    leaves = documents(spark, tables_dir).select(
        "doc_id", F.col("lang").alias("group"), leaf.alias("leaf"), F.when(tampered, changed).alias("claimed")
    )
    proofs = merkle.prove(leaves).withColumn("folded_root", merkle.fold(F.coalesce("claimed", "leaf"), F.col("steps")))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.steps_hash(F.col("steps")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
