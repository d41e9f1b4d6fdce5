"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords, all runs of three and four UTF-8 bytes with
everything but letters read as a space. Embeddings and softmax are trained together by stochastic
gradient descent in NumPy, on the Spark driver, from a bounded sample of labelled texts. The subwords
of whole texts are counted in Spark tasks; the driver gets the counts, whose size has a bound. As
averaging and softmax weights are linear, a trained model is one table with a score for each subword
and language, so predicting is one lookup for each byte, over whole texts.

A part of the sample is kept from training. It sets the temperature, so that a score means how often
such predictions are right, and the score below which a prediction is rejected.

Defined cases: a null text or one without any letter is ``und`` with score 0 and rejected; without
labelled texts everything is ``und``; labels of rows with null text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.batches import SLICE_BYTES, byte_texts, text_slices, utf8

SAMPLE_ROWS = 4000  # labelled texts used at most, shared evenly by the languages
BUCKET_BITS = 15
DIMENSIONS = 16
EPOCHS = 6
RATE = 4.0
REJECTED_SHARE = 0.01  # of right predictions, the share that may be rejected

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[:128][~np.array([chr(b).isalpha() for b in range(128)])] = 32


def subwords(data: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """For three and four bytes: the length, and the bucket of the subword that starts at each byte."""
    padded = np.concatenate([_LOWER[data], np.full(3, 32, dtype=np.uint8)]).astype(np.uint32)
    three = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16
    four = three | padded[3:] << 24
    shift = np.uint32(32 - BUCKET_BITS)
    return [
        (3, (three * np.uint32(2654435761) >> shift).astype(np.int64)),
        (4, (four * np.uint32(2246822519) >> shift).astype(np.int64) + (1 << BUCKET_BITS)),
    ]


def subword_shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that the subwords of a whole text fall into, and the share of each among them."""
    data = np.frombuffer(text, dtype=np.uint8)
    counts = np.zeros(2 << BUCKET_BITS, dtype=np.int64)
    for start in range(0, len(data), SLICE_BYTES):
        part = data[start : start + SLICE_BYTES + 3]
        for size, bucket in subwords(part):
            begun = bucket[: max(0, min(SLICE_BYTES, len(part) - size + 1))]
            counts += np.bincount(begun, minlength=len(counts))
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets] / max(1, counts.sum())


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # by subword bucket and language
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row for each text: the average score of its subwords, plus the bias."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        count = np.zeros(len(offsets) - 1)
        for size, bucket in subwords(data):
            ends = np.maximum(offsets[:-1], offsets[1:] - size + 1)
            full = ends > offsets[:-1]
            bounds = np.stack([offsets[:-1][full], ends[full]], axis=1).ravel()
            if len(bounds):
                for k in range(len(self.languages)):
                    found = np.append(self.scores[:, k][bucket], np.float32(0))
                    total[full, k] += np.add.reduceat(found, bounds, dtype=np.float64)[::2]
            count += ends - offsets[:-1]
        return total / np.maximum(count, 1)[:, None] + self.bias

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and calibrated score of each text's best language."""
        chances = _softmax(self.logits(data, offsets) / self.temperature)
        return chances.argmax(axis=1), chances.max(axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    heights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return heights / heights.sum(axis=-1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 1) -> LanguageModel:
    """Fits a model to the :func:`subword_shares` of texts; every fifth text is kept for calibration."""
    languages = sorted(set(labels))
    truth = np.array([languages.index(label) for label in labels])
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (2 << BUCKET_BITS, DIMENSIONS))
    weight, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(bags))
    held, used = order[::5], np.delete(order, np.s_[::5]) if len(order) > 1 else order
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for n in rng.permutation(used):
            buckets, share = bags[n]
            average = share @ embedding[buckets]
            error = _softmax(average @ weight + bias)
            error[truth[n]] -= 1
            embedding[buckets] -= rate * share[:, None] * (weight @ error)
            weight -= 0.05 * rate * np.outer(average, error)
            bias -= 0.001 * rate * error
    model = LanguageModel(languages, (embedding @ weight).astype(np.float32), bias)
    model.temperature, model.least_score = _calibrate(model, [bags[n] for n in held], truth[held])
    return model


def _calibrate(model: LanguageModel, bags: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray) -> tuple[float, float]:
    """The temperature with the highest likelihood on ``bags``, and the least score to accept."""
    logits = np.stack([share @ model.scores[buckets] for buckets, share in bags]) + model.bias

    def loss(temperature: float) -> float:
        right = _softmax(logits / temperature)[np.arange(len(truth)), truth]
        return -float(np.log(np.maximum(right, 1e-12)).mean())

    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    chances = _softmax(logits / temperature)
    right = chances.argmax(axis=1) == truth
    least = float(np.quantile(chances.max(axis=1)[right], REJECTED_SHARE)) if right.any() else 1.0
    return float(temperature), least


def labelled_sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[str]]:
    """The subwords of at most ``rows`` whole texts of ``docs``, and their ``lang``.

    Each language has the same number of texts if there are enough. Equal rows count once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bags = [subword_shares(text) for text in byte_texts(batch.column("text"))]
            buckets = pa.array([b.astype("<i4").tobytes() for b, _ in bags], pa.binary())
            share = pa.array([s.astype("<f4").tobytes() for _, s in bags], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("lang"), buckets, share], names=["key", "lang", "buckets", "share"]
            )

    known = docs.where("lang is not null and text is not null").select(
        F.xxhash64("doc_id", "lang", "text").alias("key"), F.xxhash64("doc_id").alias("draw"), "lang", "text"
    )
    # Ranking in parts first bounds what the largest language brings to the final ranking.
    in_part, in_all = (Window.partitionBy("lang", *p).orderBy("draw", "key") for p in (["part"], []))
    chosen = (
        known.select("key", "lang", "draw", F.pmod("key", F.lit(64)).alias("part"))
        .distinct()
        .withColumn("turn", F.row_number().over(in_part))
        .where(F.col("turn") <= rows)
        .withColumn("turn", F.row_number().over(in_all))
        .where(F.col("turn") <= rows)
        .orderBy("turn", "draw", "lang", "key")
        .limit(rows)
        .select("key")
    )
    picked = known.join(F.broadcast(chosen), "key").select("key", "lang", "text")
    counted = picked.mapInArrow(count, "key long, lang string, buckets binary, share binary").dropDuplicates(["key"])
    found = sorted(counted.collect(), key=lambda r: r.key)
    return [(np.frombuffer(r.buckets, "<i4"), np.frombuffer(r.share, "<f4")) for r in found], [r.lang for r in found]


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score, accepted)`` for every whole text of ``docs``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = utf8(batch.column("text"))
            letters = np.concatenate([[0], np.cumsum(_LOWER[data] != 32)])
            written = letters[offsets[1:]] > letters[offsets[:-1]]
            # Bytes outside ASCII may be letters or not; only texts without ASCII letters need a look.
            for n in np.flatnonzero(written):
                span = data[offsets[n] : offsets[n + 1]]
                if not ((span | 32 >= 97) & (span | 32 <= 122)).any():
                    written[n] = any(char.isalpha() for char in span.tobytes().decode())
            if model:
                best, score = model.predict(data, offsets)
                names = np.array(model.languages, dtype=object)[best]
            else:
                score, names, written = np.zeros(batch.num_rows), np.full(batch.num_rows, "und", object), written & False
            score = np.where(written, score, 0.0)
            least = model.least_score if model else 1.0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.where(written, names, "und"), type=pa.string()),
                    pa.array(score),
                    pa.array(written & (score >= least)),
                ],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")
