"""Suggest tags for untagged transactions from the tags users already assigned.

A multinomial naive Bayes model (Spark ML) is trained on tagged transactions. Features are the
words of the description (letters only, lower-cased), word pairs, and two context tokens: the
amount's direction and the transaction type. Training is one distributed aggregation of word
counts per tag; prediction is a per-row dot product, so both scale with the ledger.

Rows whose ``transaction_id`` is a multiple of ten are held out from training and scored like
untagged rows, which measures how often a suggestion equals the user's tag.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 10
FEATURES = 1 << 15


def _with_text(entries: DataFrame) -> DataFrame:
    direction = F.when(F.col("amount") < 0, F.lit("zzdirout")).when(F.col("amount") > 0, F.lit("zzdirin")).otherwise(
        F.lit("zzdirzero")
    )
    kind = F.concat(F.lit("zztype"), F.regexp_replace(F.lower(F.coalesce("transaction_type", F.lit(""))), "[^a-z]", ""))
    return entries.withColumn("_text", F.concat_ws(" ", F.col("description"), direction, kind))


def suggest_tags(entries: DataFrame) -> DataFrame:
    """``(transaction_id, holdout, suggested_tag, confidence)`` for untagged and held-out rows."""
    base = _with_text(entries.where(F.col("description").isNotNull()))
    holdout = (F.col("transaction_id") % HOLDOUT_MODULUS) == 0
    tagged = F.col("merchant_tag").isNotNull()
    train = base.where(tagged & ~holdout)
    score = base.where(~tagged | (tagged & holdout)).withColumn("holdout", tagged & holdout)

    indexer = StringIndexer(inputCol="merchant_tag", outputCol="label", handleInvalid="skip")
    tokens = RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^A-Za-z]+", toLowercase=True, minTokenLength=2)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    tf_words = HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=FEATURES)
    tf_pairs = HashingTF(inputCol="_pairs", outputCol="_tf_pairs", numFeatures=FEATURES)
    features = VectorAssembler(inputCols=["_tf_words", "_tf_pairs"], outputCol="features")
    bayes = NaiveBayes(modelType="multinomial", smoothing=0.1, featuresCol="features", labelCol="label")
    model = Pipeline(stages=[indexer, tokens, pairs, tf_words, tf_pairs, features, bayes]).fit(train)

    labels = model.stages[0].labels
    to_tag = IndexToString(inputCol="prediction", outputCol="suggested_tag", labels=labels)
    # Scoring does not need the label column; the indexer stage is skipped by scoring the rest.
    scored = score
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    scored = to_tag.transform(scored)
    return scored.select(
        "transaction_id",
        "holdout",
        "suggested_tag",
        F.array_max(vector_to_array("probability")).cast("double").alias("confidence"),
    )
