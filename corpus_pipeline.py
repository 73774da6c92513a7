"""A corpus of documents, made ready for training step by step.

Each stage takes what the one before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import language_id, packing, quality_scores, secret_spans, text_fingerprints
from roadlens.session import stored

# A text that speaks for no language this clearly has none.
LEAST_LANGUAGE_SCORE = 0.3
# At least this share of a text's windows must speak for its language; a few windows are too little to tell a mixture.
LEAST_AGREEING = 0.6
LEAST_BYTES = 4 * language_id.WINDOW_BYTES


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: without any letter, or written in several languages.

    If no label exists to learn from, only null texts and texts without a letter go.
    """
    model = language_id.train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike("\\p{L}"))
    rows = docs.select(F.struct("*").alias("document"), model.predict(F.col("text")).alias("found"))
    known = (F.col("found.language") != language_id.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    whole = (F.col("found.agreeing") >= LEAST_AGREEING) | (F.octet_length("document.text") < LEAST_BYTES)
    return rows.filter(known & whole).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier of bad quality than of good; all stay if no label exists to learn from."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    values = docs.select("doc_id", quality_scores.statistics(F.col("text")).alias("statistics"))
    model = quality_scores.train(quality_scores.labelled(values, labels))
    if model is None:
        return docs
    score = model.score(quality_scores.statistics(F.col("text")))
    return docs.select(F.struct("*").alias("document"), score.alias("score")).filter(F.col("score") >= 0.5).select(
        "document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return text_fingerprints.one_of_each_group(docs, words_each=4, distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of each secret; ``n_chars`` follows the text."""
    clean = docs.withColumn("text", secret_spans.redact(F.col("text"), secret_spans.common_words(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
