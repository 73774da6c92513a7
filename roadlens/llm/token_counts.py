"""Token counts of documents through a stored cache of content digests.

Encoding is the expensive step, and corpora repeat texts within a delivery and from one delivery to the next. Counts
are therefore stored by content digest and tokenizer version. A run encodes only the distinct texts whose digests are
not stored yet, and appends their counts.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.chunk_tokens import chunk_tokens, tokenizer_version
from roadlens.session import scratch_path

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def count_tokens(documents: DataFrame, cache_path: str, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text", limit: int = 1024) -> DataFrame:
    """One row for each document: ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens).

    ``cache_path`` is a Parquet folder that is made on first use. It may serve many tokenizers and any documents. A
    null text counts as an empty one, which has no tokens. The tokenizer must be a byte-level one.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer_path)
    keyed = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    keyed = keyed.withColumn("digest", F.unhex(F.sha2("text", 256)))

    @F.pandas_udf("long")
    def tokens(text: pd.Series) -> pd.Series:
        counts = chunk_tokens(tokenizer_path, True, len)
        return pd.Series([sum(counts(x)) for x in text], dtype="int64")

    misses = keyed.select("digest", "text")
    stored = _stored_counts(spark, cache_path, version)
    if stored is not None:
        misses = misses.join(stored, "digest", "left_anti")
    misses.dropDuplicates(["digest"]).select(
        F.lit(version).alias("tokenizer"), "digest", tokens("text").alias("n_tokens")).write.mode("append").parquet(
        cache_path)
    return keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(
        _stored_counts(spark, cache_path, version), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _stored_counts(spark: SparkSession, cache_path: str, version: str) -> DataFrame | None:
    """Stored counts by digest, or None before the first run. Runs side by side may have stored a digest twice."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return cache.filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, source_dir: str, cache_path: str | None = None) -> DataFrame:
    """Token counts of all documents. Without ``cache_path`` the cache serves this run only."""
    return count_tokens(
        spark.read.parquet(f"{source_dir}/documents.parquet"), cache_path or scratch_path(spark, "token-counts"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
