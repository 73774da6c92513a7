"""Language identification by a byte network over fixed-length windows of the whole text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.language_network import ByteNetwork
from roadlens.llm.training_rows import held_out

WINDOW_BYTES = 256
UNDETERMINED = "und"


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each filled with zeros, and the number of windows of each text."""
    counts = np.array([max(1, -(-len(x) // WINDOW_BYTES)) for x in texts])
    filled = b"".join(x.ljust(n * WINDOW_BYTES, b"\0") for x, n in zip(texts, counts))
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW_BYTES), counts


@dataclass
class LanguageModel:
    """A trained network and the names of its classes."""

    network: ByteNetwork
    languages: list[str]

    def predict(self, text: Column) -> Column:
        """``struct<language, score, agreeing>`` of a text column, over all windows of each text.

        The windows' mean log probabilities give the scores, so every part of a text counts alike. ``agreeing`` is the
        share of windows that speak for the language when taken alone. A null text or one without a letter is ``und``
        with score 0.
        """
        network, languages = self.network, np.array(self.languages)

        @F.pandas_udf("language string, score double, agreeing double")
        def language(texts: pd.Series) -> pd.DataFrame:
            names, scores, agreeing = [], [], []
            # A few texts at a time, so that windows never take much more memory than the texts.
            for at in range(0, len(texts), 64):
                windows, counts = byte_windows([x.encode() for x in texts.iloc[at:at + 64]])
                starts = np.cumsum(counts) - counts
                found = network.log_probabilities(windows)
                means = np.add.reduceat(found, starts) / counts[:, None]
                likely = np.exp(means - means.max(axis=1, keepdims=True))
                best = likely.argmax(axis=1)
                names.append(languages[best])
                alike = found.argmax(axis=1) == np.repeat(best, counts)
                agreeing.append(np.add.reduceat(alike.astype(float), starts) / counts)
                scores.append((1 / likely.sum(axis=1)).astype(float))
            return pd.DataFrame({"language": np.concatenate(names) if names else [],
                                 "score": np.concatenate(scores) if scores else [],
                                 "agreeing": np.concatenate(agreeing) if agreeing else []})

        has_letter = F.coalesce(text.rlike("\\p{L}"), F.lit(False))
        none = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"),
                        F.lit(0.0).alias("agreeing"))
        return F.when(has_letter, language(F.coalesce(text, F.lit("")))).otherwise(none)


def train(documents: DataFrame, most_each: int = 1500, windows_each: int = 2, most_rows: int = 100_000,
          least_each: int = 20) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of documents that are not held out.

    Every label is learnt. About ``most_each`` documents of a language are used at most, chosen by a hash, with
    ``windows_each`` windows from random places of each text. With many languages it is fewer, so that they stay about
    ``most_rows`` together, but never less than ``least_each``. None if no document has a label and a letter.
    """
    labelled = documents.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").count()
    each = max(least_each, min(most_each, most_rows // max(1, counts.count())))
    shares = counts.select("lang", (F.lit(float(each)) / F.col("count")).alias("share"))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    place = F.pmod(F.xxhash64("doc_id", "nth"), F.greatest(F.lit(1), F.length("text") - WINDOW_BYTES // 2)) + 1
    # The model holds a class for each label, so their table is small as well, and texts stay where they are.
    rows = labelled.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select(
        "doc_id", "lang", "text", F.explode(F.sequence(F.lit(1), F.lit(windows_each))).alias("nth")).select(
        "doc_id", "nth", "lang", F.substring("text", place.cast("int"), F.lit(WINDOW_BYTES)).alias("part")).filter(
        F.col("part").rlike("\\p{L}")).toPandas().sort_values(["doc_id", "nth", "part"])
    if rows.empty:
        return None
    languages, labels = np.unique(rows["lang"].to_numpy(dtype=str), return_inverse=True)
    windows = byte_windows([x.encode()[:WINDOW_BYTES] for x in rows["part"]])[0]
    return LanguageModel(ByteNetwork(len(languages)).fit(windows, labels), list(map(str, languages)))


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of each document; all ``und`` if there was nothing to learn from."""
    found = model.predict(F.col("text")) if model else F.struct(
        F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return predict_languages(documents, train(documents))
