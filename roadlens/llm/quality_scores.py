"""Quality scores of documents by kernel ridge regression on text statistics.

Random Fourier features stand in for a Gaussian kernel, so the fit needs only the sums of their products, which every
partition adds up for itself. Isotonic regression turns the ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.text_statistics import NAMES, text_statistics
from roadlens.llm.training_rows import bounded_sample, held_out
from roadlens.session import stored

# Partitions whose sums reach the driver, each of (features + 1) squared numbers.
SUMMED_PARTITIONS = 8


def statistics(text: Column) -> Column:
    """``text_statistics`` of a text column; null texts count as empty."""

    @F.pandas_udf("array<double>")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(x or "") for x in texts], dtype=object)

    return computed(text)


@dataclass
class FourierFeatures:
    """Cosine features whose products approximate a Gaussian kernel of the scaled statistics."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray

    @staticmethod
    def draw(mean: np.ndarray, deviation: np.ndarray, count: int, width: float, seed: int = 13) -> FourierFeatures:
        """``count`` random features for a kernel of the given width, in standard deviations."""
        rng = np.random.default_rng(seed)
        return FourierFeatures(mean, np.where(deviation > 1e-9, deviation, 1.0),
                               rng.normal(0, 1 / width, (len(mean), count)), rng.uniform(0, 2 * np.pi, count))

    def __call__(self, values: pd.Series) -> np.ndarray:
        scaled = (np.stack(values.to_numpy()) - self.mean) / self.scale
        waves = np.cos(scaled @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.hstack([waves, np.ones((len(waves), 1))])


@dataclass
class QualityModel:
    """Ridge weights over Fourier features, and the steps of the calibration."""

    features: FourierFeatures
    weights: np.ndarray
    raw_steps: np.ndarray
    probabilities: np.ndarray

    def raw(self, values: Column) -> Column:
        """Uncalibrated score of a column of statistics."""
        features, weights = self.features, self.weights

        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            return pd.Series(features(rows) @ weights if len(rows) else [], dtype=float)

        return score(values)

    def score(self, values: Column) -> Column:
        """Probability that a text with these statistics is of good quality."""
        features, weights, steps, chances = self.features, self.weights, self.raw_steps, self.probabilities

        @F.pandas_udf("double")
        def score(rows: pd.Series) -> pd.Series:
            return pd.Series(np.interp(features(rows) @ weights, steps, chances) if len(rows) else [], dtype=float)

        return score(values)


def train(examples: DataFrame, most_rows: int = 100_000, features: int = 256, width: float = 4.0,
          ridge: float = 1e-4) -> QualityModel | None:
    """Fit on ``doc_id, statistics, quality`` (0 or 1); None if there are no rows.

    At most about ``most_rows`` rows are used, chosen by a hash of the id. A fifth of them calibrates the scores.
    """
    count = examples.count()
    if not count:
        return None
    sample = stored(bounded_sample(examples, count, most_rows, "doc_id").coalesce(SUMMED_PARTITIONS), "examples")
    moments = sample.agg(*[f(F.col("statistics")[i]) for f in (F.mean, F.stddev_pop) for i in range(len(NAMES))])
    mean, deviation = np.array(moments.first(), float).reshape(2, -1)
    basis = FourierFeatures.draw(mean, deviation, features, width)
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    fitting = sample.filter(~calibrating)
    if fitting.isEmpty():
        fitting = sample

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            waves = basis(batch["statistics"])
            total += waves.T @ np.hstack([waves, batch[["quality"]].to_numpy(float)])
        yield pd.DataFrame({"total": [total.ravel()]})

    totals = fitting.select("statistics", "quality").mapInPandas(sums, "total array<double>").toPandas()["total"]
    total = np.sum(np.stack(totals.to_numpy()), axis=0).reshape(features + 1, features + 2)
    weights = np.linalg.solve(total[:, :-1] + ridge * total[-1, -2] * np.eye(features + 1), total[:, -1])
    model = QualityModel(basis, weights, np.zeros(1), np.zeros(1))
    scored = sample.filter(calibrating)
    scored = (sample if scored.isEmpty() else scored).select(
        model.raw(F.col("statistics")).alias("raw"), F.col("quality").cast("double").alias("quality"))
    steps = IsotonicRegression(featuresCol="raw", labelCol="quality").fit(scored)
    model.raw_steps, model.probabilities = steps.boundaries.toArray(), steps.predictions.toArray()
    return model


def labelled(values: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``doc_id, statistics`` with their quality label, without held-out documents.

    An id with several labels counts as good if most of them say so.
    """
    votes = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.round(F.avg("quality")).cast("int").alias("quality"))
    return values.select("doc_id", "statistics").join(votes, "doc_id")


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of the documents that are not held out.

    Without any label to learn from, every score is 0.5.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    values = stored(documents.select("doc_id", statistics(F.col("text")).alias("statistics")), "text-statistics")
    model = train(labelled(values, spark.read.parquet(f"{source_dir}/labels.parquet")))
    score = model.score(F.col("statistics")) if model else F.lit(0.5)
    return values.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
