"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random, and its hash is the axis that it then lies closest to. Vectors with a small angle
between them mostly share that axis. The rotation is a fast Hadamard transform with random signs, repeated three
times. Each table joins several hashes, and a vector is also filed under its second-best axes, so close vectors that a
border separates still meet. Vectors that meet are compared exactly.

Pairs never become rows. The task that holds a bucket counts the links of each vector and emits one link to the
bucket's group root. A pair that meets in several buckets counts in the first of them only, which both vectors' hashes
tell. A bucket of any size is split into parts, and each pair of parts is one unit of work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.grouping import roots
from roadlens.llm.vectors import comparable_rows
from roadlens.operators.components import connected_components
from roadlens.session import stored

# Vectors of a bucket part, and rows in a task's share of the buckets.
PART_ROWS = 2048
SHARE_ROWS = 20_000
# Rows of a bucket compared at once with all others of their unit.
COMPARED_AT_ONCE = 128


def hadamard(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the row length is a power of two."""
    rows, size = values.shape
    step = 1
    while step < size:
        pairs = values.reshape(rows, size // (2 * step), 2, step)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        values, step = values.reshape(rows, size), step * 2
    return values / np.sqrt(size)


def bucket_codes(vectors: np.ndarray, tables: int, hashes: int, seed: int = 11) -> np.ndarray:
    """Codes of the buckets of each vector, shaped (vectors, tables, 1 + hashes).

    The first code of a table joins the nearest axis of every hash. Each other code takes the second-nearest axis for
    one of the hashes.
    """
    count, length = vectors.shape
    size = 1 << max(1, (length - 1).bit_length())
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, hashes, 3, size)).astype(np.float32)
    padded = np.zeros((count, size), np.float32)
    padded[:, :length] = vectors
    codes = np.empty((count, tables, 1 + hashes), np.int64)
    for table in range(tables):
        best = np.empty((hashes, 2, count), np.int64)
        for number in range(hashes):
            turned = padded
            for flips in signs[table, number]:
                turned = hadamard(turned * flips)
            axes = np.argsort(-np.abs(turned), axis=1)[:, :2]
            best[number] = (2 * axes + (np.take_along_axis(turned, axes, 1) < 0)).T
        weights = (2 * size) ** np.arange(hashes)
        codes[:, table, 0] = weights @ best[:, 0]
        for number in range(hashes):
            codes[:, table, 1 + number] = codes[:, table, 0] + weights[number] * (best[number, 1] - best[number, 0])
    return codes


def find_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", similarity: float = 0.98, tables: int = 8,
                    hashes: int = 3) -> DataFrame:
    """One row for each row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    Rows link when their labels are equal and not null and their cosine in double precision is at least
    ``similarity``. ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id reachable,
    and ``kept`` marks the row with that id. Vectors that are null, zero or hold null or non-finite components,
    vectors with another number of components than most, and rows without a label, link with nothing.
    Repeated rows are copies of each other and all stay in the result.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("embedding"),
                          F.col(label_column).alias("label"))
    usable, _ = comparable_rows(rows.filter(F.col("label").isNotNull()), "vec_id", "embedding", "label")
    classes = stored(
        usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn(
            "key", F.monotonically_increasing_id()), "vector-classes")
    members = stored(_bucket_members(classes, tables, hashes), "vector-buckets")
    links = stored(_compared(members, tables, similarity), "vector-links")

    counted = links.filter(F.col("other").isNull()).groupBy("key").agg(F.sum("links").alias("links"))
    group = connected_components(
        classes.select(F.col("key").alias("v"), F.col("id").alias("label")),
        links.filter(F.col("other").isNotNull()).select(F.col("key").alias("src"), F.col("other").alias("dst")))
    result = classes.join(counted, "key", "left").join(
        group.select(F.col("v").alias("key"), F.col("label").alias("component_id")), "key").select(
        F.col("label").alias("class_label"), F.col("vector").alias("class_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(result, (F.col("label") == F.col("class_label"))
                     & (F.col("embedding").cast("array<float>") == F.col("class_vector")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))


def _bucket_members(classes: DataFrame, tables: int, hashes: int) -> DataFrame:
    """A row for each vector and bucket that it shares with others, with the unit of work that it belongs to."""

    @F.pandas_udf("array<long>")
    def codes(vector: pd.Series) -> pd.Series:
        if vector.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list(bucket_codes(np.stack(vector.to_numpy()), tables, hashes).reshape(len(vector), -1)))

    coded = stored(classes.select("key", "label", "vector", "copies",
                                  codes("vector").alias("codes")), "vector-codes")
    filed = coded.select("key", "label", F.posexplode("codes").alias("place", "code")).withColumn(
        "table", F.floor(F.col("place") / (1 + hashes)).cast("int"))
    bucket = ["label", "table", "code"]
    shared = filed.groupBy(*bucket).count().filter(F.col("count") > 1).withColumn(
        "parts", F.ceil(F.col("count") / PART_ROWS).cast("int"))
    part = F.pmod(F.col("key"), F.col("parts")).cast("int")
    return filed.join(shared, bucket).withColumn("part", part).withColumn(
        "across", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "key", "table", "code", "part", F.xxhash64(
            *bucket, F.least("part", "across"), F.greatest("part", "across")).alias("unit"),
        (F.col("part") != F.col("across")).alias("crossing")).join(
        coded.select("key", "vector", "copies", "codes"), "key")


def _compared(members: DataFrame, tables: int, similarity: float) -> DataFrame:
    """Links found in all buckets: counts as ``key, links`` and spanning links as ``key, other``."""
    shares = 1 + members.count() // SHARE_ROWS

    def compare(share: pd.DataFrame) -> pd.DataFrame:
        share = share.sort_values("unit", kind="stable")
        unit = share["unit"].to_numpy()
        vectors = np.stack(share["vector"].to_numpy()).astype(np.float64)
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        codes = np.stack(share["codes"].to_numpy()).reshape(len(share), tables, -1)
        found = []
        bounds = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1], [True]]))
        for start, end in zip(bounds[:-1], bounds[1:]):
            found.append(_unit_links(share.iloc[start:end], vectors[start:end], codes[start:end], similarity))
        return pd.concat(found)

    dealt = members.withColumn("share", F.pmod(F.xxhash64("unit"), F.lit(shares)))
    return dealt.groupBy("share").applyInPandas(compare, "key long, other long, links long")


def _unit_links(rows: pd.DataFrame, vectors: np.ndarray, codes: np.ndarray, similarity: float) -> pd.DataFrame:
    """Link counts and spanning links among the vectors of one unit; ``codes`` is shaped as in ``bucket_codes``."""
    size, table, code = len(rows), int(rows["table"].iloc[0]), int(rows["code"].iloc[0])
    part, crossing = rows["part"].to_numpy(), bool(rows["crossing"].iloc[0])
    key, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
    links, root = np.zeros(size, np.int64), np.arange(size)
    for at in range(0, size, COMPARED_AT_ONCE):
        left, right = np.nonzero(vectors[at:at + COMPARED_AT_ONCE] @ vectors.T >= similarity)
        left += at
        pairs = left < right
        if crossing:
            pairs &= part[left] != part[right]
        left, right = left[pairs], right[pairs]
        if not len(left):
            continue
        joined = np.flatnonzero(root != np.arange(size))
        root = roots(size, np.concatenate([left, joined]), np.concatenate([right, root[joined]]))
        first = np.ones(len(left), bool)
        for earlier in range(table):
            first &= ~(codes[left, earlier, :, None] == codes[right, earlier, None, :]).any(axis=(1, 2))
        mine, theirs = codes[left, table, :, None], codes[right, table, None, :]
        first &= np.where(mine == theirs, mine, np.iinfo(np.int64).max).min(axis=(1, 2)) == code
        np.add.at(links, left[first], copies[right[first]])
        np.add.at(links, right[first], copies[left[first]])
    counted, joined = np.flatnonzero(links), np.flatnonzero(root != np.arange(size))
    return pd.DataFrame({
        "key": np.concatenate([key[counted], key[joined]]),
        "other": pd.array([None] * len(counted) + list(key[root[joined]]), dtype="Int64"),
        "links": np.concatenate([links[counted], np.zeros(len(joined), np.int64)])})


def duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with the same label, at a cosine of 0.98 or more."""
    return find_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
