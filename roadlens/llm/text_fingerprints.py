"""Near-duplicate documents by fingerprint, found without missing a pair.

A fingerprint has 64 bits, and similar texts differ in few of them. Each table of the search masks about half of the
bits and files the fingerprints by what is left. The masks come from a linear code and cover every set of ``bits``
positions: for any two fingerprints that differ in at most so many bits, some mask hides all the differences, so the two
share a bucket there.

Buckets that hold many different fingerprints are split by the same method on the bits that their mask hides. After
that, few bits are left to differ, which bounds the size of a bucket whatever the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.grouping import roots
from roadlens.llm.text_functions import map_texts
from roadlens.operators.components import connected_components
from roadlens.session import stored

BITS = 64
# Shingles hashed before their bits are counted; bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16
# Different fingerprints in a bucket beyond which it is split.
BUCKET_ROWS = 1024


def fingerprint(text: str, words_each: int, seed: int = 42) -> int:
    """Majority bits of the hashes of all word shingles of ``text``, as an unsigned number.

    ASCII letters count as lower case. Words end at ASCII white space. A text of fewer than ``words_each`` words is one
    shingle, and one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - words_each + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        some = range(at, min(count, at + SHINGLES_AT_ONCE))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + words_each]), seed) for i in some], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, words_each: int) -> Column:
    """``fingerprint`` of a text column as a signed long; null texts count as empty."""

    def fingerprints(texts: list[str | None]) -> np.ndarray:
        return np.array([fingerprint(x or "", words_each) for x in texts], np.uint64).view(np.int64)

    return map_texts(text, fingerprints, "long", pa.int64())


def covering_masks(positions: list[int], distance: int) -> list[int]:
    """Masks over ``positions`` such that any ``distance`` of them lie outside of at least one mask.

    Position i gets a non-zero vector of ``distance + 1`` bits. Each mask belongs to another such vector and holds the
    positions whose product with it is odd. The vectors of ``distance`` positions never span the whole space, so some
    mask vector has an even product with all of them.
    """
    vectors = (1 << (distance + 1)) - 1
    return [sum(1 << place for number, place in enumerate(positions)
                if ((number % vectors + 1) & mask).bit_count() % 2) for mask in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``src, dst`` that join all different fingerprints (column ``fp``) within ``distance`` bits.

    The links span the groups of near fingerprints: two close ones may be linked by way of others of their bucket.
    """
    masks = covering_masks(list(range(BITS)), distance)
    filed = fingerprints.select("fp", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    filed = filed.withColumn("bucket", F.col("fp").bitwiseAND(F.col("mask")))
    sizes = stored(filed.groupBy("mask", "bucket").agg(
        F.count("*").alias("size"), F.min("fp").alias("low"), F.max("fp").alias("high")).filter("size > 1"), "buckets")
    pairs = sizes.filter("size = 2").select(F.col("low").alias("src"), F.col("high").alias("dst")).filter(
        F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance)
    larger = filed.join(sizes.filter("size > 2").select("mask", "bucket", "size"), ["mask", "bucket"])
    hidden = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), F.array(*[
        F.lit(_signed(inner)) for inner in covering_masks([i for i in range(BITS) if not m >> i & 1], distance)]))])
    inner_masks = F.when(F.col("size") > BUCKET_ROWS, hidden[F.col("mask")]).otherwise(
        F.array(F.lit(0).cast("long")))
    members = larger.withColumn("inner", F.explode(inner_masks)).groupBy(
        "mask", "bucket", "inner", F.col("fp").bitwiseAND(F.col("inner")).alias("inner_bucket")).agg(
        F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)

    @F.pandas_udf("array<long>")
    def group_roots(groups: pd.Series) -> pd.Series:
        return pd.Series([_near_roots(np.asarray(x), distance) for x in groups], dtype=object)

    spanning = members.select("fps", group_roots("fps").alias("roots")).select(
        F.explode(F.arrays_zip("fps", "roots")).alias("link")).select(
        F.col("link.fps").alias("src"), F.col("link.roots").alias("dst"))
    return pairs.unionByName(spanning.filter("src != dst")).distinct()


def _near_roots(fps: np.ndarray, distance: int, at_once: int = 256) -> np.ndarray:
    """For each fingerprint the first one of its group, where groups join all within ``distance`` bits."""
    root = np.arange(len(fps))
    for at in range(0, len(fps), at_once):
        left, right = np.nonzero(np.bitwise_count((fps[at:at + at_once, None] ^ fps).view(np.uint64)) <= distance)
        joined = np.flatnonzero(root != np.arange(len(fps)))
        root = roots(len(fps), np.concatenate([left + at, joined]), np.concatenate([right, root[joined]]))
    return fps[root]


def group_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words_each: int = 4, distance: int = 4) -> DataFrame:
    """One row for each document: ``doc_id, fingerprint, component_id``.

    Fingerprints link when they differ in at most ``distance`` bits. ``component_id`` is the smallest id reachable over
    links, the document's own included. Copies share a fingerprint and are compared once. Null and empty texts have
    fingerprint zero and link like any other.
    """
    marked = stored(documents.select(F.col(id_column).alias("doc_id"), fingerprint_column(
        F.col(text_column), words_each).alias("fp")), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(distinct.select(F.col("fp").alias("v"), F.col("least").alias("label")),
                                  close_links(distinct, distance))
    return marked.join(groups, F.col("fp") == F.col("v")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("label").alias("component_id"))


def one_of_each_group(documents: DataFrame, text_column: str = "text", words_each: int = 4,
                      distance: int = 4) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, all columns as they were."""
    row = F.struct("*").alias("document")
    numbered = stored(documents.select(F.monotonically_increasing_id().alias("row"), row), "numbered-documents")
    grouped = group_near_duplicates(numbered.select("row", F.col("document").getField(text_column).alias("text")),
                                    "row", "text", words_each, distance)
    first = grouped.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("row"))
    return numbered.join(first, "row", "left_semi").select("document.*")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
