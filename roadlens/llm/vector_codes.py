"""Short codes for vectors: every part of a vector becomes the index of its nearest entry in that part's codebook.

All arithmetic is on whole numbers, so codes, errors and codebooks are the same on every cluster. Training sends the driver
one row for each codebook entry, never rows of the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.entry_search import EntrySearch
from roadlens.llm.vectors import finite
from roadlens.operators.dimensions import Dimension
from roadlens.session import stored

# Whole steps from one number to the next.
STEPS = 256
# Components beyond this many steps count as this many, so that no sum of squares overflows.
MOST_STEPS = 1 << 27


def _whole_parts(vectors: pd.Series, parts: int) -> np.ndarray:
    """Vectors of one length in whole steps, as an array of vectors, parts and components."""
    scaled = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * STEPS)
    return np.clip(scaled, -MOST_STEPS, MOST_STEPS).astype(np.int64).reshape(len(vectors), parts, -1)


@dataclass(frozen=True)
class Codebooks:
    """One codebook for each part; ``entries`` holds whole steps by part, entry and component."""

    entries: np.ndarray

    @cached_property
    def searches(self) -> list[EntrySearch]:
        return [EntrySearch(part) for part in self.entries]

    @property
    def sha256(self) -> str:
        """Digest of all components as decimal text."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def nearest(self, vectors: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts of each vector, the index of the nearest entry for each, and its squared distance."""
        values = _whole_parts(vectors, len(self.entries))
        found = [search.nearest(values[:, part]) for part, search in enumerate(self.searches)]
        return values, np.stack([index for index, _ in found], 1), np.stack([distance for _, distance in found], 1)

    def encode(self, vector: Column) -> Column:
        """``struct<code, error>``: two hexadecimal digits for each part, and the squared distances in sum."""

        @F.pandas_udf("code string, error long")
        def coded(vectors: pd.Series) -> pd.DataFrame:
            _, index, distance = self.nearest(vectors)
            return pd.DataFrame({"code": [row.tobytes().hex() for row in index.astype(np.uint8)],
                                 "error": distance.sum(1)})

        return coded(vector)

    def decode(self, code: Column) -> Column:
        """The vector that a code stands for."""

        @F.pandas_udf("array<float>")
        def decoded(codes: pd.Series) -> pd.Series:
            parts = np.arange(len(self.entries))
            return pd.Series([(self.entries[parts, np.frombuffer(bytes.fromhex(x), np.uint8)] / STEPS).ravel()
                              for x in codes], dtype=object)

        return decoded(code)


def codable_rows(rows: DataFrame, parts: int, vector_column: str) -> DataFrame:
    """Rows whose vectors can be coded: finite, and of the commonest length that ``parts`` divides."""
    usable = rows.filter(finite(F.col(vector_column)) & (F.size(vector_column) > 0)
                         & (F.size(vector_column) % parts == 0))
    length = usable.groupBy(F.size(vector_column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return usable.filter(F.size(vector_column) == (length["length"] if length else 0))


def train_codebooks(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> Codebooks | None:
    """Codebooks for ``rows``, all codable; null if there are none.

    They start as the vectors with the least ids. Each round assigns every part to its nearest entry and moves each entry
    to the mean of its parts, rounded down. An entry without parts stays.
    """
    first = rows.orderBy(F.col(id_column).asc_nulls_last(), vector_column).limit(entries).select(vector_column).toPandas()
    if first.empty:
        return None
    books = Codebooks(np.ascontiguousarray(_whole_parts(first[vector_column], parts).transpose(1, 0, 2)))
    for _ in range(rounds):
        moved = books.entries.copy()
        for row in _part_sums(rows.select(vector_column), books).collect():
            moved[row["part"], row["entry"]] = [int(total) // row["parts"] for total in row["totals"]]
        books = Codebooks(moved)
    return books


def _part_sums(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """For each entry that is the nearest of any part: the number of these parts and their sum by component."""
    parts, entries, width = books.entries.shape
    names = [f"total_{i}" for i in range(width)]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if len(batch):
                values, index, _ = books.nearest(batch.iloc[:, 0])
                place = (index + np.arange(parts) * entries).ravel()
                np.add.at(totals, place, values.reshape(-1, width))
                counts += np.bincount(place, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"part": used // entries, "entry": used % entries, "parts": counts[used],
                            **{name: totals[used, i] for i, name in enumerate(names)}})

    schema = "part int, entry int, parts long, " + ", ".join(f"{name} long" for name in names)
    return vectors.mapInPandas(sums, schema).groupBy("part", "entry").agg(
        F.sum("parts").alias("parts"), F.array(*[F.sum(F.col(x).cast("decimal(38,0)")) for x in names]).alias("totals"))


def code_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """A code for every vector, with its error and that of all vectors with the same label.

    Returns ``id_column, code, error, label_error, codebooks_sha256``; vectors without a label share one sum. Null vectors,
    those with null or non-finite components, and those of another length than most have no row. Each repeated row counts
    and has its own. An empty table gives an empty result.
    """
    usable = codable_rows(rows.select(id_column, vector_column, label_column), parts, vector_column)
    books = train_codebooks(usable, parts, entries, rounds, id_column, vector_column)
    if books is None:
        return usable.select(id_column, F.lit("").alias("code"), *[
            F.lit(0).cast("long").alias(name) for name in ("error", "label_error")], F.lit("").alias("codebooks_sha256"))
    coded = stored(usable.select(id_column, F.col(label_column).alias("_label"),
                                 books.encode(F.col(vector_column)).alias("_found")), "vector-codes")
    sums = coded.groupBy(F.col("_label").alias("_same")).agg(F.sum("_found.error").alias("label_error"))
    return coded.join(Dimension(sums).side(), F.col("_label").eqNullSafe(F.col("_same"))).select(
        id_column, "_found.code", "_found.error", "label_error", F.lit(books.sha256).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of 16 parts for all embeddings."""
    return code_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
