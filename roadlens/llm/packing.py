"""Packing of tokenized documents into training sequences of a fixed capacity.

Documents are cut into pieces of at most one sequence. Only the number of pieces of each length goes to the driver,
which decides on the patterns of the sequences (see ``bin_patterns``). Each piece then finds its own place by its
number among the pieces of the same length.
"""

from __future__ import annotations

import os
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.bin_patterns import pack_histogram
from roadlens.llm.chunk_tokens import chunk_tokens
from roadlens.llm.text_functions import map_texts
from roadlens.session import stored

# Pieces of one length that are numbered together in one task, about.
NUMBERED_TOGETHER = 100_000
# Above any number of pieces; tells the places of one length from those of the next.
LENGTH_STEP = 1 << 44


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of the token ids of each document: ``doc_id, piece, start, length, ids``.

    ``end_id`` follows the ids of every document, also those of an empty or null text. ``ids`` holds little-endian
    unsigned 32-bit numbers. The tokenizer must be one that drops white space.
    """

    def cut(texts: list[str | None]) -> list[list[bytes]]:
        tokens, size, end = chunk_tokens(tokenizer_path, False, _id_bytes), 4 * capacity, _id_bytes([end_id])
        ids = (b"".join([*tokens(x or ""), end]) for x in texts)
        return [[x[at:at + size] for at in range(0, len(x), size)] for x in ids]

    pieces = map_texts(F.col(text_column), cut, "array<binary>", pa.list_(pa.binary()))
    return documents.select(F.col(id_column).alias("doc_id"), F.posexplode(pieces).alias("piece", "ids")).select(
        "doc_id", "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"),
        F.floor(F.octet_length("ids") / 4).alias("length"), "ids")


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into as few sequences as can be found.

    Needs ``length``, from 1 to ``capacity``; all columns are kept. The pieces of a sequence lie side by side from
    offset 0. Repeated rows are packed each.
    """
    rows = stored(pieces.withColumn("_spread", F.rand(5)), "pieces")
    lengths = rows.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for row in lengths:
        counts[row["length"]] = row["count"]
    places = _places(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() * LENGTH_STEP + number.to_numpy()
        found = places[:, np.searchsorted(places[0], key, side="right") - 1]
        turn, nth = np.divmod(key - found[0], found[2])
        return pd.DataFrame({"sequence_id": found[1] + turn, "offset": found[3] + nth * length.to_numpy()})

    groups = 1 + int(counts.sum()) // NUMBERED_TOGETHER
    dealt = rows.withColumn("_group", F.floor(F.col("_spread") * groups))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_earlier"))
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy("_spread"))
    numbered = dealt.withColumn("_own", own - 1).join(earlier, ["length", "_group"])
    return numbered.withColumn("_place", place("length", F.col("_earlier") + F.col("_own"))).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


def _places(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Ranges of places for the pieces of each length, sorted.

    Row 0 holds length and first place as one number, then follow the first sequence, the number of places in each
    sequence, and the offset of the first of them.
    """
    found, sequence, taken = [], 0, np.zeros(capacity + 1, np.int64)
    for bins, pattern in pack_histogram(counts, capacity):
        offset = 0
        for length, each in pattern:
            found.append((length * LENGTH_STEP + taken[length], sequence, each, offset))
            taken[length] += bins * each
            offset += length * each
        sequence += bins
    return np.array(sorted(found), np.int64).reshape(-1, 4).T


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, as ``sequence_id, doc_ids, ids``."""
    rows = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(rows.alias("rows")).select(
        "sequence_id", F.col("rows.doc_id").alias("doc_ids"),
        F.aggregate("rows.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids"))


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids in place of the ids."""
    pieces = token_pieces(documents, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
