"""SentencePiece encoding with merge dropout, and its exact inverse.

A merge-type SentencePiece model joins neighbouring symbols in the order of its scores. Here some of the
possible merges are skipped at random, anew for each occurrence of a word, so a model in training sees words cut in
several ways. The same text and seed always give the same ids; another seed, for instance one for each epoch, gives
other cuts. Without dropout the ids are those of the library.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.text_functions import map_texts

# Stands for a space within pieces.
SPACE = chr(0x2581)
# The library takes smaller seeds only.
SEEDS = 2 ** 32 - 1


class PieceSampler:
    """Encoder of one model file with a dropout share and a seed.

    ``most_chunks`` once bounded the cuts that were remembered between texts. None are now, so it changes nothing.
    """

    def __init__(self, model_path: str, dropout: float, seed: int, most_chunks: int | None = None):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.raw = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                    else b"" if model.is_control(i) or model.is_unknown(i)
                    else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.space_bytes = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in SPACE.encode()], np.int32)
        # A character that no piece holds joins nothing. The library gives it two ids: its leading space and its byte.
        held = {char for i in ids if not model.is_byte(i) for char in model.id_to_piece(i)}
        self.alone = next(char for char in map(chr, range(1, 128)) if char not in held)
        self.dropout, self.seed = dropout, seed

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``. Each occurrence of a word draws its own merges, from a generator that the text seeds."""
        if not text:
            return np.empty(0, np.int32)
        sentencepiece.set_random_generator_seed(xxhash.xxh64_intdigest(text, self.seed) % SEEDS)
        found = []
        # A character that looks like the stand-in for a space is spelt in bytes, so that it survives.
        for part in f" {text}".split(SPACE):
            ids = self.model.encode(self.alone + part, return_type="numpy", enable_sampling=True, nbest_size=-1,
                                    alpha=self.dropout)
            found += [self.space_bytes, ids[2:]]
        return np.concatenate(found[1:])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` came from."""
        raw = self.raw
        return b"".join([raw[i] for i in ids.tolist()])[1:].decode()


@lru_cache(maxsize=4)
def piece_sampler(model_path: str, dropout: float, seed: int) -> PieceSampler:
    """The worker's own sampler, kept from one task to the next."""
    return PieceSampler(model_path, dropout, seed)


def encode_pieces(text: Column, model_path: str, dropout: float = 0.1, seed: int = 0) -> Column:
    """Ids of a text column as ``array<int>``; a null text has no ids."""

    def encoded(texts: list[str | None]) -> list[np.ndarray]:
        sampler = piece_sampler(model_path, dropout, seed)
        return [sampler.encode(x or "") for x in texts]

    return map_texts(text, encoded, "array<int>", pa.list_(pa.int32()))


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The texts of a column of ids, whatever the dropout was."""

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        sampler = piece_sampler(model_path, 0.0, 0)
        return pd.Series([sampler.decode(x) for x in rows], dtype=object)

    return decoded(ids)


def checked_pieces(text: Column, model_path: str, dropout: float = 0.1, seed: int = 0) -> Column:
    """``struct<ids, lossless>``: the ids of ``encode_pieces``, each text decoded again at once and compared."""

    def checked(texts: list[str | None]) -> list[tuple[np.ndarray, bool]]:
        sampler = piece_sampler(model_path, dropout, seed)
        ids = [sampler.encode(x or "") for x in texts]
        return [(found, sampler.decode(found) == (x or "")) for found, x in zip(ids, texts)]

    return map_texts(text, checked, "ids array<int>, lossless boolean", pa.struct(
        {"ids": pa.list_(pa.int32()), "lossless": pa.bool_()}))


def sampled_document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled ids of every document, and whether they decode to the same text."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return documents.select("doc_id", checked_pieces(F.col("text"), model_path).alias("found")).select(
        "doc_id", "found.ids", F.size("found.ids").alias("n_ids"), "found.lossless")
