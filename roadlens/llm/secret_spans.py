"""Secrets in texts: keys of known forms, and values beside credential words that are hard to guess."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.guess_cost import GuessCost
from roadlens.llm.source_divergence import count_terms
from roadlens.llm.text_functions import map_texts
from roadlens.session import stored

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Wider than ASSIGN: more credential words, and values with any characters up to white space or a closing quote.
CREDENTIAL = re.compile(
    r"(?:password|passwd|passphrase|passcode|pwd|secret|token|credentials?|auth|pin|(?<=[a-z])[_-]key|apikey)"
    r"[\"']?[\x20\t]*(?::=?|=>?)[\x20\t]*(?:\"([^\"\s]+)\"|'([^'\s]+)'|([^\s\"']+))", re.IGNORECASE | re.ASCII)

# Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "guess")
# Values that take more guesses than this power of ten are secrets, not placeholders.
SECRET_COST = 8.0
# Words of the documents that an attacker is taken to know, and the fewest documents that each must occur in. Longer runs
# of letters are no words.
MOST_WORDS = 20_000
LEAST_DOCUMENTS = 10
LONGEST_WORD = 40
STEPS_TO_DOUBLE = 16


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def common_words(documents: DataFrame, most: int = MOST_WORDS) -> list[str]:
    """The words that most documents use, most frequent first; at most ``most`` of them.

    Words are counted by how common they are, in steps, and only whole steps are taken, so the driver never receives more
    words than it keeps.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.lit("").alias("lang"), F.lit("").alias("source"))
    counts = stored(count_terms(texts).groupBy("term").agg(F.sum("documents").alias("documents")).filter(
        (F.col("documents") >= LEAST_DOCUMENTS) & F.length("term").between(3, LONGEST_WORD)), "common-words")
    step = F.floor(F.log2("documents") * STEPS_TO_DOUBLE)
    lowest, taken = None, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        lowest = row["step"]
    found = counts.filter(step >= lowest).collect() if lowest is not None else []
    return [row["term"] for row in sorted(found, key=lambda row: (-row["documents"], row["term"]))]


@lru_cache(maxsize=4)
def _guess_cost(words: tuple[str, ...]) -> GuessCost:
    """The worker's own costs, kept from one batch to the next."""
    return GuessCost(words)


def secret_spans(text: str, words: tuple[str, ...] = ()) -> list[Span]:
    """Spans of all secrets in ``text``, in code points, sorted by start and kind.

    ``assign``, ``access`` and ``hex`` have known forms. ``guess`` spans hold values beside a credential word that none
    of those covers as a whole and that are hard to guess, for an attacker who also knows ``words``.
    """
    spans = [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    # The other forms need one of these characters, which most texts lack.
    if ":" in text or "=" in text:
        spans += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        known = sorted(spans, key=lambda x: x.start)
        starts, reached = [x.start for x in known], [0, *accumulate((x.end for x in known), max)]
        for match in CREDENTIAL.finditer(text):
            start, end = match.span(match.lastindex)
            if reached[bisect_right(starts, start)] < end and _guess_cost(words)(
                    text[start:end], SECRET_COST) >= SECRET_COST:
                spans.append(Span("guess", start, end))
    return sorted(spans, key=lambda x: (x.start, KINDS.index(x.kind)))


def redacted(text: str, words: tuple[str, ...] = ()) -> str:
    """``text`` with a mark of its kind in place of each secret; overlapping secrets share one mark."""
    parts, done = [], 0
    for kind, start, end in secret_spans(text, words):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_secrets(text: Column, words: Iterable[str] = ()) -> Column:
    """``array<struct<kind, start, end>>`` of the secrets in a text column; null texts have none."""
    words = tuple(words)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[x._asdict() for x in secret_spans(text or "", words)] for text in texts], dtype=object)

    return spans(text)


def redact(text: Column, words: Iterable[str] = ()) -> Column:
    """``redacted`` of a text column; null stays null."""
    words = tuple(words)

    def marked(texts: list[str | None]) -> list[str | None]:
        return [None if text is None else redacted(text, words) for text in texts]

    return map_texts(text, marked, "string", pa.string())


def secret_digests(documents: DataFrame) -> DataFrame:
    """Counts of the known forms, a digest of their spans, and all spans as text, for each document.

    Ordinary words of the documents are no secrets. Repeated rows have a result each; an empty table has none.
    """
    words = common_words(documents)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("found")
    known = F.filter(spans, lambda x: x.kind != "guess")
    return documents.select("doc_id", find_secrets(F.col("text"), words).alias("found")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(spans).alias("spans"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document."""
    return secret_digests(spark.read.parquet(f"{source_dir}/documents.parquet"))
