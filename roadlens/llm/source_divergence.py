"""How the wording of each source differs from that of other sources and of its whole language.

A source is described by the shares of terms in its texts. Shares are whole numbers out of a thousand million, computed
exactly, so results don't depend on the order of rows or the number of tasks. The table of shares by source and term is
mostly empty; ``count_tree`` compares its rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.count_tree import CountTree, row_distances
from roadlens.session import stored

# Lower-cases A-Z and turns every ASCII character that is no letter into a space. Other bytes are parts of letters.
TERM_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte > 127 else 32
                   for byte in range(256))
# Distinct terms that a task counts before it passes them on, and how many of them at a time.
MOST_COUNTED = 150_000
TERMS_PASSED_ON = 10_000
# Added to every count, so that a missing term has a share too.
PRIOR = 5
# Terms and sources compared together in one task, about.
TERMS_TOGETHER = 8192
SOURCES_TOGETHER = 256

GROUP = ["lang", "source"]


def count_terms(documents: DataFrame) -> DataFrame:
    """Rows of ``lang, source, term, occurrences, documents``, one or more for each term of a group.

    Terms are runs of letters, where every character beyond ASCII counts as a letter.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        counted = 0
        for batch in batches:
            for text, *group in zip(batch["text"], batch["lang"], batch["source"]):
                terms = text.encode().translate(TERM_BYTES).split()
                occurrences, documents = found[tuple(group)]
                counted -= len(occurrences)
                occurrences.update(terms)
                documents.update(set(terms))
                counted += len(occurrences)
                if counted > MOST_COUNTED:
                    yield from rows(found)
                    found.clear()
                    counted = 0
        yield from rows(found)

    def rows(found) -> Iterator[pd.DataFrame]:
        for (lang, source), (occurrences, documents) in found.items():
            for terms in batched(occurrences, TERMS_PASSED_ON):
                yield pd.DataFrame({
                    "lang": lang, "source": source, "term": [term.decode() for term in terms],
                    "occurrences": [occurrences[term] for term in terms],
                    "documents": [documents[term] for term in terms]})

    return documents.select("text", *GROUP).mapInPandas(
        count, "lang string, source string, term string, occurrences long, documents long")


def _share(count: str, total: str) -> F.Column:
    """Share of a term out of 1,000,000,000, never 0; ``terms`` is the number of kept terms."""
    return F.expr(f"1 + CAST(1000000000 AS DECIMAL(20, 0)) * ({count} + {PRIOR}) DIV ({total} + {PRIOR} * terms)")


def term_shares(documents: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """The kept terms of each group with their shares, and all groups.

    Terms are kept that at least ``least_documents`` documents of their language hold. The first result has ``lang, source,
    term, share, lang_share``. The second has one row for each group, also without terms: ``lang, source, row`` (its number
    within the language, from 0), ``sources`` and ``terms`` of the language, and ``usual``, the share of a missing term.
    """
    counts = stored(count_terms(documents).groupBy(*GROUP, "term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(
        F.sum("occurrences").alias("lang_occurrences"), F.sum("documents").alias("documents")).filter(
        F.col("documents") >= least_documents).drop("documents")
    cells = stored(counts.drop("documents").join(kept, ["lang", "term"]), "kept-terms")

    own = cells.groupBy(*GROUP).agg(F.sum("occurrences").alias("total"))
    whole = kept.groupBy("lang").agg(F.sum("lang_occurrences").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    groups = documents.select(*GROUP).distinct().join(own, GROUP, "left").join(whole, "lang", "left").na.fill(0)
    groups = stored(groups.select(
        *GROUP, (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("row"),
        F.count(F.lit(1)).over(Window.partitionBy("lang")).alias("sources"), "total", "lang_total", "terms",
        F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0).alias("usual")), "sources")
    shares = cells.join(groups, GROUP).select(
        *GROUP, "term", "row", "sources", "terms", _share("occurrences", "total").alias("share"),
        _share("lang_occurrences", "lang_total").alias("lang_share"))
    return shares, groups


def _meetings(rows: DataFrame) -> DataFrame:
    """Rows of sources for each ``meeting`` of their band with any band, from the left and from the right."""
    band = F.floor(F.col("row") / SOURCES_TOGETHER).cast("int")
    bands = F.ceil(F.col("sources") / SOURCES_TOGETHER).cast("int")
    met = rows.withColumn("_own", band).withColumn("_other", F.explode(F.sequence(F.lit(0), bands - 1)))
    sides = F.array(*[F.struct(F.col(left).alias("left"), F.col(right).alias("right"))
                      for left, right in (("_own", "_other"), ("_other", "_own"))])
    return met.withColumn("meeting", F.explode(F.array_distinct(sides)))


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Sums of absolute differences in share over all kept terms: ``lang, source, item, value`` for each other source.

    A task compares two bands of sources over a block of terms, so neither a large language nor one with many sources ends
    in a single task. There is a row for each pair of sources, so their number must stay moderate.
    """
    blocks = F.greatest(F.ceil(F.col("terms") / TERMS_TOGETHER), F.lit(1)).cast("int")
    cells = _meetings(shares.withColumn("block", F.pmod(F.xxhash64("term"), blocks).cast("int")))
    rows = _meetings(groups.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))

    def compared(key: tuple, cells: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        lang, _, *sides = key
        column, terms = pd.factorize(cells["term"])
        rows = rows.sort_values("row")
        side, trees, numbers = max(len(terms), SOURCES_TOGETHER), [], []
        for own in sides:
            first = own * SOURCES_TOGETHER
            mine = (cells["row"] // SOURCES_TOGETHER == own).to_numpy()
            usual = rows.loc[rows["row"] // SOURCES_TOGETHER == own, "usual"].to_numpy()
            trees.append(CountTree(cells["row"].to_numpy()[mine] - first, column[mine], cells["share"].to_numpy()[mine],
                                   usual, len(terms), side))
            numbers.append(first + np.arange(len(usual)))
        left, right = np.meshgrid(*numbers, indexing="ij")
        return pd.DataFrame({"lang": lang, "row": left.ravel(), "other": right.ravel(),
                             "value": row_distances(*trees).ravel()})

    keys, meeting = ["lang", "block", "left", "right"], ["lang", "block", "meeting.left", "meeting.right"]
    # Both sides come from one table; new names keep their columns apart.
    cells = cells.select(*meeting, "row", "term", "share").toDF(*keys, "row", "term", "share")
    rows = rows.select(*meeting, "row", "usual").toDF(*keys, "row", "usual")
    parts = cells.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
        compared, "lang string, row int, other int, value long")
    sums = parts.filter("row <> other").groupBy("lang", "row", "other").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "row", "source")
    return sums.join(names, ["lang", "row"]).join(
        names.select("lang", F.col("row").alias("other"), F.col("source").alias("item")), ["lang", "other"]).select(
        *GROUP, "item", "value")


def source_divergence(documents: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """What sets each source apart: ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks all other sources of the language by how much their shares of terms differ. Part ``term`` ranks the
    ``most_terms`` terms that the source uses more than its language does. Equal values rank by item. Needs ``text``,
    ``lang`` and ``source``; nulls count as empty. Repeated rows count each. An empty table gives an empty result.
    """
    texts = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", *GROUP)])
    shares, groups = term_shares(texts, least_documents)
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")).alias("rank")
    pairs = source_distances(shares, groups).select(*GROUP, F.lit("pair").alias("part"), "item", "value", rank)
    terms = shares.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                          (F.col("share") - F.col("lang_share")).alias("value")).filter("value > 0")
    return pairs.union(terms.select(*terms.columns, rank).filter(F.col("rank") <= most_terms))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
