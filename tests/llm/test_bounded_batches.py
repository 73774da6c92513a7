"""Workers hold little of a large batch at a time. All texts are made up."""

import pyarrow as pa
from pyspark.sql import functions as F

from roadlens.llm.source_divergence import MOST_COUNTED, count_terms
from roadlens.llm.text_functions import TEXTS_AT_ONCE, map_texts

LETTERS = str.maketrans("0123456789", "abcdefghij")


def test_texts_are_mapped_a_few_at_a_time(spark):
    texts = spark.range(1000, numPartitions=1).select("id", F.when(F.col("id") != 5, F.col("id").cast("string")).alias("text"))
    found = map_texts(F.col("text"), lambda some: [(text, len(some)) for text in some], "text string, held long",
                      pa.struct({"text": pa.string(), "held": pa.int64()}))
    rows = texts.select("id", found.alias("found")).collect()
    assert [x["found"]["text"] for x in rows] == [None if x["id"] == 5 else str(x["id"]) for x in rows]
    assert max(x["found"]["held"] for x in rows) == TEXTS_AT_ONCE


def test_terms_are_passed_on_within_a_batch(spark):
    size = MOST_COUNTED * 2 // 3
    first, second = (" ".join(f"{i}".translate(LETTERS) for i in range(start, start + size)) for start in (0, size))
    documents = spark.createDataFrame([(text, "xx", "made up") for text in (first, second, first)],
                                      "text string, lang string, source string").coalesce(1)
    counts = count_terms(documents)
    assert counts.count() == 3 * size
    totals = counts.groupBy("term").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("d"))
    assert {tuple(x) for x in totals.groupBy("n", "d").count().collect()} == {(1, 1, size), (2, 2, size)}
