"""Approximate nearest neighbours by largest inner product, over a sharded proximity graph.

The vectors are dealt to shards by a hash of their id, and one task builds the graph of each shard (see
``proximity_graph``). A search asks every shard and merges the shards' answers. Shards have a fixed size, so more
vectors mean more tasks, not larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm import proximity_graph
from roadlens.llm.vectors import comparable_rows
from roadlens.session import stored

# Queries searched at once in a task; bounds the table of points that each has seen.
QUERIES_AT_ONCE = 512


def build_index(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                shard_rows: int = 8192, degree: int = 48, beam: int = 100, relax: float = 1.2) -> DataFrame:
    """One row for each distinct vector of a shard: ``shard, node, vector, edges, ids, entry``.

    Every comparable vector is indexed. Equal vectors of a shard share a node that lists their ids in order, so
    thousands of copies neither crowd out a node's edges nor a search's beam. An id that arrives with several
    vectors keeps the smallest of them, component by component. ``relax`` above 1 keeps longer edges. An empty
    table gives an empty index.
    """
    rows, count = comparable_rows(vectors, id_column, vector_column)
    shards = max(1, math.ceil(count / shard_rows))

    def graph(group: pd.DataFrame) -> pd.DataFrame:
        matrix, ids = np.stack(group["vector"].to_numpy()), group["id"].to_numpy()
        order = np.lexsort([*matrix.T[::-1], ids])
        matrix, ids = matrix[order], ids[order]
        first = np.concatenate([[True], ids[1:] != ids[:-1]])
        nodes, node = np.unique(matrix[first], axis=0, return_inverse=True)
        by_node = np.argsort(node.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(node.ravel(), minlength=len(nodes)))
        edges, entries = proximity_graph.build(nodes, degree, beam, relax)
        return pd.DataFrame({
            "shard": group["shard"].iloc[0], "node": np.arange(len(nodes)), "vector": list(nodes),
            "edges": [row[row != proximity_graph.NONE] for row in edges],
            "ids": np.split(ids[first][by_node], ends[:-1]), "entry": np.isin(np.arange(len(nodes)), entries)})

    sharded = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    schema = "shard int, node int, vector array<float>, edges array<int>, ids array<long>, entry boolean"
    return stored(sharded.groupBy("shard").applyInPandas(graph, schema), "vector-index")


def search_index(index: DataFrame, queries: DataFrame, neighbours: int = 20, beam: int = 192,
                 block_rows: int = 50_000) -> DataFrame:
    """The nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``queries`` has ``query_id`` and ``vector``, one row for each id. A query never finds its own id. Scores are
    inner products in double precision; equal scores rank by the smaller id. Queries are searched in blocks of about
    ``block_rows``, so no task holds all of them.
    """
    blocks = max(1, math.ceil(queries.count() / block_rows))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"), "query_id", "vector")
    served = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def nearest(nodes: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        if nodes.empty or questions.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(_answers(nodes.sort_values("node"), questions, neighbours, beam))

    found = served.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        nearest, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def _answers(nodes: pd.DataFrame, questions: pd.DataFrame, neighbours: int, beam: int) -> Iterator[pd.DataFrame]:
    """The nearest ids in one shard for each question, a block of questions at a time."""
    vectors = np.stack(nodes["vector"].to_numpy())
    (points, _), exact = proximity_graph.scaled(vectors), vectors.astype(np.float64)
    ids = nodes["ids"].to_numpy()
    edges = np.full((len(nodes), max(1, max(map(len, nodes["edges"])))), proximity_graph.NONE, np.int64)
    for row, ends in zip(edges, nodes["edges"]):
        row[:len(ends)] = ends
    entries = np.flatnonzero(nodes["entry"])
    for at in range(0, len(questions), QUERIES_AT_ONCE):
        some = questions.iloc[at:at + QUERIES_AT_ONCE]
        asked = np.stack(some["vector"].to_numpy())
        found, _ = proximity_graph.search(
            points, edges, proximity_graph.directions(asked), entries, max(beam, neighbours + 1))
        rows, places = np.nonzero(found != proximity_graph.NONE)
        found = found[rows, places]
        scores = np.einsum("ij,ij->i", exact[found], asked.astype(np.float64)[rows])
        # Of equal vectors only the first ids can be among the nearest; one more stands in for the query itself.
        listed = [ids[node][:neighbours + 1] for node in found]
        sizes = [len(x) for x in listed]
        answer = pd.DataFrame({"query_id": np.repeat(some["query_id"].to_numpy()[rows], sizes),
                               "vec_id": np.concatenate(listed), "score": np.repeat(scores, sizes)})
        answer = answer[answer["query_id"] != answer["vec_id"]].sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True])
        yield answer.groupby("query_id").head(neighbours)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every embedding whose id is divisible by 20.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do vectors with another number
    of components than most.
    """
    index = build_index(spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding"))
    queries = index.select(F.explode("ids").alias("query_id"), "vector").filter(F.col("query_id") % 20 == 0)
    return search_index(index, queries, neighbours=20)
