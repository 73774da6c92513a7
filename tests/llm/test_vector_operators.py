"""Neighbour search and near-duplicate embeddings against brute force, on small made-up vectors."""

import numpy as np
import pytest

from roadlens.llm import proximity_graph
from roadlens.llm.embedding_duplicates import bucket_codes, find_duplicates, hadamard
from roadlens.llm.grouping import roots
from roadlens.llm.nearest_neighbours import build_index, search_index
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
ODD = [(9001, None, 1, "x"), (9002, [0.0] * 16, 1, "x"), (9003, [1.0, None] * 8, 1, "x"),
       (9004, [float("nan")] * 16, 1, "x"), (9005, [float("inf")] * 16, 1, "x"), (9006, [1.0] * 3, 1, "x")]


@pytest.fixture(scope="module")
def vectors():
    """Clusters of close vectors, single ones, and one vector that many ids share."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    close = (centres[:, None] + rng.normal(0, 0.03, (12, 15, 16))).reshape(-1, 16)
    return np.vstack([close, rng.normal(size=(300, 16)), np.repeat(centres[:1], 60, 0)]).astype(np.float32)


def _rows(vectors):
    return [(i, x.tolist(), i % 2 if i < 180 else 1, "x") for i, x in enumerate(vectors)]


def test_search_finds_nearest_with_ties_by_id(spark, vectors):
    table = spark.createDataFrame(_rows(vectors) + ODD + _rows(vectors)[:5], SCHEMA)
    index = build_index(table, shard_rows=200)
    queries = index.select(F.explode("ids").alias("query_id"), "vector").filter("query_id % 20 = 0")
    found = search_index(index, queries, neighbours=10, block_rows=10).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = []
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11))
        assert query not in set(rows["vec_id"]) and rows["vec_id"].is_unique
        assert np.allclose(rows["score"], exact[query, rows["vec_id"]], atol=1e-12)
        order = sorted((i for i in range(len(vectors)) if i != query), key=lambda i: (-exact[query, i], i))[:10]
        hits.append(len(set(order) & set(rows["vec_id"])) / 10)
        if query >= 480:
            copies = [i for i in range(480, 540) if i != query]
            assert rows["vec_id"].tolist() == order or set(rows["vec_id"]) <= set(copies) | set(order)
    assert found["query_id"].nunique() == 27 and np.mean(hits) >= 0.95


@pytest.mark.parametrize("spread", [0, 0.1, 0.5, 1])
def test_graph_finds_the_largest_products_for_vectors_of_unequal_length(spread):
    rng = np.random.default_rng(4)
    aims = proximity_graph.directions(rng.normal(size=(2300, 48)))
    vectors, queries = aims[:2000] * rng.lognormal(0, spread, (2000, 1)).astype(np.float32), aims[2000:]
    edges, entries = proximity_graph.build(vectors, degree=48, beam=100, relax=1.2)
    found, _ = proximity_graph.search(proximity_graph.scaled(vectors)[0], edges, queries, entries, beam=192)
    best = np.argsort(-(queries @ vectors.T), axis=1)[:, :20]
    assert np.mean([np.isin(a, b[:20]).mean() for a, b in zip(best, found)]) >= 0.95


def test_graph_takes_very_long_and_very_short_vectors():
    vectors = np.array([[3e38, 3e38], [1e-40, 0], [1, 2], [-1e30, 1]], np.float32)
    edges, entries = proximity_graph.build(vectors, degree=4, beam=4, relax=1.2)
    found, _ = proximity_graph.search(proximity_graph.scaled(vectors)[0], edges, vectors[:1] / 3e38, entries, beam=4)
    assert found[0, 0] == 0 and sorted(found[0]) == [0, 1, 2, 3]


def test_search_returns_all_candidates_of_a_small_table(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [2.0, 0.0], 1, ""), (2, [0.0, 1.0], 1, "")], SCHEMA)
    index = build_index(table)
    queries = spark.createDataFrame([(0, [1.0, 0.0])], "query_id long, vector array<float>")
    assert [tuple(x) for x in search_index(index, queries).orderBy("rank").collect()] == [
        (0, 1, 1, 2.0), (0, 2, 2, 0.0)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    index = build_index(empty)
    assert search_index(index, index.select(F.explode("ids").alias("query_id"), "vector")).count() == 0
    assert find_duplicates(empty).count() == 0


def test_duplicates_match_all_pairs(spark, vectors):
    rows = _rows(vectors)
    found = find_duplicates(spark.createDataFrame(rows + ODD + [(9100, vectors[0].tolist(), None, "x")], SCHEMA))
    found = found.toPandas().set_index("vec_id").sort_index()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    labels = np.array([x[2] for x in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 1000
    assert found["n_links"][:len(rows)].tolist() == linked.sum(1).tolist()
    assert found["component_id"][:len(rows)].tolist() == roots(len(rows), *np.nonzero(linked)).tolist()
    assert (found["n_links"][len(rows):] == 0).all() and found["kept"][len(rows):].all()


def test_buckets_larger_than_a_part_are_compared_whole(spark, vectors, monkeypatch):
    monkeypatch.setattr("roadlens.llm.embedding_duplicates.PART_ROWS", 4)
    rng = np.random.default_rng(2)
    close = vectors[0] + rng.normal(0, 0.01, (40, 16)).astype(np.float32)
    found = find_duplicates(spark.createDataFrame([(i, x.tolist(), 1, "") for i, x in enumerate(close)], SCHEMA))
    assert {tuple(x) for x in found.select("n_links", "component_id").collect()} == {(39, 0)}


def test_hadamard_keeps_lengths_and_close_vectors_share_codes():
    values = np.random.default_rng(3).normal(size=(5, 8))
    assert np.allclose(np.linalg.norm(hadamard(values), axis=1), np.linalg.norm(values, axis=1))
    codes = bucket_codes(np.vstack([values, 2 * values]).astype(np.float32), tables=3, hashes=2)
    assert (codes[:5] == codes[5:]).all() and codes.shape == (10, 3, 3)
