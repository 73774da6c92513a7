"""Connected components of a graph held as DataFrames, by alternating large-star and small-star rounds.

Both rounds rewire edges towards smaller vertices while keeping each component connected:

* large-star: every vertex links its larger neighbours to the least vertex of its closed neighbourhood;
* small-star: every vertex links itself and its smaller neighbours to the least of them.

The process converges to one star per component around its least vertex in a logarithmic number of rounds, unlike
label propagation, whose rounds grow with the component's diameter (a long chain of events along a road). Each
round is a grouped minimum and a join; the driver sees only whether the edge set changed. Lineage is cut with
``checkpoint()`` into the session's checkpoint directory every round, so a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import checkpoint_dir


def _directed(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    d = _directed(edges)
    m = d.groupBy("src").agg(F.min("dst").alias("m")).withColumn("m", F.least("m", "src"))
    out = d.filter(F.col("dst") > F.col("src")).join(m, "src").select(F.col("dst").alias("src"),
                                                                        F.col("m").alias("dst"))
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    d = _directed(edges)
    low = d.filter(F.col("dst") < F.col("src"))
    m = low.groupBy("src").agg(F.min("dst").alias("m"))
    linked = low.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select(F.col("src"), F.col("m").alias("dst"))
    out = linked.unionByName(own)
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the least ``label`` of its component.

    ``vertices`` has ``v`` (an orderable id) and ``label`` (orderable); ``edges`` has ``src`` and ``dst``
    (undirected). Returns ``(v, label)``.
    """
    checkpoint_dir(vertices.sparkSession)
    current = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        if _same(nxt, current):
            break
        current = nxt
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # current is a set of stars: leaf -> root (least vertex). Vertices without an edge root themselves.
    roots = current.groupBy("src").agg(F.min("dst").alias("root"))
    v = vertices.select("v", "label")
    rooted = v.join(roots.withColumnRenamed("src", "v"), "v", "left").withColumn(
        "root", F.coalesce(F.col("root"), F.col("v")))
    comp = rooted.groupBy("root").agg(F.min("label").alias("comp_label"))
    return rooted.join(comp, "root").select("v", F.col("comp_label").alias("label"))
