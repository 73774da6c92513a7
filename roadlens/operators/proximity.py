"""Transitive proximity groups of events along a road: the same road, close in km and close in time.

Two events link when ``|Δkm| <= km_gap`` and ``|Δt| <= seconds_gap``; groups are the connected components.

No step emits all pairs of a dense group. Events are placed in grid cells of ``km_gap`` × ``seconds_gap``; two
events of one cell always link (both differences are below the gaps), so each cell is one node. Two neighbouring
cells link if any cross pair links, decided exactly without pairs:

* cells adjacent in km only: the gap between the upper cell's least km and the lower cell's greatest km;
* cells adjacent in time only: the same with times;
* diagonal cells: for each event of the later-km cell, the latest time among events of the other cell whose km
  is within reach, a running maximum over a km-sorted window (an as-of lookup).

Connected components then run on the cell graph, which is at most as large as the events and usually far smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.components import connected_components
from roadlens.session import checkpoint_dir


def _cells(events: DataFrame, km_gap: float, seconds_gap: int) -> DataFrame:
    return events.withColumns({
        "kc": F.floor(F.col("km") / km_gap).cast("long"),
        "tc": F.floor(F.col("t") / seconds_gap).cast("long"),
    })


def _cell_id(road="road", kc="kc", tc="tc") -> F.Column:
    return F.struct(F.col(road).alias("road"), F.col(kc).alias("kc"), F.col(tc).alias("tc"))


def proximity_groups(events: DataFrame, node_label: F.Column, km_gap: float = 0.5, seconds_gap: int = 3600
                     ) -> DataFrame:
    """Group label for every event in a group of two or more.

    ``events`` has columns ``road``, ``km`` (double), ``t`` (seconds, long) and any others; ``node_label`` is an
    orderable expression unique per event (the group label is the least one). Returns the events with ``group``
    (the least node label of the group) and ``group_size``.
    """
    checkpoint_dir(events.sparkSession)
    # The events feed several branches below; materialising them once keeps the upstream plan from rerunning.
    ev = (_cells(events, km_gap, seconds_gap).withColumn("__label", node_label).withColumn("cell", _cell_id())
          .checkpoint(eager=True))
    stats = ev.groupBy("cell", "road", "kc", "tc").agg(
        F.min("__label").alias("label"), F.count(F.lit(1)).alias("n"),
        F.min("km").alias("min_km"), F.max("km").alias("max_km"), F.min("t").alias("min_t"), F.max("t").alias("max_t"))
    stats = stats.checkpoint(eager=True)

    # Orthogonal neighbours: one comparison of extremes per cell pair.
    a, b = stats.alias("a"), stats.alias("b")
    km_next = a.join(b, (F.col("a.road") == F.col("b.road")) & (F.col("b.kc") == F.col("a.kc") + 1)
                     & (F.col("b.tc") == F.col("a.tc")))
    km_edges = km_next.filter(F.col("b.min_km") - F.col("a.max_km") <= km_gap).select(
        F.col("a.cell").alias("src"), F.col("b.cell").alias("dst"))
    t_next = a.join(b, (F.col("a.road") == F.col("b.road")) & (F.col("b.kc") == F.col("a.kc"))
                    & (F.col("b.tc") == F.col("a.tc") + 1))
    t_edges = t_next.filter(F.col("b.min_t") - F.col("a.max_t") <= seconds_gap).select(
        F.col("a.cell").alias("src"), F.col("b.cell").alias("dst"))

    diag_edges = _diagonal_edges(ev, km_gap, seconds_gap, +1).unionByName(
        _diagonal_edges(ev, km_gap, seconds_gap, -1))
    edges = km_edges.unionByName(t_edges).unionByName(diag_edges).checkpoint(eager=True)

    # Only cells with a link need the iterative step; any other cell is a group on its own.
    vertices = stats.select(F.col("cell").alias("v"), "label")
    linked = edges.select(F.col("src").alias("v")).unionByName(edges.select(F.col("dst").alias("v"))).distinct()
    linked_labels = connected_components(vertices.join(linked, "v", "left_semi"), edges)
    labels = vertices.join(linked, "v", "left_anti").unionByName(linked_labels)
    sizes = stats.select(F.col("cell").alias("v"), "n").join(labels, "v").groupBy("label").agg(
        F.sum("n").alias("group_size"))
    cell_group = labels.join(sizes, "label").filter(F.col("group_size") >= 2).select(
        F.col("v").alias("cell"), F.col("label").alias("group"), "group_size")
    return ev.join(cell_group, "cell").drop("cell", "kc", "tc", "__label")


def _diagonal_edges(ev: DataFrame, km_gap: float, seconds_gap: int, dt_sign: int) -> DataFrame:
    """Links between a cell (kc, tc) and its diagonal neighbour (kc + 1, tc + dt_sign).

    For an event q of the upper-km cell, a partner p of the lower cell needs p.km >= q.km - km_gap and a time
    within reach: with dt_sign = +1 (q later), p.t >= q.t - seconds_gap, so the best partner has the greatest
    time among p.km >= q.km - km_gap; with dt_sign = -1 (q earlier), p.t <= q.t + seconds_gap, so the best partner
    has the least time. Both are running extremes over the pair's events sorted by km descending.
    """
    # Only each cell's extreme time per position matters for the test, which bounds a window partition by the
    # number of distinct positions in a cell (at most km_gap for integer positions), however dense the cell is.
    lower_t = F.max("t") if dt_sign > 0 else F.min("t")
    upper_t = F.min("t") if dt_sign > 0 else F.max("t")
    lower = ev.groupBy("road", "kc", "tc", "cell", "km").agg(lower_t.alias("t"))
    upper = ev.groupBy("road", "kc", "tc", "cell", "km").agg(upper_t.alias("t"))
    pair_lower = lower.select(
        "road", F.col("kc").alias("pkc"), F.col("tc").alias("ptc"), F.col("cell").alias("pcell"),
        F.col("km").alias("key"), F.lit(0).alias("kind"), F.col("t").alias("val"), F.lit(None).cast("long").alias("need"))
    pair_upper = upper.select(
        "road", (F.col("kc") - 1).alias("pkc"), (F.col("tc") - dt_sign).alias("ptc"), F.lit(None).alias("pcell"),
        (F.col("km") - km_gap).alias("key"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("val"),
        (F.col("t") - dt_sign * seconds_gap).alias("need"))
    both = pair_lower.unionByName(pair_upper, allowMissingColumns=True)
    w = (Window.partitionBy("road", "pkc", "ptc").orderBy(F.col("key").desc(), F.col("kind").asc())
         .rowsBetween(Window.unboundedPreceding, 0))
    best = F.max("val").over(w) if dt_sign > 0 else F.min("val").over(w)
    marked = both.withColumn("best", best)
    hit = (F.col("best") >= F.col("need")) if dt_sign > 0 else (F.col("best") <= F.col("need"))
    linked = marked.filter((F.col("kind") == 1) & hit).select("road", "pkc", "ptc").distinct()
    has_lower = pair_lower.select("road", "pkc", "ptc").distinct()
    linked = linked.join(has_lower, ["road", "pkc", "ptc"], "left_semi")
    return linked.select(
        _cell_id("road", "pkc", "ptc").alias("src"),
        F.struct(F.col("road").alias("road"), (F.col("pkc") + 1).alias("kc"),
                 (F.col("ptc") + dt_sign).alias("tc")).alias("dst"))
