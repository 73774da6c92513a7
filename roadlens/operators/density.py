"""Density clusters of events along a road (DBSCAN on the km axis).

A *core* event has at least ``min_points`` events (itself included) within ``eps`` on the same road. Core events
whose successive gaps are at most ``eps`` form one cluster; a non-core event within ``eps`` of a core event joins
the cluster of its nearest core event (ties to the lower position); other events are noise.

Nothing is computed over a whole road in one window, since one road can hold a large share of all events:

* neighbour counts and nearest cores use windows partitioned by (road, bin) of width ``eps``, each bin holding its
  own events plus copies of the two adjacent bins' events as context;
* cluster numbering needs the previous core event along the road, which comes from per-bin summaries (one row per
  non-empty bin) scanned with a small window per road.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_context(df: DataFrame, eps: int) -> DataFrame:
    """Each event copied into its own bin (home) and the two neighbouring bins (context)."""
    b = F.floor(F.col("pos") / eps).cast("long")
    return (df.withColumn("home_bin", b)
            .withColumn("part_bin", F.explode(F.array(b - 1, b, b + 1)))
            .withColumn("is_home", F.col("part_bin") == F.col("home_bin")))


def density_clusters(events: DataFrame, eps: int = 500, min_points: int = 5) -> DataFrame:
    """Adds ``role`` ('core', 'border', 'noise') and ``cluster_start`` (position of the cluster's first core event,
    null for noise) to events with columns ``road`` and ``pos`` (integer position, e.g. metres).

    Events at the same position share their role and cluster, so the work runs on distinct (road, pos) with a
    count: a bin of ``eps`` integer positions holds at most ``eps`` rows however many events pile up in it, and
    the result is joined back to the events at the end.
    """
    positions = events.groupBy("road", "pos").agg(F.count(F.lit(1)).alias("__n"))
    ctx = _with_context(positions, eps)
    part = ["road", "part_bin"]
    near = Window.partitionBy(*part).orderBy("pos").rangeBetween(-eps, eps)
    counted = ctx.withColumn("neighbours", F.sum("__n").over(near)).filter("is_home").drop("is_home", "part_bin")
    core = counted.withColumn("is_core", F.col("neighbours") >= min_points).drop("neighbours", "__n")

    # Cluster starts: a core event whose previous core event on the road is farther than eps (or absent).
    cores = core.filter("is_core").select("road", "home_bin", "pos")
    bin_stats = cores.groupBy("road", "home_bin").agg(F.max("pos").alias("bin_max"))
    by_bin = Window.partitionBy("road").orderBy("home_bin")
    bin_prev = bin_stats.withColumn("prev_bin_max", F.lag("bin_max").over(by_bin)).select(
        "road", "home_bin", "prev_bin_max")
    in_bin = Window.partitionBy("road", "home_bin").orderBy("pos")
    starts = (cores.join(bin_prev, ["road", "home_bin"])
              .withColumn("prev_core", F.coalesce(F.lag("pos").over(in_bin), F.col("prev_bin_max")))
              .withColumn("is_start", F.col("prev_core").isNull() | (F.col("pos") - F.col("prev_core") > eps)))
    # The cluster of a core event is the latest start at or before it: latest start within its bin, else the
    # latest start of earlier bins (a running maximum over the road's bin summaries).
    start_stats = starts.groupBy("road", "home_bin").agg(
        F.max(F.when(F.col("is_start"), F.col("pos"))).alias("bin_last_start"))
    upto = Window.partitionBy("road").orderBy("home_bin").rowsBetween(Window.unboundedPreceding, -1)
    carry = start_stats.withColumn("carried_start", F.max("bin_last_start").over(upto)).select(
        "road", "home_bin", "carried_start")
    running = Window.partitionBy("road", "home_bin").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    core_cluster = (starts.join(carry, ["road", "home_bin"])
                    .withColumn("cluster_start", F.coalesce(F.max(F.when(F.col("is_start"), F.col("pos"))).over(running),
                                                            F.col("carried_start")))
                    .select("road", "pos", "cluster_start"))

    # Border events: nearest core event within eps, looked up among the bin's context copies.
    core_c = core.join(core_cluster, ["road", "pos"], "left")
    ctx2 = _with_context(core_c.drop("home_bin"), eps)
    core_pos = F.when(F.col("is_core"), F.col("pos"))
    core_start = F.when(F.col("is_core"), F.col("cluster_start"))
    before = Window.partitionBy("road", "part_bin").orderBy("pos", F.col("is_core").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    after = Window.partitionBy("road", "part_bin").orderBy("pos", F.col("is_core").desc()).rowsBetween(
        0, Window.unboundedFollowing)
    looked = ctx2.select(
        "*",
        F.last(core_pos, ignorenulls=True).over(before).alias("prev_core_pos"),
        F.last(core_start, ignorenulls=True).over(before).alias("prev_core_start"),
        F.first(core_pos, ignorenulls=True).over(after).alias("next_core_pos"),
        F.first(core_start, ignorenulls=True).over(after).alias("next_core_start"),
    ).filter("is_home")
    d_prev = F.col("pos") - F.col("prev_core_pos")
    d_next = F.col("next_core_pos") - F.col("pos")
    use_prev = F.col("prev_core_pos").isNotNull() & (d_prev <= eps) & (
        F.col("next_core_pos").isNull() | (d_next > eps) | (d_prev <= d_next))
    use_next = F.col("next_core_pos").isNotNull() & (d_next <= eps)
    border_start = F.when(use_prev, F.col("prev_core_start")).when(use_next, F.col("next_core_start"))
    out = looked.withColumn("cluster_start", F.when(F.col("is_core"), F.col("cluster_start")).otherwise(border_start))
    role = F.when(F.col("is_core"), F.lit("core")).when(F.col("cluster_start").isNotNull(), F.lit("border")).otherwise(
        F.lit("noise"))
    labelled = out.select("road", "pos", role.alias("role"), "cluster_start")
    return events.join(labelled, ["road", "pos"], "left").select(*events.columns, "role", "cluster_start")
