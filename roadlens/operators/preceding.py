"""Events that soon follow others nearby: a backward join bounded in time and in distance along a road.

The earlier events are listed in every cell of road, stretch and time that they can reach; each later event looks into its
own cell alone. Cells are twice the reach long, so an event is listed at most four times, and a busy road is spread over
as many tasks as it has cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cells(first: Column, last: Column, width: int) -> Column:
    return F.sequence(F.floor(first / width), F.floor(last / width))


def preceding_events(events: DataFrame, key: list[str], earlier: DataFrame, label: list[str], metres: int,
                     seconds: int) -> DataFrame:
    """For each event that follows others: ``key``, their number, and the latest of them.

    Both tables have ``road``, ``position`` (whole metres) and ``time`` (whole seconds), none null. An earlier event
    counts if it lies at most ``metres`` away and 1 to ``seconds`` seconds before. Of several latest ones the nearest
    counts, then the one with the least ``label``. Returns ``key``, ``events``, ``seconds_after``, ``metres_apart`` and
    ``latest``, a struct of ``label``.

    Earlier events of the same place and second are counted first and joined as one row. So a mass of records with one
    default place and time costs no more than a single record.
    """
    moments = earlier.groupBy("road", "position", "time").agg(
        F.count(F.lit(1)).alias("_count"), F.min(F.struct(*label)).alias("_label"))
    listed = moments.select(
        F.col("road").alias("_road"), F.col("position").alias("_position"), F.col("time").alias("_time"), "_count",
        "_label", F.explode(_cells(F.col("position") - metres, F.col("position") + metres, 2 * metres)).alias("_stretch"))
    listed = listed.withColumn("_slot", F.explode(_cells(F.col("_time") + 1, F.col("_time") + seconds, 2 * seconds)))

    after, apart = F.col("time") - F.col("_time"), F.abs(F.col("position") - F.col("_position"))
    pairs = events.join(listed, (F.col("road") == F.col("_road"))
                        & (F.floor(F.col("position") / (2 * metres)) == F.col("_stretch"))
                        & (F.floor(F.col("time") / (2 * seconds)) == F.col("_slot"))
                        & after.between(1, seconds) & (apart <= metres))
    latest = F.min(F.struct(after.alias("after"), apart.alias("apart"), "_label")).alias("_latest")
    return pairs.groupBy(*key).agg(F.sum("_count").alias("events"), latest).select(
        *key, "events", F.col("_latest.after").alias("seconds_after"), F.col("_latest.apart").alias("metres_apart"),
        F.col("_latest._label").alias("latest"))
