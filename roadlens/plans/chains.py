"""Chains of linked accidents: same road, within half a kilometre and one hour, connected transitively.

Secondary collisions and pile-ups are recorded as separate accidents; chaining them shows which accidents belong
to one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.dates import parse_yyyymmdd, seconds_of_day
from roadlens.operators.density import density_clusters
from roadlens.operators.proximity import proximity_groups
from roadlens.plans.accident_set import ACCIDENTS_SQL_CTE, accident_rows
from roadlens.schemas import KEY
from roadlens.sources.tables import tables_of

# Link thresholds: 500 metres along the road and 3600 seconds.
CHAIN_METRES = 500
CHAIN_SECONDS = 3600


def accident_event_chains(spark: SparkSession, source_dir: str, metres: int = CHAIN_METRES,
                          seconds: int = CHAIN_SECONDS) -> DataFrame:
    """Accidents in chains of two or more: chain id (least occurrence number) and chain size.

    Positions are whole metres (km × 1000 + complement) and times whole seconds, so the thresholds are compared
    exactly, without floating-point rounding.
    """
    t = tables_of(spark, source_dir)
    secs = seconds_of_day("hora_ocorrencia")
    rows = accident_rows(t).filter(secs.isNotNull() & F.col("num_km").isNotNull()).select(
        *KEY, F.col("nome_reduzido_rodovia").alias("road"),
        (F.col("num_km").cast("long") * 1000 + F.coalesce(F.col("qtd_complemento"), F.lit(0))).alias("km"),
        (F.unix_date(parse_yyyymmdd("data_ocorrencia")).cast("long") * 86400 + secs).alias("t"))
    label = F.struct(F.col("num_ocorrencia").alias("n"), F.col("cod_concessionaria").alias("c"))
    groups = proximity_groups(rows, label, km_gap=float(metres), seconds_gap=seconds)
    return groups.select(*KEY, F.col("group.n").alias("chain_id"), F.col("group_size").cast("long").alias("chain_size"))


ACCIDENT_EVENT_CHAINS_SQL = f"""
WITH RECURSIVE {ACCIDENTS_SQL_CTE.strip()},
ev AS (
  SELECT cod_concessionaria AS c, num_ocorrencia AS n, nome_reduzido_rodovia AS road,
         CAST(num_km AS BIGINT) * 1000 + coalesce(qtd_complemento, 0) AS m,
         epoch(event_date) + CAST(substr(lpad(hora_ocorrencia, 6, '0'), 1, 2) AS INT) * 3600
           + CAST(substr(lpad(hora_ocorrencia, 6, '0'), 3, 2) AS INT) * 60
           + CAST(substr(lpad(hora_ocorrencia, 6, '0'), 5, 2) AS INT) AS t
  FROM accidents
  WHERE num_km IS NOT NULL AND regexp_full_match(hora_ocorrencia, '[0-9]{{1,6}}')
    AND CAST(substr(lpad(hora_ocorrencia, 6, '0'), 1, 2) AS INT) <= 23
    AND CAST(substr(lpad(hora_ocorrencia, 6, '0'), 3, 2) AS INT) <= 59
    AND CAST(substr(lpad(hora_ocorrencia, 6, '0'), 5, 2) AS INT) <= 59),
e AS (SELECT a.c AS c1, a.n AS n1, b.c AS c2, b.n AS n2 FROM ev a JOIN ev b
        ON a.road = b.road AND abs(a.m - b.m) <= 500 AND abs(a.t - b.t) <= 3600
       AND (a.c <> b.c OR a.n <> b.n)),
reach(c, n, lc, ln) AS (
  SELECT c1, n1, c1, n1 FROM e
  UNION
  SELECT e.c2, e.n2, r.lc, r.ln FROM reach r JOIN e ON e.c1 = r.c AND e.n1 = r.n),
lab AS (SELECT c, n, min((ln, lc)) AS label FROM reach GROUP BY c, n)
SELECT c AS cod_concessionaria, n AS num_ocorrencia, label[1] AS chain_id,
       count(*) OVER (PARTITION BY label) AS chain_size
FROM lab
"""


def density_hotspot_clusters(spark: SparkSession, source_dir: str, eps_metres: int = 500, min_points: int = 5
                             ) -> DataFrame:
    """Dense stretches of accidents along each road, for hotspot maps; sparse accidents are left as noise.

    An accident is a core point when at least ``min_points`` accidents (itself included) lie within
    ``eps_metres`` on the same road; clusters are runs of core points with gaps of at most ``eps_metres`` plus the
    border accidents near them. ``cluster_id`` is the road and the km of the cluster's first core accident.
    ``latitude`` and ``longitude`` are those of the accident's km marker, null where the km has none; of several
    markers the one with the least coordinates counts.
    """
    t = tables_of(spark, source_dir)
    rows = accident_rows(t).filter(F.col("num_km").isNotNull()).select(
        *KEY, F.col("nome_reduzido_rodovia").alias("road"), "num_km",
        (F.col("num_km").cast("long") * 1000 + F.coalesce(F.col("qtd_complemento"), F.lit(0))).alias("pos"))
    clustered = density_clusters(rows, eps=eps_metres, min_points=min_points)
    located = t.km_marker.df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy(
        F.col("rodovia").alias("road"), F.col("km").alias("num_km")).agg(F.min(F.struct("lat", "lon")).alias("place"))
    cluster_id = F.when(F.col("cluster_start").isNotNull(),
                        F.concat(F.col("road"), F.lit("@"), F.format_string("%.3f", F.col("cluster_start") / 1000.0)))
    out = clustered.join(t.km_marker.derive(located).side(), ["road", "num_km"], "left").select(
        *KEY, "road", (F.col("pos") / 1000.0).alias("km"), F.col("place.lat").alias("latitude"),
        F.col("place.lon").alias("longitude"), "role", cluster_id.alias("cluster_id"))
    # Noise has no cluster to look up. Its own position as the key spreads it over the tasks of the join.
    out = out.withColumn("__group", F.coalesce("cluster_id", F.concat_ws("#", "road", F.col("km").cast("string"))))
    sizes = out.filter(F.col("cluster_id").isNotNull()).groupBy("__group").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(sizes, "__group", "left").select(
        *KEY, "road", "km", "latitude", "longitude", "role", "cluster_id", "cluster_size")
