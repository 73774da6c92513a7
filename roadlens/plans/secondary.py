"""Accidents that soon followed another incident nearby, where faster clearance could have prevented a crash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.dates import in_valid_period, parse_yyyymmdd, seconds_of_day
from roadlens.operators.preceding import preceding_events
from roadlens.plans.accident_set import ACCIDENTS_SQL_CTE, SQL_DATE, is_reportable
from roadlens.schemas import KEY
from roadlens.session import stored
from roadlens.sources.tables import tables_of

# How far away and how long before an incident may have been.
METRES = 2000
SECONDS = 7200


def secondary_accidents(spark: SparkSession, source_dir: str, metres: int = METRES, seconds: int = SECONDS
                        ) -> DataFrame:
    """Accidents with the incidents that preceded them on the same road, breakdowns included.

    Any closed occurrence is an incident. Both sides need a road, a km, a real date and a valid time. Returns one row for
    each accident that follows an incident: how many there were, and the key and distances of the latest; of several
    latest ones the nearest counts, then the one with the least key.
    """
    t = tables_of(spark, source_dir)
    time = F.unix_date(parse_yyyymmdd("data_ocorrencia")).cast("long") * 86400 + seconds_of_day("hora_ocorrencia")
    position = F.col("num_km").cast("long") * 1000 + F.coalesce("qtd_complemento", F.lit(0))
    incidents = t.current_occurrence().filter(F.col("cod_status") == "F").select(
        *KEY, F.col("nome_reduzido_rodovia").alias("road"), position.alias("position"), time.alias("time"),
        (is_reportable() & in_valid_period("data_ocorrencia")).alias("reportable")).filter(
        F.col("road").isNotNull() & F.col("position").isNotNull() & F.col("time").isNotNull())
    # Both sides of the search read these few columns; without the table each would find the current rows again.
    incidents = stored(incidents, "incidents")
    closed = t.current_accident().filter(F.col("cod_status") == "F").select(*KEY)
    accidents = incidents.filter("reportable").join(closed, KEY, "left_semi")
    found = preceding_events(accidents, KEY, incidents, KEY, metres, seconds)
    return found.select(
        *KEY, F.col("events").alias("incidents"), F.col("latest.cod_concessionaria").alias("prior_operator"),
        F.col("latest.num_ocorrencia").alias("prior_occurrence"), "seconds_after", "metres_apart")


def _moment_sql(rows: str) -> str:
    """Rows with a road, a km and a valid moment, in metres along the road and seconds since 1970."""
    clock = "try_strptime(lpad(hora_ocorrencia, 6, '0'), '%H%M%S')"
    return (f"SELECT cod_concessionaria AS c, num_ocorrencia AS n, nome_reduzido_rodovia AS road, "
            f"CAST(num_km AS BIGINT) * 1000 + coalesce(qtd_complemento, 0) AS m, "
            f"CAST(epoch({SQL_DATE.format(c='data_ocorrencia')}) + epoch({clock}::TIME) AS BIGINT) AS t FROM {rows} "
            f"WHERE cod_status = 'F' AND regexp_full_match(hora_ocorrencia, '[0-9]{{1,6}}') AND {clock} IS NOT NULL "
            f"AND num_km IS NOT NULL AND nome_reduzido_rodovia IS NOT NULL "
            f"AND {SQL_DATE.format(c='data_ocorrencia')} IS NOT NULL")


SECONDARY_ACCIDENTS_SQL = f"""
WITH {ACCIDENTS_SQL_CTE.strip()},
later AS ({_moment_sql("accidents")}),
earlier AS ({_moment_sql("cur_occ")}),
pairs AS (
  SELECT a.c, a.n, i.c AS pc, i.n AS pn, a.t - i.t AS after, abs(a.m - i.m) AS apart
  FROM later a JOIN earlier i ON a.road = i.road AND abs(a.m - i.m) <= 2000 AND a.t - i.t BETWEEN 1 AND 7200)
SELECT c AS cod_concessionaria, n AS num_ocorrencia, count(*) OVER (PARTITION BY c, n) AS incidents,
       pc AS prior_operator, pn AS prior_occurrence, after AS seconds_after, apart AS metres_apart
FROM pairs QUALIFY row_number() OVER (PARTITION BY c, n ORDER BY after, apart, pc, pn) = 1
"""
