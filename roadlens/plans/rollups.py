"""Per-accident roll-ups of vehicles and victims, and the reports built directly on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import rollups as R
from roadlens.plans.accident_set import (
    ACCIDENTS_SQL_CTE, OPERATOR_SQL_CTE, SQL_OPERATOR, VICTIM_CLASSES_SQL_CTE, accident_rows,
)
from roadlens.operators.recode import operator_label
from roadlens.schemas import KEY
from roadlens.sources.tables import SourceTables, tables_of


def vehicle_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per key with a kept vehicle row: the packed 'GROUP=n|...' multiset and the vehicle count."""
    t = tables_of(spark, source_dir)
    return R.vehicle_summary(R.vehicle_groups(t.vehicle, t.recode_entry))


def victim_severity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per key with a closed victim row: six severity counts, injured total and accident category."""
    t = tables_of(spark, source_dir)
    return R.victim_counts(R.victim_classes(t.victim, t.recode_entry)).select(
        *KEY, *R.SEVERITY_COLUMNS, F.col("injured").cast("long"), "category")


def accidents_with_victims(t: SourceTables, accidents: DataFrame | None = None) -> DataFrame:
    """Accident rows with their six severity counts, injured and fatalities (0 without victims)."""
    accidents = accident_rows(t) if accidents is None else accidents
    counts = R.victim_counts(R.victim_classes(t.victim, t.recode_entry)).drop("injured", "category")
    out = accidents.join(counts, KEY, "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in R.SEVERITY_COLUMNS})
    return out.withColumn("injured", R.injured()).withColumn("fatalities", F.col("fatal"))


def accident_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each accident with its vehicle summary and victim counts; childless accidents keep zeros and the sentinel."""
    t = tables_of(spark, source_dir)
    accidents = accident_rows(t).select(*KEY)
    vehicles = R.vehicle_summary(R.vehicle_groups(t.vehicle, t.recode_entry))
    victims = R.victim_counts(R.victim_classes(t.victim, t.recode_entry))
    out = R.attach_rollups(accidents, vehicles, victims)
    return out.select(*KEY, "vehicles", *R.SEVERITY_COLUMNS, F.col("injured").cast("long"), "category")


def operator_casualty_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-period accidents, injured, fatalities and fatal accidents per operator label."""
    t = tables_of(spark, source_dir)
    rows = accidents_with_victims(t).select(*KEY, "injured", "fatalities")
    per_op = rows.groupBy("cod_concessionaria").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.sum("injured").alias("injured"),
        F.sum("fatalities").alias("fatalities"),
        F.count_if(F.col("fatalities") > 0).alias("fatal_accidents"),
    )
    labelled = operator_label(per_op, t.recode_entry)
    return labelled.groupBy("operator").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("accidents", "injured", "fatalities", "fatal_accidents")])


# Reference SQL (DuckDB).

VEHICLE_GROUPS_SQL_CTE = r"""
vehicle_groups AS (
  SELECT v.cod_concessionaria, v.num_ocorrencia, coalesce(r.valor_destino, v.g) AS grp
  FROM (SELECT cod_concessionaria, num_ocorrencia,
               regexp_replace(upper(desc_grupo_veic_concessionaria),
                 '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
                 '', 'g') AS g
        FROM vehicle
        WHERE cod_status = 'F' AND desc_grupo_veic_concessionaria IS NOT NULL
          AND desc_grupo_veic_concessionaria <> '') v
  LEFT JOIN (SELECT DISTINCT valor_origem, valor_destino FROM recode_entry WHERE dominio = 'veiculo') r
    ON v.g = r.valor_origem
)"""

VEHICLE_SUMMARY_SQL = f"""
WITH {VEHICLE_GROUPS_SQL_CTE.strip()},
counts AS (SELECT cod_concessionaria, num_ocorrencia, grp, count(*) AS n FROM vehicle_groups GROUP BY ALL)
SELECT cod_concessionaria, num_ocorrencia,
       string_agg(grp || '=' || CAST(n AS VARCHAR), '|' ORDER BY grp COLLATE "binary") AS vehicles,
       CAST(sum(n) AS BIGINT) AS vehicle_count
FROM counts GROUP BY cod_concessionaria, num_ocorrencia
"""

_VICTIM_COUNTS_ONLY = VICTIM_CLASSES_SQL_CTE.split("accident_victims AS")[0].rstrip().rstrip(",")

VICTIM_SEVERITY_COUNTS_SQL = f"""
WITH {_VICTIM_COUNTS_ONLY.strip()}
SELECT cod_concessionaria, num_ocorrencia, seminfo, ilesa, leve, moderada, grave, fatal,
       leve + moderada + grave AS injured,
       CASE WHEN fatal > 0 THEN 'ACIDENTE FATAL' WHEN leve + moderada + grave > 0 THEN 'ACIDENTE COM FERIDOS'
            ELSE 'ACIDENTE SEM VITIMAS' END AS category
FROM victim_counts
"""

ACCIDENT_ROLLUPS_SQL = f"""
WITH {ACCIDENTS_SQL_CTE.strip()},
{_VICTIM_COUNTS_ONLY.strip()},
{VEHICLE_GROUPS_SQL_CTE.strip()},
vcounts AS (SELECT cod_concessionaria, num_ocorrencia, grp, count(*) AS n FROM vehicle_groups GROUP BY ALL),
vsum AS (SELECT cod_concessionaria, num_ocorrencia,
                string_agg(grp || '=' || CAST(n AS VARCHAR), '|' ORDER BY grp COLLATE "binary") AS vehicles
         FROM vcounts GROUP BY ALL),
j AS (
  SELECT a.cod_concessionaria, a.num_ocorrencia, coalesce(vs.vehicles, 'NÃO INFORMADO') AS vehicles,
         coalesce(vc.seminfo, 0) AS seminfo, coalesce(vc.ilesa, 0) AS ilesa, coalesce(vc.leve, 0) AS leve,
         coalesce(vc.moderada, 0) AS moderada, coalesce(vc.grave, 0) AS grave, coalesce(vc.fatal, 0) AS fatal
  FROM accidents a
  LEFT JOIN vsum vs USING (cod_concessionaria, num_ocorrencia)
  LEFT JOIN victim_counts vc USING (cod_concessionaria, num_ocorrencia)
)
SELECT *, leve + moderada + grave AS injured,
       CASE WHEN fatal > 0 THEN 'ACIDENTE FATAL' WHEN leve + moderada + grave > 0 THEN 'ACIDENTE COM FERIDOS'
            ELSE 'ACIDENTE SEM VITIMAS' END AS category
FROM j
"""

OPERATOR_CASUALTY_SUMMARY_SQL = f"""
WITH {ACCIDENTS_SQL_CTE.strip()},
{VICTIM_CLASSES_SQL_CTE.strip()},
{OPERATOR_SQL_CTE.strip()}
SELECT {SQL_OPERATOR.format(c="cod_concessionaria")} AS operator, count(*) AS accidents,
       CAST(sum(injured) AS BIGINT) AS injured, CAST(sum(fatalities) AS BIGINT) AS fatalities,
       count(*) FILTER (WHERE fatalities > 0) AS fatal_accidents
FROM accident_victims GROUP BY 1
"""
