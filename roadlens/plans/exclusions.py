"""Why an accident record is missing from the yearly publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.dates import in_period
from roadlens.plans.accident_set import CURRENT_ACCIDENT_SQL, CURRENT_OCCURRENCE_SQL, EXCLUDED_ROADS
from roadlens.schemas import KEY
from roadlens.sources.tables import tables_of


def exclusion_rules() -> dict[str, Column]:
    """Each rule that keeps a closed accident out, on the columns of its current occurrence row, in published order."""
    road, flag = F.col("nome_reduzido_rodovia"), F.coalesce("ind_relatorio_concessionaria", F.lit(0))
    return {
        "occurrence_status": F.col("cod_status") != "F",
        "not_reported": flag != 1,
        "outside_concession": F.coalesce("ind_fora_concessao", F.lit(0)) != 0,
        "not_located": F.coalesce("ind_nao_localizado", F.lit(0)) != 0,
        "road": road.isNull() | road.isin(*EXCLUDED_ROADS),
        "date": ~F.coalesce(in_period("data_ocorrencia"), F.lit(False)),
    }


def accident_exclusion_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each accident record is published and, if not, every rule that keeps it out, joined by commas.

    One row for each accident key. Rules look at current rows only. An accident without any occurrence row has
    ``no_occurrence`` and none of the rules on occurrences.
    """
    t = tables_of(spark, source_dir)
    accidents = t.current_accident().select(*KEY, F.col("cod_status").alias("_accident_status"))
    rules = F.concat_ws(",", *[F.when(broken, F.lit(name)) for name, broken in exclusion_rules().items()])
    occurrences = t.current_occurrence().select(*KEY, rules.alias("_rules"))
    reasons = F.concat_ws(
        ",", F.when(F.col("_accident_status") != "F", F.lit("accident_status")),
        F.when(F.col("_rules").isNull(), F.lit("no_occurrence")).when(F.col("_rules") != "", F.col("_rules")))
    return accidents.join(occurrences, KEY, "left").select(
        *KEY, (reasons == "").alias("included"), F.nullif(reasons, F.lit("")).alias("reasons"))


ACCIDENT_EXCLUSION_AUDIT_SQL = f"""
WITH o AS ({CURRENT_OCCURRENCE_SQL}), a AS ({CURRENT_ACCIDENT_SQL}),
audit AS (
  SELECT a.cod_concessionaria, a.num_ocorrencia, concat_ws(',',
    CASE WHEN a.cod_status <> 'F' THEN 'accident_status' END,
    CASE WHEN o.num_ocorrencia IS NULL THEN 'no_occurrence' ELSE nullif(concat_ws(',',
      CASE WHEN o.cod_status <> 'F' THEN 'occurrence_status' END,
      CASE WHEN o.ind_relatorio_concessionaria IS DISTINCT FROM 1 THEN 'not_reported' END,
      CASE WHEN o.ind_fora_concessao <> 0 THEN 'outside_concession' END,
      CASE WHEN o.ind_nao_localizado <> 0 THEN 'not_located' END,
      CASE WHEN coalesce(o.nome_reduzido_rodovia, 'FORA') IN ('SP000', 'FORA') THEN 'road' END,
      CASE WHEN o.data_ocorrencia IS NULL OR o.data_ocorrencia // 10000 NOT BETWEEN 2020 AND 2026
             OR o.data_ocorrencia % 10000 NOT BETWEEN 101 AND 1231 THEN 'date' END), '') END) AS reasons
  FROM a LEFT JOIN o USING (cod_concessionaria, num_ocorrencia))
SELECT cod_concessionaria, num_ocorrencia, reasons = '' AS included, nullif(reasons, '') AS reasons FROM audit
"""
