"""Combinations of conditions under which accidents are fatal more often than average."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.text import standardise_text
from roadlens.operators.recode import recode
from roadlens.operators.rollups import victim_classes
from roadlens.plans.accident_set import accident_rows, accident_slices_sql
from roadlens.schemas import KEY
from roadlens.session import stored
from roadlens.sources.tables import tables_of

# Least share of all accidents that a reported combination has.
LEAST_SHARE = 0.01

# Condition, its source column, and the dictionary domain that recodes it, if any.
CONDITIONS = [
    ("weather", "desc_cond_meteorol_concessionaria", "clima"),
    ("visibility", "desc_cond_visibil_concessionaria", "visibilidade"),
    ("class", "desc_class_acid_concessionaria", "classe"),
    ("profile", "desc_perfil_pista", "perfil"),
    ("layout", "desc_tracado_pista", None),
]


def common_combinations(rows: DataFrame, columns: list[str], totals: list[str], least: float) -> DataFrame:
    """Sums of ``totals`` for every combination of values of any subset of ``columns`` that is common enough.

    A combination is kept if its sum of the first of ``totals`` is at least ``least``. Columns outside the subset are
    null, so no value in ``rows`` may be. A combination is no more common than each of its values: values that are too
    rare on their own are blanked first, which leaves few distinct rows to combine.
    """
    known = rows.select(*columns, *totals)
    for column in columns:
        common = rows.groupBy(column).agg(F.sum(totals[0]).alias("_sum")).filter(F.col("_sum") >= least)
        # No more values than the least share fits into the whole.
        values = F.broadcast(common.select(F.col(column).alias("_value")))
        known = known.join(values, F.col(column) == F.col("_value"), "left").withColumn(
            column, F.col("_value")).drop("_value")
    known = known.groupBy(*columns).agg(*[F.sum(total).alias(total) for total in totals])
    blanked = [(F.grouping(column) == 0) & F.col(column).isNull() for column in columns]
    combined = known.cube(*columns).agg(
        *[F.sum(total).alias(total) for total in totals], reduce(lambda a, b: a | b, blanked).alias("_blanked"))
    return combined.filter(~F.col("_blanked") & (F.col(totals[0]) >= least)).drop("_blanked")


def fatal_condition_combinations(spark: SparkSession, source_dir: str, least_share: float = LEAST_SHARE) -> DataFrame:
    """Accidents and fatal accidents for each common combination of conditions, compared with all accidents.

    Conditions are standardised and recoded. One row for every combination of values of any of them that at least
    ``least_share`` of all accidents have, also the empty one; the others are null. ``lift`` above 1 means fatal more
    often than average; it is null if no accident was fatal. Without accidents there are no rows.
    """
    t = tables_of(spark, source_dir)
    fatal = victim_classes(t.victim, t.recode_entry).filter(F.col("severity") == "FATAL").select(
        *KEY, F.lit(1).alias("fatal")).distinct()
    counts = accident_rows(t, period="slices").join(fatal, KEY, "left").groupBy(
        *[column for _, column, _ in CONDITIONS]).agg(
        F.count(F.lit(1)).alias("accidents"), F.count("fatal").alias("fatal_accidents"))
    for name, column, domain in CONDITIONS:
        counts = counts.withColumn(name, standardise_text(column))
        if domain:
            counts = recode(counts, name, t.recode_entry, domain, name)
    names, totals = [name for name, _, _ in CONDITIONS], ["accidents", "fatal_accidents"]
    # Written once, since each condition and the combinations read it again.
    counts = stored(counts.groupBy(*names).agg(*[F.sum(total).alias(total) for total in totals]), "conditions")
    everything = counts.agg(*[F.coalesce(F.sum(total), F.lit(0)).alias(total) for total in totals]).first()

    found = common_combinations(counts, names, totals, everything["accidents"] * least_share)
    share = F.col("fatal_accidents") / F.col("accidents")
    average = everything["fatal_accidents"] / max(everything["accidents"], 1)
    return found.select(*names, *totals, share.alias("fatal_share"),
                        (share / F.lit(average) if average else F.lit(None).cast("double")).alias("lift"))


def _condition_sql(name: str, column: str, domain: str | None) -> str:
    clean = f"trim(upper(coalesce(nullif({column}, ''), 'NÃO INFORMADO')), ' ' || chr(9) || chr(160))"
    if domain is None:
        return f"{clean} AS {name}"
    return (f"coalesce((SELECT max(valor_destino) FROM recode_entry WHERE dominio = '{domain}' "
            f"AND valor_origem = {clean}), {clean}) AS {name}")


FATAL_CONDITION_COMBINATIONS_SQL = f"""
WITH accidents AS ({accident_slices_sql()}),
deaths AS (
  SELECT DISTINCT cod_concessionaria, num_ocorrencia, true AS fatal
  FROM victim v JOIN recode_entry r ON r.dominio = 'vitima' AND r.valor_origem = CAST(v.cod_situacao AS VARCHAR)
  WHERE v.cod_status = 'F' AND r.valor_destino = 'FATAL'),
conditions AS (
  SELECT {", ".join(_condition_sql(*condition) for condition in CONDITIONS)}, fatal
  FROM accidents LEFT JOIN deaths USING (cod_concessionaria, num_ocorrencia))
SELECT weather, visibility, class, profile, layout, count(*) AS accidents, count(fatal) AS fatal_accidents,
       count(fatal) / count(*) AS fatal_share,
       count(fatal) / count(*) / nullif((SELECT count(fatal) / count(*) FROM conditions), 0) AS lift
FROM conditions GROUP BY CUBE (weather, visibility, class, profile, layout)
HAVING count(*) * 100 >= (SELECT count(*) FROM conditions)
"""
