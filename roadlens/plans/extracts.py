"""Yearly extracts of accidents, vehicles and victims.

The source system is sliced by year: each year Y covers [Y0101, Y1231] of the integer date, and the current year
stops at ``as_of``. The period predicate is an OR of per-year ranges on ``data_ocorrencia``, so restricting
``years`` prunes the scan, and outputs carry ``year`` for ``partitionBy``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.dates import is_real_date, year_of
from roadlens.plans.accident_set import (
    CURRENT_ACCIDENT_SQL, CURRENT_OCCURRENCE_SQL, PERIOD_END, accident_rows, current_occurrence_period,
)
from roadlens.schemas import KEY
from roadlens.sources.tables import SourceTables, tables_of


def accident_extract_rows(tables: SourceTables, as_of: dt.date = PERIOD_END, years=None) -> DataFrame:
    """Closed, reported, in-concession accidents of the year slices, tagged with their extraction year."""
    rows = accident_rows(tables, period="slices", as_of=as_of, years=years)
    return rows.withColumn("year", year_of("data_ocorrencia"))


def accident_extract(spark: SparkSession, source_dir: str, as_of: dt.date = PERIOD_END, years=None) -> DataFrame:
    """One row per accident key in the period: key, year, date and road as stored."""
    rows = accident_extract_rows(tables_of(spark, source_dir), as_of, years)
    return rows.select(*KEY, "year", "data_ocorrencia", "nome_reduzido_rodovia")


def _child_extract(tables: SourceTables, child: DataFrame, value: str, as_of: dt.date, years) -> DataFrame:
    keys = current_occurrence_period(tables, as_of, years)
    rows = child.filter(F.col("cod_status") == F.lit("F")).select(*KEY, value)
    return rows.join(keys, KEY, "inner").select(*KEY, "year", value)


def vehicle_extract(spark: SparkSession, source_dir: str, as_of: dt.date = PERIOD_END, years=None) -> DataFrame:
    """Closed vehicle rows of occurrences whose current row is dated in the period; repeated rows stay repeated."""
    t = tables_of(spark, source_dir)
    return _child_extract(t, t.vehicle, "desc_grupo_veic_concessionaria", as_of, years)


def victim_extract(spark: SparkSession, source_dir: str, as_of: dt.date = PERIOD_END, years=None) -> DataFrame:
    """Closed victim rows of occurrences whose current row is dated in the period; repeated rows stay repeated."""
    t = tables_of(spark, source_dir)
    return _child_extract(t, t.victim, "cod_situacao", as_of, years)


def year_slice_counts(spark: SparkSession, source_dir: str, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Per extraction year: accidents in the yearly extract and how many carry an impossible date."""
    rows = accident_extract_rows(tables_of(spark, source_dir), as_of)
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(~is_real_date("data_ocorrencia")).alias("invalid_dates"),
    )


# Reference SQL (DuckDB). The as_of cap is the default period end; {as_of} is substituted as yyyymmdd.

def _period_sql(c: str, as_of: str) -> str:
    return (f"{c} // 10000 BETWEEN 2020 AND 2026 AND {c} % 10000 BETWEEN 101 AND 1231 "
            f"AND {c} <= {as_of}")


_AS_OF = PERIOD_END.strftime("%Y%m%d")

ACCIDENT_EXTRACT_SQL = f"""
WITH cur_occ AS ({CURRENT_OCCURRENCE_SQL}), cur_acc AS ({CURRENT_ACCIDENT_SQL})
SELECT o.cod_concessionaria, o.num_ocorrencia, CAST(o.data_ocorrencia // 10000 AS INTEGER) AS year,
       o.data_ocorrencia, o.nome_reduzido_rodovia
FROM cur_occ o JOIN cur_acc a USING (cod_concessionaria, num_ocorrencia)
WHERE o.cod_status = 'F' AND a.cod_status = 'F' AND o.ind_relatorio_concessionaria = 1
  AND coalesce(o.ind_fora_concessao, 0) = 0 AND coalesce(o.ind_nao_localizado, 0) = 0
  AND o.nome_reduzido_rodovia IS NOT NULL AND o.nome_reduzido_rodovia NOT IN ('SP000', 'FORA')
  AND {_period_sql("o.data_ocorrencia", _AS_OF)}
"""


def _child_sql(table: str, value: str) -> str:
    return f"""
WITH cur_occ AS ({CURRENT_OCCURRENCE_SQL})
SELECT c.cod_concessionaria, c.num_ocorrencia, CAST(o.data_ocorrencia // 10000 AS INTEGER) AS year, c.{value}
FROM {table} c JOIN cur_occ o USING (cod_concessionaria, num_ocorrencia)
WHERE c.cod_status = 'F' AND {_period_sql("o.data_ocorrencia", _AS_OF)}
"""


VEHICLE_EXTRACT_SQL = _child_sql("vehicle", "desc_grupo_veic_concessionaria")
VICTIM_EXTRACT_SQL = _child_sql("victim", "cod_situacao")

YEAR_SLICE_COUNTS_SQL = f"""
WITH ex AS ({ACCIDENT_EXTRACT_SQL})
SELECT year, count(*) AS accidents,
       count(*) FILTER (WHERE try_strptime(lpad(CAST(data_ocorrencia AS VARCHAR), 8, '0'), '%Y%m%d') IS NULL)
         AS invalid_dates
FROM ex GROUP BY year
"""
