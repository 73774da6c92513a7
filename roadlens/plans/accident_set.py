"""The accident set every report starts from.

An accident is a key whose *current* occurrence and accident rows are both closed ('F'); the occurrence is in the
operator's report, inside the concession, located, on a real road (not null, 'SP000' or 'FORA'). Filters apply to
the current version, never to older ones, so they run after the version step.

Two period rules exist. Extracts use year slices: the integer date lies in [Y0101, Y1231] for a year Y of the
period and not after ``as_of``, so impossible dates such as 20210229 stay in their year. Reports use real calendar
dates between the first and the last day of the period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.dates import in_period, in_valid_period
from roadlens.schemas import ACCIDENT, KEY, OCCURRENCE
from roadlens.sources.tables import SourceTables

# Last day of the published period; the default as_of of every job, so no job reads the clock.
PERIOD_END = dt.date(2026, 12, 31)

# Roads that mark an occurrence outside the network.
EXCLUDED_ROADS = ["SP000", "FORA"]

ACCIDENT_ONLY_COLUMNS = [f.name for f in ACCIDENT.fields if f.name not in (*KEY, "cod_status", "dt_atualizacao")]


def is_reportable() -> Column:
    """True for current occurrence rows that qualify as reportable accidents (status, flags, road)."""
    road = F.col("nome_reduzido_rodovia")
    return (
        (F.col("cod_status") == F.lit("F"))
        & (F.col("ind_relatorio_concessionaria") == F.lit(1))
        & (F.coalesce(F.col("ind_fora_concessao"), F.lit(0)) == F.lit(0))
        & (F.coalesce(F.col("ind_nao_localizado"), F.lit(0)) == F.lit(0))
        & road.isNotNull()
        & ~road.isin(*EXCLUDED_ROADS)
    )


def accident_rows(tables: SourceTables, period: str = "valid", as_of: dt.date | None = None,
                  years=None) -> DataFrame:
    """One row per accident: the current occurrence columns plus the current accident attributes.

    ``period='valid'`` keeps real 2020–2026 dates (reports); ``period='slices'`` applies the year-sliced rule with
    ``as_of`` and ``years`` (extracts).
    """
    slice_years = list(years) if period == "slices" and years is not None else None
    occ = tables.current_occurrence(slice_years).filter(is_reportable())
    d = F.col("data_ocorrencia")
    occ = occ.filter(in_valid_period(d) if period == "valid" else in_period(d, as_of, years))
    acc = tables.current_accident().filter(F.col("cod_status") == F.lit("F"))
    acc = acc.select(*KEY, *[c for c in ACCIDENT_ONLY_COLUMNS if c in acc.columns])
    return occ.join(acc, KEY, "inner")


def current_occurrence_period(tables: SourceTables, as_of: dt.date | None, years=None) -> DataFrame:
    """Keys whose current occurrence row lies in the year-sliced period, whatever its status, flags or road."""
    occ = tables.current_occurrence(list(years) if years is not None else None)
    d = F.col("data_ocorrencia")
    return occ.filter(in_period(d, as_of, years)).select(*KEY, (F.floor(d / 10000)).cast("int").alias("year"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) shared by the report queries: the current rows and the accident set.

OCCURRENCE_COLUMNS = [f.name for f in OCCURRENCE.fields]
ACCIDENT_COLUMNS = [f.name for f in ACCIDENT.fields]


def _latest_sql(table: str, columns: list[str], known: str = "true") -> str:
    order = ", ".join(["dt_atualizacao DESC NULLS LAST"]
                      + [f"{c} DESC NULLS LAST" for c in columns if c != "dt_atualizacao"])
    return (f"SELECT * FROM {table} WHERE {known} QUALIFY row_number() OVER "
            f"(PARTITION BY cod_concessionaria, num_ocorrencia ORDER BY {order}) = 1")


CURRENT_OCCURRENCE_SQL = _latest_sql("occurrence", OCCURRENCE_COLUMNS)
CURRENT_ACCIDENT_SQL = _latest_sql("accident", ACCIDENT_COLUMNS)

# A real calendar date from the integer yyyymmdd (null otherwise), in DuckDB.
SQL_DATE = "try_strptime(lpad(CAST({c} AS VARCHAR), 8, '0'), '%Y%m%d')::DATE"

# CTEs: cur_occ, cur_acc and accidents (one row per accident, with a.* attributes and the parsed event_date).
ACCIDENTS_SQL_CTE = f"""
cur_occ AS ({CURRENT_OCCURRENCE_SQL}),
cur_acc AS ({CURRENT_ACCIDENT_SQL}),
accidents AS (
  SELECT o.*, {", ".join("a." + c for c in ACCIDENT_ONLY_COLUMNS)},
         {SQL_DATE.format(c="o.data_ocorrencia")} AS event_date
  FROM cur_occ o JOIN cur_acc a USING (cod_concessionaria, num_ocorrencia)
  WHERE o.cod_status = 'F' AND a.cod_status = 'F'
    AND o.ind_relatorio_concessionaria = 1
    AND coalesce(o.ind_fora_concessao, 0) = 0 AND coalesce(o.ind_nao_localizado, 0) = 0
    AND o.nome_reduzido_rodovia IS NOT NULL AND o.nome_reduzido_rodovia NOT IN ('SP000', 'FORA')
    AND {SQL_DATE.format(c="o.data_ocorrencia")} BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
)"""



def accident_slices_sql(as_of: dt.date = PERIOD_END, known: str = "true") -> str:
    """Accidents of the year slices up to ``as_of`` with all columns and ``year``, among the source rows ``known``."""
    day = "o.data_ocorrencia"
    return f"""
  SELECT o.*, {", ".join("a." + c for c in ACCIDENT_ONLY_COLUMNS)}, CAST({day} // 10000 AS INTEGER) AS year
  FROM ({_latest_sql("occurrence", OCCURRENCE_COLUMNS, known)}) o
  JOIN ({_latest_sql("accident", ACCIDENT_COLUMNS, known)}) a USING (cod_concessionaria, num_ocorrencia)
  WHERE o.cod_status = 'F' AND a.cod_status = 'F' AND o.ind_relatorio_concessionaria = 1
    AND coalesce(o.ind_fora_concessao, 0) = 0 AND coalesce(o.ind_nao_localizado, 0) = 0
    AND o.nome_reduzido_rodovia IS NOT NULL AND o.nome_reduzido_rodovia NOT IN ('SP000', 'FORA')
    AND {day} // 10000 BETWEEN 2020 AND 2026 AND {day} % 10000 BETWEEN 101 AND 1231
    AND {day} <= {as_of:%Y%m%d}"""


# Closed victims with their severity class (null when the code is null or unmapped).
VICTIM_CLASSES_SQL_CTE = """
victim_classes AS (
  SELECT v.cod_concessionaria, v.num_ocorrencia, r.valor_destino AS severity
  FROM victim v
  LEFT JOIN (SELECT DISTINCT valor_origem, valor_destino FROM recode_entry WHERE dominio = 'vitima') r
    ON CAST(v.cod_situacao AS VARCHAR) = r.valor_origem
  WHERE v.cod_status = 'F'
),
victim_counts AS (
  SELECT cod_concessionaria, num_ocorrencia,
         count(*) FILTER (WHERE severity = 'SEMINFO') AS seminfo,
         count(*) FILTER (WHERE severity = 'ILESA') AS ilesa,
         count(*) FILTER (WHERE severity = 'LEVE') AS leve,
         count(*) FILTER (WHERE severity = 'MODERADA') AS moderada,
         count(*) FILTER (WHERE severity = 'GRAVE') AS grave,
         count(*) FILTER (WHERE severity = 'FATAL') AS fatal
  FROM victim_classes GROUP BY cod_concessionaria, num_ocorrencia
),
accident_victims AS (
  SELECT a.*, coalesce(vc.leve, 0) + coalesce(vc.moderada, 0) + coalesce(vc.grave, 0) AS injured,
         coalesce(vc.fatal, 0) AS fatalities
  FROM accidents a LEFT JOIN victim_counts vc USING (cod_concessionaria, num_ocorrencia)
)"""

# Operator label: the 'concessionaria' entry for the decimal code, else the code itself.
OPERATOR_SQL_CTE = """
operator_names AS (
  SELECT DISTINCT valor_origem, valor_destino FROM recode_entry WHERE dominio = 'concessionaria'
)"""
SQL_OPERATOR = ("coalesce((SELECT n.valor_destino FROM operator_names n "
                "WHERE n.valor_origem = CAST({c} AS VARCHAR)), CAST({c} AS VARCHAR))")
