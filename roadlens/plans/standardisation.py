"""Per-row standardisation of occurrence and accident attributes for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.dates import parse_hhmmss, parse_yyyymmdd
from roadlens.functions.text import lighting_label, standardise_text
from roadlens.operators.recode import operator_label, recode
from roadlens.plans.reports import SQL_HOUR, sql_recode, sql_standardise
from roadlens.schemas import KEY
from roadlens.sources.tables import tables_of


def standardise_occurrence(occ: DataFrame, dictionary) -> DataFrame:
    """Adds operator, event_date, event_time, direction, place, profile and municipality to occurrence rows."""
    out = occ.withColumns({
        "event_date": parse_yyyymmdd("data_ocorrencia"),
        "event_time": parse_hhmmss("hora_ocorrencia"),
        "__dir": standardise_text("cod_sentido_pista"),
        "__place": standardise_text("desc_local_ocorr_concessionaria"),
        "__profile": standardise_text("desc_perfil_pista"),
        "municipality": standardise_text("nome_municipio"),
    })
    out = operator_label(out, dictionary)
    out = recode(out, "__dir", dictionary, "sentido", "direction")
    out = recode(out, "__place", dictionary, "local", "place")
    out = recode(out, "__profile", dictionary, "perfil", "profile")
    return out.drop("__dir", "__place", "__profile")


def occurrence_standardisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per occurrence row: parsed date and time, operator label and standardised, recoded categories."""
    t = tables_of(spark, source_dir)
    out = standardise_occurrence(t.occurrence, t.recode_entry)
    return out.select(*KEY, "operator", "event_date", "event_time", "direction", "place", "profile", "municipality")


def standardise_accident(acc: DataFrame, dictionary) -> DataFrame:
    """Adds class, type, cause, weather, visibility and lighting to accident rows."""
    out = acc.withColumns({
        "__class": standardise_text("desc_class_acid_concessionaria"),
        "__type": standardise_text("desc_tipo_acid_concessionaria"),
        "__weather": standardise_text("desc_cond_meteorol_concessionaria"),
        "__visibility": standardise_text("desc_cond_visibil_concessionaria"),
        "lighting": lighting_label("ind_iluminacao"),
    })
    out = recode(out, "__class", dictionary, "classe", "class")
    out = recode(out, "__type", dictionary, "subclasse", "type")
    out = recode(out, F.col("cod_causa_provavel").cast("string"), dictionary, "causa", "cause")
    out = recode(out, "__weather", dictionary, "clima", "weather")
    out = recode(out, "__visibility", dictionary, "visibilidade", "visibility")
    return out.drop("__class", "__type", "__weather", "__visibility")


def accident_standardisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accident row: standardised, recoded class, type, cause, weather and visibility, and the lighting label."""
    t = tables_of(spark, source_dir)
    out = standardise_accident(t.accident, t.recode_entry)
    return out.select(*KEY, "class", "type", "cause", "weather", "visibility", "lighting")


# Reference SQL (DuckDB).

_SQL_TIME = SQL_HOUR.replace(
    "THEN CAST(substr(lpad(hora_ocorrencia, 6, '0'), 1, 2) AS INT) END",
    "THEN substr(lpad(hora_ocorrencia, 6, '0'), 1, 2) || ':' || substr(lpad(hora_ocorrencia, 6, '0'), 3, 2) || ':' "
    "|| substr(lpad(hora_ocorrencia, 6, '0'), 5, 2) END")

OCCURRENCE_STANDARDISATION_SQL = f"""
SELECT cod_concessionaria, num_ocorrencia,
       {sql_recode("CAST(cod_concessionaria AS VARCHAR)", "concessionaria")} AS operator,
       try_strptime(lpad(CAST(data_ocorrencia AS VARCHAR), 8, '0'), '%Y%m%d')::DATE AS event_date,
       {_SQL_TIME} AS event_time,
       {sql_recode(sql_standardise("cod_sentido_pista"), "sentido")} AS direction,
       {sql_recode(sql_standardise("desc_local_ocorr_concessionaria"), "local")} AS place,
       {sql_recode(sql_standardise("desc_perfil_pista"), "perfil")} AS profile,
       {sql_standardise("nome_municipio")} AS municipality
FROM occurrence
"""

ACCIDENT_STANDARDISATION_SQL = f"""
SELECT cod_concessionaria, num_ocorrencia,
       {sql_recode(sql_standardise("desc_class_acid_concessionaria"), "classe")} AS class,
       {sql_recode(sql_standardise("desc_tipo_acid_concessionaria"), "subclasse")} AS type,
       CASE WHEN cod_causa_provavel IS NULL THEN NULL
            ELSE {sql_recode("CAST(cod_causa_provavel AS VARCHAR)", "causa")} END AS cause,
       {sql_recode(sql_standardise("desc_cond_meteorol_concessionaria"), "clima")} AS weather,
       {sql_recode(sql_standardise("desc_cond_visibil_concessionaria"), "visibilidade")} AS visibility,
       CASE WHEN ind_iluminacao IS NULL THEN 'NÃO INFORMADO' WHEN ind_iluminacao THEN 'SIM' ELSE 'NÃO' END AS lighting
FROM accident
"""
