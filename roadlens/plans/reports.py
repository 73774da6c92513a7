"""Accident reports: counts and casualties by time, place, category and operator.

Every report starts from the accident set (current, closed, reportable accidents with a real 2020–2026 date) and
aggregates with grouped aggregates that combine map-side, so a hot road or operator never lands whole in one task.
Dictionary recoding runs after aggregation where the label is a function of the grouped value, so the dictionary
join touches aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.dates import hour_of, parse_yyyymmdd
from roadlens.functions.text import SENTINEL, lighting_label, standardise_text
from roadlens.operators import rollups as R
from roadlens.operators.recode import operator_label, recode
from roadlens.plans.accident_set import (
    ACCIDENTS_SQL_CTE, OPERATOR_SQL_CTE, SQL_OPERATOR, VICTIM_CLASSES_SQL_CTE, accident_rows,
)
from roadlens.plans.rollups import VEHICLE_GROUPS_SQL_CTE, accidents_with_victims
from roadlens.schemas import KEY
from roadlens.sources.tables import SourceTables, tables_of


def _casualties() -> list:
    return [
        F.count(F.lit(1)).alias("accidents"),
        F.sum("injured").cast("long").alias("injured"),
        F.sum("fatalities").cast("long").alias("fatalities"),
    ]


def accidents_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (year, month): accidents, injured, fatalities and fatal accidents."""
    t = tables_of(spark, source_dir)
    d = F.col("data_ocorrencia")
    rows = accidents_with_victims(t).select(
        (F.floor(d / 10000)).cast("int").alias("year"), (F.floor(d / 100) % 100).cast("int").alias("month"),
        "injured", "fatalities")
    return rows.groupBy("year", "month").agg(*_casualties(),
                                             F.count_if(F.col("fatalities") > 0).alias("fatal_accidents"))


def accidents_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accident counts per ISO weekday (1 = Monday) and hour of day (null when the time is invalid)."""
    t = tables_of(spark, source_dir)
    rows = accident_rows(t).select(
        (F.weekday(parse_yyyymmdd("data_ocorrencia")) + 1).alias("weekday"),
        hour_of("hora_ocorrencia").alias("hour"))
    return rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("accidents"))


def accidents_by_road_km_band(spark: SparkSession, source_dir: str, band_km: int = 10) -> DataFrame:
    """Accidents, injured and fatalities per road (as stored) and km band of ``band_km``."""
    t = tables_of(spark, source_dir)
    band = (F.floor(F.col("num_km") / band_km) * band_km).cast("int")
    rows = accidents_with_victims(t).select(
        F.col("nome_reduzido_rodovia").alias("road"), band.alias("band_start"), "injured", "fatalities")
    return rows.groupBy("road", "band_start").agg(*_casualties())


def top_hotspot_km(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` (road, km) pairs with most accidents, ranked; ties by road then km in code-point order.

    Counts combine map-side; ordering plus limit is a per-partition top-k merged once, never a global sort.
    """
    t = tables_of(spark, source_dir)
    rows = accident_rows(t).filter(F.col("num_km").isNotNull()).select(
        F.col("nome_reduzido_rodovia").alias("road"), F.col("num_km").alias("km"))
    counts = rows.groupBy("road", "km").agg(F.count(F.lit(1)).alias("accidents"))
    order = [F.col("accidents").desc(), F.col("road").asc(), F.col("km").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "road", "km",
                       "accidents")


def accidents_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents and fatalities per standardised reported municipality."""
    t = tables_of(spark, source_dir)
    rows = accidents_with_victims(t).select(standardise_text("nome_municipio").alias("municipality"),
                                            "fatalities")
    return rows.groupBy("municipality").agg(F.count(F.lit(1)).alias("accidents"),
                                            F.sum("fatalities").cast("long").alias("fatalities"))


def _recode_grouped(df: DataFrame, value: str, dictionary, domain: str, out: str, measures: dict) -> DataFrame:
    """Recode an already grouped value, then merge groups that map to the same label."""
    labelled = recode(df, value, dictionary, domain, out)
    return labelled.groupBy(out).agg(*[F.sum(c).cast("long").alias(c) for c in measures])


def severity_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents, fatal accidents, injured and fatalities per standardised, recoded accident class."""
    t = tables_of(spark, source_dir)
    rows = accidents_with_victims(t).select(standardise_text("desc_class_acid_concessionaria").alias("std"),
                                            "injured", "fatalities")
    grouped = rows.groupBy("std").agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(F.col("fatalities") > 0).alias("fatal_accidents"),
        F.sum("injured").alias("injured"), F.sum("fatalities").alias("fatalities"))
    measures = ["accidents", "fatal_accidents", "injured", "fatalities"]
    return _recode_grouped(grouped, "std", t.recode_entry, "classe", "class", dict.fromkeys(measures)).select(
        "class", *measures)


def weather_visibility_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accident counts per standardised, recoded (weather, visibility) pair."""
    t = tables_of(spark, source_dir)
    rows = accident_rows(t).select(standardise_text("desc_cond_meteorol_concessionaria").alias("w"),
                                   standardise_text("desc_cond_visibil_concessionaria").alias("v"))
    grouped = rows.groupBy("w", "v").agg(F.count(F.lit(1)).alias("accidents"))
    labelled = recode(recode(grouped, "w", t.recode_entry, "clima", "weather"),
                      "v", t.recode_entry, "visibilidade", "visibility")
    return labelled.groupBy("weather", "visibility").agg(F.sum("accidents").cast("long").alias("accidents"))


def top_causes_per_operator(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """Per operator, its ``top`` most frequent probable causes, ranked; ties by cause, null last."""
    t = tables_of(spark, source_dir)
    rows = accident_rows(t).select("cod_concessionaria", "cod_causa_provavel")
    grouped = rows.groupBy("cod_concessionaria", "cod_causa_provavel").agg(F.count(F.lit(1)).alias("n"))
    labelled = operator_label(grouped, t.recode_entry)
    labelled = recode(labelled, F.col("cod_causa_provavel").cast("string"), t.recode_entry, "causa", "cause")
    counts = labelled.groupBy("operator", "cause").agg(F.sum("n").cast("long").alias("accidents"))
    w = Window.partitionBy("operator").orderBy(F.col("accidents").desc(), F.col("cause").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("operator", "rank", "cause", "accidents")


def day_period(hour) -> F.Column:
    """'DIA' for hours 6–17, 'NOITE' for other hours, the sentinel for an unknown hour."""
    return (F.when(hour.isNull(), F.lit(SENTINEL)).when(hour.between(6, 17), F.lit("DIA"))
            .otherwise(F.lit("NOITE")))


def lighting_night_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents, fatal accidents and fatal share per lighting label and day or night."""
    t = tables_of(spark, source_dir)
    rows = accidents_with_victims(t).select(lighting_label("ind_iluminacao").alias("lighting"),
                                            day_period(hour_of("hora_ocorrencia")).alias("period"),
                                            "fatalities")
    out = rows.groupBy("lighting", "period").agg(F.count(F.lit(1)).alias("accidents"),
                                                 F.count_if(F.col("fatalities") > 0).alias("fatal_accidents"))
    return out.withColumn("fatal_share", F.col("fatal_accidents") / F.col("accidents"))


def _accident_vehicle_groups(t: SourceTables, accidents: DataFrame) -> DataFrame:
    """(key, group, n) for the kept vehicle rows of the given accidents."""
    groups = R.vehicle_groups(t.vehicle, t.recode_entry)
    per_key = groups.groupBy(*KEY, "group").agg(F.count(F.lit(1)).alias("n"))
    return per_key.join(accidents, KEY, "left_semi")


def vehicle_mix_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per operator and vehicle group: vehicles involved in accidents and accidents with such a vehicle."""
    t = tables_of(spark, source_dir)
    per_key = _accident_vehicle_groups(t, accident_rows(t).select(*KEY))
    per_code = per_key.groupBy("cod_concessionaria", "group").agg(F.sum("n").alias("vehicles"),
                                                                  F.count(F.lit(1)).alias("accidents"))
    labelled = operator_label(per_code, t.recode_entry)
    return labelled.groupBy("operator", "group").agg(F.sum("vehicles").cast("long").alias("vehicles"),
                                                     F.sum("accidents").cast("long").alias("accidents"))


def fatality_by_vehicle_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle group: accidents involving it, the fatal ones and the fatal share."""
    t = tables_of(spark, source_dir)
    accidents = accidents_with_victims(t).select(*KEY, "fatalities")
    groups = R.vehicle_groups(t.vehicle, t.recode_entry).select(*KEY, "group").distinct()
    joined = groups.join(accidents, KEY, "inner")
    out = joined.groupBy("group").agg(F.count(F.lit(1)).alias("accidents"),
                                      F.count_if(F.col("fatalities") > 0).alias("fatal_accidents"))
    return out.withColumn("fatal_share", F.col("fatal_accidents") / F.col("accidents"))


def road_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per road as stored: first and last accident date, accidents and distinct reporting operators."""
    t = tables_of(spark, source_dir)
    rows = accident_rows(t).select(F.col("nome_reduzido_rodovia").alias("road"), "cod_concessionaria",
                                   parse_yyyymmdd("data_ocorrencia").alias("d"))
    return rows.groupBy("road").agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"),
                                    F.count(F.lit(1)).alias("accidents"),
                                    F.countDistinct("cod_concessionaria").alias("operators"))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_standardise(c: str) -> str:
    """DuckDB form of the text standardisation."""
    return (f"regexp_replace(upper(CASE WHEN {c} IS NULL OR {c} = '' THEN 'NÃO INFORMADO' ELSE {c} END), "
            f"'^{_WS}+|{_WS}+$', '', 'g')")


def sql_recode(value: str, domain: str) -> str:
    return (f"coalesce((SELECT DISTINCT r.valor_destino FROM recode_entry r WHERE r.dominio = '{domain}' "
            f"AND r.valor_origem = {value}), {value})")


SQL_HOUR = ("CASE WHEN regexp_full_match(hora_ocorrencia, '[0-9]{1,6}') "
            "AND CAST(substr(lpad(hora_ocorrencia, 6, '0'), 1, 2) AS INT) <= 23 "
            "AND CAST(substr(lpad(hora_ocorrencia, 6, '0'), 3, 2) AS INT) <= 59 "
            "AND CAST(substr(lpad(hora_ocorrencia, 6, '0'), 5, 2) AS INT) <= 59 "
            "THEN CAST(substr(lpad(hora_ocorrencia, 6, '0'), 1, 2) AS INT) END")

_BASE = f"WITH {ACCIDENTS_SQL_CTE.strip()},\n{VICTIM_CLASSES_SQL_CTE.strip()},\n{OPERATOR_SQL_CTE.strip()}\n"

ACCIDENTS_BY_MONTH_SQL = _BASE + """
SELECT CAST(data_ocorrencia // 10000 AS INT) AS year, CAST((data_ocorrencia // 100) % 100 AS INT) AS month,
       count(*) AS accidents, CAST(sum(injured) AS BIGINT) AS injured, CAST(sum(fatalities) AS BIGINT) AS fatalities,
       count(*) FILTER (WHERE fatalities > 0) AS fatal_accidents
FROM accident_victims GROUP BY 1, 2
"""

ACCIDENTS_BY_WEEKDAY_HOUR_SQL = _BASE + f"""
SELECT CAST(isodow(event_date) AS INT) AS weekday, {SQL_HOUR} AS hour, count(*) AS accidents
FROM accidents GROUP BY 1, 2
"""

ACCIDENTS_BY_ROAD_KM_BAND_SQL = _BASE + """
SELECT nome_reduzido_rodovia AS road, CAST(floor(num_km / 10) * 10 AS INT) AS band_start, count(*) AS accidents,
       CAST(sum(injured) AS BIGINT) AS injured, CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM accident_victims GROUP BY 1, 2
"""

TOP_HOTSPOT_KM_SQL = _BASE + """
, c AS (SELECT nome_reduzido_rodovia AS road, num_km AS km, count(*) AS accidents FROM accidents
        WHERE num_km IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, road COLLATE "binary", km) AS INT) AS rank, road, km, accidents
FROM c ORDER BY accidents DESC, road COLLATE "binary", km LIMIT 20
"""

ACCIDENTS_BY_MUNICIPALITY_SQL = _BASE + f"""
SELECT {sql_standardise("nome_municipio")} AS municipality, count(*) AS accidents,
       CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM accident_victims GROUP BY 1
"""

SEVERITY_BY_CLASS_SQL = _BASE + f"""
, s AS (SELECT {sql_recode(sql_standardise("desc_class_acid_concessionaria"), "classe")} AS class, * FROM accident_victims)
SELECT class, count(*) AS accidents, count(*) FILTER (WHERE fatalities > 0) AS fatal_accidents,
       CAST(sum(injured) AS BIGINT) AS injured, CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM s GROUP BY class
"""

WEATHER_VISIBILITY_MATRIX_SQL = _BASE + f"""
SELECT {sql_recode(sql_standardise("desc_cond_meteorol_concessionaria"), "clima")} AS weather,
       {sql_recode(sql_standardise("desc_cond_visibil_concessionaria"), "visibilidade")} AS visibility,
       count(*) AS accidents
FROM accidents GROUP BY 1, 2
"""

TOP_CAUSES_PER_OPERATOR_SQL = _BASE + f"""
, c AS (
  SELECT {SQL_OPERATOR.format(c="cod_concessionaria")} AS operator,
         CASE WHEN cod_causa_provavel IS NULL THEN NULL
              ELSE {sql_recode("CAST(cod_causa_provavel AS VARCHAR)", "causa")} END AS cause,
         count(*) AS accidents
  FROM accidents GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY operator ORDER BY accidents DESC,
                                                    cause COLLATE "binary" ASC NULLS LAST) AS INT) AS rank FROM c)
SELECT operator, rank, cause, accidents FROM r WHERE rank <= 5
"""

LIGHTING_NIGHT_SEVERITY_SQL = _BASE + f"""
, s AS (
  SELECT CASE WHEN ind_iluminacao IS NULL THEN 'NÃO INFORMADO' WHEN ind_iluminacao THEN 'SIM' ELSE 'NÃO' END
           AS lighting,
         CASE WHEN {SQL_HOUR} IS NULL THEN 'NÃO INFORMADO' WHEN {SQL_HOUR} BETWEEN 6 AND 17 THEN 'DIA'
              ELSE 'NOITE' END AS period,
         fatalities
  FROM accident_victims)
SELECT lighting, period, count(*) AS accidents, count(*) FILTER (WHERE fatalities > 0) AS fatal_accidents,
       (count(*) FILTER (WHERE fatalities > 0)) / count(*) AS fatal_share
FROM s GROUP BY 1, 2
"""

VEHICLE_MIX_BY_OPERATOR_SQL = _BASE + f""", {VEHICLE_GROUPS_SQL_CTE.strip()},
k AS (SELECT vg.cod_concessionaria, vg.num_ocorrencia, vg.grp, count(*) AS n FROM vehicle_groups vg
      WHERE (vg.cod_concessionaria, vg.num_ocorrencia) IN (SELECT (cod_concessionaria, num_ocorrencia) FROM accidents)
      GROUP BY ALL)
SELECT {SQL_OPERATOR.format(c="cod_concessionaria")} AS operator, grp AS "group", CAST(sum(n) AS BIGINT) AS vehicles,
       count(*) AS accidents
FROM k GROUP BY 1, 2
"""

FATALITY_BY_VEHICLE_GROUP_SQL = _BASE + f""", {VEHICLE_GROUPS_SQL_CTE.strip()},
k AS (SELECT DISTINCT cod_concessionaria, num_ocorrencia, grp FROM vehicle_groups)
SELECT k.grp AS "group", count(*) AS accidents, count(*) FILTER (WHERE a.fatalities > 0) AS fatal_accidents,
       (count(*) FILTER (WHERE a.fatalities > 0)) / count(*) AS fatal_share
FROM k JOIN accident_victims a USING (cod_concessionaria, num_ocorrencia) GROUP BY 1
"""

ROAD_ACTIVITY_SPAN_SQL = _BASE + """
SELECT nome_reduzido_rodovia AS road, min(event_date) AS first_date, max(event_date) AS last_date,
       count(*) AS accidents, count(DISTINCT cod_concessionaria) AS operators
FROM accidents GROUP BY 1
"""
