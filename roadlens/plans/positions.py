"""Position jobs: coordinate backfill, segment placement, derived indicators, point geometry and road metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.position import (
    is_number_text, km_decimal, lot_extension_id, lot_road_id, number_from_text, point_ewkt, road_km_label,
    source_extension_id,
)
from roadlens.functions.text import SENTINEL, col_of, fallback_if_unreported, remove_spaces
from roadlens.operators.linear_ref import marker_lookup, segment_match
from roadlens.plans.accident_set import accident_rows
from roadlens.plans.reports import _BASE
from roadlens.schemas import KEY
from roadlens.sources.tables import tables_of

SEGMENT_ATTRIBUTES = {"municipio": "seg_municipio", "jurisdicao": "jurisdicao", "regional_der": "regional_der",
                      "reg_adm_sp": "reg_adm_sp"}


def backfilled_coordinate(reported: str, marker: Column | str) -> Column:
    """The marker's value when the reported text is null or the sentinel, else the text read as a number."""
    c = F.col(reported)
    return F.when(c.isNull() | (c == F.lit(SENTINEL)), col_of(marker)).otherwise(number_from_text(c))


def coordinate_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each occurrence row with its coordinates, missing or unreported ones taken from the km marker."""
    t = tables_of(spark, source_dir)
    occ = t.occurrence.select(*KEY, "nome_reduzido_rodovia", "num_km", "cod_latitude", "cod_longitude")
    joined = marker_lookup(occ, "nome_reduzido_rodovia", "num_km", t.km_marker, {"lat": "__lat", "lon": "__lon"})
    return joined.select(*KEY, "num_km", backfilled_coordinate("cod_latitude", "__lat").alias("latitude"),
                         backfilled_coordinate("cod_longitude", "__lon").alias("longitude"))


def segment_match_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each occurrence row on every road segment containing its km; a missing municipality comes from the segment."""
    t = tables_of(spark, source_dir)
    occ = t.occurrence.select(*KEY, "nome_reduzido_rodovia", "nome_municipio",
                              km_decimal("num_km", "qtd_complemento").alias("km"))
    cols = {"km_inicial": "km_inicial", "km_final": "km_final", **SEGMENT_ATTRIBUTES}
    joined = segment_match(occ, "nome_reduzido_rodovia", "km", t.road_segment, cols)
    return joined.select(*KEY, "km", "km_inicial", "km_final",
                         fallback_if_unreported("nome_municipio", "seg_municipio").alias("municipality"),
                         "jurisdicao", "regional_der", "reg_adm_sp")


def segment_match_single(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each occurrence row on at most one segment: the containing segment with the greatest start.

    A km on a shared boundary lies in two segments; reports that sum per segment must not count it twice. The
    choice depends only on the position, so it is made once per distinct (road, km), as the greatest struct of
    the segment's columns (start first, then end and attributes, nulls lowest), a grouped maximum that combines
    map-side. The occurrence rows then join the chosen segment by (road, km): no window over a busy road, and
    every occurrence row is kept exactly once.
    """
    t = tables_of(spark, source_dir)
    occ = t.occurrence.select(*KEY, "nome_reduzido_rodovia", "nome_municipio",
                              km_decimal("num_km", "qtd_complemento").alias("km"))
    positions = occ.select("nome_reduzido_rodovia", "km").filter(
        F.col("nome_reduzido_rodovia").isNotNull() & F.col("km").isNotNull()).distinct()
    cols = {"km_inicial": "km_inicial", "km_final": "km_final", **SEGMENT_ATTRIBUTES}
    matched = segment_match(positions, "nome_reduzido_rodovia", "km", t.road_segment, cols, how="inner")
    fields = ["km_inicial", "km_final", "seg_municipio", "jurisdicao", "regional_der", "reg_adm_sp"]
    best = matched.groupBy("nome_reduzido_rodovia", "km").agg(F.max(F.struct(*fields)).alias("__seg"))
    joined = occ.join(best, ["nome_reduzido_rodovia", "km"], "left")
    return joined.select(*KEY, "km", *[F.col(f"__seg.{c}").alias(c) for c in ["km_inicial", "km_final"]],
                         fallback_if_unreported("nome_municipio", "__seg.seg_municipio").alias("municipality"),
                         *[F.col(f"__seg.{c}").alias(c) for c in ["jurisdicao", "regional_der", "reg_adm_sp"]])


def derived_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per occurrence row: decimal km, the 'ROAD KM n' label and the source's road length id."""
    t = tables_of(spark, source_dir)
    road = F.col("nome_reduzido_rodovia")
    return t.occurrence.select(
        *KEY, km_decimal("num_km", "qtd_complemento").alias("km"),
        F.when(road.isNotNull(), road_km_label(road, "num_km")).alias("road_km"),
        source_extension_id("cod_concessionaria", road).alias("id_extensao"))


def occurrence_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences whose reported coordinates are both numeric, with an EWKT point in SRID 4674."""
    t = tables_of(spark, source_dir)
    occ = t.occurrence.filter(is_number_text("cod_latitude") & is_number_text("cod_longitude"))
    lat, lon = number_from_text("cod_latitude"), number_from_text("cod_longitude")
    return occ.select(*KEY, lat.alias("latitude"), lon.alias("longitude"),
                      point_ewkt(lon, lat, "cod_longitude", "cod_latitude").alias("geometry"))


def road_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total length per (lot, road) over segments under concession, with the network's road length id."""
    t = tables_of(spark, source_dir)
    seg = t.road_segment.df.filter((F.col("administracao") == F.lit("CONCESSIONADA"))
                                   & F.col("lote").isNotNull() & F.col("rodovia").isNotNull())
    out = seg.groupBy("lote", "rodovia").agg(F.coalesce(F.sum("extensao"), F.lit(0.0)).alias("extensao"))
    return out.withColumn("id_extensao", lot_extension_id("lote", "rodovia"))


def accident_rate_per_road_km(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents per km of mapped network for each road of the network."""
    t = tables_of(spark, source_dir)
    seg = t.road_segment.df.filter(F.col("km_inicial").isNotNull() & F.col("km_final").isNotNull())
    spans = seg.select(remove_spaces("rodovia").alias("road"), "km_inicial", "km_final").distinct()
    mapped = spans.groupBy("road").agg(F.sum(F.col("km_final") - F.col("km_inicial")).alias("mapped_km"))
    mapped = mapped.filter(F.col("mapped_km") > 0)
    per_road = accident_rows(t).groupBy(F.col("nome_reduzido_rodovia").alias("road")).agg(
        F.count(F.lit(1)).alias("accidents"))
    out = mapped.join(per_road, "road", "left").withColumn("accidents", F.coalesce("accidents", F.lit(0)).cast("long"))
    return out.withColumn("rate", F.col("accidents") / F.col("mapped_km")).select("road", "mapped_km", "accidents",
                                                                                 "rate")


def region_jurisdiction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents per (administrative region, jurisdiction) of the segments they lie on; unmatched in (null, null)."""
    t = tables_of(spark, source_dir)
    acc = accident_rows(t).select(*KEY, "nome_reduzido_rodovia",
                                  km_decimal("num_km", "qtd_complemento").alias("km"))
    placed = segment_match(acc, "nome_reduzido_rodovia", "km", t.road_segment,
                           {"reg_adm_sp": "reg_adm_sp", "jurisdicao": "jurisdicao"})
    pairs = placed.select(*KEY, "reg_adm_sp", "jurisdicao").distinct()
    return pairs.groupBy("reg_adm_sp", "jurisdicao").agg(F.count(F.lit(1)).alias("accidents"))


# Reference SQL (DuckDB).

SQL_NUMBER = r"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"
SQL_KM = ("CASE WHEN coalesce(qtd_complemento, 0) >= 0 THEN TRY_CAST(CAST(coalesce(num_km, 0) AS VARCHAR) || '.' || "
          "CAST(coalesce(qtd_complemento, 0) AS VARCHAR) AS DOUBLE) END")

COORDINATE_BACKFILL_SQL = f"""
SELECT o.cod_concessionaria, o.num_ocorrencia, o.num_km,
       CASE WHEN o.cod_latitude IS NULL OR o.cod_latitude = 'NÃO INFORMADO' THEN m.lat
            ELSE {SQL_NUMBER.format(c="o.cod_latitude")} END AS latitude,
       CASE WHEN o.cod_longitude IS NULL OR o.cod_longitude = 'NÃO INFORMADO' THEN m.lon
            ELSE {SQL_NUMBER.format(c="o.cod_longitude")} END AS longitude
FROM occurrence o LEFT JOIN km_marker m ON m.rodovia = o.nome_reduzido_rodovia AND m.km = o.num_km
"""

SEGMENT_MATCH_SQL = f"""
WITH o AS (SELECT *, {SQL_KM} AS km FROM occurrence)
SELECT o.cod_concessionaria, o.num_ocorrencia, o.km, s.km_inicial, s.km_final,
       CASE WHEN o.nome_municipio IS NULL OR o.nome_municipio = 'NÃO INFORMADO' THEN s.municipio
            ELSE o.nome_municipio END AS municipality,
       s.jurisdicao, s.regional_der, s.reg_adm_sp
FROM o LEFT JOIN road_segment s ON replace(s.rodovia, ' ', '') = o.nome_reduzido_rodovia
  AND s.km_inicial <= o.km AND o.km <= s.km_final
"""

SEGMENT_MATCH_SINGLE_SQL = f"""
WITH o AS (SELECT *, {SQL_KM} AS km FROM occurrence),
p AS (SELECT DISTINCT nome_reduzido_rodovia, km FROM o),
ranked AS (SELECT p.nome_reduzido_rodovia, p.km, s.km_inicial, s.km_final, s.municipio, s.jurisdicao,
                  s.regional_der, s.reg_adm_sp,
                  row_number() OVER (PARTITION BY p.nome_reduzido_rodovia, p.km
                                     ORDER BY s.km_inicial DESC NULLS LAST, s.km_final DESC NULLS LAST,
                                              s.municipio DESC NULLS LAST, s.jurisdicao DESC NULLS LAST,
                                              s.regional_der DESC NULLS LAST, s.reg_adm_sp DESC NULLS LAST) AS rn
           FROM p JOIN road_segment s ON replace(s.rodovia, ' ', '') = p.nome_reduzido_rodovia
             AND s.km_inicial <= p.km AND p.km <= s.km_final),
best AS (SELECT * FROM ranked WHERE rn = 1)
SELECT o.cod_concessionaria, o.num_ocorrencia, o.km, b.km_inicial, b.km_final,
       CASE WHEN o.nome_municipio IS NULL OR o.nome_municipio = 'NÃO INFORMADO' THEN b.municipio
            ELSE o.nome_municipio END AS municipality,
       b.jurisdicao, b.regional_der, b.reg_adm_sp
FROM o LEFT JOIN best b ON b.nome_reduzido_rodovia = o.nome_reduzido_rodovia AND b.km = o.km
"""

DERIVED_INDICATORS_SQL = f"""
SELECT cod_concessionaria, num_ocorrencia, {SQL_KM} AS km,
       nome_reduzido_rodovia || ' KM ' || CAST(coalesce(num_km, 0) AS VARCHAR) AS road_km,
       substr(CAST(cod_concessionaria AS VARCHAR), 2, 2) || '_' || nome_reduzido_rodovia AS id_extensao
FROM occurrence
"""

OCCURRENCE_POINTS_SQL = r"""
SELECT cod_concessionaria, num_ocorrencia, CAST(cod_latitude AS DOUBLE) AS latitude,
       CAST(cod_longitude AS DOUBLE) AS longitude,
       'SRID=4674;POINT(' || CAST(round(CAST(cod_longitude AS DECIMAL(38, 12)), 6)::DECIMAL(38, 6) AS VARCHAR)
         || ' ' || CAST(round(CAST(cod_latitude AS DECIMAL(38, 12)), 6)::DECIMAL(38, 6) AS VARCHAR) || ')' AS geometry
FROM occurrence
WHERE regexp_full_match(cod_latitude, '[+-]?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(cod_longitude, '[+-]?[0-9]+(\.[0-9]+)?')
"""

ROAD_LENGTHS_SQL = """
SELECT lote, rodovia, coalesce(sum(extensao), 0.0) AS extensao,
       CASE WHEN length(lote) >= 2 THEN lote ELSE lpad(lote, 2, '0') END || '_' || rodovia AS id_extensao
FROM road_segment WHERE administracao = 'CONCESSIONADA' AND lote IS NOT NULL AND rodovia IS NOT NULL
GROUP BY lote, rodovia
"""

ACCIDENT_RATE_PER_ROAD_KM_SQL = _BASE + """
, spans AS (SELECT DISTINCT replace(rodovia, ' ', '') AS road, km_inicial, km_final FROM road_segment
            WHERE km_inicial IS NOT NULL AND km_final IS NOT NULL),
m AS (SELECT road, sum(km_final - km_inicial) AS mapped_km FROM spans GROUP BY road HAVING sum(km_final - km_inicial) > 0),
a AS (SELECT nome_reduzido_rodovia AS road, count(*) AS n FROM accidents GROUP BY 1)
SELECT m.road, m.mapped_km, coalesce(a.n, 0) AS accidents, coalesce(a.n, 0) / m.mapped_km AS rate
FROM m LEFT JOIN a USING (road)
"""

REGION_JURISDICTION_SUMMARY_SQL = _BASE + f"""
, k AS (SELECT cod_concessionaria, num_ocorrencia, nome_reduzido_rodovia, {SQL_KM} AS km FROM accidents),
p AS (SELECT DISTINCT k.cod_concessionaria, k.num_ocorrencia, s.reg_adm_sp, s.jurisdicao
      FROM k LEFT JOIN road_segment s ON replace(s.rodovia, ' ', '') = k.nome_reduzido_rodovia
        AND s.km_inicial <= k.km AND k.km <= s.km_final)
SELECT reg_adm_sp, jurisdicao, count(*) AS accidents FROM p GROUP BY 1, 2
"""


def accident_rate_by_extension_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents per km of each concession stretch (lot and road), the exposure the road length table measures.

    Accidents get the id of their operator's lot and road; stretches under concession sum their lengths by the same
    id (lot padded to two characters, road without spaces). One row per stretch with a positive length.
    """
    from roadlens.operators.recode import operator_label

    t = tables_of(spark, source_dir)
    per_code_road = accident_rows(t).groupBy("cod_concessionaria", "nome_reduzido_rodovia").agg(
        F.count(F.lit(1)).alias("n"))
    labelled = operator_label(per_code_road, t.recode_entry)
    acc = labelled.select(lot_road_id(F.col("operator"), F.col("nome_reduzido_rodovia")).alias("id_extensao"), "n")
    acc = acc.filter(F.col("id_extensao").isNotNull()).groupBy("id_extensao").agg(F.sum("n").alias("accidents"))
    seg = t.road_segment.df.filter((F.col("administracao") == F.lit("CONCESSIONADA")) & F.col("lote").isNotNull()
                                   & F.col("rodovia").isNotNull())
    stretch = seg.groupBy(lot_extension_id("lote", remove_spaces("rodovia")).alias("id_extensao")).agg(
        F.coalesce(F.sum("extensao"), F.lit(0.0)).alias("extensao")).filter(F.col("extensao") > 0)
    out = stretch.join(acc, "id_extensao", "left").withColumn(
        "accidents", F.coalesce(F.col("accidents"), F.lit(0)).cast("long"))
    return out.select("id_extensao", "extensao", "accidents",
                      (F.col("accidents") / F.col("extensao")).alias("accidents_per_km"))


def accidents_per_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents, injured and fatalities on each road segment, and accidents per km of the segment.

    Each accident counts on every segment whose closed interval contains its km (both segments at a shared
    boundary). Segments without accidents are listed with zeros.
    """
    from roadlens.plans.rollups import accidents_with_victims

    t = tables_of(spark, source_dir)
    acc = accidents_with_victims(t).select("nome_reduzido_rodovia", "injured", "fatalities",
                                           km_decimal("num_km", "qtd_complemento").alias("km"))
    # A segment delivered twice is one stretch of road: match against distinct (road, start, end).
    distinct_segs = t.road_segment.derive(t.road_segment.df.filter(
        F.col("km_inicial").isNotNull() & F.col("km_final").isNotNull() & (F.col("km_inicial") <= F.col("km_final"))
    ).select("rodovia", "km_inicial", "km_final").distinct())
    placed = segment_match(acc, "nome_reduzido_rodovia", "km", distinct_segs,
                           {"rodovia": "seg_rodovia", "km_inicial": "seg_ini", "km_final": "seg_fim"}, how="inner")
    counts = placed.groupBy("seg_rodovia", "seg_ini", "seg_fim").agg(
        F.count(F.lit(1)).alias("accidents"), F.sum("injured").cast("long").alias("injured"),
        F.sum("fatalities").cast("long").alias("fatalities"))
    segs = distinct_segs.df.select(F.col("rodovia").alias("seg_rodovia"), F.col("km_inicial").alias("seg_ini"),
                                   F.col("km_final").alias("seg_fim"))
    out = segs.join(counts, ["seg_rodovia", "seg_ini", "seg_fim"], "left").fillna(
        0, subset=["accidents", "injured", "fatalities"])
    length = F.col("seg_fim") - F.col("seg_ini")
    return out.select(remove_spaces("seg_rodovia").alias("road"), F.col("seg_rodovia").alias("rodovia"),
                      F.col("seg_ini").alias("km_inicial"), F.col("seg_fim").alias("km_final"), "accidents",
                      "injured", "fatalities",
                      F.when(length > 0, F.col("accidents") / length).alias("accidents_per_km"))


ACCIDENT_RATE_BY_EXTENSION_ID_SQL = _BASE + """
, a AS (SELECT coalesce((SELECT DISTINCT valor_destino FROM recode_entry WHERE dominio = 'concessionaria'
                 AND valor_origem = CAST(cod_concessionaria AS VARCHAR)), CAST(cod_concessionaria AS VARCHAR)) AS op,
               nome_reduzido_rodovia AS road FROM accidents),
ai AS (SELECT CASE WHEN length(lot) >= 2 THEN lot ELSE lpad(lot, 2, '0') END || '_' || replace(road, ' ', '') AS id
       FROM (SELECT regexp_extract(op, '^L([0-9]+)-', 1) AS lot, road FROM a) WHERE lot <> ''),
ac AS (SELECT id, count(*) AS n FROM ai GROUP BY id),
s AS (SELECT CASE WHEN length(lote) >= 2 THEN lote ELSE lpad(lote, 2, '0') END || '_' || replace(rodovia, ' ', '') AS id,
             coalesce(sum(extensao), 0.0) AS extensao
      FROM road_segment WHERE administracao = 'CONCESSIONADA' AND lote IS NOT NULL AND rodovia IS NOT NULL GROUP BY 1)
SELECT s.id AS id_extensao, s.extensao, coalesce(ac.n, 0) AS accidents, coalesce(ac.n, 0) / s.extensao AS accidents_per_km
FROM s LEFT JOIN ac USING (id) WHERE s.extensao > 0
"""

ACCIDENTS_PER_SEGMENT_SQL = _BASE + f"""
, k AS (SELECT nome_reduzido_rodovia AS road, injured, fatalities, {SQL_KM} AS km FROM accident_victims),
segs AS (SELECT DISTINCT rodovia, km_inicial, km_final FROM road_segment
         WHERE km_inicial IS NOT NULL AND km_final IS NOT NULL AND km_inicial <= km_final),
c AS (SELECT s.rodovia, s.km_inicial, s.km_final, count(k.road) AS accidents,
             CAST(coalesce(sum(k.injured), 0) AS BIGINT) AS injured,
             CAST(coalesce(sum(k.fatalities), 0) AS BIGINT) AS fatalities
      FROM segs s LEFT JOIN k ON replace(s.rodovia, ' ', '') = k.road AND s.km_inicial <= k.km AND k.km <= s.km_final
      GROUP BY 1, 2, 3)
SELECT replace(rodovia, ' ', '') AS road, rodovia, km_inicial, km_final, accidents, injured, fatalities,
       CASE WHEN km_final - km_inicial > 0 THEN accidents / (km_final - km_inicial) END AS accidents_per_km
FROM c
"""
