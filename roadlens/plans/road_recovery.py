"""Occurrences without a usable road or km, placed on the network through their reported coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.position import number_from_text
from roadlens.operators.nearest import nearest_place
from roadlens.plans.positions import SQL_NUMBER
from roadlens.schemas import KEY
from roadlens.sources.tables import tables_of

# A marker further away than this says nothing about where an occurrence happened.
REACH_KM = 2.0


def recovered_road_positions(spark: SparkSession, source_dir: str, within_km: float = REACH_KM) -> DataFrame:
    """The road and whole km of the nearest km marker, for occurrence rows that lack a usable road or km.

    A row takes part if its km is null or its road is null or has no usable marker, and if both coordinates are numbers
    in range. A usable road keeps its own markers as the only candidates. Equally near markers go to the least road, then
    the least km. Rows without a marker within ``within_km`` stay, with nulls. Repeated rows stay repeated.
    """
    t = tables_of(spark, source_dir)
    markers = t.km_marker.derive(t.km_marker.df.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)))
    roads = markers.df.select(F.col("rodovia").alias("_known_road")).distinct()

    located = t.occurrence.select(
        *KEY, "nome_reduzido_rodovia", "num_km", number_from_text("cod_latitude").alias("latitude"),
        number_from_text("cod_longitude").alias("longitude")).filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    rows = located.join(markers.derive(roads).side(), F.col("nome_reduzido_rodovia") == F.col("_known_road"), "left")
    lost = rows.filter(F.col("num_km").isNull() | F.col("_known_road").isNull())
    own_road = F.col("_known_road")
    found = nearest_place(lost, "latitude", "longitude", markers, ["rodovia", "km"], within_km,
                          allowed=lambda place: own_road.isNull() | (place["rodovia"] == own_road))
    return found.select(*KEY, F.col("nearest.rodovia").alias("road"), "nearest.km", "nearest.distance_km")


RECOVERED_ROAD_POSITIONS_SQL = f"""
WITH markers AS (SELECT DISTINCT rodovia, km, lat, lon FROM km_marker
                 WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
lost AS (
  SELECT row_number() OVER () AS id, cod_concessionaria, num_ocorrencia, lat, lon,
         CASE WHEN road IN (SELECT rodovia FROM markers) THEN road END AS own_road
  FROM (SELECT *, nome_reduzido_rodovia AS road, {SQL_NUMBER.format(c="cod_latitude")} AS lat,
               {SQL_NUMBER.format(c="cod_longitude")} AS lon FROM occurrence)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND (num_km IS NULL OR road IS NULL OR road NOT IN (SELECT rodovia FROM markers))),
found AS (
  SELECT l.id, m.rodovia, m.km, 2 * 6371.0088 * asin(least(1, sqrt(
           sin(radians(m.lat - l.lat) / 2) ** 2
           + cos(radians(l.lat)) * cos(radians(m.lat)) * sin(radians(m.lon - l.lon) / 2) ** 2))) AS distance
  FROM lost l JOIN markers m ON l.own_road IS NULL OR l.own_road = m.rodovia),
nearest AS (
  SELECT * FROM found WHERE distance <= 2
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, rodovia, km) = 1)
SELECT l.cod_concessionaria, l.num_ocorrencia, n.rodovia AS road, n.km, n.distance AS distance_km
FROM lost l LEFT JOIN nearest n USING (id)
"""
