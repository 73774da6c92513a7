"""The tile pyramid of accident counts behind a density map."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans.accident_set import accident_rows, accident_slices_sql
from roadlens.plans.positions import SQL_NUMBER, backfilled_coordinate
from roadlens.sources.tables import tables_of

# From the whole state down to single streets.
FIRST_ZOOM, LAST_ZOOM = 6, 14
# The map's projection ends near the poles.
GREATEST_LATITUDE = 85


def _tile(lat: Column, lon: Column, zoom: int) -> Column:
    """The tile of a position in the web map projection: columns from west to east, rows from north to south."""
    side = 2 ** zoom
    x = F.floor(side * (lon + 180) / 360)
    y = F.floor(side * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2)
    return F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"))


def accident_map_tiles(spark: SparkSession, source_dir: str, first_zoom: int = FIRST_ZOOM,
                       last_zoom: int = LAST_ZOOM) -> DataFrame:
    """Distinct accidents in each map tile that holds any, for every zoom level.

    An accident lies at its reported coordinates; missing or unreported ones come from the markers of its km. A km located
    more than once puts its accidents in several places, and each tile counts them once.

    Accidents are counted by the set of finest tiles that they lie in. Only these few sets, not the accidents, are then
    spread over the zoom levels, where tiles of one set that share a parent fall together.
    """
    t = tables_of(spark, source_dir)
    markers = t.km_marker.derive(t.km_marker.df.groupBy(F.col("rodovia").alias("_road"), F.col("km").alias("_km")).agg(
        F.collect_set(F.struct("lat", "lon")).alias("_markers")))
    accidents = accident_rows(t, period="slices").select(
        "nome_reduzido_rodovia", "num_km", "cod_latitude", "cod_longitude")
    located = accidents.join(markers.side(), (F.col("nome_reduzido_rodovia") == F.col("_road"))
                             & (F.col("num_km") == F.col("_km")), "left")

    nowhere = F.array(F.struct(F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon")))
    places = F.transform(F.coalesce("_markers", nowhere), lambda marker: F.struct(
        backfilled_coordinate("cod_latitude", marker["lat"]).alias("lat"),
        backfilled_coordinate("cod_longitude", marker["lon"]).alias("lon")))
    on_map = F.filter(places, lambda place: (F.abs(place["lat"]) <= GREATEST_LATITUDE) & (F.abs(place["lon"]) < 180))
    tiles = F.array_sort(F.array_distinct(F.transform(on_map, lambda p: _tile(p["lat"], p["lon"], last_zoom))))
    sets = located.select(tiles.alias("tiles")).filter(F.size("tiles") > 0).groupBy("tiles").agg(
        F.count(F.lit(1)).alias("accidents"))

    levels = sets.withColumn("up", F.explode(F.sequence(F.lit(0), F.lit(last_zoom - first_zoom))))
    parents = F.transform("tiles", lambda tile: F.struct(
        *[F.call_function("shiftright", tile[axis], F.col("up")).alias(axis) for axis in ("x", "y")]))
    return levels.select((F.lit(last_zoom) - F.col("up")).alias("zoom"), "accidents",
                         F.explode(F.array_distinct(parents)).alias("tile")).groupBy("zoom", "tile.x", "tile.y").agg(
        F.sum("accidents").alias("accidents"))


def _coordinate_sql(column: str, marker: str) -> str:
    return (f"CASE WHEN {column} IS NULL OR {column} = 'NÃO INFORMADO' THEN {marker} "
            f"ELSE {SQL_NUMBER.format(c=column)} END")


ACCIDENT_MAP_TILES_SQL = f"""
WITH accidents AS ({accident_slices_sql()}),
places AS (
  SELECT cod_concessionaria, num_ocorrencia, {_coordinate_sql("cod_latitude", "m.lat")} AS lat,
         {_coordinate_sql("cod_longitude", "m.lon")} AS lon
  FROM accidents a LEFT JOIN km_marker m ON a.nome_reduzido_rodovia = m.rodovia AND a.num_km = m.km),
tiles AS (
  SELECT DISTINCT cod_concessionaria, num_ocorrencia, CAST(zoom AS INTEGER) AS zoom,
         CAST(floor(2 ** zoom * (lon + 180) / 360) AS INTEGER) AS x,
         CAST(floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2) AS INTEGER) AS y
  FROM places, range(6, 15) zooms(zoom) WHERE abs(lat) <= 85 AND abs(lon) < 180)
SELECT zoom, x, y, count(*) AS accidents FROM tiles GROUP BY zoom, x, y
"""
