"""The km marker file: read with a declared schema and split usable rows from quarantined ones.

Markers arrive as a CSV or Parquet file with columns RODOVIA, KM, LAT, LON and LOTE in any order. Reading by name
with a declared schema means a reordered or extra column never shifts values, and no type is inferred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schemas import KM_MARKER


def read_marker_file(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read markers by column name (case-insensitive) and cast each column to its declared type.

    CSV values are read as text first and cast with ``try_cast``, so a malformed number becomes null (and the row
    is quarantined) instead of failing the job. Each CSV file is read by its own header, since the order of the columns
    may differ between files.
    """
    if fmt == "parquet":
        return spark.read.schema(KM_MARKER).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported marker file format {fmt!r}")
    files = sorted(spark.read.text(path).inputFiles())
    return reduce(DataFrame.unionByName, [_read_csv(spark, file) for file in files])


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for field in KM_MARKER.fields:
        src = by_lower.get(field.name)
        if src is None:
            raise ValueError(f"marker file {path} has no column {field.name!r}")
        cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def marker_reason() -> F.Column:
    """Why a marker is unusable: 'missing' (a needed value is null), 'range' (impossible value), else null."""
    lat, lon, km = F.col("lat"), F.col("lon"), F.col("km")
    missing = F.col("rodovia").isNull() | km.isNull() | lat.isNull() | lon.isNull()
    bad_range = ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0) | (km < 0)
    return F.when(missing, F.lit("missing")).when(bad_range, F.lit("range"))


def classify_markers(markers: DataFrame) -> DataFrame:
    """Markers with ``valid`` and ``reason`` columns; one output row per input row."""
    tagged = markers.withColumn("reason", marker_reason())
    return tagged.select(*[f.name for f in KM_MARKER.fields], F.col("reason").isNull().alias("valid"), "reason")


def write_marker_quarantine(markers: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write usable markers and quarantined ones (with their reason) to separate Parquet data sets."""
    tagged = classify_markers(markers)
    tagged.filter("valid").drop("valid", "reason").write.mode("overwrite").parquet(valid_path)
    tagged.filter(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
