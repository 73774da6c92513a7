"""Writers for the published accident outputs.

* Yearly open-data CSV: 24 columns with header, one folder per year (``year=YYYY``), replacing only the years being
  written (dynamic partition overwrite), so a rerun of one year leaves the others untouched.
* Analytics Parquet: every year in one data set, without four of the victim counts.
* Point table: located rows, lower-case column names, an EWKT point in SRID 4674 and a row index; written to a
  database over JDBC (the table is replaced) or to Parquet, sorted so that neighbours share files.

Write failures raise; nothing is only logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.position import curve_position, point_ewkt
from roadlens.schemas import ANALYTICS_DROPPED, OPEN_DATA_COLUMNS

# CSV options that keep text exactly: no trimming, quotes escaped by doubling, empty strings written as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    # Read values with line breaks as one row.
    "multiLine": "true",
}


def open_data_frame(curated: DataFrame, year_col: str = "ANO") -> DataFrame:
    """The 24 open-data columns plus the year used to partition the files."""
    return curated.select(*OPEN_DATA_COLUMNS, F.col(year_col).alias("year"))


def write_open_data_csv(curated: DataFrame, path: str, year_col: str = "ANO", dealt: bool = False) -> None:
    """Write one CSV folder per year under ``path``, replacing only the years present in ``curated``.

    Rows are dealt by year, and a large year is split over several tasks and files. ``dealt`` says that ``curated`` is
    read from files with one year each, so its rows are written where they are.
    """
    spark = curated.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = open_data_frame(curated, year_col)
        rows = rows if dealt else rows.hint("rebalance", "year")
        rows.write.mode("overwrite").partitionBy("year").options(**CSV_OPTIONS).csv(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def analytics_frame(curated: DataFrame, year_col: str = "ANO") -> DataFrame:
    """All curated columns except the slight, moderate, serious and no-information victim counts."""
    return curated.drop(*ANALYTICS_DROPPED, year_col)


def write_analytics_parquet(curated: DataFrame, path: str, year_col: str = "ANO") -> None:
    analytics_frame(curated, year_col).write.mode("overwrite").parquet(path)


def point_frame(curated: DataFrame, year_col: str = "ANO") -> DataFrame:
    """Located curated rows with lower-case names, a ``geometry`` EWKT point and an ``index`` column.

    The index is unique but not consecutive: it is assigned per partition without a global sort, which would send
    every row through one task.
    """
    located = curated.drop(year_col).filter(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
                                            & ~F.isnan("LATITUDE") & ~F.isnan("LONGITUDE"))
    with_geom = located.withColumn("geometry", point_ewkt("LONGITUDE", "LATITUDE"))
    lowered = with_geom.toDF(*[c.lower() for c in with_geom.columns])
    return lowered.withColumn("index", F.monotonically_increasing_id())


def write_point_table_jdbc(curated: DataFrame, url: str, table: str, properties: dict | None = None,
                           year_col: str = "ANO") -> None:
    """Replace ``table`` in the database at ``url`` with the point rows.

    The geometry is sent as EWKT text; on PostGIS pass ``stringtype=unspecified`` in the URL so the server casts
    it into a pre-created geometry column.
    """
    (point_frame(curated, year_col).write.mode("overwrite").option("truncate", "false")
     .jdbc(url, table, properties=properties or {}))


def write_point_parquet(curated: DataFrame, path: str, year_col: str = "ANO", files: int | None = None) -> None:
    """Write the point rows so that each file covers a small area, and a map of one area reads few files.

    Finding the borders between files reads the coordinates first, so ``curated`` should be a stored table. ``files`` is
    their number, by default what the size of the data asks for.
    """
    place = curve_position("latitude", "longitude")
    points = point_frame(curated, year_col)
    dealt = points.repartitionByRange(files, place) if files else points.repartitionByRange(place)
    dealt.sortWithinPartitions(place).write.mode("overwrite").parquet(path)
