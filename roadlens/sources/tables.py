"""Source tables read from a folder of Parquet files with declared schemas."""

from __future__ import annotations

import datetime as dt
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens import schemas
from roadlens.functions.dates import in_period
from roadlens.operators.dimensions import Dimension
from roadlens.operators.versions import current_rows
from roadlens.schemas import KEY


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class SourceTables:
    """The four fact tables and three dimensions of one source folder, read lazily.

    Dimensions are wrapped in :class:`Dimension`, so joins broadcast them only after their size has been measured.
    ``given`` holds tables that come from elsewhere, by name: markers from CSV files, the network from workbooks, or
    fact tables from the operational database. Every job takes this object in place of a folder.
    """

    def __init__(self, spark: SparkSession, source_dir: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.given = given or {}

    def table(self, name: str) -> DataFrame:
        return self.given[name] if name in self.given else read_table(self.spark, self.source_dir, name)

    @property
    def occurrence(self) -> DataFrame:
        return self.table("occurrence")

    @property
    def accident(self) -> DataFrame:
        return self.table("accident")

    @property
    def vehicle(self) -> DataFrame:
        return self.table("vehicle")

    @property
    def victim(self) -> DataFrame:
        return self.table("victim")

    def current_occurrence(self, years=None) -> DataFrame:
        """The current version of every occurrence key.

        With ``years``, only keys with some version dated in those years. A key's current date may still lie in another
        year, so callers filter the result. The date filter reaches the scan that finds the keys.
        """
        rows = self.occurrence
        if years is not None:
            rows = rows.join(rows.filter(in_period("data_ocorrencia", years=years)).select(*KEY).distinct(), KEY,
                             "left_semi")
        return current_rows(rows)

    def current_accident(self) -> DataFrame:
        """The current version of every accident key."""
        return current_rows(self.accident)

    @cached_property
    def km_marker(self) -> Dimension:
        return Dimension(self.table("km_marker"))

    @cached_property
    def road_segment(self) -> Dimension:
        return Dimension(self.table("road_segment"))

    @cached_property
    def recode_entry(self) -> Dimension:
        return Dimension(self.table("recode_entry"))


def as_known_on(tables: SourceTables, day: dt.date) -> SourceTables:
    """The tables with only those occurrence and accident rows that had arrived by the end of ``day``.

    Vehicles, victims and the dimensions carry no time of arrival and stay as they are.
    """
    next_day = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    known = {name: tables.table(name).filter(F.col("dt_atualizacao") < next_day) for name in ("occurrence", "accident")}
    return SourceTables(tables.spark, tables.source_dir, tables.given | known)


def possible_accidents(tables: SourceTables) -> SourceTables:
    """The tables without the occurrences that no closed accident row belongs to, as those are never accidents.

    Within ``rows_filtered_by_keys`` they are dropped while reading, so the version step doesn't move them.
    """
    rows, closed = tables.occurrence, tables.accident.filter(F.col("cod_status") == F.lit("F")).select(*KEY)
    found = copy(tables)
    found.given = tables.given | {"occurrence": rows.join(closed, KEY, "left_semi").select(*rows.columns)}
    return found


class CurrentStateTables(SourceTables):
    """Source tables whose current versions were materialised by :func:`write_current_tables`.

    Reports then skip the version step (a shuffle of every version of every key) and read one row per key; the
    occurrence table is partitioned by extraction year, so a ``years`` restriction prunes whole folders.
    """

    def __init__(self, spark: SparkSession, source_dir: str, current_dir: str):
        super().__init__(spark, source_dir)
        self.current_dir = current_dir.rstrip("/")

    def current_occurrence(self, years=None) -> DataFrame:
        schema = T.StructType(schemas.OCCURRENCE.fields + [T.StructField("year", T.IntegerType())])
        df = self.spark.read.schema(schema).parquet(f"{self.current_dir}/current_occurrence")
        if years is not None:
            df = df.filter(F.col("year").isin(list(years)))
        return df.drop("year")

    def current_accident(self) -> DataFrame:
        return self.spark.read.schema(schemas.ACCIDENT).parquet(f"{self.current_dir}/current_accident")


def write_current_tables(spark: SparkSession, source_dir: str, current_dir: str) -> None:
    """Materialise the current occurrence (partitioned by extraction year) and accident rows of a delivery."""
    t = tables_of(spark, source_dir)
    out = current_dir.rstrip("/")
    occ = t.current_occurrence().withColumn("year", F.floor(F.col("data_ocorrencia") / 10000).cast("int"))
    occ.write.mode("overwrite").partitionBy("year").parquet(f"{out}/current_occurrence")
    t.current_accident().write.mode("overwrite").parquet(f"{out}/current_accident")


def tables_of(spark: SparkSession, source) -> SourceTables:
    """``source`` as tables: a folder path becomes :class:`SourceTables`; a tables object is used as given."""
    return source if isinstance(source, SourceTables) else SourceTables(spark, source)
