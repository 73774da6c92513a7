"""Publishing runs: curate once, write the yearly CSV, the analytics Parquet and the point table.

The curated table is written once to a Parquet staging folder and the three outputs read from it, so each sink
re-reads a materialised table instead of recomputing the plan, and lineage is cut at the stage boundary (a lost
executor re-reads the staging files instead of recomputing the curation).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.versions import current_rows
from roadlens.plans.accident_set import PERIOD_END, accident_slices_sql
from roadlens.plans.curation import curated_accidents
from roadlens.plans.extracts import accident_extract
from roadlens.schemas import KEY
from roadlens.session import scratch_path, stored
from roadlens.sinks import outputs
from roadlens.sinks.versioned import Change, VersionedTables
from roadlens.sources.tables import SourceTables, as_known_on, tables_of


def publish(spark: SparkSession, source_dir: str, out_dir: str, as_of: dt.date = PERIOD_END, years=None,
            point_jdbc: dict | None = None) -> dict[str, str]:
    """Full run: curate the year slices and write every output under ``out_dir``.

    Returns the output paths. ``point_jdbc`` (keys ``url``, ``table`` and optional ``properties``) sends the point
    table to a database instead of a Parquet folder.
    """
    out_dir = out_dir.rstrip("/")
    paths = {"curated": f"{out_dir}/curated", "open_data_csv": f"{out_dir}/open_data_csv",
             "analytics_parquet": f"{out_dir}/analytics.parquet", "points": f"{out_dir}/points.parquet"}
    curated_accidents(spark, source_dir, as_of, years).write.mode("overwrite").partitionBy("ANO").parquet(
        paths["curated"])
    curated = spark.read.parquet(paths["curated"])
    outputs.write_open_data_csv(curated, paths["open_data_csv"], dealt=True)
    outputs.write_analytics_parquet(curated, paths["analytics_parquet"])
    if point_jdbc:
        outputs.write_point_table_jdbc(curated, point_jdbc["url"], point_jdbc["table"],
                                       point_jdbc.get("properties"))
        paths["points"] = f"jdbc:{point_jdbc['table']}"
    else:
        outputs.write_point_parquet(curated, paths["points"])
    return paths


def _default_out(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def publish_accident_outputs(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             as_of: dt.date = PERIOD_END) -> DataFrame:
    """Run :func:`publish` and read every output back: rows per output and year.

    Without ``out_dir`` the outputs go to a fresh folder under the session's checkpoint directory.
    """
    paths = publish(spark, source_dir, out_dir or _default_out(spark, "publish"), as_of)
    csv = (spark.read.options(**outputs.CSV_OPTIONS).csv(paths["open_data_csv"])
           .groupBy(F.col("year").cast("int").alias("year")).count())
    parquet = spark.read.parquet(paths["analytics_parquet"]).groupBy(F.year("DATA").alias("year")).count()
    points = spark.read.parquet(paths["points"]).groupBy(F.year("data").alias("year")).count()
    return (csv.select(F.lit("open_data_csv").alias("output"), "year", F.col("count").alias("rows"))
            .unionByName(parquet.select(F.lit("analytics_parquet").alias("output"), "year",
                                        F.col("count").alias("rows")))
            .unionByName(points.select(F.lit("points").alias("output"), "year", F.col("count").alias("rows"))))


def open_data_yearly_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         as_of: dt.date = PERIOD_END) -> DataFrame:
    """Write the yearly open-data CSV folders and return what was written, read back from the files."""
    path = (out_dir or _default_out(spark, "open-data")).rstrip("/")
    outputs.write_open_data_csv(curated_accidents(spark, source_dir, as_of), path)
    return spark.read.options(**outputs.CSV_OPTIONS).csv(path)


def analytics_parquet_export(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                             as_of: dt.date = PERIOD_END) -> DataFrame:
    """Write the analytics Parquet (all years) and return it read back."""
    path = (out_dir or _default_out(spark, "analytics")).rstrip("/")
    outputs.write_analytics_parquet(curated_accidents(spark, source_dir, as_of), path)
    return spark.read.parquet(path)


def accident_point_table(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         as_of: dt.date = PERIOD_END) -> DataFrame:
    """Replace the point table (Parquet here; see :func:`roadlens.sinks.outputs.write_point_table_jdbc`)."""
    path = (out_dir or _default_out(spark, "points")).rstrip("/")
    outputs.write_point_parquet(stored(curated_accidents(spark, source_dir, as_of), "curated"), path)
    return spark.read.parquet(path)


# What decides on an occurrence's place in a release, besides its key and time of arrival.
RELEASE_COLUMNS = ["cod_status", "ind_relatorio_concessionaria", "ind_fora_concessao", "ind_nao_localizado",
                   "nome_reduzido_rodovia", "data_ocorrencia"]
# Ends of the years whose accidents are published as releases.
RELEASE_DAYS = (dt.date(2024, 12, 31), dt.date(2025, 12, 31), dt.date(2026, 12, 31))


def publish_release(spark: SparkSession, source_dir: str, folder: str, known_on: dt.date) -> int:
    """Publish the accidents as known at the end of ``known_on`` as one complete release; returns the table's version.

    The release becomes readable as its last step. Publishing a day again replaces its release and leaves the others.
    """
    accidents = accident_extract(spark, as_known_on(tables_of(spark, source_dir), known_on), as_of=known_on)
    return VersionedTables(spark, folder).publish(accidents=Change(
        accidents.withColumn("known_on", F.lit(known_on)), by="known_on", replaced=[known_on]))


def states_on(tables: SourceTables, days: Iterable[dt.date]) -> SourceTables:
    """The tables with only the rows and columns that releases of ``days`` are made of.

    Of the rows of a key that arrived between two of the days, only the current one can be part of a release. They are
    found once for all days, and each release then moves one narrow row for each key and day instead of all columns.
    """
    ends = [F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz") for day in sorted(set(days))]
    arrived = sum((F.when(F.col("dt_atualizacao") < end, 0).otherwise(1) for end in ends), F.lit(0))
    found = {}
    for name, columns in (("occurrence", RELEASE_COLUMNS), ("accident", ["cod_status"])):
        rows = tables.table(name).withColumn("_arrived", arrived).filter(F.col("_arrived") < len(ends))
        latest = current_rows(rows, key=[*KEY, "_arrived"])
        found[name] = stored(latest.select(*KEY, "dt_atualizacao", *columns), f"{name}-states")
    return SourceTables(tables.spark, tables.source_dir, tables.given | found)


def read_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The accidents of all releases; ``latest`` marks those of the release with the greatest ``known_on``."""
    accidents = VersionedTables(spark, folder).read("accidents")
    newest = accidents.agg(F.max("known_on")).first()[0]
    return accidents.select("known_on", *KEY, "year", "data_ocorrencia", "nome_reduzido_rodovia",
                            F.coalesce(F.col("known_on") == F.lit(newest), F.lit(False)).alias("latest"))


def versioned_publication(spark: SparkSession, source_dir: str, known_on: Iterable[dt.date] = RELEASE_DAYS,
                          out_dir: str | None = None) -> DataFrame:
    """Publish a release for each day and read all releases back.

    Without ``out_dir`` they go to a fresh folder under the session's checkpoint directory.
    """
    folder, days = out_dir or scratch_path(spark, "releases"), list(known_on)
    states = states_on(tables_of(spark, source_dir), days)
    for day in days:
        publish_release(spark, states, folder, day)
    return read_releases(spark, folder)


def _release_sql(day: dt.date) -> str:
    known = f"dt_atualizacao < TIMESTAMP '{day + dt.timedelta(days=1)}'"
    return (f"SELECT DATE '{day}' AS known_on, cod_concessionaria, num_ocorrencia, year, data_ocorrencia, "
            f"nome_reduzido_rodovia, {day == max(RELEASE_DAYS)} AS latest FROM ({accident_slices_sql(day, known)})")


VERSIONED_PUBLICATION_SQL = " UNION ALL ".join(_release_sql(day) for day in RELEASE_DAYS)
