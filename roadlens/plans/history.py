"""The full history of occurrence records: what was on record at any past moment, and what each correction changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators.versions import current_rows
from roadlens.schemas import KEY, OCCURRENCE
from roadlens.session import scratch_path
from roadlens.sources.tables import tables_of

VALUES = [field.name for field in OCCURRENCE.fields if field.name not in (*KEY, "dt_atualizacao")]


def version_history(rows: DataFrame) -> DataFrame:
    """Every version of each key that changed something: all columns, ``version`` from 1, ``valid_from``, ``valid_to`` and
    ``changed_columns``.

    Of rows with one key and update time the greatest column by column counts. A version is valid from its update time up
    to, but without, that of the next; the last has no end. Copies of a row are reduced before they are shuffled.
    """
    by_time = Window.partitionBy(*KEY).orderBy("dt_atualizacao")
    versions = current_rows(rows, key=[*KEY, "dt_atualizacao"]).withColumn("_before", F.lag(F.struct(*VALUES)).over(by_time))
    changed = [F.when(~F.col(name).eqNullSafe(F.col(f"_before.{name}")), F.lit(name)) for name in VALUES]
    kept = versions.withColumn("changed_columns", F.when(F.col("_before").isNotNull(), F.concat_ws(",", *changed))).filter(
        F.col("changed_columns").isNull() | (F.col("changed_columns") != ""))
    return kept.drop("_before").withColumns({
        "version": F.row_number().over(by_time), "valid_from": F.col("dt_atualizacao"),
        "valid_to": F.lead("dt_atualizacao").over(by_time)})


def occurrence_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all occurrences with all of their columns, and read back when each version was valid.

    Without ``out_dir`` the table goes to a fresh folder under the session's checkpoint directory.
    """
    path = out_dir or scratch_path(spark, "occurrence-history")
    version_history(tables_of(spark, source_dir).occurrence).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        *KEY, "version", "valid_from", "valid_to", "cod_status", "changed_columns")


_BEFORE = "PARTITION BY cod_concessionaria, num_ocorrencia ORDER BY dt_atualizacao"

OCCURRENCE_HISTORY_SQL = f"""
WITH versions AS (
  SELECT * FROM occurrence QUALIFY row_number() OVER (
    PARTITION BY cod_concessionaria, num_ocorrencia, dt_atualizacao
    ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in VALUES)}) = 1),
compared AS (
  SELECT *, row_number() OVER ({_BEFORE}) AS nth, concat_ws(',', {", ".join(
      f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER ({_BEFORE}) THEN '{name}' END" for name in VALUES)}) AS changed
  FROM versions)
SELECT cod_concessionaria, num_ocorrencia, row_number() OVER ({_BEFORE}) AS version, dt_atualizacao AS valid_from,
       lead(dt_atualizacao) OVER ({_BEFORE}) AS valid_to, cod_status,
       CASE WHEN nth > 1 THEN changed END AS changed_columns
FROM compared WHERE nth = 1 OR changed <> ''
"""
