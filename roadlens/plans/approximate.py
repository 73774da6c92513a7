"""Approximate statistics and audit samples, where a bounded error buys a bounded memory footprint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.dates import parse_yyyymmdd
from roadlens.functions.text import SENTINEL, clean_text
from roadlens.operators.recode import operator_label
from roadlens.schemas import KEY
from roadlens.sources.tables import tables_of

# HyperLogLog sketch size (log2 of buckets): relative standard error about 1.04 / sqrt(2^14), under 1%.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct standardised municipalities reported per operator label.

    A mergeable HLL sketch is built per operator code (partial sketches per task), and sketches of codes that share
    a label are unioned, so no task ever holds the distinct values themselves.
    """
    t = tables_of(spark, source_dir)
    m = clean_text("nome_municipio")
    rows = t.occurrence.select("cod_concessionaria", m.alias("municipality")).filter(
        F.col("municipality").isNotNull() & (F.col("municipality") != F.lit("")) &
        (F.col("municipality") != F.lit(SENTINEL)))
    per_code = rows.groupBy("cod_concessionaria").agg(F.hll_sketch_agg("municipality", HLL_LG_K).alias("sk"))
    per_op = operator_label(per_code, t.recode_entry).groupBy("operator").agg(F.hll_union_agg("sk").alias("sk"))
    return per_op.select("operator", F.hll_sketch_estimate("sk").cast("double").alias("approx_municipalities"))


def approx_arrival_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile, in hours, of arrival delay after the event day's midnight."""
    occ = tables_of(spark, source_dir).occurrence
    d = parse_yyyymmdd("data_ocorrencia")
    lag = F.timestamp_diff("MICROSECOND", d.cast("timestamp_ntz"), F.col("dt_atualizacao")) / F.lit(3.6e9)
    rows = occ.filter(d.isNotNull()).select("cod_concessionaria", lag.alias("lag_hours"))
    q = F.percentile_approx("lag_hours", [0.5, 0.95], QUANTILE_ACCURACY)
    return rows.groupBy("cod_concessionaria").agg(q.alias("q")).select(
        "cod_concessionaria", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p95_hours"))


def approx_top_vehicle_strings(spark: SparkSession, source_dir: str, top: int = 20, floor_share: float = 0.01
                               ) -> DataFrame:
    """The most frequent raw vehicle group spellings (at most ``top``), each with at least ``floor_share`` of rows.

    Counts are grouped aggregates combined map-side, so they are exact, which is within any approximate bound;
    the total row count is a single scalar used as the floor.
    """
    v = tables_of(spark, source_dir).vehicle
    values = v.select(F.col("desc_grupo_veic_concessionaria").alias("value")).filter(F.col("value").isNotNull())
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("est_rows"))
    total = values.count()
    kept = counts.filter(F.col("est_rows") >= F.lit(floor_share * total))
    return kept.orderBy(F.col("est_rows").desc(), F.col("value").asc()).limit(top)


def stratified_accident_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 17
                               ) -> DataFrame:
    """About ``fraction`` of accident rows, each drawn independently, so every operator is sampled at that rate.

    The draw is a hash of the seed, the key and the row's number within its key, in order of all columns. The same seed
    and rows give the same sample however the files are split, and of repeated rows each is drawn for itself.
    """
    acc = tables_of(spark, source_dir).accident
    number = F.row_number().over(Window.partitionBy(*KEY).orderBy(*[c for c in acc.columns if c not in KEY]))
    draw = F.pmod(F.xxhash64(F.lit(seed), *KEY, "__number"), F.lit(1 << 32))
    return acc.withColumn("__number", number).filter(draw < int(fraction * (1 << 32))).drop("__number")
