"""Streaming jobs run over a source folder: each reads its table as a feed, processes what is there and returns the
resulting table. State, checkpoints and outputs go to fresh folders under the session's checkpoint directory
unless a ``work_dir`` is given; rerunning with the same ``work_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.session import scratch_path
from roadlens.streaming import feeds


def _feed_path(source_dir: str, name: str) -> str:
    """Pattern for the table's path. A streaming source takes a folder; the pattern serves a single file as well."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = (work_dir or scratch_path(spark, name)).rstrip("/")
    return f"{base}/table", f"{base}/checkpoint"


def occurrence_current_state_stream(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Current-state table of occurrences kept from the occurrence feed (one row per key)."""
    table, ckpt = _dirs(spark, "occurrence-state", work_dir)
    q = feeds.run_occurrence_current_state(spark, _feed_path(source_dir, "occurrence"), table, ckpt,
                                           max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return feeds.read_occurrence_current_state(spark, table)


def stream_daily_occurrence_counts(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct occurrences and rows per operator and real event day, kept from the occurrence feed."""
    table, ckpt = _dirs(spark, "daily-counts", work_dir)
    q = feeds.run_daily_occurrence_counts(spark, _feed_path(source_dir, "occurrence"), table, ckpt,
                                           max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return feeds.read_daily_occurrence_counts(spark, table)


def stream_victim_severity_totals(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running closed victims per operator and severity class, kept from the victim feed."""
    table, ckpt = _dirs(spark, "victim-totals", work_dir)
    q = feeds.run_victim_severity_totals(spark, _feed_path(source_dir, "victim"),
                                         f"{source_dir.rstrip('/')}/recode_entry.parquet", table, ckpt,
                                         max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return feeds.read_victim_severity_totals(spark, table)


def stream_watermarked_hourly_counts(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                     lateness: str = "2 hours", max_files_per_trigger: int | None = None
                                     ) -> DataFrame:
    """Hourly occurrences per road from the feed, each hour appended once closed by the watermark."""
    table, ckpt = _dirs(spark, "hourly-counts", work_dir)
    q = feeds.run_hourly_road_counts(spark, _feed_path(source_dir, "occurrence"), table, ckpt, lateness,
                                     max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return spark.read.parquet(table)


# Reference SQL (DuckDB): the same results computed in one batch.

OCCURRENCE_CURRENT_STATE_STREAM_SQL = """
WITH v AS (SELECT cod_concessionaria, num_ocorrencia, dt_atualizacao, count(*) AS n, max(cod_status) AS status
           FROM occurrence GROUP BY ALL)
SELECT cod_concessionaria, num_ocorrencia, max(dt_atualizacao) AS last_update, min(dt_atualizacao) AS first_seen,
       count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows, arg_max(status, dt_atualizacao) AS current_status
FROM v GROUP BY cod_concessionaria, num_ocorrencia
"""

STREAM_DAILY_OCCURRENCE_COUNTS_SQL = """
WITH d AS (SELECT *, try_strptime(lpad(CAST(data_ocorrencia AS VARCHAR), 8, '0'), '%Y%m%d')::DATE AS event_date
           FROM occurrence)
SELECT cod_concessionaria, event_date, count(DISTINCT num_ocorrencia) AS keys, count(*) AS rows
FROM d WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_VICTIM_SEVERITY_TOTALS_SQL = """
SELECT v.cod_concessionaria, r.valor_destino AS severity, count(*) AS victims
FROM victim v
LEFT JOIN (SELECT DISTINCT valor_origem, valor_destino FROM recode_entry WHERE dominio = 'vitima') r
  ON CAST(v.cod_situacao AS VARCHAR) = r.valor_origem
WHERE v.cod_status = 'F'
GROUP BY 1, 2
"""
