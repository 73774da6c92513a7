"""Structured Streaming over the occurrence and victim feeds.

A feed is a folder of Parquet files that grows as the source delivers rows. Every job here is restart-safe:

* the running aggregates live in Spark's checkpointed state store (``checkpoint`` folder), so a restarted query
  resumes from the last committed micro-batch and never reads a file twice;
* each micro-batch writes its updated groups to ``<table>/_updates/batch=<id>`` with overwrite, so a batch that is
  replayed after a failure replaces its own output instead of adding to it;
* every few micro-batches the updates are merged into a table with one row per group, ``<table>/_merged/upto=<id>``;
* :func:`read_upserted` reads the last merged table and the updates since then: for each group, the latest row.

Updates and merged tables older than the last merge are no longer read and may be deleted.

Aggregates that Spark cannot keep incrementally (distinct counts) are kept at a finer grain in the state store,
(key, version) or (operator, day, key), and rolled up when the table is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.dates import event_timestamp, parse_yyyymmdd
from roadlens.operators import rollups as R
from roadlens.schemas import KEY, OCCURRENCE, VICTIM
from roadlens.sources.tables import read_table

MERGES_SCHEMA = "upto long"


def read_feed(spark: SparkSession, path: str, schema: T.StructType, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``path`` (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def upsert_writer(table_path: str, group_cols: list[str], merge_every: int = 20):
    """Function for ``foreachBatch`` that upserts each micro-batch into the table; a repeated batch changes nothing."""
    table = table_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/_updates/batch={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            spark = batch.sparkSession
            read_upserted(spark, table, group_cols, batch_id).write.mode("overwrite").parquet(
                f"{table}/_merged/upto={batch_id}")
            # Written last: a merge counts only once all of it is there.
            spark.createDataFrame([(batch_id,)], MERGES_SCHEMA).write.mode("append").parquet(f"{table}/_merges")

    return write_batch


def run_upsert_stream(aggregated: DataFrame, table_path: str, checkpoint_path: str, group_cols: list[str],
                      available_now: bool = True, processing_time: str | None = None, merge_every: int = 20):
    """Start a streaming aggregate in update mode whose micro-batches are upserted into a table.

    With ``available_now`` the query processes what the feed holds and stops; otherwise it runs on
    ``processing_time`` triggers. After every ``merge_every`` batches the updates are merged. Returns the started query.
    """
    writer = (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(upsert_writer(table_path, group_cols, merge_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def _last_merge(spark: SparkSession, table: str, before: int | None) -> int | None:
    """The latest merged batch, optionally before a given one; None without any."""
    try:
        merges = spark.read.schema(MERGES_SCHEMA).parquet(f"{table}/_merges")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (merges if before is None else merges.filter(F.col("upto") < before)).agg(F.max("upto")).first()[0]


def read_upserted(spark: SparkSession, table_path: str, group_cols: list[str], upto: int | None = None) -> DataFrame:
    """The table after all micro-batches, or after batch ``upto``: for each group, its row from the latest update.

    Reads the last merged table and only the updates that came after it.
    """
    table = table_path.rstrip("/")
    rows = spark.read.parquet(f"{table}/_updates")
    if upto is not None:
        rows = rows.filter(F.col("batch") <= upto)
    merged = _last_merge(spark, table, upto)
    if merged is not None:
        rows = rows.filter(F.col("batch") > merged).unionByName(
            spark.read.parquet(f"{table}/_merged/upto={merged}").withColumn("batch", F.lit(merged)))
    latest = Window.partitionBy(*group_cols).orderBy(F.col("batch").desc())
    return rows.withColumn("__rn", F.row_number().over(latest)).filter("__rn = 1").drop("__rn", "batch")


# Occurrence current state -------------------------------------------------------------------------------------

VERSION_GROUP = [*KEY, "dt_atualizacao"]


def occurrence_versions(feed: DataFrame) -> DataFrame:
    """Running per (key, version): rows seen and the greatest status among them."""
    return feed.groupBy(*VERSION_GROUP).agg(F.count(F.lit(1)).alias("rows"), F.max("cod_status").alias("status"))


def current_state_table(versions: DataFrame) -> DataFrame:
    """One row per key from its versions: last and first update, versions, rows and the current status."""
    latest = F.max_by(F.col("status"), F.col("dt_atualizacao"))
    per_key = versions.groupBy(*KEY).agg(
        F.max("dt_atualizacao").alias("last_update"), F.min("dt_atualizacao").alias("first_seen"),
        F.count("dt_atualizacao").alias("versions"), F.sum("rows").cast("long").alias("rows"),
        latest.alias("current_status"))
    return per_key


def run_occurrence_current_state(spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str,
                                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                                 available_now: bool = True):
    feed = read_feed(spark, feed_path, OCCURRENCE, file_glob, max_files_per_trigger)
    return run_upsert_stream(occurrence_versions(feed), table_path, checkpoint_path, VERSION_GROUP, available_now)


def read_occurrence_current_state(spark: SparkSession, table_path: str) -> DataFrame:
    return current_state_table(read_upserted(spark, table_path, VERSION_GROUP))


# Distinct occurrences per operator and day --------------------------------------------------------------------

DAY_KEY_GROUP = ["cod_concessionaria", "event_date", "num_ocorrencia"]


def daily_key_rows(feed: DataFrame) -> DataFrame:
    """Running rows per (operator, real event date, occurrence number), any status."""
    dated = feed.withColumn("event_date", parse_yyyymmdd("data_ocorrencia")).filter(F.col("event_date").isNotNull())
    return dated.groupBy(*DAY_KEY_GROUP).agg(F.count(F.lit(1)).alias("rows"))


def daily_counts_table(day_keys: DataFrame) -> DataFrame:
    return day_keys.groupBy("cod_concessionaria", "event_date").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("rows").cast("long").alias("rows"))


def run_daily_occurrence_counts(spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str,
                                file_glob: str | None = None, max_files_per_trigger: int | None = None,
                                available_now: bool = True):
    feed = read_feed(spark, feed_path, OCCURRENCE, file_glob, max_files_per_trigger)
    return run_upsert_stream(daily_key_rows(feed), table_path, checkpoint_path, DAY_KEY_GROUP, available_now)


def read_daily_occurrence_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return daily_counts_table(read_upserted(spark, table_path, DAY_KEY_GROUP))


# Victim severity totals ---------------------------------------------------------------------------------------

SEVERITY_GROUP = ["cod_concessionaria", "severity"]


def victim_severity_totals(feed: DataFrame, dictionary) -> DataFrame:
    """Running closed victims per (operator, severity class); the dictionary is a static broadcast lookup."""
    classes = R.victim_classes(feed, dictionary)
    return classes.groupBy(*SEVERITY_GROUP).agg(F.count(F.lit(1)).alias("victims"))


def run_victim_severity_totals(spark: SparkSession, feed_path: str, dictionary_path: str, table_path: str,
                               checkpoint_path: str, file_glob: str | None = None,
                               max_files_per_trigger: int | None = None, available_now: bool = True):
    from roadlens.operators.dimensions import Dimension

    dictionary = Dimension(spark.read.parquet(dictionary_path))
    feed = read_feed(spark, feed_path, VICTIM, file_glob, max_files_per_trigger)
    return run_upsert_stream(victim_severity_totals(feed, dictionary), table_path, checkpoint_path, SEVERITY_GROUP,
                             available_now)


def read_victim_severity_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return read_upserted(spark, table_path, SEVERITY_GROUP)


# Watermarked hourly counts -------------------------------------------------------------------------------------

def hourly_road_counts(feed: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Occurrences per road and event hour; an hour closes once the watermark passes it plus ``lateness``.

    Event time is the parsed date and time (midnight when the time is invalid); rows without a real date have no
    event time and are left out. Rows later than the bound are dropped by the watermark.
    """
    ev = feed.withColumn("event_time", event_timestamp("data_ocorrencia", "hora_ocorrencia",
                                                       midnight_if_invalid=True).cast("timestamp"))
    ev = ev.filter(F.col("event_time").isNotNull())
    counts = (ev.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("hour"), F.col("nome_reduzido_rodovia").alias("road"))
              .agg(F.count(F.lit(1)).alias("occurrences")))
    return counts.select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "road",
                         "occurrences")


def run_hourly_road_counts(spark: SparkSession, feed_path: str, out_path: str, checkpoint_path: str,
                           lateness: str = "2 hours", file_glob: str | None = None,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append closed hours to a Parquet folder; the file sink and the checkpoint make the output exactly-once."""
    feed = read_feed(spark, feed_path, OCCURRENCE, file_glob, max_files_per_trigger)
    writer = (hourly_road_counts(feed, lateness).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_table_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch view of the same table, for comparing a stream's result with a one-batch computation."""
    return read_table(spark, source_dir, name)
