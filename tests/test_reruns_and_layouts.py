"""Results that must not depend on when a job ran before or on how its input files are laid out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions.dates import parse_hhmmss
from roadlens.functions.position import number_from_text, point_ewkt
from roadlens.plans import approximate, extracts
from roadlens.sources.database import child_period_query
from roadlens.sources.tables import read_table
from roadlens.streaming import jobs


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def parts(spark, data_root, tmp_path_factory):
    """The smallest tables as folders of several part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in schemas.SOURCE_SCHEMAS:
        read_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    jobs.occurrence_current_state_stream, jobs.stream_daily_occurrence_counts, jobs.stream_victim_severity_totals,
    jobs.stream_watermarked_hourly_counts])
def test_streams_read_files_and_folders_alike(spark, data_root, parts, job, tmp_path):
    from_folder = job(spark, parts, str(tmp_path / "work"))
    assert _same(job(spark, f"{data_root}/sf0.001"), from_folder) and not from_folder.isEmpty()
    again = job(spark, parts, str(tmp_path / "work"))
    assert _same(from_folder, again)


def test_sample_depends_on_seed_and_rows_only(spark, data_root, parts):
    draw = approximate.stratified_accident_sample
    sample = draw(spark, parts, fraction=0.2)
    assert _same(sample, draw(spark, f"{data_root}/sf0.001", fraction=0.2))
    assert not _same(sample, draw(spark, parts, fraction=0.2, seed=18))


def test_year_filter_reaches_the_scan_and_keeps_the_result(spark, parts):
    some = extracts.accident_extract(spark, parts, years=[2022])
    assert _same(extracts.accident_extract(spark, parts).filter("year = 2022"), some)
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(data_ocorrencia,20220101)" in plan


def test_numbers_and_times_end_with_the_text(spark):
    rows = spark.createDataFrame([("-22.5", "12345"), ("-22.5\n", "12345\n")], "n string, t string")
    assert [tuple(x) for x in rows.select(number_from_text("n"), parse_hhmmss("t")).collect()] == [
        (-22.5, "01:23:45"), (None, None)]


@pytest.mark.parametrize("text, rounded", [
    ("-47.1234564999999", "-47.123456"), ("-47.1234565", "-47.123457"), ("5", "5.000000"), ("0.00000049", "0.000000")])
def test_points_are_rounded_once(spark, text, rounded):
    row = spark.createDataFrame([(text,)], "t string").select(
        point_ewkt(F.col("t").cast("double"), F.lit(1.0), F.col("t"), F.lit("1"))).first()
    assert row[0] == f"SRID=4674;POINT({rounded} 1.000000)"


def test_child_rows_come_once_whatever_the_versions_of_their_occurrence():
    import duckdb

    con = duckdb.connect()
    con.sql("CREATE TABLE o AS SELECT 1 AS num_ocorrencia, 7 AS cod_concessionaria, unnest([20240101, 20240102]) "
            "AS data_ocorrencia")
    con.sql("CREATE TABLE c AS SELECT 1 AS num_ocorrencia, 7 AS cod_concessionaria, 'x' AS v")
    assert con.sql(f"SELECT v, period_date FROM {child_period_query('c', 'o')}").fetchall() == [("x", 20240102)]
