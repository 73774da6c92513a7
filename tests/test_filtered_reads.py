"""Rows that cannot matter are dropped while reading, before the shuffle, and results stay the same."""

import pytest
from pyspark.sql import functions as F

from roadlens.plans.accident_set import accident_rows
from roadlens.schemas import KEY
from roadlens.session import rows_filtered_by_keys, stored
from roadlens.sources.tables import SourceTables, possible_accidents


@pytest.fixture
def shuffled_joins(spark):
    """Joins as on tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, previous)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_selected_keys_filter_the_scan_of_a_shuffled_join(spark, shuffled_joins):
    rows = stored(spark.range(1000).select("id", (F.col("id") % 7).cast("int").alias("chosen")), "rows")
    joined = rows.join(rows.filter(F.col("chosen") == 3).select("id"), "id", "left_semi")
    setting = "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems"
    before = spark.conf.get(setting)
    with rows_filtered_by_keys(spark, 143):
        again = joined.select("*")
        assert "might_contain" in again._jdf.queryExecution().toString()
        assert again.count() == 143
    assert spark.conf.get(setting) == before


def test_occurrences_without_a_closed_accident_row_are_never_accidents(spark, data_root, shuffled_joins):
    tables = SourceTables(spark, f"{data_root}/sf0.001")
    narrow = possible_accidents(tables)
    assert 0 < narrow.occurrence.count() < tables.occurrence.count()
    assert narrow.occurrence.columns == tables.occurrence.columns
    expected = _rows(accident_rows(tables, period="slices").select(*KEY, "dt_atualizacao", "cod_causa_provavel"))
    with rows_filtered_by_keys(spark, tables.accident.count()):
        found = accident_rows(narrow, period="slices").select(*KEY, "dt_atualizacao", "cod_causa_provavel")
        assert _rows(found) == expected
