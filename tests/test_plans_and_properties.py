"""Plan shape (no cartesian or nested-loop joins, no Python in the hot path) and properties of the operators."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.operators import rollups as R
from roadlens.operators.dimensions import Dimension
from roadlens.plans import positions, trends
from roadlens.plans.accident_set import accident_rows
from roadlens.sources.tables import SourceTables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parquet_scan_prunes_columns(spark, sf001):
    plan = _plan(positions.derived_indicators(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "desc_local_nivel2" not in scan and "cod_latitude" not in scan


def test_version_step_limits_each_key_before_the_shuffle(spark, sf001):
    from roadlens.operators.versions import current_rows

    lines = _plan(current_rows(spark.read.parquet(f"{sf001}/occurrence.parquet"))).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


def test_single_segment_choice_runs_without_a_window(spark, sf001):
    plan = _plan(positions.segment_match_single(spark, sf001))
    assert "Window" not in plan


GROUPS = st.sampled_from(["VAN", "ONIBUS", " van ", "CARRETINHA", "REBOQUE", "", "  ", None, "MOTO"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(1, 4), GROUPS, st.sampled_from(["F", "F", "A"])), min_size=1,
                     max_size=40), parts=st.integers(1, 5))
def test_vehicle_summary_ignores_order_and_partitioning(spark, rows, parts):
    d = Dimension(spark.createDataFrame([("veiculo", "VAN", "VAN/PERUA"), ("veiculo", "ONIBUS", "ÔNIBUS")],
                                        "dominio string, valor_origem string, valor_destino string"))
    schema = "num_ocorrencia long, cod_concessionaria int, cod_status string, desc_grupo_veic_concessionaria string"
    data = [(k, 1, s, g) for k, g, s in rows]
    a = R.vehicle_summary(R.vehicle_groups(spark.createDataFrame(data, schema), d)).collect()
    b = R.vehicle_summary(R.vehicle_groups(spark.createDataFrame(list(reversed(data)), schema).repartition(parts), d))
    assert sorted(map(tuple, a)) == sorted(map(tuple, b.collect()))
    expected = {}
    for k, g, s in rows:
        if s == "F" and g not in (None, ""):
            expected[k] = expected.get(k, 0) + 1
    assert {r["num_ocorrencia"]: r["vehicle_count"] for r in a} == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(codes=st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(0, 30))), min_size=1,
                      max_size=40))
def test_victim_counts_sum_to_mapped_victims(spark, codes):
    mapping = {1: "SEMINFO", 3: "ILESA", 5: "LEVE", 6: "MODERADA", 7: "GRAVE", 10: "FATAL", 12: "FATAL"}
    d = Dimension(spark.createDataFrame([("vitima", str(k), v) for k, v in mapping.items()],
                                        "dominio string, valor_origem string, valor_destino string"))
    df = spark.createDataFrame([(k, 1, "F", c) for k, c in codes],
                               "num_ocorrencia long, cod_concessionaria int, cod_status string, cod_situacao int")
    got = R.victim_counts(R.victim_classes(df, d)).collect()
    total = sum(sum(r[c] for c in R.SEVERITY_COLUMNS) for r in got)
    assert total == sum(1 for _, c in codes if c in mapping)
    assert {r["num_ocorrencia"] for r in got} == {k for k, _ in codes}


def test_daily_summary_total_row_on_an_empty_day(spark, sf001):
    out = trends.daily_operator_summary(spark, sf001, as_of=dt.date(2019, 1, 2)).collect()
    assert [tuple(r) for r in out] == [("TOTAL", 0, 0, 0)]


def test_materialised_current_tables_give_the_same_accidents_and_prune_years(spark, sf001):
    import tempfile

    from roadlens.sources.tables import CurrentStateTables, write_current_tables

    folder = tempfile.mkdtemp(prefix="run-")
    write_current_tables(spark, sf001, folder)
    raw, cur = SourceTables(spark, sf001), CurrentStateTables(spark, sf001, folder)
    for kwargs in ({}, {"period": "slices", "as_of": dt.date(2026, 6, 30)}, {"period": "slices", "years": [2022]}):
        a, b = accident_rows(raw, **kwargs), accident_rows(cur, **kwargs)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = _plan(accident_rows(cur, period="slices", years=[2022]))
    assert "PartitionFilters: [isnotnull(year" in plan and "2022" in plan


def test_version_step_compares_other_columns_only_where_versions_tie(spark, sf001):
    from roadlens.operators.versions import current_rows

    lines = _plan(current_rows(spark.read.parquet(f"{sf001}/occurrence.parquet"))).splitlines()
    sorts = [line for line in lines if " Sort [" in line]
    assert sorts and not any("desc_local_nivel2" in line for line in sorts)
