"""Operators and expressions on small hand-built rows, including the odd cases the source is known to deliver."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.functions import dates, position, text
from roadlens.operators import rollups as R
from roadlens.operators.dimensions import Dimension
from roadlens.operators.recode import recode
from roadlens.operators.versions import current_rows

# A small dictionary in the source format; entries are made up for the tests.
DICTIONARY = [
    ("veiculo", "AUTOMOVEL", "AUTOMÓVEL"), ("veiculo", "PASSEIO", "AUTOMÓVEL"), ("veiculo", "MOTOCICLETA", "MOTO"),
    ("veiculo", "ONIBUS", "ÔNIBUS"), ("veiculo", "VAN", "VAN/PERUA"), ("veiculo", "REBOQUE", "CARRETINHA REBOQUE"),
    ("veiculo", "CARRETINHA", "CARRETINHA"),
    ("vitima", "1", "SEMINFO"), ("vitima", "3", "ILESA"), ("vitima", "5", "LEVE"), ("vitima", "6", "MODERADA"),
    ("vitima", "7", "GRAVE"), ("vitima", "10", "FATAL"),
    ("concessionaria", "7", "L11-RENOVIAS"), ("concessionaria", "23", "L30-EIXO[SP]"),
    ("causa", "111", "AQUAPLANAGEM"),
    ("clima", "NÃO IDENTIFICADO", " NÃO INFORMADO"),
]


@pytest.fixture(scope="module")
def dictionary(spark):
    return Dimension(spark.createDataFrame(DICTIONARY, "dominio string, valor_origem string, valor_destino string"))


def test_standardise_text_tests_emptiness_before_stripping(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), (" são paulo\t",), (" x　",)], "s string")
    got = [r[0] for r in df.select(text.standardise_text("s")).collect()]
    assert got == [text.SENTINEL, text.SENTINEL, "", "SÃO PAULO", "X"]


def test_vehicle_summary_counts_recodes_and_orders_by_group(spark, dictionary):
    rows = [(1, 7, "F", g) for g in [" passeio ", "AUTOMOVEL", "MOTOCICLETA", None, ""]]
    rows += [(2, 7, "F", g) for g in ["ONIBUS", "REBOQUE", "VAN", "CARRETINHA", "REBOQUE"]]
    rows += [(3, 7, "F", "  "), (4, 7, "A", "VAN")]
    v = spark.createDataFrame(rows, "num_ocorrencia long, cod_concessionaria int, cod_status string, "
                                    "desc_grupo_veic_concessionaria string")
    got = {r["num_ocorrencia"]: (r["vehicles"], r["vehicle_count"])
           for r in R.vehicle_summary(R.vehicle_groups(v, dictionary)).collect()}
    assert got[1] == ("AUTOMÓVEL=2|MOTO=1", 3)
    assert got[2] == ("CARRETINHA=1|CARRETINHA REBOQUE=2|VAN/PERUA=1|ÔNIBUS=1", 5)
    assert got[3] == ("=1", 1)
    assert 4 not in got


def test_victim_counts_and_category(spark, dictionary):
    rows = [(1, 7, "F", c) for c in (5, 7, 10, 26)] + [(2, 7, "F", c) for c in (1, 3)] + [(3, 7, "F", None)]
    rows += [(4, 7, "A", 10)]
    v = spark.createDataFrame(rows, "num_ocorrencia long, cod_concessionaria int, cod_status string, cod_situacao int")
    got = {r["num_ocorrencia"]: r for r in R.victim_counts(R.victim_classes(v, dictionary)).collect()}
    assert (got[1]["leve"], got[1]["grave"], got[1]["fatal"], got[1]["injured"]) == (1, 1, 1, 2)
    assert got[1]["category"] == "ACIDENTE FATAL"
    assert (got[2]["seminfo"], got[2]["ilesa"], got[2]["category"]) == (1, 1, "ACIDENTE SEM VITIMAS")
    assert all(got[3][c] == 0 for c in R.SEVERITY_COLUMNS)
    assert 4 not in got


def test_attach_rollups_keeps_childless_accidents(spark, dictionary):
    acc = spark.createDataFrame([(7, 1), (7, 2)], "cod_concessionaria int, num_ocorrencia long")
    veh = spark.createDataFrame([(1, 7, "F", "VAN")], "num_ocorrencia long, cod_concessionaria int, cod_status string, "
                                                      "desc_grupo_veic_concessionaria string")
    vic = spark.createDataFrame([], "num_ocorrencia long, cod_concessionaria int, cod_status string, cod_situacao int")
    out = R.attach_rollups(acc, R.vehicle_summary(R.vehicle_groups(veh, dictionary)),
                           R.victim_counts(R.victim_classes(vic, dictionary)))
    got = {r["num_ocorrencia"]: r for r in out.collect()}
    assert got[1]["vehicles"] == "VAN/PERUA=1" and got[2]["vehicles"] == text.SENTINEL
    assert got[2]["category"] == "ACIDENTE SEM VITIMAS" and got[2]["fatal"] == 0


def test_recode_keep_null_and_exact_labels(spark, dictionary):
    df = spark.createDataFrame([("NÃO IDENTIFICADO",), ("NEVE",), (None,)], "w string")
    got = [r["out"] for r in recode(df, "w", dictionary, "clima", "out").collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == [" NÃO INFORMADO", "NEVE", None]
    got = [r["out"] for r in recode(df, "w", dictionary, "clima", "out", on_miss="null").collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == [" NÃO INFORMADO", None, None]


def test_operator_and_cause_codes(spark, dictionary):
    df = spark.createDataFrame([(7, 111), (23, 108), (30, None)], "op int, cause int")
    out = recode(recode(df, F.col("op").cast("string"), dictionary, "concessionaria", "operator"),
                 F.col("cause").cast("string"), dictionary, "causa", "label")
    got = {r["op"]: (r["operator"], r["label"]) for r in out.collect()}
    assert got == {7: ("L11-RENOVIAS", "AQUAPLANAGEM"), 23: ("L30-EIXO[SP]", "108"), 30: ("30", None)}


def test_dates_times_and_period(spark):
    df = spark.createDataFrame([(20210229, "235959"), (20201301, "93015"), (20240229, "240000"), (None, None),
                                (20200132, "236100"), (20191231, "")], "d int, h string")
    rows = df.select(dates.parse_yyyymmdd("d").alias("date"), dates.parse_hhmmss("h").alias("time"),
                     dates.in_period("d", dt.date(2026, 6, 30)).alias("p")).collect()
    assert [r["date"] for r in rows] == [None, None, dt.date(2024, 2, 29), None, None, dt.date(2019, 12, 31)]
    assert [r["time"] for r in rows] == ["23:59:59", "09:30:15", None, None, None, None]
    assert [r["p"] for r in rows] == [True, False, True, None, True, False]
    capped = spark.createDataFrame([(20260630,), (20260701,)], "d int").select(
        dates.in_period("d", dt.date(2026, 6, 30)).alias("p")).collect()
    assert [r["p"] for r in capped] == [True, False]


def test_km_label_and_source_extension_id(spark):
    df = spark.createDataFrame([(7, "SP330", 12, 5), (23, "SP330", 12, 50), (7, "SP330", 12, None),
                                (7, "SP330", 12, -5), (7, "SP330", None, None), (7, None, 3, 250)],
                               "op int, road string, km int, comp int")
    rows = df.select(position.km_decimal("km", "comp").alias("km"),
                     position.source_extension_id("op", "road").alias("id"),
                     position.road_km_label("road", "km").alias("label")).collect()
    assert [r["km"] for r in rows] == [12.5, 12.5, 12.0, None, 0.0, 3.25]
    assert [r["id"] for r in rows][:2] == ["_SP330", "3_SP330"] and rows[5]["id"] is None
    assert rows[4]["label"] == "SP330 KM 0"


def test_lot_extension_id_pads_but_never_truncates(spark):
    df = spark.createDataFrame([("7", "SP 1"), ("07", "SP1"), ("123", "SP1")], "lote string, rodovia string")
    got = [r[0] for r in df.select(position.lot_extension_id("lote", "rodovia")).collect()]
    assert got == ["07_SP 1", "07_SP1", "123_SP1"]


def test_point_text_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("-47.1", "-22.5"), ("-47.0000005", "0"), ("1e3", "1")], "lon string, lat string")
    rows = df.select(position.is_number_text("lon").alias("ok"),
                     position.point_ewkt(position.number_from_text("lon"), position.number_from_text("lat"),
                                         "lon", "lat").alias("g")).collect()
    assert rows[0]["g"] == "SRID=4674;POINT(-47.100000 -22.500000)"
    assert rows[1]["g"] == "SRID=4674;POINT(-47.000001 0.000000)"
    assert rows[2]["ok"] is False and rows[2]["g"] is None


def test_lighting_label(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in df.select(text.lighting_label("b")).collect()] == ["SIM", "NÃO", text.SENTINEL]


def test_current_rows_prefers_latest_then_greatest_row(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, 7, "F", t1), (1, 7, "A", t2), (1, 7, "F", t2), (1, 7, None, t2), (2, 7, None, t1), (2, 7, "A", t1)]
    df = spark.createDataFrame(rows, "num_ocorrencia long, cod_concessionaria int, cod_status string, "
                                     "dt_atualizacao timestamp_ntz")
    got = {r["num_ocorrencia"]: r["cod_status"] for r in current_rows(df).collect()}
    assert got == {1: "F", 2: "A"}
