"""The curated table end to end on a tiny hand-written source folder (all rows are made up for the test)."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from roadlens import schemas
from roadlens.functions.text import SENTINEL
from roadlens.plans import positions, trends
from roadlens.sources.tables import read_table

T0 = dt.datetime(2024, 6, 1)


def _occ(num, op=7, date=20240510, hour="101500", road="SP330", km=12, comp=5, lat="-22.1", lon="-47.1",
         municipio=" campinas ", status="F", upd=T0, **extra):
    rec = {f.name: None for f in schemas.OCCURRENCE.fields}
    rec.update(num_ocorrencia=num, cod_concessionaria=op, cod_status=status, data_ocorrencia=date,
               hora_ocorrencia=hour, nome_reduzido_rodovia=road, num_km=km, qtd_complemento=comp,
               cod_latitude=lat, cod_longitude=lon, nome_municipio=municipio, ind_relatorio_concessionaria=1,
               dt_atualizacao=upd, cod_sentido_pista="n", desc_perfil_pista=" em nivel ")
    rec.update(extra)
    return tuple(rec[f.name] for f in schemas.OCCURRENCE.fields)


def _acc(num, op=7, cause=111, light=True, weather="não identificado", status="F", upd=T0):
    rec = {f.name: None for f in schemas.ACCIDENT.fields}
    rec.update(num_ocorrencia=num, cod_concessionaria=op, cod_status=status, cod_causa_provavel=cause,
               ind_iluminacao=light, desc_cond_meteorol_concessionaria=weather, dt_atualizacao=upd)
    return tuple(rec[f.name] for f in schemas.ACCIDENT.fields)


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    occ = [
        _occ(1),                                                        # plain accident
        _occ(2, km=None, comp=None, lat=None, lon=None),                # null km: no marker, segment at km 0
        _occ(3, lat=SENTINEL, lon="-47.3", km=50, comp=0),              # latitude from the marker only
        _occ(4, lat="-23,5", km=40, comp=0),                            # comma decimal: unparseable
        _occ(5, km=20, comp=0, lat=None, lon=None),                     # boundary km, repeated marker
        _occ(6, municipio=None, km=30, comp=0),                         # municipality from the segment
        _occ(7, municipio="", km=30, comp=0, hour="93015"),             # '' is kept, then becomes the sentinel
        _occ(8, op=30, date=20210229, hour="240000"),                   # impossible date, invalid time
        _occ(9, date=20201301),                                         # outside every year slice
        _occ(10, status="A", upd=T0 + dt.timedelta(days=1)),            # newer open version wins: dropped
        _occ(10),
        _occ(11, road="FORA"),                                          # outside the network
        _occ(12, date=20260629),                                        # for the daily summary
    ]
    acc = [_acc(n) for n in (1, 2, 3, 4, 5, 9, 10, 11, 12)]
    acc += [_acc(6, light=None), _acc(7, light=False, cause=None), _acc(8, op=30, cause=108)]
    veh = [(1, 7, "F", " passeio "), (1, 7, "F", "AUTOMOVEL"), (1, 7, "F", "MOTOCICLETA"), (1, 7, "F", None),
           (5, 7, "F", "  ")]
    vic = [(1, 7, "F", 5), (1, 7, "F", 7), (1, 7, "F", 10), (1, 7, "F", 26), (12, 7, "F", 6)]
    markers = [("SP330", 12, -22.5, -47.9, "1"), ("SP330", 50, -22.9, -47.8, "1"),
               ("SP330", 20, -22.2, -47.2, "1"), ("SP330", 20, -22.3, -47.3, "2"), ("SP330", 0, -21.0, -47.0, "1")]
    segs = [("SP 330", 0.0, 20.0, "CAMPINAS", "CONCESSIONÁRIA", "DR.1", "RA CAMPINAS", "CONCESSIONADA", "1", 20.0),
            ("SP330", 20.0, 45.0, "SUMARÉ", "CONCESSIONÁRIA", "DR.1", "RA SUMARÉ", "CONCESSIONADA", "1", 25.0)]
    dictionary = [("veiculo", "PASSEIO", "AUTOMÓVEL"), ("veiculo", "AUTOMOVEL", "AUTOMÓVEL"),
                  ("veiculo", "MOTOCICLETA", "MOTO"), ("vitima", "5", "LEVE"), ("vitima", "6", "MODERADA"),
                  ("vitima", "7", "GRAVE"), ("vitima", "10", "FATAL"), ("concessionaria", "7", "L11-RENOVIAS"),
                  ("causa", "111", "AQUAPLANAGEM"), ("clima", "NÃO IDENTIFICADO", " NÃO INFORMADO"),
                  ("sentido", "N", "NORTE"), ("perfil", "EM NIVEL", "PLANO")]
    frames = {"occurrence": occ, "accident": acc, "vehicle": veh, "victim": vic, "km_marker": markers,
              "road_segment": segs, "recode_entry": dictionary}
    for name, rows in frames.items():
        spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    assert read_table(spark, folder, "occurrence").count() == len(occ)
    return folder


def test_daily_summary_for_a_day(spark, source):
    got = {r["operator"]: tuple(r)[1:] for r in
           trends.daily_operator_summary(spark, source, as_of=dt.date(2026, 6, 30)).collect()}
    assert got == {"L11-RENOVIAS": (1, 1, 0), "TOTAL": (1, 1, 0)}


def test_single_segment_match_keeps_every_occurrence_row_once(spark, source):
    got = positions.segment_match_single(spark, source).collect()
    assert len(got) == 13
    by_key = {}
    for r in got:
        by_key.setdefault(r["num_ocorrencia"], []).append(r)
    assert len(by_key[10]) == 2
    (boundary,) = by_key[5]
    assert (boundary["km"], boundary["km_inicial"], boundary["reg_adm_sp"]) == (20.0, 20.0, "RA SUMARÉ")
    (null_km,) = by_key[2]
    assert (null_km["km"], null_km["km_inicial"], null_km["municipality"]) == (0.0, 0.0, " campinas ")
    (off_network,) = by_key[11]
    assert (off_network["km_inicial"], off_network["reg_adm_sp"]) == (None, None)
    assert by_key[6][0]["municipality"] == "SUMARÉ"
