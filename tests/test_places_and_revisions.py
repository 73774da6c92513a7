"""Jobs on places, preceding incidents, revisions and exclusions, on made-up rows and against brute force."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from made_up import UPDATED, accident, occurrence, tables
from roadlens.operators.dimensions import Dimension
from roadlens.operators.nearest import nearest_place
from roadlens.operators.preceding import preceding_events
from roadlens.plans import combinations, exclusions, history, map_tiles, restatements, road_recovery, secondary
from roadlens.schemas import OCCURRENCE


def _distance(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, place) for place in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(half)))


@pytest.mark.parametrize("max_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_nearest_place_equals_brute_force_everywhere_on_earth(spark, max_bytes):
    rnd = random.Random(3)
    centres = [(-22.0, -47.0), (89.99, 10.0), (-90.0, 0.0), (0.0, 179.99), (45.0, -179.995)]

    def near(centre):
        lat = max(-90.0, min(90.0, centre[0] + rnd.uniform(-0.05, 0.05)))
        lon = centre[1] + rnd.uniform(-0.05, 0.05)
        return lat, (lon + 180) % 360 - 180

    places = [(*near(rnd.choice(centres)), f"R{rnd.randint(0, 3)}", n) for n in range(150)]
    places += [(lat, lon, road + "X", n) for lat, lon, road, n in places[:20]]
    points = [(n, *near(rnd.choice(centres))) for n in range(200)] + [(200, None, 1.0), (201, *places[3][:2])]
    found = nearest_place(
        spark.createDataFrame(points, "id long, a double, b double"), "a", "b",
        Dimension(spark.createDataFrame(places, "lat double, lon double, road string, km int"), max_bytes),
        ["road", "km"], 2.0)
    got = {row["id"]: row["nearest"] for row in found.collect()}
    assert len(got) == len(points)
    for number, lat, lon in points:
        best = min(((_distance((lat, lon), place[:2]), *place[2:]) for place in places), default=None) if lat else None
        if best is None or best[0] > 2:
            assert got[number] is None
        else:
            assert got[number]["distance_km"] == pytest.approx(best[0], abs=1e-9)
            assert (got[number]["road"], got[number]["km"]) == best[1:]


def test_recovery_keeps_a_usable_road_and_every_row(spark):
    markers = [("SP1", 10, -22.0, -47.0, "1"), ("SP2", 20, -22.0, -47.001, "1"), ("SP3", 5, None, -47.0, "1"),
               ("SP2", 19, -22.0, -47.001, "2")]
    here = dict(cod_latitude="-22.0", cod_longitude="-47.0001")
    rows = [
        occurrence(1, nome_reduzido_rodovia="SP2", num_km=None, **here),
        occurrence(2, nome_reduzido_rodovia=None, **here),
        occurrence(3, nome_reduzido_rodovia="SP3", **here),
        occurrence(3, nome_reduzido_rodovia="SP3", **here),
        occurrence(4, nome_reduzido_rodovia="SP1", num_km=99, **here),
        occurrence(5, num_km=None, cod_latitude="-25", cod_longitude="-47"),
        occurrence(6, num_km=None, cod_latitude="-22,0", cod_longitude="-47"),
        occurrence(7, num_km=None, cod_latitude="-22", cod_longitude="-181"),
    ]
    found = road_recovery.recovered_road_positions(spark, tables(spark, occurrence=rows, km_marker=markers))
    got = sorted((r["num_ocorrencia"], r["road"] or "", r["km"] or 0) for r in found.collect())
    assert got == [(1, "SP2", 19), (2, "SP1", 10), (3, "SP1", 10), (3, "SP1", 10), (5, "", 0)]


def test_preceding_events_equal_brute_force_in_dense_spots(spark):
    rnd = random.Random(5)
    rows = [(n, rnd.choice("AB"), rnd.choice([-300, 0, 1999, 2000, 4000, rnd.randint(-3000, 9000)]),
             rnd.choice([0, 7199, 7200, 7201, 14400, rnd.randint(0, 40_000)])) for n in range(700)]
    df = spark.createDataFrame(rows, "id long, road string, position long, time long")
    got = {r["id"]: (r["events"], r["seconds_after"], r["metres_apart"], r["latest"]["id"])
           for r in preceding_events(df.filter("id % 2 = 0"), ["id"], df, ["id"], 2000, 7200).collect()}
    want = {}
    for number, road, position, time in rows[::2]:
        before = [(time - t, abs(position - p), n) for n, r, p, t in rows
                  if r == road and abs(position - p) <= 2000 and 1 <= time - t <= 7200]
        if before:
            want[number] = (len(before), *min(before))
    assert got == want


def test_secondary_accidents_follow_closed_incidents_only(spark):
    occurrences = [
        occurrence(1, hora_ocorrencia="90000"),
        occurrence(2, hora_ocorrencia="93000", num_km=13),
        occurrence(3, hora_ocorrencia="94500", cod_status="A"),
        occurrence(4, hora_ocorrencia="100000"),
        occurrence(5, hora_ocorrencia="100000", ind_relatorio_concessionaria=0),
        occurrence(6, hora_ocorrencia="000100", data_ocorrencia=20240511, num_km=30),
        occurrence(7, hora_ocorrencia="235900", num_km=31, qtd_complemento=1000),
    ]
    found = secondary.secondary_accidents(spark, tables(
        spark, occurrence=occurrences, accident=[accident(n) for n in (4, 5, 6)]))
    assert sorted(map(tuple, found.collect())) == [(7, 4, 2, 7, 2, 1800, 1000), (7, 6, 1, 7, 7, 120, 2000)]


def test_restated_figures_follow_corrections(spark):
    early, late = dt.datetime(2024, 12, 31, 23, 59, 59), dt.datetime(2025, 1, 1)
    occurrences = [
        occurrence(1, dt_atualizacao=early),
        occurrence(2, dt_atualizacao=late),
        occurrence(3, dt_atualizacao=early), occurrence(3, dt_atualizacao=late, data_ocorrencia=20230229),
        occurrence(4, dt_atualizacao=early), occurrence(4, dt_atualizacao=late, ind_fora_concessao=1),
        occurrence(5, dt_atualizacao=late, data_ocorrencia=20250101),
        occurrence(6, dt_atualizacao=early),
    ]
    accidents = [accident(n) for n in range(1, 6)] + [accident(6, dt_atualizacao=late)]
    found = restatements.restated_accident_figures(
        spark, tables(spark, occurrence=occurrences * 2, accident=accidents * 2))
    assert sorted(map(tuple, found.collect())) == [(7, 2023, 0, 1, 1, 0), (7, 2024, 3, 3, 2, 2)]


def test_common_combinations_equal_a_count_of_every_subset(spark):
    rnd = random.Random(8)
    columns = ["a", "b", "c", "d", "e"]
    rows = [tuple(rnd.choice("xxxxxyyyz" + str(n)) for n in range(5)) + (1, rnd.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, [*columns, "n", "fatal"])
    got = {tuple(r[c] for c in columns): (r["n"], r["fatal"])
           for r in combinations.common_combinations(df, columns, ["n", "fatal"], 20).collect()}
    counts, fatal = Counter(), Counter()
    for row in rows:
        for kept in itertools.product([True, False], repeat=5):
            key = tuple(value if keep else None for value, keep in zip(row, kept))
            counts[key] += 1
            fatal[key] += row[6]
    assert got == {key: (n, fatal[key]) for key, n in counts.items() if n >= 20}


def test_combinations_without_accidents_are_empty(spark):
    assert combinations.fatal_condition_combinations(spark, tables(spark)).count() == 0


def test_tiles_count_an_accident_once_where_its_markers_share_a_tile(spark):
    markers = [("SP330", 12, -22.0, -47.0, "1"), ("SP330", 12, -22.0, -46.99, "2"), ("SP330", 12, None, None, "3")]
    rows = [occurrence(1), occurrence(2, cod_latitude="-22.0", cod_longitude="-47.0"), occurrence(3, num_km=13),
            occurrence(4, cod_latitude="86", cod_longitude="0")]
    found = map_tiles.accident_map_tiles(spark, tables(
        spark, occurrence=rows, accident=[accident(n) for n in (1, 2, 3, 4)], km_marker=markers))
    by_zoom = found.groupBy("zoom").agg(F.sort_array(F.collect_list("accidents"))).collect()
    assert dict(map(tuple, by_zoom)) == {zoom: [2] for zoom in range(6, 14)} | {14: [1, 2]}


def test_every_reason_for_an_exclusion_is_listed(spark):
    newer = UPDATED + dt.timedelta(days=1)
    occurrences = [
        occurrence(1), occurrence(2, cod_status="A", nome_reduzido_rodovia="FORA", data_ocorrencia=None),
        occurrence(3, ind_relatorio_concessionaria=None, ind_fora_concessao=1, ind_nao_localizado=2),
        occurrence(5, data_ocorrencia=20210229), occurrence(5, cod_status="A", dt_atualizacao=newer),
        occurrence(6, data_ocorrencia=20210229, ind_fora_concessao=0),
    ]
    accidents = [accident(n) for n in (1, 1, 3, 5, 6)] + [accident(2, cod_status="A"), accident(4, cod_status="A")]
    found = exclusions.accident_exclusion_audit(spark, tables(spark, occurrence=occurrences, accident=accidents))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (1, True, None), (2, False, "accident_status,occurrence_status,road,date"),
        (3, False, "not_reported,outside_concession,not_located"), (4, False, "accident_status,no_occurrence"),
        (5, False, "occurrence_status"), (6, True, None)]


def test_history_keeps_only_versions_that_changed_something(spark):
    days = [dt.datetime(2024, 1, day) for day in range(1, 6)]
    rows = [
        occurrence(1, dt_atualizacao=days[0], cod_status="A", num_km=None), occurrence(1, dt_atualizacao=days[1], cod_status="A"),
        occurrence(1, dt_atualizacao=days[1], cod_status="A", num_km=3), occurrence(1, dt_atualizacao=days[2], cod_status="A"),
        occurrence(1, dt_atualizacao=days[3]), occurrence(1, dt_atualizacao=days[3], nome_municipio=None)]
    found = history.version_history(spark.createDataFrame(rows * 2, OCCURRENCE)).orderBy("version")
    assert [(r["version"], r["valid_from"], r["valid_to"], r["num_km"], r["changed_columns"]) for r in found.collect()] == [
        (1, days[0], days[1], None, None), (2, days[1], days[3], 12, "num_km"), (3, days[3], None, 12, "cod_status")]
