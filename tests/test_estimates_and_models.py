"""Approximate queries within their stated bounds, samples, suggestions by brute force, and model quality."""

import numpy as np
import pytest

import oracle
from roadlens.plans import approximate
from roadlens.session import stored
from roadlens.sources.tables import SourceTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_municipalities_within_five_percent(spark, data_root, folder):
    src = f"{data_root}/{folder}"
    ws = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    sql = f"""
    WITH m AS (SELECT coalesce((SELECT DISTINCT valor_destino FROM recode_entry WHERE dominio = 'concessionaria'
                 AND valor_origem = CAST(cod_concessionaria AS VARCHAR)), CAST(cod_concessionaria AS VARCHAR)) AS op,
                 regexp_replace(upper(nome_municipio), '^{ws}+|{ws}+$', '', 'g') AS mun FROM occurrence)
    SELECT op, count(DISTINCT mun) FROM m WHERE mun IS NOT NULL AND mun <> '' AND mun <> 'NÃO INFORMADO' GROUP BY op"""
    exact = dict(oracle.duckdb_rows(src, sql)[1])
    got = {r["operator"]: r["approx_municipalities"]
           for r in approximate.approx_distinct_municipalities(spark, src).collect()}
    assert set(got) == set(exact)
    for op, n in exact.items():
        assert abs(got[op] - n) <= 0.05 * n


def test_approx_lag_quantiles_within_rank_bounds(spark, sf001):
    sql = """SELECT cod_concessionaria, date_diff('microsecond',
               try_strptime(lpad(CAST(data_ocorrencia AS VARCHAR), 8, '0'), '%Y%m%d'), dt_atualizacao) / 3.6e9
             FROM occurrence WHERE try_strptime(lpad(CAST(data_ocorrencia AS VARCHAR), 8, '0'), '%Y%m%d') IS NOT NULL"""
    lags = {}
    for op, v in oracle.duckdb_rows(sf001, sql)[1]:
        lags.setdefault(op, []).append(v)
    got = {r["cod_concessionaria"]: r for r in approximate.approx_arrival_lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for op, values in lags.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50_hours"), (0.95, "p95_hours")):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n) + 1)]
            assert lo - 1e-9 <= got[op][col] <= hi + 1e-9


def test_approx_top_vehicle_strings_bounds(spark, sf001):
    rows = oracle.duckdb_rows(sf001, "SELECT desc_grupo_veic_concessionaria, count(*) FROM vehicle "
                                     "WHERE desc_grupo_veic_concessionaria IS NOT NULL GROUP BY 1")[1]
    counts = dict(rows)
    n = sum(counts.values())
    got = {r["value"]: r["est_rows"] for r in approximate.approx_top_vehicle_strings(spark, sf001).collect()}
    assert len(got) <= 20
    for v, c in counts.items():
        if c > n / 20:
            assert v in got
    for v, est in got.items():
        assert counts[v] <= est <= counts[v] + n / 100 and counts[v] >= n / 100


def test_stratified_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = approximate.stratified_accident_sample(spark, sf001, seed=5)
    b = approximate.stratified_accident_sample(spark, sf001, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    acc = SourceTables(spark, sf001).accident
    assert a.exceptAll(acc).count() == 0
    sizes = {r[0]: r[1] for r in a.groupBy("cod_concessionaria").count().collect()}
    for op, n in ((r[0], r[1]) for r in acc.groupBy("cod_concessionaria").count().collect()):
        expect = 0.01 * n
        assert abs(sizes.get(op, 0) - expect) <= 4 * expect ** 0.5 + 2


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
