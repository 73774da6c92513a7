"""Streaming jobs: files arriving over several runs, restarts from the checkpoint, and equality with one batch."""

import datetime as dt
import tempfile

from roadlens.schemas import OCCURRENCE, VICTIM
from roadlens.streaming import feeds


def _occ_rows():
    t = dt.datetime
    base = dict(num_ocorr_concessionaria=None, nome_reduzido_rodovia="SP330", num_km=1, qtd_complemento=0,
                cod_sentido_pista=None, nome_municipio=None, cod_latitude=None, cod_longitude=None)
    rows = [
        (1, 7, "A", 20240101, "101500", t(2024, 1, 1, 11)),
        (1, 7, "F", 20240101, "101500", t(2024, 1, 5)),
        (1, 7, "F", 20240101, "101500", t(2024, 1, 5)),      # exact re-delivery
        (1, 7, None, 20240102, "000000", t(2024, 1, 5)),     # same version, null status
        (2, 7, "F", 20240101, "235900", t(2024, 3, 1)),      # arrives late
        (3, 8, "C", 20210229, "120000", t(2021, 3, 1)),      # impossible date
        (2, 7, "A", 20231231, "235900", t(2024, 1, 2)),      # older version delivered after a newer one
    ]
    out = []
    for num, op, status, d, h, upd in rows:
        rec = {f.name: None for f in OCCURRENCE.fields}
        rec.update(base, num_ocorrencia=num, cod_concessionaria=op, cod_status=status, data_ocorrencia=d,
                   hora_ocorrencia=h, dt_atualizacao=upd)
        out.append(tuple(rec[f.name] for f in OCCURRENCE.fields))
    return out


def _write_files(spark, rows, schema, folder, start):
    """Deliver each row as its own small Parquet folder under ``folder``; the feed path globs over them."""
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{start + i}")


def test_current_state_survives_restart_and_late_rows(spark):
    work = tempfile.mkdtemp(prefix="run-")
    feed, table, ckpt = f"{work}/feed", f"{work}/table", f"{work}/ckpt"
    rows = _occ_rows()
    _write_files(spark, rows[:4], OCCURRENCE, feed, 0)
    feeds.run_occurrence_current_state(spark, f"{feed}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    _write_files(spark, rows[4:], OCCURRENCE, feed, 4)
    feeds.run_occurrence_current_state(spark, f"{feed}/*", table, ckpt, max_files_per_trigger=2).awaitTermination()
    # A third run finds nothing new and must not count anything twice.
    feeds.run_occurrence_current_state(spark, f"{feed}/*", table, ckpt).awaitTermination()
    got = {(r["cod_concessionaria"], r["num_ocorrencia"]): (r["versions"], r["rows"], r["current_status"],
                                                            r["first_seen"], r["last_update"])
           for r in feeds.read_occurrence_current_state(spark, table).collect()}
    assert got[(7, 1)] == (2, 4, "F", dt.datetime(2024, 1, 1, 11), dt.datetime(2024, 1, 5))
    assert got[(7, 2)] == (2, 2, "F", dt.datetime(2024, 1, 2), dt.datetime(2024, 3, 1))
    assert got[(8, 3)][:3] == (1, 1, "C")


def test_updates_are_merged_and_repeated_batches_change_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    write = feeds.upsert_writer(table, ["k"], merge_every=2)
    batches = [{"a": 1, "b": 1}, {"a": 2}, {"b": 3, "c": 3}, {"c": 4}, {"a": 5}]
    for number in (0, 1, 1, 2, 3, 3, 4):
        write(spark.createDataFrame(list(batches[number].items()), "k string, n long"), number)
    assert dict(feeds.read_upserted(spark, table, ["k"]).collect()) == {"a": 5, "b": 3, "c": 4}
    assert dict(spark.read.parquet(f"{table}/_merged/upto=3").collect()) == {"a": 2, "b": 3, "c": 4}


def test_daily_counts_count_keys_once_per_date(spark):
    work = tempfile.mkdtemp(prefix="run-")
    feed = f"{work}/feed"
    rows = _occ_rows()
    _write_files(spark, rows[:3], OCCURRENCE, feed, 0)
    feeds.run_daily_occurrence_counts(spark, f"{feed}/*", f"{work}/t", f"{work}/c", max_files_per_trigger=1).awaitTermination()
    _write_files(spark, rows[3:], OCCURRENCE, feed, 3)
    feeds.run_daily_occurrence_counts(spark, f"{feed}/*", f"{work}/t", f"{work}/c").awaitTermination()
    got = {(r["cod_concessionaria"], r["event_date"]): (r["keys"], r["rows"])
           for r in feeds.read_daily_occurrence_counts(spark, f"{work}/t").collect()}
    assert got == {(7, dt.date(2024, 1, 1)): (2, 4), (7, dt.date(2024, 1, 2)): (1, 1),
                   (7, dt.date(2023, 12, 31)): (1, 1)}


def test_victim_totals_with_static_dictionary(spark):
    work = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([("vitima", "5", "LEVE"), ("vitima", "10", "FATAL")],
                          "dominio string, valor_origem string, valor_destino string").write.parquet(f"{work}/dict")
    rows = [(1, 7, "F", 5), (1, 7, "F", 5), (2, 7, "F", 10), (2, 7, "A", 10), (3, 7, "F", None), (3, 7, "F", 99)]
    _write_files(spark, rows[:2], VICTIM, f"{work}/feed", 0)
    feeds.run_victim_severity_totals(spark, f"{work}/feed/*", f"{work}/dict", f"{work}/t", f"{work}/c").awaitTermination()
    _write_files(spark, rows[2:], VICTIM, f"{work}/feed", 2)
    feeds.run_victim_severity_totals(spark, f"{work}/feed/*", f"{work}/dict", f"{work}/t", f"{work}/c").awaitTermination()
    got = {(r["cod_concessionaria"], r["severity"]): r["victims"]
           for r in feeds.read_victim_severity_totals(spark, f"{work}/t").collect()}
    assert got == {(7, "LEVE"): 2, (7, "FATAL"): 1, (7, None): 2}


def test_watermark_drops_rows_later_than_the_bound(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rows = _occ_rows()
    # Feed order: an event at 2024-03-01 moves the watermark far ahead; a row for 2023-12-31 then comes too late.
    late_feed = [rows[0], rows[4], rows[6]]
    _write_files(spark, late_feed, OCCURRENCE, f"{work}/feed", 0)
    feeds.run_hourly_road_counts(spark, f"{work}/feed/*", f"{work}/out", f"{work}/c", lateness="1 hour",
                                 max_files_per_trigger=1).awaitTermination()
    got = {(r["hour_start"], r["occurrences"]) for r in spark.read.parquet(f"{work}/out").collect()}
    assert (dt.datetime(2024, 1, 1, 10), 1) in got
    assert all(h.year != 2023 for h, _ in got)
