"""Tables that change as a whole: interrupted runs, replaced parts and earlier versions. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from made_up import accident, occurrence, tables
from roadlens.plans import publish


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _stop_at(monkeypatch, step):
    """Let the writes of a run fail from the given one on, as if the run were stopped there."""
    write, done = DataFrameWriter.parquet, []

    def interrupted(self, path, *more, **options):
        done.append(path)
        if len(done) >= step:
            raise InterruptedError(path)
        return write(self, path, *more, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", interrupted)


def test_a_release_can_be_published_again(spark, tmp_path):
    folder, day = str(tmp_path / "releases"), dt.date(2024, 12, 31)
    source = tables(spark, accident=[accident(1), accident(2)], occurrence=[
        occurrence(1), occurrence(2, data_ocorrencia=20250102, dt_atualizacao=dt.datetime(2025, 1, 2))])
    found = publish.versioned_publication(spark, source, [day, dt.date(2025, 12, 31)], folder)
    assert [(row["known_on"].year, row["num_ocorrencia"], row["latest"]) for row in found.orderBy(*found.columns).collect()
            ] == [(2024, 1, False), (2025, 1, True), (2025, 2, True)]
    again = publish.versioned_publication(spark, source, [day], folder)
    assert _rows(again) == _rows(found)


def test_releases_share_one_narrow_state_for_each_key_and_day(spark):
    days = [dt.date(2024, 12, 31), dt.date(2025, 12, 31)]
    arrived = [dt.datetime(2024, 3, 1), dt.datetime(2024, 12, 31, 23), dt.datetime(2025, 2, 1), dt.datetime(2026, 1, 1)]
    source = tables(spark, occurrence=[occurrence(1, dt_atualizacao=at) for at in arrived],
                    accident=[accident(1, dt_atualizacao=at) for at in arrived])
    states = publish.states_on(source, days)
    for rows in (states.occurrence, states.accident):
        assert sorted(row["dt_atualizacao"] for row in rows.collect()) == arrived[1:3]
    assert "desc_local_nivel2" not in states.occurrence.columns
