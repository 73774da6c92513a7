"""Operational database source: the four fact tables of one period over a bounded number of parallel queries.

Each table is read with ``spark.read.jdbc`` and a list of predicates, one per date range, so at most
``partitions`` connections query the database at once and each returns a disjoint slice. Ranges split the period
on the integer date column; they are written as plain comparisons the database can serve from an index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import KEY

def date_ranges(first: dt.date, last: dt.date, partitions: int) -> list[tuple[int, int]]:
    """Split [first, last] into at most ``partitions`` ranges of yyyymmdd integers.

    Boundaries fall on real days, but the ranges are contiguous over the integers, so a stored impossible date
    such as 20210229 still falls in exactly one range.
    """
    days = (last - first).days + 1
    if days <= 0:
        return []
    parts = max(1, min(partitions, days))
    step = -(-days // parts)
    starts = [int((first + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range(0, days, step)]
    ends = [s - 1 for s in starts[1:]] + [int(last.strftime("%Y%m%d"))]
    return list(zip(starts, ends))


def period_predicates(column: str, first: dt.date, last: dt.date, partitions: int) -> list[str]:
    """One SQL predicate per range; together they cover every integer of the period exactly once."""
    return [f"{column} BETWEEN {lo} AND {hi}" for lo, hi in date_ranges(first, last, partitions)]


def read_occurrence_period(spark: SparkSession, url: str, table: str, first: dt.date, last: dt.date,
                           partitions: int = 16, properties: dict | None = None) -> DataFrame:
    """Rows of the occurrence ``table`` dated in [first, last], read by ``partitions`` parallel range queries."""
    preds = period_predicates("data_ocorrencia", first, last, partitions)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})


def child_period_query(child: str, occurrence: str) -> str:
    """Subquery for the rows of ``child`` with the date of their occurrence.

    An occurrence may have several versions with several dates. The latest date stands for all of them, so a child row
    comes once and falls into one range.
    """
    keys = ", ".join(KEY)
    match = " AND ".join(f"c.{k} = o.{k}" for k in KEY)
    return (f"(SELECT c.*, o.period_date FROM {child} c JOIN (SELECT {keys}, MAX(data_ocorrencia) AS period_date "
            f"FROM {occurrence} GROUP BY {keys}) o ON {match}) period_rows")


def read_child_period(spark: SparkSession, url: str, child: str, occurrence: str, first: dt.date, last: dt.date,
                      partitions: int = 16, properties: dict | None = None) -> DataFrame:
    """Rows of the table ``child`` whose occurrence is dated in [first, last], each once."""
    preds = period_predicates("period_date", first, last, partitions)
    return spark.read.jdbc(url, child_period_query(child, occurrence), predicates=preds,
                           properties=properties or {}).drop("period_date")


def read_sources(spark: SparkSession, url: str, tables: dict[str, str], first: dt.date, last: dt.date,
                 partitions: int = 16, properties: dict | None = None) -> dict[str, DataFrame]:
    """The four fact tables of one period, ready for ``SourceTables(..., given=...)``.

    ``tables`` maps ``occurrence``, ``accident``, ``vehicle`` and ``victim`` to their names in the database.
    """
    out = {"occurrence": read_occurrence_period(spark, url, tables["occurrence"], first, last, partitions, properties)}
    for name in ("accident", "vehicle", "victim"):
        out[name] = read_child_period(spark, url, tables[name], tables["occurrence"], first, last, partitions,
                                      properties)
    return out
