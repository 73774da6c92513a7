"""Accident trends per operator over calendar time: yearly change, trailing windows and daily spikes.

Each job first reduces accidents to one row per (operator, day) or (operator, year) with map-side combining, so
the windows run over a series of at most a few thousand days per operator, never over raw accidents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.dates import parse_yyyymmdd
from roadlens.operators.recode import operator_label
from roadlens.plans.accident_set import PERIOD_END, accident_rows
from roadlens.plans.reports import _BASE
from roadlens.plans.accident_set import SQL_OPERATOR
from roadlens.plans.rollups import accidents_with_victims
from roadlens.schemas import KEY
from roadlens.sources.tables import SourceTables, tables_of


def _daily_counts(t: SourceTables) -> DataFrame:
    """Accidents per (operator label, event date)."""
    rows = accident_rows(t).select("cod_concessionaria", parse_yyyymmdd("data_ocorrencia").alias("event_date"))
    per_code = rows.groupBy("cod_concessionaria", "event_date").agg(F.count(F.lit(1)).alias("n"))
    labelled = operator_label(per_code, t.recode_entry)
    return labelled.groupBy("operator", "event_date").agg(F.sum("n").cast("long").alias("accidents"))


def operator_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly accidents per operator with the previous calendar year's count and the relative change."""
    t = tables_of(spark, source_dir)
    rows = accident_rows(t).select("cod_concessionaria", (F.floor(F.col("data_ocorrencia") / 10000)).cast("int")
                                   .alias("year"))
    per_code = rows.groupBy("cod_concessionaria", "year").agg(F.count(F.lit(1)).alias("n"))
    counts = operator_label(per_code, t.recode_entry).groupBy("operator", "year").agg(
        F.sum("n").cast("long").alias("accidents"))
    prev_year = Window.partitionBy("operator").orderBy("year").rangeBetween(-1, -1)
    prev = F.when(F.col("year") > 2020, F.coalesce(F.sum("accidents").over(prev_year), F.lit(0))).cast("long")
    out = counts.withColumn("prev_accidents", prev)
    change = F.when(F.col("prev_accidents") > 0,
                    (F.col("accidents") - F.col("prev_accidents")) / F.col("prev_accidents"))
    return out.withColumn("change", change)


def rolling_28_day_accidents(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Per operator and accident day: accidents that day and over the trailing ``days`` calendar days."""
    daily = _daily_counts(tables_of(spark, source_dir))
    day_no = F.unix_date("event_date")
    w = Window.partitionBy("operator").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select("operator", "event_date", F.col("accidents").alias("day_accidents"),
                        F.sum("accidents").over(w).cast("long").alias("trailing_28"))


def daily_spike_flags(spark: SparkSession, source_dir: str, baseline_days: int = 56, sigmas: float = 3.0
                      ) -> DataFrame:
    """Operator days whose count exceeds mean + ``sigmas`` × population sd of the preceding ``baseline_days``.

    Days without accidents count as 0 between an operator's first and last accident day. They add nothing to the
    window sums, so only accident days are materialised; the mean and variance come from exact integer sums.
    """
    daily = _daily_counts(tables_of(spark, source_dir))
    day_no = F.unix_date("event_date")
    by_op = Window.partitionBy("operator")
    prior = Window.partitionBy("operator").orderBy(day_no).rangeBetween(-baseline_days, -1)
    s1 = F.coalesce(F.sum("accidents").over(prior), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("accidents") * F.col("accidents")).over(prior), F.lit(0))
    out = daily.select(
        "operator", "event_date", "accidents", s1.alias("s1"), s2.alias("s2"),
        (day_no - F.min(day_no).over(by_op)).alias("earlier_days"))
    n = float(baseline_days)
    mean = F.col("s1") / F.lit(n)
    var_num = F.col("s2") * F.lit(baseline_days) - F.col("s1") * F.col("s1")
    sd = F.sqrt(F.greatest(var_num, F.lit(0)).cast("double")) / F.lit(n)
    out = out.filter(F.col("earlier_days") >= baseline_days).select(
        "operator", "event_date", "accidents", mean.alias("baseline_mean"), sd.alias("baseline_sd"))
    return out.withColumn("spike", F.col("accidents") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd"))


def daily_operator_summary(spark: SparkSession, source_dir: str, as_of: dt.date = PERIOD_END) -> DataFrame:
    """For the day before ``as_of``: accidents, injured and fatalities per operator plus a TOTAL row.

    The TOTAL row comes from a global aggregate, which yields one row even for a day without accidents.
    """
    t = tables_of(spark, source_dir)
    day = int((as_of - dt.timedelta(days=1)).strftime("%Y%m%d"))
    day_accidents = accident_rows(t).filter(F.col("data_ocorrencia") == F.lit(day))
    # Only the victims of that day need a class and a roll-up.
    victims = t.victim.join(day_accidents.select(*KEY), KEY, "left_semi")
    day_tables = SourceTables(t.spark, t.source_dir, {**t.given, "victim": victims})
    rows = accidents_with_victims(day_tables, day_accidents).select("cod_concessionaria", "injured", "fatalities")
    measures = [F.count(F.lit(1)).alias("accidents"), F.sum("injured").alias("injured"),
                F.sum("fatalities").alias("fatalities")]
    per_code = rows.groupBy("cod_concessionaria").agg(*measures)
    per_op = operator_label(per_code, t.recode_entry).groupBy("operator").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("accidents", "injured", "fatalities")])
    total = per_op.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                         for c in ("accidents", "injured", "fatalities")])
    total = total.select(F.lit("TOTAL").alias("operator"), "accidents", "injured", "fatalities")
    return per_op.unionByName(total)


# Reference SQL (DuckDB).

_DAILY = _BASE + f"""
, daily AS (SELECT {SQL_OPERATOR.format(c="cod_concessionaria")} AS operator, event_date, count(*) AS accidents
            FROM accidents GROUP BY 1, 2)
"""

OPERATOR_YEAR_OVER_YEAR_SQL = _BASE + f"""
, y AS (SELECT {SQL_OPERATOR.format(c="cod_concessionaria")} AS operator, CAST(data_ocorrencia // 10000 AS INT) AS year,
               count(*) AS accidents FROM accidents GROUP BY 1, 2)
SELECT c.operator, c.year, c.accidents,
       CASE WHEN c.year = 2020 THEN NULL ELSE coalesce(p.accidents, 0) END AS prev_accidents,
       CASE WHEN c.year = 2020 OR coalesce(p.accidents, 0) = 0 THEN NULL
            ELSE (c.accidents - p.accidents) / p.accidents END AS change
FROM y c LEFT JOIN y p ON p.operator = c.operator AND p.year = c.year - 1
"""

ROLLING_28_DAY_ACCIDENTS_SQL = _DAILY + """
SELECT d.operator, d.event_date, d.accidents AS day_accidents,
       (SELECT CAST(sum(e.accidents) AS BIGINT) FROM daily e WHERE e.operator = d.operator
          AND e.event_date BETWEEN d.event_date - 27 AND d.event_date) AS trailing_28
FROM daily d
"""

DAILY_SPIKE_FLAGS_SQL = _DAILY + """
, span AS (SELECT operator, min(event_date) AS lo, max(event_date) AS hi FROM daily GROUP BY 1),
cal AS (SELECT s.operator, CAST(g.d AS DATE) AS event_date FROM span s,
        LATERAL generate_series(s.lo::TIMESTAMP, s.hi::TIMESTAMP, INTERVAL 1 DAY) AS g(d)),
full_days AS (SELECT c.operator, c.event_date, coalesce(d.accidents, 0) AS accidents,
                     row_number() OVER (PARTITION BY c.operator ORDER BY c.event_date) - 1 AS idx
              FROM cal c LEFT JOIN daily d USING (operator, event_date)),
w AS (SELECT *, avg(accidents) OVER b AS baseline_mean, stddev_pop(accidents) OVER b AS baseline_sd
      FROM full_days WINDOW b AS (PARTITION BY operator ORDER BY event_date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING))
SELECT operator, event_date, accidents, baseline_mean, baseline_sd,
       accidents > baseline_mean + 3 * baseline_sd AS spike
FROM w WHERE accidents > 0 AND idx >= 56
"""

DAILY_OPERATOR_SUMMARY_SQL = _BASE + f"""
, d AS (SELECT * FROM accident_victims WHERE event_date = DATE '{PERIOD_END.isoformat()}' - 1),
o AS (SELECT {SQL_OPERATOR.format(c="cod_concessionaria")} AS operator, count(*) AS accidents,
             CAST(sum(injured) AS BIGINT) AS injured, CAST(sum(fatalities) AS BIGINT) AS fatalities FROM d GROUP BY 1)
SELECT * FROM o
UNION ALL
SELECT 'TOTAL', coalesce(CAST(sum(accidents) AS BIGINT), 0), coalesce(CAST(sum(injured) AS BIGINT), 0),
       coalesce(CAST(sum(fatalities) AS BIGINT), 0) FROM o
"""
