"""How published figures change after the fact, because reports arrive late or are corrected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.dates import in_period, year_of
from roadlens.operators.versions import current_by
from roadlens.plans.accident_set import accident_slices_sql, is_reportable
from roadlens.schemas import KEY
from roadlens.sources.tables import tables_of

KNOWN_ON = dt.date(2024, 12, 31)


def restated_accident_figures(spark: SparkSession, source_dir: str, known_on: dt.date = KNOWN_ON) -> DataFrame:
    """Accidents of each operator and year as known at the end of ``known_on`` and as known now.

    Only accidents dated up to ``known_on`` count, so the difference shows revisions, not new accidents.
    ``accidents_now`` is ``accidents_then`` plus ``added`` minus ``removed``; an accident whose year was corrected is
    removed from one year and added to another.
    """
    t = tables_of(spark, source_dir)
    # The year that an accident counts in, 0 if in none.
    year = F.when(is_reportable() & in_period("data_ocorrencia", as_of=known_on), year_of("data_ocorrencia"))
    occurrences = current_by(t.occurrence, known_on, F.coalesce(year, F.lit(0)))
    accidents = current_by(t.accident, known_on, F.when(F.col("cod_status") == "F", 1).otherwise(0))
    closed = accidents.select(*KEY, F.col("then").alias("closed_then"), F.col("now").alias("closed_now"))
    both = occurrences.join(closed, KEY).select(
        "cod_concessionaria", F.when(F.col("closed_then") == 1, F.col("then")).alias("then"),
        F.when(F.col("closed_now") == 1, F.col("now")).alias("now"))
    years = both.withColumn("year", F.explode(F.array_distinct(F.array_compact(F.array("then", "now"))))).filter(
        F.col("year") > 0)
    then, now = (F.coalesce(F.col(state) == F.col("year"), F.lit(False)) for state in ("then", "now"))
    return years.groupBy("cod_concessionaria", "year").agg(
        F.count_if(then).alias("accidents_then"), F.count_if(now).alias("accidents_now"),
        F.count_if(now & ~then).alias("added"), F.count_if(then & ~now).alias("removed"))


RESTATED_ACCIDENT_FIGURES_SQL = f"""
WITH before AS ({accident_slices_sql(KNOWN_ON, "dt_atualizacao < TIMESTAMP '2025-01-01'")}),
after AS ({accident_slices_sql(KNOWN_ON)})
SELECT cod_concessionaria, year, count(b.num_ocorrencia) AS accidents_then, count(a.num_ocorrencia) AS accidents_now,
       count(*) FILTER (WHERE b.num_ocorrencia IS NULL) AS added,
       count(*) FILTER (WHERE a.num_ocorrencia IS NULL) AS removed
FROM (SELECT cod_concessionaria, year, num_ocorrencia, num_ocorrencia AS n FROM before) b
FULL JOIN (SELECT cod_concessionaria, year, num_ocorrencia, num_ocorrencia AS n FROM after) a
  USING (cod_concessionaria, year, n)
GROUP BY cod_concessionaria, year
"""
