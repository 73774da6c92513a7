"""Current version of each key.

Source tables receive re-deliveries and older versions of the same record. A key's current row is the one with the
greatest update time; ties go to the row that is greatest column by column in table order, nulls lowest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.schemas import KEY


def current_rows(df: DataFrame, key: list[str] | None = None, version_col: str = "dt_atualizacao") -> DataFrame:
    """One row per key: the current version.

    A ``row_number`` over the key ordered by the version and then every other column, descending with nulls last
    (nulls lowest), kept where it is 1. The other columns are compared as one struct, so sorting looks at them only where
    the version ties. Spark plans this as a per-key group limit on both sides of the one shuffle on the key: each map
    task keeps only its best row per key before shuffling, so a key delivered many times reaches its reducer as at most
    one row per map task. The result stays hash-partitioned by key, which later key joins reuse without another
    exchange. Identical re-deliveries tie completely, and either copy is the same row.
    """
    key = key or KEY
    others = [c for c in df.columns if c not in (*key, version_col)]
    rows = df.select(*key, version_col, F.struct(*others).alias("__others"))
    w = Window.partitionBy(*key).orderBy(F.col(version_col).desc_nulls_last(), F.col("__others").desc_nulls_last())
    latest = rows.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    return latest.select(*[F.col("__others")[c].alias(c) if c in others else F.col(c) for c in df.columns])


def current_by(df: DataFrame, day: dt.date, value: Column, key: list[str] | None = None) -> DataFrame:
    """``value`` of each key's current row as known at the end of ``day`` and as known now: ``key, then, now``.

    ``value`` must be orderable and never null. ``then`` is null for keys that had no row by that day. Both states come
    from one pass: the current row among those up to the day and the one among later rows, at most two for each key.
    """
    key = key or KEY
    known = F.col("dt_atualizacao") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    latest = current_rows(df.withColumn("__known", known), key=[*key, "__known"])
    then, since = F.max(F.when(F.col("__known"), value)), F.max(F.when(~F.col("__known"), value))
    return latest.groupBy(*key).agg(then.alias("then"), F.coalesce(since, then).alias("now"))
