"""Which embedding rows can be compared at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for vectors without null or non-finite components; never null."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))),
                      F.lit(False))


def comparable(vector: Column) -> Column:
    """True for finite vectors that are not all zero; never null."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def comparable_rows(rows: DataFrame, id_column: str, vector_column: str, *more: str) -> tuple[DataFrame, int]:
    """Rows whose vectors can be compared, as columns ``id``, ``vector`` and ``more``, and their number.

    Vectors of another length than most have no inner product with the rest and are left out too.
    """
    usable = rows.filter(comparable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"), *more)
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return usable, 0
    return usable.filter(F.size("vector") == sizes["size"]), sizes["count"]
