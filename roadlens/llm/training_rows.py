"""Which documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that is kept back to measure accuracy; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, count: int, most: int, *by: str) -> DataFrame:
    """All ``rows`` up to ``most`` of them, else about ``most``, chosen by a hash of the columns ``by``."""
    if count <= most:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), *by), F.lit(1 << 32)) < int((1 << 32) * most / count))
