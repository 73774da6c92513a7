"""Dictionary recoding: replace a raw value with its canonical label.

Dictionaries are data, a ``(dominio, valor_origem, valor_destino)`` table, so maintainers extend them without a
code change. Each use is a left equi-join against the domain's entries, broadcast after a size check, so recoding
keeps the fact table's partitioning and adds no shuffle on the large side.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import col_of
from roadlens.operators.dimensions import Dimension, as_dimension

_SEQ = itertools.count()


def domain_entries(dictionary: Dimension | DataFrame, domain: str) -> DataFrame:
    """The entries of one domain as ``(valor_origem, valor_destino)``, one row per source value."""
    d = as_dimension(dictionary)
    return (d.df.filter(F.col("dominio") == F.lit(domain))
            .select("valor_origem", "valor_destino")
            .dropDuplicates(["valor_origem"]))


def recode(df: DataFrame, value: Column | str, dictionary: Dimension | DataFrame, domain: str, out: str,
           on_miss: str = "keep") -> DataFrame:
    """Add column ``out``: the canonical label of ``value`` in ``domain``.

    ``value`` is compared as text (integer codes in decimal), exactly, after whatever normalisation the caller
    applied. ``on_miss='keep'`` keeps the text of an unmapped value; ``on_miss='null'`` gives null. A null value
    stays null.
    """
    if on_miss not in ("keep", "null"):
        raise ValueError(f"on_miss must be 'keep' or 'null', not {on_miss!r}")
    d = as_dimension(dictionary)
    n = next(_SEQ)
    raw, dst, key = f"__raw_{n}", f"__dst_{n}", f"__key_{n}"
    entries = domain_entries(d, domain).select(F.col("valor_origem").alias(raw), F.col("valor_destino").alias(dst))
    keyed = df.withColumn(key, col_of(value).cast("string"))
    joined = keyed.join(d.derive(entries).side(), F.col(key) == F.col(raw), "left")
    label = F.coalesce(F.col(dst), F.col(key)) if on_miss == "keep" else F.col(dst)
    return joined.withColumn(out, label).drop(raw, dst, key)


def operator_label(df: DataFrame, dictionary: Dimension | DataFrame, out: str = "operator",
                   code: str = "cod_concessionaria") -> DataFrame:
    """Operator code to its published label ('Lnn-NAME'); an unmapped code keeps its decimal text."""
    return recode(df, F.col(code), dictionary, "concessionaria", out, on_miss="keep")
