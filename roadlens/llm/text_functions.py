"""Functions over a column of texts that hold only a few texts as Python objects at a time.

Spark hands a worker thousands of rows at once. As Python strings, and as the lists made of them, whole texts take several
times the memory of the Arrow data that they come in and leave as.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TEXTS_AT_ONCE = 64


def map_texts(text: Column, function: Callable[[list[str | None]], Iterable[Any]], returns: str,
              arrow_type: pa.DataType) -> Column:
    """``function`` of a text column: it gets up to ``TEXTS_AT_ONCE`` texts and gives a value for each.

    ``returns`` is the type of the column and ``arrow_type`` the same for Arrow. Structs are given as tuples.
    """

    @F.arrow_udf(returns)
    def mapped(texts: pa.Array) -> pa.Array:
        parts = [pa.array(function(texts.slice(at, TEXTS_AT_ONCE).to_pylist()), arrow_type)
                 for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], arrow_type)

    return mapped(text)
