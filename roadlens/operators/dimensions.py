"""Size-checked broadcast of dimension tables.

Fact tables grow with the data; the km markers, the road network and the dictionaries do not. A dimension is only
broadcast after its size has been measured against a bound. Beyond the bound the join falls back to a
shuffle join on the same keys, so a dimension that grows never blows executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in bytes of its rows as JSON, that is broadcast to every executor. The fixed ones hold about 1 MB.
MAX_BROADCAST_BYTES = 100 << 20


# Sizes already measured in this process, keyed by the plan and the exact input files (path, size, mtime), so a
# dimension is measured once and again only when its files change.
_MEASURED: dict = {}


def _file_signature(df: DataFrame):
    files = sorted(df.inputFiles())
    if not files:
        return None
    jvm = df.sparkSession._jvm
    conf = df.sparkSession._jsc.hadoopConfiguration()
    sig = []
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        sig.append((f, status.getLen(), status.getModificationTime()))
    return tuple(sig)


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all rows of ``df`` as JSON, reused while its plan and input files are unchanged."""
    sig = _file_signature(df)
    key = (df.semanticHash(), sig) if sig is not None else None
    if key is not None and key in _MEASURED:
        return _MEASURED[key]
    n = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if key is not None:
        _MEASURED[key] = n
    return n


class Dimension:
    """A small table with a measured size, joined by broadcast when the size allows it."""

    def __init__(self, df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, size: int | None = None):
        self.df = df
        self.max_bytes = max_bytes
        self._size = size

    @property
    def size(self) -> int:
        if self._size is None:
            self._size = measured_bytes(self.df)
        return self._size

    @property
    def broadcastable(self) -> bool:
        return self.size <= self.max_bytes

    def side(self, df: DataFrame | None = None) -> DataFrame:
        """``df`` (a projection of this dimension) marked for broadcast if the measured size allows it."""
        df = self.df if df is None else df
        return F.broadcast(df) if self.broadcastable else df

    def derive(self, df: DataFrame) -> "Dimension":
        """A filtered or projected view of this dimension; it can only be as large as the parent."""
        return Dimension(df, self.max_bytes, size=self.size if self.broadcastable else None)


def as_dimension(df: DataFrame | Dimension, max_bytes: int = MAX_BROADCAST_BYTES) -> Dimension:
    return df if isinstance(df, Dimension) else Dimension(df, max_bytes)
