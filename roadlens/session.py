"""Spark session defaults for road-incident jobs.

Jobs never create their own session; callers pass one in. This helper exists for command-line runs and tests and
sets the few options the jobs rely on: AQE (runtime coalescing and skew-join splitting), UTC session time, and a
checkpoint directory only when the cluster has not named one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "roadlens", shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the options the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage, so it is read from the session. Only a local session may
    leave it unset; it then gets a private folder. Elsewhere a machine's own folder would be invisible to the others,
    so a missing setting is an error.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(f"{CHECKPOINT_CONF} must name a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="roadlens-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint directory for an intermediate table that a job writes to cut lineage."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint directory and read back, with its lineage cut."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_filtered_by_keys(spark: SparkSession, n_keys: int) -> Iterator[None]:
    """Within the block, joins with about ``n_keys`` selected keys drop most other rows before the shuffle.

    Spark then builds a Bloom filter of the keys and applies it to the scan, whatever the size of the tables. Ten bits for
    each key let about one other row in a hundred pass, which the join itself removes.
    """
    prefix, bits = "spark.sql.optimizer.runtime.bloomFilter", max(10 * n_keys, 1 << 20)
    wanted = {f"{prefix}.enabled": "true", f"{prefix}.applicationSideScanSizeThreshold": "0",
              f"{prefix}.creationSideThreshold": "1t", f"{prefix}.expectedNumItems": str(max(n_keys, 1)),
              f"{prefix}.maxNumItems": str(max(n_keys, 1)), f"{prefix}.numBits": str(bits),
              f"{prefix}.maxNumBits": str(bits)}
    previous = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
