"""Jobs over the reference files: the km marker file with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import scratch_path
from roadlens.sources.marker_file import read_marker_file, write_marker_quarantine


def marker_file_scan(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every km marker row with ``valid`` and the first ``reason`` that makes it unusable for backfill.

    Usable rows are written to ``valid`` and the others to ``quarantine`` under ``out_dir``, by default a new folder
    under the session's checkpoint directory; the result is read from both.
    """
    markers = read_marker_file(spark, f"{source_dir.rstrip('/')}/km_marker.parquet", fmt="parquet")
    out = (out_dir or scratch_path(spark, "markers")).rstrip("/")
    write_marker_quarantine(markers, f"{out}/valid", f"{out}/quarantine")
    valid = spark.read.parquet(f"{out}/valid").withColumns({"valid": F.lit(True), "reason": F.lit(None).cast("string")})
    return valid.unionByName(spark.read.parquet(f"{out}/quarantine"))


MARKER_FILE_SCAN_SQL = """
SELECT rodovia, km, lat, lon, lote,
       CASE WHEN rodovia IS NULL OR km IS NULL OR lat IS NULL OR lon IS NULL THEN false
            WHEN NOT (lat BETWEEN -90 AND 90) OR NOT (lon BETWEEN -180 AND 180) OR km < 0 THEN false
            ELSE true END AS valid,
       CASE WHEN rodovia IS NULL OR km IS NULL OR lat IS NULL OR lon IS NULL THEN 'missing'
            WHEN NOT (lat BETWEEN -90 AND 90) OR NOT (lon BETWEEN -180 AND 180) OR km < 0 THEN 'range' END AS reason
FROM km_marker
"""
