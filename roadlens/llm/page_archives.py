"""Web pages written to WARC archives and read back, with repeated payloads stored once."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.warc_file import ArchiveWriter, page_record, read_pages
from roadlens.session import scratch_path, stored

# Pages have no time of capture. A fixed one keeps archives of the same pages equal.
CAPTURED = "1970-01-01T00:00:00Z"
# Compressed bytes after which a task starts the next archive.
ARCHIVE_BYTES = 1 << 30
PAGES_AT_ONCE = 1000


def with_first_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload`` of each page and ``refers_to``, the page that its payload is taken from.

    Of pages with equal payloads of at least ``least_bytes`` the one with the least id keeps it, and for it, as for all
    other pages, ``refers_to`` is null. Only ids and digests are compared between pages. The payloads themselves move once,
    dealt by page, so copies of one text don't meet in one task.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = rows.select("page_id", F.sha1("payload").alias("_digest"), F.octet_length("payload").alias("_bytes"))
    digests = digests.filter(F.col("page_id").isNotNull() & (F.col("_bytes") >= least_bytes))
    first = digests.groupBy("_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last")).filter(
        F.col("_last") > F.col("refers_to")).drop("_last")
    later = digests.join(first, "_digest").filter(F.col("page_id") > F.col("refers_to")).select(
        F.col("page_id").alias("_page"), F.col("_digest").alias("_same"), "refers_to").distinct()
    return rows.join(later, (F.col("page_id") == F.col("_page")) & (F.sha1("payload") == F.col("_same")), "left").select(
        "page_id", "url", "payload", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str = CAPTURED) -> DataFrame:
    """Write pages from ``with_first_pages`` to archives in ``folder``; returns ``path, records, bytes`` of each.

    A task that runs again writes new files. The list, itself written as a table, names only those of tasks that ended, so
    read archives through it.
    """
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for first in rows:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            # The records are compressed already, whatever the name suggests.
            with files.open_output_stream(f"{root}/{name}", compression=None) as file:
                archive = ArchiveWriter(file, date)
                archive.write(page_record(*map(_known, first), date))
                while archive.size < ARCHIVE_BYTES and (row := next(rows, None)):
                    archive.write(page_record(*map(_known, row), date))
                archive.finish()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [archive.records], "bytes": [archive.size]})

    numbers = [F.col(name).cast("string") for name in ("page_id", "refers_to")]
    rows = pages.select(numbers[0], "url", "payload", numbers[1])
    return stored(rows.mapInPandas(written, "path string, records long, bytes long"), "archives")


def _known(value):
    """Values as pandas gives them, with missing ones as None."""
    return None if value is None or value != value else value


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Pages of the archives that ``path`` names, each read by a task of its own from start to end.

    Returns ``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to``. Revisits have no payload, and
    without ``with_payload`` no page has, though each is still checked against its digest.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            files, name = fs.FileSystem.from_uri(path)
            with files.open_input_file(name) as file:
                pages = read_pages(file)
                while some := list(islice(pages, PAGES_AT_ONCE)):
                    found = pd.DataFrame(some)
                    found["record_type"] = ["response" if page.refers_to is None else "revisit" for page in some]
                    for column in ("page_id", "refers_to"):
                        found[column] = found[column].astype("Int64")
                    yield found if with_payload else found.assign(payload=None)

    count = max(1, archives.count())
    return archives.select("path").repartition(count).mapInPandas(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, refers_to long, "
              "record_type string")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages, written to archives and read back: size and digest of each payload, and which page holds it."""
    pages = with_first_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))
    archives = write_archives(pages, scratch_path(spark, "page-archives"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
