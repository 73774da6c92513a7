"""Sinks and sources: round trips through CSV, Parquet and XLSX, the marker quarantine and JDBC range splitting."""

import datetime as dt
import glob
import io
import os
import random
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadlens.plans import publish, scans
from roadlens.schemas import  OPEN_DATA_COLUMNS
from roadlens.sinks import outputs
from roadlens.sources.database import date_ranges, period_predicates
from roadlens.sources.marker_file import classify_markers, read_marker_file
from roadlens.sources.workbook import read_network_workbooks


def test_publish_writes_and_reads_back_every_output(spark, sf001):
    out = publish.publish_accident_outputs(spark, sf001, tempfile.mkdtemp(prefix="run-"))
    per = {r["output"]: 0 for r in out.collect()}
    for r in out.collect():
        per[r["output"]] += r["rows"]
    assert set(per) == {"open_data_csv", "analytics_parquet", "points"}
    assert per["open_data_csv"] == per["analytics_parquet"] >= per["points"] > 0


def test_marker_file_csv_reads_by_name_and_quarantines(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/coords.csv", "w", encoding="utf-8") as fh:
        fh.write("LOTE,KM,RODOVIA,LON,LAT\n07,10,SP330,-47.1,-22.5\n,11,SP330,,-22.6\n08,-1,SP330,-47.2,-22.7\n"
                 "09,12,SP330,-200,-22.8\n10,x,SP330,-47.3,-22.9\n")
    rows = classify_markers(read_marker_file(spark, f"{folder}/coords.csv")).orderBy("lat").collect()
    got = [(r["km"], r["lote"], r["valid"], r["reason"]) for r in rows]
    assert got == [(None, "10", False, "missing"), (12, "09", False, "range"), (-1, "08", False, "range"),
                   (11, None, False, "missing"), (10, "07", True, None)]


def test_marker_file_scan_matches_one_row_per_marker(spark, sf001):
    assert scans.marker_file_scan(spark, sf001).count() == spark.read.parquet(f"{sf001}/km_marker.parquet").count()


def _tiny_workbook(sheet, rows):
    """A minimal XLSX built in the test with inline strings (cells made up for the test)."""
    def col(i):
        return chr(65 + i)
    body = "".join(
        f'<row r="{r + 1}">' + "".join(
            f'<c r="{col(c)}{r + 1}"><v>{v}</v></c>' if isinstance(v, (int, float)) else
            f'<c r="{col(c)}{r + 1}" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in enumerate(vals)
            if v is not None) + "</row>" for r, vals in enumerate(rows))
    parts = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                           'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                           f'<sheet name="Other" sheetId="1" r:id="rId1"/><sheet name="{sheet}" sheetId="2" r:id="rId2"/>'
                           '</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                                    '<sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                                    f'<sheetData>{body}</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)
    return buf.getvalue()


def test_network_workbooks_read_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    header = ["KM_FINAL", "RODOVIA", "KM_INICIAL", "MUNICIPIO", "LOTE", "EXTENSAO", "ADMINISTRACAO"]
    with open(f"{folder}/a.xlsx", "wb") as fh:
        fh.write(_tiny_workbook("MALHA_RODOVIARIA_SP", [header, [20, "SP 330", 0, "CAMPINAS", "07", 20.0, "CONCESSIONADA"],
                                                        [40.5, "SP330", 20, None, "7", None, "DER"]]))
    with open(f"{folder}/b.xlsx", "wb") as fh:
        fh.write(_tiny_workbook("MALHA_RODOVIARIA_SP", [["RODOVIA", "KM_INICIAL", "KM_FINAL"], ["SP1", 1, 2]]))
    got = sorted(tuple(r)[1:] for r in read_network_workbooks(spark, folder).select(
        "source_file", "rodovia", "km_inicial", "km_final", "municipio", "lote", "extensao").collect())
    assert got == [("SP 330", 0.0, 20.0, "CAMPINAS", "07", 20.0), ("SP1", 1.0, 2.0, None, None, None),
                   ("SP330", 20.0, 40.5, None, "7", None)]


def test_jdbc_ranges_cover_every_integer_date_once():
    ranges = date_ranges(dt.date(2021, 1, 1), dt.date(2021, 12, 31), 12)
    assert len(ranges) <= 12 and ranges[0][0] == 20210101 and ranges[-1][1] == 20211231
    for (a_lo, a_hi), (b_lo, _) in zip(ranges, ranges[1:]):
        assert b_lo == a_hi + 1
    covering = [r for r in ranges if r[0] <= 20210229 <= r[1]]
    assert len(covering) == 1
    assert period_predicates("d", dt.date(2021, 1, 1), dt.date(2021, 1, 2), 8) == [
        "d BETWEEN 20210101 AND 20210101", "d BETWEEN 20210102 AND 20210102"]


def test_a_map_of_a_small_area_reads_few_files(spark, tmp_path):
    """Points made up for the test, all over the state and a little beyond the map."""
    rng = random.Random(1)
    rows = [(rng.uniform(-25, -20), rng.uniform(-53, -45), 2024) for _ in range(20_000)] + [(95.0, 200.0, 2024)]
    path = str(tmp_path / "points")
    outputs.write_point_parquet(spark.createDataFrame(rows, "LATITUDE double, LONGITUDE double, ANO int"), path, files=64)
    assert spark.read.parquet(path).count() == len(rows)
    area, read, files = ((-23.0, -22.7), (-47.2, -46.9)), 0, glob.glob(f"{path}/*.parquet")
    for file in files:
        columns = pq.ParquetFile(file).metadata.row_group(0).to_dict()["columns"]
        ranges = [columns[i]["statistics"] for i in (0, 1)]
        read += all(x["min"] <= high and x["max"] >= low for x, (low, high) in zip(ranges, area))
    assert len(files) >= 60 and read <= 4


def test_open_data_rows_that_are_dealt_by_year_are_written_where_they_are(spark, tmp_path):
    rows = spark.range(30).repartition(3).select(
        *[F.lit("x").alias(c) for c in OPEN_DATA_COLUMNS], F.lit(2024).alias("ANO"))
    outputs.write_open_data_csv(rows, f"{tmp_path}/csv", dealt=True)
    assert len(list((tmp_path / "csv" / "year=2024").glob("*.csv"))) == 3
    assert spark.read.options(**outputs.CSV_OPTIONS).csv(f"{tmp_path}/csv").count() == 30
