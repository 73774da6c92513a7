"""Spreadsheet (XLSX) source for the road network sheet.

Spark has no Excel reader. Workbooks are listed with the ``binaryFile`` source, so each file becomes one row and
many workbooks are read in parallel; a small decoder (zip + XML from the standard library) turns each file's named
sheet into rows inside ``mapInPandas``. Values are read as text and typed afterwards with Spark casts, by column
name from the sheet's header row, so a reordered sheet reads the same.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.schemas import ROAD_SEGMENT

# Name of the network sheet in the published workbooks.
NETWORK_SHEET = "MALHA_RODOVIARIA_SP"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """Rows of one sheet of an XLSX file as lists of cell texts (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_REL_NS}Relationship")}
        target = None
        for s in wb.find("m:sheets", _NS):
            if s.get("name") == sheet:
                target = targets[s.get(f"{{{_NS['r']}}}id")]
        if target is None:
            return []
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        root = ET.fromstring(z.read(path))
        rows = []
        for row in root.iter(f"{{{_NS['m']}}}row"):
            cells = {}
            for c in row.findall("m:c", _NS):
                cells[_column_index(c.get("r"))] = _cell_text(c, shared)
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
        return rows


def read_sheet(spark: SparkSession, path: str, sheet: str, columns: list[str], glob: str = "*.xlsx") -> DataFrame:
    """Every workbook under ``path`` matching ``glob``: the named sheet's rows as text columns, plus the file name.

    The first row of each sheet is its header; ``columns`` (matched case-insensitively) are returned in that order,
    null where a workbook lacks one.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(
        path).select("path", "content")
    out_schema = T.StructType([T.StructField("source_file", T.StringType())]
                              + [T.StructField(c, T.StringType()) for c in columns])
    wanted = [c.lower() for c in columns]

    def decode(batches):
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [(h or "").strip().lower() for h in rows[0]]
                pos = [header.index(c) if c in header else None for c in wanted]
                body = [[r[p] if p is not None and p < len(r) else None for p in pos] for r in rows[1:]]
                frame = pd.DataFrame(body, columns=columns, dtype=object)
                frame.insert(0, "source_file", file_path)
                yield frame

    return files.mapInPandas(decode, out_schema)


def read_network_workbooks(spark: SparkSession, path: str, sheet: str = NETWORK_SHEET) -> DataFrame:
    """The road network sheet of every workbook under ``path`` as a typed segment table (declared schema)."""
    names = [f.name for f in ROAD_SEGMENT.fields]
    raw = read_sheet(spark, path, sheet, names)
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType)
             else F.col(f.name) for f in ROAD_SEGMENT.fields]
    return raw.select("source_file", *typed)
