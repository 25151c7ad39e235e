"""Spreadsheet workbooks (.xlsx) and CSV files of a panel as one table.

Workbooks are read with a ``binaryFile`` scan; each file is unzipped and its
data sheet parsed on an executor (``mapInArrow``), one output row per sheet
row holding a map of header -> cell text.  The typed table is then built with
Spark casts.  A workbook is the unit of work, so files are parsed in parallel
and no sheet passes through the driver.  A task holds the packed file and a
few thousand rows, however long the sheet.
"""

from __future__ import annotations

import itertools
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.tables import PANEL_KEY_FIELDS

# The sheet parser runs on executors; ship its code with the task so that
# executors need no installed copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
ROWS_AT_ONCE = 2000
CELL_SCHEMA = "source_file string, sheet_row bigint, cells map<string,string>"

_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _sheet_path(z: zipfile.ZipFile, sheet: str, source: str) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rid = None
    for s in book.iter(f"{{{NS['m']}}}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{{{REL_NS}}}id")
    if rid is None:
        raise ValueError(f"{source}: workbook has no sheet named {sheet!r}")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError(f"{source}: sheet {sheet!r} has no part")


def parse_sheet(content: bytes | pa.Buffer, sheet: str, source: str) -> Iterator[tuple[int, dict[str, str]]]:
    """Yield (sheet row number, {header: cell text}) for each data row."""
    z = zipfile.ZipFile(pa.BufferReader(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.iter(f"{{{NS['m']}}}si")]
    header: dict[int, str] | None = None
    with z.open(_sheet_path(z, sheet, source)) as fh:
        table = None
        for event, row in ElementTree.iterparse(fh, events=("start", "end")):
            if event == "start":
                table = row if row.tag == f"{{{NS['m']}}}sheetData" else table
                continue
            if row.tag != f"{{{NS['m']}}}row":
                continue
            cells: dict[int, str] = {}
            for c in row.iter(f"{{{NS['m']}}}c"):
                kind = c.get("t")
                if kind == "inlineStr":
                    value = _text(c)
                else:
                    v = c.find("m:v", NS)
                    if v is None or v.text is None:
                        continue
                    value = shared[int(v.text)] if kind == "s" else v.text
                cells[_column_index(c.get("r"))] = value
            number = int(row.get("r"))
            table.clear()
            if header is None:
                header = cells
                continue
            yield number, {header[i]: v for i, v in cells.items() if i in header}


def _parse_batches(sheet: str):
    schema = pa.schema({"source_file": pa.string(), "sheet_row": pa.int64(), "cells": pa.map_(pa.string(), pa.string())})

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                source = path.as_py()
                rows = parse_sheet(content.as_buffer(), sheet, source)
                while some := list(itertools.islice(rows, ROWS_AT_ONCE)):
                    numbers, cells = zip(*some)
                    columns = [[source] * len(some), numbers, [list(row.items()) for row in cells]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return parse


def read_workbook_cells(spark: SparkSession, folder: str, sheet: str = "Data") -> DataFrame:
    """(source_file, sheet_row, cells) of every .xlsx file of ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select("path", "content").mapInArrow(_parse_batches(sheet), CELL_SCHEMA)


def typed_panel(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Typed panel columns from the cell maps: declared key types, row_seq as
    bigint and every other column as double.  Empty cells are NULL."""
    declared = {n: t for n, t, _ in PANEL_KEY_FIELDS}
    exprs = []
    for c in columns:
        text = F.col("cells")[c]
        if c == "row_seq":
            exprs.append(text.try_cast("double").cast("bigint").alias(c))
        elif isinstance(declared.get(c), T.StringType):
            exprs.append(text.alias(c))
        elif isinstance(declared.get(c), T.IntegerType):
            exprs.append(text.try_cast("double").cast("int").alias(c))
        else:
            exprs.append(text.try_cast("double").alias(c))
    return cells.select(*exprs)


def read_panel_workbooks(spark: SparkSession, folder: str, columns: list[str], sheet: str = "Data") -> DataFrame:
    """The panel held in a folder of workbooks, one data sheet each."""
    return typed_panel(read_workbook_cells(spark, folder, sheet), columns)


CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def read_panel_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header row read with the panel's declared types;
    empty fields are NULL and 'NaN' is NaN; text keeps its spaces."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder)


def write_panel_csv(df: DataFrame, folder: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)
