"""Spreadsheet workbooks (``.xlsx``) read on the executors.

An ``.xlsx`` file is a zip of XML parts: the workbook lists its sheets, a
relationship part maps each sheet to its XML file, shared strings hold the
text cells, and a style table tells which numbers are dates.  Workbooks are
read with the binary-file source and parsed by ``mapInPandas`` with the
standard ``zipfile`` and ``xml.etree`` modules, one workbook at a time per
task, so any number of workbooks spread over the cluster.

Every cell comes out as text first (``cells_long``); ``sheet_rows`` then
picks one sheet's columns by header name and casts them to a declared
schema, so account keys stay text with their leading zeros.
"""

from __future__ import annotations

import datetime
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import chain, islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Built-in number formats that show a date or a time (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

EXCEL_EPOCH = datetime.datetime(1899, 12, 30)

CELLS_SCHEMA = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("values", T.MapType(T.StringType(), T.StringType())),
    T.StructField("error", T.StringType()),
])

_REF = re.compile(r"([A-Z]+)(\d+)")

# Sheets of a beneficial-owner workbook and the columns read from each,
# keyed by output column with the workbook's header text beside it.
UBO_SHEETS = {
    "TRANS": {
        "txn_ref": ("TxnRef", "STRING"),
        "account_no": ("AccountNo", "STRING"),
        "entry_date": ("EntryDate", "DATE"),
        "value_date": ("ValueDate", "DATE"),
        "amount": ("Amount", "DOUBLE"),
        "txn_type": ("TxnType", "STRING"),
        "currency": ("Currency", "STRING"),
        "description": ("Description", "STRING"),
    },
    "UBO_ALLOC": {
        "period_id": ("PERIOD_ID", "BIGINT"),
        "icy_no": ("ICY_NO", "STRING"),
        "from_dt": ("FROM_DT", "DATE"),
        "to_dt": ("TO_DT", "DATE"),
    },
    "UBO_WITHOLD": {
        "period_id": ("PERIOD_ID", "BIGINT"),
        "icy_no": ("ICY_NO", "STRING"),
        "from_dt": ("FROM_DT", "DATE"),
        "to_dt": ("TO_DT", "DATE"),
    },
}


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(_q("t"))) for si in root.iter(_q("si"))]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = set()
    numfmts = root.find(_q("numFmts"))
    if numfmts is not None:
        for nf in numfmts.findall(_q("numFmt")):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "").lower())
            if re.search(r"[dmy]", code):
                custom.add(int(nf.get("numFmtId")))
    out = set()
    xfs = root.find(_q("cellXfs"))
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(_q("xf"))):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or fid in custom:
                out.add(i)
    return out


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    out = []
    for s in wb.iter(_q("sheet")):
        target = targets.get(s.get(f"{{{REL_NS}}}id"), "")
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        out.append((s.get("name"), path))
    return out


def _cell_text(c: ET.Element, strings: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(_q("is"))
        return None if node is None else "".join(t.text or "" for t in node.iter(_q("t")))
    v = c.find(_q("v"))
    if v is None or v.text is None:
        return None
    raw = v.text
    if kind == "s":
        return strings[int(raw)]
    if kind == "b":
        return "true" if raw == "1" else "false"
    if kind in ("str", "e", "d"):
        return raw
    if int(c.get("s", "0")) in date_styles:
        moment = EXCEL_EPOCH + datetime.timedelta(days=float(raw))
        return moment.date().isoformat() if moment.time() == datetime.time(0) else moment.isoformat()
    number = Decimal(raw)
    return str(int(number)) if number == number.to_integral_value() else raw


def workbook_cells(name: str, content: bytes, sheets: set[str] | None = None) -> Iterator[tuple]:
    """(sheet, row number from 1 after the header, {header: text}) for each data row of each sheet.

    The first non-empty row of a sheet is its header; empty rows are skipped.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        for sheet, part in _sheet_parts(z):
            if sheets is not None and sheet not in sheets:
                continue
            header: dict[int, str] | None = None
            row_no = 0
            for _, elem in ET.iterparse(z.open(part), events=("end",)):
                if elem.tag != _q("row"):
                    continue
                cells = {}
                for c in elem.iter(_q("c")):
                    m = _REF.match(c.get("r", ""))
                    if m is None:
                        continue
                    cells[_column_index(m.group(1))] = _cell_text(c, strings, dates)
                elem.clear()
                if not any(v not in (None, "") for v in cells.values()):
                    continue
                if header is None:
                    header = {i: (v or "").strip() for i, v in cells.items() if v}
                    continue
                row_no += 1
                yield sheet, row_no, {header[i]: v for i, v in cells.items() if i in header}


#: Rows that a task hands on at once, so that it never holds the cells of whole workbooks.
PART_ROWS = 5_000


def _parse_batches(sheets: set[str] | None):
    def rows(path: str, content: bytes) -> Iterator[tuple]:
        try:
            for sheet, row_no, values in workbook_cells(path, content, sheets):
                yield path, sheet, row_no, values, None
        except (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError) as exc:
            yield path, None, None, None, f"{type(exc).__name__}: {exc}"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = chain.from_iterable(rows(path, bytes(content)) for path, content in zip(batch["path"], batch["content"]))
            while part := list(islice(found, PART_ROWS)):
                yield pd.DataFrame(part, columns=CELLS_SCHEMA.fieldNames())
    return parse


def cells_long(spark: SparkSession, path: str, sheets: list[str] | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """One row per data row of every chosen sheet of every workbook under ``path``.

    ``values`` maps header to cell text.  A workbook that cannot be read
    gives one row with ``error`` set instead of failing the job.  Workbooks
    are not split, so the scan packs whole files into tasks by size and the
    bytes are parsed where they were read, without a shuffle.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return parsed(files, sheets)


def parsed(files: DataFrame, sheets: list[str] | None = None) -> DataFrame:
    """The same for workbooks held in a table of ``path`` and ``content``."""
    return files.mapInPandas(_parse_batches(set(sheets) if sheets else None), CELLS_SCHEMA)


def sheet_rows(cells: DataFrame, sheet: str, schema: T.StructType | str, header_names: dict[str, str] | None = None,
               complete_only: bool = False) -> DataFrame:
    """One sheet's rows typed by ``schema``; ``header_names`` maps output column to workbook header.

    Text columns keep the cell text as written, so keys such as account
    numbers keep leading zeros; other columns use ``try_cast``, giving NULL
    for a cell that does not parse.  ``complete_only`` drops rows with any
    empty cell, as a reader that discards incomplete rows would.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    names = header_names or {}
    picked = cells.filter(F.col("sheet") == sheet)
    cols = []
    for f in schema.fields:
        text = F.col("values")[names.get(f.name, f.name)]
        cols.append(text.alias(f.name) if isinstance(f.dataType, T.StringType)
                    else text.try_cast(f.dataType).alias(f.name))
    out = picked.select("workbook", "sheet", "row_no", *cols)
    if complete_only:
        for f in schema.fields:
            empty = F.col(f.name).isNull() | (F.col(f.name) == "" if isinstance(f.dataType, T.StringType) else F.lit(False))
            out = out.where(~empty)
    return out


def ubo_sheet(cells: DataFrame, sheet: str, complete_only: bool = False, without: Sequence[str] = ()) -> DataFrame:
    """The typed rows of one sheet of the beneficial-owner workbooks, less the columns ``without``."""
    columns = {name: column for name, column in UBO_SHEETS[sheet].items() if name not in without}
    ddl = ", ".join(f"{name} {sql_type}" for name, (_, sql_type) in columns.items())
    return sheet_rows(cells, sheet, ddl, {name: header for name, (header, _) in columns.items()}, complete_only)
