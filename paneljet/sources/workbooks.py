"""A folder of ``.xlsx`` workbooks as one table.

Each workbook is read whole by one task (a zip archive cannot be split), and
the files are spread over the cluster: ``binaryFile`` lists them, and
``mapInPandas`` turns each file's first sheet into rows of text cells. The
declared schema then types the columns with ``try_cast``, so a bad cell
becomes null instead of failing the load. The source file and the sheet row
number are kept; they make the row order of a workbook reproducible when
several rows share a key.

Only plain cell values are read (shared strings, inline strings, numbers,
booleans); styles, formulas and other sheets are ignored. Date and timestamp
columns accept ISO text or spreadsheet serial day numbers.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship the parsing helpers to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet, row by row (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rel_id)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        sheet = ElementTree.fromstring(zf.read(sheet_path))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c)
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
                elif kind == "b" and value is not None:
                    value = "true" if value == "1" else "false"
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.xlsx") -> DataFrame:
    """All workbooks matching ``pattern`` in ``folder`` as one typed table.

    The first sheet row is the header; columns are matched to ``schema`` by
    name, and absent columns are null. Adds ``workbook_path`` and ``workbook_row``.
    """
    names = [f.name for f in schema.fields]
    text_schema = T.StructType(
        [T.StructField("workbook_path", T.StringType()), T.StructField("workbook_row", T.IntegerType())]
        + [T.StructField(n, T.StringType()) for n in names]
    )

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                where = {n: header.index(n) for n in names if n in header}
                for number, row in enumerate(rows[1:], start=2):
                    rec = {"workbook_path": path, "workbook_row": number}
                    for n in names:
                        i = where.get(n)
                        rec[n] = row[i] if i is not None and i < len(row) else None
                    out.append(rec)
            yield pd.DataFrame(out, columns=text_schema.fieldNames())

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    text = files.select("path", "content").mapInPandas(parse, text_schema)
    return text.select("workbook_path", "workbook_row", *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _typed(col, dtype: T.DataType):
    """Cast cell text to ``dtype``; spreadsheet serial days are accepted for dates."""
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        serial = col.try_cast("double")
        base = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
        from_serial = F.timestamp_add("MICROSECOND", (serial * F.lit(86_400_000_000)).cast("long"), base)
        value = F.coalesce(col.try_cast(T.TimestampNTZType()), from_serial)
        return value.cast(dtype)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.coalesce(col.try_cast(dtype), F.when(col.try_cast("double") == F.floor(col.try_cast("double")), col.try_cast("double").try_cast(dtype)))
    return col.try_cast(dtype)
