"""Round trips of the CSV sink, exports with other headers and the workbook source."""

from __future__ import annotations

import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same_rows, duck
from paneljet.jobs import data as jd
from paneljet.sources.csv import read_csv_table, write_csv_table
from paneljet.sources.exports import read_exports, with_library_headers
from paneljet.sources.tables import DOSE_REPORTS_SCHEMA, read_table
from paneljet.sources.workbooks import read_workbooks

COLUMNS = ["report_id", "facility_id", "province", "year", "month", "rota1", "rota2"]


def _letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def write_workbook(path: str, header: list[str], rows: list[list]) -> None:
    """A minimal xlsx: shared strings for text, numbers as values, blanks left out."""
    shared: list[str] = []
    index: dict[str, int] = {}

    def cell(ref: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, str):
            if value not in index:
                index[value] = len(shared)
                shared.append(value)
            return f'<c r="{ref}" t="s"><v>{index[value]}</v></c>'
        return f'<c r="{ref}"><v>{value!r}</v></c>'

    body = []
    for r, values in enumerate([header, *rows], start=1):
        cells = "".join(cell(f"{_letters(c)}{r}", v) for c, v in enumerate(values))
        body.append(f'<row r="{r}">{cells}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>')
        strings = "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{strings}</sst>')


def test_workbooks_round_trip(spark, sf0001):
    source = read_table(spark, sf0001, "dose_reports").select(*COLUMNS).orderBy("report_id")
    rows = [list(r) for r in source.collect()]
    folder = tempfile.mkdtemp(prefix="paneljet-test-workbooks-")
    half = len(rows) // 2
    write_workbook(os.path.join(folder, "a.xlsx"), COLUMNS, rows[:half])
    write_workbook(os.path.join(folder, "b.xlsx"), COLUMNS, rows[half:])
    schema = DOSE_REPORTS_SCHEMA
    back = read_workbooks(spark, folder, schema).select(*COLUMNS)
    assert back.count() == len(rows)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    numbered = read_workbooks(spark, folder, schema).where(F.col("workbook_path").endswith("a.xlsx"))
    assert sorted(r[0] for r in numbered.select("workbook_row").collect()) == list(range(2, half + 2))


def test_features_csv_round_trip_and_overwrite(spark, sf001):
    feats = jd.feature_table(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="paneljet-test-csv-"), "features")
    write_csv_table(feats, path, ["province", "year", "month"])
    with pytest.raises(Exception):
        write_csv_table(feats, path, ["province", "year", "month"])  # an existing folder is refused by default
    write_csv_table(feats, path, ["province", "year", "month"], mode="overwrite")  # replaces, never appends
    back = read_csv_table(spark, path, feats.schema)
    assert back.count() == feats.count()
    assert back.exceptAll(feats).count() == 0
    keys = []
    for name in sorted(p for p in os.listdir(path) if p.endswith(".csv")):
        with open(os.path.join(path, name)) as fh:
            lines = fh.read().splitlines()
        assert lines[0].startswith("province,year,month")
        keys += [tuple(line.split(",")[:3]) for line in lines[1:]]
    as_sorted = sorted(keys, key=lambda k: (k[0], int(k[1]), int(k[2])))
    assert keys == as_sorted


def test_export_job_matches_features(spark, sf001):
    sql = "SELECT province, year, month, vaccine_drop_flag, completion_rate, weather_data_missing, cyclone_exposure, tp_lag1 FROM ({})"
    from paneljet.plans.panel import BUILD_FEATURES_SQL

    assert_same_rows(jd.export_features_csv(spark, sf001), duck(sf001), sql.format(BUILD_FEATURES_SQL), ["province", "year", "month"], rel=1e-9)


def test_exports_with_different_headers_load_as_one_table(spark, tmp_path):
    schema = T.StructType.fromDDL("id long, month string, dose double, notes string")
    headers = {"Mês": "month", "1ª Dose  (x)": "dose", "absent": "id"}
    spark.createDataFrame([(1.0, "Jan", 1), (None, "", 2)], "`1ª Dose  (x)` double, `Mês` string, id long").write.parquet(f"{tmp_path}/a")
    spark.createDataFrame([(3, None, 4, "n")], "id int, month string, dose int, notes string").write.parquet(f"{tmp_path}/b")
    found = read_exports(spark, [f"{tmp_path}/a", f"{tmp_path}/b"], headers, schema, optional=("notes",))
    assert sorted(map(tuple, found.collect())) == [(1, "Jan", 1.0, None), (2, "", None, None), (3, None, 4.0, "n")]


@pytest.mark.parametrize("columns", ["id long, `mês` string", "id long, `Mês` string, month string"])
def test_exports_without_a_column_or_with_two_for_it_are_refused(spark, columns):
    export = spark.createDataFrame([], columns)
    with pytest.raises(ValueError, match="'month'"):
        with_library_headers(export, {"Mês": "month"}, T.StructType.fromDDL("id long, month string"))
