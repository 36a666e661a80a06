import datetime
import hashlib
import io
import json
import os
import tempfile
import zipfile

import pandas as pd

from quayside.operators import tables
from quayside.plans import file_jobs
from quayside.sources import fetch, files, stage, workbooks


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _reject(token):
    raise ValueError(token)


def test_input_checksums_digest_and_missing(spark):
    folder = _tmp()
    body = b"made-up delivery for the test\n"
    digest = hashlib.sha256(body).hexdigest()
    with open(os.path.join(folder, "plain.csv"), "wb") as fh:
        fh.write(body)
    with open(os.path.join(folder, f"ubo_{digest}.xlsx"), "wb") as fh:
        fh.write(body)
    rows = {r["expected"]: r for r in file_jobs.input_file_checksums(
        spark, folder, ["plain.csv", f"ubo_{digest}.xlsx", "absent.csv"]).collect()}
    assert rows["plain.csv"]["sha256"] == digest and rows["plain.csv"]["present"]
    assert not rows["plain.csv"]["digest_in_name"]
    assert rows[f"ubo_{digest}.xlsx"]["digest_in_name"]
    assert rows["absent.csv"]["present"] is False and rows["absent.csv"]["sha256"] is None


def test_input_checksums_read_only_expected_files(spark, monkeypatch):
    folder = _tmp()
    for name in ("part [1] {a}.csv", "other.csv"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"made-up delivery for the test\n")
    read, digests = [], files.file_digests
    monkeypatch.setattr(files, "file_digests", lambda spark, path: read.append(digests(spark, path)) or read[-1])
    rows = file_jobs.input_file_checksums(spark, folder, ["part [1] {a}.csv", "absent.csv"]).collect()
    assert {(r["expected"], r["present"]) for r in rows} == {("part [1] {a}.csv", True), ("absent.csv", False)}
    assert [r.count() for r in read] == [1]
    assert [r["present"] for r in file_jobs.input_file_checksums(spark, folder, ["absent.csv"]).collect()] == [False]


def test_input_checksums_over_data_folder(spark, sf001):
    rows = file_jobs.input_file_checksums(spark, sf001).collect()
    assert {r["expected"] for r in rows} == set(file_jobs.CLASSIFICATION_INPUTS)
    for r in rows:
        with open(r["path"].replace("file:", ""), "rb") as fh:
            assert hashlib.sha256(fh.read()).hexdigest() == r["sha256"]


def test_table_defaults_insert(spark, sf001):
    out = file_jobs.table_defaults_insert(spark, sf001)
    ledger = spark.read.parquet(f"{sf001}/ledger_positions.parquet")
    n = ledger.count()
    plain = out.filter("table_name = 'positions_plain'")
    dflt = out.filter("table_name = 'positions_defaulted'")
    assert plain.count() == n and dflt.count() == n
    assert plain.filter("status IS NOT NULL OR book IS NOT NULL OR trade_date IS NOT NULL").count() == 0
    assert dflt.filter("status = '-' AND book = '-' AND trade_date = DATE'1900-01-01' AND NOT is_active").count() == n
    serials = [r["row_serial"] for r in dflt.orderBy("position_id").select("row_serial").collect()]
    assert serials == list(range(1, n + 1))
    kept = dflt.select(*file_jobs.DELIVERED_COLUMNS).exceptAll(ledger.select(*file_jobs.DELIVERED_COLUMNS))
    assert kept.count() == 0


def test_insert_columns_continues_serial(spark):
    loc = os.path.join(_tmp(), "t")
    tables.create_table(spark, "serial_probe", [tables.ColumnSpec("k", "BIGINT"),
                                                tables.ColumnSpec("s", "STRING", "'-'"),
                                                tables.ColumnSpec("n", "BIGINT", serial=True)], loc)
    rows = spark.createDataFrame([(3,), (1,), (2,)], "k bigint")
    tables.insert_columns(spark, "serial_probe", rows, serial=["n"], serial_order=["k"])
    tables.insert_columns(spark, "serial_probe", spark.createDataFrame([(9,)], "k bigint"), serial=["n"],
                          serial_order=["k"])
    got = sorted((r["k"], r["s"], r["n"]) for r in spark.table("serial_probe").collect())
    assert got == [(1, "-", 1), (2, "-", 2), (3, "-", 3), (9, "-", 4)]
    tables.empty_table(spark, "serial_probe")
    assert spark.table("serial_probe").count() == 0


def test_view_ddl_roundtrip(spark, sf001):
    out = file_jobs.view_ddl_roundtrip(spark, sf001)
    ledger = spark.read.parquet(f"{sf001}/ledger_positions.parquet")
    expected = ledger.filter("status IS NULL OR status <> 'CLOSED'")
    assert out.drop("view_ddl").exceptAll(expected).count() == 0
    assert expected.exceptAll(out.drop("view_ddl")).count() == 0
    ddl = out.select("view_ddl").first()[0]
    assert ddl.startswith("CREATE VIEW") and "ledger_positions_src" in ddl


def _write(folder, name, text):
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_copy_into_pattern_format_and_bad_rows(spark):
    st = _tmp()
    # made-up staged files for the test: two match the pattern, one does not
    _write(st, "in/sales_1.csv", '1,"a, quoted",2.5\n2,plain,3\n')
    _write(st, "in/sales_2.csv", '3,"he said ""hi""",x\n4,,\n')
    _write(st, "in/returns_1.csv", "5,ignored,1\n")
    loc = os.path.join(_tmp(), "target")
    tables.create_table(spark, "stage_probe", [tables.ColumnSpec("id", "BIGINT"), tables.ColumnSpec("name", "STRING"),
                                               tables.ColumnSpec("qty", "DOUBLE")], loc)
    fmt = stage.CsvFormat("probe_csv")
    report = {r["file"]: r for r in stage.copy_into(spark, "stage_probe", st, fmt, r".*sales.*[.]csv").collect()}
    got = sorted(tuple(r) for r in spark.table("stage_probe").collect())
    assert got == [(1, "a, quoted", 2.5), (2, "plain", 3.0), (4, None, None)]
    assert report["in/sales_2.csv"]["errors_seen"] == 1 and report["in/sales_2.csv"]["first_error_columns"] == "qty"
    assert report["in/sales_1.csv"]["status"] == "LOADED"
    listing = {r["name"]: r["size"] for r in stage.list_stage(spark, st).collect()}
    assert listing == {n: os.path.getsize(os.path.join(st, n)) for n in listing} and len(listing) == 3
    firsts = sorted(r["col_1"] for r in stage.columns_by_position(spark, st, fmt, [1]).collect())
    assert firsts == ["1", "2", "3", "4", "5"]


def _inline_xlsx(sheets):
    """A tiny workbook with inline-string cells and a custom date format (made up for the test)."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="r{i + 1}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">' + "".join(
            f'<Relationship Id="r{i + 1}" Target="worksheets/s{i + 1}.xml" Type="{rel}/worksheet"/>'
            for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{ns}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
                   '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        for i, rows in enumerate(sheets.values()):
            body = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, datetime.date):
                        cells.append(f'<c r="{ref}" s="1"><v>{(v - datetime.date(1899, 12, 30)).days}</v></c>')
                    elif isinstance(v, str):
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                body.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{ns}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_reader_keeps_keys_as_text(spark):
    folder = _tmp()
    d = datetime.date
    # made-up workbook rows for the test, including an empty cell and a key with leading zeros
    book = _inline_xlsx({
        "UBO_ALLOC": [["PERIOD_ID", "ICY_NO", "FROM_DT", "TO_DT"], [1, "0007", d(2024, 1, 1), d(2024, 6, 30)],
                      [2, "0100", d(2025, 2, 1), None]],
        "UBO_WITHOLD": [["PERIOD_ID", "ICY_NO", "FROM_DT", "TO_DT"], [3, "0007", d(2024, 3, 1), d(2024, 4, 1)]],
        "TRANS": [["TxnRef", "AccountNo", "EntryDate", "ValueDate", "Amount", "TxnType", "Currency", "Description"],
                  ["T1", "0007", d(2024, 2, 2), d(2024, 2, 3), 12.5, "INT", "EUR", "coupon"]],
        "NOTES": [["x"], ["ignored"]],
    })
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(book)
    with open(os.path.join(folder, "broken.xlsx"), "wb") as fh:
        fh.write(b"not a zip")
    out = file_jobs.scan_ubo_workbooks(spark, folder)
    got = sorted((r["sheet"], r["row_no"], r["icy_no"] or r["account_no"], r["from_dt"] or r["entry_date"],
                  r["to_dt"] or r["value_date"], r["amount"]) for r in out.collect())
    assert got == [("TRANS", 1, "0007", d(2024, 2, 2), d(2024, 2, 3), 12.5),
                   ("UBO_ALLOC", 1, "0007", d(2024, 1, 1), d(2024, 6, 30), None),
                   ("UBO_ALLOC", 2, "0100", d(2025, 2, 1), None, None),
                   ("UBO_WITHOLD", 1, "0007", d(2024, 3, 1), d(2024, 4, 1), None)]
    errors = file_jobs.workbook_errors(spark, folder).collect()
    assert len(errors) == 1 and errors[0]["workbook"].endswith("broken.xlsx")
    cells = list(workbooks.workbook_cells("a", book, {"NOTES"}))
    assert cells == [("NOTES", 1, {"x": "ignored"})]


def test_fetch_urls_body_lines_and_errors(spark):
    folder = _tmp()
    _write(folder, "one.html", "<p>first</p>\nsecond line\n")
    urls = [(1, f"file://{folder}/one.html"), (2, f"file://{folder}/missing.html"), (3, None)]
    df = spark.createDataFrame(urls, "id long, url string")
    whole = {r["id"]: r for r in fetch.fetch_urls(df).collect()}
    assert whole[1]["body"] == "<p>first</p>\nsecond line\n" and whole[1]["error"] is None
    assert whole[1]["status"] == 200
    assert whole[2]["body"] is None and "URLError" in whole[2]["error"]
    assert whole[3]["error"] == "no URL"
    lines = sorted((r["id"], r["line_no"], r["line"]) for r in fetch.fetch_urls(df, as_lines=True).collect())
    assert lines == [(1, 1, "<p>first</p>"), (1, 2, "second line"), (2, None, None), (3, None, None)]


def test_fetch_with_injected_fetcher(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "market_pages.parquet"))
    bodies = {r["url"]: r["html"] for r in pages.select("url", "html").collect()}

    def from_table(url):
        return 200, bodies[url].encode("utf-8")

    got = file_jobs.fetch_pages(pages.select("page_id", "url"), fetcher=from_table)
    assert got.filter("error IS NOT NULL").count() == 0
    assert json.dumps(sorted((r["url"], r["body"]) for r in got.collect())) == json.dumps(sorted(bodies.items()))


def test_delivered_csv_keeps_text_and_tells_empty_from_missing(spark):
    # Made-up records: quoted text with commas, quotes, line breaks and outer spaces, and records that end early.
    head = "txn_ref,account_no,value_date,description,entry_date,amount,txn_type,currency\n"
    folder = _tmp()
    os.makedirs(os.path.join(folder, "more"))
    _write(folder, "one.csv", head + '007,0012,2025-03-01,"said ""no"", then\r\nleft ",2025-03-02,1.5,INT,EUR\n'
                                     '8,"",2025-03-01,"",,NaN,,""\n')
    _write(folder, "more/two.csv", head + "9,1,2025-03-01\n" + '"a\n\nb"," x ",2025-03-01,d,,,DIV\n' + "9,1,2025-03-01\n")
    day, none = datetime.date(2025, 3, 1), datetime.date(1900, 1, 1)
    got = [tuple(r) for r in file_jobs.load_transaction_files(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted([
        ("007", "0012", day, 'said "no", then\r\nleft ', datetime.date(2025, 3, 2), 1.5, "INT", "EUR"),
        ("8", "", day, "", none, 0.0, None, ""), ("9", "1", day, None, none, 0.0, None, "-"), ("9", "1", day, None, none, 0.0, None, "-"),
        ("a\n\nb", " x ", day, "d", none, 0.0, "DIV", "-")], key=repr)


def test_whole_numbers_in_cells_give_their_digits():
    """A key kept as a number reads as digits, however the workbook writes that number."""
    numbers = ["119", "119.0", "1.19E2", "12345678901234567890", "0.5", "-3.0"]
    book = _inline_xlsx({"KEYS": [["n"], *[[float(n) if n == "119.0" else _Raw(n)] for n in numbers]]})
    assert [v["n"] for _, _, v in workbooks.workbook_cells("a", book)] == ["119", "119", "119", "12345678901234567890", "0.5", "-3"]


class _Raw:
    """A number written just so."""

    def __init__(self, text):
        self.text = text

    def __str__(self):
        return self.text


def test_workbook_rows_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(workbooks, "PART_ROWS", 4)
    book = _inline_xlsx({"TRANS": [["n"], *[[f"made up {i}"] for i in range(9)]]})
    parts = list(workbooks._parse_batches(None)(iter([pd.DataFrame({"path": ["a", "b", "c"], "content": [book, b"broken", book]})])))
    assert [len(p) for p in parts] == [4, 4, 4, 4, 3]
    assert sum(p["error"].notna().sum() for p in parts) == 1
