"""What the jobs leave on storage, and the jobs that read delivered files; the small inputs are made up for the tests."""

import datetime
import os
import tempfile
from collections import Counter, defaultdict

from quayside.operators import reconcile, screens, sentiment
from quayside.plans import  positions_jobs, records_jobs, tree_jobs
from quayside.sources import files, workbooks


def _new(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_jobs_leave_their_tables(spark, sf0001):
    out = _new("tables")
    allocated = tree_jobs.ownership_allocation(spark, sf0001, f"{out}/allocation")
    assert spark.read.parquet(f"{out}/allocation/nodes").count() == allocated.count()
    reasons = spark.read.parquet(f"{out}/allocation/rejected_edges")
    assert "reason" in reasons.columns
    for name in ("rate_findings", "amount_findings"):
        spark.read.parquet(f"{out}/allocation/{name}").count()
    checked = records_jobs.validate_transactions(spark, sf0001, f"{out}/invalid")
    assert spark.read.parquet(f"{out}/invalid").count() == checked.where("not valid").count()
    compared = positions_jobs.reconcile_positions(spark, sf0001, f"{out}/compared")
    assert spark.read.parquet(f"{out}/compared").columns == compared.columns


def test_feed_files_number_lines_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    long = [f"line {i} é" * (i % 7) for i in range(3000)]
    with open(f"{folder}/a b.log", "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(long) + "\n")
    with open(f"{folder}/two.log", "w", encoding="utf-8", newline="") as fh:
        fh.write("x\r\n\r\nx\ry")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = files.read_feed_files(spark, folder)
        assert lines.rdd.getNumPartitions() > 2
        got = defaultdict(dict)
        for r in lines.collect():
            got[r.feed_file][r.line_no] = r.line
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got["a b.log"] == dict(enumerate(long, 1))
    assert got["two.log"] == {1: "x", 2: "", 3: "x", 4: "y"}


def test_feed_files_are_read_once(spark, tmp_path):
    # Made-up files: equal, empty and blank lines, and a file without any.
    (tmp_path / "a.log").write_text("x\n\nx\n  \n")
    (tmp_path / "b.log").write_text("")
    lines = files.read_feed_files(spark, str(tmp_path))
    assert sorted(map(tuple, lines.collect())) == [("a.log", 1, "x"), ("a.log", 2, ""), ("a.log", 3, "x"), ("a.log", 4, "  ")]
    ran = lines._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ran.count("FileScan text") == 1 and "ReusedExchange" in ran


def test_comparison_on_near_keys(spark):
    left = [(1, 1.0), (2, 1.05), (3, 7.0), (4, None), (5, float("nan")), (6, -0.05), (7, 1e300)]
    right = [(11, 1.1), (12, 0.05), (13, 6.0), (14, None), (15, 1e300), (16, 1e300)]
    lt, rt = spark.createDataFrame(left, "id long, v double"), spark.createDataFrame(right, "id long, v double")
    compared = reconcile.compare_tables(lt, rt, ["v"], exclude=["id"], key_tolerance=0.1)
    pairs = {(a, b) for a, x in left for b, y in right if None not in (x, y) and abs(x - y) <= 0.100001}
    alone = {(a, None) for a, _ in left if a not in {p[0] for p in pairs}} | {(None, b) for b, _ in right if b not in {p[1] for p in pairs}}
    assert Counter((r.id_left, r.id_right) for r in compared.collect()) == Counter(pairs | alone)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_compared_cells_as_text(spark):
    rows = "id long, price double, at timestamp_ntz, name string"
    at = datetime.datetime(2024, 3, 1, 5, 6, 7, 120000)
    left = spark.createDataFrame([(1, 12345678.1234567, at, " a")], rows)
    right = spark.createDataFrame([(1, 2.0, at.replace(microsecond=0), None), (2, None, None, "b")], rows)
    cells = reconcile.compared_cells(reconcile.compare_tables(left, right, ["id"]), left.schema.fields, "id")
    assert {tuple(r) for r in cells.collect()} == {
        (1, "id", "1", "1", True), (1, "price", "12345678.123457", "2.000000", False),
        (1, "at", "2024-03-01 05:06:07.120000", "2024-03-01 05:06:07.000000", False), (1, "name", " a", None, None),
        (2, "id", None, "2", None), (2, "price", None, None, None), (2, "at", None, None, None), (2, "name", None, "b", None)}


def test_workbooks_are_classified_one_by_one(spark, sf0001):
    expected = Counter()
    for book in spark.read.parquet(f"{sf0001}/ubo_workbooks.parquet").collect():
        sheets = defaultdict(list)
        for sheet, _, values in workbooks.workbook_cells(book.file_name, bytes(book.content)):
            sheets[sheet].append(values)
        periods = {s: [p for p in sheets[s] if all(p.get(c) for c in ("ICY_NO", "FROM_DT", "TO_DT"))]
                   for s in ("UBO_ALLOC", "UBO_WITHOLD")}
        for t in sheets["TRANS"]:
            if not all(t.get(header) for header, _ in workbooks.UBO_SHEETS["TRANS"].values()):
                continue
            for a in periods["UBO_ALLOC"]:
                for w in periods["UBO_WITHOLD"]:
                    if a["ICY_NO"] == w["ICY_NO"] == t["AccountNo"]:
                        inside = {p["FROM_DT"] <= t["EntryDate"] <= p["TO_DT"] for p in (a, w)}
                        label = "ERROR" if len(inside) == 2 else "CH4" if inside == {True} else "CH3"
                        expected[book.workbook_id, t["TxnRef"], label] += 1
    out = _new("classified")
    got = records_jobs.workbook_classification(spark, sf0001, out)
    assert Counter((r.workbook_id, r.txn_ref, r.trans_type) for r in got.collect()) == expected and expected
    assert spark.read.parquet(f"{out}/errors").count() == sum(n for k, n in expected.items() if k[2] == "ERROR")


def test_volume_and_price_changes(spark):
    d = datetime.date
    days = spark.createDataFrame([("A", d(2024, 1, 1), 10.0, 100), ("A", d(2024, 1, 31), 12.0, 150), ("A", d(2024, 3, 15), 0.0, 7),
                                  ("A", d(2024, 3, 16), 3.0, None), ("A", d(2024, 3, 17), 6.0, 0)],
                                 "ticker string, price_date date, close double, volume long")
    got = [(r.volume_delta, r.price_delta) for r in screens.volume_changes(days).orderBy("price_date").collect()]
    assert got[0] == (None, None) and got[2] == (None, -100.0) and got[3] == (None, None) and got[4] == (-100.0, 100.0)
    assert got[1][0] == 50.0 and abs(got[1][1] - 20.0) < 1e-9


def test_polarity_with_own_lexicon(spark):
    docs = spark.createDataFrame([(1, "Splendid, not dire"), (2, "nothing here")], "id long, text string")
    lexicon = spark.createDataFrame([("splendid", 2.0), ("dire", -1.0), ("dire", -3.0)], "word string, valence double")
    got = {r.id: r for r in sentiment.polarity(docs, "id", "text", lexicon).collect()}
    assert got[1].tokens == 3 and abs(got[1].positive - (2.0 + 2.0 * 0.74)) < 1e-9 and got[2].compound == 0.0
