import pytest
from pyspark.sql import functions as F

from quayside.operators import hierarchy, income, records
from quayside.plans import records_jobs as rj
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (rj.classify_transactions, rj.CLASSIFY_TRANSACTIONS_SQL),
    (rj.valid_owner_join, rj.VALID_OWNER_JOIN_SQL),
    (rj.owner_income, rj.OWNER_INCOME_SQL),
    (rj.validate_transactions, rj.VALIDATE_TRANSACTIONS_SQL),
    (rj.validate_owners, rj.VALIDATE_OWNERS_SQL),
    (rj.owner_form_class, rj.OWNER_FORM_CLASS_SQL),
    (rj.account_group_status, rj.ACCOUNT_GROUP_STATUS_SQL),
    (rj.account_value_sets, rj.ACCOUNT_VALUE_SETS_SQL),
    (rj.ubo_type_counts, rj.UBO_TYPE_COUNTS_SQL),
])
def test_record_queries_match_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("query, sql", [
    (rj.classify_transactions, rj.CLASSIFY_TRANSACTIONS_SQL),
    (rj.valid_owner_join, rj.VALID_OWNER_JOIN_SQL),
    (rj.owner_income, rj.OWNER_INCOME_SQL),
    (rj.account_value_sets, rj.ACCOUNT_VALUE_SETS_SQL),
    (rj.account_group_status, rj.ACCOUNT_GROUP_STATUS_SQL),
])
def test_record_queries_on_odd_rows(spark, query, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(query(spark, odd), sql, odd)


def test_classification_labels(spark):
    txns = spark.createDataFrame(
        [("t1", "A", "2025-01-05", "2025-01-05", 1.0, "INT", "EUR", "x"),
         ("t2", "A", "2025-03-01", "2025-03-01", 1.0, "INT", "EUR", "x"),
         ("t3", "A", "2025-06-01", "2025-06-01", 1.0, "INT", "EUR", "x"),
         ("t4", "B", "2025-06-01", "2025-06-01", 1.0, "INT", "EUR", "x")],
        "txn_ref string, account_no string, entry_date string, value_date string, amount double, txn_type string, currency string, description string"
    ).selectExpr("txn_ref", "account_no", "to_date(entry_date) entry_date", "to_date(value_date) value_date",
                 "amount", "txn_type", "currency", "description")
    periods = spark.createDataFrame(
        [(1, "UBO_ALLOC", "A", "2025-01-01", "2025-04-01"), (2, "UBO_WITHOLD", "A", "2025-01-01", "2025-02-01")],
        "period_id int, sheet string, icy_no string, f string, t string"
    ).selectExpr("period_id", "sheet", "icy_no", "to_date(f) from_dt", "to_date(t) to_dt")
    got = {r.txn_ref: r.trans_type for r in records.classify(txns, periods).collect()}
    assert got == {"t1": "CH4", "t2": "ERROR", "t3": "CH3"}


def test_income_is_rounded_per_transaction(spark):
    """Three equal transactions of 0.01 round to a share of 0.003 each, where their total would give 0.010."""
    # Made-up owners: "ann" changes her tax form in March, and "bob" is only known from then on.
    edges = spark.createDataFrame([(1, None, "A", 100.0), (2, "A", "ann", 100 / 3), (3, "A", "B", 200 / 3), (4, "B", "bob", 50.0), (5, "B", "cy", 50.0),
                                   (6, None, "bob", 100.0)], "edge_id bigint, parent_code string, code string, rate double")
    days = "owner_id bigint, parent_code string, code string, ubo_type string, from_date string, to_date string"
    owners = spark.createDataFrame([
        (1, "A", "ann", "W-9", "2025-01-01", "2025-02-28"), (2, "A", "ann", "W-8BEN", "2025-03-01", "2025-12-31"), (3, "A", "ann", "late", "2025-03-01", "2025-12-31"),
        (4, "A", "bob", None, "2025-03-01", "2025-12-31"), (5, "A", "cy", "W-9", None, "2025-12-31")], days)
    owners = owners.withColumns({c: F.col(c).cast("date") for c in ("from_date", "to_date")})
    txns = spark.createDataFrame([("A", "2025-02-28", 0.01, "INT", "EUR")] * 3 + [
        ("A", "2025-03-01", 90.0, "INT", "EUR"), ("A", "2026-01-01", 3.0, "DIV", None), ("bob", "2025-05-05", 7.0005, "INT", "EUR"), ("X", "2025-05-05", 9.0, "INT", "EUR")],
        "account_no string, value_date string, amount double, txn_type string, currency string").withColumn("value_date", F.col("value_date").cast("date"))
    got = income.owner_shares(txns, hierarchy.build_nodes(hierarchy.clean_edges(edges)), owners)
    assert {tuple(map(str, r)) for r in got.collect()} == {
        ("ann", "W-9", "INT", "EUR", "0.009"), ("ann", "W-8BEN", "INT", "EUR", "30.000"), ("bob", "None", "INT", "EUR", "37.000"),
        ("None", "None", "INT", "EUR", "30.024"), ("None", "None", "DIV", "None", "3.000")}


def test_owners_meet_transactions_of_their_time(spark, sf0001):
    pairs = rj.valid_owner_join(spark, sf0001)
    assert "_stretch" in pairs._jdf.queryExecution().optimizedPlan().toString()
    nobody = records.valid_owners_on(rj._txns(spark, sf0001).where("false"), rj._owners(spark, sf0001))
    assert nobody.count() == 0


def test_classification_reports_errors_apart(spark, sf001, tmp_path):
    labelled = rj.classify_transactions(spark, sf001, str(tmp_path / "out"))
    errors = spark.read.parquet(str(tmp_path / "out" / "errors"))
    assert errors.count() == labelled.where("trans_type = 'ERROR'").count() > 0
    assert {r.trans_type for r in errors.select("trans_type").distinct().collect()} == {"ERROR"}


def test_owners_listed_many_times_are_not_broadcast(spark):
    txns = spark.sql("SELECT 't' || id AS txn_ref, 'a' AS account_no, date_add(DATE'2000-01-01', int(id) * 100) AS value_date FROM range(90)")
    owners = spark.sql("SELECT 1L AS owner_id, 'a' AS parent_code, 'c' AS code, 'W-9' AS ubo_type, DATE'2000-01-01' AS from_date, DATE'2030-01-01' AS to_date")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1")
    try:
        assert records.valid_owners_on(txns, owners).count() == 90
    finally:
        spark.conf.unset(limit)
