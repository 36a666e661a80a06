import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.operators import cleanse, profile, quality, reconcile, rules
from quayside.plans import positions_jobs as pj
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (pj.reconcile_orphans, pj.RECONCILE_ORPHANS_SQL),
    (pj.tolerance_join_positions, pj.TOLERANCE_JOIN_SQL),
    (pj.rescue_join_holders, pj.RESCUE_JOIN_SQL),
    (pj.top_holdings, pj.TOP_HOLDINGS_SQL),
    (pj.holding_rank, pj.HOLDING_RANK_SQL),
    (pj.isin_one_edit_pairs, pj.ISIN_ONE_EDIT_SQL),
    (pj.blank_profile, pj.BLANK_PROFILE_SQL),
    (pj.unexpected_rows, pj.UNEXPECTED_ROWS_SQL),
    (pj.cleanse_positions, pj.CLEANSE_POSITIONS_SQL),
])
def test_position_queries_match_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


def test_compare_small_frames(spark):
    # Made-up port records in two registers.
    schema = "port string, berths int, depth double, fee decimal(8,2), pilot boolean"
    left = spark.createDataFrame([("oslo", 4, 9.5, Decimal("10.10"), True), ("turku", 2, 7.0, Decimal("3.00"), None), ("riga", 6, float("nan"), Decimal("5.00"), True)], schema)
    right = spark.createDataFrame([("oslo", 4, 9.55, Decimal("10.20"), True), ("riga", 6, float("nan"), Decimal("5.09"), True), ("visby", 1, 5.0, None, False)], schema)
    rows = {r.port_left or r.port_right: r for r in reconcile.compare_tables(left, right, ["port"], tolerance=0.1).collect()}
    assert {k: r.PASS for k, r in rows.items()} == {"oslo": False, "turku": None, "riga": True, "visby": None}
    assert (rows["oslo"].depth_same, rows["oslo"].fee_same, rows["riga"].fee_same) == (True, False, True)
    renamed = right.withColumnRenamed("port", "harbour")
    assert reconcile.compare_tables(left, renamed, ["port"], ["harbour"], how="inner").columns[-1] == "harbour_right"
    with pytest.raises(ValueError):
        reconcile.compare_tables(left, right, ["port"], how="left_anti")


def test_incomplete_rows_and_full_matches(spark):
    rows = spark.createDataFrame([(1, float("nan"), "AB12"), (2, None, "AB12"), (3, 1.0, "AB12\n")], "n int, v double, code string")
    assert sorted(r.n for r in cleanse.drop_incomplete(rows).collect()) == [1, 3]
    bad = quality._regex(rows, "code", "code", "^[A-Z]{2}[0-9]{2}$").row_failure
    assert [r.n for r in rows.where(bad).collect()] == [3]


def test_band_join_plans_no_nested_loop(spark, sf001):
    plan = pj.tolerance_join_positions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_cleanse_and_blanks(spark):
    # Made-up delivery notes: some were left empty or hold only spaces.
    notes = ["crate 7", None, "   ", "by sea", "", "\t\t", " late"]
    df = spark.createDataFrame([(10 * i if i != 4 else None, note) for i, note in enumerate(notes)], "weight bigint, note string")
    assert profile.blank_profile(df).filter("column_name = 'note'").first().blank_count == 2
    out = cleanse.cleanse(df).collect()
    assert [r.note for r in out] == ["crate 7", "-", "-", "by sea", "-", "-", " late"]
    assert [r.weight for r in out] == [0, 10, 20, 30, 0, 50, 60]
    lead = cleanse.fill_blanks(spark.createDataFrame([(" a",)], "s string"), leading=True).first().s
    assert lead == "-a"


def test_rules_chain(spark):
    df = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (3, None, 3)], "id bigint, dept string, dept_id bigint")
    chain = [("dept", "'z'", "dept = 'x'"), ("dept_id", "dept_id * 10", "dept = 'z'"), ("dept", "'w'", "dept IS NULL")]
    out = {r.id: r for r in rules.apply_rules(df, chain).collect()}
    assert (out[1].dept, out[1].dept_id, out[1].rules_matched) == ("z", 10, 2)
    assert out[2].rules_matched == 0
    assert (out[3].dept, out[3].rules_matched) == ("w", 1)


def test_rules_checkpointed_chain_matches(spark):
    df = spark.range(100).select(F.col("id"), (F.col("id") % 7).alias("v"))
    chain = [("v", "v + 1", "v % 2 = 0")] * 12
    plain = sorted(tuple(r) for r in rules.apply_rules(df, chain).collect())
    cut = sorted(tuple(r) for r in rules.apply_rules(df, chain, checkpoint_every=5).collect())
    assert plain == cut


def test_quality_suite(spark, sf001):
    res = {r.check: r for r in pj.positions_quality_suite(spark, sf001).collect()}
    assert list(res) == ["in_set", "not_null", "exists", "type_in", "max_between", "regex", "row_count"]
    assert res["exists"].success and res["type_in"].observed == "double"
    assert res["row_count"].element_count == spark.read.parquet(f"{sf001}/custody_positions.parquet").count()


def test_scaled_quantity_agrees(spark, sf0001):
    rows = pj.scaled_quantity(spark, sf0001).collect()
    assert rows and all(r.by_value == r.by_row == r.by_vector for r in rows)


def test_summary_counts(spark, sf001):
    s = pj.reconcile_summary(spark, sf001).first()
    assert s.total == s.passing + s.failing + s.orphans
    assert s.left_only + s.right_only <= s.orphans


def test_correction_rules_run(spark, sf001):
    out = pj.apply_correction_rules(spark, sf001)
    assert out.count() > 0 and out.filter("rules_matched = 0").count() == 0


def test_folded_rule_chain_equals_one_by_one(spark, sf001):
    for folder in (sf001, os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        ledger = spark.read.parquet(f"{folder}/ledger_positions.parquet")
        chain = rules.rules_from_table(spark.read.parquet(f"{folder}/correction_rules.parquet"))
        folded = rules.apply_rules(ledger, chain)
        single = rules.apply_rules(ledger, chain, fold=False)
        assert folded.exceptAll(single).count() == 0 and single.exceptAll(folded).count() == 0


def test_fold_keeps_dependent_rules_apart():
    # made-up rules for the test: the second reads what the first sets, the third is independent
    chain = [("a", "1", "b > 0"), ("b", "a + 1", "true"), ("c", "'x'", "c IS NULL")]
    runs = rules.fold_rules(chain, ["a", "b", "c"])
    assert [len(r) for r in runs] == [1, 2]
