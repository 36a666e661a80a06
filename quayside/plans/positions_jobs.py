"""Jobs over the two position books (``ledger_positions`` and ``custody_positions``).

Reconciliation, cleansing, profiles, correction rules, quality checks and a
few lookups.  Each job is a function of ``(spark, data_dir)`` returning a
lazy DataFrame; ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import cleanse, profile, quality, reconcile, rules, series, udf
from quayside.session import scratch_path
from quayside.sources import outputs
from quayside.sources.tables import read_table

TOLERANCE = 0.1
KEY = "position_id"
STATUS_SET = ["OPEN", "CLOSED", "PENDING"]
ISIN_PATTERN = "^Q[A-Z][0-9]{9}[0-9]$"
QUANTITY_RANGE = (0, 1_000_000)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_positions")


def _custody(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "custody_positions")


def reconcile_books(ledger: DataFrame, custody: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Cleanse both books and compare them cell by cell, full outer join on position_id."""
    return reconcile.compare_tables(cleanse.cleanse(ledger), cleanse.cleanse(custody), [KEY], [KEY],
                                    tolerance=tolerance, how="full")


def reconcile_positions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-cell and per-row verdicts of the ledger against custody, within 0.1 for prices and values; written to ``out``."""
    return outputs.saved(reconcile_books(_ledger(spark, data_dir), _custody(spark, data_dir)),
                         out or scratch_path(spark, "reconciliation"))


def positions_compare_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position and compared column, both books' values as text with the verdict of the reconciliation."""
    ledger, custody = _ledger(spark, data_dir), _custody(spark, data_dir)
    cells = reconcile.compared_cells(reconcile_books(ledger, custody), [f for f in ledger.schema.fields if f.name in custody.columns], KEY)
    return cells.select(KEY, "column_name", F.col("left_value").alias("ledger_value"), F.col("right_value").alias("custody_value"), "passed")


def positions_match_by_value(spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Holdings of both books paired by market value within the tolerance, with verdicts on their other fields."""
    fields = [KEY, "isin", "quantity", "price", "market_value"]
    return reconcile.compare_tables(_ledger(spark, data_dir).select(fields), _custody(spark, data_dir).select(fields),
                                    ["market_value"], tolerance=tolerance, exclude=[KEY], how="full", key_tolerance=tolerance)


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of passing, failing, orphaned and all rows of the reconciliation."""
    return reconcile.compare_summary(reconcile_books(_ledger(spark, data_dir), _custody(spark, data_dir)), f"{KEY}_left", f"{KEY}_right")


def reconcile_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions present in only one of the two books."""
    return reconcile.orphans(_ledger(spark, data_dir), _custody(spark, data_dir), KEY)


def rescue_join_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder names matched exactly, then rescued by masked name plus holder uid."""
    return reconcile.rescue_join(_ledger(spark, data_dir), _custody(spark, data_dir), "holder_name", "holder_uid")


def tolerance_join_positions(spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Ledger and custody positions of the same ISIN whose prices agree within the tolerance."""
    left = _ledger(spark, data_dir).select(F.col(KEY).alias("position_id_left"), "isin",
                                           F.col("price").alias("price_left"))
    right = _custody(spark, data_dir).select(F.col(KEY).alias("position_id_right"), F.col("isin").alias("isin_r"),
                                             F.col("price").alias("price_right"))
    pairs = reconcile.band_join(left, right, "isin", "price_left", "price_right", tolerance + 0.000001)
    return pairs.select("position_id_left", "position_id_right", "isin", "price_left", "price_right")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells per ledger column and in total."""
    return profile.null_profile(_ledger(spark, data_dir))


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty or all-space cells per custody string column and in total."""
    return profile.blank_profile(_custody(spark, data_dir))


def cleanse_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger positions with typed NULL defaults and blank strings filled."""
    return cleanse.cleanse(_ledger(spark, data_dir))


def positions_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the two books sorted into common, left-only and right-only."""
    rows = reconcile.schema_diff(_ledger(spark, data_dir), _custody(spark, data_dir))
    return spark.createDataFrame(rows, "column_name string, group string, position int, same_type boolean")


def positions_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both books in one table by column name, duplicates kept, with their source."""
    ledger = _ledger(spark, data_dir).withColumn("source", F.lit("ledger"))
    custody = _custody(spark, data_dir).withColumn("source", F.lit("custody"))
    both = ledger.unionByName(custody, allowMissingColumns=True)
    cols = ["source"] + [c for c in ledger.columns if c not in ("source", "book")] + ["book", "custodian"]
    return both.select(*cols)


def positions_preview(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` ledger positions by id, numbered from 1."""
    first = _ledger(spark, data_dir).select(KEY, "account_code", "isin", "quantity", "price").orderBy(KEY).limit(n)
    return first.select(F.row_number().over(Window.orderBy(KEY)).cast("int").alias("ord"), "*")


def top_holdings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest ledger holdings by market value in each account."""
    rows = _ledger(spark, data_dir).filter(F.col("account_code").isNotNull() & F.col("market_value").isNotNull())
    top = series.top_k(rows, "account_code", [F.col("market_value").desc(), F.col(KEY).asc()], k)
    return top.select("account_code", F.col("rank").cast("int"), KEY, "market_value")


def holding_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custody quantities ranked against the ledger's distinct quantities of the same ISIN."""
    board = _ledger(spark, data_dir).select("isin", "quantity").filter(F.col("isin").isNotNull())
    probes = (_custody(spark, data_dir).select(KEY, "isin", "quantity")
              .filter(F.col("isin").isNotNull() & F.col("quantity").isNotNull()))
    ranked = series.dense_rank_against_board(board, probes, "isin", "quantity")
    return ranked.select(KEY, "isin", "quantity", "rank")


def isin_one_edit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ISINs across both books that differ in exactly one character."""
    isins = _ledger(spark, data_dir).select("isin").unionByName(_custody(spark, data_dir).select("isin"))
    return reconcile.one_edit_pairs(isins, "isin")


def scaled_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity times three computed per value, per row and per vector; the three agree."""
    ledger = _ledger(spark, data_dir).select(KEY, "quantity")
    return udf.apply_three_ways(ledger, lambda q: q * 3, "quantity", KEY)


def corrected_positions(spark: SparkSession, data_dir: str, checkpoint_every: int = 0) -> DataFrame:
    """Ledger positions after all correction rules, with the number of rules that matched each row."""
    rule_list = rules.rules_from_table(read_table(spark, data_dir, "correction_rules"))
    return rules.apply_rules(_ledger(spark, data_dir), rule_list, checkpoint_every=checkpoint_every)


def apply_correction_rules(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ledger rows touched by at least one correction rule, after all rules; written to ``out``."""
    return outputs.saved(rules.flagged_rows(corrected_positions(spark, data_dir)), out or scratch_path(spark, "corrections"))


def quality_suite(row_count: int) -> list[quality.Check]:
    """The custody quality suite, in order."""
    return [
        quality.Check("in_set", "in_set", {"column": "status", "values": STATUS_SET}),
        quality.Check("not_null", "not_null", {"column": "quantity"}),
        quality.Check("exists", "exists", {"column": "custodian"}),
        quality.Check("type_in", "type_in", {"column": "price", "types": ["double"]}),
        quality.Check("max_between", "max_between", {"column": "quantity", "low": QUANTITY_RANGE[0],
                                                      "high": QUANTITY_RANGE[1]}),
        quality.Check("regex", "regex", {"column": "isin", "pattern": ISIN_PATTERN, "condition": "is_active = true"}),
        quality.Check("row_count", "row_count", {"expected": row_count}),
    ]


def positions_quality_suite(spark: SparkSession, data_dir: str, suite_path: str | None = None) -> DataFrame:
    """Build the custody suite, save it as JSON, reload it, run every check in one pass and save the findings."""
    path = suite_path or scratch_path(spark, "quality-suite")
    quality.save_suite(spark, quality_suite(_ledger(spark, data_dir).count()), path)
    findings = quality.run_suite(_custody(spark, data_dir), quality.load_suite(spark, path))
    return outputs.saved(findings, scratch_path(spark, "quality-findings"))


def _one_check(spark: SparkSession, data_dir: str, check: quality.Check) -> DataFrame:
    return quality.run_suite(_custody(spark, data_dir), [check])


def expect_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custody status values belong to the allowed set."""
    return _one_check(spark, data_dir, quality_suite(0)[0])


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custody quantity has no NULLs."""
    return _one_check(spark, data_dir, quality_suite(0)[1])


def expect_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The custodian column exists and price is a double."""
    return _one_check(spark, data_dir, quality.Check("schema", "schema", {
        "exists": "custodian", "column": "price", "types": ["double"]}))


def expect_max_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest custody quantity lies in range."""
    return _one_check(spark, data_dir, quality_suite(0)[4])


def expect_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISINs of active custody rows match the pattern."""
    return _one_check(spark, data_dir, quality_suite(0)[5])


def expect_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custody holds exactly as many rows as the ledger."""
    return _one_check(spark, data_dir, quality_suite(_ledger(spark, data_dir).count())[6])


def unexpected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custody rows failing any row-level check, with the failed check names."""
    return quality.unexpected_rows(_custody(spark, data_dir), quality_suite(0), [KEY])


# DuckDB statements of the same results.
_CLEANSE_COLUMNS = """
  position_id, coalesce(account_code, '-') AS account_code, coalesce(isin, '-') AS isin,
  coalesce(holder_name, '-') AS holder_name, coalesce(holder_uid, '-') AS holder_uid,
  coalesce(quantity, 0) AS quantity, CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
  coalesce(market_value, 0) AS market_value, coalesce(trade_date, DATE '1900-01-01') AS trade_date,
  coalesce(updated_at, TIMESTAMP '1900-01-01 00:00:00') AS updated_at, coalesce(status, '-') AS status,
  coalesce(is_active, false) AS is_active
"""


def _blank(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]*$') THEN '-' ELSE {c} END AS {c}"


_STRINGS = ["account_code", "isin", "holder_name", "holder_uid", "status"]

CLEANSE_POSITIONS_SQL = f"""
WITH n AS (SELECT {_CLEANSE_COLUMNS}, coalesce(book, '-') AS book FROM ledger_positions)
SELECT position_id, {", ".join(_blank(c) for c in _STRINGS[:4])}, quantity, price, market_value, trade_date,
       updated_at, {_blank("status")}, is_active, {_blank("book")}
FROM n
"""

RECONCILE_ORPHANS_SQL = """
SELECT 'left' AS side, position_id FROM ledger_positions
WHERE position_id NOT IN (SELECT position_id FROM custody_positions)
UNION ALL
SELECT 'right' AS side, position_id FROM custody_positions
WHERE position_id NOT IN (SELECT position_id FROM ledger_positions)
"""

TOLERANCE_JOIN_SQL = """
SELECT l.position_id AS position_id_left, r.position_id AS position_id_right, l.isin,
       l.price AS price_left, r.price AS price_right
FROM ledger_positions l JOIN custody_positions r
  ON l.isin = r.isin AND abs(l.price - r.price) <= 0.1 + 0.000001
WHERE NOT isnan(l.price) AND NOT isnan(r.price)
"""

RESCUE_JOIN_SQL = r"""
WITH l AS (SELECT DISTINCT holder_name AS n, holder_uid AS u FROM ledger_positions),
     r AS (SELECT DISTINCT holder_name AS n, holder_uid AS u FROM custody_positions),
     p1 AS (SELECT l.n AS name_left, l.u AS uid_left, r.n AS name_right, r.u AS uid_right, 1 AS pass
            FROM l JOIN r ON l.n = r.n),
     lm AS (SELECT *, regexp_replace(n, '_[0-9]*_|_[0-9]*$', '_#', 'g') AS m FROM l WHERE n NOT IN (SELECT n FROM r)),
     rm AS (SELECT *, regexp_replace(n, '_[0-9]*_|_[0-9]*$', '_#', 'g') AS m FROM r WHERE n NOT IN (SELECT n FROM l)),
     p2 AS (SELECT lm.n AS name_left, lm.u AS uid_left, rm.n AS name_right, rm.u AS uid_right, 2 AS pass
            FROM lm JOIN rm ON lm.m = rm.m AND lm.u = rm.u)
SELECT * FROM p1 UNION ALL SELECT * FROM p2
UNION ALL SELECT n, u, NULL, NULL, NULL FROM lm WHERE NOT EXISTS (SELECT 1 FROM rm WHERE rm.m = lm.m AND rm.u = lm.u)
UNION ALL SELECT NULL, NULL, n, u, NULL FROM rm WHERE NOT EXISTS (SELECT 1 FROM lm WHERE rm.m = lm.m AND rm.u = lm.u)
"""

TOP_HOLDINGS_SQL = """
SELECT account_code, rank, position_id, market_value FROM (
  SELECT account_code, CAST(row_number() OVER (PARTITION BY account_code ORDER BY market_value DESC, position_id) AS INTEGER) AS rank,
         position_id, market_value
  FROM ledger_positions WHERE account_code IS NOT NULL AND market_value IS NOT NULL)
WHERE rank <= 10
"""

HOLDING_RANK_SQL = """
WITH board AS (SELECT DISTINCT isin, quantity FROM ledger_positions WHERE isin IS NOT NULL AND quantity IS NOT NULL)
SELECT c.position_id, c.isin, c.quantity,
       1 + (SELECT count(*) FROM board b WHERE b.isin = c.isin AND b.quantity > c.quantity) AS rank
FROM custody_positions c WHERE c.isin IS NOT NULL AND c.quantity IS NOT NULL
"""

ISIN_ONE_EDIT_SQL = """
WITH v AS (SELECT isin FROM ledger_positions WHERE isin IS NOT NULL
           UNION SELECT isin FROM custody_positions WHERE isin IS NOT NULL)
SELECT a.isin AS isin_a, b.isin AS isin_b,
       CAST((SELECT min(i) FROM range(1, length(a.isin) + 1) t(i) WHERE substr(a.isin, i, 1) <> substr(b.isin, i, 1)) AS INTEGER) AS position
FROM v a JOIN v b ON a.isin < b.isin AND length(a.isin) = length(b.isin)
WHERE (SELECT count(*) FROM range(1, length(a.isin) + 1) t(i) WHERE substr(a.isin, i, 1) <> substr(b.isin, i, 1)) = 1
"""

BLANK_PROFILE_SQL = """
SELECT column_name, blank_count FROM (
  SELECT 0 AS p, 'account_code' AS column_name, count(*) FILTER (WHERE regexp_matches(account_code, '^ *$')) AS blank_count FROM custody_positions
  UNION ALL SELECT 1, 'isin', count(*) FILTER (WHERE regexp_matches(isin, '^ *$')) FROM custody_positions
  UNION ALL SELECT 2, 'holder_name', count(*) FILTER (WHERE regexp_matches(holder_name, '^ *$')) FROM custody_positions
  UNION ALL SELECT 3, 'holder_uid', count(*) FILTER (WHERE regexp_matches(holder_uid, '^ *$')) FROM custody_positions
  UNION ALL SELECT 4, 'status', count(*) FILTER (WHERE regexp_matches(status, '^ *$')) FROM custody_positions
  UNION ALL SELECT 5, 'custodian', count(*) FILTER (WHERE regexp_matches(custodian, '^ *$')) FROM custody_positions)
UNION ALL
SELECT '*total*', sum(CASE WHEN regexp_matches(account_code, '^ *$') THEN 1 ELSE 0 END
  + CASE WHEN regexp_matches(isin, '^ *$') THEN 1 ELSE 0 END + CASE WHEN regexp_matches(holder_name, '^ *$') THEN 1 ELSE 0 END
  + CASE WHEN regexp_matches(holder_uid, '^ *$') THEN 1 ELSE 0 END + CASE WHEN regexp_matches(status, '^ *$') THEN 1 ELSE 0 END
  + CASE WHEN regexp_matches(custodian, '^ *$') THEN 1 ELSE 0 END) FROM custody_positions
"""

UNEXPECTED_ROWS_SQL = """
SELECT position_id, failed FROM (
  SELECT position_id, list_filter([
      CASE WHEN status IS NOT NULL AND status NOT IN ('OPEN', 'CLOSED', 'PENDING') THEN 'in_set' END,
      CASE WHEN quantity IS NULL THEN 'not_null' END,
      CASE WHEN quantity IS NOT NULL AND (quantity < 0 OR quantity > 1000000) THEN 'max_between' END,
      CASE WHEN is_active AND isin IS NOT NULL AND NOT regexp_full_match(isin, 'Q[A-Z][0-9]{9}[0-9]') THEN 'regex' END],
    lambda x: x IS NOT NULL) AS failed
  FROM custody_positions)
WHERE len(failed) > 0
"""
