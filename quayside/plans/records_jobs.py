"""Jobs over transactions, beneficial owners and agreement periods.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame;
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import cleanse, income, profile, records
from quayside.plans import tree_jobs
from quayside.session import scratch_path
from quayside.sources import outputs, workbooks
from quayside.sources.tables import read_table

THRESHOLD = datetime.date(2025, 1, 1)


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def _owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "owners")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.classify(_txns(spark, data_dir), read_table(spark, data_dir, "ubo_periods"))


def classify_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each transaction labelled CH4, CH3 or ERROR by its account's allocation and withholding periods.

    Below ``out`` (by default a new folder on the shared storage) it leaves
    all rows in ``labelled`` and the ERROR rows apart in ``errors``.
    """
    out = out or scratch_path(spark, "classification")
    result = outputs.saved(_labelled(spark, data_dir), f"{out}/labelled")
    outputs.export(result.where("trans_type = 'ERROR'"), f"{out}/errors")
    return result


def classification_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions labelled ERROR."""
    return _labelled(spark, data_dir).filter(F.col("trans_type") == "ERROR")


def valid_owner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions paired with the owners of their account valid on the value date."""
    return records.valid_owners_on(_txns(spark, data_dir), _owners(spark, data_dir))


def owner_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per beneficial owner, tax form, transaction type and currency: each valid transaction split down its account's tree."""
    valid = records.validate_transactions(_txns(spark, data_dir), keep_all=True).where("valid")
    return income.owner_shares(valid, tree_jobs.nodes(spark, data_dir), _owners(spark, data_dir))


def owner_form_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's tax form classed W-8 or W-9 by prefix."""
    return _owners(spark, data_dir).select("owner_id", "ubo_type", records.form_class().alias("form_class"))


def validate_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Transactions checked against the record model, with the failed rules; invalid ones also go to the quarantine table ``out``."""
    checked = records.validate_transactions(_txns(spark, data_dir))
    outputs.export(checked.where("not valid"), out or scratch_path(spark, "invalid-transactions"))
    return checked


def validate_owners(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Owner rows checked against the owner model, with the failed rules; invalid ones also go to the quarantine table ``out``."""
    checked = records.validate_owners(_owners(spark, data_dir))
    outputs.export(checked.where("not valid"), out or scratch_path(spark, "invalid-owners"))
    return checked


def workbook_classification(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The classification run on delivered workbooks, each by itself; its ERROR rows also go to ``out``/errors.

    Workbooks are parsed once, into a table of cells.  Rows with an empty
    cell are dropped from all three sheets.
    """
    out = out or scratch_path(spark, "workbook-classification")
    books = read_table(spark, data_dir, "ubo_workbooks").where("content is not null").select(
        F.to_json(F.struct(F.col("workbook_id").alias("id"), F.monotonically_increasing_id().alias("copy"))).alias("path"), "content")
    cells = outputs.saved(workbooks.parsed(books, list(workbooks.UBO_SHEETS)), f"{out}/cells")
    txns, alloc, withhold = (workbooks.ubo_sheet(cells, sheet, complete_only=True, without=["period_id"]).drop("row_no")
                             for sheet in workbooks.UBO_SHEETS)
    labelled = records.classify(txns.drop("sheet"), alloc.unionByName(withhold), within="workbook")
    result = outputs.saved(labelled.select(F.get_json_object("workbook", "$.id").cast("bigint").alias("workbook_id"), "*")
                           .drop("workbook"), f"{out}/labelled")
    outputs.export(result.where("trans_type = 'ERROR'"), f"{out}/errors")
    return result


def account_group_status(spark: SparkSession, data_dir: str, threshold: datetime.date = THRESHOLD) -> DataFrame:
    """Per transaction: value date on or after the threshold, and whether that holds for its whole account."""
    t = _txns(spark, data_dir).select("txn_ref", "account_no", "value_date",
                                      cleanse.date_flag(F.col("value_date"), threshold).alias("after_flag"))
    return profile.group_status_by_aggregate(t, ["account_no"], "after_flag", "account_ok")


def account_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: its currencies as a sorted set and its amounts in booking order."""
    t = _txns(spark, data_dir)
    order = [F.col("entry_date").isNull(), F.col("entry_date"), F.col("txn_ref")]
    out = profile.group_collect(t, ["account_no"], "currency", "amount", order)
    return out.select("account_no", F.col("_set").alias("currencies"), F.col("_vals").alias("amounts"))


def ubo_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tax form values and their frequencies, as written and upper-cased."""
    o = _owners(spark, data_dir)
    plain = profile.value_counts(o, "ubo_type").withColumn("folded", F.lit(False))
    folded = profile.value_counts(o, "ubo_type", fold=True).withColumn("folded", F.lit(True))
    return plain.unionByName(folded).select("form", "folded", "rows")


CLASSIFY_TRANSACTIONS_SQL = """
WITH t AS (
  SELECT * FROM transactions
  WHERE txn_ref IS NOT NULL AND account_no IS NOT NULL AND entry_date IS NOT NULL AND value_date IS NOT NULL
    AND amount IS NOT NULL AND txn_type IS NOT NULL AND currency IS NOT NULL AND description IS NOT NULL
), p AS (SELECT * FROM ubo_periods WHERE icy_no IS NOT NULL AND from_dt IS NOT NULL AND to_dt IS NOT NULL)
SELECT t.*, CASE WHEN (t.entry_date BETWEEN a.from_dt AND a.to_dt) AND (t.entry_date BETWEEN w.from_dt AND w.to_dt) THEN 'CH4'
                 WHEN NOT (t.entry_date BETWEEN a.from_dt AND a.to_dt) AND NOT (t.entry_date BETWEEN w.from_dt AND w.to_dt) THEN 'CH3'
                 ELSE 'ERROR' END AS trans_type
FROM t JOIN p a ON a.sheet = 'UBO_ALLOC' AND a.icy_no = t.account_no
       JOIN p w ON w.sheet = 'UBO_WITHOLD' AND w.icy_no = t.account_no
"""

VALID_OWNER_JOIN_SQL = """
SELECT t.txn_ref, t.account_no, t.value_date, o.owner_id, o.code, o.ubo_type
FROM transactions t JOIN owners o
  ON o.parent_code = t.account_no AND o.from_date <= t.value_date AND t.value_date <= o.to_date
"""

VALIDATE_TRANSACTIONS_SQL = """
SELECT txn_ref, account_no, errors, len(errors) = 0 AS valid FROM (
  SELECT txn_ref, account_no, list_filter([
    CASE WHEN amount IS NULL OR amount < 0 THEN 'amount' END,
    CASE WHEN value_date IS NULL THEN 'value_date' END,
    CASE WHEN txn_type IS NULL OR txn_type NOT IN ('INT', 'DIV') THEN 'txn_type' END], lambda x: x IS NOT NULL) AS errors
  FROM transactions)
"""

VALIDATE_OWNERS_SQL = """
SELECT owner_id, errors, len(errors) = 0 AS valid FROM (
  SELECT owner_id, list_filter([
    CASE WHEN code IS NULL OR length(code) < 1 THEN 'code' END,
    CASE WHEN ubo_type IS NULL OR ubo_type NOT IN ('W-9', 'W-8BEN', 'W-8BEN-E', 'W-8ECI', 'W-8EXP', 'W-8IMY') THEN 'ubo_type' END,
    CASE WHEN from_date IS NULL THEN 'from_date' END,
    CASE WHEN to_date IS NULL THEN 'to_date' END], lambda x: x IS NOT NULL) AS errors
  FROM owners)
"""

OWNER_FORM_CLASS_SQL = """
SELECT owner_id, ubo_type, CASE WHEN starts_with(ubo_type, 'W-8') THEN 'W-8' WHEN starts_with(ubo_type, 'W-9') THEN 'W-9' END AS form_class
FROM owners
"""

ACCOUNT_GROUP_STATUS_SQL = """
SELECT txn_ref, account_no, value_date, coalesce(value_date >= DATE '2025-01-01', false) AS after_flag,
       bool_and(coalesce(value_date >= DATE '2025-01-01', false)) OVER (PARTITION BY account_no) AS account_ok
FROM transactions
"""

ACCOUNT_VALUE_SETS_SQL = """
SELECT account_no, coalesce(list_sort(list_distinct(list(currency) FILTER (WHERE currency IS NOT NULL))), []) AS currencies,
       list(amount ORDER BY entry_date NULLS LAST, txn_ref, amount) AS amounts
FROM transactions GROUP BY account_no
"""

UBO_TYPE_COUNTS_SQL = """
SELECT ubo_type AS form, false AS folded, count(*) AS rows FROM owners GROUP BY ubo_type
UNION ALL
SELECT upper(ubo_type), true, count(*) FROM owners GROUP BY upper(ubo_type)
"""

# The ERROR rows of the classification, in the same SQL terms.
CLASSIFICATION_ERRORS_SQL = "SELECT * FROM (" + CLASSIFY_TRANSACTIONS_SQL + ") c WHERE trans_type = 'ERROR'"

# DuckDB statement of owner income that splits every single transaction level by level.
OWNER_INCOME_SQL = """
WITH RECURSIVE e AS (
  SELECT min(edge_id) AS edge_id, parent_code, code, arg_min(rate, edge_id) AS rate
  FROM (SELECT edge_id, CASE WHEN parent_code IS NULL OR parent_code = '' OR parent_code = code THEN 'root' ELSE parent_code END AS parent_code,
               code, coalesce(rate, 100.0) AS rate FROM account_edges)
  GROUP BY parent_code, code
), s AS (
  SELECT ['root', e.code] AS path, e.code, t.value_date, t.txn_type, t.currency,
         CAST(round_even(CAST(t.amount AS DECIMAL(24,9)), 3) AS DECIMAL(24,3)) AS share, row_number() OVER () AS txn
  FROM transactions t JOIN e ON e.parent_code = 'root' AND e.code = t.account_no
  WHERE t.amount >= 0 AND t.value_date IS NOT NULL AND t.txn_type IN ('INT', 'DIV')
  UNION ALL
  SELECT list_append(s.path, e.code), e.code, s.value_date, s.txn_type, s.currency,
         CAST(round_even(CAST(s.share AS DECIMAL(16,3)) * (CAST(CAST(e.rate AS VARCHAR) AS DECIMAL(19,16)) * CAST(0.01 AS DECIMAL(3,2))), 3) AS DECIMAL(24,3)), s.txn
  FROM s JOIN e ON e.parent_code = s.code AND NOT list_contains(s.path, e.code)
), leaves AS (
  SELECT *, row_number() OVER () AS leaf FROM s
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.parent_code = s.code AND NOT list_contains(s.path, e.code))
), owned AS (
  SELECT leaf, arg_min(o.code, o.owner_id) AS owner_code, arg_min(struct_pack(t := o.ubo_type), o.owner_id).t AS ubo_type
  FROM leaves l JOIN owners o ON o.code = l.code AND o.from_date <= l.value_date AND l.value_date <= o.to_date
  GROUP BY leaf
)
SELECT owner_code, ubo_type, txn_type, currency, CAST(sum(share) AS DECIMAL(38,3)) AS amount
FROM leaves LEFT JOIN owned USING (leaf) GROUP BY ALL
"""
