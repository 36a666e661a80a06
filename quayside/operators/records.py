"""Transactions, beneficial owners and agreement periods: validation, classification, interval joins.

Validation turns the record models into boolean columns collected into an
``errors`` array, so one pass splits valid from rejected rows.
Classification joins each transaction to its account's allocation and
withholding periods and labels it by whether its entry date falls inside
them; the date test is applied *after* the equi-join on the account, so a
transaction outside every period is still labelled rather than lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators import quality
from quayside.operators.cleanse import drop_incomplete

TRANSACTION_TYPES = ["INT", "DIV"]
# Tax forms of a beneficial owner.
OWNER_FORMS = ["W-9", "W-8BEN", "W-8BEN-E", "W-8ECI", "W-8EXP", "W-8IMY"]

ALLOC_SHEET = "UBO_ALLOC"
WITHHOLD_SHEET = "UBO_WITHOLD"


def validate_transactions(txns: DataFrame, keep_all: bool = False) -> DataFrame:
    """Transaction model: amount non-NULL and at least 0, value date present, type INT or DIV."""
    checks = [
        ("amount", F.col("amount").isNotNull() & (F.col("amount") >= 0)),
        ("value_date", F.col("value_date").isNotNull()),
        ("txn_type", F.col("txn_type").isin(*TRANSACTION_TYPES)),
    ]
    keep = txns.columns if keep_all else ["txn_ref", "account_no"]
    return quality.validate(txns, checks, keep)


def validate_owners(owners: DataFrame) -> DataFrame:
    """Owner model: code of at least one character, a known tax form, both dates present."""
    checks = [
        ("code", F.col("code").isNotNull() & (F.length("code") >= 1)),
        ("ubo_type", F.col("ubo_type").isin(*OWNER_FORMS)),
        ("from_date", F.col("from_date").isNotNull()),
        ("to_date", F.col("to_date").isNotNull()),
    ]
    return quality.validate(owners, checks, ["owner_id"])


def form_class(ubo_type: str = "ubo_type") -> F.Column:
    """W-8 or W-9 by prefix of the tax form; anything else NULL (case and spaces count)."""
    t = F.col(ubo_type)
    return F.when(t.startswith("W-8"), F.lit("W-8")).when(t.startswith("W-9"), F.lit("W-9"))


def classify(txns: DataFrame, periods: DataFrame, account: str = "account_no", date: str = "entry_date",
             within: str | None = None) -> DataFrame:
    """Label transactions CH4 (inside both periods), CH3 (inside neither) or ERROR (inside one).

    Rows with any NULL cell and periods with a NULL account or date are
    dropped first.  Each transaction meets every allocation and every
    withholding period of its account (exact text match); a missing account
    on either sheet drops the transaction, several periods multiply it.
    ``within`` names a column of both tables that must match too.
    """
    clean = drop_incomplete(txns)
    p = periods.filter(F.col("icy_no").isNotNull() & F.col("from_dt").isNotNull() & F.col("to_dt").isNotNull())
    alloc = p.filter(F.col("sheet") == ALLOC_SHEET).select(
        F.col("icy_no").alias("_a_acc"), F.col("from_dt").alias("_a_from"), F.col("to_dt").alias("_a_to"),
        (F.col(within) if within else F.lit(None)).alias("_a_in"))
    withhold = p.filter(F.col("sheet") == WITHHOLD_SHEET).select(
        F.col("icy_no").alias("_w_acc"), F.col("from_dt").alias("_w_from"), F.col("to_dt").alias("_w_to"),
        (F.col(within) if within else F.lit(None)).alias("_w_in"))
    in_alloc_book = clean[account] == alloc["_a_acc"]
    in_withhold_book = clean[account] == withhold["_w_acc"]
    if within:
        in_alloc_book &= clean[within] == alloc["_a_in"]
        in_withhold_book &= clean[within] == withhold["_w_in"]
    joined = clean.join(alloc, in_alloc_book).join(withhold, in_withhold_book)
    d = F.col(date)
    in_alloc = (F.col("_a_from") <= d) & (d <= F.col("_a_to"))
    in_withhold = (F.col("_w_from") <= d) & (d <= F.col("_w_to"))
    label = F.when(in_alloc & in_withhold, F.lit("CH4")).when(~in_alloc & ~in_withhold, F.lit("CH3")).otherwise(
        F.lit("ERROR"))
    return joined.select(*[clean[c] for c in clean.columns], label.alias("trans_type"))


#: Days in a stretch of time on which transactions and owners meet before their dates are compared.
STRETCH_DAYS = 32


def valid_owners_on(txns: DataFrame, owners: DataFrame) -> DataFrame:
    """Pairs of a transaction and an owner of its account valid on its value date (both ends included).

    An owner is listed once for each stretch of ``STRETCH_DAYS`` days that
    its period touches, within the days that transactions fall on.  So a
    transaction only meets owners valid at about its time, and the rows of a
    busy account spread over its stretches.  Owners are never broadcast: the
    size of their table doesn't tell how often they are listed.
    """
    t = txns.filter(F.col("value_date").isNotNull())
    first, last = t.agg(F.min("value_date"), F.max("value_date")).first()

    def stretch(day: Column) -> Column:
        return F.floor(F.unix_date(day) / STRETCH_DAYS)

    touched = F.sequence(stretch(F.greatest("from_date", F.lit(first))), stretch(F.least("to_date", F.lit(last))))
    o = (owners.filter(F.col("parent_code").isNotNull() & (F.col("from_date") <= F.least("to_date", F.lit(last))) & (F.col("to_date") >= F.lit(first)))
         .withColumn("_stretch", F.explode(touched)))
    cond = ((t["account_no"] == o["parent_code"]) & (stretch(t["value_date"]) == o["_stretch"])
            & (o["from_date"] <= t["value_date"]) & (t["value_date"] <= o["to_date"]))
    return t.join(o.hint("merge"), cond).select("txn_ref", "account_no", "value_date", "owner_id", "code", "ubo_type")
