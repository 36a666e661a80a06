"""Income of beneficial owners: transactions split down account trees to the owners valid on their value dates.

Each transaction is rounded at every level by itself, so totals can't be split
in its place.  But equal amounts of one account split alike.  They are counted
first, and value dates are replaced by the last day on which any owner of the
account changed.  What is left is split once and multiplied by its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.hierarchy import AMOUNT, OUT_AMOUNT, leaves, split_amount


def owner_shares(txns: DataFrame, nodes: DataFrame, owners: DataFrame) -> DataFrame:
    """Total share of each owner: ``owner_code, ubo_type, txn_type, currency, amount``.

    ``txns`` are the transactions to split (``account_no, value_date, amount,
    txn_type, currency``), ``nodes`` the account trees.  Transactions of
    accounts that are no top node take no part.  A leaf's share goes to the
    owner of the leaf's code whose period holds the value date, the one with
    the lowest ``owner_id`` if there are several, and else to a row without
    owner.  A period without one of its dates holds no day.
    """
    periods = (owners.where("code IS NOT NULL AND from_date <= to_date").groupBy("code")
               .agg(F.array_sort(F.collect_set(F.struct("owner_id", "from_date", "to_date", "ubo_type"))).alias("periods")))
    ends = leaves(nodes).select(F.element_at("path", 2).alias("account_no"), "code", F.slice("rates", 2, F.size("rates")).alias("rates"))
    ends = ends.join(periods, "code", "left").withColumn("periods", F.coalesce("periods", F.array())).checkpoint(eager=True)
    changes = (ends.select("account_no", F.explode_outer("periods").alias("p"))
               .select("account_no", F.explode(F.array("p.from_date", F.date_add("p.to_date", 1))).alias("day"))
               .groupBy("account_no").agg(F.collect_set("day").alias("changes")))
    since = F.array_max(F.filter("changes", lambda day: day <= F.col("value_date")))
    equal = (txns.select("account_no", "value_date", "txn_type", "currency", F.bround(F.col("amount").cast("decimal(32,12)"), 3).cast(AMOUNT).alias("amount"))
             .groupBy("account_no", "value_date", "txn_type", "currency", "amount").agg(F.count(F.lit(1)).alias("n"))
             .join(changes, "account_no").groupBy("account_no", since.alias("since"), "txn_type", "currency", "amount").agg(F.sum("n").alias("n")))
    valid = F.filter("periods", lambda p: (p["from_date"] <= F.col("since")) & (F.col("since") <= p["to_date"]))
    shares = equal.join(ends, "account_no").select(
        "code", F.try_element_at(valid, F.lit(1)).alias("owner"), "txn_type", "currency",
        (split_amount(F.col("amount"), F.col("rates")) * F.col("n").cast("decimal(13,0)")).alias("share"))
    return (shares.groupBy(F.when(F.col("owner").isNotNull(), F.col("code")).alias("owner_code"), F.col("owner.ubo_type").alias("ubo_type"), "txn_type", "currency")
            .agg(F.sum("share").cast(OUT_AMOUNT).alias("amount")))
