"""Consecutive row numbers over a sort, without pulling the data into one task.

``row_number()`` over an unpartitioned window sends every row to a single
task.  Here the data is range-partitioned by the sort key, written once to
the shared checkpoint folder so that partitions are stable, then numbered
as ``offset of the partition + position inside it``.  Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import checkpoint_root

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be unique), scalable to any size."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
    counts = sorted((r["_part"], r["n"]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    starts = accumulate((n for _, n in counts), initial=1)
    offsets = df.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(counts, starts)], "_part bigint, _first bigint")
    local = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    return ordered.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_first") + local).drop("_mid", "_part", "_first")


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Number rows 1..n within each group: a global numbering minus each group's first number.

    The group start comes from a grouped ``min``, combined map-side, so a
    group holding a large share of the rows is still spread over many tasks.
    """
    numbered = global_row_number(df, [*[F.col(g) for g in group], *order], "_g")
    starts = numbered.groupBy(*group).agg(F.min("_g").alias("_start"))
    return (numbered.join(starts, on=list(group))
            .withColumn(out, (F.col("_g") - F.col("_start") + 1).cast("bigint")).drop("_g", "_start"))
