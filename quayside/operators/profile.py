"""Column profiles and group summaries: NULL and blank counts, value counts, value sets, group status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL_LABEL = "*total*"

# Blank in the profile sense: empty or only the space character.
SPACES_ONLY = r"^ *$"


def _profile(df: DataFrame, columns: Sequence[str], test, count_name: str) -> DataFrame:
    """One aggregate of per-column counts, unpivoted to rows in column order plus a total row."""
    counts = df.agg(*[F.count_if(test(F.col(f"`{c}`"))).alias(f"_{i}") for i, c in enumerate(columns)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(f"_{i}").alias(count_name))
        for i, c in enumerate(columns)]))
    rows = counts.select(stacked)
    total = counts.select(F.lit(len(columns)).alias("_pos"), F.lit(TOTAL_LABEL).alias("column_name"),
                          sum((F.col(f"_{i}") for i in range(len(columns))), F.lit(0)).alias(count_name))
    return rows.unionByName(total).select("column_name", F.col(count_name).cast("bigint"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL cells per column (NaN is not NULL) and in total."""
    return _profile(df, df.columns, lambda c: c.isNull(), "null_count")


def blank_profile(df: DataFrame) -> DataFrame:
    """Empty or all-space cells per string column and in total; a tab is not blank here."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return _profile(df, strings, lambda c: c.isNotNull() & c.rlike(SPACES_ONLY), "blank_count")


def value_counts(df: DataFrame, column: str, fold: bool = False) -> DataFrame:
    """Distinct values and their frequencies; with ``fold`` the values are upper-cased first."""
    v = F.upper(F.col(column)) if fold else F.col(column)
    return df.groupBy(v.alias("form")).agg(F.count(F.lit(1)).alias("rows"))


def group_collect(df: DataFrame, group: Sequence[str], set_col: str, list_col: str,
                  order: Sequence[Column]) -> DataFrame:
    """Per group: sorted distinct values of ``set_col`` and all values of ``list_col`` in ``order``.

    The list is built by sorting ``(order..., value)`` structs, so it does not
    depend on how rows arrive; NULL values are kept in the list.
    """
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(list_col).alias("_v"))
    agg = df.groupBy(*group).agg(
        F.array_sort(F.collect_set(F.col(set_col))).alias("_set"),
        F.array_sort(F.collect_list(ordered)).alias("_list"))
    return agg.select(*group, F.col("_set"), F.transform("_list", lambda s: s["_v"]).alias("_vals"))


def group_status(df: DataFrame, group: Sequence[str], flag: str, out: str) -> DataFrame:
    """Attach whether ``flag`` holds for every row of the group (NULL counts as false)."""
    return group_status_by_aggregate(df, group, flag, out)


def group_status_by_aggregate(df: DataFrame, group: Sequence[str], flag: str, out: str) -> DataFrame:
    """Same as :func:`group_status`, computed as a grouped aggregate joined back.

    The aggregate is combined map-side, so a group holding a large share of
    the rows does not end up in a single window partition.
    """
    status = df.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]).agg(
        F.bool_and(F.coalesce(F.col(flag), F.lit(False))).alias(out))
    cond = [df[g].eqNullSafe(status[f"_g{i}"]) for i, g in enumerate(group)]
    return df.join(status, on=cond, how="left").drop(*[f"_g{i}" for i in range(len(group))])
