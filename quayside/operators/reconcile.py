"""Reconciliation: keyed side-by-side comparison, orphans, rescue join, tolerance (band) join.

Both sides are renamed with ``_left`` / ``_right`` suffixes *before* the
join, so comparing a table with itself is unambiguous and the result is one
projection over one join.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOIN_TYPES = {"inner", "left", "right", "full", "full_outer", "outer", "left_outer", "right_outer"}

# Sequence numbers inside a holder name: "_12_" in the middle or "_12" at the end.
SEQUENCE_NUMBER = r"_[0-9]*_|_[0-9]*$"
SEQUENCE_MASK = "_#"

_TOLERANT = (T.DoubleType, T.FloatType, T.DecimalType)


def schema_diff(left: DataFrame, right: DataFrame) -> list[tuple[str, str, int, bool | None]]:
    """Columns sorted into common, left-only and right-only: (name, group, position, same_type)."""
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rows = []
    for i, f in enumerate(left.schema.fields, start=1):
        if f.name in rtypes:
            rows.append((f.name, "common", i, f.dataType == rtypes[f.name]))
        else:
            rows.append((f.name, "left_only", i, None))
    for i, f in enumerate(right.schema.fields, start=1):
        if f.name not in ltypes:
            rows.append((f.name, "right_only", i, None))
    return rows


def suffixed(df: DataFrame, suffix: str) -> DataFrame:
    """Rename every column with a suffix."""
    return df.select(*[F.col(f"`{c}`").alias(f"{c}{suffix}") for c in df.columns])


def _same(left: Column, right: Column, dtype: T.DataType, tolerance: float) -> Column:
    """Cell verdict: equal, or within ``tolerance`` (strictly) for floating and decimal values.

    NULL when either side is NULL; two NaNs are equal.
    """
    if isinstance(dtype, _TOLERANT):
        exact = isinstance(dtype, T.DecimalType)
        close = F.abs(left - right) < F.lit(Decimal(str(tolerance)) if exact else tolerance)
        return F.when(left.isNull() | right.isNull(), F.lit(None).cast("boolean")).otherwise((left == right) | close)
    return left == right


def compare_tables(left: DataFrame, right: DataFrame, keys_left: Sequence[str], keys_right: Sequence[str] | None = None,
                   tolerance: float = 0.0, exclude: Sequence[str] = (), how: str = "full",
                   key_tolerance: float | None = None) -> DataFrame:
    """Keyed comparison with a verdict per common column and a row verdict ``PASS``.

    Output: ``PASS``; then ``c_left, c_right, c_same`` for each common column
    in left order; then left-only columns with ``_left`` and right-only with
    ``_right``.  ``PASS`` is the three-valued AND of the verdicts.  Excluded
    columns always pass.  Keys match by equality; floating and decimal keys may match
    within ``key_tolerance`` (inclusive) through an equi-join on buckets.
    """
    keys_right = list(keys_right or keys_left)
    if len(keys_left) != len(keys_right):
        raise ValueError("left and right key lists differ in length")
    if how not in JOIN_TYPES:
        raise ValueError(f"join type {how!r} is not supported; use inner, left, right or full")
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    common = [f for f in left.schema.fields if f.name in rtypes]
    left_only = [f.name for f in left.schema.fields if f.name not in rtypes]
    right_only = [f.name for f in right.schema.fields if f.name not in {x.name for x in left.schema.fields}]
    lsuf, rsuf = suffixed(left, "_left"), suffixed(right, "_right")
    conds, near = [], None
    for kl, kr in zip(keys_left, keys_right):
        lk, rk = F.col(f"{kl}_left"), F.col(f"{kr}_right")
        if key_tolerance is not None and isinstance(left.schema[kl].dataType, _TOLERANT):
            width = Decimal(str(key_tolerance)) + Decimal("0.000001")
            exact = isinstance(left.schema[kl].dataType, T.DecimalType)
            conds.append(F.abs(lk - rk) <= F.lit(width if exact else float(width)))
            near = near or (lk, rk, float(width))
        else:
            conds.append(lk == rk)
    joined = _near_join(lsuf, rsuf, conds, *near, how) if near else lsuf.join(rsuf, on=conds, how=how)
    verdicts, cols = [], []
    for f in common:
        lc, rc = F.col(f"`{f.name}_left`"), F.col(f"`{f.name}_right`")
        same = F.lit(True) if f.name in exclude else _same(lc, rc, f.dataType, tolerance)
        verdicts.append(same)
        cols += [lc, rc, same.alias(f"{f.name}_same")]
    row_pass = F.lit(True)
    for v in verdicts:
        row_pass = row_pass & v
    cols += [F.col(f"`{c}_left`") for c in left_only] + [F.col(f"`{c}_right`") for c in right_only]
    return joined.select(row_pass.alias("PASS"), *cols)


def _bucket(value: Column, width: float) -> Column:
    """Bucket twice as wide as the tolerance, so that values within it lie in the same or in neighbouring ones."""
    return F.floor(value.cast("double") / F.lit(2 * width)).cast("double")


def _buckets_around(value: Column, width: float) -> Column:
    own = _bucket(value, width)
    return F.array_distinct(F.array(own - 1.0, own, own + 1.0))


def _near_join(left: DataFrame, right: DataFrame, conds: list[Column], lk: Column, rk: Column, width: float,
               how: str) -> DataFrame:
    """Join on ``conds``, of which one allows ``lk`` and ``rk`` to differ by ``width``, as equi-joins on buckets.

    Rows without a partner come from an anti-join of each side that ``how`` keeps.
    """
    matches = [F.col("_bucket_l") == F.col("_bucket_r"), *conds]
    lb, rb = left.withColumn("_bucket_l", _bucket(lk, width)), right.withColumn("_bucket_r", _bucket(rk, width))
    spread = right.withColumn("_bucket_r", F.explode(_buckets_around(rk, width)))
    joined = lb.join(spread, matches).drop("_bucket_l", "_bucket_r")
    if how in ("left", "left_outer", "full", "full_outer", "outer"):
        alone = lb.join(spread, matches, "left_anti").drop("_bucket_l")
        joined = joined.unionByName(alone, allowMissingColumns=True)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        around = left.withColumn("_bucket_l", F.explode(_buckets_around(lk, width)))
        alone = rb.join(around, matches, "left_anti").drop("_bucket_r")
        joined = joined.unionByName(alone, allowMissingColumns=True)
    return joined


def _as_text(value: Column, dtype: T.DataType) -> Column:
    """A cell as text: floating values with six decimals and timestamps with microseconds, both always in full."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(value.isNotNull(), F.format_string("%.6f", value.cast("double")))
    text = value.cast("string")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")
    return text


def compared_cells(compared: DataFrame, fields: Sequence[T.StructField], key: str) -> DataFrame:
    """A comparison as one row per key and common column: both values as text, and the column's verdict."""
    cells = [F.struct(F.lit(f.name).alias("column_name"), _as_text(F.col(f"`{f.name}_left`"), f.dataType).alias("left_value"),
                      _as_text(F.col(f"`{f.name}_right`"), f.dataType).alias("right_value"),
                      F.col(f"`{f.name}_same`").alias("passed")) for f in fields]
    return compared.select(F.coalesce(f"{key}_left", f"{key}_right").alias(key), F.inline(F.array(*cells)))


def compare_summary(compared: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Counts of all, passing, failing and orphaned rows of a comparison, in one aggregate."""
    p = F.col("PASS")
    return compared.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(p).alias("passing"),
        F.count_if(~p).alias("failing"),
        F.count_if(p.isNull()).alias("orphans"),
        F.count_if(F.col(right_key).isNull()).alias("left_only"),
        F.count_if(F.col(left_key).isNull()).alias("right_only"),
    )


def orphans(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys present on one side only, with the side; one full outer join of the two key sets."""
    lk = left.select(F.col(key).alias("_k")).distinct().withColumn("_l", F.lit(True))
    rk = right.select(F.col(key).alias("_k")).distinct().withColumn("_r", F.lit(True))
    both = lk.join(rk, on="_k", how="full")
    return both.filter(F.col("_l").isNull() | F.col("_r").isNull()).select(
        F.when(F.col("_r").isNull(), F.lit("left")).otherwise(F.lit("right")).alias("side"),
        F.col("_k").alias(key))


def mask_sequence_numbers(name: Column) -> Column:
    """Replace sequence numbers inside a name with a fixed token."""
    return F.regexp_replace(name, SEQUENCE_NUMBER, SEQUENCE_MASK)


def rescue_join(left: DataFrame, right: DataFrame, name: str, uid: str) -> DataFrame:
    """Exact match on name, then a second pass for the misses on masked name plus uid.

    Output ``name_left, uid_left, name_right, uid_right, pass``; rows still
    unmatched after the second pass appear with the other side NULL and a
    NULL pass.  Names are returned as given, never masked.
    """
    lt = left.select(F.col(name).alias("name_left"), F.col(uid).alias("uid_left")).distinct()
    rt = right.select(F.col(name).alias("name_right"), F.col(uid).alias("uid_right")).distinct()
    first = lt.join(rt, F.col("name_left") == F.col("name_right"), "inner").withColumn("pass", F.lit(1))
    l_miss = lt.join(rt.select("name_right").distinct(), F.col("name_left") == F.col("name_right"), "left_anti")
    r_miss = rt.join(lt.select("name_left").distinct(), F.col("name_right") == F.col("name_left"), "left_anti")
    l_m = l_miss.withColumn("_mask_l", mask_sequence_numbers(F.col("name_left")))
    r_m = r_miss.withColumn("_mask_r", mask_sequence_numbers(F.col("name_right")))
    on2 = (F.col("_mask_l") == F.col("_mask_r")) & (F.col("uid_left") == F.col("uid_right"))
    second = l_m.join(r_m, on2, "inner").drop("_mask_l", "_mask_r").withColumn("pass", F.lit(2))
    l_left = l_m.join(r_m, on2, "left_anti").drop("_mask_l").withColumn(
        "name_right", F.lit(None).cast("string")).withColumn("uid_right", F.lit(None).cast("string"))
    r_left = r_m.join(l_m, on2, "left_anti").drop("_mask_r").withColumn(
        "name_left", F.lit(None).cast("string")).withColumn("uid_left", F.lit(None).cast("string"))
    cols = ["name_left", "uid_left", "name_right", "uid_right", "pass"]
    none = F.lit(None).cast("int").alias("pass")
    return (first.select(*cols).unionByName(second.select(*cols))
            .unionByName(l_left.select(*cols[:4], none)).unionByName(r_left.select(*cols[:4], none)))


def band_join(left: DataFrame, right: DataFrame, key: str, value_left: str, value_right: str,
              tolerance: float) -> DataFrame:
    """Inner band join: equal ``key`` and ``|value_left - value_right| <= tolerance``.

    Values are bucketed by twice the band width; each right row is copied into its
    bucket and both neighbours, the sides are equi-joined on (key, bucket)
    and the exact test is applied.  No nested-loop join, and only
    near-neighbours are ever paired.  NULL, NaN and infinite values never match.
    """
    width = float(tolerance) if tolerance > 0 else 1.0

    def finite(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))

    lb = left.filter(finite(value_left) & F.col(key).isNotNull()).withColumn("_bucket", _bucket(F.col(value_left), width))
    rb = (right.filter(finite(value_right) & F.col(f"{key}_r").isNotNull())
          .withColumn("_bucket", F.explode(_buckets_around(F.col(value_right), width))))
    cond = ((F.col(key) == F.col(f"{key}_r")) & (lb["_bucket"] == rb["_bucket"])
            & (F.abs(F.col(value_left) - F.col(value_right)) <= F.lit(tolerance)))
    return lb.join(rb, cond, "inner").drop("_bucket")


def one_edit_pairs(values: DataFrame, col: str) -> DataFrame:
    """Unordered pairs of distinct equal-length strings that differ in exactly one position.

    Each string is exploded into one masked key per position; strings that
    share a masked key differ only at that position, so one equi-join finds
    every pair exactly once without comparing all pairs.
    """
    distinct = values.select(F.col(col).alias("s")).filter(F.col("s").isNotNull()).distinct()
    keyed = (distinct.filter(F.length("s") > 0)
             .select("s", F.explode(F.sequence(F.lit(1), F.length("s"))).alias("position"))
             .select("s", "position",
                     F.expr("concat(substring(s, 1, position - 1), '\\u0000', substring(s, position + 1))").alias("_key"),
                     F.length("s").alias("_len")))
    a = keyed.select(F.col("s").alias("isin_a"), "position", "_key", "_len")
    b = keyed.select(F.col("s").alias("isin_b"), F.col("position").alias("_pb"), F.col("_key").alias("_kb"),
                     F.col("_len").alias("_lb"))
    pairs = a.join(b, (F.col("_key") == F.col("_kb")) & (F.col("_len") == F.col("_lb"))
                   & (F.col("position") == F.col("_pb")) & (F.col("isin_a") < F.col("isin_b")))
    return pairs.select("isin_a", "isin_b", F.col("position").cast("int"))
