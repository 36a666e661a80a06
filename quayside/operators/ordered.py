"""Running aggregates, row numbers and previous-row values per group, without one task per group.

``Window.partitionBy(group)`` sends every row of a group to one task, so a
group that holds a large share of the data is processed by a single core.
Here the rows are range-partitioned by ``(group, order)`` into blocks: a hot
group spans many consecutive blocks and each block is one task.  Each block
computes its running values locally.  The carry from earlier blocks comes
from one summary row per block when the blocks are stretches of the scan's
own order, or else from a table with one row per (block, group) pair, which
has at most as many rows per group as there are blocks, so its windows stay
small.  The blocks are written to the shared checkpoint folder once so that
block numbers are stable across the branches of the plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import checkpoint_root

BLOCK = "_blk"


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def ordered_blocks(df: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
                   blocks: int | None = None) -> DataFrame:
    """Rows range-partitioned by ``(group, order)`` with their block number in ``_blk``.

    ``blocks`` defaults to the session's shuffle partition count; the range
    bounds come from a sample, so blocks hold similar row counts whatever
    the group sizes are.
    """
    g, o = _cols(group), _cols(order)
    checkpoint_root(df.sparkSession)
    n = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in g + o])
    return ranged.withColumn(BLOCK, F.spark_partition_id()).checkpoint(eager=True)


def value_blocks(df: DataFrame, order: Sequence[str] | str, width: int) -> DataFrame:
    """Blocks cut by value instead of by sample: the order's leading columns plus the last one divided by ``width``.

    For series ordered by a dense whole number (a line number within a
    file), ``(file, line_no div width)`` already follows the order and
    holds at most ``width`` rows per group, so blocks need no sampling pass
    and no range shuffle: the block is computed from the row.  The rows are
    still written once to the checkpoint folder, so the branches of a scan
    read them instead of recomputing the input.  Pick ``width`` well below
    a group's length: a group of few rows per block keeps every block small,
    but a single long group cut into only a few blocks leaves few tasks.
    """
    o = _cols(order)
    checkpoint_root(df.sparkSession)
    return df.withColumn(BLOCK, F.struct(*[F.col(c) for c in o[:-1]],
                                         F.floor(F.col(o[-1]) / F.lit(width)).alias("_bucket"))).checkpoint(eager=True)


def blocks(df: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
           width: int | None = None) -> DataFrame:
    """``value_blocks`` when a block width is given for a dense whole-number order, else ``ordered_blocks``."""
    return value_blocks(df, order, width) if width else ordered_blocks(df, group, order)


def scan(blocked: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
         aggs: Mapping[str, tuple[str, Column]] | None = None, previous: Sequence[str] = (),
         prefix: str = "prev_", include_current: bool = True, contiguous: bool = False,
         tasks: int | None = None) -> DataFrame:
    """Running aggregates and previous-row values per group, in one pass over the blocks.

    ``aggs`` is ``{out: (fn, column)}`` with fn one of sum, max, min; with
    ``include_current`` false the frame ends at the previous row.  For each
    column in ``previous``, ``prefix + column`` holds the previous row's
    value in the group (NULL on the group's first row), and
    ``prefix + "exists"`` tells whether there is a previous row.  Each block
    computes its part with one window; one table with a row per (block,
    group) gives the carry from earlier blocks, joined back once.

    ``contiguous`` says the blocks came from ``ordered_blocks`` on this same
    group and order, so each block is one stretch of the ordered sequence;
    the carry then comes from one summary row per block instead.

    ``tasks`` deals the blocks to that many tasks.  Otherwise Spark merges
    small shuffle partitions by their compressed size, and since the rows of
    a series compress well, a merged task may sort far more than fits.
    """
    g, o = _cols(group), _cols(order)
    aggs = dict(aggs or {})
    end = 0 if include_current else -1
    w = Window.partitionBy(BLOCK, *g).orderBy(*o)
    frame = w.rowsBetween(Window.unboundedPreceding, end)
    fns = {"sum": F.sum, "max": F.max, "min": F.min}
    local = [fns[fn](col).over(frame).alias(f"_loc_{name}") for name, (fn, col) in aggs.items()]
    local += [F.lag(c).over(w).alias(f"_lag_{c}") for c in previous]
    if previous:
        local.append((F.row_number().over(w) == 1).alias("_first_in_block"))
    dealt = blocked
    if tasks:  # Range blocks are numbered, so that each can have a task of its own.
        numbered = dict(blocked.dtypes)[BLOCK] == "int"
        dealt = blocked.repartitionById(tasks, F.col(BLOCK)) if numbered else blocked.repartition(tasks, BLOCK, *g)
    out = dealt.select("*", *local)
    if contiguous and _fast_carry_ok(out, aggs):
        return _finish(out, g, _carry_by_block(blocked, out, g, o, aggs, previous), aggs, previous, prefix)
    per_block = [fns[fn](col).alias(f"_tot_{name}") for name, (fn, col) in aggs.items()]
    if previous:
        per_block.append(F.max_by(F.struct(*previous), F.struct(*o)).alias("_last"))
    totals = blocked.groupBy(BLOCK, *g).agg(*per_block)
    carry_w = Window.partitionBy(*g).orderBy(BLOCK)
    before = carry_w.rowsBetween(Window.unboundedPreceding, -1)
    carries = [fns[fn](F.col(f"_tot_{name}")).over(before).alias(f"_car_{name}") for name, (fn, _) in aggs.items()]
    if previous:
        carries.append(F.lag("_last").over(carry_w).alias("_carry"))
    out = out.join(totals.select(BLOCK, *g, *carries), on=[BLOCK, *g], how="left")
    return _finish(out, g, None, aggs, previous, prefix)


_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def _fast_carry_ok(out: DataFrame, aggs: Mapping[str, tuple[str, Column]]) -> bool:
    """Range blocks (integer block ids) with numeric running values can take their carry from one row per block."""
    types = dict(out.dtypes)
    if types.get(BLOCK) != "int":
        return False
    return all(fn == "sum" or types[f"_loc_{name}"].startswith(_NUMERIC) for name, (fn, _) in aggs.items())


def _combine(fn: str, a, b):
    if a is None:
        return b
    if b is None:
        return a
    return a + b if fn == "sum" else (max(a, b) if fn == "max" else min(a, b))


def _carry_by_block(blocked: DataFrame, out: DataFrame, g: list[str], o: list[str],
                    aggs: Mapping[str, tuple[str, Column]], previous: Sequence[str]) -> DataFrame:
    """Carry into each range block, from one summary row per block.

    Range blocks hold contiguous runs of the ``(group, order)`` sequence, so
    only a block's first group can continue from earlier blocks, and only
    through the chain of blocks that end with that group.  The summaries
    (first group, last group with its totals and last row) are two grouped
    aggregates over the blocked rows, one row per block, so they are
    gathered and chained on the driver, and the carries go back as a
    broadcast table with at most one row per block.
    """
    spark = blocked.sparkSession
    gkey = F.struct(*[F.col(c) for c in g])
    fns = {"sum": F.sum, "max": F.max, "min": F.min}
    per_group = blocked.groupBy(BLOCK, *g).agg(
        *[fns[fn](col).alias(n) for n, (fn, col) in aggs.items()],
        *([F.max_by(F.struct(*previous), F.struct(*o)).alias("prev")] if previous else []))
    last = F.struct(gkey.alias("g"), *[F.col(n) for n in aggs], *([F.col("prev")] if previous else []))
    summary = per_group.groupBy(BLOCK).agg(F.min(gkey).alias("first_g"), F.max_by(last, gkey).alias("last"))
    rows = sorted(summary.collect(), key=lambda r: r[BLOCK])
    carried = []
    chain_g, chain_tot, chain_prev = None, None, None
    for r in rows:
        first_g, tail = r["first_g"], r["last"]
        carry_in = None
        if chain_g is not None and first_g == chain_g:
            carry_in = chain_tot
            carried.append((r[BLOCK], *first_g, *[chain_tot[n] for n in aggs], *([chain_prev] if previous else [])))
        block_tot = {n: tail[n] for n in aggs}
        if carry_in is not None and tail["g"] == first_g:
            chain_tot = {n: _combine(aggs[n][0], carry_in[n], block_tot[n]) for n in aggs}
        else:
            chain_tot = block_tot
        chain_g, chain_prev = tail["g"], (tail["prev"] if previous else None)
    types = dict((f.name, f.dataType) for f in out.schema.fields)
    fields = [T.StructField(BLOCK, T.IntegerType())] + [T.StructField(c, types[c]) for c in g]
    fields += [T.StructField(f"_car_{n}", types[f"_loc_{n}"]) for n in aggs]
    if previous:
        fields.append(T.StructField("_carry", T.StructType([T.StructField(c, types[c]) for c in previous])))
    return spark.createDataFrame(carried, T.StructType(fields))


def _finish(out: DataFrame, g: list[str], carries: DataFrame | None, aggs: Mapping[str, tuple[str, Column]],
            previous: Sequence[str], prefix: str) -> DataFrame:
    if carries is not None:
        c = carries.alias("_c")
        cond = out[BLOCK] == c[BLOCK]
        for k in g:
            cond = cond & out[k].eqNullSafe(c[k])
        out = out.join(F.broadcast(c), cond, "left").select(
            out["*"], *[c[f"_car_{n}"] for n in aggs], *([c["_carry"]] if previous else []))
    for name, (fn, _) in aggs.items():
        loc, car = F.col(f"_loc_{name}"), F.col(f"_car_{name}")
        if fn == "sum":
            value = F.when(loc.isNull() & car.isNull(), F.lit(None)).otherwise(
                F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0)))
        else:
            value = (F.greatest if fn == "max" else F.least)(loc, car)
        out = out.withColumn(name, value).drop(f"_loc_{name}", f"_car_{name}")
    if previous:
        first = F.col("_first_in_block")
        for c in previous:
            out = out.withColumn(prefix + c, F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")))
        out = out.withColumn(prefix + "exists", ~first | F.col("_carry").isNotNull()).drop(
            "_first_in_block", "_carry", *[f"_lag_{c}" for c in previous])
    return out


def running(blocked: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
            aggs: Mapping[str, tuple[str, Column]], include_current: bool = True,
            contiguous: bool = False, tasks: int | None = None) -> DataFrame:
    """Add running aggregates over each group in order: ``{out: (fn, column)}``, fn one of sum, max, min.

    With ``include_current`` false the current row is left out (the frame
    ends at the previous row), and a group's first row gets NULL.
    """
    return scan(blocked, group, order, aggs=aggs, include_current=include_current, contiguous=contiguous, tasks=tasks)


def row_numbers(blocked: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
                out: str = "row_number", contiguous: bool = False, tasks: int | None = None) -> DataFrame:
    """Number each group's rows from 1 in order."""
    return running(blocked, group, order, {out: ("sum", F.lit(1).cast("bigint"))}, contiguous=contiguous, tasks=tasks)


def previous_values(blocked: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
                    columns: Sequence[str], prefix: str = "prev_", contiguous: bool = False) -> DataFrame:
    """Add ``prefix + column`` holding the previous row's value in the group (NULL on the first row).

    ``prefix + "exists"`` tells whether there is a previous row, so a NULL
    value and a missing row can be told apart.
    """
    return scan(blocked, group, order, previous=columns, prefix=prefix, contiguous=contiguous)
