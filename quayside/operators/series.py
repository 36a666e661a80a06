"""Ordered computations over keyed series: runs, balance points, segments, inversions, ranks.

Each operator takes a long table of ``(group..., order..., value)`` rows and
works per group with grouped aggregates or the block-wise ordered scans of
``quayside.operators.ordered``, so a series is never gathered into one
Python object and a group holding most of the rows is still spread over
many tasks.  Order columns must make the order within a group unique.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators import ordered


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def rising_run_length(df: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
                      value: str, out: str = "run_length", block_width: int | None = None) -> DataFrame:
    """Length of the non-decreasing run of ``value`` ending at each row.

    A row starts a new run when it is its group's first or its value is below
    the previous one; the run length is the row's place within its run.
    """
    g, o = _cols(group), _cols(order)
    blk = ordered.BLOCK
    blocked = ordered.blocks(df, g, o, block_width)
    w = Window.partitionBy(blk, *g).orderBy(*o)
    v, lag = F.col(value), F.lag(value).over(w)
    # Within a block: local position, whether a row after the block's first starts a run, last such start.
    local = (blocked.withColumn("_lp", F.row_number().over(w))
             .withColumn("_ls", F.coalesce((F.col("_lp") > 1) & (lag.isNull() | (v < lag)), F.lit(False))))
    local = local.withColumn("_lmax", F.max(F.when(F.col("_ls"), F.col("_lp"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    per_block = local.groupBy(blk, *g).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(v, F.struct(*o)).alias("_first_v"),
        F.max_by(v, F.struct(*o)).alias("_last_v"), F.max(F.when(F.col("_ls"), F.col("_lp"))).alias("_last_ls"))
    # Across blocks of a group: rows before the block, and whether the block's first row starts a run.
    cw = Window.partitionBy(*g).orderBy(blk)
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(
        blk, *g, "_last_ls", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_cn"),
        ((F.row_number().over(cw) == 1) | F.lag("_last_v").over(cw).isNull()
         | F.coalesce(F.col("_first_v") < F.lag("_last_v").over(cw), F.lit(False))).alias("_fs"))
    carried = carried.withColumn(
        "_block_start", F.col("_cn") + F.coalesce(F.col("_last_ls"), F.when(F.col("_fs"), F.lit(1))))
    carried = carried.withColumn("_carry_start", F.max("_block_start").over(before))
    joined = local.join(carried.select(blk, *g, "_cn", "_fs", "_carry_start"), on=[blk, *g])
    start = (F.when(F.col("_lmax").isNotNull(), F.col("_cn") + F.col("_lmax"))
             .when(F.col("_fs"), F.col("_cn") + 1).otherwise(F.col("_carry_start")))
    return (joined.withColumn(out, (F.col("_cn") + F.col("_lp") - start + 1).cast("bigint"))
            .drop("_lp", "_ls", "_lmax", "_cn", "_fs", "_carry_start", blk))


def balance_points(df: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
                   flow: str, block_width: int | None = None) -> DataFrame:
    """First 0-based position whose earlier flow equals its later flow, and how many positions balance.

    The row itself is on neither side.  Groups without a balancing position
    report ``-1`` and a count of 0.
    """
    g, o = _cols(group), _cols(order)
    blocked = ordered.blocks(df.select(*g, *o, F.col(flow).alias("_f")), g, o, block_width)
    scanned = ordered.running(blocked, g, o, {"_upto": ("sum", F.col("_f")),
                                              "_n": ("sum", F.lit(1).cast("bigint"))}, contiguous=True)
    totals = scanned.groupBy(*g).agg(F.coalesce(F.sum("_f"), F.lit(0)).alias("_total"))
    marked = scanned.join(totals, on=g).select(
        *g, (F.col("_n") - 1).alias("_pos"), F.col("_total"), F.col("_f"),
        (F.coalesce(F.col("_upto"), F.lit(0)) - F.coalesce(F.col("_f"), F.lit(0))).alias("_before"))
    balanced = F.col("_before") == (F.col("_total") - F.col("_before") - F.col("_f"))
    return marked.groupBy(*g).agg(
        F.coalesce(F.min(F.when(balanced, F.col("_pos"))), F.lit(-1).cast("bigint")).alias("first_position"),
        F.count_if(balanced).alias("balance_count"),
    )


def widest_segment(df: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
                   value: str, parts: int = 4, block_width: int | None = None) -> DataFrame:
    """Which of ``parts`` equal consecutive parts of each series has the widest value range.

    With ``n`` rows a part holds ``floor(n / parts)`` rows and the remainder
    at the end is ignored (unlike ``ntile``); ties go to the lowest part.
    Groups shorter than ``parts`` give no row.
    """
    g, o = _cols(group), _cols(order)
    blocked = ordered.blocks(df.select(*g, *o, F.col(value).alias("_v")), g, o, block_width)
    numbered = ordered.row_numbers(blocked, g, o, "_pos", contiguous=True)
    sizes = numbered.groupBy(*g).agg(F.floor(F.count(F.lit(1)) / parts).alias("_m"))
    numbered = numbered.join(sizes, on=g)
    in_parts = numbered.filter((F.col("_m") > 0) & (F.col("_pos") <= F.col("_m") * parts))
    seg = in_parts.withColumn("segment", F.ceil(F.col("_pos") / F.col("_m")).cast("int"))
    ranges = seg.groupBy(*g, "segment").agg((F.max("_v") - F.min("_v")).alias("price_range"))
    best = ranges.groupBy(*g).agg(F.max(F.struct(F.col("price_range"), (-F.col("segment")).alias("neg"))).alias("b"))
    return best.select(*g, (-F.col("b.neg")).cast("int").alias("segment"), F.col("b.price_range").alias("price_range"))


def first_unique(df: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
                 value: str, out: str = "first_unique", missing: int = -1) -> DataFrame:
    """The earliest value that occurs exactly once in each group, else ``missing``.

    Two grouped aggregates and no window: counts per value are combined
    map-side, so a hot group does not land in one task.
    """
    g, o = _cols(group), _cols(order)
    rows = df.filter(F.col(value).isNotNull())
    per_value = rows.groupBy(*g, value).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*o)).alias("_first"))
    uniques = per_value.groupBy(*g).agg(
        F.min(F.when(F.col("_n") == 1, F.struct(F.col("_first"), F.col(value)))).alias("_u"))
    return uniques.select(*g, F.coalesce(F.col("_u")[value], F.lit(missing)).cast("bigint").alias(out))


def majority_value(df: DataFrame, group: Sequence[str] | str, value: str,
                   candidates: Sequence[str], out: str = "majority") -> DataFrame:
    """The candidate value held by more than half of each group's rows, else NULL; with the row count."""
    g = _cols(group)
    aggs = [F.count(F.lit(1)).alias("orders")] + [
        F.count_if(F.col(value) == c).alias(f"_c{i}") for i, c in enumerate(candidates)]
    counted = df.groupBy(*g).agg(*aggs)
    pick: Column = F.lit(None).cast("string")
    for i, c in reversed(list(enumerate(candidates))):
        pick = F.when(F.col(f"_c{i}") * 2 > F.col("orders"), F.lit(c)).otherwise(pick)
    return counted.select(*g, "orders", pick.alias(out))


#: Rows of a series that one task compares with each other when it counts inversions.
STRETCH_ROWS = 1 << 17
#: About so many rows of a series are sorted by one task, whatever the number of rows.
TASK_ROWS = 1 << 18


def order_inversions(df: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
                     value: str, cap: int = 1_000_000_000, jump: int = 2,
                     block_width: int | None = None) -> DataFrame:
    """Pairs out of order and rows that jumped ahead, per group.

    ``inversions`` counts pairs ``i < j`` (by order) with ``value_i > value_j``;
    above ``cap`` it reports -1.  NULL values make no pairs.

    ``far_ahead`` counts rows whose place in ``(value, order)`` order is more
    than ``jump`` places later than their actual place.

    Each row gets its place in the series and its place by value.  Both are
    cut into stretches of ``STRETCH_ROWS``.  Pairs that share a stretch by
    value or by place are counted inside it by merging; all others follow
    from the number of rows in each combination of stretches.
    """
    g, o = _cols(group), _cols(order)
    stored = ordered.blocks(df.select(*g, *o, F.col(value).alias("_v")), g, o, block_width)
    tasks = 1 + stored.count() // TASK_ROWS
    # By value first: dealing rows out by value reads them twice, and so reads stored rows instead of sorting them twice.
    by_value = ["_vnull", "_v", *o]
    valued = stored.withColumn("_vnull", F.col("_v").isNull()).withColumnRenamed(ordered.BLOCK, "_place_blk")
    valued = ordered.row_numbers(ordered.ordered_blocks(valued, g, by_value, tasks), g, by_value, "_srt", contiguous=True, tasks=tasks)
    in_order = valued.select(*g, *o, "_vnull", "_srt", F.col("_place_blk").alias(ordered.BLOCK))
    places = (ordered.row_numbers(in_order, g, [*o, "_srt"], "_act", contiguous=True, tasks=tasks)
              .select(*g, "_vnull", "_act", "_srt").checkpoint(eager=True))
    lines = places.groupBy(*g).agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_srt") - F.col("_act") > jump).alias("far_ahead"))
    known = places.where("not _vnull").select(*g, "_act", "_srt", *[F.floor((F.col(c) - 1) / STRETCH_ROWS).alias(f"{c}_part") for c in ("_act", "_srt")])
    keys = [f"{name} {kind}" for name, kind in df.select(*g).dtypes]

    def inside(part: str, line: str, key: str) -> DataFrame:
        return known.select(*g, part, line, F.col(key).alias("_key")).repartition(tasks, *g, part).groupBy(*g, part).applyInArrow(
            _inversions_inside(g, line), ", ".join([*keys, "_inv bigint"]))

    pairs = (inside("_srt_part", "_srt", "_act").unionByName(inside("_act_part", "_act", "_srt_part"))
             .unionByName(_inversions_between(known, g)).groupBy(*g).agg(F.sum(F.col("_inv").cast("decimal(38,0)")).alias("_inv")))
    inv = F.coalesce(F.col("_inv"), F.lit(0))
    same = [lines[c].eqNullSafe(pairs[c]) for c in g]
    return lines.join(pairs, reduce(and_, same), "left").select(
        *[lines[c] for c in g], "lines", F.when(inv > cap, F.lit(-1)).otherwise(inv).cast("bigint").alias("inversions"), "far_ahead")


def _inversions_inside(group: list[str], line: str) -> Callable:
    """Counts the inversions of ``_key`` in the order of ``line``; equal keys are none."""

    def count(rows: pa.Table) -> pa.Table:
        keys = rows["_key"].to_numpy()[np.argsort(rows[line].to_numpy())]
        return rows.select(group).slice(0, 1).append_column("_inv", pa.array([count_inversions(keys)], pa.int64()))

    return count


def count_inversions(values: np.ndarray) -> int:
    """Pairs of a later value that is smaller, by merging sorted runs of doubling length."""
    _, ranks = np.unique(values, return_inverse=True)
    runs = np.full(1 << max(len(values) - 1, 1).bit_length(), len(values))
    runs[:len(values)] = ranks
    total, width = 0, 1
    while width < len(runs):
        halves = runs.reshape(-1, 2, width)
        # A number per pair of runs keeps all left halves in one ascending sequence.
        apart = np.arange(len(halves))[:, None] * (len(values) + 1)
        left, right = (halves[:, 0] + apart).ravel(), (halves[:, 1] + apart).ravel()
        upto = np.repeat(np.arange(1, len(halves) + 1) * width, width)
        total += int((upto - np.searchsorted(left, right, "right")).sum())
        width *= 2
        runs = np.sort(runs.reshape(-1, width), axis=1, kind="stable").ravel()
    return total


def _inversions_between(known: DataFrame, g: list[str]) -> DataFrame:
    """Inversions between rows that share no stretch, from the table of rows per pair of stretches."""
    cells = known.groupBy(*g, "_act_part", "_srt_part").agg(F.count(F.lit(1)).alias("_n"))
    width = cells.groupBy(*g, "_act_part").agg(F.collect_list(F.struct("_srt_part", "_n")).alias("_cells"))
    last = known.groupBy(*g).agg(F.max("_srt_part").alias("_last")).withColumnsRenamed({c: f"_{c}_" for c in g})
    grid = width.join(last, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}_")) for c in g])).select(
        *g, "_act_part", F.posexplode(F.transform(F.sequence(F.lit(0).cast("bigint"), "_last"), lambda part: F.coalesce(
            F.element_at(F.map_from_entries("_cells"), part), F.lit(0)))).alias("_srt_part", "_n"))
    before = Window.partitionBy(*g, "_srt_part").orderBy("_act_part").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy(*g, "_act_part").orderBy(F.desc("_srt_part")).rowsBetween(Window.unboundedPreceding, -1)
    return (grid.withColumn("_before", F.sum("_n").over(before)).withColumn("_above", F.sum("_before").over(above))
            .groupBy(*g).agg(F.coalesce(F.sum(F.col("_n") * F.col("_above")), F.lit(0)).alias("_inv")))


def dense_rank_against_board(board: DataFrame, probes: DataFrame, key: Sequence[str] | str,
                             value: str, out: str = "rank") -> DataFrame:
    """Rank each probe as 1 + the number of distinct board values above it, per key.

    The board's distinct values are matched to probes with a running count
    over the union of board and probe rows (values must be numeric), so no
    probe is compared with every board value and a hot key spans many tasks.
    """
    k = _cols(key)
    board_marks = (board.select(*k, F.col(value).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
                   .withColumn("_is_board", F.lit(1)))
    probe_marks = probes.withColumn("_v", F.col(value)).withColumn("_is_board", F.lit(0))
    both = (probe_marks.unionByName(board_marks, allowMissingColumns=True)
            .withColumn("_vnull", F.col("_v").isNull()).withColumn("_neg", -F.col("_v")))
    # Board values strictly above a probe: values descending (NULL last), probes before board rows on ties.
    order = ["_vnull", "_neg", "_is_board"]
    counted = ordered.running(ordered.ordered_blocks(both, k, order), k, order,
                              {"_above": ("sum", F.col("_is_board"))}, contiguous=True)
    return (counted.filter(F.col("_is_board") == 0)
            .withColumn(out, (F.coalesce(F.col("_above"), F.lit(0)) + 1).cast("bigint"))
            .drop("_v", "_is_board", "_vnull", "_neg", "_above", ordered.BLOCK))


def drop_repeats(df: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str,
                 compare: Sequence[str]) -> DataFrame:
    """Drop rows whose ``compare`` columns equal (NULL-safe) those of the previous row of the group."""
    g, o = _cols(group), _cols(order)
    blocked = ordered.ordered_blocks(df, g, o)
    with_prev = ordered.previous_values(blocked, g, o, list(compare), prefix="_p_", contiguous=True)
    same: Column = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    keep = ~F.col("_p_exists") | ~same
    return with_prev.filter(keep).drop(*[f"_p_{c}" for c in compare], "_p_exists", ordered.BLOCK)


def timeline(df: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str, ts: str,
             seq: str = "seq", gap: str = "gap_seconds") -> DataFrame:
    """Number each group's rows from 1 and give the seconds since the previous row (0 for the first)."""
    g, o = _cols(group), _cols(order)
    blocked = ordered.ordered_blocks(df.withColumn("_us", F.unix_micros(F.col(ts).cast("timestamp"))), g, o)
    numbered = ordered.scan(blocked, g, o, aggs={seq: ("sum", F.lit(1).cast("bigint"))}, previous=["_us"],
                            prefix="_p_", contiguous=True)
    return (numbered.withColumn(gap, F.coalesce((F.col("_us") - F.col("_p__us")) / 1_000_000.0, F.lit(0.0)))
            .drop("_us", "_p__us", "_p_exists", ordered.BLOCK))


def successor_pairs(df: DataFrame, group: Sequence[str] | str, order: Sequence[str] | str, value: str,
                    start: str = "^", end: str = "$") -> DataFrame:
    """Distinct 'is followed by' pairs with start and end markers, and how many groups produce each."""
    g, o = _cols(group), _cols(order)
    blocked = ordered.ordered_blocks(df.select(*g, *o, value), g, o)
    with_prev = ordered.previous_values(blocked, g, o, [value], prefix="_p_", contiguous=True)
    steps = with_prev.select(*g, F.coalesce(F.col(f"_p_{value}"), F.lit(start)).alias("a"), F.col(value).alias("b"))
    lasts = df.groupBy(*g).agg(F.max_by(F.col(value), F.struct(*o)).alias("a")).select(*g, "a", F.lit(end).alias("b"))
    pairs = steps.unionByName(lasts)
    return pairs.groupBy(F.col("a").alias("topic_a"), F.col("b").alias("topic_b")).agg(
        F.count_distinct(*[F.col(c) for c in g]).alias("senders"))


def top_k(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    Each group is first cut to its top ``k`` within hash buckets of its rows
    (a hot group spreads over every bucket), then the survivors, at most
    ``k`` per bucket, are ranked per group.  The result is exact.
    """
    g = _cols(group)
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)))
    local = Window.partitionBy(*g, "_bucket").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k).drop("_r", "_bucket")
    w = Window.partitionBy(*g).orderBy(*order)
    return survivors.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
