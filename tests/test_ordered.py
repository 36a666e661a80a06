import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.operators import ordered, series
from quayside.plans import stream_jobs


def _rows():
    # made-up series for the test: one hot group holding most rows, small groups, NULL values
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 10 else f"g{i % 7}"
        v = None if rnd.random() < 0.05 else rnd.randint(-50, 50)
        rows.append((g, i, v))
    return rows


def _brute(rows):
    out = {}
    by_group = {}
    for g, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_group.setdefault(g, []).append((o, v))
    for g, items in by_group.items():
        total, best, prev, seen = None, None, None, False
        for n, (o, v) in enumerate(items, start=1):
            if v is not None:
                total = v if total is None else total + v
                best = v if best is None else max(best, v)
            out[(g, o)] = (n, total, best, prev if seen else None, seen)
            prev, seen = v, True
    return out


def test_block_scans_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, v long")
    blocked = ordered.ordered_blocks(df, "g", "o", blocks=7)
    assert blocked.filter("g = 'hot'").select(ordered.BLOCK).distinct().count() > 3
    expected = _brute(rows)
    for contiguous in (False, True):
        scanned = ordered.running(blocked, "g", "o", {"s": ("sum", F.col("v")), "m": ("max", F.col("v")),
                                                      "n": ("sum", F.lit(1).cast("bigint"))}, contiguous=contiguous)
        scanned = ordered.previous_values(scanned, "g", "o", ["v"], prefix="p_", contiguous=contiguous)
        got = {(r["g"], r["o"]): (r["n"], r["s"], r["m"], r["p_v"], r["p_exists"]) for r in scanned.collect()}
        assert got == expected


def test_running_excluding_current(spark):
    rows = [("a", 1, 5), ("a", 2, None), ("a", 3, 2), ("b", 1, 1)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    for contiguous in (False, True):
        out = ordered.running(ordered.ordered_blocks(df, "g", "o", blocks=3), "g", "o", {"s": ("sum", F.col("v"))},
                              include_current=False, contiguous=contiguous)
        assert sorted((r["g"], r["o"], r["s"]) for r in out.collect()) == [
            ("a", 1, None), ("a", 2, 5), ("a", 3, 5), ("b", 1, None)]


def test_top_k_exact_with_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = series.top_k(df, "g", [F.col("v").desc_nulls_last(), F.col("o").asc()], 5)
    expected = []
    for g in {r[0] for r in rows}:
        items = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))[:5]
        expected += [(g, o, i + 1) for i, (_, o, _) in enumerate(items)]
    assert sorted((r["g"], r["o"], r["rank"]) for r in got.collect()) == sorted(expected)


def test_tennis_clock_round_trips(spark, sf001):
    out = stream_jobs.tennis_event_timeline(spark, sf001)
    rows = out.collect()
    assert rows
    for r in rows[:200]:
        h, m, s = r["clock"].split(":")
        assert r["elapsed"] == Decimal(h) * 3600 + Decimal(m) * 60 + Decimal(s)
    firsts = [r for r in rows if r["seq"] == 1]
    assert all(r["gap_seconds"] == 0.0 for r in firsts)


def test_rising_run_length_across_blocks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r["g"], r["o"]): r["run_length"] for r in series.rising_run_length(df, "g", "o", "v").collect()}
    expected = {}
    by_group = {}
    for g, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_group.setdefault(g, []).append((o, v))
    for g, items in by_group.items():
        run, prev = 0, None
        for i, (o, v) in enumerate(items):
            start = i == 0 or prev is None or (v is not None and v < prev)
            run = 1 if start else run + 1
            expected[(g, o)] = run
            prev = v
    assert got == expected


def test_timeline_across_blocks(spark):
    import datetime
    base = datetime.datetime(2024, 1, 1)
    rows = [(g, o, base + datetime.timedelta(seconds=o * 1.5)) for g, o, _ in _rows()]
    df = spark.createDataFrame(rows, "g string, o long, ts timestamp")
    got = {(r["g"], r["o"]): (r["seq"], r["gap_seconds"]) for r in series.timeline(df, "g", "o", "ts").collect()}
    expected = {}
    by_group = {}
    for g, o, ts in sorted(rows, key=lambda r: (r[0], r[1])):
        by_group.setdefault(g, []).append((o, ts))
    for g, items in by_group.items():
        for i, (o, ts) in enumerate(items):
            expected[(g, o)] = (i + 1, 0.0 if i == 0 else (ts - items[i - 1][1]).total_seconds())
    assert got == expected


def test_value_blocks_match_range_blocks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, v long")
    by_range = sorted(map(tuple, series.rising_run_length(df, "g", "o", "v").collect()))
    by_value = sorted(map(tuple, series.rising_run_length(df, "g", "o", "v", block_width=64).collect()))
    assert by_range == by_value
    flows = df.withColumn("f", F.coalesce(F.col("v"), F.lit(0)))
    assert sorted(map(tuple, series.balance_points(flows, "g", "o", "f").collect())) == sorted(
        map(tuple, series.balance_points(flows, "g", "o", "f", block_width=64).collect()))
    assert sorted(map(tuple, series.widest_segment(df, "g", "o", "v").collect())) == sorted(
        map(tuple, series.widest_segment(df, "g", "o", "v", block_width=64).collect()))


@pytest.mark.parametrize("stretch", [series.STRETCH_ROWS, 16])
def test_order_inversions_brute_force_both_block_kinds(spark, monkeypatch, stretch):
    monkeypatch.setattr(series, "STRETCH_ROWS", stretch)
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, v long")
    expected = {}
    by_group = {}
    for g, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_group.setdefault(g, []).append(v)
    for g, vals in by_group.items():
        inv = sum(1 for i in range(len(vals)) for j in range(i + 1, len(vals))
                  if vals[i] is not None and vals[j] is not None and vals[i] > vals[j])
        expected[g] = (len(vals), inv)
    for width in (None, 50):
        got = {r["g"]: (r["lines"], r["inversions"]) for r in
               series.order_inversions(df, "g", "o", "v", block_width=width).collect()}
        assert got == expected


def test_null_group_spanning_blocks(spark):
    # made-up rows for the test: a NULL group long enough to cross several blocks
    rows = [(None, i, i % 5) for i in range(400)] + [("x", i, 1) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    blocked = ordered.ordered_blocks(df, "g", "o", blocks=6)
    out = ordered.scan(blocked, "g", "o", aggs={"s": ("sum", F.col("v"))}, previous=["v"], contiguous=True)
    got = {(r["g"], r["o"]): (r["s"], r["prev_v"]) for r in out.collect()}
    for g in (None, "x"):
        items = [r for r in rows if r[0] == g]
        total = 0
        for i, (_, o, v) in enumerate(items):
            total += v
            assert got[(g, o)] == (total, items[i - 1][2] if i else None)


def test_blocks_stay_apart_in_as_many_tasks_as_named(spark):
    df = spark.createDataFrame(_rows(), "g string, o long, v long")
    blocked = ordered.value_blocks(df, "o", 10)
    merged, apart = (ordered.row_numbers(blocked, "g", "o", tasks=tasks) for tasks in (None, 7))
    assert apart.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(map(str, apart.collect())) == sorted(map(str, merged.collect()))


@pytest.mark.parametrize("width, groups", [(None, (None, "x")), (8, ("w", "x"))])
def test_order_inversions_of_odd_rows(spark, monkeypatch, width, groups):
    # Made-up rows: a NULL group where blocks follow the rows, NULL values and rows that come twice; few rows per task and stretch.
    monkeypatch.setattr(series, "TASK_ROWS", 16)
    monkeypatch.setattr(series, "STRETCH_ROWS", 8)
    rows = [(g, i, None if i % 11 == 0 else i * 7 % 23) for g in groups for i in range(60)] * 2
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {r.g: (r.lines, r.inversions, r.far_ahead) for r in series.order_inversions(df, "g", "o", "v", block_width=width).collect()}
    one = sorted((o, v is None, v or 0) for g, o, v in rows if g == "x")
    by_value = sorted(range(len(one)), key=lambda i: (one[i][1:], one[i][0]))
    inversions = sum(a[0] < b[0] and not a[1] and not b[1] and a[2] > b[2] for a in one for b in one)
    far = sum(place - i > 2 for place, i in enumerate(by_value))
    assert got == {g: (len(one), inversions, far) for g in groups}
    empty = series.order_inversions(df.where("o < 0"), "g", "o", "v", block_width=width)
    assert empty.count() == 0
