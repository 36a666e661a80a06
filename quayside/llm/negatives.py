"""Hard negatives: rows of another label that score close to an anchor's true matches.

Anchors hang in a spanning tree whose edges join similar ones.  If a candidate
scores ``s`` at an anchor, its score at a child lies within ``s`` plus or minus
the length of the edge times the candidate's norm.  Only candidates whose
bounds overlap a window of wanted scores are scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.anchors import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT = 50
MOST_PERCENT = 95

BLOCK_ROWS = 8192
_SLICE = 128

#: Scores up to this are exact as doubles.
_EXACT = 2.0 ** 53


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its best matches, the best rows of other labels that score somewhat lower.

    ``vectors`` has ``vec_id, embedding, label``, and the condition ``anchors``
    says which rows are anchors.  Components are multiplied by ``scale`` and
    rounded down, and a score is the inner product of two such vectors.  The
    positives of an anchor are its ``positives`` best other rows of the same
    label.  Its negatives for a positive are the ``negatives`` best rows of
    other labels that score between ``least_percent`` and ``most_percent`` of
    it.  Ties go to the smaller ``vec_id``, a NULL id last.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows without a label or vector, or with a NULL or
    non-finite component, take no part.  Only vectors of equal length are
    compared.  Rows that repeat an id are rows of their own.  A component so
    large that scores would pass 2**53 counts as the largest that is safe.

    Every anchor is compared with every row, block by block: a block of
    anchors meets a block of candidates in one task of bounded size.
    """
    limit = F.floor(F.sqrt(F.lit(_EXACT) / F.size("v")))
    whole = F.transform("v", lambda x: F.floor(F.greatest(F.least(x * scale, limit), -limit)).cast("double"))
    usable = F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stored(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
                                 F.col("embedding").cast("array<double>").alias("v"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
                  .where(usable).withColumn("v", whole).withColumn("row", F.monotonically_increasing_id()), "negative-vectors")
    chosen = stored(rows.where("anchor").select("row", "vec_id", "label", "v"), "anchors")

    best = _ranked(_met(rows, chosen, _positives(positives), "anchor bigint, match bigint, match_id bigint, score bigint"),
                   ["anchor"], positives)
    best = stored(best.select("anchor", F.col("rank").alias("positive"), F.col("match_id").alias("positive_id"),
                              F.col("score").alias("positive_score")), "positives")
    scores = best.groupBy(F.col("anchor").alias("row")).agg(F.map_from_entries(F.collect_list(F.struct("positive", "positive_score"))).alias("scores"))
    by_rank = F.transform(F.sequence(F.lit(1), F.size("scores")), lambda i: F.col("scores")[i])
    windows = stored(chosen.join(scores.withColumn("scores", by_rank), "row"), "score-windows")
    found = _ranked(_met(rows, windows, _negatives(negatives, least_percent, most_percent),
                         "anchor bigint, positive int, match bigint, match_id bigint, score bigint"), ["anchor", "positive"], negatives)
    return (found.join(best, ["anchor", "positive"]).join(chosen.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("match_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def _ranked(matches: DataFrame, group: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("match_id"), "match")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _met(rows: DataFrame, anchors: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Run ``search`` on every block of candidates with every block of anchors of the same vector length."""
    blocks, groups = (df.count() // BLOCK_ROWS + 1 for df in (rows, anchors))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.withColumn("length", F.size("v")).withColumn(own, F.pmod(F.xxhash64("row"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    key = ["length", "block", "group"]
    candidates = dealt(rows.select("row", "vec_id", "label", "v"), "block", blocks, "group", groups)
    return (candidates.groupBy(*key).cogroup(dealt(anchors, "group", groups, "block", blocks).groupBy(*key)).applyInArrow(search, schema))


class _Rows(NamedTuple):
    names: np.ndarray
    ids: pa.ChunkedArray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Rows:
        vectors = table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return cls(table["row"].to_numpy(), table["vec_id"], np.array(table["label"].to_pylist(), object), vectors)


class Branch(NamedTuple):
    """A pivot of the anchor tree: its parent pivot, none at the root, and the anchors that hang from it."""

    pivot: int
    parent: int | None
    members: np.ndarray


def anchor_tree(anchors: np.ndarray) -> list[Branch]:
    """A spanning tree of vectors, parents first.

    About as many pivots as the square root of their number form a minimum
    spanning tree, and each other anchor hangs from its nearest pivot.
    """
    count = int(np.ceil(np.sqrt(len(anchors))))
    squares = (anchors * anchors).sum(1)
    apart = squares[:, None] + squares[:count] - 2 * anchors @ anchors[:count].T
    home = apart.argmin(1)
    home[:count] = -1
    near, parent = apart[:count, 0].copy(), np.zeros(count, int)
    branches = [Branch(0, None, np.flatnonzero(home == 0))]
    near[0] = np.inf
    while len(branches) < count:
        pivot = int(near.argmin())
        branches.append(Branch(pivot, int(parent[pivot]), np.flatnonzero(home == pivot)))
        closer = (apart[pivot, :] < near) & (near < np.inf)
        near[closer], parent[closer] = apart[pivot, closer], pivot
        near[pivot] = np.inf
    return branches


def bounded_scores(anchors: np.ndarray, candidates: np.ndarray,
                   wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of all pairs that ``wanted`` asks for, given some anchors' places and lower and upper bounds for all candidates.

    Yields the places of some anchors, the places of candidates, ascending,
    and their scores, minus infinity for pairs that weren't asked for.
    """
    norms = np.sqrt((candidates * candidates).sum(1))
    sizes = np.sqrt((anchors * anchors).sum(1))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def below(parent: int, children: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edge = anchors[children] - anchors[parent]
        # A little more than the exact length, to cover rounding.
        length = np.sqrt((edge * edge).sum(1)) + 1e-9 * (sizes[children] + sizes[parent])
        reach = length[:, None] * norms
        low, high = bounds[parent]
        return low - reach, high + reach

    def scored(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        asked = wanted(places, low, high)
        some = np.flatnonzero(asked.any(0))
        return places, some, np.where(asked[:, some], anchors[places] @ candidates[some].T, -np.inf)

    for pivot, parent, members in anchor_tree(anchors):
        place = np.array([pivot])
        if parent is None:
            exact = (candidates @ anchors[pivot])[None, :]
            low, high = exact, exact
        else:
            low, high = below(parent, place)
        _, some, scores = found = scored(place, low, high)
        low, high = low[0].copy(), high[0].copy()
        known = scores[0] > -np.inf
        low[some[known]] = high[some[known]] = scores[0, known]
        bounds[pivot] = low, high
        yield found
        for first in range(0, len(members), _SLICE):
            part = members[first:first + _SLICE]
            yield scored(part, *below(pivot, part))


def _best(scores: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each row's highest finite scores, one rank after another; the first column wins a tie."""
    scores = scores.copy()
    rows = np.arange(len(scores))
    for _ in range(min(most, scores.shape[1])):
        column = scores[rows].argmax(1)
        found = scores[rows, column] > -np.inf
        rows, column = rows[found], column[found]
        if not len(rows):
            return
        yield rows, column
        scores[rows, column] = -np.inf


def _search(candidates: pa.Table, anchors: pa.Table, schema: pa.Schema, wanted: Callable, picks: Callable) -> pa.Table:
    """Matches of a block of anchors in a block of candidates, which come in the order that settles ties."""
    if not (candidates.num_rows and anchors.num_rows):
        return schema.empty_table()
    left, right = _Rows.of(anchors), _Rows.of(candidates.sort_by([("vec_id", "ascending"), ("row", "ascending")]))
    same = {label: right.labels == label for label in set(left.labels.tolist())}
    parts = []
    for places, some, scores in bounded_scores(left.vectors, right.vectors, lambda p, low, high: wanted(
            left.names[p][:, None] != right.names, np.array([same[label] for label in left.labels[p]]), p, low, high)):
        for extra, row, column in picks(places, scores) if len(some) else ():
            match = some[column]
            parts.append(pa.table([left.names[places[row]], *(np.full(len(row), e, np.int32) for e in extra), right.names[match],
                                   right.ids.take(pa.array(match)), scores[row, column].astype(np.int64)], schema=schema))
    return pa.concat_tables(parts) if parts else schema.empty_table()


_MATCH = [("match", pa.int64()), ("match_id", pa.int64()), ("score", pa.int64())]


def _positives(most: int) -> Callable:
    schema = pa.schema([("anchor", pa.int64()), *_MATCH])

    def wanted(other: np.ndarray, same: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Rows of the label whose upper bound reaches the lower bounds of as many others as are looked for."""
        same = same & other
        if same.shape[1] <= most:
            return same
        floor = np.partition(np.where(same, low, -np.inf), -most, axis=1)[:, -most]
        return same & (high >= floor[:, None])

    def search(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        return _search(candidates, anchors, schema, wanted, lambda places, scores: (((), r, c) for r, c in _best(scores, most)))

    return search


def _negatives(most: int, least_percent: int, most_percent: int) -> Callable:
    schema = pa.schema([("anchor", pa.int64()), ("positive", pa.int32()), *_MATCH])

    def search(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        listed = anchors["scores"].to_pylist()
        floor, ceiling = (np.full((len(listed), max(map(len, listed), default=0)), side) for side in (np.inf, -np.inf))
        for i, scores in enumerate(listed):
            floor[i, :len(scores)] = [-(-s * least_percent // 100) for s in scores]
            ceiling[i, :len(scores)] = [s * most_percent // 100 for s in scores]
        open_ = floor <= ceiling

        def wanted(other: np.ndarray, same: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            lowest = np.where(open_, floor, np.inf)[places].min(1)
            highest = np.where(open_, ceiling, -np.inf)[places].max(1)
            return ~same & (high >= lowest[:, None]) & (low <= highest[:, None])

        def picks(places: np.ndarray, scores: np.ndarray) -> Iterator[tuple[tuple[int], np.ndarray, np.ndarray]]:
            for k in range(floor.shape[1]):
                inside = (scores >= floor[places, k][:, None]) & (scores <= ceiling[places, k][:, None])
                for row, column in _best(np.where(inside, scores, -np.inf), most):
                    yield (k + 1,), row, column

        return _search(candidates, anchors, schema, wanted, picks)

    return search
