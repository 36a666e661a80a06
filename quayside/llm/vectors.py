"""Near-duplicate embeddings by an exact metric range join.

The angle between vectors is a metric.  The vectors of a label are dealt to
few large blocks, and every pair of blocks meets in one task.  There each
vector has its place in the cell of its nearest pivot.  By the triangle
inequality, cells that lie too far apart hold no neighbours and are not
compared.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.anchors import stored
from quayside.llm.components import connected_components
from quayside.sources.tables import read_table

COSINE = 0.93
CELL_ROWS = 1024
#: Vectors of up to ``BLOCK_LENGTH`` components in a block; longer ones are fewer.
BLOCK_ROWS = 1 << 17
BLOCK_LENGTH = 64


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and groups of vectors (``vec_id, embedding, label``) whose cosine is ``cosine`` or more.

    Only vectors of one label and one length are compared, in double
    precision.  A vector that is NULL, has no length or holds a NULL or
    non-finite component, and one whose label is NULL, links with nothing.

    Returns for every input row ``vec_id, n_links, component_id, kept``: the
    number of other rows linked directly, the smallest id reachable by links
    and whether that is the row's own.  Rows that repeat an id are rows of
    their own.  A NULL id is never the smallest if there is another.

    A vector is moved once for each block of its label, so once for up to
    ``BLOCK_ROWS`` vectors.  In vectors without any clusters nearly all cells
    are near each other, and the time grows with the square of a label's vectors.
    """
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = stored(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast(kind).alias("v"),
                                 F.col("label").cast("string").alias("label"))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    usable = rows.where(F.col("label").isNotNull() & (F.size("v") > 0)
                        & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                        & F.exists("v", lambda x: x != 0)).withColumn("length", F.size("v"))
    weight = F.count(F.lit(1)) * F.greatest(F.col("length") / BLOCK_LENGTH, F.lit(1))
    blocks = usable.groupBy("label", "length").agg(F.ceil(weight / BLOCK_ROWS).alias("blocks"))
    pairs = (usable.join(blocks, ["label", "length"]).withColumn("own", F.pmod(F.xxhash64("row"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "length", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "row", "v"))
    found = stored(pairs.groupBy("label", "length", "a", "b").applyInArrow(_join(cosine), "row bigint, n bigint, root bigint"), "vector-links")
    counts = found.groupBy("row").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("row <> root").select(F.col("row").alias("a"), F.col("root").alias("b")))
    least = (groups.join(rows.select(F.col("row").alias("node"), "vec_id"), "node")
             .groupBy("component").agg(F.min("vec_id").alias("least")))
    named = groups.join(least, "component").select(F.col("node").alias("row"), "least")
    return (rows.select("row", "vec_id").join(counts, "row", "left").join(named, "row", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("least", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))


def _unit(matrix: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; scaling by the largest component first keeps huge ones finite."""
    matrix = matrix / np.maximum(matrix.max(1), -matrix.min(1))[:, None]
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def _cells(units: np.ndarray, places: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """The rows at ``places`` dealt to their nearest pivots: each cell's places, its pivot and the widest angle to it."""
    pivots = units[places[::CELL_ROWS]]
    home = np.concatenate([(units[places[i:i + CELL_ROWS]] @ pivots.T).argmax(1) for i in range(0, len(places), CELL_ROWS)])
    order = np.argsort(home, kind="stable")
    cells = []
    for members in np.split(places[order], np.flatnonzero(np.diff(home[order])) + 1):
        pivot = pivots[home[np.searchsorted(places, members[0])]]
        for i in range(0, len(members), 2 * CELL_ROWS):
            part = members[i:i + 2 * CELL_ROWS]
            cells.append((part, pivot, np.arccos(np.clip((units[part] @ pivot).min(), -1, 1))))
    return cells


def _linked(left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray | None:
    """Which unit vectors have the cosine, or None if none do: single precision rules most out, double precision decides."""
    slack = (left.shape[1] + 4) * 2.0 ** -22
    near = left.astype(np.float32) @ right.astype(np.float32).T >= cosine - slack
    if not near.any():
        return None
    i, j = np.nonzero(near)
    if len(i) > near.size // 64:
        return left @ right.T >= cosine
    near[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= cosine
    return near


def _tops(parent: np.ndarray, places: np.ndarray) -> np.ndarray:
    top = parent[places]
    while (parent[top] != top).any():
        top = parent[top]
    return top


def _unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> None:
    """Merge the groups of linked places; ``parent`` leads from each place to the first of its group."""
    a, b = _tops(parent, left), _tops(parent, right)
    if (a == a[0]).all() and (b == a[0]).all():
        return
    i, j = np.nonzero(linked)
    a, b = a[i], b[j]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        a, b = _tops(parent, a), _tops(parent, b)


def _join(cosine: float) -> Callable:
    """Links inside a block or between two, with the first row of each linked group as its root."""
    reach = np.arccos(cosine) + 1e-6

    def join(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        own, names = rows["own"].to_numpy(), rows["row"].to_numpy()
        units = _unit(rows["v"].combine_chunks().flatten().to_numpy().reshape(len(names), -1).astype(np.float64))
        first, second = (_cells(units, np.flatnonzero(own == block.as_py())) if (own == block.as_py()).any() else [] for block in key[2:])
        counts, parent = np.zeros(len(names), np.int64), np.arange(len(names))
        inside = key[2] == key[3]
        for (left, p, wide), (right, q, far) in combinations_with_replacement(first, 2) if inside else product(first, second):
            if np.arccos(np.clip(p @ q, -1, 1)) > wide + far + reach:
                continue
            linked = _linked(units[left], units[right], cosine)
            if linked is None:
                continue
            if left is right:
                np.fill_diagonal(linked, False)
            else:
                counts[right] += linked.sum(0)
            counts[left] += linked.sum(1)
            _unite(parent, left, right, linked)
        some = np.flatnonzero(counts)
        return pa.table({"row": names[some], "n": counts[some], "root": names[_tops(parent, some)]})

    return join
