"""Clusters of embeddings around centroids, with distances from lookup tables.

Components become small integers, so few different values occur in each
dimension.  Per round, the squared difference between every occurring value
and every centroid is tabulated once for each dimension.  The distance of a
vector is then a sum of table entries.  All sums are exact, so the result
doesn't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.anchors import stored
from quayside.sources.tables import read_table

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3

#: Scaled components beyond this are held at it, so that a distance fits 64 bits.
_BOUND = 1 << 27


class Clusters(NamedTuple):
    """``members`` (``vec_id, cluster, distance``) and the centroids' integer components, one row per cluster."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    dimensions: int = DIMENSIONS) -> Clusters:
    """Assign vectors (``vec_id, embedding``) to the nearest of ``clusters`` centroids after ``rounds`` of moving them.

    Each component is multiplied by ``scale`` and rounded down.  Rows whose
    vector is NULL, has another length than ``dimensions`` or holds a NULL or
    non-finite component are left out.  The first centroids are the vectors
    whose ids come first in the order of their SHA-256; with fewer vectors
    there are fewer clusters.  A round moves each centroid that has vectors
    to their mean, rounded down.  Ties go to the smaller cluster number.

    Rows that repeat an id are rows of their own, and a row without an id is
    the last to start a centroid.  A scaled component beyond 2**27 counts as
    2**27.  An empty table gives no rows.  Only centroids and one sum per
    cluster and dimension reach the driver.
    """
    whole = F.transform("v", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(_BOUND))), F.lit(-float(_BOUND)))).cast("int"))
    usable = (F.size("v") == dimensions) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stored(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
                  .where(usable).select("vec_id", whole.alias("v")), "scaled-vectors")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(order.asc_nulls_last(), "v").limit(clusters).select("v").collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds):
        sums = (rows.mapInArrow(_sums(centroids), "cluster int, dimension int, n bigint, total bigint")
                .groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        centroids = centroids.copy()
        for cluster, dimension, n, total in sums.collect():
            centroids[cluster, dimension] = int(total) // n
    members = rows.mapInArrow(_nearest(centroids), "vec_id bigint, cluster int, distance bigint")
    return Clusters(stored(members, "cluster-members"), centroids)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the spread of each cluster and of all."""
    members, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    spread = members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()
    total = sum(int(r["spread"]) for r in spread)
    inertia = {r["cluster"]: int(r["spread"]) for r in spread}
    facts = spark.createDataFrame([(i, inertia.get(i, 0), total, name) for i, name in names],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return members.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def table_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, gathered from one table per dimension."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for dimension in range(vectors.shape[1]):
        values, places = np.unique(vectors[:, dimension], return_inverse=True)
        distances += ((values[:, None] - centroids[:, dimension]) ** 2)[places]
    return distances


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch["v"].flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _sums(centroids: np.ndarray) -> Callable:
    """Count and sum of the vectors of each cluster by dimension, one set per batch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters, dimensions = centroids.shape
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch, dimensions)
            nearest = table_distances(vectors, centroids).argmin(1)
            order = np.argsort(nearest, kind="stable")
            found, start, counts = np.unique(nearest[order], return_index=True, return_counts=True)
            totals = np.add.reduceat(vectors[order], start)
            yield pa.RecordBatch.from_pydict({
                "cluster": np.repeat(found, dimensions).astype(np.int32),
                "dimension": np.tile(np.arange(dimensions, dtype=np.int32), len(found)),
                "n": np.repeat(counts, dimensions), "total": totals.ravel()})

    return scan


def _nearest(centroids: np.ndarray) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = table_distances(_matrix(batch, centroids.shape[1]), centroids)
                nearest = distances.argmin(1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(distances.min(1))],
                                                 ["vec_id", "cluster", "distance"])

    return scan
