import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import negatives
from quayside.llm.clusters import cluster_vectors, embedding_clusters


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors in loose groups, with ties, repeated rows, bad components and columns with clashing names."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + random.normal(size=8) / 3).tolist(), i % 4) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2]) for i in range(0, 60, 7)] + rows[:20]
    rows += [(900, None, 1), (901, [], 1), (902, [float("nan"), *[1.0] * 7], 1), (903, [None, *[1.0] * 7], 2), (904, [float("inf"), *[1.0] * 7], 2),
             (905, [1.0] * 7, 1), (None, [0.5] * 8, 1), (950, [0.1] * 8, None), (1000, [0.0] * 8, 3), (1001, [-3e9] * 8, 0)]
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id bigint, embedding array<double>, label int, cluster int, score int")


def usable(vectors, length=8):
    return [r for r in vectors.collect() if r["embedding"] is not None and len(r["embedding"]) == length
            and all(x is not None and math.isfinite(x) for x in r["embedding"])]


def test_clusters_match_a_plain_loop(spark, vectors):
    rows = [(r["vec_id"], [max(min(math.floor(64 * x), 1 << 27), -(1 << 27)) for x in r["embedding"]]) for r in usable(vectors)]
    order = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:5]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(3):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for i, group in members.items():
            centroids[i] = [sum(c) // len(group) for c in zip(*group, strict=True)]
    got = cluster_vectors(vectors, clusters=5, dimensions=8)
    assert got.centroids.tolist() == centroids
    assert sorted(map(str, got.members.collect())) == sorted(
        f"Row(vec_id={name}, cluster={nearest(v)[1]}, distance={nearest(v)[0]})" for name, v in rows)


def test_few_and_no_vectors(spark, tmp_path):
    few = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64)], "vec_id bigint, embedding array<float>")
    few.write.parquet(f"{tmp_path}/few/embeddings.parquet")
    few.where("false").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    rows = embedding_clusters(spark, f"{tmp_path}/few").collect()
    assert sorted(r["cluster"] for r in rows) == [0, 1] and all((r["distance"], r["inertia"]) == (0, 0) for r in rows)
    assert {r["centroid_sha256"] for r in rows} == {hashlib.sha256(",".join([str(c)] * 64).encode()).hexdigest() for c in (32, 16)}
    assert embedding_clusters(spark, f"{tmp_path}/none").count() == 0


def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    """Hard negatives from all scores; rows are (id, label, vector)."""
    found = []
    for place, (name, label, v) in enumerate(rows):
        if not is_anchor(name):
            continue
        scores = [(sum(a * b for a, b in zip(v, w, strict=True)), i, other) for k, (i, other, w) in enumerate(rows) if k != place]
        scores.sort(key=lambda s: (-s[0], s[1] is None, s[1] or 0))
        for positive, i, _ in [s for s in scores if s[2] == label][:positives]:
            hard = [s for s in scores if s[2] != label and 50 * positive <= 100 * s[0] <= 95 * positive][:negatives]
            found += [(name, i, rank, j, positive, score) for rank, (score, j, _) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 100])
def test_hard_negatives_match_all_scores(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    largest = math.floor(math.sqrt(2 ** 53 / 8))
    rows = [(r["vec_id"], r["label"], [max(min(math.floor(256 * x), largest), -largest) for x in r["embedding"]])
            for r in usable(vectors) if r["label"] is not None]
    want = plain_negatives(rows, lambda name: name is not None and name % 10 == 0)
    got = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    spark.conf.unset(coalesce)
    assert len(want) > 300 and sorted(tuple(r) for r in got) == want


def test_no_vectors_give_no_negatives(vectors):
    assert negatives.hard_negatives(vectors.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert negatives.hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0


def test_bounds_spare_scores_of_clustered_vectors():
    random = np.random.default_rng(1)
    centres = random.normal(size=(20, 16)) * 100
    anchors, candidates = (np.floor(centres[random.integers(0, 20, n)] + random.normal(size=(n, 16))) for n in (300, 2000))
    exact, scored = anchors @ candidates.T, 0
    least = exact.max() * 0.9
    for places, some, scores in negatives.bounded_scores(anchors, candidates, lambda places, low, high: high >= least):
        known = np.full((len(places), len(candidates)), -np.inf)
        known[:, some] = scores
        assert ((known == exact[places]) | (exact[places] < least)).all()
        scored += (scores > -np.inf).sum()
    assert (exact >= least).sum() <= scored < exact.size / 4
