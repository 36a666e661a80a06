"""Near-duplicate documents by a chosen-path set similarity join.

A document is a set of word shingles with a sketch: its minimum under many
hash functions.  Trees branch the sets by chosen coordinates of the sketch,
so that similar sets tend to follow a path together.  Sets that meet at the
end of a path are compared in full: first each with one pivot, then those
that are still in different groups with each other.  The depth of the trees
follows from the number of sets, and their number from depth and recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.anchors import hash_filter, passes, stored
from quayside.llm.components import connected_components
from quayside.llm.texts import mixed, rolling_hashes, shingle_sets, split_words, text_chunks
from quayside.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
RECALL = 0.99999

#: Sets and shingles that either side of one comparison holds on average; larger nodes are compared part by part.
PART_SETS = 512
PART_SHINGLES = 500_000

_COORDINATES = 64
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, _COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Two sets of the least similarity differ in a tenth of their 64 sketch bits.  More than 20 bits are five deviations above.
_MOST_BITS_APART = 20


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                    recall: float = RECALL) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked when their sets of ``shingle_words`` consecutive
    words (A-Z folded to a-z) have a Jaccard similarity of ``percent`` or
    more; every link is confirmed on the full sets.  A text with fewer words
    is one shingle.  Texts without words, and NULL texts, link with nothing.

    Returns ``doc_id, n_shingles, component_id, kept`` for every input row:
    ``component_id`` is the smallest id reachable by links and ``kept`` marks
    its row.  Rows that repeat an id count as linked with each other if their
    texts agree.  A row whose id is NULL can't be named by others, so its
    ``component_id`` is NULL if nothing else is reachable, and it is kept then.

    A pair at exactly the least similarity is found with a chance of at
    least ``recall``, closer ones more surely (see ``trees_needed``).
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(shingle_words),
                                       "doc_id bigint, set bigint, n int, bits bigint, sketch binary"), "sketches")
    sets = stored(sketches.where("n > 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits"),
        F.first("sketch").alias("sketch")), "sets")
    links = _links(texts, sets, shingle_words, percent, recall)
    groups = connected_components(links)
    named = (groups.join(sets.select(F.col("set").alias("node"), "doc_id"), "node")
             .groupBy("component").agg(F.min("doc_id").alias("least")))
    named = groups.join(named, "component").select(F.col("node").alias("set"), "least")
    alone = sets.select("set", F.col("doc_id").alias("own"))
    component = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.coalesce("least", "own"))
    return (sketches.select("doc_id", "set", "n").join(alone, "set", "left").join(named, "set", "left")
            .select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def path_depth(sets: int) -> int:
    """Length of a path: one more level for sixteen times the sets, so that chance meetings per set stay few."""
    return max(3, math.ceil(math.log(max(sets, 1), 16)) - 2)


def trees_needed(depth: int, percent: int, recall: float) -> int:
    """How many trees find a pair of the least similarity with a chance of ``recall``.

    Such a pair agrees in a binomial number of sketch coordinates.  Given
    that number, each tree keeps the pair together with the chance that a
    branching process survives ``depth`` levels.
    """
    twice = (100 - percent) / percent
    alike = np.arange(_COORDINATES + 1) / _COORDINATES
    chance = np.array([math.comb(_COORDINATES, k) * (percent / 100) ** k * (1 - percent / 100) ** (_COORDINATES - k)
                       for k in range(_COORDINATES + 1)])
    together = np.ones(_COORDINATES + 1)
    for _ in range(depth):
        apart = 1 - alike * together
        together = 1 - (1 - twice) * apart - twice * apart ** 2
    trees = 1
    while (chance * (1 - together) ** trees).sum() > 1 - recall:
        trees += 1
    return trees


def _links(texts: DataFrame, sets: DataFrame, shingle_words: int, percent: int, recall: float) -> DataFrame:
    """Links between different sets that join all similar ones, as ``a, b``; not every link of a group is listed."""
    depth = path_depth(sets.count())
    rows = sets.mapInArrow(_plant(depth, trees_needed(depth, percent, recall), percent), "node bigint, set bigint, bits bigint, n int")
    nodes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("set").alias("pivot")).where("size > 1")
    placed = stored(rows.join(nodes, "node"), "nodes")
    alike = ((F.bit_count(F.col("bits").bitwiseXOR(F.col("pivot_bits"))) <= _MOST_BITS_APART)
             & (100 * F.least("n", "pivot_n") >= percent * F.greatest("n", "pivot_n")))
    stars = (placed.where("set <> pivot").select("pivot", "set", "bits", "n").distinct()
             .join(sets.select(F.col("set").alias("pivot"), F.col("bits").alias("pivot_bits"), F.col("n").alias("pivot_n")), "pivot").where(alike))
    stars = stored(stars.select("pivot", "set", "n"), "stars")
    parts = stars.groupBy("pivot").agg(_parts(F.count(F.lit(1)), F.sum("n")).alias("parts"))
    stars = stored(stars.join(parts, "pivot").withColumn("cluster", F.xxhash64("pivot", F.pmod("set", F.col("parts") + 1))), "stars")
    links = _confirmed(texts, sets, stars.select("cluster", F.lit(False).alias("asks"), "set", "n").union(
        stars.select("cluster", F.lit(True), "pivot", F.lit(0)).distinct()), shingle_words, percent)
    rest = _across_groups(placed, connected_components(links), percent)
    return links.union(_confirmed(texts, sets, rest, shingle_words, percent))


def _parts(sets: Column, shingles: Column) -> Column:
    """How many parts to make besides the first of so many sets and shingles."""
    return F.floor(F.greatest(sets / PART_SETS, shingles / PART_SHINGLES))


def _across_groups(placed: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Clusters of sets that share a node and may be alike, but are in different groups so far: ``cluster, asks, set, n``.

    In each node, the sets outside its largest group ask all its sets.  A
    large node is cut into parts on either side.  Sets whose sketch bits rule
    out every link to another group are left out.
    """
    named = stored(placed.join(groups.withColumnRenamed("node", "set"), "set", "left")
                   .select("node", "set", "bits", "n", F.coalesce("component", "set").alias("component")), "grouped")
    counts = named.groupBy("node", "component").agg(F.count(F.lit(1)).alias("count"), F.sum("n").alias("weight"))
    nodes = (counts.groupBy("node").agg(F.sum("count").alias("size"), F.sum("weight").alias("weight"),
                                        F.max(F.struct("count", "component", "weight")).alias("main"))
             .where(F.col("size") > F.col("main.count"))
             .select("node", F.col("main.component").alias("main"), _parts(F.col("size"), F.col("weight")).alias("parts"),
                     _parts(F.col("size") - F.col("main.count"), F.col("weight") - F.col("main.weight")).alias("asking_parts")))
    named = named.join(nodes, "node")

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        place = {own: F.pmod("set", F.col(own) + 1), other: F.explode(F.sequence(F.lit(0).cast("bigint"), other))}
        return (rows.withColumn("part", place["parts"]).withColumn("asking_part", place["asking_parts"])
                .select(F.xxhash64("node", "part", "asking_part").alias("unit"), F.lit(asks).alias("asks"), "set", "bits", "n", "component"))

    units = stored(dealt(named, "parts", "asking_parts", False).union(
        dealt(named.where("component <> main"), "asking_parts", "parts", True)), "units")
    block = F.pmod("unit", F.lit(units.count() // 50_000 + 1))
    return (units.withColumn("block", block).groupBy("block")
            .applyInArrow(_maybe_alike(percent), "cluster bigint, asks boolean, set bigint, n int").distinct())


def _confirmed(texts: DataFrame, sets: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between a set that asks and another one of its cluster, from their full sets of shingles."""
    clusters = stored(clusters, "clusters")
    owners = stored(sets.join(clusters.select("set").distinct(), "set").select("set", F.xxhash64("doc_id").alias("hash")), "owners")
    full = texts.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(_full_sets(shingle_words, hash_filter(owners)),
                                                                     "set bigint, hash bigint, shingles binary")
    blocks = (clusters.agg(F.sum("n")).first()[0] or 0) // PART_SHINGLES + 1
    return stored(clusters.join(owners, "set").join(full, ["set", "hash"]).select("cluster", "asks", "set", "shingles")
                  .withColumn("block", F.pmod("cluster", F.lit(blocks))).groupBy("block")
                  .applyInArrow(_compare(percent), "a bigint, b bigint"), "links")


def _sketches(length: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            shingles, ends = shingle_sets(split_words(data, offsets, True), batch.num_rows, length)
            size = np.diff(ends)
            some = np.flatnonzero(size)
            sketch = np.zeros((batch.num_rows, _COORDINATES), np.uint64)
            if len(some):
                for k, factor in enumerate(_FACTORS):
                    sketch[some, k] = np.minimum.reduceat(shingles * factor, ends[some])
            bits = ((sketch >> np.uint64(20)) & np.uint64(1)) << np.arange(_COORDINATES, dtype=np.uint64)
            places = np.ascontiguousarray((sketch >> np.uint64(12)).astype(np.uint32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(_set_ids(shingles, ends)), pa.array(size.astype(np.int32)),
                 pa.array(bits.sum(1).astype(np.uint64).view(np.int64)), pa.array([p.tobytes() for p in places], pa.binary())],
                ["doc_id", "set", "n", "bits", "sketch"])

    return scan


def _set_ids(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed(rolling_hashes(shingles, ends[:-1], ends[1:]) + np.diff(ends).astype(np.uint64)).view(np.int64)


def _children(node: np.ndarray, sketch: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and nodes one level down.

    Each node chooses 100 / ``percent`` coordinates on average, one or two
    of them, and a set goes where its sketch says.  So a pair of the least
    similarity keeps on average one common child.
    """
    chance = mixed(node + np.uint64(1))
    first = chance % np.uint64(_COORDINATES)
    second = (first + np.uint64(1) + (chance >> np.uint64(8)) % np.uint64(_COORDINATES - 1)) % np.uint64(_COORDINATES)
    twice = np.flatnonzero((chance >> np.uint64(20)) % np.uint64(10_000) < 10_000 * (100 - percent) // percent)
    row = np.concatenate((np.arange(len(node)), twice))
    chosen = np.concatenate((first, second[twice]))
    value = sketch[row, chosen.astype(np.int64)].astype(np.uint64)
    return row, mixed(mixed(node[row] + chosen) ^ value)


def _sketch_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint32).reshape(-1, _COORDINATES)


def _node_rows(batch: pa.RecordBatch, row: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), *(batch[c].take(pa.array(row)) for c in ("set", "bits", "n"))],
                                      ["node", "set", "bits", "n"])


def _plant(depth: int, trees: int, percent: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = _sketch_rows(batch)
            for tree in range(trees):
                row = np.arange(batch.num_rows)
                node = np.full(batch.num_rows, mixed(np.array([tree + 1], np.uint64))[0])
                for _ in range(depth):
                    below, node = _children(node, sketch[row], percent)
                    row = row[below]
                yield _node_rows(batch, row, node)

    return scan


def _maybe_alike(percent: int) -> Callable:
    """The rows of each unit that sketch bits and sizes allow to be alike across groups, as a cluster named by what it holds."""

    def gather(block: pa.Table) -> pa.Table:
        block = block.sort_by([("unit", "ascending"), ("asks", "ascending"), ("set", "ascending")])
        unit, asks, sets, bits, size, group = (block[c].to_numpy() for c in ("unit", "asks", "set", "bits", "n", "component"))
        bits, size = bits.view(np.uint64), size.astype(np.int64)
        near, some = np.arange(len(unit)), np.zeros(len(unit), bool)
        for apart in range(1, len(unit)):
            near = near[near < len(unit) - apart]
            near = near[unit[near] == unit[near + apart]]
            if not len(near):
                break
            far = near + apart
            ok = (asks[near] != asks[far]) & (group[near] != group[far]) & (np.bitwise_count(bits[near] ^ bits[far]) <= _MOST_BITS_APART)
            ok &= 100 * np.minimum(size[near], size[far]) >= percent * np.maximum(size[near], size[far])
            some[near[ok]] = some[far[ok]] = True
        unit, asks, sets, size = unit[some], asks[some], sets[some], size[some]
        start = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1]))[:len(unit)])
        held = mixed(sets.view(np.uint64) + asks.astype(np.uint64))
        names = np.add.reduceat(held, start) if len(start) else held
        return pa.table({"cluster": np.repeat(names, np.diff(np.append(start, len(unit)))).view(np.int64), "asks": asks, "set": sets,
                         "n": size.astype(np.int32)})

    return gather


def _full_sets(length: int, wanted) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (b.filter(pa.array(passes(wanted.value, b["hash"].to_numpy()))) for b in batches if b.num_rows)
        for batch, data, offsets in text_chunks(found):
            shingles, ends = shingle_sets(split_words(data, offsets, True), batch.num_rows, length)
            parts = [shingles[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(shingles, ends)), batch["hash"], pa.array(parts, pa.binary())],
                                             ["set", "hash", "shingles"])

    return scan


def _compare(percent: int) -> Callable:
    """Comparison of the sets that ask in each cluster with all others in it."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([("cluster", "ascending"), ("asks", "ascending")]).combine_chunks()
        cluster, asks, sets, column = (block[c].combine_chunks() for c in ("cluster", "asks", "set", "shingles"))
        cluster, asks, sets = cluster.to_numpy(), asks.to_numpy(zero_copy_only=False), sets.to_numpy()
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 8
        shingles = np.frombuffer(column.buffers()[2], np.uint64)
        starts = np.flatnonzero(np.concatenate(([True], cluster[1:] != cluster[:-1]))).tolist()
        left, right = [], []
        for first, after in zip(starts, [*starts[1:], len(cluster)], strict=True):
            middle = first + int(np.searchsorted(asks[first:after], True))
            if not first < middle < after:
                continue
            common = _common(shingles, ends[middle:after + 1], ends[first:middle + 1])
            union = np.diff(ends[middle:after + 1])[:, None] + np.diff(ends[first:middle + 1]) - common
            a, b = np.nonzero((100 * common >= percent * union) & (sets[middle:after, None] != sets[first:middle]))
            left.append(sets[middle + a])
            right.append(sets[first + b])
        return pa.table({"a": np.concatenate([sets[:0], *left]), "b": np.concatenate([sets[:0], *right])})

    return compare


def _common(shingles: np.ndarray, asking: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Size of the intersection of each set that asks with each other one, by products of their incidence in blocks of shingles.

    ``asking`` and ``others`` are the edges of sets that lie end to end.
    """
    known = np.unique(shingles[asking[0]:asking[-1]])
    sides = []
    for edges in (asking, others):
        values = shingles[edges[0]:edges[-1]]
        place = np.minimum(np.searchsorted(known, values), len(known) - 1)
        held = np.flatnonzero(known[place] == values)
        order = held[np.argsort(place[held], kind="stable")]
        sides.append((place[order], np.searchsorted(edges, edges[0] + order, "right") - 1, len(edges) - 1))
    common = np.zeros((len(asking) - 1, len(others) - 1), np.int64)
    for first in range(0, len(known), 4096):
        width = min(4096, len(known) - first)
        incidence = []
        for place, owner, count in sides:
            here = slice(*np.searchsorted(place, [first, first + width]))
            incidence.append(np.zeros((count, width), np.float32))
            incidence[-1][owner[here], place[here] - first] = 1
        common += (incidence[0] @ incidence[1].T).astype(np.int64)
    return common
