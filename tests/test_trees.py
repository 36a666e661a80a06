from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from quayside.operators import graph, hierarchy
from quayside.plans import tree_jobs as tj
from tests.oracle import assert_same_rows

# A made-up shipping group: north owns two lines, and one edge of each faulty kind follows.
EDGES = [
    (1, None, "north", None), (2, "", "south", 100.0), (3, "west", "west", 100.0), (4, "north", "ferry", 40.0),
    (5, "north", "cargo", 60.0), (6, "ferry", "ann", 50.0), (7, "ferry", "bob", 50.0), (8, "cargo", "cy", 100.0),
    (9, "cargo", "cy", 7.0), (10, "nowhere", "dan", 9.0), (11, "ann", "ferry", 100.0),
    (12, "egg", "hen", 100.0), (13, "hen", "egg", 100.0), (14, "egg", "shell", 1.0), (15, "dan", "eve", 5.0),
]


@pytest.fixture(scope="module")
def small(spark):
    edges = spark.createDataFrame(EDGES, "edge_id bigint, parent_code string, code string, rate double")
    cleaned = hierarchy.clean_edges(edges)
    amounts = spark.createDataFrame([("north", 200.0)], "code string, amount double")
    return cleaned, hierarchy.build_nodes(cleaned, amounts)


def amounts_of(nodes):
    return {r.path[-1]: float(r.amount) for r in nodes.collect()}


def test_build_and_allocate(small):
    cleaned, nodes = small
    assert amounts_of(nodes) == {"north": 200, "south": 0, "west": 0, "ferry": 80, "cargo": 120, "ann": 40, "bob": 40, "cy": 120}
    overall = {r.code: r.overall_rate for r in nodes.collect()}
    assert (overall["ann"], overall["cy"]) == (pytest.approx(20.0), pytest.approx(60.0))
    rejected = {r.edge_id: r.reason for r in hierarchy.rejected_edges(cleaned, nodes).collect()}
    assert rejected == {9: "repeated_sibling", 10: "unknown_parent", 15: "unknown_parent", 11: "loop", 12: "loop", 13: "loop", 14: "loop"}


def grown(spark, edges, amounts=None):
    """Nodes of edges ``parent, code, rate`` in order of their ids."""
    rows = [(i, *e) for i, e in enumerate(edges)]
    cleaned = hierarchy.clean_edges(spark.createDataFrame(rows, "edge_id bigint, parent_code string, code string, rate double"))
    return hierarchy.build_nodes(cleaned, amounts and spark.createDataFrame(amounts, "code string, amount double"))


def test_rates_keep_all_their_digits(spark):
    rates = {"a": 33.3333333333, "b": 100 / 3, "c": 0.0005, "tie": 5e-11, "odd tie": 1.5e-10}
    nodes = grown(spark, [(None, "top", None), *(("top", c, r) for c, r in rates.items())], [("top", 1e9)])
    got = {r.code: r.amount for r in nodes.collect()}
    exact = {c: (Decimal(10 ** 9) * Decimal(repr(r)) / 100).quantize(Decimal("0.001"), ROUND_HALF_EVEN) for c, r in rates.items()}
    assert got == {"top": Decimal("1000000000.000"), **exact} and str(got["a"]) == "333333333.333"


def test_deep_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    check = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, eager=True: rounds.append(1) or check(df, eager))
    nodes = grown(spark, [(f"n{i}" if i else None, f"n{i + 1}", 100.0) for i in range(300)], [("n1", 8.0)])
    rows = nodes.select("level", F.size("path").alias("size"), "amount").collect()
    assert sorted(r.level for r in rows) == list(range(1, 301)) and all(r["size"] == r.level + 1 and r.amount == 8 for r in rows)
    assert len(rounds) <= 13


def test_in_order_reads_left_node_right(spark):
    # Two made-up trees: a binary one, and one with a node of three children and a chain.
    edges = [(None, "d", 100.0), ("d", "b", 1.0), ("d", "f", 1.0), ("b", "a", 1.0), ("b", "c", 1.0), ("f", "e", 1.0), ("f", "g", 1.0),
             (None, "r", 1.0), ("r", "x", 1.0), ("r", "y", 1.0), ("r", "z", 1.0), ("y", "u", 1.0), ("u", "v", 1.0)]
    rows = hierarchy.inorder_positions(grown(spark, edges)).orderBy("top_code", "in_pos").collect()
    assert "".join(r.path[-1] for r in rows) == "abcdefg" + "xrvuyz"
    assert [r.in_pos for r in rows] == [*range(1, 8), *range(1, 7)]


def test_changes_stay_below_their_node(small):
    _, nodes = small
    reset = amounts_of(hierarchy.reset_amounts(nodes, ["root", "north", "ferry"]))
    assert (reset["north"], reset["ferry"], reset["ann"], reset["cy"]) == (200, 0, 0, 120)
    more = amounts_of(hierarchy.increment_amounts(nodes, ["root", "north", "cargo"], 30.0))
    assert (more["north"], more["cargo"], more["cy"], more["ferry"]) == (200, 150, 150, 80)


def test_checks_find_wrong_rates_and_amounts(spark, small):
    _, nodes = small
    assert hierarchy.verify_rates(nodes).count() == 0
    wrong = spark.createDataFrame([(1, None, "top", 100.0), (2, "top", "a", 30.0), (3, "top", "b", 60.0)],
                                  "edge_id bigint, parent_code string, code string, rate double")
    built = hierarchy.build_nodes(hierarchy.clean_edges(wrong), spark.createDataFrame([("top", 10.0)], "code string, amount double"))
    assert [r.path[-1] for r in hierarchy.verify_rates(built).collect()] == ["top"]
    assert [r.path[-1] for r in hierarchy.verify_amounts(built).collect()] == ["top"]


def test_listing_orders(small):
    _, nodes = small
    flat = hierarchy.flatten(nodes).orderBy("position").collect()
    assert [r.code for r in flat] == ["north", "ferry", "ann", "bob", "cargo", "cy", "south", "west"]
    assert flat[2].display == "    ann"
    assert {r.path[-1]: r.subtree_size for r in hierarchy.subtree_sizes(nodes).collect()}["north"] == 6
    places = {r.path[-1]: (r.pre_pos, r.post_pos, r.level_pos) for r in hierarchy.traversals(nodes).collect()}
    assert (places["north"], places["bob"], places["cy"]) == ((1, 6, 1), (4, 2, 5), (6, 4, 6))


def test_allocation_matches_sql(spark, sf001):
    assert assert_same_rows(tj.ownership_allocation(spark, sf001), tj.OWNERSHIP_ALLOCATION_SQL, sf001) > 0


def test_reachable_matches_sql(spark, sf001):
    assert assert_same_rows(tj.graph_reachable(spark, sf001), tj.GRAPH_REACHABLE_SQL, sf001) > 0


def test_graph_small(spark):
    # A graph that forks and rejoins, made up for the test.
    arcs = spark.createDataFrame([("s", "a"), ("s", "b"), ("a", "c"), ("b", "c"), ("c", "t"), ("t", "s")],
                                 "src string, dst string")
    reach = {r.node: r.hops for r in graph.reachable(arcs, "s").collect()}
    assert reach == {"a": 1, "b": 1, "c": 2, "t": 3, "s": 4}
    paths = sorted(tuple(r.path) for r in graph.simple_paths(arcs, "s").collect())
    assert ("s", "a", "c", "t") in paths and ("s", "b", "c", "t") in paths and len(paths) == 6
    short = sorted(tuple(r.path) for r in graph.all_shortest_paths(graph.undirected(arcs), "a", "b").collect())
    assert short == [("a", "c", "b"), ("a", "s", "b")]


def test_tree_queries_run(spark, sf0001):
    for q in (tj.tree_build, tj.tree_ancestors, tj.tree_node_count, tj.tree_child_sums, tj.tree_verify_rates,
              tj.tree_verify_amounts, tj.tree_flatten, tj.tree_traversals, tj.tree_reset, tj.tree_increment,
              tj.tree_subtree, tj.share_totals, tj.tree_clean_edges, tj.tree_effective_rate,
              tj.graph_paths, tj.shortest_paths):
        df = q(spark, sf0001)
        df.collect()


def test_searches_broadcast_nothing(spark):
    arcs = spark.createDataFrame([("a", "b"), ("b", "d"), ("a", "c"), ("c", "d"), ("d", "e")], "src string, dst string")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, "1")
    try:
        paths = sorted(tuple(r) for r in graph.all_shortest_paths(graph.undirected(arcs), "a", "e").collect())
        assert paths == [(["a", "b", "d", "e"], 3), (["a", "c", "d", "e"], 3)]
        assert {tuple(r) for r in graph.reachable(arcs, "a").collect()} == {("b", 1), ("c", 1), ("d", 2), ("e", 3)}
        assert graph.simple_paths(arcs, "a").count() == 6
    finally:
        spark.conf.unset(limit)
