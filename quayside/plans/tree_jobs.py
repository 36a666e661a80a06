"""Hierarchy and graph jobs over ``account_edges`` (and ``transactions`` for amounts).

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.  The
node table is built once per job by path doubling; every other result is derived from it with row-local expressions or one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import graph, hierarchy, records
from quayside.session import scratch_path
from quayside.sources import outputs
from quayside.sources.tables import read_table

DEFAULT_ACCOUNT = "0000000001"
DEFAULT_PATH = ["root", DEFAULT_ACCOUNT]
OTHER_ACCOUNT = "0000000002"
INCREMENT = 1000.0


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_edges")


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.clean_edges(_edges(spark, data_dir))


def top_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per top account: valid transactions summed exactly and rounded half-even to 3 places."""
    valid = records.validate_transactions(read_table(spark, data_dir, "transactions"), keep_all=True).filter("valid")
    return valid.groupBy(F.col("account_no").alias("code")).agg(
        F.bround(F.sum(F.col("amount").cast("decimal(24,6)")), 3).cast(hierarchy.AMOUNT).alias("amount"))


def nodes(spark: SparkSession, data_dir: str, with_amounts: bool = False) -> DataFrame:
    amounts = top_amounts(spark, data_dir) if with_amounts else None
    return hierarchy.build_nodes(_cleaned(spark, data_dir), amounts)


def tree_clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw edges with missing or self parents set to root and missing rates set to 100."""
    return _cleaned(spark, data_dir)


def share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parent: number of child edges, rate sum, and whether the percentages total exactly 100."""
    e = _cleaned(spark, data_dir).filter(F.col("parent_code") != hierarchy.ROOT)
    return e.groupBy("parent_code").agg(
        F.count(F.lit(1)).alias("children"), F.sum("rate").alias("rate_sum"),
        (F.sum(F.round(F.col("rate") * 100).cast("bigint")) == 10000).alias("exact"))


def tree_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per node of each account tree; edges left out of every tree go to ``out`` with the reason."""
    cleaned = _cleaned(spark, data_dir)
    built = hierarchy.build_nodes(cleaned)
    outputs.export(hierarchy.rejected_edges(cleaned, built), out or scratch_path(spark, "rejected-edges"))
    n = hierarchy.with_sibling_pos(built)
    return n.select("path", F.col("level").cast("int"), "code", "rate", "parent_code", "sibling_pos",
                    F.element_at("path", 2).alias("top_code"))


def tree_rejected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges left out of every tree, with the reason."""
    cleaned = _cleaned(spark, data_dir)
    return hierarchy.rejected_edges(cleaned, hierarchy.build_nodes(cleaned))


def tree_effective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall percentage of each node: the product of percentages down its path."""
    return nodes(spark, data_dir).select("path", "overall_rate")


def tree_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestors of every node from the root down."""
    return hierarchy.ancestors(nodes(spark, data_dir))


def tree_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every node's subtree, the node included."""
    return hierarchy.subtree_sizes(nodes(spark, data_dir))


def tree_subtree(spark: SparkSession, data_dir: str, code: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Every node in the subtree of each occurrence of an account."""
    return hierarchy.subtree_of(nodes(spark, data_dir), code)


def ownership_allocation(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every node with its level, rate, overall rate and allocated amount.

    Below ``out`` (by default a new folder on the shared storage) it leaves
    the ``nodes``, the ``rejected_edges`` with the reason, and what both checks
    found in ``rate_findings`` and ``amount_findings``.
    """
    out = out or scratch_path(spark, "ownership-allocation")
    cleaned = _cleaned(spark, data_dir)
    n = outputs.saved(hierarchy.build_nodes(cleaned, top_amounts(spark, data_dir)), f"{out}/nodes")
    outputs.export(hierarchy.rejected_edges(cleaned, n), f"{out}/rejected_edges")
    outputs.export(hierarchy.verify_rates(n), f"{out}/rate_findings")
    outputs.export(hierarchy.verify_amounts(n), f"{out}/amount_findings")
    return n.select("path", F.col("level").cast("int"), "code", "rate", "overall_rate",
                    F.col("amount").cast(hierarchy.OUT_AMOUNT).alias("amount"))


def tree_child_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of child rates and allocated child amounts per node; a leaf reports its own."""
    return hierarchy.child_sums(nodes(spark, data_dir, with_amounts=True)).select(
        "path", "child_rate_sum", "child_amount_sum")


def tree_verify_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose child rates do not total 100, and leaves with a rate outside 0..100."""
    return hierarchy.verify_rates(nodes(spark, data_dir, with_amounts=True))


def tree_verify_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose allocated child amounts do not add up to their own amount."""
    return hierarchy.verify_amounts(nodes(spark, data_dir, with_amounts=True))


def tree_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-order listing of every tree with level, rates, amount and an indented line."""
    return hierarchy.flatten(nodes(spark, data_dir, with_amounts=True)).withColumn(
        "level", F.col("level").cast("int"))


def tree_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-, post- and level-order positions of every node within its tree."""
    return hierarchy.traversals(nodes(spark, data_dir))


def tree_inorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-order position of every node within its tree."""
    return hierarchy.inorder_positions(nodes(spark, data_dir))


def tree_reset(spark: SparkSession, data_dir: str, path: list[str] | None = None) -> DataFrame:
    """Amounts with one node's whole subtree zeroed."""
    return hierarchy.reset_amounts(nodes(spark, data_dir, with_amounts=True), path or DEFAULT_PATH)


def tree_increment(spark: SparkSession, data_dir: str, path: list[str] | None = None,
                   amount: float = INCREMENT) -> DataFrame:
    """Amounts after adding to one node and re-splitting its new total over its subtree."""
    return hierarchy.increment_amounts(nodes(spark, data_dir, with_amounts=True), path or DEFAULT_PATH, amount)


def _arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.arcs_from_edges(_edges(spark, data_dir), "parent_code", "code")


def graph_reachable(spark: SparkSession, data_dir: str, start: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Accounts reachable from a start account along ownership edges, with the fewest hops."""
    return graph.reachable(_arcs(spark, data_dir), start)


def graph_paths(spark: SparkSession, data_dir: str, start: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Every cycle-free path from a start account along ownership edges."""
    return graph.simple_paths(_arcs(spark, data_dir), start)


def shortest_paths(spark: SparkSession, data_dir: str, a: str = DEFAULT_ACCOUNT, b: str = OTHER_ACCOUNT) -> DataFrame:
    """All shortest undirected paths between two accounts."""
    return graph.all_shortest_paths(graph.undirected(_arcs(spark, data_dir)), a, b)


# DuckDB statement of the node table with allocated amounts (exact decimals, half-even rounding).
OWNERSHIP_ALLOCATION_SQL = """
WITH RECURSIVE cleaned AS (
  SELECT edge_id, CASE WHEN parent_code IS NULL OR parent_code = '' OR parent_code = code THEN 'root'
                       ELSE parent_code END AS parent_code,
         code, coalesce(rate, 100.0) AS rate
  FROM account_edges
), e AS (
  SELECT min(edge_id) AS edge_id, parent_code, code, arg_min(rate, edge_id) AS rate
  FROM cleaned GROUP BY parent_code, code
), valid AS (
  SELECT account_no, amount FROM transactions
  WHERE amount IS NOT NULL AND amount >= 0 AND value_date IS NOT NULL AND txn_type IN ('INT', 'DIV')
), tops AS (
  SELECT account_no AS code, round_even(sum(CAST(amount AS DECIMAL(24,6))), 3) AS amount FROM valid GROUP BY account_no
), n AS (
  SELECT ['root', e.code] AS path, 1 AS level, e.code, e.rate, 100.0 * e.rate / 100.0 AS overall_rate,
         CAST(coalesce(t.amount, 0) AS DECIMAL(24,3)) AS amount
  FROM e LEFT JOIN tops t ON t.code = e.code WHERE e.parent_code = 'root'
  UNION ALL
  SELECT list_append(n.path, e.code), n.level + 1, e.code, e.rate, n.overall_rate * e.rate / 100.0,
         CAST(round_even(CAST(n.amount AS DECIMAL(16,3)) * (CAST(CAST(e.rate AS VARCHAR) AS DECIMAL(19,16)) * CAST(0.01 AS DECIMAL(3,2))), 3)
              AS DECIMAL(24,3))
  FROM n JOIN e ON e.parent_code = n.code AND NOT list_contains(n.path, e.code)
)
SELECT path, CAST(level AS INTEGER) AS level, code, rate, overall_rate, CAST(amount AS DECIMAL(38,3)) AS amount FROM n
"""

GRAPH_REACHABLE_SQL = """
WITH RECURSIVE arcs AS (
  SELECT DISTINCT parent_code AS src, code AS dst FROM account_edges
  WHERE parent_code IS NOT NULL AND parent_code <> '' AND code IS NOT NULL AND code <> ''
), r(node, hops) USING KEY (node) AS (
  SELECT dst, 1 FROM arcs WHERE src = '0000000001'
  UNION
  SELECT a.dst, min(r.hops) + 1 FROM r JOIN arcs a ON a.src = r.node
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r p WHERE p.node = a.dst AND p.hops <= r.hops + 1)
  GROUP BY a.dst
)
SELECT node, CAST(hops AS INTEGER) AS hops FROM r
"""
