"""Ownership hierarchies as edge tables: clean, expand into trees, chain rates, allocate, verify, list.

A node is identified by its *path*, the codes from ``root`` down to it, so a
code under two parents is two nodes.  Paths grow by doubling: each round joins
every stretch of edges with the stretches above it, so a tree of any depth
takes about as many rounds as the logarithm of its depth.  Every node carries
arrays of its ancestors' edge ids (the sibling order) and rates, so overall
rates, allocated amounts and the tree operators afterwards are row-local
expressions or a single grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators import numbering
from quayside.session import checkpoint_root

ROOT = "root"
AMOUNT = "decimal(24,3)"
OUT_AMOUNT = "decimal(38,3)"

# A product of these two types is exact in 38 digits: amounts below 10**15, rates with all digits of a double from 1 up.
_EXACT_AMOUNT, _EXACT_RATE = "decimal(18,3)", "decimal(19,16)"

# numpy.isclose defaults, as used by the checks: atol + rtol * |expected|.
AMOUNT_ATOL, AMOUNT_RTOL = 0.001, 1e-5
RATE_ATOL, RATE_RTOL = 1e-8, 1e-5


def clean_edges(edges: DataFrame) -> DataFrame:
    """NULL, empty or self parents become ``root``; NULL rates become 100 (0 stays 0)."""
    parent = F.col("parent_code")
    top = parent.isNull() | (parent == "") | (parent == F.col("code"))
    return edges.select(
        "edge_id",
        F.when(top, F.lit(ROOT)).otherwise(parent).alias("parent_code"),
        "code",
        F.coalesce(F.col("rate"), F.lit(100.0)).alias("rate"),
    )


def first_edges(cleaned: DataFrame) -> DataFrame:
    """Of repeated (parent, code) edges keep the one with the lowest edge id."""
    first = cleaned.groupBy("parent_code", "code").agg(F.min(F.struct("edge_id", "rate")).alias("e"))
    return first.select("e.edge_id", "parent_code", "code", "e.rate")


def split_amount(amount: Column, rates: Column) -> Column:
    """What is left of ``amount`` at the end of a chain of percentages, rounded half-even to 3 places at every step."""
    def step(left: Column, rate: Column) -> Column:
        # Rounding rate * amount to 1 place is rounding a hundredth of it to 3.
        return (F.bround(left.cast(_EXACT_AMOUNT) * rate.cast(_EXACT_RATE), 1) * F.lit("0.01").cast("decimal(3,2)")).cast(AMOUNT)

    return F.aggregate(rates, amount.cast(AMOUNT), step)


def _chains(edges: DataFrame) -> DataFrame:
    """Every way up from each edge to a parent that no edge leads to.

    Columns: ``top`` (that parent), and ``codes``, ``seq`` and ``rates`` of the
    edges from there down.  Ways that meet a code twice are left out.
    """
    ends = edges.select("code").distinct().select(F.col("code").alias("_code"), F.lit(True).alias("_open"))

    def marked(chains: DataFrame) -> DataFrame:
        return (chains.where(~F.array_contains("codes", F.col("top"))).join(ends, F.col("top") == F.col("_code"), "left")
                .withColumn("open", F.col("_open").isNotNull()).drop("_code", "_open"))

    chains = marked(edges.select(F.col("parent_code").alias("top"), F.array("code").alias("codes"), F.array("edge_id").alias("seq"),
                                 F.array("rate").alias("rates"))).checkpoint(eager=True)
    done = [chains.where("not open")]
    while not chains.where("open").isEmpty():
        above = chains.select(F.element_at("codes", -1).alias("_at"), F.col("top").alias("_top"), F.col("codes").alias("_codes"),
                              F.col("seq").alias("_seq"), F.col("rates").alias("_rates"))
        longer = chains.where("open").join(above, (F.col("top") == F.col("_at")) & ~F.arrays_overlap("codes", "_codes"))
        longer = marked(longer.select(F.col("_top").alias("top"), *[F.concat(f"_{c}", c).alias(c) for c in ("codes", "seq", "rates")]))
        # Finished stretches stay in the table that later rounds look up.
        longer = longer.checkpoint(eager=True)
        done.append(longer.where("not open"))
        chains = chains.where("not open").unionByName(longer)
    every = done[0]
    for part in done[1:]:
        every = every.unionByName(part)
    return every.drop("open")


def build_nodes(edges: DataFrame, top_amounts: DataFrame | None = None) -> DataFrame:
    """Expand cleaned edges into one row per node.

    Columns: ``path`` (codes from root), ``level``, ``code``, ``rate``,
    ``parent_code``, ``edge_id``, ``seq`` (edge ids along the path, which
    orders siblings), ``rates`` (rates along the path), ``overall_rate`` and,
    when ``top_amounts`` (``code, amount``) is given, ``amount``.
    """
    checkpoint_root(edges.sparkSession)
    chains = _chains(first_edges(edges).checkpoint(eager=True)).where(F.col("top") == ROOT)
    path = F.concat(F.array(F.lit(ROOT)), "codes")
    nodes = chains.select(
        path.alias("path"), F.size("codes").alias("level"), F.element_at("codes", -1).alias("code"),
        F.element_at("rates", -1).alias("rate"), F.element_at(path, -2).alias("parent_code"), F.element_at("seq", -1).alias("edge_id"),
        "seq", "rates", F.aggregate("rates", F.lit(100.0), lambda left, rate: left * rate / 100.0).alias("overall_rate"))
    if top_amounts is None:
        return nodes
    amounts = top_amounts.select(F.col("code").alias("_top"), F.col("amount").alias("_amount"))
    below = F.slice("rates", 2, F.size("rates"))
    return (nodes.join(amounts, F.element_at("path", 2) == F.col("_top"), "left")
            .withColumn("amount", split_amount(F.coalesce("_amount", F.lit(0)), below)).drop("_top", "_amount"))


def leaves(nodes: DataFrame) -> DataFrame:
    """Nodes without children."""
    parents = nodes.select(F.slice("path", 1, F.size("path") - 1).alias("path")).distinct()
    return nodes.join(parents, "path", "left_anti")


def rejected_edges(cleaned: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges that are not part of any tree, with the ``reason``.

    - ``repeated_sibling``: an earlier edge has the same parent and code
    - ``unknown_parent``: the edge hangs, directly or not, from a parent that is no account
    - ``loop``: the edge leads back to an account above it, or hangs from such a loop only
    """
    first = first_edges(cleaned)
    repeated = cleaned.join(first.select("edge_id"), "edge_id", "left_anti").withColumn("reason", F.lit("repeated_sibling"))
    unreached = first.join(nodes.select("edge_id").distinct(), "edge_id", "left_anti").checkpoint(eager=True)
    lost = _chains(unreached).join(nodes.select(F.col("code").alias("top")).distinct(), "top", "left_anti")
    lost = lost.select(F.element_at("seq", -1).alias("edge_id")).distinct().withColumn("_lost", F.lit(True))
    reason = F.when(F.col("_lost"), F.lit("unknown_parent")).otherwise(F.lit("loop"))
    columns = ["edge_id", "parent_code", "code", "rate", "reason"]
    return repeated.select(*columns).union(unreached.join(lost, "edge_id", "left").withColumn("reason", reason).select(*columns))


def with_sibling_pos(nodes: DataFrame) -> DataFrame:
    """1-based place of each node among its siblings (same parent path), by edge id."""
    per_parent = nodes.withColumn("_pp", F.slice("path", 1, F.size("path") - 1))
    ranked = numbering.row_number_within(per_parent, ["_pp"], [F.col("edge_id")], "sibling_pos")
    return ranked.withColumn("sibling_pos", F.col("sibling_pos").cast("int")).drop("_pp")


def ancestors(nodes: DataFrame) -> DataFrame:
    """Ancestors from the root down, without the node itself."""
    return nodes.select("path", "code", F.slice("path", 1, F.size("path") - 1).alias("ancestors"))


def _prefixes(nodes: DataFrame) -> DataFrame:
    """One row per (node, ancestor-or-self below root): ``prefix`` is that node's path."""
    return nodes.select("path", F.explode(F.sequence(F.lit(2), F.size("path"))).alias("_k")).select(
        "path", F.slice("path", 1, F.col("_k")).alias("prefix"))


def subtree_sizes(nodes: DataFrame) -> DataFrame:
    """Number of nodes in each node's subtree, the node included."""
    return _prefixes(nodes).groupBy(F.col("prefix").alias("path")).agg(F.count(F.lit(1)).alias("subtree_size"))


def subtree_of(nodes: DataFrame, code: str) -> DataFrame:
    """Every node below (and including) each occurrence of ``code``, with the occurrence's path and root."""
    marked = nodes.select("path", "code", F.explode(F.sequence(F.lit(2), F.size("path"))).alias("_k"))
    hits = marked.filter(F.element_at("path", F.col("_k")) == F.lit(code))
    return hits.select(F.slice("path", 1, F.col("_k")).alias("anchor_path"), "path", "code",
                       F.element_at("path", 2).alias("root_code"))


def in_subtree(path: Column, prefix: Sequence[str]) -> Column:
    """Whether ``path`` starts with ``prefix``."""
    p = F.array(*[F.lit(x) for x in prefix])
    return (F.size(path) >= len(prefix)) & (F.slice(path, 1, len(prefix)) == p)


def child_sums(nodes: DataFrame) -> DataFrame:
    """Sum of direct children's rates and amounts; a leaf reports its own rate and amount."""
    kids = nodes.groupBy(F.slice("path", 1, F.size("path") - 1).alias("path")).agg(
        F.sum("rate").alias("_crate"), F.sum("amount").alias("_camt"), F.count(F.lit(1)).alias("_n"))
    joined = nodes.join(kids, "path", "left")
    return joined.select(
        "path", "level", "code", "rate", "amount", F.col("_n").isNotNull().alias("has_children"),
        F.coalesce("_crate", "rate").alias("child_rate_sum"),
        F.coalesce("_camt", "amount").cast(OUT_AMOUNT).alias("child_amount_sum"))


def verify_rates(nodes: DataFrame) -> DataFrame:
    """Nodes whose child rates do not total 100, and leaves with a rate outside 0..100; every level."""
    sums = child_sums(nodes)
    bad_children = F.col("has_children") & (F.abs(F.col("child_rate_sum") - 100.0) > RATE_ATOL + RATE_RTOL * 100.0)
    bad_leaf = ~F.col("has_children") & ((F.col("rate") < 0) | (F.col("rate") > 100))
    return sums.filter(bad_children | bad_leaf).select(
        "path", F.when(bad_children, F.lit("child_rates")).otherwise(F.lit("leaf_rate")).alias("problem"),
        "child_rate_sum")


def verify_amounts(nodes: DataFrame) -> DataFrame:
    """Nodes with children whose allocated child amounts do not add up to their own amount."""
    sums = child_sums(nodes)
    diff = F.abs(F.col("child_amount_sum").cast("double") - F.col("amount").cast("double"))
    tol = AMOUNT_ATOL + AMOUNT_RTOL * F.abs(F.col("amount").cast("double"))
    return sums.filter(F.col("has_children") & (diff > tol)).select(
        "path", F.col("amount").cast(OUT_AMOUNT).alias("amount"), "child_amount_sum")


def reset_amounts(nodes: DataFrame, prefix: Sequence[str]) -> DataFrame:
    """Zero the amounts of the node at ``prefix`` and its whole subtree."""
    return nodes.select("path", F.when(in_subtree(F.col("path"), prefix), F.lit(0)).otherwise(F.col("amount"))
                        .cast(OUT_AMOUNT).alias("amount"))


def increment_amounts(nodes: DataFrame, prefix: Sequence[str], amount: float) -> DataFrame:
    """Add ``amount`` at the node ``prefix`` and re-split its new total over its subtree.

    Descendants are recomputed row by row from the new total and the rates
    below the node, rounding at every level; ancestors and other nodes keep
    their amounts.
    """
    depth = len(prefix)
    anchor = F.array(*[F.lit(x) for x in prefix])
    target = nodes.filter(F.col("path") == anchor).select(
        F.col("path").alias("_anchor"),
        (F.col("amount").cast(AMOUNT) + F.lit(amount).cast(AMOUNT)).cast(AMOUNT).alias("_new"))
    keyed = nodes.withColumn("_anchor", F.when(F.size("path") >= depth, F.slice("path", 1, depth)))
    joined = keyed.join(target, "_anchor", "left")
    below = F.slice("rates", depth, F.size("path") - depth)
    new_amount = F.when(F.col("_new").isNotNull(), split_amount(F.col("_new"), below)).otherwise(F.col("amount"))
    return joined.select("path", new_amount.cast(OUT_AMOUNT).alias("amount"))


def flatten(nodes: DataFrame, indent: str = "  ") -> DataFrame:
    """Pre-order listing of the whole forest (siblings and top nodes by edge id), with an indented line."""
    numbered = numbering.global_row_number(nodes, [F.col("seq")], "position")
    return numbered.select(
        "position", "path", "level", "code", "rate", "overall_rate", F.col("amount").cast(OUT_AMOUNT).alias("amount"),
        F.concat(F.repeat(F.lit(indent), F.col("level") - 1), F.col("code")).alias("display"))


def traversals(nodes: DataFrame) -> DataFrame:
    """Pre-, post- and level-order positions of every node within its top node's tree.

    Pre-order sorts by the edge-id path; post-order appends a maximal
    element so a node follows its descendants; level order sorts by level,
    then pre-order.
    """
    top = F.element_at("path", 2)
    keyed = nodes.select("path", top.alias("top_code"), "level", "seq",
                         F.concat("seq", F.array(F.lit(2**63 - 1))).alias("_post"))
    pre = numbering.row_number_within(keyed, ["top_code"], [F.col("seq")], "pre_pos")
    post = numbering.row_number_within(pre, ["top_code"], [F.col("_post")], "post_pos")
    lvl = numbering.row_number_within(post, ["top_code"], [F.col("level"), F.col("seq")], "level_pos")
    return lvl.select("path", "top_code", "pre_pos", "post_pos", "level_pos")


def inorder_positions(nodes: DataFrame) -> DataFrame:
    """In-order position of every node within its top node's tree, as ``path, top_code, in_pos``.

    A node comes after the subtree of its first child and before those of its
    other children, so a binary tree reads left, node, right.  Starting from
    pre-order, a node moves ahead of each ancestor that it sits below through
    a first child, and behind the subtree of its own first child.
    """
    parent = F.slice("path", 1, F.size("path") - 1)
    numbered = numbering.row_number_within(nodes.select("path", F.element_at("path", 2).alias("top_code"), "seq"), ["top_code"], [F.col("seq")], "pre_pos")
    firsts = (nodes.where("level > 1").groupBy(parent.alias("parent")).agg(F.min_by("path", "edge_id").alias("prefix"))
              .checkpoint(eager=True))
    steps = _prefixes(nodes).join(firsts.select("prefix"), "prefix")
    ahead = steps.groupBy("path").agg(F.count(F.lit(1)).alias("ahead"))
    behind = steps.groupBy("prefix").agg(F.count(F.lit(1)).alias("behind")).join(firsts, "prefix").select(F.col("parent").alias("path"), "behind")
    return numbered.join(ahead, "path", "left").join(behind, "path", "left").select(
        "path", "top_code", (F.col("pre_pos") - F.coalesce("ahead", F.lit(0)) + F.coalesce("behind", F.lit(0))).alias("in_pos"))
