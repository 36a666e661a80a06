"""Ordered correction rules: ``(column, set expression, where condition)`` applied one after another.

Each rule sees the row as earlier rules left it.  A rule becomes one
projection: the condition (NULL counts as false) selects rows, the target
column takes the new value cast to its type, and a counter records the hit.
Rules are configuration, a few hundred at most, so they are read to the
driver and compiled into SQL expressions; the data never leaves Spark.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import checkpoint_root

HITS = "rules_matched"


def rules_from_table(rules: DataFrame, order: str = "rule_id", column: str = "col_name",
                     set_expr: str = "set_expr", where_expr: str = "where_expr") -> list[tuple[str, str, str]]:
    """Read an ordered rule table into ``(column, set, where)`` tuples."""
    return [(r[column], r[set_expr], r[where_expr]) for r in rules.orderBy(order).collect()]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_QUOTED = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"")
_WORD = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def _reads(expr: str, columns: set[str]) -> set[str]:
    """Columns an expression may read: every identifier outside quoted text that names a column."""
    return {w.lower() for w in _WORD.findall(_QUOTED.sub(" ", expr)) if w.lower() in columns}


def fold_rules(rules: Sequence[tuple[str, str, str]], columns: Sequence[str]) -> list[list[tuple[str, str, str]]]:
    """Split the chain into runs of rules that may share one projection.

    A rule joins the current run when it neither reads nor sets a column an
    earlier rule of the run sets; every rule of a run then sees the row as
    the rules before the run left it, exactly as in the one-by-one chain.
    Reads are over-approximated from the expression text, which can only
    make runs shorter, never wrong.
    """
    names = {c.lower() for c in columns}
    runs: list[list[tuple[str, str, str]]] = []
    written: set[str] = set()
    for rule in rules:
        column, set_expr, where_expr = rule
        reads = _reads(set_expr, names) | _reads(where_expr, names)
        if not runs or column.lower() in written or reads & written:
            runs.append([])
            written = set()
        runs[-1].append(rule)
        written.add(column.lower())
    return runs


def apply_rules(df: DataFrame, rules: Sequence[tuple[str, str, str]], hits: str = HITS,
                checkpoint_every: int = 0, fold: bool = True) -> DataFrame:
    """Apply rules in order; adds ``hits``, the number of rules whose condition held for the row.

    The chain is stated as one SQL query of nested projections, so it is
    analysed once; building it step by step through the DataFrame API would
    re-analyse the growing plan after every rule.  With ``fold``, runs of
    independent rules share one projection (see :func:`fold_rules`), which
    keeps the plan shallow.  A column that a projection rewrites is
    referenced twice by the next, so Catalyst keeps the projections apart
    instead of inlining them into one expression that grows with every rule.
    With ``checkpoint_every`` > 0 the lineage is cut after about that many
    rules, in the shared folder named by ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    columns = [c for c in df.columns if c != hits]
    for i, (column, _, _) in enumerate(rules, start=1):
        if column not in types:
            raise ValueError(f"rule {i} sets unknown column {column!r}")
    if checkpoint_every:
        checkpoint_root(spark)
    runs = fold_rules(rules, columns) if fold else [[r] for r in rules]
    view = f"_rules_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    query = f"SELECT {', '.join(_q(c) for c in columns)}, 0 AS {_q(hits)} FROM {view}"
    done = since_cut = 0
    for k, run in enumerate(runs, start=1):
        conds = {}
        for column, set_expr, where_expr in run:
            cond = f"coalesce(CAST(({where_expr}) AS BOOLEAN), false)"
            conds[column] = (cond, set_expr)
        picked = [f"CASE WHEN {conds[c][0]} THEN CAST(({conds[c][1]}) AS {types[c]}) ELSE {_q(c)} END AS {_q(c)}"
                  if c in conds else _q(c) for c in columns]
        counted = " + ".join(f"CAST({cond} AS INT)" for cond, _ in conds.values())
        query = f"SELECT {', '.join(picked)}, {_q(hits)} + {counted} AS {_q(hits)} FROM ({query}) r{k}"
        done += len(run)
        since_cut += len(run)
        if checkpoint_every and since_cut >= checkpoint_every and done < len(rules):
            out = spark.sql(query).checkpoint(eager=True)
            spark.catalog.dropTempView(view)
            view = f"_rules_{uuid.uuid4().hex}"
            out.createOrReplaceTempView(view)
            query = f"SELECT * FROM {view}"
            since_cut = 0
    out = spark.sql(query)
    spark.catalog.dropTempView(view)
    return out


def flagged_rows(corrected: DataFrame, hits: str = HITS, materialize: bool = True) -> DataFrame:
    """Only rows that at least one rule touched.

    A filter on the hit counter would otherwise be pushed down through every
    rule projection, substituting each column by its definition at each
    level, which grows exponentially with the number of rules.  The
    corrected table is therefore written once (to the shared checkpoint
    folder) and filtered from there.
    """
    if materialize:
        checkpoint_root(corrected.sparkSession)
        corrected = corrected.checkpoint(eager=True)
    return corrected.filter(F.col(hits) > 0)


def rule_counts(corrected: DataFrame, hits: str = HITS) -> DataFrame:
    """How many rows were touched and how many rule hits there were in total."""
    return corrected.agg(F.count_if(F.col(hits) > 0).alias("rows_touched"), F.sum(hits).alias("rule_hits"))


def compile_rules(rules: Iterable[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """Validate the shape of a rule list (three texts per rule)."""
    out = []
    for rule in rules:
        column, set_expr, where_expr = rule
        if not (column and set_expr and where_expr):
            raise ValueError(f"incomplete rule {rule!r}")
        out.append((column, set_expr, where_expr))
    return out
