"""Data-quality expectations compiled into a single aggregate.

A suite is a JSON document listing checks with their arguments.  Checks are
built from a registry of column-expression builders (no ``eval``), every
value check of the suite is evaluated in one ``agg`` over the table, and the
result is one row per check: ``check, success, element_count,
unexpected_count, observed``.  Value checks skip NULLs; only ``not_null``
counts them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_COLUMNS = ["check", "success", "element_count", "unexpected_count", "observed"]


@dataclass
class Check:
    """One expectation: a name, a kind from the registry and its arguments."""

    name: str
    kind: str
    args: dict = field(default_factory=dict)

    def to_json(self) -> dict:
        return {"name": self.name, "kind": self.kind, "args": self.args}


@dataclass
class _Compiled:
    aggregates: list[Column]
    result: Callable[[], Column]
    row_failure: Column | None = None


def _in_set(df: DataFrame, name: str, column: str, values: Sequence) -> _Compiled:
    c = F.col(column)
    bad = c.isNotNull() & ~c.isin(list(values))
    aggs = [F.count_if(c.isNotNull()).alias(f"{name}__n"), F.count_if(bad).alias(f"{name}__bad")]
    return _Compiled(aggs, lambda: _row(name, F.col(f"{name}__bad") == 0, F.col(f"{name}__n"),
                                        F.col(f"{name}__bad"), F.lit(None)), bad)


def _not_null(df: DataFrame, name: str, column: str) -> _Compiled:
    c = F.col(column)
    aggs = [F.count(F.lit(1)).alias(f"{name}__n"), F.count_if(c.isNull()).alias(f"{name}__bad")]
    return _Compiled(aggs, lambda: _row(name, F.col(f"{name}__bad") == 0, F.col(f"{name}__n"),
                                        F.col(f"{name}__bad"), F.lit(None)), c.isNull())


def _exists(df: DataFrame, name: str, column: str) -> _Compiled:
    ok = column in df.columns
    return _Compiled([], lambda: _row(name, F.lit(ok), F.lit(0), F.lit(0), F.lit(None)))


def _type_in(df: DataFrame, name: str, column: str, types: Sequence[str]) -> _Compiled:
    observed = df.schema[column].dataType.simpleString() if column in df.columns else None
    return _Compiled([], lambda: _row(name, F.lit(observed in set(types)), F.lit(0), F.lit(0), F.lit(observed)))


def _schema(df: DataFrame, name: str, exists: str, column: str, types: Sequence[str]) -> _Compiled:
    observed = df.schema[column].dataType.simpleString() if column in df.columns else None
    ok = exists in df.columns and observed in set(types)
    return _Compiled([], lambda: _row(name, F.lit(ok), F.lit(0), F.lit(0), F.lit(observed)))


def _max_between(df: DataFrame, name: str, column: str, low, high) -> _Compiled:
    c = F.col(column)
    aggs = [F.count_if(c.isNotNull()).alias(f"{name}__n"), F.max(c).alias(f"{name}__max")]

    def result() -> Column:
        m = F.col(f"{name}__max")
        ok = F.coalesce(m.between(F.lit(low), F.lit(high)), F.lit(False))
        return _row(name, ok, F.col(f"{name}__n"), F.when(ok, 0).otherwise(1), m.cast("string"))
    return _Compiled(aggs, result, c.isNotNull() & ~c.between(F.lit(low), F.lit(high)))


def _regex(df: DataFrame, name: str, column: str, pattern: str, condition: str | None = None) -> _Compiled:
    c = F.col(column)
    cond = F.coalesce(F.expr(condition).cast("boolean"), F.lit(False)) if condition else F.lit(True)
    examined = cond & c.isNotNull()
    bad = examined & ~c.rlike(rf"\A(?:{pattern})\z")
    aggs = [F.count_if(examined).alias(f"{name}__n"), F.count_if(bad).alias(f"{name}__bad")]
    return _Compiled(aggs, lambda: _row(name, F.col(f"{name}__bad") == 0, F.col(f"{name}__n"),
                                        F.col(f"{name}__bad"), F.lit(None)), bad)


def _row_count(df: DataFrame, name: str, expected: int) -> _Compiled:
    aggs = [F.count(F.lit(1)).alias(f"{name}__n")]
    return _Compiled(aggs, lambda: _row(name, F.col(f"{name}__n") == F.lit(expected), F.col(f"{name}__n"),
                                        F.lit(0), F.col(f"{name}__n").cast("string")))


REGISTRY: Mapping[str, Callable[..., _Compiled]] = {
    "in_set": _in_set,
    "not_null": _not_null,
    "exists": _exists,
    "type_in": _type_in,
    "schema": _schema,
    "max_between": _max_between,
    "regex": _regex,
    "row_count": _row_count,
}


def _row(name: str, success: Column, n: Column, bad: Column, observed: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), success.alias("success"), n.cast("bigint").alias("element_count"),
                    bad.cast("bigint").alias("unexpected_count"), observed.cast("string").alias("observed"))


def suite_to_json(checks: Sequence[Check], suite_name: str = "suite") -> str:
    return json.dumps({"suite": suite_name, "checks": [c.to_json() for c in checks]})


def suite_from_json(text: str) -> list[Check]:
    doc = json.loads(text)
    return [Check(c["name"], c["kind"], dict(c.get("args", {}))) for c in doc["checks"]]


def save_suite(spark: SparkSession, checks: Sequence[Check], path: str) -> None:
    """Write the suite document as one text file to (shared) storage."""
    spark.createDataFrame([(suite_to_json(checks),)], "value string").coalesce(1).write.text(path)


def load_suite(spark: SparkSession, path: str) -> list[Check]:
    """Read a suite document written by :func:`save_suite`."""
    text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    return suite_from_json(text)


def _compile(df: DataFrame, checks: Sequence[Check]) -> list[_Compiled]:
    out = []
    for c in checks:
        if c.kind not in REGISTRY:
            raise ValueError(f"unknown check kind {c.kind!r}")
        out.append(REGISTRY[c.kind](df, c.name, **c.args))
    return out


def run_suite(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check in one pass over ``df``; one result row per check, in suite order."""
    compiled = _compile(df, checks)
    aggs = [a for c in compiled for a in c.aggregates]
    base = df.agg(*aggs) if aggs else df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return base.select(F.inline(F.array(*[c.result() for c in compiled]))).select(*RESULT_COLUMNS)


def unexpected_rows(df: DataFrame, checks: Sequence[Check], keep: Sequence[str]) -> DataFrame:
    """Rows failing any row-level check, with the failed check names in suite order."""
    compiled = _compile(df, checks)
    names = [F.when(c.row_failure, F.lit(chk.name)) for chk, c in zip(checks, compiled) if c.row_failure is not None]
    failed = F.filter(F.array(*names), lambda x: x.isNotNull())
    return df.select(*keep, failed.alias("failed")).filter(F.size("failed") > 0)


def validate(df: DataFrame, rules: Sequence[tuple[str, Column]], keep: Sequence[str]) -> DataFrame:
    """Record validation: ``errors`` lists the names of failed rules in order; ``valid`` when none failed.

    Each rule is ``(name, passes)`` where ``passes`` is a boolean column (NULL
    counts as a failure).
    """
    errs = F.filter(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(n)) for n, ok in rules]),
                    lambda x: x.isNotNull())
    return df.select(*keep, errs.alias("errors")).withColumn("valid", F.size("errors") == 0)
