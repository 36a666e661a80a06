"""Catalog tables and views: typed defaults, serial numbers, emptying, view definitions.

Tables are Parquet tables in the session catalog, stored at a location the
caller gives (on a cluster, shared storage).  Omitted columns take the
column's declared ``DEFAULT`` through Spark SQL's own ``INSERT`` with a
column list; serial columns are numbered on the executors by
``global_row_number`` after the table's current maximum, so a load of any
size is numbered without one task seeing all rows.
"""

from __future__ import annotations

import datetime
import decimal
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.numbering import global_row_number


# Tables this process created; only these are ever dropped and re-created.
_CREATED: set[str] = set()


@dataclass(frozen=True)
class ColumnSpec:
    """A column: name, SQL type, optional SQL default expression, or a serial number."""

    name: str
    sql_type: str
    default: str | None = None
    serial: bool = False


def typed_default(sql_type: str) -> str:
    """The fill-in default used per type: '-' for text, 1900-01-01 for dates and times, 0, false."""
    t = sql_type.strip().upper()
    if t.startswith(("STRING", "VARCHAR", "CHAR")):
        return "'-'"
    if t == "DATE":
        return "DATE'1900-01-01'"
    if t.startswith("TIMESTAMP_NTZ"):
        return "TIMESTAMP_NTZ'1900-01-01 00:00:00'"
    if t.startswith("TIMESTAMP"):
        return "TIMESTAMP'1900-01-01 00:00:00'"
    if t == "BOOLEAN":
        return "false"
    if t.startswith(("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "NUMERIC", "FLOAT", "DOUBLE", "REAL")):
        return "0"
    raise ValueError(f"no typed default for {sql_type}")


def columns_from_schema(schema: T.StructType, with_defaults: bool) -> list[ColumnSpec]:
    """Column specs for a DataFrame schema, each with its typed default when asked."""
    return [ColumnSpec(f.name, f.dataType.simpleString(),
                       typed_default(f.dataType.simpleString()) if with_defaults else None)
            for f in schema.fields]


def create_table(spark: SparkSession, name: str, columns: Sequence[ColumnSpec], location: str,
                 replace: bool = True) -> DataFrame:
    """Create a Parquet table at ``location`` with defaults; serial columns are BIGINT.

    ``replace`` drops an earlier table of that name only if this process
    created it; any other existing table is an error, never dropped.
    """
    _drop_own(spark, name, replace)
    cols = []
    for c in columns:
        sql_type = "BIGINT" if c.serial else c.sql_type
        default = f" DEFAULT {c.default}" if c.default is not None and not c.serial else ""
        cols.append(f"`{c.name}` {sql_type}{default}")
    spark.sql(f"CREATE TABLE {name} ({', '.join(cols)}) USING parquet LOCATION '{location}'")
    _CREATED.add(name.lower())
    return spark.table(name)


def _drop_own(spark: SparkSession, name: str, replace: bool) -> None:
    if not spark.catalog.tableExists(name):
        return
    if replace and name.lower() in _CREATED:
        spark.sql(f"DROP TABLE {name}")
        return
    raise ValueError(f"table {name} already exists")


def empty_table(spark: SparkSession, name: str) -> None:
    """Remove every row; an external Parquet table refuses TRUNCATE and DELETE, so overwrite with nothing."""
    target = spark.table(name)
    spark.createDataFrame([], target.schema).write.insertInto(name, overwrite=True)


def insert_columns(spark: SparkSession, name: str, rows: DataFrame, serial: Sequence[str] = (),
                   serial_order: Sequence[str] = ()) -> None:
    """``INSERT INTO name (columns of rows) SELECT ...``: columns the rows lack take their defaults.

    Serial columns continue from the table's current maximum in
    ``serial_order`` (which must make rows unique).
    """
    target = spark.table(name)
    if serial:
        order = [F.col(c).asc_nulls_first() for c in serial_order] or [F.col(rows.columns[0])]
        numbered = global_row_number(rows, order, "_serial")
        for s in serial:
            start = target.agg(F.coalesce(F.max(s), F.lit(0)).alias("m")).first()["m"]
            numbered = numbered.withColumn(s, F.col("_serial") + F.lit(start))
        rows = numbered.drop("_serial")
    view = f"_insert_{name.replace('.', '_')}"
    rows.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def define_view(spark: SparkSession, view: str, table: str, columns: Sequence[str] | None = None,
                where: str | None = None) -> str:
    """Create or replace a catalog view over ``table`` and return its stored definition text."""
    cols = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    sql = f"SELECT {cols} FROM {table}" + (f" WHERE {where}" if where else "")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql}")
    return view_definition(spark, view)


def view_definition(spark: SparkSession, view: str) -> str:
    """The DDL text of a catalog view, as the catalog keeps it."""
    return spark.sql(f"SHOW CREATE TABLE {view}").first()[0]


def register_parquet_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """An external catalog table over existing Parquet data, so views can be defined on it.

    Dropping an external table leaves its files alone; a table of that name
    that this process did not create is an error.
    """
    _drop_own(spark, name, True)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    _CREATED.add(name.lower())
    return spark.table(name)


def sql_literal(value) -> str:
    """A SQL literal for a Python value, for building small filter predicates."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float, decimal.Decimal)):
        return repr(value) if not isinstance(value, decimal.Decimal) else str(value)
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
