"""Staged files: named CSV formats, listing a stage, reading columns by position, bulk loads.

A stage is a folder (local, HDFS or an object store) where upstream systems
drop CSV files.  Loading keeps the work on the executors: the files are read
by the CSV source with the target table's schema, files are chosen by a
regular expression on their path relative to the stage, and rows are
appended to the table with ``insertInto``.  Only one row per file (the load
report) is ever aggregated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import checkpoint_root


@dataclass(frozen=True)
class CsvFormat:
    """A named CSV file format: delimiter, optional enclosing quote, header lines to skip."""

    name: str
    field_delimiter: str = ","
    enclosed_by: str | None = '"'
    skip_header: int = 0
    null_if: str | None = None
    encoding: str = "UTF-8"

    def options(self) -> dict[str, str]:
        if self.skip_header not in (0, 1):
            raise ValueError("only zero or one header line can be skipped")
        opts = {
            "sep": self.field_delimiter,
            "header": "true" if self.skip_header == 1 else "false",
            "encoding": self.encoding,
            "mode": "PERMISSIVE",
        }
        if self.enclosed_by:
            opts["quote"] = self.enclosed_by
            opts["escape"] = self.enclosed_by
        else:
            opts["quote"] = "\u0000"
        if self.null_if is not None:
            opts["nullValue"] = self.null_if
            opts["emptyValue"] = ""
        return opts


class FormatRegistry:
    """Formats by name, as ``CREATE FILE FORMAT`` keeps them for later loads."""

    def __init__(self) -> None:
        self._formats: dict[str, CsvFormat] = {}

    def create_or_replace(self, fmt: CsvFormat) -> CsvFormat:
        self._formats[fmt.name.lower()] = fmt
        return fmt

    def get(self, name: str) -> CsvFormat:
        try:
            return self._formats[name.lower()]
        except KeyError:
            raise KeyError(f"file format {name!r} does not exist") from None

    def show(self) -> list[CsvFormat]:
        return [self._formats[k] for k in sorted(self._formats)]


def _relative(path_col: str, stage: str) -> F.Column:
    """The file path below the stage folder, whatever scheme prefix the source added."""
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", stage.rstrip("/")).lstrip("/")
    return F.regexp_replace(F.col(path_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*" + re.escape(root) + "/?", "")


def list_stage(spark: SparkSession, stage: str, pattern: str | None = None) -> DataFrame:
    """Files in the stage with size and modification time; ``pattern`` is a regex on the relative path.

    The binary-file source only opens a file when its ``content`` column is
    read, so a listing costs one directory walk.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stage)
             .select(F.col("path"), F.col("length").alias("size"), F.col("modificationTime").alias("last_modified")))
    files = files.withColumn("name", _relative("path", stage))
    if pattern:
        files = files.filter(F.col("name").rlike(f"^(?:{pattern})$"))
    return files.select("name", "path", "size", "last_modified")


def read_stage(spark: SparkSession, stage: str, fmt: CsvFormat, schema=None, pattern: str | None = None) -> DataFrame:
    """Rows of the staged CSV files as ``_c0, _c1, ...`` (or by ``schema``), with the source file.

    ``_file`` is the path relative to the stage and ``_file_size`` its size,
    both from the scan's hidden file metadata, so no extra pass is needed.
    """
    reader = spark.read.options(**fmt.options()).option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.csv(stage)
    rows = rows.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_file_size"))
    rows = rows.withColumn("_file", _relative("_path", stage)).drop("_path")
    if pattern:
        rows = rows.filter(F.col("_file").rlike(f"^(?:{pattern})$"))
    return rows


def columns_by_position(spark: SparkSession, stage: str, fmt: CsvFormat, positions: list[int],
                        pattern: str | None = None) -> DataFrame:
    """``SELECT $1, $3 FROM @stage``: chosen columns (counted from 1) of every staged row, as text."""
    rows = read_stage(spark, stage, fmt, pattern=pattern)
    picked = [F.col(f"_c{p - 1}").alias(f"col_{p}") for p in positions]
    return rows.select("_file", "_file_size", *picked).withColumnRenamed("_file", "file_name") \
        .withColumnRenamed("_file_size", "file_size")


def copy_into(spark: SparkSession, table: str, stage: str, fmt: CsvFormat, pattern: str | None = None) -> DataFrame:
    """Append the staged files matching ``pattern`` to ``table``; return one report row per file.

    Values are parsed straight into the table's column types; a field that
    does not parse makes its row count as an error and stay out of the
    table, as a bulk load that skips bad rows would do.
    """
    checkpoint_root(spark)
    target = spark.table(table)
    text_schema = ", ".join(f"`{f.name}` STRING" for f in target.schema.fields)
    rows = read_stage(spark, stage, fmt, schema=text_schema, pattern=pattern)
    typed = rows.select(
        "_file",
        *[F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name) for f in target.schema.fields],
        F.array_compact(F.array(*[
            F.when(F.col(f.name).isNotNull() & F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").isNull(),
                   F.lit(f.name))
            for f in target.schema.fields])).alias("_bad"))
    typed = typed.withColumn("_ok", F.size("_bad") == 0)
    checkpointed = typed.checkpoint(eager=True)
    checkpointed.filter("_ok").select(*[f.name for f in target.schema.fields]).write.insertInto(table)
    return (checkpointed.groupBy(F.col("_file").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows_parsed"),
                 F.count_if(F.col("_ok")).alias("rows_loaded"),
                 F.count_if(~F.col("_ok")).alias("errors_seen"),
                 F.first(F.when(~F.col("_ok"), F.array_join("_bad", ",")), ignorenulls=True).alias("first_error_columns"))
            .withColumn("status", F.when(F.col("errors_seen") == 0, "LOADED").otherwise("PARTIALLY_LOADED")))
