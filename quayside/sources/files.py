"""File sources: streams over landing folders, text feeds, CSV, JSON and raw files."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """A path the streaming file source accepts: folders as they are, a single file as a one-file glob."""
    if path.endswith("/") or "*" in path or "[" in path or not os.path.splitext(path)[1]:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over files arriving in ``path`` (declared schema, no inference)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path))


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Feed files as lines: ``feed_file`` (the name without folder), ``line_no`` (from 1) and ``line``.

    Large files are read in splits, each by its own task.  A line's number is
    its place in its split after the lines of the splits before.  The files
    are read once: the lines are dealt out by split, and both the counts of
    the splits and the result take them from there.  Only the short table of
    splits is joined.
    """
    place = ["_metadata.file_path", F.col("_metadata.file_block_start").alias("start")]
    text = spark.read.text(path)
    lines = (text.select(*place, F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
             .repartition(max(1, text.rdd.getNumPartitions()), "file_path", "start"))
    # Counting the texts, which are never NULL, keeps all columns on both ways, so that Spark shares the dealt lines.
    splits = lines.groupBy("file_path", "start").agg(F.min("id").alias("first"), F.count("line").alias("n"))
    before = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    return lines.join(F.broadcast(splits), ["file_path", "start"]).select(
        F.url_decode(F.regexp_replace(F.element_at(F.split("file_path", "/"), -1), r"\+", "%2B")).alias("feed_file"),
        (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "line")


#: What the reader puts in place of an empty field without quotes, to tell it from quoted empty text.
_MISSING = "\x00missing\x00"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """CSV files, each with a header row; the records of all files below ``path``.

    Quoted text may hold commas, doubled quotes and line breaks, and stays
    as it is.  An empty field without quotes is NULL, and so are the fields
    that a short record lacks at its end; ``""`` is empty text.  As records
    may span lines, each file is read by one task.
    """
    opts = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "nullValue": _MISSING, "emptyValue": "",
            "recursiveFileLookup": "true"}
    opts.update({k: str(v) for k, v in options.items()})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False) -> DataFrame:
    """JSON documents, flat or nested; the schema is inferred unless given."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def file_listing(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Files under ``path`` with their size and modification time, without reading their content."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .load(path).select("path", "length", "modificationTime"))


def file_digests(spark: SparkSession, path: str | list[str], pattern: str = "*") -> DataFrame:
    """SHA-256 of every file under ``path`` (or several paths), computed on the executors."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .load(path).select("path", "length", F.sha2(F.col("content"), 256).alias("sha256")))


def input_checksums(spark: SparkSession, folder: str, expected: list[str]) -> DataFrame:
    """Check the expected inputs of a folder: one row per file found, or one row per missing input.

    ``expected`` names entries directly below ``folder`` (a file, or a table
    folder whose part files are each digested).  Columns: ``expected``,
    ``path``, ``size``, ``sha256``, ``present`` and ``digest_in_name`` (the
    file name carries its own digest, as checksum-named deliveries do).
    Files are listed first, so that only the expected ones are read.  Digests
    are computed on the executors; the manifest is the caller's short list,
    so it is the side that is broadcast.
    """
    root = folder.rstrip("/")
    below = r"^.*?" + re.escape(re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "", root)) + "/"
    top = F.element_at(F.split(F.regexp_replace(F.col("path"), below, ""), "/"), 1)
    found = [r["top"] for r in file_listing(spark, root).select(top.alias("top")).where(F.col("top").isin(expected)).distinct().collect()]
    paths = [f"{root}/" + re.sub(r"([\\*?\[\]{}])", r"\\\1", name) for name in found]
    manifest = spark.createDataFrame([(name,) for name in expected], "expected STRING")
    files = file_digests(spark, paths) if paths else spark.createDataFrame([], "path STRING, length BIGINT, sha256 STRING")
    files = files.withColumn("_top", top)
    joined = files.join(F.broadcast(manifest), files["_top"] == manifest["expected"], "right")
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return joined.select(
        "expected", "path", "length", "sha256",
        F.col("path").isNotNull().alias("present"),
        F.coalesce(F.lower(name).contains(F.col("sha256")), F.lit(False)).alias("digest_in_name"),
    ).withColumnRenamed("length", "size")
