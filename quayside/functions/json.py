"""JSON held in text columns: typed parsing, path lookups and loosely quoted JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Relaxed parsing for hand-written JSON: single quotes and bare field names allowed.
LOOSE_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "true", "mode": "PERMISSIVE"}


def infer_json_schema(df: DataFrame, col: str, scratch_dir: str) -> StructType:
    """The schema of a JSON text column, inferred from all of its values.

    Spark infers JSON schemas from files only, so the column is written once
    as text to ``scratch_dir`` (a new folder on shared storage) and read back.
    """
    df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).write.text(scratch_dir)
    return df.sparkSession.read.json(scratch_dir).schema


def parse_json(col: Column | str, schema: StructType | str, loose: bool = False) -> Column:
    """JSON text to a struct by ``schema``; ``loose`` accepts single quotes and bare names."""
    return F.from_json(col, schema, LOOSE_JSON_OPTIONS if loose else {"mode": "PERMISSIVE"})


def json_path_text(col: Column | str, path: str) -> Column:
    """The value at ``path`` (``$.a.b[0]``) as plain text, like ``->>``; NULL when absent (single quotes are tolerated)."""
    return F.get_json_object(col, path)


def json_path_json(col: Column | str, path: str) -> Column:
    """The value at ``path`` as JSON text, like ``->``: strings stay quoted; NULL when absent."""
    return F.to_json(F.try_variant_get(F.try_parse_json(col), path, "variant"))
