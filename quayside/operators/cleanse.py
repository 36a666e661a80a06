"""Cleansing: default NULLs by column type, fill blank strings, drop incomplete rows, flag conditions."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Defaults by type: text, date, timestamp, floating and decimal, integer, boolean.
DEFAULT_TEXT = "-"
DEFAULT_DATE = datetime.date(1900, 1, 1)
DEFAULT_TIMESTAMP = datetime.datetime(1900, 1, 1, 0, 0, 0)

# Java regex: the whole value is Unicode white space (or empty).
ALL_BLANK = r"(?U)^\s*$"
LEADING_BLANK = r"(?U)^\s+"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def type_default(dtype: T.DataType) -> Column | None:
    """The typed default that replaces NULL, or None for types left alone (arrays, maps, structs)."""
    if isinstance(dtype, T.StringType):
        return F.lit(DEFAULT_TEXT)
    if isinstance(dtype, T.DateType):
        return F.lit(DEFAULT_DATE)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(DEFAULT_TIMESTAMP).cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        return F.lit(DEFAULT_TIMESTAMP).cast("timestamp")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, _INTEGRAL):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return None


def fill_nulls_by_type(df: DataFrame) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with the type's default, in one projection."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        default = type_default(field.dataType)
        if default is None:
            cols.append(c)
            continue
        filled = F.coalesce(c, default)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            filled = F.nanvl(filled, default)
        cols.append(filled.alias(field.name))
    return df.select(*cols)


def fill_nulls_by_column(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL, and NaN in floating columns, by a default per column; columns without one stay as they are."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in values:
            default = F.lit(values[field.name]).cast(field.dataType)
            c = F.coalesce(F.nanvl(c, default) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else c, default)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def fill_blanks(df: DataFrame, replacement: str = DEFAULT_TEXT, leading: bool = False) -> DataFrame:
    """Replace string values that are empty or only white space with ``replacement``.

    With ``leading=True`` leading white space of any value is replaced
    instead, so ``" a"`` becomes ``"-a"``.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            if leading:
                c = F.when(c.rlike(ALL_BLANK), F.lit(replacement)).otherwise(
                    F.regexp_replace(c, LEADING_BLANK, replacement))
            else:
                c = F.when(c.rlike(ALL_BLANK), F.lit(replacement)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def cleanse(df: DataFrame) -> DataFrame:
    """Typed NULL defaults, then blank strings to ``-``."""
    return fill_blanks(fill_nulls_by_type(df))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows holding any NULL; NaN is a value and stays."""
    return df.where(F.forall(F.array(*[F.col(f"`{c}`").isNotNull() for c in df.columns]), lambda known: known))


def date_flag(c: Column, threshold: str | datetime.date) -> Column:
    """``c >= threshold`` as a boolean where a NULL date gives false."""
    return F.coalesce(c >= F.lit(threshold).cast("date"), F.lit(False))
