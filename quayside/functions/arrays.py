"""Array helpers with forgiving bounds, as SQL users expect from arrays indexed from 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(col: Column | str) -> Column:
    """One row per element (rows with an empty or NULL array are dropped, as ``explode`` does)."""
    return F.explode(col)


def length(col: Column | str) -> Column:
    """Number of elements; NULL for a NULL array."""
    return F.array_size(col)


def element(col: Column | str, index: int | Column) -> Column:
    """Element by position from 1 (negative counts from the end); NULL when out of range, never an error."""
    return F.try_element_at(col, index if isinstance(index, Column) else F.lit(index))


def last_element(col: Column | str) -> Column:
    """The last element, NULL for an empty array."""
    return F.try_element_at(col, F.lit(-1))


def slice_inclusive(col: Column | str, lo: int | Column, hi: int | Column) -> Column:
    """Elements ``lo`` to ``hi`` (from 1, both included); out-of-range bounds are clipped, empty when lo > hi."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    start = F.greatest(lo_c, F.lit(1))
    return F.slice(col, start, F.greatest(hi_c - start + 1, F.lit(0)))


def concat_arrays(*cols: Column | str) -> Column:
    """All arrays joined in order; NULL if any input is NULL."""
    return F.concat(*cols)
