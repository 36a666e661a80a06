"""Numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction: "1,234.50", "12m" and "1d" are not plain numbers.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def plain_number(text: Column) -> Column:
    """The value of a plain decimal number, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def optional_numeric(text: Column) -> Column:
    """A struct of the number where the text parses (``num``) and the text itself (``raw``)."""
    return F.struct(plain_number(text).alias("num"), text.alias("raw"))


def duration_seconds(text: Column, sep: str = ":") -> Column:
    """Base-60 text of any length (``h:mm:ss``, ``mm:ss.ffffff``, ...) to seconds; NULL if a part is not a number.

    Exact to the microsecond: parts are read as decimals, so a fractional
    last part keeps its digits.
    """
    parts = F.split(text, sep)
    return F.aggregate(parts, F.lit(0).cast("decimal(38,6)"),
                       lambda acc, x: (acc * 60 + x.try_cast("decimal(38,6)")).cast("decimal(38,6)"))
