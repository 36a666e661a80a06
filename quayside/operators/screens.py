"""Market screens over daily closes: risers and fallers, highs and constant risers.

Input is one row per ``(ticker, day)`` with a close.  Periods are calendar
days, handled with range frames over the day number, so missing days do not
shift the windows.  A missing or zero base gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def screens(closes: DataFrame, ticker: str = "ticker", day: str = "price_date", close: str = "close",
            change_days: int = 7, high_days: int = 30, rising_rows: int = 3) -> DataFrame:
    """``change_N``, ``high_M`` and ``rising_K`` per ticker and day."""
    dnum = F.datediff(F.col(day), F.lit("1970-01-01"))
    df = closes.withColumn("_d", dnum)
    by_day = Window.partitionBy(ticker).orderBy("_d")
    base = F.last(close).over(by_day.rangeBetween(Window.unboundedPreceding, -change_days))
    high = F.max(close).over(by_day.rangeBetween(-(high_days - 1), 0))
    change = F.when(base.isNotNull() & (base != 0), 100.0 * (F.col(close) / base - 1.0))
    rising = F.lit(True)
    for k in range(rising_rows):
        cur = F.col(close) if k == 0 else F.lag(close, k).over(by_day)
        before = F.lag(close, k + 1).over(by_day)
        rising = rising & F.coalesce(cur > before, F.lit(False))
    return df.select(ticker, day, close, change.alias(f"change_{change_days}"),
                     (100.0 * F.col(close) / F.nullif(high, F.lit(0.0))).alias(f"high_{high_days}"),
                     rising.alias(f"rising_{rising_rows}"))


def volume_changes(days: DataFrame, ticker: str = "ticker", day: str = "price_date", month: int = 30) -> DataFrame:
    """Percent by which a day's ``volume`` exceeds its mean of the ``month`` days before, and ``close`` the one before.

    NULL where a value is missing or the divisor is 0.
    """
    by_day = Window.partitionBy(ticker).orderBy("_d")
    mean = F.avg("volume").over(by_day.rangeBetween(-month, -1))
    previous = F.lag("close").over(by_day)
    change = [(100.0 * (F.try_divide(F.col(c).cast("double"), base) - 1.0)).alias(out)
              for c, base, out in (("volume", mean, "volume_delta"), ("close", previous, "price_delta"))]
    return days.withColumn("_d", F.datediff(F.col(day), F.lit("1970-01-01"))).select(ticker, day, "close", "volume", *change)
