"""Fetch the resource behind each URL of a table, on the executors.

Each task fetches the URLs of its rows with a pluggable fetcher (by default
``urllib``, which handles ``http``, ``https`` and ``file`` URLs) and returns
the body as one text or as lines.  A failed fetch never fails the job: the
row carries the error text instead, so one dead link cannot stop a crawl.
The table is spread by a hash of the URL first, so a run of slow URLs from
one source does not land in one task.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Fetcher = Callable[[str], tuple[int | None, bytes]]

FETCH_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


def urllib_fetcher(timeout: float = 30.0, user_agent: str = "quayside-fetch") -> Fetcher:
    """A fetcher returning (status, bytes); ``file`` URLs report status 200 when read."""
    def fetch(url: str) -> tuple[int | None, bytes]:
        req = urllib.request.Request(url, headers={"User-Agent": user_agent})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None)
            return (200 if status is None else int(status)), resp.read()
    return fetch


def _fetch_batches(url_col: str, fetcher: Fetcher, encoding: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            status, body, error = [], [], []
            for url in batch[url_col]:
                if url is None:
                    status.append(None)
                    body.append(None)
                    error.append("no URL")
                    continue
                try:
                    code, data = fetcher(url)
                    status.append(code)
                    body.append(data.decode(encoding, errors="replace"))
                    error.append(None)
                except Exception as exc:
                    status.append(getattr(exc, "code", None))
                    body.append(None)
                    error.append(f"{type(exc).__name__}: {exc}")
            out = batch.copy()
            out["status"] = pd.array(status, dtype="Int32")
            out["body"] = body
            out["error"] = error
            yield out
    return run


def fetch_urls(df: DataFrame, url_col: str = "url", as_lines: bool = False, fetcher: Fetcher | None = None,
               encoding: str = "utf-8", partitions: int | None = None) -> DataFrame:
    """Add ``status``, ``body`` and ``error`` for the URL in ``url_col`` of every row.

    With ``as_lines`` the body is exploded into ``line_no`` and ``line`` (a
    failed fetch keeps one row with NULL line).  ``partitions`` sets how many
    tasks fetch at once; by default the session's shuffle partition count.
    """
    fetcher = fetcher or urllib_fetcher()
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartition(n, F.xxhash64(F.col(url_col)))
    schema = T.StructType([f for f in df.schema.fields if f.name not in ("status", "body", "error")] + FETCH_FIELDS)
    fetched = spread.mapInPandas(_fetch_batches(url_col, fetcher, encoding), schema)
    if not as_lines:
        return fetched
    lines = F.split(F.regexp_replace("body", r"\r?\n$", ""), r"\r?\n")
    return (fetched.select("*", F.posexplode_outer(lines).alias("_i", "line"))
            .withColumn("line_no", F.when(F.col("line").isNotNull(), F.col("_i") + 1).cast("bigint"))
            .drop("_i", "body"))
