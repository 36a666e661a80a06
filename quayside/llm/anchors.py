"""Finding texts that may share a long passage, before any passage is moved.

A corpus has as many windows as words or bytes, but neighbouring windows
mostly choose the same anchor (see ``texts.anchored_runs``), and a passage
that occurs once has an anchor that occurs once.  Counting anchors first
therefore leaves only a fraction of the windows to be compared.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import with_document
from quayside.session import scratch_path

FILTER_BITS = 1 << 27
_BITS_PER_ROW = 1 << 15


def keyed_documents(documents: DataFrame, carry: bool = False) -> DataFrame:
    """The texts with a key for each row: its ``doc_id`` and a ``version``, the hash of its text.

    Rows equal in both are one document.  Rows that share only the id are
    different documents, and a NULL id is an id like any other.
    """
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.hash("text").alias("version"), F.col("text").cast("string").alias("text"),
                            *([with_document(documents)] if carry else []))


def hash_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """A bit map of a column ``hash``, broadcast to all tasks.

    Its size is ``bits`` whatever the input, 16 MB as set.  Other hashes may
    share a bit, so it only spares work: what it lets through is compared in
    full, and more passes on a larger corpus.
    """
    place = F.pmod(F.col("hash"), F.lit(bits))
    rows = (hashes.groupBy(F.floor(place / _BITS_PER_ROW).cast("int").alias("row"))
            .agg(F.bitmap_construct_agg(F.pmod(place, F.lit(_BITS_PER_ROW))).alias("map")))
    filled = np.zeros((bits // _BITS_PER_ROW, _BITS_PER_ROW // 8), np.uint8)
    for row, part in rows.collect():
        filled[row] = np.frombuffer(part, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(filled.ravel())


def passes(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in a map made by ``hash_filter``."""
    place = np.mod(hashes.view(np.int64), len(filled) * 8)
    return (filled[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def repeated(anchors: DataFrame) -> DataFrame:
    """Hashes that occur more than once in a column ``hash``."""
    return anchors.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")


def with_stretches(keyed: DataFrame, stretches: DataFrame) -> DataFrame:
    """Each document with ``spans``, the list of its stretches (``start``, ``end``), empty if it has none."""
    gathered = (stretches.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
                .withColumnsRenamed({"doc_id": "_id", "version": "_version"}))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return keyed.join(gathered, same, "left").drop("_id", "_version")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as written to a new table below the shared checkpoint folder, so that later steps reread them."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
