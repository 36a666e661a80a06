"""Snapshot sinks for complete-mode streaming results.

A complete-mode query emits its whole result table after every micro-batch.
Each emission is written to its own ``batch_id=N`` folder below the table
path, so nothing already written is ever deleted; a batch replayed after a
failure rewrites only its own folder.  Readers take the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's full result below ``table_path`` under its batch id."""
    batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest snapshot written below ``table_path``, without the batch id column."""
    snapshots = spark.read.parquet(table_path)
    latest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.filter(F.col("batch_id") == latest).drop("batch_id")
