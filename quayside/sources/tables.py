"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


SPREAD_TASKS = "spark.quayside.spreadTasks"


def spread_for_cpu_work(df: DataFrame) -> DataFrame:
    """Deal rows to as many tasks as the session setting ``spark.quayside.spreadTasks`` names; off by default.

    It helps where one large file without row groups would leave CPU-heavy
    parsing to a single task, at the price of a shuffle of the input.
    """
    tasks = df.sparkSession.conf.get(SPREAD_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df
