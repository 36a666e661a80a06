"""Databases over JDBC: read a query in parallel ranges, append rows to a table.

The database driver jar must be on the cluster's classpath.  A query is
read as a ``dbtable`` subquery; with a numeric ``partition_column`` and its
bounds, Spark issues one range query per partition, so the read spreads
over executors instead of one connection pulling every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """The result of ``query`` as a DataFrame; ranges of ``partition_column`` are read in parallel."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None or not partitions:
            raise ValueError("a partition column needs lower and upper bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000, max_connections: int | None = None) -> None:
    """Append rows to ``table``, creating it when absent; ``max_connections`` caps parallel writers."""
    out = df.coalesce(max_connections) if max_connections else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", str(batch_size)).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
