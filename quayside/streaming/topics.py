"""Message topics as streams: routing, a running count and a resettable per-sender counter.

Records equal in ``(topic, kpartition, koffset)`` are redeliveries of one
record; streaming de-duplication on that key makes every record count once
across batches and restarts.  Topics are filtered first, so the state holds only
the keys a job needs; a long-running job should keep it in a disk-backed store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import ordered
from quayside.streaming.snapshots import write_snapshot

RECORD_KEY = ["topic", "kpartition", "koffset"]
GREETINGS, RESET, STATS = "greetings", "reset_counter", "print_stats"
ORDER = ["ts", "topic", "kpartition", "koffset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record; redeliveries dropped (works on batch and streaming DataFrames)."""
    return records.dropDuplicates(RECORD_KEY)


def routed(records: DataFrame, topic: str = GREETINGS, out_topic: str = "greetings_out") -> DataFrame:
    """Records of one topic, value unchanged, addressed to the output topic."""
    return distinct_records(records.filter(F.col("topic") == topic)).select(
        "topic", "kpartition", "koffset", "msg_key", "value", F.lit(out_topic).alias("out_topic"))


def start_router(records: DataFrame, sink_path: str, checkpoint: str, fmt: str = "parquet",
                 options: dict | None = None, available_now: bool = True) -> StreamingQuery:
    """Publish routed records to a sink; the file sink's commit log makes each record land once.

    A message-bus sink (for example ``fmt="kafka"`` with its server option)
    takes the same rows with ``out_topic`` as the topic column.
    """
    out = routed(records)
    writer = out.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        out = out.select(F.col("msg_key").alias("key"), "value", F.col("out_topic").alias("topic"))
        writer = out.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    else:
        writer = writer.option("path", sink_path)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def greeting_counts(records: DataFrame) -> DataFrame:
    """Greetings per sender key (NULL is its own key)."""
    return distinct_records(records.filter(F.col("topic") == GREETINGS)).groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("greetings"))


def start_greeting_count(records: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the per-sender count as streaming state and write a snapshot of it after every batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, table_path, batch_id)

    writer = (greeting_counts(records).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def counter_records(records: DataFrame) -> DataFrame:
    """Records the counter looks at: one per record, with a sender key, of the three control topics."""
    return distinct_records(records.filter(
        F.col("msg_key").isNotNull() & F.col("topic").isin(GREETINGS, RESET, STATS))).select(
        "msg_key", "topic", "kpartition", "koffset", "ts")


def start_counter_records(records: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each control record to a table once; the checkpoint remembers across restarts what has landed."""
    writer = (counter_records(records).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def resettable_counts(records: DataFrame) -> DataFrame:
    """Batch form of the counter over a whole table.

    An epoch starts at a sender's first message and at each reset.  Running
    counts come from block-wise ordered scans, so a sender holding most of
    the messages still spreads over many tasks: one scan numbers rows and
    counts resets and greetings, a second carries the latest epoch start
    (its time and the greetings before it) forward.
    """
    r = counter_records(records).withColumn("_reset", (F.col("topic") == RESET).cast("bigint")).withColumn(
        "_greet", (F.col("topic") == GREETINGS).cast("bigint"))
    blocked = ordered.ordered_blocks(r, "msg_key", ORDER)
    counted = ordered.scan(blocked, "msg_key", ORDER, aggs={
        "_pos": ("sum", F.lit(1).cast("bigint")), "_greets": ("sum", F.col("_greet"))}, contiguous=True)
    start = F.when((F.col("_reset") == 1) | (F.col("_pos") == 1),
                   F.struct(F.col("_pos"), F.col("ts").alias("t0"), (F.col("_greets") - F.col("_greet")).alias("g0")))
    staged = ordered.scan(counted, "msg_key", ORDER, aggs={"_start": ("max", start)})
    elapsed = (F.unix_micros(F.col("ts").cast("timestamp"))
               - F.unix_micros(F.col("_start.t0").cast("timestamp"))) / 1e6
    return staged.filter(F.col("topic") == STATS).select(
        "msg_key", "kpartition", "koffset", "ts", (F.col("_greets") - F.col("_start.g0")).cast("bigint").alias("count"),
        elapsed.alias("elapsed_seconds"))
