"""Streaming jobs over ``feed_lines`` and ``topic_messages``, plus batch jobs over the topics.

A streaming job reads its table as a stream, runs until every available
file is processed (``availableNow``), keeps its state and outputs below the
shared checkpoint folder, and returns its final output read back as a
DataFrame.  The same functions run continuously with a processing-time
trigger on a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import numbers
from quayside.operators import series
from quayside.session import scratch_path
from quayside.sources.files import read_stream
from quayside.sources.tables import read_table, spread_for_cpu_work
from quayside.streaming import feed as feed_stream
from quayside.streaming import topics
from quayside.streaming.snapshots import read_latest


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None,
            spread: bool = False) -> DataFrame:
    """The table read as a stream of its files.

    A micro-batch gets one task per file; ``spread`` marks CPU-heavy parsing,
    which the session can spread over more tasks (``spread_for_cpu_work``).
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    stream = read_stream(spark, path, table.schema, max_files_per_trigger=max_files)
    return spread_for_cpu_work(stream) if spread else stream


def stream_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed report kept as running state over the feed read as a stream."""
    out = scratch_path(spark, "feed-report")
    q = feed_stream.start_report(_stream(spark, data_dir, "feed_lines", spread=True), f"{out}/report", f"{out}/checkpoint")
    q.awaitTermination()
    return read_latest(spark, f"{out}/report")


def stream_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders routed from the feed read as a stream (definitions and rejects land beside them)."""
    out = scratch_path(spark, "feed-parse")
    q = feed_stream.start_parse(_stream(spark, data_dir, "feed_lines", spread=True), out, f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/orders").drop("batch_id")


def stream_topic_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greetings published once each to the output topic."""
    out = scratch_path(spark, "topic-router")
    q = topics.start_router(_stream(spark, data_dir, "topic_messages"), f"{out}/greetings_out", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/greetings_out")


def stream_greeting_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of greetings per sender key."""
    out = scratch_path(spark, "greeting-count")
    q = topics.start_greeting_count(_stream(spark, data_dir, "topic_messages"), f"{out}/counts", f"{out}/checkpoint")
    q.awaitTermination()
    return read_latest(spark, f"{out}/counts")


def stream_resettable_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sender greeting counter with resets, reported at every stats message.

    The stream lands each control record once; the reports follow from all
    landed records, so they don't depend on how batches cut the stream.
    """
    out = scratch_path(spark, "resettable-count")
    q = topics.start_counter_records(_stream(spark, data_dir, "topic_messages"), f"{out}/records", f"{out}/checkpoint")
    q.awaitTermination()
    return topics.resettable_counts(spark.read.parquet(f"{out}/records"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.distinct_records(read_table(spark, data_dir, "topic_messages")).filter(F.col("msg_key").isNotNull())


def message_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's messages in time order with the gap since its previous message."""
    t = series.timeline(_records(spark, data_dir), "msg_key", topics.ORDER, "ts")
    return t.select("msg_key", "seq", "topic", "kpartition", "koffset", "ts", "gap_seconds")


def drop_repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's messages without those repeating the previous message's topic and value."""
    kept = series.drop_repeats(_records(spark, data_dir), "msg_key", topics.ORDER, ["topic", "value"])
    return kept.select("msg_key", "topic", "kpartition", "koffset", "value")


def topic_successor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 'is followed by' topic pairs in the senders' sequences, with start and end markers."""
    return series.successor_pairs(_records(spark, data_dir), "msg_key", topics.ORDER, "topic")


def tennis_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of each sender's session ordered by elapsed time, then row text, with the gap since the last.

    A session is a sender's messages; its elapsed clock (``h:mm:ss.ffffff``
    text, as a match clock is kept) counts from the session's first message,
    is read back with the base-60 duration parser, and orders the events.
    """
    r = _records(spark, data_dir)
    start = r.groupBy("msg_key").agg(F.min("ts").alias("_t0"))
    secs = (F.unix_micros(F.col("ts").cast("timestamp")) - F.unix_micros(F.col("_t0").cast("timestamp")))
    us = F.col("_us")
    with_clock = r.join(start, "msg_key").withColumn("_us", secs).withColumn(
        "clock", F.format_string("%d:%02d:%02d.%06d", F.floor(us / 3_600_000_000), F.floor(us / 60_000_000) % 60,
                                 F.floor(us / 1_000_000) % 60, us % 1_000_000))
    events = with_clock.select(
        F.col("msg_key").alias("match_id"), "clock", numbers.duration_seconds(F.col("clock")).alias("elapsed"),
        F.concat_ws("|", "topic", "kpartition", "koffset", F.coalesce(F.col("value").cast("string"), F.lit(""))).alias(
            "row_text"))
    t = series.timeline(events, "match_id", ["elapsed", "row_text"], "elapsed", seq="seq", gap="gap_seconds")
    return t.select("match_id", "seq", "clock", "elapsed", "row_text", "gap_seconds")


MESSAGE_TIMELINE_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, kpartition, koffset) * FROM topic_messages WHERE msg_key IS NOT NULL)
SELECT msg_key, row_number() OVER w AS seq, topic, kpartition, koffset, ts,
       coalesce((epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6, 0.0) AS gap_seconds
FROM r WINDOW w AS (PARTITION BY msg_key ORDER BY ts, topic, kpartition, koffset)
"""

DROP_REPEATED_VALUES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, kpartition, koffset) * FROM topic_messages WHERE msg_key IS NOT NULL),
     l AS (SELECT *, lag(topic) OVER w AS pt, lag(value) OVER w AS pv, row_number() OVER w AS rn
           FROM r WINDOW w AS (PARTITION BY msg_key ORDER BY ts, topic, kpartition, koffset))
SELECT msg_key, topic, kpartition, koffset, value FROM l
WHERE rn = 1 OR pt IS DISTINCT FROM topic OR pv IS DISTINCT FROM value
"""

TOPIC_SUCCESSOR_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, kpartition, koffset) * FROM topic_messages WHERE msg_key IS NOT NULL),
     s AS (SELECT msg_key, coalesce(lag(topic) OVER w, '^') AS a, topic AS b,
                  lead(topic) OVER w IS NULL AS last_one
           FROM r WINDOW w AS (PARTITION BY msg_key ORDER BY ts, topic, kpartition, koffset)),
     p AS (SELECT msg_key, a, b FROM s UNION ALL SELECT msg_key, b, '$' FROM s WHERE last_one)
SELECT a AS topic_a, b AS topic_b, count(DISTINCT msg_key) AS senders FROM p GROUP BY a, b
"""

GREETING_COUNT_SQL = """
SELECT msg_key, count(*) AS greetings FROM (
  SELECT DISTINCT ON (topic, kpartition, koffset) * FROM topic_messages) WHERE topic = 'greetings' GROUP BY msg_key
"""

TOPIC_ROUTER_SQL = """
SELECT topic, kpartition, koffset, msg_key, value, 'greetings_out' AS out_topic FROM (
  SELECT DISTINCT ON (topic, kpartition, koffset) * FROM topic_messages) WHERE topic = 'greetings'
"""
