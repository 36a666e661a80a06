import os
import tempfile

from pyspark.sql import functions as F
from quayside.plans import stream_jobs as sj
from quayside.sources.files import read_stream
from quayside.streaming import topics
from tests.oracle import assert_same_rows


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _landing(spark, table, parts, order_col):
    """Split a table into files for a landing folder, in a shuffled arrival order."""
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = table.withColumn("_part", F.abs(F.hash(order_col)) % parts)
    chunks = [src.filter(F.col("_part") == i).drop("_part") for i in range(parts)]
    return land, chunks


def test_topic_streams_match_sql(spark, sf001):
    assert_same_rows(sj.stream_greeting_count(spark, sf001), sj.GREETING_COUNT_SQL, sf001)
    assert_same_rows(sj.stream_topic_router(spark, sf001), sj.TOPIC_ROUTER_SQL, sf001)


def test_counter_does_not_depend_on_batches(spark, sf001):
    records = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    land, chunks = _landing(spark, records, 3, "koffset")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(land, f"arrival={i}"))
        topics.start_counter_records(read_stream(spark, land + "/", records.schema), f"{out}/records", f"{out}/ck").awaitTermination()
    cols = ["msg_key", "kpartition", "koffset", "count", "elapsed_seconds"]
    want = _rows(topics.resettable_counts(records), cols)
    assert want and _rows(topics.resettable_counts(spark.read.parquet(f"{out}/records")), cols) == want
    assert _rows(sj.stream_resettable_count(spark, sf001), cols) == want


def test_counter_small(spark):
    # Made-up control messages for one sender.
    rows = [("greetings", 0, 1, "2026-03-02 10:00:00", "d", b"p"), ("greetings", 0, 2, "2026-03-02 10:00:05", "d", b"p"),
            ("print_stats", 0, 3, "2026-03-02 10:00:10", "d", b""), ("reset_counter", 0, 4, "2026-03-02 10:01:00", "d", b""),
            ("greetings", 0, 5, "2026-03-02 10:01:01", "d", b"p"), ("print_stats", 0, 6, "2026-03-02 10:01:30", "d", b""),
            ("greetings", 0, 2, "2026-03-02 10:00:05", "d", b"p")]
    df = spark.createDataFrame(rows, "topic string, kpartition int, koffset bigint, ts string, msg_key string, value binary"
                               ).withColumn("ts", F.to_timestamp("ts"))
    got = [(r.koffset, r["count"], r.elapsed_seconds) for r in topics.resettable_counts(df).orderBy("koffset").collect()]
    assert got == [(3, 2, 10.0), (6, 1, 30.0)]


def test_topic_batch_queries_match_sql(spark, sf001):
    assert_same_rows(sj.message_timeline(spark, sf001), sj.MESSAGE_TIMELINE_SQL, sf001)
    assert_same_rows(sj.drop_repeated_values(spark, sf001), sj.DROP_REPEATED_VALUES_SQL, sf001)
    assert_same_rows(sj.topic_successor_pairs(spark, sf001), sj.TOPIC_SUCCESSOR_PAIRS_SQL, sf001)
    assert sj.tennis_event_timeline(spark, sf001).count() > 0
