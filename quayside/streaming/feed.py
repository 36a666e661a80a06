"""The feed as a stream: the same parse and the same per-security accumulators as the batch job.

Orders and definitions fold into one streaming aggregate keyed by security
id, so a definition that arrives after its orders still enriches them and
no stream-stream join is needed.  No watermark: every line counts whenever
it arrives.  State lives in the checkpoint folder, so a stopped job
restarts where it left off without losing or double-counting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import feed
from quayside.streaming.snapshots import write_snapshot


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_report(lines: DataFrame, report_path: str, checkpoint: str, available_now: bool = True,
                 interval: str | None = None, missing_label: str = feed.MISSING_LABEL) -> StreamingQuery:
    """Keep the report as running state and write a snapshot of the report after every micro-batch.

    Read the current report with ``snapshots.read_latest(spark, report_path)``.
    """
    stats = feed.usable_messages(feed.classified_feed(lines)).groupBy("security_id").agg(
        *feed.statistics_aggregates())

    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(feed.format_report(batch, missing_label), report_path, batch_id)

    writer = stats.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def start_parse(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                interval: str | None = None) -> StreamingQuery:
    """Route every arriving line to the orders, definitions or rejects table.

    Each micro-batch is written under its batch id with overwrite, so a batch
    replayed after a failure replaces its own output and nothing is doubled.
    The parsed lines are written once, beside the outputs, and each output is
    picked from there, so that no task rereads all that another has parsed.
    """
    classified = feed.classified_feed(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = f"{out_dir}/parsed/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(parsed)
        rows = batch.sparkSession.read.schema(batch.schema).parquet(parsed)
        for name, picked in (("orders", feed.order_rows(rows)), ("definitions", feed.definition_rows(rows)),
                             ("rejects", feed.rejected_lines(rows))):
            picked.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")

    writer = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()
