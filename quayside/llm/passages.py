"""Removal of word passages that occur more than once in a corpus.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash.
Spark counts the windows, and those that occur again merge into maximal
stretches to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.anchors import hash_filter, keyed_documents, passes, repeated, stored, with_stretches
from quayside.llm.texts import anchored_runs, covered, mixed, rolling_hashes, split_words, text_chunks
from quayside.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Stretches of words covered by a window whose words also start anywhere else.

    Returns ``doc_id, version, start, end``: word positions, the end not
    included; stretches of one document may touch or overlap.  ``version`` is
    the hash of the text, so rows that repeat an id and its text are one
    document.  A text with fewer words than a window has no stretch.

    Windows travel as runs that chose one anchor.  Equal runs are counted
    together before they are shuffled, and each different run is then opened
    into its windows, so neither a passage found in a third of the documents
    nor a large group of copies gathers in one task.
    """
    keyed = keyed_documents(documents)
    gram = min(ANCHOR_WORDS, window)
    anchors = keyed.select("text").mapInArrow(_anchors(window, gram), "hash bigint")
    shared = hash_filter(repeated(anchors))
    contents = (keyed.mapInArrow(_runs(window, gram, shared, True), "run bigint, windows array<bigint>")
                .groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.first("windows").alias("windows")))
    opened = stored(contents, "passage-runs").select("run", "n", F.posexplode("windows").alias("at", "hash"))
    again = opened.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash")
    verdicts = stored(opened.join(again, "hash").groupBy("run").agg(F.collect_list("at").alias("found")), "passage-verdicts")
    places = keyed.mapInArrow(_runs(window, gram, shared, False), "run bigint, doc_id bigint, version int, first int")
    found = places.join(verdicts, "run")
    ordered = F.array_sort("found")
    stretches = F.when(F.size("found") == F.element_at(ordered, -1) - F.element_at(ordered, 1) + 1,
                       F.array(F.struct(F.element_at(ordered, 1).alias("a"), F.element_at(ordered, -1).alias("b")))
                       ).otherwise(F.transform("found", lambda x: F.struct(x.alias("a"), x.alias("b"))))
    return (found.select("doc_id", "version", "first", F.explode(stretches).alias("s"))
            .select("doc_id", "version", (F.col("first") + F.col("s.a")).alias("start"),
                    (F.col("first") + F.col("s.b") + window).alias("end")))


def without_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document with its remaining words.

    Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text``; the kept
    words are joined by one space.  A NULL text has no words, and so an empty
    ``kept_text``.  Every input row gives one row; other columns are ignored.
    """
    keyed = keyed_documents(documents)
    return with_stretches(keyed, repeated_passages(documents, window)).mapInArrow(
        _cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and digest of every document after passages of 35 words that occur again are removed."""
    return without_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")


def _anchors(window: int, gram: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_chunks(batches):
            words = split_words(data, offsets)
            runs = anchored_runs(words.hashes, words.text, window, gram)
            yield pa.RecordBatch.from_arrays([pa.array(runs.anchors.view(np.int64))], ["hash"])

    return scan


def _runs(window: int, gram: int, shared, with_windows: bool) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            words = split_words(data, offsets)
            runs = anchored_runs(words.hashes, words.text, window, gram)
            may = passes(shared.value, runs.anchors)
            start, end = runs.start[may], runs.end[may]
            length = end - start
            run = (mixed(rolling_hashes(words.hashes, start, end + window - 1)) + length.astype(np.uint64)).view(np.int64)
            if with_windows:
                ends = np.cumsum(length)
                first = np.repeat(start - (ends - length), length) + np.arange(length.sum())
                hashes = rolling_hashes(words.hashes, first, first + window).view(np.int64)
                lists = pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), pa.array(hashes))
                yield pa.RecordBatch.from_arrays([pa.array(run), lists], ["run", "windows"])
                continue
            text = words.text[start]
            begin = np.searchsorted(words.text, np.arange(batch.num_rows))
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(run), batch["doc_id"].take(rows), batch["version"].take(rows),
                 pa.array((start - begin[text]).astype(np.int32))], ["run", "doc_id", "version", "first"])

    return scan


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_chunks(batches):
        columns: dict[str, list] = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
        for row, spans in enumerate(batch["spans"]):
            words = data[offsets[row]:offsets[row + 1]].tobytes().split()
            removed = 0
            if spans.is_valid and len(spans):
                bounds = spans.values
                gone = covered(bounds.field("start").to_numpy(), bounds.field("end").to_numpy(), len(words))
                removed = int(gone.sum())
            kept = b" ".join(words if not removed else [w for w, cut in zip(words, gone.tolist(), strict=True) if not cut])
            for name, value in (("n_words", len(words)), ("n_removed", removed),
                                ("kept_sha256", hashlib.sha256(kept).hexdigest()), ("kept_text", kept.decode())):
                columns[name].append(value)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(columns["n_words"], pa.int64()), pa.array(columns["n_removed"], pa.int64()),
             pa.array(columns["kept_sha256"], pa.string()), pa.array(columns["kept_text"], pa.string())],
            ["doc_id", *columns])
