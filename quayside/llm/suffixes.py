"""Removal of byte strings that occurred earlier in a corpus, from a Burrows-Wheeler transform.

Texts that may share a string are cut into the short stretches around it and
dealt into blocks.  Each block is sorted into a Burrows-Wheeler transform.
Breadth-first backward extension of its intervals then derives the common
prefixes of neighbouring suffixes by increasing length and stops at the
minimum length: suffixes not told apart by then start with an equal string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.anchors import hash_filter, keyed_documents, passes, repeated, stored, with_stretches
from quayside.llm.texts import BYTE_CODES, anchored_runs, covered, handed_on, mixed, result_schema, rolling_hashes, text_chunks
from quayside.sources.tables import read_table

STRING_BYTES = 100
ANCHOR_BYTES = 20
BLOCK_BYTES = 1 << 19
LARGE_ANCHOR_BYTES = 1 << 17

#: Stands between the strings of a block; no UTF-8 text holds this byte.
_SEPARATOR = 255


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``data`` (read as a ring) in the order of the ``length`` bytes that start there.

    Ranks of short prefixes are joined into ranks of prefixes twice as long.
    """
    count = len(data)
    rank, known = data.astype(np.uint64), 1
    while True:
        step = min(known, length - known)
        width = int(rank.max()).bit_length() if count else 1
        place = max(count - 1, 1).bit_length()
        if 2 * width + place <= 64:
            keys = (rank << np.uint64(width + place)) | (np.roll(rank, -step) << np.uint64(place))
            keys = np.sort(keys | np.arange(count, dtype=np.uint64))
            order = (keys & np.uint64((1 << place) - 1)).astype(np.int64)
            keys >>= np.uint64(place)
        else:
            keys = (rank << np.uint64(32)) | np.roll(rank, -step)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
        known += step
        if known >= length:
            return order
        rank = np.empty(count, np.uint64)
        rank[order] = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1]))).astype(np.uint64)


def told_apart(transform: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in sorted order, whether it differs from the one before within ``length`` bytes.

    ``transform`` holds the byte before each suffix.  The queue starts with
    the interval of the empty string.  Each round extends every interval in
    it by each byte that stands before its suffixes.  An extended interval
    stays only if its right end was not yet known as a border, and then the
    common prefix there has exactly the length of this round.
    """
    count = len(transform)
    by_byte = np.argsort(transform, kind="stable")
    target = np.empty(count, np.int64)
    target[by_byte] = np.arange(count)
    same = transform[by_byte[1:]] == transform[by_byte[:-1]]
    before, after = np.full(count, -1), np.full(count, count)
    before[by_byte[1:][same]] = by_byte[:-1][same]
    after[by_byte[:-1][same]] = by_byte[1:][same]
    border = np.zeros(count + 1, bool)
    border[0] = True
    left, right = np.array([0]), np.array([count])
    for _ in range(length):
        sizes = right - left
        ends = np.cumsum(sizes)
        inside = np.repeat(left - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        starts = np.sort(target[inside[before[inside] < np.repeat(left, sizes)]])
        stops = np.sort(target[inside[after[inside] >= np.repeat(right, sizes)]]) + 1
        new = ~border[stops]
        left, right = starts[new], stops[new]
        border[right] = True
        if not len(left):
            break
    return border[:-1]


def earlier_strings(documents: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Stretches of bytes covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document of smaller id (a NULL id comes first; on
    equal ids the hash of the text decides), or further left in the same
    document.  Returns ``doc_id, version, start, end`` in bytes of the UTF-8
    text, the end not included; stretches may overlap.

    Strings travel as runs that chose one anchor.  Equal runs are grouped
    first: all but the earliest go whole, so large groups of copies never
    meet in a task.  Different runs of one anchor are compared in blocks.  An
    anchor with more than ``LARGE_ANCHOR_BYTES`` of different runs is dealt in
    parts over several blocks.  Each part keeps only its earliest copy of a
    string, and Spark compares those few between the parts by their hash.
    """
    keyed = keyed_documents(documents)
    gram = min(ANCHOR_BYTES, length)
    shared = hash_filter(repeated(keyed.select("text").mapInArrow(_anchors(length, gram), "hash bigint")))
    place = F.struct("doc_id", "version", "first")
    places = keyed.mapInArrow(_runs(length, gram, shared, False),
                              "run bigint, anchor bigint, windows int, doc_id bigint, version int, first int")
    contents = stored(places.groupBy("run").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("place"), F.min("anchor").alias("anchor"),
        F.min("windows").alias("windows")), "string-runs")
    weights = stored(contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"), F.sum(F.col("windows") + length - 1).alias("bytes"))
                     .where("runs > 1").drop("runs"), "shared-anchors")
    total = weights.agg(F.sum("bytes")).first()[0] or 0
    several = hash_filter(weights.select(F.col("anchor").alias("hash")))
    texts = (keyed.select("text").mapInArrow(_runs(length, gram, several, True), "run bigint, content binary")
             .groupBy("run").agg(F.first("content").alias("content")))
    compared = stored(contents.join(weights, "anchor").select("run", "anchor", "bytes", "place").join(texts, "run"), "run-texts")
    part = F.pmod("run", F.ceil(F.col("bytes") / LARGE_ANCHOR_BYTES))
    blocks = compared.select(F.pmod(F.xxhash64("anchor", part), F.lit(total // BLOCK_BYTES + 1)).alias("block"), "run", "place", "content")
    cut = stored(blocks.groupBy("block").applyInArrow(_compare(length), "run bigint, a int, b int"), "string-cuts")
    stretches = cut.groupBy("run").agg(F.collect_list(F.struct("a", "b")).alias("cut"))
    opened = (compared.where(F.col("bytes") > LARGE_ANCHOR_BYTES).select("run", "place", "content").join(stretches, "run", "left")
              .mapInArrow(_open(length), "run bigint, place struct<doc_id: bigint, version: int, first: int>, a int, hash bigint")
              .select("run", "a", "hash", F.struct("place.doc_id", "place.version", F.col("place.first") + F.col("a")).alias("at")))
    earliest = opened.groupBy("hash").agg(F.min("at").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    late = opened.join(earliest.drop("n"), "hash").where("at > earliest").select("run", "a", (F.col("a") + 1).alias("b"))
    verdicts = stored(
        contents.select("run", "n", "place").join(cut.union(late).groupBy("run").agg(F.collect_list(F.struct("a", "b")).alias("cut")), "run", "left")
        .where("n > 1 or cut is not null"), "string-verdicts")
    whole = F.array(F.struct(F.lit(0).alias("a"), F.col("windows").alias("b")))
    return (places.drop("anchor").join(verdicts.drop("n"), "run")
            .select("doc_id", "version", "first",
                    F.explode(F.when(place == F.col("place"), F.col("cut")).otherwise(whole)).alias("s"))
            .select("doc_id", "version", (F.col("first") + F.col("s.a")).alias("start"),
                    (F.col("first") + F.col("s.b") + length - 1).alias("end")))


def without_earlier_strings(documents: DataFrame, length: int = STRING_BYTES, carry: bool = False) -> DataFrame:
    """Each document with the bytes that remain.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text``.
    The digest covers all remaining bytes; ``kept_text`` leaves out the halves
    of characters that a cut fell into.  A NULL text counts as empty.  Every
    input row gives one row, with all its columns in ``document`` if ``carry``
    is set.
    """
    columns = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string"
    return with_stretches(keyed_documents(documents, carry), earlier_strings(documents, length)).mapInArrow(
        _remove, result_schema(columns, documents, carry))


def earlier_string_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and digest of every document after strings of 100 bytes that occurred earlier are removed."""
    return without_earlier_strings(read_table(spark, data_dir, "documents")).drop("kept_text")


def _text_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    codes = BYTE_CODES[data]
    return codes, text, anchored_runs(codes, text, length, gram)


def _anchors(length: int, gram: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_chunks(batches):
            runs = _text_runs(data, offsets, length, gram)[2]
            yield pa.RecordBatch.from_arrays([pa.array(runs.anchors.view(np.int64))], ["hash"])

    return scan


def _pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as a binary column; they may overlap."""
    ends = np.cumsum(end - start)
    index = np.repeat(start - (ends - (end - start)), end - start) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[index])])


def _runs(length: int, gram: int, shared, with_content: bool) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches):
            codes, text, runs = _text_runs(data, offsets, length, gram)
            may = passes(shared.value, runs.anchors)
            start, end = runs.start[may], runs.end[may]
            run = mixed(rolling_hashes(codes, start, end + length - 1)) + (end - start).astype(np.uint64)
            columns = {"run": pa.array(run.view(np.int64))}
            if with_content:
                columns["content"] = _pieces(data, start, end + length - 1)
            else:
                rows = text[start]
                columns |= {"anchor": pa.array(runs.anchors[may].view(np.int64)), "windows": pa.array((end - start).astype(np.int32)),
                            "doc_id": batch["doc_id"].take(pa.array(rows)), "version": batch["version"].take(pa.array(rows)),
                            "first": pa.array((start - offsets[rows]).astype(np.int32))}
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return scan


def _binary(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _compare(length: int) -> Callable:
    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        place = block["place"].combine_chunks()
        block = block.take(pa.compute.sort_indices(
            pa.table({k: place.field(k) for k in ("doc_id", "version", "first")}),
            [("doc_id", "ascending"), ("version", "ascending"), ("first", "ascending")], null_placement="at_start"))
        data, offsets = _binary(block["content"])
        count = block.num_rows
        sizes = np.diff(offsets)
        ring = np.full(len(data) + count, _SEPARATOR, np.uint8)
        row = np.repeat(np.arange(count), sizes + 1)
        at = np.arange(len(ring)) - np.repeat(offsets[:-1] + np.arange(count), sizes + 1)
        ring[at < sizes[row]] = data
        order = suffix_order(ring, length)
        group = np.cumsum(told_apart(ring[order - 1], length)) - 1
        starts = at[order] <= sizes[row[order]] - length
        group, order = group[starts], order[starts]
        first = np.full(group.max() + 1 if len(group) else 0, len(ring))
        np.minimum.at(first, group, order)
        late = np.sort(order[order != first[group]])
        new = np.flatnonzero(np.concatenate(([True], np.diff(late) != 1)))[:len(late)]
        last = np.concatenate((new[1:], [len(late)]))[:len(new)] - 1
        return pa.table({"run": block["run"].take(pa.array(row[late[new]])), "a": at[late[new]].astype(np.int32),
                         "b": (at[late[last]] + 1).astype(np.int32)})

    return compare


def _open(length: int) -> Callable:
    """Hash of each string that its own block has not cut."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_chunks(batches, "content"):
            counts = np.diff(offsets) - length + 1
            ends = np.cumsum(counts)
            row = np.repeat(np.arange(batch.num_rows), counts)
            bounds = batch["cut"].flatten()
            base = (ends - counts)[pa.compute.list_parent_indices(batch["cut"]).to_numpy()]
            left = np.flatnonzero(~covered(base + bounds.field("a").to_numpy(), base + bounds.field("b").to_numpy(), len(row)))
            row, at = row[left], left - (ends - counts)[row[left]]
            start = offsets[row] + at
            hashes = rolling_hashes(BYTE_CODES[data], start, start + length)
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays([batch["run"].take(rows), batch["place"].take(rows), pa.array(at.astype(np.int32)),
                                              pa.array(hashes.view(np.int64))], ["run", "place", "a", "hash"])

    return scan


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_chunks(batches):
        columns: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept_text": []}
        for row, spans in enumerate(batch["spans"]):
            kept, removed, stretches = data[offsets[row]:offsets[row + 1]], 0, 0
            size = len(kept)
            if spans.is_valid and len(spans):
                bounds = spans.values
                gone = covered(bounds.field("start").to_numpy(), bounds.field("end").to_numpy(), size)
                removed = int(gone.sum())
                stretches = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                kept = kept[~gone]
            kept = kept.tobytes()
            for name, value in (("n_bytes", size), ("n_removed", removed), ("n_spans", stretches),
                                ("kept_sha256", hashlib.sha256(kept).hexdigest()), ("kept_text", kept.decode(errors="ignore"))):
                columns[name].append(value)
        kinds = {"kept_sha256": pa.string(), "kept_text": pa.string()}
        found = {"doc_id": batch["doc_id"], **{k: pa.array(v, kinds.get(k, pa.int64())) for k, v in columns.items()}, **handed_on(batch)}
        yield pa.RecordBatch.from_arrays([*found.values()], [*found])
