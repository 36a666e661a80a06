"""Text helpers that work on whole Arrow batches: words, their hashes and rolling hashes.

Every function takes the bytes of many texts laid end to end (``data``) and
the offsets at which each text starts (``offsets``, one more than there are
texts), as Arrow stores a string column.  Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
CHUNK_TEXTS = 1 << 16

_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_FOLDED_CODES = BYTE_CODES[_FOLDED]

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[int, np.ndarray] = {}


def with_document(documents: DataFrame) -> Column:
    """All columns of a document as one, ``document``, for an operator that hands them on beside its result."""
    return F.struct(*[documents[c] for c in documents.columns]).alias("document")


def result_schema(columns: str, documents: DataFrame, carry: bool) -> StructType:
    """Schema of an operator's result, with the whole ``document`` at the end if it is handed on."""
    schema = StructType.fromDDL(columns)
    return schema.add("document", documents.schema) if carry else schema


def handed_on(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """The column ``document`` of a batch, if it has one."""
    return {"document": batch["document"]} if "document" in batch.schema.names else {}


class Words(NamedTuple):
    """Words of a chunk: hash, index of the text, first byte and byte after the last."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that a piece holds about ``limit`` bytes of text; a longer text is a piece of its own.

    Yields the piece with the bytes and offsets of its texts.  A NULL text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        first = 0
        while first < batch.num_rows:
            after = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            after = min(max(after, first + 1), first + CHUNK_TEXTS, batch.num_rows)
            here = offsets[first:after + 1]
            yield batch.slice(first, after - first), data[here[0]:here[-1]], here - here[0]
            first = after


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(count: int, base: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64, kept for the next chunk."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16) * 5 // 4, base, np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known[:count]


def rolling_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the stretches ``codes[start:end]``, from one running sum over all codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(len(codes), _BASE), out=sums[1:])
    inverse = _powers(len(codes) + 1, pow(_BASE, -1, 1 << 64))
    return mixed((sums[end] - sums[start]) * inverse[start])


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Words between ASCII white space; ``fold_case`` hashes A-Z as a-z."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_WHITE_SPACE[data], out=inside[:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (cut | ~before))
    end = np.flatnonzero(before & (cut | ~inside))
    codes = (_FOLDED_CODES if fold_case else BYTE_CODES)[data]
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(rolling_hashes(codes, start, end), text, start, end)


def windows(text: np.ndarray, length: int) -> np.ndarray:
    """First positions of all runs of ``length`` units that stay in one text."""
    count = len(text) - length + 1
    return np.flatnonzero(text[:count] == text[length - 1:]) if count > 0 else np.zeros(0, np.int64)


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling the span looked at."""
    least, span = values, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - span:width - span + count])


class Runs(NamedTuple):
    """Runs of neighbouring windows that chose one anchor: anchor hash, first window, window after the last."""

    anchors: np.ndarray
    start: np.ndarray
    end: np.ndarray


def anchored_runs(codes: np.ndarray, text: np.ndarray, window: int, gram: int) -> Runs:
    """Group the windows of ``window`` units by the gram of ``gram`` units that each one chooses.

    A window chooses its gram of lowest hash, the leftmost on a tie.  The
    choice depends only on what the window holds, so equal windows anywhere
    choose equal anchors, and neighbours mostly share one.
    """
    first = windows(text, window)
    if not len(first):
        return Runs(np.zeros(0, np.uint64), first, first)
    start = np.arange(len(codes) - gram + 1)
    grams = rolling_hashes(codes, start, start + gram)
    low = np.uint64(0xFFFFFFFF)
    order = (grams & ~low) | start.astype(np.uint64)
    chosen = (least_in_window(order, window - gram + 1)[first] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    last = np.concatenate((new[1:], [len(chosen)])) - 1
    return Runs(grams[chosen[new]], first[new], first[last] + 1)


def covered(start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` units lie in any of the stretches ``start`` to ``end``; stretches may overlap."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, end, -1)
    return np.cumsum(steps[:-1]) > 0


def shingle_sets(words: Words, texts: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets of ``length`` consecutive words, as 48-bit hashes in ascending order within each text.

    Returns the hashes of all ``texts`` end to end and the offset of each
    text's set.  A text with fewer words gives its whole sequence as one
    shingle, and one without words an empty set.
    """
    first = windows(words.text, length)
    begin = np.searchsorted(words.text, np.arange(texts + 1))
    short = np.flatnonzero((np.diff(begin) > 0) & (np.diff(begin) < length))
    hashes = rolling_hashes(words.hashes, np.concatenate((first, begin[short])),
                            np.concatenate((first + length, begin[short + 1])))
    owner = np.concatenate((words.text[first], short)).astype(np.uint64)
    keys = np.sort((owner << np.uint64(48)) | (hashes >> np.uint64(16)))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]]
    offsets = np.searchsorted(keys, np.arange(texts, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), np.concatenate((offsets, [len(keys)]))
