"""Secrets in documents, also where they hide below layers of encoding.

A document is a list of layers to scan.  The first is its text.  Whatever a
layer holds in URL escapes, Unicode escapes, base64 or compressed bytes is
unwrapped into a new layer, which is scanned and unwrapped in turn until
nothing new comes up.  Each character of a layer knows the stretch of the
document it came from, so every find points into the original text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.texts import handed_on, result_schema, text_chunks, with_document
from quayside.sources.tables import read_table

#: Kinds of secrets in the order in which finds at one place are listed.
KINDS = ("assign", "access", "hex")
_ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGNED_LENGTH = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?:[A-Za-z0-9+/]{76}\r?\n|[A-Za-z0-9+/]{64}\r?\n)+[A-Za-z0-9+/]+|[A-Za-z0-9+/_-]{16,})")
_BASE64_PART = re.compile(r"[A-Za-z0-9+]{16,}")
_TO_STANDARD = str.maketrans("-_", "+/", "\r\n")

#: First bytes of gzip, zlib, bzip2 and xz data in URL escapes, and what may follow.
_URL_COMPRESSED = re.compile(r"(?:%1[Ff]%8[Bb]|x%(?:01|5[Ee]|9[Cc]|[Dd][Aa])|BZh[1-9]1AY%26SY|%[Ff][Dd]7zXZ%00)(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~/-])*")

SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"


class Layer(NamedTuple):
    """A text with the stretch of the document, start and end, that each character came from."""

    text: str
    start: np.ndarray
    end: np.ndarray


def find_secrets(documents: DataFrame, carry: bool = False) -> DataFrame:
    """Secrets in every text, as ``doc_id, spans``.

    A span has its ``kind``, ``start`` and ``end`` (code points of the text,
    end exclusive) and ``plain``, true if it can be read without decoding:

    - ``assign``: a name such as ``password`` or ``api_key`` with a value of at least 12 characters
    - ``access``: an access key id, ``AKIA`` and at least 14 capitals or digits
    - ``hex``: at least 16 lower-case hexadecimal digits

    Spans come by start, then in the order of kinds.  Equal ones are listed
    once.  A find in compressed bytes covers their whole encoded stretch.
    NULL and empty texts have no spans.  Every input row gives one row,
    repeats included; ``carry`` adds the whole input row as ``document``.

    Compressed bytes are unpacked whole, so a task needs memory for the
    largest unpacked layer of a single document.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                             *([with_document(documents)] if carry else []))
    return texts.mapInArrow(_scan, result_schema(f"doc_id bigint, spans {SPANS}", documents, carry))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of plain secrets of each kind per document, and the place of all secrets."""
    plain = F.filter("spans", lambda s: s["plain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
    for batch, _, _ in text_chunks(batches):
        found = [[{"kind": KINDS[k], "start": a, "end": b, "plain": plain} for a, k, b, plain in secret_spans(text or "")]
                 for text in batch["text"].to_pylist()]
        columns = {"doc_id": batch["doc_id"], "spans": pa.array(found, spans_type), **handed_on(batch)}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def secret_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """All secrets of a text as ``start, kind, end, plain``, in order; the kind is its place in ``KINDS``."""
    plain = set(_matches(text))
    spans = {(a, k, b): True for k, a, b in plain}
    places = np.arange(len(text) + 1)
    waiting = list(_unwrapped(Layer(text, places[:-1], places[1:])))
    seen = set()
    while waiting:
        layer = waiting.pop()
        if not layer.text:
            continue
        name = (hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), int(layer.start[0]), int(layer.end[-1]))
        if name in seen:
            continue
        seen.add(name)
        for kind, a, b in _matches(layer.text):
            spans.setdefault((int(layer.start[a]), kind, int(layer.end[b - 1])), False)
        waiting.extend(_unwrapped(layer))
    return sorted((*span, plain) for span, plain in spans.items())


def _matches(text: str) -> Iterator[tuple[int, int, int]]:
    for match in _ASSIGNED.finditer(text):
        if match.end(1) - match.start(1) >= _ASSIGNED_LENGTH:
            yield 0, match.start(), match.end()
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for match in pattern.finditer(text):
            yield kind, match.start(), match.end()


def _unwrapped(layer: Layer) -> Iterator[Layer]:
    """Layers one encoding below this one."""
    if "%" in layer.text:
        yield from _unescaped(layer, _URL_ESCAPES, _url_characters)
        for match in _URL_COMPRESSED.finditer(layer.text):
            if (data := _unpacked(unquote_to_bytes(match[0]))) is not None:
                yield _one_place(data, layer, match.start(), match.end())
    if "\\" in layer.text:
        yield from _unescaped(layer, _UNICODE_ESCAPES, _unicode_characters)
    for match in _BASE64.finditer(layer.text):
        yield _from_base64(layer, match.start(), match.end())
        if any(c in match[0] for c in "/-_"):
            for part in _BASE64_PART.finditer(layer.text, match.start(), match.end()):
                yield _from_base64(layer, part.start(), part.end())


def _one_place(data: bytes, layer: Layer, start: int, end: int) -> Layer:
    """A layer whose characters all come from one stretch of the layer above."""
    text, _ = _as_text(data)
    return Layer(text, np.broadcast_to(layer.start[start], len(text)), np.broadcast_to(layer.end[end - 1], len(text)))


def _from_base64(layer: Layer, start: int, end: int) -> Layer:
    """The layer that a stretch of base64 digits holds; a last digit that completes no byte is left out."""
    digits = layer.text[start:end].translate(_TO_STANDARD)
    digits = digits[:len(digits) - (len(digits) % 4 == 1)]
    data = base64.b64decode(digits + "=" * (-len(digits) % 4))
    if (plain := _unpacked(data)) is not None:
        return _one_place(plain, layer, start, end)
    text, edges = _as_text(data)
    place = start + np.flatnonzero(np.frombuffer(layer.text[start:end].encode(), np.uint8) > 13)
    return Layer(text, layer.start[place[edges[:-1] * 4 // 3]], layer.end[place[(edges[1:] * 8 - 1) // 6]])


def _unescaped(layer: Layer, pattern: re.Pattern, characters: Callable[[str], tuple[str, np.ndarray]]) -> Iterator[Layer]:
    """The layer with all escapes of one kind replaced, if it has any."""
    texts, starts, ends, done = [], [], [], 0
    for match in pattern.finditer(layer.text):
        text, edges = characters(match[0])
        edges = edges + match.start()
        texts += [layer.text[done:match.start()], text]
        starts += [layer.start[done:match.start()], layer.start[edges[:-1]]]
        ends += [layer.end[done:match.start()], layer.end[edges[1:] - 1]]
        done = match.end()
    if texts:
        yield Layer("".join([*texts, layer.text[done:]]), np.concatenate([*starts, layer.start[done:]]),
                    np.concatenate([*ends, layer.end[done:]]))


def _url_characters(escapes: str) -> tuple[str, np.ndarray]:
    """Text of a run of URL escapes, with the edges of each character in the run."""
    text, edges = _as_text(bytes.fromhex(escapes.replace("%", "")))
    return text, edges * 3


def _unicode_characters(escapes: str) -> tuple[str, np.ndarray]:
    """Text of a run of Unicode escapes, with the edges of each character; two surrogates make one character."""
    text, edges = [], [0]
    for escape in escapes.split("\\")[1:]:
        code, end = int(escape[1:], 16), edges[-1] + len(escape) + 1
        if text and 0xDC00 <= code < 0xE000 and 0xD800 <= ord(text[-1]) < 0xDC00:
            text[-1] = chr(0x10000 + ((ord(text[-1]) - 0xD800) << 10) + code - 0xDC00)
            edges[-1] = end
        else:
            text.append(chr(code) if code < 0x110000 else "\N{REPLACEMENT CHARACTER}")
            edges.append(end)
    return "".join(text), np.array(edges)


def _as_text(data: bytes) -> tuple[str, np.ndarray]:
    """Bytes as text, with the edges of each character: UTF-16 of ASCII text, UTF-8, or else one character a byte."""
    if len(data) > 3 and len(data) % 2 == 0 and not any(data[1::2]):
        return data[::2].decode("latin-1"), np.arange(len(data) // 2 + 1) * 2
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1"), np.arange(len(data) + 1)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return text, np.concatenate(([0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))))


def _unpacked(data: bytes) -> bytes | None:
    """What gzip, zlib, bzip2 or xz bytes hold, through all layers of compression; none if they aren't compressed.

    A truncated stream gives what it holds up to its end.
    """
    seen, plain = set(), None
    while True:
        if data[:2] == b"\x1f\x8b" or (len(data) > 1 and data[0] & 15 == 8 and (data[0] << 8 | data[1]) % 31 == 0):
            unpack = zlib.decompressobj(47)
        elif data[:3] == b"BZh":
            unpack = bz2.BZ2Decompressor()
        elif data[:6] == b"\xfd7zXZ\0":
            unpack = lzma.LZMADecompressor()
        else:
            return plain
        name = hashlib.sha256(data).digest()
        if name in seen:
            return plain
        seen.add(name)
        try:
            data = unpack.decompress(data)
        except (zlib.error, OSError, lzma.LZMAError):
            return plain
        if not data:
            return plain
        plain = data
