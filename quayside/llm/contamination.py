"""Benchmark passages in a corpus, found by an Aho-Corasick automaton.

The windows of all benchmark items form one automaton, and each document is
scanned once.  Words are compared in a normal form whose bytes lie where the
original's do, so a match maps back to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.anchors import stored
from quayside.llm.texts import covered, handed_on, result_schema, with_document
from quayside.sources.tables import read_table

WINDOW_WORDS = 10
AUTOMATON_BYTES = 4 << 20

#: Keeps digits, letters and all bytes of other scripts; folds A-Z to a-z; all else separates words.
NORMAL_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_FOUND = "n_words bigint, hits array<struct<first:int,after:int>>, items array<string>"


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, carry: bool = False,
                   short_share: float = 0.0) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    A window is ``window`` consecutive words of one item's ``text``; an item
    with fewer words is one window, and one without words has none.  Returns
    for every input row ``doc_id, n_words, n_hit, items, spans``: the ids of
    the items found, as text, and the matched stretches of the original text
    as character offsets.  An item without an id marks words but is not
    listed.  A NULL text has no words.  ``carry`` adds all columns of the
    document as ``document``.  An item shorter than a window only counts
    where it makes up ``short_share`` of the document's words or more.

    A benchmark is small by nature, and its windows are broadcast.  One with
    more than ``AUTOMATON_BYTES`` of windows is split into several automata
    of about that size, which scan the documents one after the other.
    """
    windows = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
                     .mapInPandas(_windows(window), "item string, passage string").distinct(), "benchmark-windows")
    size = windows.agg(F.sum(F.length("passage") + 16)).first()[0] or 0
    parts = size // AUTOMATON_BYTES + 1
    found = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                             F.lit(None).cast("bigint").alias("n_words"),
                             F.array().cast("array<struct<first:int,after:int>>").alias("hits"),
                             F.array().cast("array<string>").alias("items"), *([with_document(documents)] if carry else []))
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("item", "passage"), F.lit(parts)) == part).collect()
        passages = documents.sparkSession.sparkContext.broadcast([(r["item"], r["passage"]) for r in rows])
        found = found.mapInArrow(_scan(passages, window, short_share), result_schema(f"doc_id bigint, text string, {_FOUND}", documents, carry))
        if part < parts - 1:
            found = stored(found, "benchmark-scan")
    columns = "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:int,end:int>>"
    return found.mapInArrow(_placed, result_schema(columns, documents, carry))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document occur in benchmark items, and in which."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def normal_words(text: str | None) -> list[bytes]:
    """Words of a text in normal form: digits, letters and other scripts, A-Z folded to a-z."""
    return (text or "").encode().translate(NORMAL_BYTES).split()


def _windows(length: int) -> Callable:
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for item, text in zip(frame["item"], frame["text"], strict=True):
                words = normal_words(text)
                rows += [(item, b" ".join(words[i:i + length]).decode())
                         for i in range(max(len(words) - length, 0) + 1) if words]
            yield pd.DataFrame(rows, columns=["item", "passage"])

    return cut


def _automaton(passages: list[tuple[str | None, str]]) -> ahocorasick.Automaton | None:
    items: dict[str, list[str]] = {}
    for item, passage in passages:
        items.setdefault(f" {passage} ", []).extend([] if item is None else [item])
    automaton = ahocorasick.Automaton()
    for passage, names in items.items():
        automaton.add_word(passage.encode().decode("latin-1"), (passage.count(" ") - 1, names))
    automaton.make_automaton()
    return automaton if items else None


def _scan(passages, window: int, short_share: float) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(passages.value)
        for batch in batches:
            counts, hits, items = [], [], []
            for text, known, names in zip(batch["text"], batch["hits"].to_pylist(), batch["items"].to_pylist(), strict=True):
                words = normal_words(text.as_py())
                line = b" %b " % b" ".join(words) if words else b""
                least = min(window, short_share * len(words))
                matches = [m for m in automaton.iter(line.decode("latin-1")) if m[1][0] >= least] if automaton and words else []
                if matches:
                    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
                    after = np.searchsorted(gaps, [end for end, _ in matches]).tolist()
                    known += [{"first": a - length, "after": a} for a, (_, (length, _)) in zip(after, matches, strict=True)]
                    names = sorted({*names, *(n for _, (_, found) in matches for n in found)})
                counts.append(len(words))
                hits.append(known)
                items.append(names)
            kind = pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))
            found = {"doc_id": batch["doc_id"], "text": batch["text"], "n_words": pa.array(counts, pa.int64()),
                     "hits": pa.array(hits, kind), "items": pa.array(items, pa.list_(pa.string())), **handed_on(batch)}
            yield pa.RecordBatch.from_arrays([*found.values()], [*found])

    return scan


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words hit and turn their stretches into character offsets of the original text."""
    for batch in batches:
        counts, spans = [], []
        for text, hits, words in zip(batch["text"], batch["hits"].to_pylist(), batch["n_words"].to_pylist(), strict=True):
            if not hits:
                counts.append(0)
                spans.append([])
                continue
            hit = covered(np.array([h["first"] for h in hits]), np.array([h["after"] for h in hits]), words)
            edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
            original = text.as_py().encode()
            inside = np.frombuffer(original.translate(NORMAL_BYTES), np.uint8) != 32
            borders = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
            characters = np.concatenate(([0], np.cumsum((np.frombuffer(original, np.uint8) & 0xC0) != 0x80)))
            counts.append(int(hit.sum()))
            spans.append([{"start": int(characters[borders[2 * a]]), "end": int(characters[borders[2 * b - 1]])}
                          for a, b in edges.reshape(-1, 2)])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        found = {"doc_id": batch["doc_id"], "n_words": batch["n_words"], "n_hit": pa.array(counts, pa.int64()),
                 "items": batch["items"], "spans": pa.array(spans, kind), **handed_on(batch)}
        yield pa.RecordBatch.from_arrays([*found.values()], [*found])
