"""Licence notices in documents, by winnowed fingerprints and banded alignment.

Templates leave the fingerprints of their word triples in an inverted index.
A document that shares one gets a candidate: the template and the place where
it would start.  Aligning the words there, within a band that allows for
words added or left out, gives the share of the template that is matched and
where it stands.  The words that tell a licence from its relatives have to
stand there exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.contamination import NORMAL_BYTES
from quayside.llm.licence_texts import NOTICES
from quayside.llm.texts import Words, least_in_window, rolling_hashes, split_words, text_chunks, windows
from quayside.sources.tables import read_table

GRAM_WORDS = 3
WINNOW = 2
BAND = 6
LEAST_COVERAGE = 0.8

_NORMAL = np.frombuffer(NORMAL_BYTES, np.uint8)


_EXACT = re.compile(r"\[(.*?)\]")


class Template(NamedTuple):
    """Words of a notice, and the phrases among them that allow no change."""

    licence: str
    words: list[int]
    exact: list[list[int]]


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word triples kept by winnowing, and the words where they start.

    Of every ``WINNOW`` neighbouring triples the one of lowest hash stays, so
    any four words in a row that two texts share leave a common fingerprint.
    """
    first = windows(words.text, GRAM_WORDS)
    grams = rolling_hashes(words.hashes, first, first + GRAM_WORDS)
    if len(grams) <= WINNOW:
        return grams, first
    least = least_in_window(grams, WINNOW)
    kept = np.zeros(len(grams), bool)
    for shift in range(WINNOW):
        kept[shift:shift + len(least)] |= grams[shift:shift + len(least)] == least
    return grams[kept], first[kept]


def align(template: Sequence[int], words: Sequence[int], start: int, band: int = BAND) -> tuple[int, int, int]:
    """Most template words that stand in ``words`` in order, near the diagonal from ``start``.

    Returns their number and the first and the last position matched.  Word i
    of the template may meet words at ``start + i``, give or take ``band``.
    """
    none = (0, 0, 0)
    before = [none] * (2 * band + 3)
    for i, wanted in enumerate(template):
        row = [none] * (2 * band + 3)
        for k in range(1, 2 * band + 2):
            place = start + i + k - 1 - band
            best = max(before[k + 1], row[k - 1], key=lambda x: x[0])
            if 0 <= place < len(words) and words[place] == wanted and before[k][0] >= best[0]:
                score, first, _ = before[k]
                best = (score + 1, first if score else place, place)
            row[k] = best
        before = row
    return max(before, key=lambda x: x[0])


def holds(words: list[int], phrase: list[int]) -> bool:
    """Whether ``phrase`` stands in ``words`` without a gap."""
    return any(word == phrase[0] and words[k:k + len(phrase)] == phrase for k, word in enumerate(words))


def licence_notices(documents: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES,
                    least: float = LEAST_COVERAGE) -> DataFrame:
    """Notices found in each whole text, one row for each place.

    Returns ``doc_id, licence, n_matched, coverage, start, end``: the template
    words matched in order, their share of the template (``least`` or more)
    and the characters of the text from the first to the last of them.
    Case and punctuation don't count.  What a notice has in square brackets
    must be found word for word.  Where notices overlap, the one with
    more words matched stays.  Documents without a notice, with an empty or
    a NULL text, give no row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(list(notices))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan(shared, least), "doc_id bigint, licence string, n_matched int, coverage double, start int, end int")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with matched coverage and place."""
    return licence_notices(read_table(spark, data_dir, "documents"))


def _hashed(text: str) -> Words:
    data = _NORMAL[np.frombuffer(text.encode(), np.uint8)]
    return split_words(data, np.array([0, len(data)]))


def _index(notices: list[tuple[str, str]]) -> tuple[list[Template], dict[int, list[tuple[int, int]]]]:
    templates, index = [], {}
    for number, (licence, text) in enumerate(notices):
        words = _hashed(text)
        templates.append(Template(licence, words.hashes.tolist(), [_hashed(p).hashes.tolist() for p in _EXACT.findall(text)]))
        first = windows(words.text, GRAM_WORDS)
        grams = rolling_hashes(words.hashes, first, first + GRAM_WORDS)
        for gram, place in zip(grams.tolist(), first.tolist(), strict=True):
            index.setdefault(gram, []).append((number, place))
    return templates, index


def _scan(shared, least: float) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, index = _index(shared.value)
        known = np.array(sorted(index), np.uint64)
        for batch, data, offsets in text_chunks(batches):
            words = split_words(_NORMAL[data], offsets)
            grams, places = fingerprints(words)
            hit = np.flatnonzero(np.isin(grams, known))
            starts: dict[tuple[int, int], list[int]] = {}
            for gram, place in zip(grams[hit].tolist(), places[hit].tolist(), strict=True):
                for number, inside in index[gram]:
                    near = starts.setdefault((int(words.text[place]), number), [])
                    if not near or abs(near[-1] - (place - inside)) > BAND // 2:
                        near.append(place - inside)
            found: dict[int, list[tuple[int, int, int, int]]] = {}
            for (text, number), near in starts.items():
                low, high = np.searchsorted(words.text, [text, text + 1]).tolist()
                _, template, exact = templates[number]
                for start in near:
                    begin = max(start - BAND, low)
                    part = words.hashes[begin:min(start + len(template) + BAND, high)].tolist()
                    if not all(holds(part, phrase) for phrase in exact):
                        continue
                    matched, first, last = align(template, part, start - begin)
                    if matched >= least * len(template) and all(holds(part[first:last + 1], phrase) for phrase in exact):
                        found.setdefault(text, []).append((matched, number, begin + first, begin + last))
            rows = []
            for text, candidates in sorted(found.items()):
                taken: list[tuple[int, int]] = []
                characters = np.cumsum((data[offsets[text]:offsets[text + 1]] & 0xC0) != 0x80)
                for matched, number, first, last in sorted(candidates, key=lambda c: (-c[0], len(templates[c[1]].words), c[2])):
                    if all(last < a or first > b for a, b in taken):
                        taken.append((first, last))
                        rows.append((text, templates[number].licence, matched, matched / len(templates[number].words),
                                     int(characters[words.start[first] - offsets[text]]) - 1,
                                     int(characters[words.end[last] - 1 - offsets[text]])))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = (pa.string(), pa.int32(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(columns[0], pa.int64())),
                 *(pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True))],
                ["doc_id", "licence", "n_matched", "coverage", "start", "end"])

    return scan
