"""Toxicity scores from the nearest labelled documents.

Labelled documents become TF-IDF vectors over all their words, in an inverted
index whose blocks know their largest weight per word.  Each document looks up
its nearest examples by exact cosine; blocks that can't hold one are skipped.
The votes of the neighbours, weighted by distance, are calibrated to a
probability.  A word that goes along with a label weighs more, so that a few
insults outweigh the subject of a long text; no word is left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.anchors import stored
from quayside.llm.contamination import normal_words
from quayside.llm.texts import handed_on, result_schema, with_document
from quayside.sources.tables import read_table

EXAMPLES = 5_000
NEIGHBOURS = 25
EVIDENCE = 3

#: Likelihood ratio between a word and the label up to which chance explains it (one unrelated word in 2,000 exceeds it).
CHANCE = 12.0

_BLOCK = 1024

#: Documents whose scores leave a task at once.
PIECE = 256


class Examples(NamedTuple):
    """Labelled documents as vectors.

    ``terms`` numbers the words and ``scale`` weighs them.  The postings,
    ``example`` and ``weight``, run by term; ``held`` counts those of each.
    """

    width: int
    terms: dict[bytes, int]
    scale: np.ndarray
    held: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    label: np.ndarray
    doc_id: np.ndarray


class Index(NamedTuple):
    """Examples in blocks of ``width``, with the postings of each block by term.

    ``largest`` holds the largest weight of each term in each block, and
    ``first`` and ``size`` its postings there: ``example`` and ``weight``.
    """

    width: int
    largest: np.ndarray
    first: np.ndarray
    size: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    label: np.ndarray
    doc_id: np.ndarray


class Model(NamedTuple):
    """The examples, the rate of label 1 with and without known words, and the slope and offset of the calibration."""

    examples: Examples
    rate: float
    rate_without: float
    slope: float
    offset: float


def fit_toxicity(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Model:
    """Learn from at most ``examples`` labelled documents (``labels``: ``doc_id, label``), chosen by the hash of the id.

    How rare a word is counts over all ``documents``.  Rows with a NULL id or
    label are left out, and an id labelled twice takes the larger label.
    Without any labelled row every score is 0.
    """
    chosen = (labels.where("doc_id is not null and label is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
              .agg(F.max("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled")
    bags = sample.mapInArrow(_bags, "doc_id bigint, label int, words array<binary>, counts array<int>").toArrow().combine_chunks()
    label = bags["label"].to_numpy().astype(np.int64)
    rate = float(label.mean()) if len(label) else 0.0
    sizes = bags["words"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    words = pa.concat_arrays([c.flatten() for c in bags["words"].chunks] or [pa.array([], pa.binary())]).dictionary_encode()
    vocabulary = {word: k for k, word in enumerate(words.dictionary.to_pylist())}
    term = words.indices.to_numpy().astype(np.int64)
    scale = _rarity(texts, vocabulary) * _link(term, np.repeat(label, sizes), len(vocabulary), label)
    counts = np.concatenate([c.flatten().to_numpy() for c in bags["counts"].chunks] or [np.zeros(0)])
    vectors = _examples(vocabulary, scale, term, counts, sizes, label, bags["doc_id"].to_numpy())
    return _calibrated(sample, vectors, rate, label[sizes == 0])


def score_toxicity(documents: DataFrame, model: Model, carry: bool = False) -> DataFrame:
    """Score every document from its whole text.

    Returns ``doc_id, score, evidence, predicted``: the chance of label 1,
    the nearest examples with their cosine and label, and whether
    the score is 0.5 or more.  A text without known words, an empty or a NULL one takes the rate
    of label 1 among examples without known words, and has no evidence.
    ``carry`` adds all columns of the document as ``document``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_lookup(model))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             with_document(documents) if carry else F.col("text").cast("string").alias("text"))
    columns = "doc_id bigint, score double, evidence array<struct<doc_id:bigint,cosine:double,label:int>>"
    return (texts.mapInArrow(_score(shared), result_schema(columns, documents, carry))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document stays out of learning: the checksum of its id as text is a multiple of 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out()).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(documents, fit_toxicity(documents, labels))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text and how often each one occurs."""
    for batch in batches:
        bags = [Counter(normal_words(text.as_py())) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"], pa.array([list(b) for b in bags], pa.list_(pa.binary())),
             pa.array([list(b.values()) for b in bags], pa.list_(pa.int32()))], ["doc_id", "label", "words", "counts"])


def _rarity(texts: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Inverse document frequency of each word, over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = shared.value, np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            seen[-1] += batch.num_rows
            for text in batch["text"]:
                seen[[known[w] for w in set(normal_words(text.as_py())) if w in known]] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(seen[found], pa.int64())], ["term", "n"])

    found = texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    seen = np.zeros(len(vocabulary) + 1)
    seen[found["term"].to_numpy()] = found["n"].to_numpy()
    return np.log(1 + seen[-1] / np.maximum(seen[:-1], 1))


def _link(term: np.ndarray, label: np.ndarray, terms: int, labels: np.ndarray) -> np.ndarray:
    """1 for a word that occurs with label 1 as often as chance allows; more by the likelihood ratio beyond that."""
    n, t = np.bincount(term, minlength=terms).astype(float), np.bincount(term, label, terms)
    total, toxic = max(len(labels), 1), labels.sum()

    def part(seen, expected):
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    clean = total - toxic
    ratio = 2 * (part(t, n * toxic / total) + part(n - t, n * clean / total)
                 + part(toxic - t, (total - n) * toxic / total) + part(clean - n + t, (total - n) * clean / total))
    return 1 + np.maximum(ratio - CHANCE, 0)


def vector(text: str | None, terms: dict[bytes, int], scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Known words of a text in ascending order and their TF-IDF weights, of length 1 together."""
    term, count = np.unique(np.array([terms[w] for w in normal_words(text) if w in terms], np.int64), return_counts=True)
    weight = (1 + np.log(count)) * scale[term]
    return term, weight / np.sqrt(weight @ weight) if len(term) else weight


def _examples(vocabulary: dict[bytes, int], scale: np.ndarray, term: np.ndarray, counts: np.ndarray, sizes: np.ndarray,
              label: np.ndarray, doc_id: np.ndarray) -> Examples:
    """Examples that share a weighty word (an insult, or an article of their language) stand together, so blocks differ."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    weight = (1 + np.log(counts)) * scale[term]
    weight /= np.sqrt(np.bincount(owner, weight * weight, len(sizes)))[owner]
    total = np.bincount(term, weight, len(vocabulary))
    leading = np.full(len(sizes), -1)
    rising = np.lexsort((term, total[term]))
    leading[owner[rising]] = term[rising]
    order = np.lexsort((doc_id, leading))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    example = place[owner]
    sort = np.lexsort((example, term))
    return Examples(_BLOCK, vocabulary, scale, np.bincount(term, minlength=len(vocabulary)).astype(np.int32),
                    example[sort].astype(np.int32), weight[sort].astype(np.float32), label[order], doc_id[order])


def block_index(examples: Examples) -> Index:
    """The inverted index of the examples, made once and sent to all executors, so that no task needs memory to build it."""
    terms, blocks = len(examples.terms), len(examples.label) // examples.width + 1
    term, block = np.repeat(np.arange(terms), examples.held), examples.example // examples.width
    largest = np.zeros((terms, blocks), np.float32)
    np.maximum.at(largest, (term, block), examples.weight)
    size = np.bincount(block * terms + term, minlength=blocks * terms)
    first = (np.cumsum(size) - size).reshape(blocks, -1).T
    order = np.argsort(block, kind="stable")
    return Index(examples.width, largest, np.ascontiguousarray(first, np.int32), np.ascontiguousarray(size.reshape(blocks, -1).T, np.int32),
                 examples.example[order], examples.weight[order], examples.label, examples.doc_id)


def nearest(index: Index, terms: np.ndarray, weights: np.ndarray, count: int, but: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` examples of highest cosine above 0 and their cosines; of equal ones the first.  Document ``but`` is left out."""
    bounds = weights @ index.largest[terms]
    order = np.argsort(-bounds, kind="stable")
    firsts, sizes = index.first[terms], index.size[terms]
    found, cosine = np.zeros(0, np.int64), np.zeros(0)
    for block in order:
        if bounds[block] <= 0 or len(found) == count and cosine[-1] > bounds[block] + 1e-6:
            break
        size = sizes[:, block].astype(np.int64)
        ends = np.cumsum(size)
        if not ends[-1]:
            continue
        posting = np.repeat(firsts[:, block] - ends + size, size) + np.arange(ends[-1])
        sums = np.bincount(index.example[posting] - block * index.width, np.repeat(weights, size) * index.weight[posting], index.width)
        hit = np.flatnonzero(sums >= (cosine[-1] - 1e-6 if len(found) == count else 1e-12))
        hit = hit[index.doc_id[hit + block * index.width] != but] if but is not None else hit
        if len(hit):
            found, cosine = np.concatenate((found, hit + block * index.width)), np.concatenate((cosine, sums[hit]))
            keep = np.lexsort((found, -np.round(cosine, 6)))[:count]
            found, cosine = found[keep], cosine[keep]
    return found, cosine


def _votes(index: Index, found: np.ndarray, cosine: np.ndarray, rate: float) -> float:
    """Share of label 1 among the neighbours, by the inverse fourth power of distance; the overall rate votes as one more."""
    near = (1.01 - np.minimum(cosine, 1)) ** -2
    return float((near @ index.label[found] + rate) / (near.sum() + 1))


def _calibrated(sample: DataFrame, examples: Examples, rate: float, without: np.ndarray) -> Model:
    """Fit a logistic curve from votes to labels; each example is scored by the others.  ``without``: labels of texts without words."""
    shared = sample.sparkSession.sparkContext.broadcast((examples.terms, examples.scale, block_index(examples)))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, scale, index = shared.value
        for batch in batches:
            known = [(*vector(text.as_py(), terms, scale), doc_id, label) for text, doc_id, label in
                     zip(batch["text"], batch["doc_id"].to_pylist(), batch["label"].to_pylist(), strict=True)]
            votes = [(_votes(index, *nearest(index, found, weights, NEIGHBOURS, doc_id), rate), label)
                     for found, weights, doc_id, label in known if len(found)]
            yield pa.RecordBatch.from_arrays([pa.array([v for v, _ in votes], pa.float64()), pa.array([y for _, y in votes], pa.int32())],
                                             ["vote", "label"])

    votes = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism, "doc_id").mapInArrow(vote, "vote double, label int").toArrow()
    shared.destroy()
    votes = votes.sort_by([("vote", "ascending"), ("label", "ascending")])
    design, y = np.stack([votes["vote"].to_numpy(), np.ones(len(votes))], 1), votes["label"].to_numpy()
    slope, offset = 4.0, -2.0
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(design @ [slope, offset], -30, 30)))
        pull = design.T @ (y - chance) - 0.1 * (np.array([slope, offset]) - [4.0, -2.0])
        step = np.linalg.solve(design.T @ (design * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(2), pull)
        slope, offset = slope + step[0], offset + step[1]
    return Model(examples, rate, float((without.sum() + rate) / (len(without) + 1)), float(slope), float(offset))


def _lookup(model: Model) -> tuple[Model, dict[bytes, int], np.ndarray, Index]:
    """What scoring needs: the model without its examples, the numbers and weights of their words, and their index."""
    return model._replace(examples=None), model.examples.terms, model.examples.scale, block_index(model.examples)


def _score(shared) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, scale, index = shared.value
        for batch in (b.slice(first, PIECE) for b in batches for first in range(0, b.num_rows, PIECE)):
            scores, evidence = [], []
            for text in batch["document"].field("text").cast(pa.string()) if "document" in batch.schema.names else batch["text"]:
                terms, weights = vector(text.as_py(), known, scale)
                if not len(terms):
                    scores.append(model.rate_without)
                    evidence.append([])
                    continue
                found, cosine = nearest(index, terms, weights, NEIGHBOURS)
                vote = model.slope * _votes(index, found, cosine, model.rate) + model.offset
                scores.append(float(1 / (1 + np.exp(-np.clip(vote, -30, 30)))))
                evidence.append([{"doc_id": int(index.doc_id[i]), "cosine": float(c), "label": int(index.label[i])}
                                 for i, c in zip(found[:EVIDENCE], cosine[:EVIDENCE], strict=True)])
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("label", pa.int32())]))
            found = {"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64()), "evidence": pa.array(evidence, kind), **handed_on(batch)}
            yield pa.RecordBatch.from_arrays([*found.values()], [*found])

    return scan
