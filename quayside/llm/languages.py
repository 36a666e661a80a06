"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions and gives
every position a probability for each language.  A document takes the mean
over all its positions.  Training runs in numpy, by backpropagation through
time on short stretches of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.texts import text_chunks
from quayside.llm.toxicity import is_held_out
from quayside.operators.series import top_k
from quayside.sources.tables import read_table

EXAMPLES = 1_000
STRETCHES = 4
STRETCH_BYTES = 48
UNITS = 8
STEPS = 400
BATCH = 128

_ROWS = 4096

Parameters = dict[str, np.ndarray]


def fit_languages(documents: DataFrame, examples: int = EXAMPLES, seed: int = 0) -> tuple[list[str], Parameters]:
    """Languages and network learned from at most ``examples`` documents of each ``lang``, chosen by the hash of the id.

    Each one gives a few stretches of bytes from places spread over its whole
    text.  Languages take equal parts of the training.
    """
    rows = (documents.where("lang is not null and text is not null").select(
                F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
            .where(F.col("text").rlike(r"\p{L}")).mapInArrow(_stretches, "key bigint, lang string, stretches array<binary>"))
    rows = top_k(rows, "lang", [F.col("key"), F.col("stretches")], examples).orderBy("key", "lang", "stretches").collect()
    languages = sorted({r["lang"] for r in rows})
    pools = [np.frombuffer(b"".join(bytes(s) for r in rows if r["lang"] == lang for s in r["stretches"]), np.uint8)
             .reshape(-1, STRETCH_BYTES) for lang in languages]
    return languages, train(pools, seed) if len(languages) > 1 else {}


def label_languages(documents: DataFrame, languages: list[str], network: Parameters) -> DataFrame:
    """The language of each whole text, as ``doc_id, lang_pred, score``.

    ``score`` is the mean probability of the language over all positions.  A
    text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast((languages, network))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                             F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return texts.mapInArrow(_label(shared), "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    labelled = label_languages(documents, *fit_languages(documents.where(~is_held_out())))
    return labelled.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_chunks(batches):
        keys, parts = [], []
        for row, name in enumerate(batch["doc_id"].to_pylist()):
            text = data[offsets[row]:offsets[row + 1]]
            text = np.resize(text, max(len(text), STRETCH_BYTES))
            places = np.random.default_rng(abs(name or 0)).integers(0, len(text) - STRETCH_BYTES + 1, STRETCHES)
            keys.append(hash((name or 0, 1)))
            parts.append([text[p:p + STRETCH_BYTES].tobytes() for p in places])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch["lang"], pa.array(parts, pa.list_(pa.binary()))],
                                         ["key", "lang", "stretches"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def read_bytes(codes: np.ndarray, table: np.ndarray, weights: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction for ``codes`` (position, row).

    ``table`` holds what each byte adds to the gates, ``weights`` what the
    state adds.  ``keep`` gathers what the way back needs.
    """
    units = weights.shape[0]
    state = np.zeros((codes.shape[1], units), np.float32)
    states = np.empty((*codes.shape, units), np.float32)
    for step, code in enumerate(codes):
        given, held = table.take(code, 0), state @ weights
        gates = _sigmoid(given[:, :2 * units] + held[:, :2 * units])
        update, reset = gates[:, :units], gates[:, units:]
        new = _sigmoid(2 * (given[:, 2 * units:] + reset * held[:, 2 * units:])) * 2 - 1
        if keep is not None:
            keep.append((state, held[:, 2 * units:], update, reset, new))
        state = new + update * (state - new)
        states[step] = state
    return states


def _way_back(codes: np.ndarray, weights: np.ndarray, kept: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte table and the state weights, from the errors of the states."""
    units = weights.shape[0]
    of_weights, given = np.zeros_like(weights), np.empty((*codes.shape, 3 * units), np.float32)
    error = np.zeros_like(errors[0])
    for step in range(len(codes) - 1, -1, -1):
        state, held, update, reset, new = kept[step]
        error = error + errors[step]
        inner = error * (1 - update) * (1 - new * new)
        given[step, :, :units] = error * (state - new) * update * (1 - update)
        given[step, :, units:2 * units] = inner * held * reset * (1 - reset)
        given[step, :, 2 * units:] = inner
        gates = given[step].copy()
        gates[:, 2 * units:] *= reset
        of_weights += state.T @ gates
        error = error * update + gates @ weights.T
    flat, each = codes.ravel(), given.reshape(-1, 3 * units)
    return np.stack([np.bincount(flat, column, 256) for column in each.T], 1).astype(np.float32), of_weights


def probabilities(codes: np.ndarray, network: Parameters) -> np.ndarray:
    """Probability of each language at each position of ``codes`` (position, row)."""
    forth = read_bytes(codes, network["forth"], network["forth_state"])
    back = read_bytes(codes[::-1], network["back"], network["back_state"])[::-1]
    units = forth.shape[2]
    scores = forth.reshape(-1, units) @ network["out"][:units]
    scores += back.reshape(-1, units) @ network["out"][units:]
    scores += network["bias"]
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(scores.shape[1], scores.dtype))[:, None]
    return scores.reshape(*codes.shape, -1)


def gradients(codes: np.ndarray, labels: np.ndarray, network: Parameters) -> Parameters:
    """Gradients of the mean cross-entropy over all positions."""
    kept: tuple[list, list] = [], []
    forth = read_bytes(codes, network["forth"], network["forth_state"], kept[0])
    back = read_bytes(codes[::-1], network["back"], network["back_state"], kept[1])[::-1]
    both = np.concatenate((forth, back), 2)
    scores = both @ network["out"] + network["bias"]
    error = np.exp(scores - scores.max(2, keepdims=True))
    error /= error.sum(2, keepdims=True)
    error[:, np.arange(len(labels)), labels] -= 1
    error /= codes.size
    units = forth.shape[2]
    below = error @ network["out"].T
    found = {"out": np.tensordot(both, error, ([0, 1], [0, 1])), "bias": error.sum((0, 1))}
    found["forth"], found["forth_state"] = _way_back(codes, network["forth_state"], kept[0], below[:, :, :units])
    found["back"], found["back_state"] = _way_back(codes[::-1], network["back_state"], kept[1], below[::-1, :, units:])
    return found


def new_network(languages: int, seed: int = 0) -> Parameters:
    """A network with small random weights."""
    random = np.random.default_rng(seed)
    shapes = {"forth": (256, 3 * UNITS), "back": (256, 3 * UNITS), "forth_state": (UNITS, 3 * UNITS),
              "back_state": (UNITS, 3 * UNITS), "out": (2 * UNITS, languages), "bias": (languages,)}
    return {k: (random.standard_normal(s) * (0 if k == "bias" else 0.3)).astype(np.float32) for k, s in shapes.items()}


def train(pools: list[np.ndarray], seed: int = 0) -> Parameters:
    """Train on stretches of bytes, one pool (row, position) per language, with Adam steps of falling size.

    Languages take turns in the batches, and more languages than a batch has
    rows get more steps.
    """
    random = np.random.default_rng(seed)
    network = new_network(len(pools), seed)
    mean = {k: np.zeros_like(v) for k, v in network.items()}
    square = {k: np.zeros_like(v) for k, v in network.items()}
    steps = STEPS * -(-len(pools) // BATCH)
    for step in range(1, steps + 1):
        labels = np.arange((step - 1) * BATCH, step * BATCH) % len(pools)
        codes = np.stack([pools[k][random.integers(len(pools[k]))] for k in labels], 1)
        for name, slope in gradients(codes, labels, network).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope * slope - square[name])
            size = 0.03 * (1 - step / (steps + 1)) / (1 - 0.9 ** step)
            network[name] -= (size * mean[name] / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return network


def _label(shared) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, network = shared.value
        for batch, data, offsets in text_chunks(batches):
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            sums = np.zeros((batch.num_rows, max(len(languages), 1)))
            if len(languages) > 1:
                sizes = np.where(letters, np.diff(offsets), 0)
                pieces = -(-sizes // STRETCH_BYTES)
                text = np.repeat(np.arange(batch.num_rows), pieces)
                part = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = offsets[text] + part * STRETCH_BYTES
                after = offsets[text + 1]
                for k in range(0, len(text), _ROWS):
                    places = start[k:k + _ROWS] + np.arange(STRETCH_BYTES)[:, None]
                    inside = places < after[k:k + _ROWS]
                    chances = probabilities(np.where(inside, data[np.minimum(places, len(data) - 1)], 32), network)
                    np.add.at(sums, text[k:k + _ROWS], np.einsum("prl,pr->rl", chances, inside.astype(np.float32)))
                sums /= np.maximum(sizes, 1)[:, None]
            else:
                sums[letters] = 1
            best = sums.argmax(1)
            known = letters & bool(languages)
            names = [languages[b] if k else "und" for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            scores = np.where(known, np.clip(sums[np.arange(len(best)), best], 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return scan
