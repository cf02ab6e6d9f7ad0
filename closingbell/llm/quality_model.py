"""A quality classifier over hashed word n-grams.

Logistic regression, trained one document at a time with
follow-the-regularised-leader updates, which keep the weights of rare n-grams
at zero. A score is the sparse dot product of the weights with the shares that
n-grams have in a text. N-grams are taken over the words themselves and over
their shapes ("Th3re!!" is "Aa0a!"), which also tell for words never seen; a pair of
the same word twice counts as a pair of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closingbell.llm.frames import slices
from closingbell.llm.learning import learn
from closingbell.llm.wordhash import mix, text_bytes, word_hashes

BUCKETS = 1 << 18
# At most this many labelled documents are trained on, the same ones each time.
MAX_EXAMPLES = 8000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 0.1, 0.01, 0.01
SCALE = 20.0
N_GRAMS = 4  # words, word pairs, shapes, shape pairs

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[[*range(97, 123), *range(128, 256)]] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("0")


def shape_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each word's shape: its characters' classes, runs as one."""
    classes = _SHAPE[data]
    keep = np.ones(len(classes), bool)
    keep[1:] = classes[1:] != classes[:-1]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    return word_hashes(classes[keep], np.concatenate([[0], np.cumsum(keep)])[offsets])[0]


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams, N_GRAMS of them for each word, and for each
    text the number of words before it. A text's last word pairs with nothing."""
    data, offsets = text_bytes(texts)
    words, _, bounds = word_hashes(data, offsets)
    lasts = bounds[1:][np.diff(bounds) > 0] - 1
    again = np.append(words[1:] == words[:-1], False)[:len(words)]
    again[lasts] = False
    kinds = []
    for seed, own in enumerate((words, shape_hashes(data, offsets))):
        following = np.append(own[1:], np.uint64(0))[:len(own)]
        following[lasts] = 0
        kinds += [mix(own + np.uint64(seed)), mix(own * np.uint64(3) + following + np.uint64(seed) + again)]
    return (np.stack(kinds, axis=1) % np.uint64(BUCKETS)).astype(np.int32), bounds


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 0) -> np.ndarray:
    """Weights from (buckets, values, label) of each example; the last is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for e in order.permutation(len(examples)):
            buckets, values, label = examples[e]
            own = weights(buckets)
            gradient = (1 / (1 + np.exp(-np.clip(own @ values, -30, 30))) - label) * values
            rate = (np.sqrt(n[buckets] + gradient**2) - np.sqrt(n[buckets])) / ALPHA
            z[buckets] += gradient - rate * own
            n[buckets] += gradient**2
    return weights(slice(None)).astype(np.float32)


def as_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for batch, texts in slices(batches):
        buckets, bounds = ngram_buckets(texts)
        for i, label in enumerate(batch.column("label").to_pylist()):
            own, counts = np.unique(buckets[bounds[i]:bounds[i + 1]], return_counts=True)
            share = counts * (SCALE / max(1, counts.sum()))
            yield np.append(own, BUCKETS), np.append(share, 1.0), label


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> np.ndarray | None:
    """Weights learnt from `labels` (doc_id, label 0 or 1) on `docs` (doc_id, text);
    see `learn` for the sample. None where there is nothing to learn from."""

    def fit(batches: Iterator[pa.RecordBatch]) -> bytes | None:
        examples = list(as_examples(batches))
        return train(examples).tobytes() if examples else None

    model = learn(docs, labels, fit, max_examples)
    return None if model is None else np.frombuffer(model, np.float32)


def score_texts(texts: pa.Array, weights: np.ndarray | None) -> np.ndarray:
    """The probability of label 1 for each text; that of an empty text is the bias's."""
    if weights is None:
        return np.full(len(texts), 0.5)
    buckets, bounds = ngram_buckets(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[buckets].sum(axis=1, dtype=np.float64))])
    share = (sums[bounds[1:]] - sums[bounds[:-1]]) * SCALE / np.maximum(1, np.diff(bounds) * N_GRAMS)
    return 1 / (1 + np.exp(-np.clip(share + weights[BUCKETS], -30, 30)))


def quality_scores(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """doc_id and score, 0 to 1, of each row of `docs` (doc_id, text).

    Null counts as empty; empty texts get the score of the average document
    without words, everything 0.5 where no model could be learnt. Repeated
    rows and null doc_ids get a score each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score_texts(texts, weights))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_quality(docs: DataFrame, weights: np.ndarray | None, at_least: float = 0.5) -> DataFrame:
    """The rows of `docs` that score `at_least` so much, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            yield batch.filter(pc.greater_equal(pa.array(score_texts(texts, weights)), at_least))

    return docs.mapInArrow(keep, docs.schema)
