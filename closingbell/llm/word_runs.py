"""Passages that repeat themselves at once, such as "again again again again".

A run is a stretch of consecutive words with a smallest period q: words q apart
are equal. Runs of at least four periods and six words are reported and
collapsed to their first period.

Blocks of 4, 8, 16, ... words are looked up in the text around them. The suffix
array of the words puts equal blocks side by side, and a wavelet matrix over it
finds the nearest earlier and later place of a block without listing the others.
Inside a run, places of a block follow each other at the distance of its period,
so that distance is a candidate. It is then checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closingbell.llm.cutting import covered
from closingbell.llm.frames import slices
from closingbell.llm.wordhash import split_words

MIN_PERIODS = 4
MIN_WORDS = 6
SHORTEST_BLOCK = 4

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletMatrix:
    """Answers questions on any stretch of `values`, whole numbers from 0 on, in
    a step for each of their bits. Takes and gives arrays of many questions."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            zero = (values >> bit) & 1 == 0
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(zero, out=before[1:])
            self.levels.append((bit, before))
            values = np.concatenate([values[zero], values[~zero]])

    @staticmethod
    def _go(before: np.ndarray, ones: np.ndarray, low: np.ndarray, high: np.ndarray,
            low_zeros: np.ndarray, high_zeros: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = int(before[-1])
        return (np.where(ones, zeros + low - low_zeros, low_zeros),
                np.where(ones, zeros + high - high_zeros, high_zeros))

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values from place `low` to before `high` are less than `limit`,
        which must be one of the values."""
        total = np.zeros(len(low), np.int64)
        for bit, before in self.levels:
            ones = (limit >> bit) & 1 == 1
            low_zeros, high_zeros = before[low], before[high]
            total += np.where(ones, high_zeros - low_zeros, 0)
            low, high = self._go(before, ones, low, high, low_zeros, high_zeros)
        return total

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value that `k` others from place `low` to before `high` precede in order."""
        value = np.zeros(len(low), np.int64)
        for bit, before in self.levels:
            low_zeros, high_zeros = before[low], before[high]
            zeros = high_zeros - low_zeros
            ones = k >= zeros
            value += ones.astype(np.int64) << bit
            k = np.where(ones, k - zeros, k)
            low, high = self._go(before, ones, low, high, low_zeros, high_zeros)
        return value


def _classes(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted values the place of the first equal one, and how many are equal."""
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.append(firsts, len(ordered)))
    return np.repeat(firsts, sizes), np.repeat(sizes, sizes)


def block_places(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of `words` in order, as far as blocks of up to `longest` words
    tell them apart, and the blocks that occur more than once.

    Each block is (place, length, low, high): the suffixes from `low` to before
    `high` begin with it. Doubles the length compared, and sorts only suffixes
    that still have equals.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    first, size = _classes(words[order])
    rank = np.empty(n, np.int64)
    rank[order] = first
    equals = np.zeros(n, np.int64)
    equals[order] = size
    slots = np.flatnonzero(size > 1)
    length, found = 1, []
    while True:
        if length >= SHORTEST_BLOCK:
            step = length if length > SHORTEST_BLOCK else SHORTEST_BLOCK // 2
            places = order[slots]
            places = places[places % step == 0]
            found.append(np.stack([places, np.full(len(places), length), rank[places], rank[places] + equals[places]]))
        if not len(slots) or length * 2 > max(longest, SHORTEST_BLOCK):
            break
        places = order[slots]
        after = places + length
        keys = rank[places] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(keys, kind="stable")
        places = places[by_key]
        first, size = _classes(keys[by_key])
        order[slots] = places
        rank[places] = slots[first]
        equals[places] = size
        slots = slots[size > 1]
        length *= 2
    return order, np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, window: int) -> np.ndarray:
    """How many words from each place `at` on, going by `step` (1 or -1), equal
    the one a period later."""
    reach = np.zeros(len(at), np.int64)
    going = np.arange(len(at))
    ahead = np.arange(window)
    while len(going):
        places = at[going, None] + step * (reach[going, None] + ahead)
        later = places + period[going, None]
        inside = (places >= 0) & (later < len(words))
        equal = inside & (words[np.where(inside, places, 0)] == words[np.where(inside, later, 0)])
        ends = ~equal
        reach[going] += np.where(ends.any(axis=1), ends.argmax(axis=1), window)
        going = going[~ends.any(axis=1)]
    return reach


def find_runs(words: np.ndarray, longest_text: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in `words`, by start and then period.

    `words` holds a number for each word, in which texts share none.

    A block of L words, with q <= L < 2q or L = 4, has its nearest equal at
    distance q if both lie in a run of period q, and each run of four periods
    holds such a pair. Neighbouring finds of one period are joined before their
    ends are looked for, so a long run is walked through once.
    """
    order, (places, length, low, high) = block_places(words, longest_text // 2)
    matrix = WaveletMatrix(order)
    k = matrix.count_below(low, high, places)
    finds = []
    for has, other in ((k + 1 < high - low, k + 1), (k > 0, k - 1)):
        near = matrix.smallest(low[has], high[has], other[has])
        period = np.abs(near - places[has])
        size = length[has]
        fits = (period <= size) & ((2 * period > size) | (size == SHORTEST_BLOCK))
        finds.append(np.stack([size, period, np.minimum(near, places[has])])[:, fits])
    size, period, start = np.concatenate(finds, axis=1)
    by_place = np.lexsort((start, period))
    size, period, start = size[by_place], period[by_place], start[by_place]
    if not len(start):
        return start, start, start
    opens = np.concatenate([[True], (period[1:] != period[:-1]) | (start[1:] > start[:-1] + size[:-1])])
    closes = np.append(opens[1:], True)
    end, size, period, start = (start + size)[closes], size[opens], period[opens], start[opens]
    for block in np.unique(size):
        own = size == block
        start[own] -= _reach(words, start[own] - 1, period[own], -1, int(block))
        end[own] += _reach(words, end[own], period[own], 1, int(block))
    total = end + period - start
    whole = total >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return tuple(np.unique(np.stack([start, period, total])[:, whole], axis=1)[[0, 2, 1]])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed of each row of `docs` (doc_id, text).

    `runs` are the text's runs by start (the number of their first word, from 0)
    and then period. `collapsed` is the text without the words that a run repeats
    after its first period, its words joined by one space. Other columns are
    ignored, repeated rows each give a row, and a null or blank text gives no
    runs and an empty text. A text is handled whole, in about 200 bytes of memory
    a word.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            words, bounds = split_words(texts)
            counts = np.diff(bounds)
            codes = words.dictionary_encode()
            numbers = codes.indices.to_numpy().astype(np.int64)
            numbers += np.repeat(np.arange(len(counts)), counts) * len(codes.dictionary)
            start, length, period = find_runs(numbers, int(counts.max(initial=0)))
            kept = ~covered(start + period, start + length, len(numbers))
            kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()),
                                                           words.filter(pa.array(kept))), " ")
            run_bounds = np.searchsorted(start, bounds)
            first = bounds[np.searchsorted(bounds, start, side="right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first, length, period)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(run_bounds, pa.int32()), runs), text],
                names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, collapsed string")
