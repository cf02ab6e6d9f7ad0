"""Bytes, words and word sequences of many texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES[_IS_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 19
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array without nulls, and where each text
    starts in them (one more entry than texts)."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64) - int(offsets[0])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    global _powers, _inverses
    if len(_powers) < n:
        longest = max(n, _SEGMENT + 4096)
        for_base = np.full(longest, _BASE, np.uint64)
        for_inverse = np.full(longest, pow(_BASE, -1, 2**64), np.uint64)
        for_base[0] = for_inverse[0] = 1
        _powers, _inverses = np.cumprod(for_base), np.cumprod(for_inverse)
    return _powers[:n], _inverses[:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts in `data`, where each word
    starts, and for each text the number of words before it (one more entry
    than texts). Words end at white space and at the ends of texts."""
    opens = ~_IS_SPACE[data]
    begins = opens.copy()
    begins[1:] &= ~opens[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins[firsts] = opens[firsts]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(starts, starts[at] + _SEGMENT)))
        low = starts[at]
        high = starts[until] if until < len(starts) else len(data)
        power, inverse = powers(int(high - low))
        own = starts[at:until] - low
        sums = np.add.reduceat(_BYTE_VALUES[data[low:high]] * power, own)
        hashes[at:until] = sums * inverse[own]
        at = until
    return mix(hashes), starts, np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of n words within a text, and for each text the
    number of runs before it. A text of 1 to n - 1 words has one run: all of
    its words."""
    counts = np.diff(bounds)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    text_of = np.repeat(np.arange(len(counts)), runs)
    run_bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(run_bounds[-1]) - run_bounds[text_of] + bounds[text_of]
    left = bounds[text_of + 1] - first
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for i in range(n):
        factor = np.uint64(pow(_BASE, 2 * i + 3, 2**64))
        total += np.where(left > i, padded[first + i] * factor, np.uint64(0))
    return mix(total), run_bounds


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All words of a string array without nulls, and for each text the number
    of words before it (one more entry than texts)."""
    data, offsets = text_bytes(texts)
    solid = ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins[firsts] = solid[firsts]
    starts = np.flatnonzero(begins)
    ends = np.append(np.cumsum(solid)[starts] - 1, solid.sum()).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[solid]))
    return words, np.searchsorted(starts, offsets)
