"""Content-defined chunks of texts by a gear rolling hash.

Chunks end where the hash of the last 32 bytes has leading zeros or is the least
around, so an insertion shifts only the chunks around it and equal passages far
apart get equal chunks.
"""

from __future__ import annotations

import numpy as np

_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)
WINDOW = 32


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte, the gear hash h = (h << 1) + gear[byte] at it; a 32-bit
    hash forgets all but the last 32 bytes, here summed by doubling."""
    hashes = _GEAR[data]
    reach = 1
    while reach < WINDOW:
        hashes[reach:] += hashes[:-reach] << np.uint32(reach)
        reach *= 2
    return hashes


def chunk_ends(data: np.ndarray, offsets: np.ndarray, shortest: int, bits: int, longest: int) -> list[list[int]]:
    """Where the chunks of each text end, counted from the text's start.

    After `shortest` bytes, which are 32 at least, a chunk ends at the first
    hash with `bits` leading zeros, on average 2**bits bytes later, or at
    `longest` bytes. Empty texts have no chunk.
    """
    found = np.flatnonzero(gear_hashes(data) < np.uint32(1 << (32 - bits))) + 1
    spans = np.searchsorted(found, offsets)
    ends = []
    for text, start in enumerate(offsets[:-1].tolist()):
        size = int(offsets[text + 1]) - start
        own: list[int] = []
        last = 0
        for end in (found[spans[text]:spans[text + 1]] - start).tolist():
            while end - last > longest:
                last += longest
                own.append(last)
            if end - last >= shortest:
                own.append(end)
                last = end
        while size - last > longest:
            last += longest
            own.append(last)
        if size > last:
            own.append(size)
        ends.append(own)
    return ends


def least_ends(data: np.ndarray, offsets: np.ndarray, reach: int) -> list[list[int]]:
    """Where the chunks of each text end, counted from the text's start, if they
    end at each hash that none of `reach` bytes to either side falls below.

    Whether a chunk ends at a byte depends on the bytes near it alone, not on
    where the last chunk ended, so that equal passages have equal chunks from
    their first end on. No chunk ends where that would depend on the bytes of
    another text. Empty texts have no chunk.
    """
    # The lower half of a gear hash forgets all but the last 16 bytes.
    hashes = gear_hashes(data).astype(np.uint16)
    # The least of each `reach` hashes in a row, by doubling.
    least, width = hashes, 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    is_end = np.zeros(len(data), bool)
    if len(data) > 2 * reach:
        middle = hashes[reach:-reach]
        is_end[reach:-reach] = (middle <= least[:len(middle)]) & (middle <= least[reach + 1:])
    found = np.flatnonzero(is_end) + 1
    lows = np.searchsorted(found, offsets[:-1] + 16 + reach)
    highs = np.searchsorted(found, offsets[1:] - reach, side="right")
    ends = []
    for start, end, low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), lows.tolist(), highs.tolist()):
        ends.append([*(found[low:high] - start).tolist(), end - start] if end > start else [])
    return ends
