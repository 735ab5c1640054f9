"""Whole texts as one byte buffer per block, so that NumPy handles many rows at once.

Arrow hands a column of strings over as one buffer of UTF-8 bytes plus offsets.  The helpers here cut
a batch into blocks of a few megabytes (a longer text is a block of its own, never cut) and find and
hash words without a Python loop over rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_SPREAD = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) for blocks of whole texts; a null text counts as empty."""
    for batch in batches:
        rows = len(batch)
        if not rows:
            continue
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        buffers = texts.buffers()
        offsets = np.frombuffer(buffers[1], np.int64, rows + 1, texts.offset * 8)
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] and buffers[2].size else np.zeros(0, np.uint8)
        start = 0
        while start < rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), rows)
            yield (batch.slice(start, end - start), data[offsets[start] : offsets[end]],
                   offsets[start : end + 1] - offsets[start])
            start = end


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of marked bytes; a run ends with its text."""
    if not member.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = member.copy()
    first[1:] &= ~member[:-1]
    heads = offsets[:-1][offsets[:-1] < member.size]
    first[heads] = member[heads]
    last = member.copy()
    last[:-1] &= ~member[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = member[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any substring follows in constant time."""
    sums = np.zeros(data.size + 1, np.uint64)
    up, _ = _powers(max(BLOCK_BYTES, 1 << int(data.size).bit_length()))
    np.cumsum(_SPREAD[data] * up[: data.size], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings [start, end); equal substrings get equal hashes anywhere."""
    _, down = _powers(max(BLOCK_BYTES, 1 << int(sums.size - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring word hashes (document borders are not seen)."""
    count = words.size - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


#: Word characters are a-z, 0-9 and everything outside ASCII; A-Z counts as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the number of words before each text (one more entry than texts)."""
    lower = LOWER[data]
    starts, ends = runs(WORD[lower], offsets)
    return span_hashes(prefix_sums(lower), starts, ends), np.searchsorted(starts, offsets)
