"""Suffix arrays by two-stage sorting, for many short strings at once.

Only suffixes that are smaller than their successor are sorted directly.  Every other suffix follows from
its successor's place: one scan over the buckets of first bytes, in order, puts it there.
"""

from __future__ import annotations

import numpy as np

from fincairn.llm.packed import concatenated_ranges

END = -1


def _next_true(mask: np.ndarray) -> np.ndarray:
    """For each place the next marked one, itself included."""
    places = np.where(mask, np.arange(mask.size), mask.size)
    return np.minimum.accumulate(places[::-1])[::-1]


def suffix_array(data: bytes, stops: np.ndarray, heads: np.ndarray, depth: int) -> np.ndarray:
    """The sorted starts of the first ``heads`` suffixes of each string, as places in ``data``.

    ``data`` holds the strings one after the other and ``stops`` where each ends.  Suffixes that agree in
    ``depth`` bytes lie together but in no set order; a suffix that ends comes before its continuations.
    """
    lengths = np.diff(np.concatenate([[0], stops]))
    starts = stops - lengths
    # One mark that is smaller than any byte closes each string.
    text = np.full(len(data) + stops.size, END, np.int16)
    body = concatenated_ranges(starts + np.arange(stops.size), lengths)
    text[body] = np.frombuffer(data, np.uint8)
    first, last = starts + np.arange(stops.size), stops + np.arange(stops.size)
    change = np.append(text[1:] != text[:-1], True)
    turn = np.minimum(_next_true(change), text.size - 2)
    smaller = text[turn] < text[turn + 1]
    smaller[last] = True
    # A suffix is placed from its successor, so the chain runs on to the first one that is sorted directly.
    upto = _next_true(smaller)[first + np.maximum(heads, 1) - 1]
    active = concatenated_ranges(first, upto - first + 1)
    string = np.repeat(np.arange(stops.size), upto - first + 1)
    seeds = np.flatnonzero(smaller[active])
    direct, shift = active[seeds], string[seeds]
    begin = direct - shift  # places in data
    limit = np.minimum(begin + depth, stops[shift])
    by_byte = np.argsort(text[direct], kind="stable")
    cuts = np.searchsorted(text[direct][by_byte], np.arange(END, 257))
    placed: list[list[np.ndarray]] = [[] for _ in range(257)]
    result = []
    for byte in range(END, 256):
        slot = byte - END
        waves = placed[slot]
        wave = np.concatenate(waves) if waves else np.zeros(0, np.int64)
        waves = [wave]
        while wave.size:  # runs of one byte: each wave induces the next
            before = wave[wave > 0] - 1
            wave = before[(text[before] == byte) & ~smaller[before]]
            waves.append(wave)
        own = by_byte[cuts[slot] : cuts[slot + 1]]
        if byte != END and own.size > 1:
            keys = [data[a:b] for a, b in zip(begin[own].tolist(), limit[own].tolist(), strict=True)]
            own = own[sorted(range(own.size), key=keys.__getitem__)]
        bucket = np.concatenate([*waves, direct[own]])
        result.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~smaller[before] & (text[before] > byte)]
        letters = text[before].astype(np.uint8)
        order = np.argsort(letters, kind="stable")
        before, letters = before[order], letters[order]
        edges = np.flatnonzero(np.diff(letters)) + 1
        for part in np.split(before, edges) if before.size else []:
            placed[int(text[part[0]]) - END].append(part)
        placed[slot] = []
    ordered = np.concatenate(result)
    owner = np.searchsorted(last, ordered)
    kept = ordered - first[owner] < heads[owner]
    return ordered[kept] - owner[kept]
