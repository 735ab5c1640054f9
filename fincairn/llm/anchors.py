"""Cut texts at places that their content chooses, so that equal passages are cut alike everywhere.

Every window of ``length`` bytes is owned by the smallest hash of the short strings inside it.  Equal
windows have the same owner at the same distance, wherever they stand.  Windows that share an owner are
neighbours, so a text becomes a short list of pieces, each holding all the windows of one owner.
"""

from __future__ import annotations

import numpy as np

from fincairn.llm.packed import mix, prefix_sums, span_hashes

ANCHOR_BYTES = 64


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` neighbours, from running minima of fixed blocks."""
    count = values.size - width + 1
    padded = np.full(-(-values.size // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: values.size] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The pieces of each text that has ``length`` bytes or more.

    ``text`` is the text's number, ``start`` the piece's first byte in it, ``windows`` the number of
    windows that begin there one after the other (the piece has ``windows + length - 1`` bytes),
    ``anchor`` the owner's hash, and ``h1`` and ``h2`` hash the bytes of the piece.
    """
    anchor = min(ANCHOR_BYTES, length)
    if data.size < length:
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "windows", "anchor", "h1", "h2")}
    sums = prefix_sums(data)
    at = np.arange(data.size - anchor + 1)
    bits = max(22, int(data.size).bit_length())
    # The place in the low bits names the owner and lets the first of equal strings win.
    hashes = span_hashes(sums, at, at + anchor) >> np.uint64(bits) << np.uint64(bits) | at.astype(np.uint64)
    owner = (_window_minimum(hashes, length - anchor + 1) & np.uint64((1 << bits) - 1)).astype(np.int64)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(sizes.size), sizes)
    valid = np.arange(text.size) + np.repeat(offsets[:-1] - (np.cumsum(sizes) - sizes), sizes)
    first = np.ones(valid.size, bool)
    first[1:] = (owner[valid[1:]] != owner[valid[:-1]]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(first)
    start, windows = valid[heads], np.diff(np.append(heads, valid.size))
    end, own = start + windows + length - 1, owner[valid[heads]]
    key = span_hashes(sums, own, own + anchor)
    whole = span_hashes(sums, start, end)
    # A second hash from two unequal parts: pieces that agree in both agree in 128 bits.
    inner = mix(span_hashes(sums, start + 1, end) * np.uint64(3) + span_hashes(sums, start, end - length // 3))
    return {"text": text[heads], "start": start - offsets[text[heads]], "windows": windows,
            "anchor": key.view(np.int64), "h1": whole.view(np.int64), "h2": inner.view(np.int64)}
