"""Label the language of every word with a linear-chain conditional random field, then name each text's language.

A word is scored by its beginnings and endings, its three-byte strings and its identity (a learned
lexicon).  Learned transitions say how readily one language follows another, so short words in
code-switched text take their neighbours into account.  Forward-backward gives each word's probabilities;
their mean over a text names its language.

A chain spans at most ``CHAIN`` neighbouring words of a text, which lets NumPy run thousands of chains
side by side; every word is in exactly one chain.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.llm.packed import LOWER, WORD, concatenated_ranges, mix, prefix_sums, runs, span_hashes, text_blocks
from fincairn.llm.sampling import bounded_sample

UNKNOWN = "und"
CHAIN = 128
BUCKETS = 1 << 16
TRAIN_TEXTS = 1_000
AFFIX = 4
EPOCHS = 6


class Words(NamedTuple):
    """Distinct words of a block, and the words of each text as their numbers."""

    affixes: np.ndarray  # buckets of beginnings, endings and the whole word: one row for each distinct word
    inner: np.ndarray  # buckets of the three-byte strings, word after word
    inner_at: np.ndarray
    number: np.ndarray
    bounds: np.ndarray


class Field(NamedTuple):
    """A fitted model: weights by bucket and language, and transition weights."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    lower = LOWER[data]
    starts, ends = runs(WORD[lower], offsets)
    sums = prefix_sums(lower)
    _, first, number = np.unique(span_hashes(sums, starts, ends), return_index=True, return_inverse=True)
    bounds = np.searchsorted(starts, offsets)
    starts, ends = starts[first], ends[first]
    spans = [(starts, ends)]
    for size in range(1, AFFIX + 1):
        spans += [(starts, np.minimum(starts + size, ends)), (np.maximum(ends - size, starts), ends)]
    affixes = [mix(span_hashes(sums, a, b) + np.uint64(n)) % np.uint64(BUCKETS) for n, (a, b) in enumerate(spans)]
    count = np.maximum(ends - starts - 2, 0)
    at = concatenated_ranges(starts, count)
    inner = span_hashes(sums, at, at + 3) % np.uint64(BUCKETS)
    return Words(np.stack(affixes, axis=1).astype(np.int64), inner.astype(np.int64),
                 np.concatenate([[0], np.cumsum(count)]), number, bounds)


def emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """The score of each language for each distinct word."""
    scores = weights[words.affixes].sum(axis=1)
    full = np.flatnonzero(np.diff(words.inner_at))
    if full.size:
        scores[full] += np.add.reduceat(weights[words.inner], words.inner_at[full], axis=0)
    return scores


def chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the chains that the words of each text form, longest first."""
    sizes = np.diff(bounds)
    count = -(-sizes // CHAIN)
    at = concatenated_ranges(np.zeros(sizes.size, np.int64), count) * CHAIN
    lengths = np.minimum(np.repeat(sizes, count) - at, CHAIN)
    order = np.argsort(-lengths, kind="stable")
    return (np.repeat(bounds[:-1], count) + at)[order], lengths[order]


def forward_backward(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Each word's language probabilities, and the expected number of moves between languages."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    step = np.exp(moves - moves.max())
    ahead = np.zeros_like(local)
    expected = np.zeros_like(step)
    active = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), "left")  # chains longer than each depth
    for depth, n in enumerate(active.tolist()):
        at = starts[:n] + depth
        now = local[at] if depth == 0 else local[at] * (ahead[at - 1] @ step)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    result = ahead.copy()
    back = np.ones((starts.size, step.shape[0]), local.dtype)
    for depth in range(active.size - 1, 0, -1):
        n = int(active[depth])
        at = starts[:n] + depth
        right = local[at] * back[:n]
        pair = ahead[at - 1][:, :, None] * step * right[:, None, :]
        total = pair.sum(axis=(1, 2), keepdims=True)
        expected += (pair / total).sum(axis=0)
        result[at - 1] = pair.sum(axis=2) / total[:, 0]
        back[:n] = right @ step.T
        back[:n] /= back[:n].max(axis=1, keepdims=True)
    return result, expected


def fit_field(texts: list[str], languages: list[str], seed: int = 3) -> Field:
    """Fit by gradient ascent on whole labelled texts and on splices of two, which show changes of language."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    weights, moves = np.zeros((BUCKETS, len(names)), np.float32), np.zeros((len(names), len(names)), np.float32)
    speed, drift = np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)
    label = np.array([names.index(x) for x in languages])
    for _ in range(EPOCHS if len(names) > 1 else 0):
        order = random.permutation(len(texts))
        for part in np.array_split(order, max(1, len(texts) // 50)):
            batch = pa.record_batch([pa.array([texts[i] for i in part], pa.string())], ["text"])
            for rows, data, offsets in text_blocks([batch], "text"):
                words = read_words(data, offsets)
                own = np.repeat(label[part[: len(rows)]], np.diff(words.bounds))
                part = part[len(rows) :]
                # Deal the words of the texts to new chains, in stretches, so that languages alternate.
                stretch = np.concatenate([a + np.arange(0, b - a, 40) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)] or [[]]).astype(np.int64)
                ends = np.append(stretch[1:], own.size)
                mixed = random.permutation(stretch.size)
                spliced = concatenated_ranges(stretch[mixed], (ends - stretch)[mixed])
                sequence = np.concatenate([np.arange(own.size), spliced])
                number, truth = words.number[sequence], own[sequence]
                starts, lengths = chains(np.array([0, own.size, 2 * own.size]))
                if not own.size:
                    continue
                found, expected = forward_backward(emissions(words, weights)[number], moves, starts, lengths)
                wrong = -found
                wrong[np.arange(truth.size), truth] += 1
                linked = np.ones(truth.size, bool)
                linked[starts] = False
                pairs = np.flatnonzero(linked)
                seen = np.bincount(truth[pairs - 1] * len(names) + truth[pairs], minlength=moves.size).reshape(moves.shape)
                for k in range(len(names)):
                    by_word = np.bincount(number, wrong[:, k], len(words.affixes))
                    up = np.bincount(words.affixes.reshape(-1), np.repeat(by_word, words.affixes.shape[1]), BUCKETS)
                    up += np.bincount(words.inner, np.repeat(by_word, np.diff(words.inner_at)), BUCKETS)
                    speed[:, k] += up**2
                    weights[:, k] += 0.1 * up / np.sqrt(speed[:, k])
                drift += (seen - expected) ** 2
                moves += 0.1 * (seen - expected) / np.sqrt(drift)
    return Field(names, weights, moves)


def train_field(labelled: DataFrame, text: str = "text", label: str = "lang", id_column: str = "doc_id",
                train_texts: int = TRAIN_TEXTS) -> Field:
    """Fit on at most ``train_texts`` labelled rows, chosen by a hash of the id."""
    known = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(id_column, text, label)
    rows = bounded_sample(known, id_column, train_texts).collect()
    return fit_field([r[1] for r in rows], [r[2] for r in rows])


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _spans(label: np.ndarray, bounds: np.ndarray, known: np.ndarray, languages: list[str]) -> pa.Array:
    """The runs of equally labelled words in each known text."""
    owner = np.repeat(np.arange(known.size), np.diff(bounds))
    first = np.ones(label.size, bool)
    first[1:] = (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], label.size)[: starts.size]
    kept = known[owner[starts]]
    starts, ends = starts[kept], ends[kept]
    text = owner[starts]
    names = pa.array(np.array([*languages, UNKNOWN], object)[label[starts]], pa.string())
    spans = pa.StructArray.from_arrays([pa.array(starts - bounds[text], pa.int64()), pa.array(ends - bounds[text], pa.int64()), names], ["start", "end", "lang"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(known.size + 1)), pa.int32()), spans)


def label_languages(docs: DataFrame, field: Field, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per document: id, ``lang_pred``, ``score``, ``shares`` (the share of words in each language) and ``spans``.

    ``lang_pred`` is the language with the largest mean word probability, which is ``score``; ties go to
    the name that sorts first.  A text without letters (null or empty, too) is ``und`` with score 0.
    ``spans`` are the runs of words whose most probable language is the same: the first word's number from 0,
    the number after the last word's, and ``lang``.  They cover every word; a text that is ``und`` has none.
    """
    slim = docs.select(F.col(id_column), F.col(text))
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def blocks(batches):
        field = shared.value
        for rows, data, offsets in text_blocks(batches, text):
            words = read_words(data, offsets)
            sizes = np.diff(words.bounds)
            mean = np.zeros((len(rows), len(field.languages)))
            label = np.zeros(words.number.size, np.int64)
            full = np.flatnonzero(sizes)
            if full.size and field.languages:
                starts, lengths = chains(words.bounds)
                found, _ = forward_backward(emissions(words, field.weights)[words.number], field.moves, starts, lengths)
                mean[full] = np.add.reduceat(found.astype(float), words.bounds[full], axis=0) / sizes[full, None]
                label = found.argmax(axis=1)
            plain = np.concatenate([[0], np.cumsum((data | 32) - np.uint8(97) < 26)])
            known = plain[offsets[1:]] > plain[offsets[:-1]]
            texts = rows.column(1)
            for row in np.flatnonzero(~known & (np.diff(offsets) > 0)):
                known[row] = _has_letter(texts[row].as_py())
            known &= bool(field.languages)
            best = mean.argmax(axis=1) if field.languages else np.zeros(len(rows), int)
            names = np.array([*field.languages, UNKNOWN], object)[np.where(known, best, -1)]
            score = np.where(known, np.clip(mean.max(axis=1, initial=0), 0, 1), 0.0)
            shares = pa.MapArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * len(field.languages),
                pa.array(field.languages * len(rows), pa.string()), pa.array(mean.reshape(-1)))
            yield pa.record_batch([rows.column(0), pa.array(names, pa.string()), pa.array(score), shares, _spans(label, words.bounds, known, field.languages)],
                                  [id_column, "lang_pred", "score", "shares", "spans"])

    id_type = slim.schema[0].dataType.simpleString()
    return slim.mapInArrow(blocks, f"`{id_column}` {id_type}, lang_pred string, score double, shares map<string, double>, "
                           "spans array<struct<start: bigint, end: bigint, lang: string>>")


def held_out(id_column: str = "doc_id", folds: int = 5):
    """Whether a document is kept for testing: the CRC-32 of its id as text, modulo ``folds``, is 0."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds)) == 0
