"""Choose documents that resemble a target set, by importance resampling.

Two generative models over hashed n-grams are counted: one from the target documents, one from all
raw documents.  A document's weight is the ratio of the two likelihoods of its text.  Adding Gumbel
noise to the log weights and keeping the k largest draws k documents without replacement, in proportion
to their weights.  The k-th largest key is found by counting, so nothing is sorted or collected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.llm.packed import mix, prefix_sums, runs, span_hashes, text_blocks
from fincairn.llm.sampling import bounded_sample

BUCKETS = 1 << 14
TARGET_ROWS = 20_000
#: Log ratios are summed as integers, so a document's weight never depends on how rows are grouped.
SCALE = 1 << 20
#: Share of the raw model in the target model.
MIXED = 0.5
#: By default every text counts as good that the raw model makes at most this many times likelier.
ODDS = 10.0

_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, runs of marks and neighbouring pairs of these, and the bounds of each text's.

    Half of the buckets hold single tokens, the other half pairs.
    """
    kind = _KIND[data]
    starts, ends = [], []
    for one in (1, 2):
        a, b = runs(kind == one, offsets)
        starts.append(a)
        ends.append(b)
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    tokens = span_hashes(prefix_sums(data), starts, ends)
    bounds = np.searchsorted(starts, offsets)
    half = np.uint64(BUCKETS // 2)
    pairs = mix(tokens * np.uint64(3) + np.roll(tokens, -1)) % half + half
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    single = tokens % half
    pairs[last] = single[last]  # a text's last token opens no pair and counts twice instead
    return np.stack([single, pairs], axis=1).reshape(-1).astype(np.int64), bounds * 2


def _counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def blocks(batches):
        total = np.zeros(BUCKETS, np.int64)
        for _, data, offsets in text_blocks(batches, text):
            total += np.bincount(ngram_buckets(data, offsets)[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = docs.select(F.col(text)).mapInArrow(blocks, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS)
    for bucket, n in rows:  # at most BUCKETS rows
        counts[bucket] = n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Fixed-point log of the ratio of both models' bucket probabilities."""
    ratios = np.zeros(BUCKETS)
    for part in (slice(0, BUCKETS // 2), slice(BUCKETS // 2, BUCKETS)):
        # The target model is mixed with the raw one: chance gaps in few target texts then weigh little,
        # while text that the target never shows still loses half a bit or more with each token.
        plain = (raw[part] + 1) / (raw[part] + 1).sum()
        aimed = target[part] / max(target[part].sum(), 1)
        ratios[part] = np.log(MIXED + (1 - MIXED) * aimed / plain)
    return np.rint(ratios * SCALE).astype(np.int64)


def fit_ratios(
    docs: DataFrame, targets: DataFrame, text: str = "text", id_column: str = "doc_id", target_rows: int = TARGET_ROWS
) -> np.ndarray:
    """Learn the log ratio of each bucket.

    ``targets`` holds the ids of known good documents.  The target model is counted on at most
    ``target_rows`` of them, chosen by a hash of the id; the raw model is counted on every document.
    """
    known = targets.select(F.col(id_column).alias("__id")).where("__id is not null").distinct()
    chosen = bounded_sample(known, "__id", target_rows)
    good = docs.select(id_column, text).join(F.broadcast(chosen), F.col(id_column) == F.col("__id"), "left_semi")
    return log_ratios(_counts(good, text), _counts(docs, text))


def _weights(blocks, ratios):
    """(rows, log weight of each text): zero for a text without tokens."""
    for rows, data, offsets in blocks:
        buckets, bounds = ngram_buckets(data, offsets)
        sums = np.concatenate([[0], np.cumsum(ratios[buckets])])
        yield rows, (sums[bounds[1:]] - sums[bounds[:-1]]) / SCALE


def _gumbel(ids: pa.Array, texts: pa.Array, seed: int) -> np.ndarray:
    """Gumbel noise that depends on the row's id (its text where the id is null) and the seed alone."""
    named = pa.compute.coalesce(ids.cast(pa.large_string()), texts.cast(pa.large_string()), "")
    batch = pa.record_batch([named], ["id"])
    drawn = [span_hashes(prefix_sums(data), at[:-1], at[1:]) for _, data, at in text_blocks([batch], "id")]
    uniform = ((mix(np.concatenate(drawn) + np.uint64(seed)) >> np.uint64(11)).astype(float) + 0.5) / 2**53
    return -np.log(-np.log(uniform))


def score(
    docs: DataFrame, ratios: np.ndarray, text: str = "text", id_column: str = "doc_id", seed: int = 1
) -> DataFrame:
    """Per document: id, ``log_weight`` and ``key``, the log weight plus Gumbel noise."""
    slim = docs.select(F.col(id_column), F.col(text))
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def blocks(batches):
        for rows, weight in _weights(text_blocks(batches, text), shared.value):
            key = weight + _gumbel(rows.column(0), rows.column(1), seed)
            yield pa.record_batch([rows.column(0), pa.array(weight), pa.array(key)], [id_column, "log_weight", "key"])

    return slim.mapInArrow(
        blocks, f"`{id_column}` {slim.schema[0].dataType.simpleString()}, log_weight double, key double")


def kth_largest(scores: DataFrame, k: int, column: str = "key") -> float:
    """The k-th largest value, exactly, from counts over ever narrower ranges (at most 1,024 rows each)."""
    low, high, n = scores.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0 or not n:
        return float("inf")
    if k >= n:
        return low
    above = 0
    while low < high:
        width = (high - low) / 1024
        if low + width == low or high - width == high:
            values = scores.where(F.col(column).between(low, high)).groupBy(column).count().orderBy(F.desc(column)).collect()
            for value, count in values:  # neighbouring doubles: a handful
                above += count
                if above >= k:
                    return value
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(1023))
        counts = (
            scores.where(F.col(column).between(low, high)).groupBy(slot.alias("slot"))
            .agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b")).orderBy(F.desc("slot")).collect()
        )
        for _, count, a, b in counts:
            if above + count >= k:
                low, high = a, b
                break
            above += count
    return low


def fit_selection(
    docs: DataFrame, targets: DataFrame, k: int | None = None, text: str = "text", id_column: str = "doc_id",
    target_rows: int = TARGET_ROWS, seed: int = 1,
) -> tuple[np.ndarray, float]:
    """The log ratios and the lowest key that is drawn.

    ``k`` is the number of documents to draw.  By default it is the number of documents whose weight is at
    least 1 / ``ODDS``.  Rows that tie with the k-th key are all drawn.
    """
    ratios = fit_ratios(docs, targets, text, id_column, target_rows)
    scores = score(docs, ratios, text, id_column, seed).select("log_weight", "key").checkpoint()
    k = scores.where(F.col("log_weight") >= -np.log(ODDS)).count() if k is None else k
    return ratios, kth_largest(scores, k)


def resample(docs: DataFrame, targets: DataFrame, k: int | None = None, text: str = "text",
             id_column: str = "doc_id", target_rows: int = TARGET_ROWS, seed: int = 1) -> DataFrame:
    """The drawn documents, all columns as they are; see ``fit_selection`` for the parameters."""
    ratios, lowest = fit_selection(docs, targets, k, text, id_column, target_rows, seed)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def blocks(batches):
        for rows, weight in _weights(text_blocks(batches, text), shared.value):
            key = weight + _gumbel(rows.column(id_column), rows.column(text), seed)
            yield rows.filter(pa.array(key >= lowest))

    return docs.mapInArrow(blocks, docs.schema)


def selection_report(docs: DataFrame, targets: DataFrame, k: int | None = None, text: str = "text",
                     id_column: str = "doc_id", target_rows: int = TARGET_ROWS, seed: int = 1) -> DataFrame:
    """Per document: id, ``log_weight``, ``key`` and ``selected``."""
    ratios, lowest = fit_selection(docs, targets, k, text, id_column, target_rows, seed)
    return score(docs, ratios, text, id_column, seed).withColumn("selected", F.col("key") >= lowest)
