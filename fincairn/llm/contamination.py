"""Find benchmark passages in training documents with word-level suffix arrays.

Every block of training documents gets a suffix array over its words.  Every benchmark suffix is
binary-searched in it, one word deeper at a time, which yields all verbatim places at once.  A document
suffix whose first words occur nowhere in the benchmark cannot be a match and is left out before sorting.

The benchmark is read in parts of at most ``part_bytes`` of text, each broadcast on its own, so neither
the driver nor an executor holds more than one part whatever the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.llm.packed import concatenated_ranges, shingles, text_blocks, word_hashes

PART_BYTES = 32 << 20
SEED_WORDS = 3


class BenchmarkSuffixes:
    """The distinct windows of one benchmark part, as places in its words, and where each stands in which items."""

    def __init__(self, texts: list[str | None], window: int):
        batch = pa.record_batch({"text": pa.array(texts, pa.string())})
        words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, data, offsets in text_blocks([batch], "text"):
            found, bounds = word_hashes(data, offsets)
            words.append(found)
            counts.append(np.diff(bounds))
        self.vocabulary, ranks = np.unique(np.concatenate(words), return_inverse=True)
        self.words, count, self.window = ranks.astype(np.int32), np.concatenate(counts), window
        size = np.minimum(count, window)
        starts = np.where(count > 0, count - size + 1, 0)
        begin = np.cumsum(count) - count
        at, item = concatenated_ranges(begin, starts), np.repeat(np.arange(count.size), starts)
        length, numbers = size[item], ranks.astype(np.uint64)
        key = np.zeros(at.size, np.uint64)
        for n in np.unique(length):
            key[length == n] = shingles(numbers, int(n))[at[length == n]] + np.uint64(n)
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0])[: at.size])
        #: Of each distinct window: a place where it stands, its length, and its range in ``item`` and ``place``.
        self.at, self.lengths, self.held = at[order][first], length[order][first], np.append(first, at.size)
        self.item, self.place = item[order], (at - begin[item])[order]
        seeds = np.minimum(self.lengths, SEED_WORDS)
        self.seeds = {int(n): np.unique(shingles(numbers, int(n))[self.at[seeds == n]]) for n in np.unique(seeds)}

    def column(self, k: int) -> np.ndarray:
        """The word number ``k`` of every window; those that are shorter have some other word there."""
        return self.words[np.minimum(self.at + k, self.words.size - 1)]


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not ordered.size:
        return np.zeros(values.size, bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), ordered.size - 1)] == values


def _bound(column: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """First place in [low, high) of each row whose value is not below (or: is above) the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        value = column[np.minimum(middle, column.size - 1)]
        right = open_ & ((value <= wanted) if after else (value < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_windows(ranks: np.ndarray, bounds: np.ndarray, suffixes: BenchmarkSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """(window number, word position) of every occurrence; ``ranks`` is -1 for words the benchmark lacks."""
    depth = suffixes.window
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(ranks.size)  # words to the end of the text
    start = np.zeros(ranks.size, bool)
    for size, seeds in suffixes.seeds.items():
        if seeds.size and ranks.size >= size:
            start[: ranks.size - size + 1] |= _member(shingles(ranks.astype(np.uint64), size), seeds)
    places = np.flatnonzero(start)
    ahead = np.arange(depth)
    inside = ahead < left[places][:, None]
    columns = np.where(inside, ranks[np.minimum(places[:, None] + ahead, max(ranks.size - 1, 0))], -1)
    order = np.lexsort(columns.T[::-1])
    array, columns = places[order], np.asfortranarray(columns[order])
    low = np.zeros(suffixes.lengths.size, np.int64)
    high = np.full(suffixes.lengths.size, array.size, np.int64)
    for k in range(depth if array.size else 0):
        wanted, deeper = suffixes.column(k), suffixes.lengths > k
        first = _bound(columns[:, k], wanted, low, high, after=False)
        last = _bound(columns[:, k], wanted, first, high, after=True)
        low, high = np.where(deeper, first, low), np.where(deeper, last, high)
    found = high - low
    return np.repeat(np.arange(found.size), found), array[concatenated_ranges(low, found)]


def _windows(batches, text, suffixes):
    """(rows, bounds, window numbers, their places) of each block."""
    for rows, data, offsets in text_blocks(batches, text):
        words, bounds = word_hashes(data, offsets)
        near = np.minimum(np.searchsorted(suffixes.vocabulary, words), max(suffixes.vocabulary.size - 1, 0))
        known = suffixes.vocabulary[near] == words if suffixes.vocabulary.size else np.zeros(words.size, bool)
        yield rows, bounds, *find_windows(np.where(known, near, -1), bounds, suffixes)


def longest_matches(bounds: np.ndarray, numbers: np.ndarray, places: np.ndarray, suffixes: BenchmarkSuffixes) -> dict[str, np.ndarray]:
    """The passages that a text and an item share word for word, as long as they go: row, start, end, item, item_start.

    Windows of one item that follow each other in the text just as in the item are one passage.  Sorted by row and start.
    """
    times = np.diff(suffixes.held)[numbers]
    own = concatenated_ranges(suffixes.held[numbers], times)
    place, item, size = np.repeat(places, times), suffixes.item[own], np.repeat(suffixes.lengths[numbers], times)
    shift, row = place - suffixes.place[own], np.searchsorted(bounds, place, "right") - 1
    order = np.lexsort((place, shift, item, row))
    row, item, shift, place, size = (x[order] for x in (row, item, shift, place, size))
    new = np.ones(place.size, bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(place) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], place.size) - 1 if first.size else first
    start, end = place[first] - bounds[row[first]], place[last] + size[last] - bounds[row[first]]
    order = np.lexsort((item[first], end, start, row[first]))
    found = {"row": row[first], "start": start, "end": end, "item": item[first], "item_start": place[first] - shift[first]}
    return {name: values[order] for name, values in found.items()}


def _part_count(benchmark: DataFrame, text: str, part_bytes: int) -> int:
    return 1 + (benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0) // part_bytes


def _parts(benchmark: DataFrame, item_id: str, text: str, window: int, part_bytes: int) -> Iterator:
    """Broadcasts of (ids, suffixes), one bounded part of the benchmark after the other."""
    spark = benchmark.sparkSession
    parts = _part_count(benchmark, text, part_bytes)
    for part in range(parts):
        own = benchmark.where(F.pmod(F.xxhash64(text), F.lit(parts)) == part) if parts > 1 else benchmark
        rows = own.select(F.col(item_id).cast("string"), text).collect()
        yield spark.sparkContext.broadcast(([row[0] for row in rows], BenchmarkSuffixes([row[1] for row in rows], window)))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", id_column: str = "doc_id",
    item_id: str = "item_id", item_text: str = "text", window: int = 10, part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Per document: id, words, words inside a benchmark window, and the items whose windows occur.

    Columns: the id, ``n_words``, ``hits`` (the longest verbatim matches: first word and the word after the last,
    the item, and the match's first word there), ``n_hit``, ``items`` (distinct ids as strings, sorted).  A window is
    ``window`` consecutive words of an item; a shorter item that has words is one window.  Null and empty
    texts have no words; items without an id count as hits but are not listed.
    """
    several = _part_count(benchmark, item_text, part_bytes) > 1
    slim = docs.select(F.col(id_column), F.col(text), F.monotonically_increasing_id().alias("__row"))
    if several:
        # Stored, so that every part sees the same number on a row; ids can repeat or be null.
        slim = slim.checkpoint()
    hit = pa.struct({"start": pa.int64(), "end": pa.int64(), "item": pa.string(), "item_start": pa.int64()})
    schema = "row bigint, hits array<struct<start: bigint, end: bigint, item: string, item_start: bigint>>, items array<string>, n_words bigint"
    id_type = slim.schema[0].dataType.simpleString()

    def report(part):
        def blocks(batches):
            ids, suffixes = part.value
            names = pa.array(ids, pa.string())
            for rows, bounds, numbers, places in _windows(batches, text, suffixes):
                found = longest_matches(bounds, numbers, places, suffixes)
                borders = pa.array(np.searchsorted(found["row"], np.arange(len(rows) + 1)).astype(np.int32))
                named = names.take(pa.array(found["item"]))
                hits = pa.StructArray.from_arrays([pa.array(found["start"]), pa.array(found["end"]), named, pa.array(found["item_start"])], fields=list(hit))
                items = [set() for _ in range(len(rows))]
                for row, item in np.unique(np.stack([found["row"], found["item"]]), axis=1).T.tolist():
                    items[row].add(ids[item])
                yield pa.record_batch([
                    rows.column(0), rows.column(2), pa.ListArray.from_arrays(borders, hits),
                    pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string())), pa.array(np.diff(bounds), pa.int64()),
                ], ["id", "row", "hits", "items", "n_words"])

        return slim.mapInArrow(blocks, f"id {id_type}, {schema}")

    reports = []
    for part in _parts(benchmark, item_id, item_text, window, part_bytes):
        reports.append(report(part).checkpoint() if several else report(part))
        if several:
            part.unpersist()  # one part is in memory at a time
    found = reports[0]
    if len(reports) > 1:
        # Each part saw every document; a word hit by two parts counts once.
        for more in reports[1:]:
            found = found.unionByName(more)
        found = found.groupBy("row").agg(
            F.first("id").alias("id"),
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.first("n_words").alias("n_words"),
        )
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("count"))
    covered = F.aggregate("hits", start, lambda state, hit: F.struct(
        F.greatest(state["seen"], hit["end"]).alias("seen"),
        (state["count"] + F.greatest(F.lit(0), hit["end"] - F.greatest(state["seen"], hit["start"]))).alias("count"),
    ))["count"]
    return found.select(F.col("id").alias(id_column), "n_words", "hits", covered.alias("n_hit"), "items")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, part_bytes: int = PART_BYTES,
) -> DataFrame:
    """The documents that hold no benchmark window, all columns as they are."""

    def clean(part):
        def blocks(batches):
            for rows, bounds, _, places in _windows(batches, text, part.value[1]):
                hits = np.bincount(np.searchsorted(bounds, places, "right") - 1, minlength=len(rows))
                yield rows.filter(pa.array(hits == 0))

        return blocks

    kept = docs
    for part in _parts(benchmark, item_id, item_text, window, part_bytes):
        kept = kept.mapInArrow(clean(part), docs.schema)
    return kept
