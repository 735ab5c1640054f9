"""Link texts whose sets of word shingles overlap strongly: a similarity join on Jaccard similarity.

1. Texts with the same words are one class and are compared once.
2. Every class gets MinHash signatures for several trees.  In a tree, signatures that begin alike lie
   together, as in a sorted prefix trie.  The matched prefix is shortened, one level after the other,
   until a pair at the threshold shares it in some tree with the wanted recall.
3. Classes that meet in a trie are candidates; connected candidates form a group.  Within a group every
   pair is verified on the exact shingle sets, in blocks of bounded size: a block pair is one task's
   work and yields link counts, never pairs.

Comparing a group is quadratic in its different texts, because each link is counted; no partner is capped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.llm.components import connected_components
from fincairn.llm.packed import concatenated_ranges, mix, shingles, text_blocks, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9995
TREES = 16
DEPTH = 8
BLOCK_TEXTS, BLOCK_CHARS = 2_000, 8_000_000

_RANDOM = np.random.default_rng(5).integers(0, 2**63, (TREES, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix that a pair at the threshold still shares in some tree with the wanted recall."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def text_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(shingles, bounds, words, word bounds) of each text; one of fewer words than ``size`` is one shingle."""
    words, bounds = word_hashes(data, offsets)
    count = np.diff(bounds)
    every = np.concatenate([shingles(words, size), np.zeros(min(size - 1, words.size), np.uint64)])
    own = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    result = every[concatenated_ranges(bounds[:-1], own)]
    at = np.concatenate([[0], np.cumsum(own)])
    for text in np.flatnonzero((count > 0) & (count < size)):
        result[at[text]] = shingles(words[bounds[text] : bounds[text + 1]], int(count[text]))[0]
    return result, at, words, bounds


def _signatures(docs: DataFrame, text: str, size: int, depth: int) -> DataFrame:
    """(id, k1, k2, chars, prefixes): a 128-bit key of the words in order, and one prefix hash for each tree."""

    def blocks(batches):
        for rows, data, offsets in text_blocks(batches, text):
            sets, at, words, bounds = text_shingles(data, offsets, size)
            full = np.flatnonzero(np.diff(at))
            starts = at[full]
            prefixes = np.zeros((full.size, TREES), np.uint64)
            for tree in range(TREES):
                for level in range(depth):
                    least = np.minimum.reduceat(sets * _RANDOM[tree, level], starts) if full.size else starts
                    prefixes[:, tree] = mix(prefixes[:, tree] * np.uint64(3) + least.astype(np.uint64))
            order = mix((np.arange(words.size) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64))
            keys = [np.add.reduceat(mix(words * np.uint64(k) + order), bounds[full]) if full.size else starts for k in (3, 7)]
            yield pa.record_batch([
                rows.column(0).take(pa.array(full)), *(pa.array(k.view(np.int64)) for k in keys),
                pa.array(np.diff(offsets)[full]),
                pa.ListArray.from_arrays(np.arange(full.size + 1, dtype=np.int32) * TREES, prefixes.reshape(-1).view(np.int64)),
            ], ["id", "k1", "k2", "bytes", "prefixes"])

    id_type = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(blocks, f"id {id_type}, k1 bigint, k2 bigint, bytes bigint, prefixes array<bigint>")


def _incidence(sets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(rows, columns, set sizes, number of columns) of the shingles that two texts or more hold."""
    owner = np.repeat(np.arange(at.size - 1), np.diff(at))
    order = np.lexsort((owner, sets))
    sets, owner = sets[order], owner[order]
    new = np.ones(sets.size, bool)
    new[1:] = (sets[1:] != sets[:-1]) | (owner[1:] != owner[:-1])
    sets, owner = sets[new], owner[new]
    sizes = np.bincount(owner, minlength=at.size - 1)
    first = np.ones(sets.size, bool)
    first[1:] = sets[1:] != sets[:-1]
    column = np.cumsum(first) - 1
    shared = np.bincount(column, minlength=1) > 1
    keep = shared[column] if column.size else np.zeros(0, bool)
    return owner[keep], (np.cumsum(shared) - 1)[column[keep]], sizes, int(shared.sum())


def similar(sets: np.ndarray, at: np.ndarray, threshold: float) -> np.ndarray:
    """Which texts have a Jaccard similarity of ``threshold`` or more: a symmetric matrix, false on the diagonal."""
    rows, columns, sizes, width = _incidence(sets, at)
    n = at.size - 1
    common = np.zeros((n, n), np.float32)
    step = max(1, (1 << 23) // max(n, 1))
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for start in range(0, width, step):
        a, b = np.searchsorted(columns, [start, start + step])
        part = np.zeros((n, min(step, width - start)), np.float32)
        part[rows[a:b], columns[a:b] - start] = 1
        common += part @ part.T
    both = sizes[:, None] + sizes[None, :] - common
    linked = common >= threshold * both - 1e-3  # sizes are whole numbers: the slack only absorbs rounding
    np.fill_diagonal(linked, False)
    return linked


def _least_linked(linked: np.ndarray) -> np.ndarray:
    """The first text of each text's connected component."""
    label = np.arange(len(linked))
    while True:
        near = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked)))
        near = near[near]
        if (near == label).all():
            return label
        label = near


def _verify(cells: DataFrame, text: str, size: int, threshold: float) -> DataFrame:
    """(id, links, head) from the rows (cell, part, i, j, side, id, copies, text) of each cell."""

    def compare(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks().to_batches()[0] if len(table) else None
        found, at, lists = [], [0], []
        for _, data, offsets in text_blocks([rows] if rows else [], text):
            sets, bounds, _, _ = text_shingles(data, offsets, size)
            lists.append(sets)
            at += (bounds[1:] + at[-1]).tolist()
        sets, at = np.concatenate(lists), np.array(at)
        part = rows.column("part").to_numpy()
        side, copies = rows.column("side").to_numpy(), rows.column("copies").to_numpy()
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            lengths = np.diff(at)[own]
            linked = similar(sets[concatenated_ranges(at[own], lengths)], np.concatenate([[0], np.cumsum(lengths)]), threshold)
            if (side[own] >= 0).any():  # two blocks of one group: pairs within a block are another cell's work
                linked &= side[own][:, None] != side[own][None, :]
            links, head = linked @ copies[own], own[_least_linked(linked)]
            hit = links > 0
            found.append((own[hit], links[hit], head[hit]))
        own, links, head = (np.concatenate(x) for x in zip(*found, strict=True))
        ids = rows.column("id")
        return pa.table({"id": ids.take(pa.array(own)), "links": pa.array(links.astype(np.int64)), "head": ids.take(pa.array(head))})

    id_type = cells.schema["id"].dataType.simpleString()
    return cells.groupBy("cell", "i", "j").applyInArrow(compare, f"id {id_type}, links bigint, head {id_type}")


def similarity_classes(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", size: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD, recall: float = RECALL, block_texts: int = BLOCK_TEXTS, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Per document: id, ``class_id`` (smallest id that it is linked to, over any number of links) and ``n_links``.

    ``n_links`` counts the other documents with a similarity of ``threshold`` or more, copies included.
    Words are runs of a-z, 0-9 and non-ASCII characters, A-Z as a-z.  A text without words (null or empty,
    too) is a class of its own.  Rows without an id are left out; rows that repeat an id are one document
    of which each text counts.
    """
    slim = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    signed = _signatures(slim, "text", size, prefix_length(threshold, recall)).checkpoint()
    classes = signed.groupBy("k1", "k2").agg(
        F.min("id").alias("first"), F.countDistinct("id").alias("copies"), F.min("bytes").alias("bytes"),
        F.min("prefixes").alias("prefixes"))
    classes = classes.checkpoint()

    tries = classes.select("first", F.posexplode("prefixes").alias("tree", "prefix"))
    meeting = tries.groupBy("tree", "prefix").agg(F.min("first").alias("a"), F.count("*").alias("n")).where("n > 1")
    # Each class leans on the smallest class that it meets; only those few are linked with each other.
    leaning = tries.join(meeting, ["tree", "prefix"]).groupBy("first").agg(F.collect_set("a").alias("met"))
    leaning = leaning.select(F.col("first").alias("node"), F.array_min("met").alias("head"), "met").checkpoint()
    between = leaning.select(F.col("head").alias("a"), F.explode("met").alias("b")).where("a <> b").distinct()
    heads = connected_components(between).withColumnRenamed("node", "head")
    groups = leaning.join(heads, "head", "left").select("node", F.coalesce("component", "head").alias("component"))

    members = groups.join(classes.select(F.col("first").alias("node"), "copies", "bytes"), "node")
    sizes = members.groupBy("component").agg(F.count("*").alias("texts"), F.sum("bytes").alias("total"))
    sizes = sizes.withColumn("blocks", F.greatest(F.ceil(F.col("texts") / block_texts), F.ceil(F.col("total") / block_chars)))
    small = sizes.where("blocks = 1").agg(F.sum("total"), F.sum("texts")).first()
    packs = 1 + int(max((small[0] or 0) // block_chars, (small[1] or 0) // block_texts)) * 4
    # Small groups share a cell; a large one is dealt to blocks, and every two blocks meet in one cell.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("long")
    dealt = members.join(sizes.select("component", "blocks"), "component").withColumn("block", block).select(
        "node", "copies",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.xxhash64("component")).alias("cell"),
        F.xxhash64("component").alias("part"), "block",
        F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(-1).cast("long"))).otherwise(
            F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("other"),
    )
    alone = (F.col("other") < 0) | (F.col("other") == F.col("block"))
    dealt = dealt.select(
        "node", "copies", "cell", "part",
        F.when(F.col("other") < 0, -1).otherwise(F.least("block", "other")).alias("i"),
        F.when(F.col("other") < 0, -1).otherwise(F.greatest("block", "other")).alias("j"),
        F.when(alone, F.lit(-1).cast("long")).otherwise(F.col("block")).alias("side"),
    )
    packed = dealt.groupBy("node").agg(F.collect_list(F.struct("copies", "cell", "part", "i", "j", "side")).alias("to"))
    cells = slim.join(packed, F.col("id") == F.col("node")).select("id", "text", F.explode("to").alias("to")).select("id", "text", "to.*")
    links = _verify(cells, "text", size, threshold).checkpoint()

    heads = connected_components(links.where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        classes.select("k1", "k2", "first", "copies")
        .join(counted.withColumnRenamed("id", "first"), "first", "left")
        .join(heads.withColumnRenamed("node", "first"), "first", "left")
        .select("k1", "k2", F.coalesce("component", "first").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    found = signed.join(known, ["k1", "k2"]).groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return slim.select("id").distinct().join(found, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, text: str = "text", id_column: str = "doc_id", **settings) -> DataFrame:
    """The documents without those that are linked to one of a smaller id, all columns as they are.

    Rows without an id stay, since nothing names them.
    """
    classes = similarity_classes(docs, text, id_column, **settings)
    later = classes.where(F.col("class_id") != F.col(id_column)).select(F.col(id_column).alias("__id"))
    return docs.join(later, F.col(id_column) == F.col("__id"), "left_anti")
