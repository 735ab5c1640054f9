"""Which tokens of two tokenizers cover the same bytes of a text, and how often each pair does so.

Both tokenizers cut the same bytes.  Wherever a token of each ends at one byte, the text is cut, and the tokens
between two cuts form a group; a token is linked with every token of the other side in its group.

Texts are encoded once, and their links are stored as numbers.  From the stored links follows in how many texts
each pair of ids is linked, and then how usual the links of each text are.  The table of pairs is sent to all
tasks while it is small, and joined with the links otherwise.
"""

from __future__ import annotations

import hashlib
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fincairn.llm.automaton import TokenAutomaton
from fincairn.llm.bpe import SPACE, TextEncoder
from fincairn.llm.packed import concatenated_ranges
from fincairn.session import fresh_path

#: A piece begins with a space that follows a word, and reaches to the next such space; one at the very end is part of it.
PIECE = re.compile(rf" [{SPACE}]*[^{SPACE}]*(?:[{SPACE.replace(' ', '')}][{SPACE}]*[^{SPACE}]*)*(?: \Z)?")
CACHED_PIECES = 200_000
BLOCK_TEXTS, BLOCK_CHARS = 500, 4_000_000
PENDING_PAIRS = 2_000_000
#: A table of pair counts of up to this many rows (17 bytes each) is sent to every task.
BROADCAST_PAIRS = 4_000_000
#: Groups with more links than this are counted by distinct ids, so that no group's links are all written out.
WRITTEN_LINKS = 1_000
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


class TokenAligner:
    """Aligns the tokens of a byte-level BPE vocabulary (A) with those of a sentencepiece model (B)."""

    def __init__(self, vocabulary: str, model: str):
        automaton = TokenAutomaton.from_file(vocabulary)
        automaton.special = {}  # their strings in a text are ordinary text
        self.a, self.b = TextEncoder(automaton), SentencePieceProcessor(model_file=model)
        self.a_sizes = np.array([len(label) for label in self.a.labels])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_sizes = np.array([len(data) for data in self.b_bytes])
        # No token of B goes on behind a word, if its vocabulary has a space in front only.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.known: dict[str, bytes | None] = {}
        self.a_names = np.array([[f"{i}{mark}" for mark in ",|"] for i in range(len(self.a_sizes))], object)
        self.b_names = np.array([[f"{i}{mark}" for mark in ",;\n"] for i in range(len(pieces))], object)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both sides for each text; none where the text is null, empty or changed by a tokenizer."""
        a = [np.frombuffer(ids, "<u4") for ids in self.a.encode([f" {text}" if text else "" for text in texts])]
        cut = [(PIECE.findall(f" {text}") if self.by_word else [f" {text}"]) if text else [] for text in texts]
        wanted = {piece for pieces in cut for piece in pieces}
        if len(self.known) + len(wanted) > CACHED_PIECES:
            self.known.clear()
        self._learn([piece for piece in wanted if piece not in self.known])
        b = []
        for n, pieces in enumerate(cut):
            ids = list(map(self.known.__getitem__, pieces))
            if None in ids:
                a[n], ids = a[n][:0], []
            b.append(np.frombuffer(b"".join(ids), np.int32))
        return a, b

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids that side B gives each piece, or None if they do not spell it."""
        for piece, ids in zip(pieces, self.b.encode([piece[1:] for piece in pieces], num_threads=1), strict=True):
            same = b"".join(map(self.b_bytes.__getitem__, ids)) == piece.encode()
            self.known[piece] = array("i", ids).tobytes() if same else None

    def pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for each pair of ids."""
        return a.astype(np.int64) * len(self.b_sizes) + b

    def align(self, texts: list[str | None], digest: bool) -> dict[str, list]:
        """The counts, groups and links of each text."""
        a, b = self.encode(texts)
        a_cuts, b_cuts, n_groups = [0], [0], []
        a_from = b_from = 0
        for x, y in zip(a, b, strict=True):
            a_at = dict(zip(np.cumsum(self.a_sizes[x]).tolist(), range(a_from + 1, a_from + x.size + 1)))
            b_at = dict(zip(np.cumsum(self.b_sizes[y]).tolist(), range(b_from + 1, b_from + y.size + 1)))
            shared = sorted(a_at.keys() & b_at.keys())
            a_cuts += map(a_at.__getitem__, shared)
            b_cuts += map(b_at.__getitem__, shared)
            n_groups.append(len(shared))
            a_from, b_from = a_from + x.size, b_from + y.size
        ids = np.concatenate(a), np.concatenate(b).astype(np.int64)
        cuts, borders = (np.array(a_cuts), np.array(b_cuts)), np.concatenate([[0], np.cumsum(n_groups)])
        links = np.diff(cuts[0]) * np.diff(cuts[1])
        before = np.concatenate([[0], np.cumsum(links)])
        pairs, times = self._links(ids, cuts, links, borders)
        groups = self._names(ids, cuts, borders[1:][np.diff(borders) > 0])
        spelt = iter(groups)
        groups = [next(spelt) if n else "" for n in n_groups]
        if digest:
            groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
        return {"n_a": [x.size for x in a], "n_b": [y.size for y in b], "n_groups": n_groups,
                "n_links": np.diff(before[borders]).tolist(), "groups": groups, "pairs": pairs, "times": times}

    def _links(self, ids, cuts, links: np.ndarray, borders: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """The pairs linked in each text, each with the number of its links."""
        short = np.where(links <= WRITTEN_LINKS, links, 0)
        group = np.repeat(np.arange(links.size), short)
        place = concatenated_ranges(np.zeros(links.size, np.int64), short)
        width = np.maximum(np.diff(cuts[1]), 1)[group]
        pairs = self.pairs(ids[0][cuts[0][group] + place // width], ids[1][cuts[1][group] + place % width])
        times = np.ones(pairs.size, np.int64)
        for long in np.flatnonzero(links > WRITTEN_LINKS):
            (x, n), (y, m) = (np.unique(i[c[long] : c[long + 1]], return_counts=True) for i, c in zip(ids, cuts, strict=True))
            pairs = np.append(pairs, self.pairs(np.repeat(x, y.size), np.tile(y, x.size)))
            times, group = np.append(times, np.outer(n, m)), np.append(group, np.full(x.size * y.size, long))
        if (links > WRITTEN_LINKS).any():
            order = np.argsort(group, kind="stable")
            pairs, times, group = pairs[order], times[order], group[order]
        at = np.searchsorted(group, borders).tolist()
        kind = np.uint32 if self.pairs(np.array([self.a_sizes.size]), np.array([0]))[0] < 1 << 32 else np.int64
        pairs = pairs.astype(kind)
        return [pairs[i:j].tobytes() for i, j in zip(at, at[1:])], [times[i:j].tobytes() if (times[i:j] > 1).any() else b"" for i, j in zip(at, at[1:])]

    def _names(self, ids, cuts, text_ends: np.ndarray) -> list[str]:
        """The groups of each text that has some, as ``a1,a2|b1;a3|b2,b3``."""
        marks = [np.zeros(i.size, np.int64) for i in ids]
        marks[0][cuts[0][1:] - 1] = 1
        marks[1][cuts[1][1:] - 1] = 1
        marks[1][cuts[1][text_ends] - 1] = 2
        sizes = [np.diff(c) for c in cuts]
        names = np.empty(ids[0].size + ids[1].size, object)
        names[np.arange(ids[0].size) + np.repeat(cuts[1][:-1], sizes[0])] = self.a_names[ids[0], marks[0]]
        names[np.arange(ids[1].size) + np.repeat(cuts[0][1:], sizes[1])] = self.b_names[ids[1], marks[1]]
        return "".join(names.tolist()).split("\n")[:-1]


def _blocks(batch: pa.RecordBatch, column: int):
    """Slices of a batch with a bounded number of texts and, but for single long ones, of characters."""
    texts, start, size = batch.column(column).to_pylist(), 0, 0
    for n, text in enumerate(texts):
        size += len(text or "")
        if n + 1 == len(texts) or n + 1 - start == BLOCK_TEXTS or size + len(texts[n + 1] or "") > BLOCK_CHARS:
            yield batch.slice(start, n + 1 - start), texts[start : n + 1]
            start, size = n + 1, 0


def _numbers(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, np.uint32 if kind == "uint32" else np.int64)


def _times(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, np.int64) if data else np.ones(size, np.int64)


def pair_counts(links: DataFrame, kind: str, width: int) -> DataFrame:
    """(pair, n_docs, best): in how many texts each pair of ids is linked, and whether none of its A id is in more."""

    def blocks(batches):
        waiting, size = [], 0
        for batch in batches:
            for data in batch.column(0).to_pylist():
                waiting.append(np.unique(_numbers(data, kind)))
                size += waiting[-1].size
                if size > PENDING_PAIRS:
                    yield counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield counted(waiting)

    def counted(waiting):
        pairs, times = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.record_batch([pa.array(pairs.astype(np.int64)), pa.array(times)], ["pair", "n"])

    counts = links.select("pairs").mapInArrow(blocks, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n_docs")).checkpoint()
    first = F.floor(F.col("pair") / width).alias("a")
    most = counts.groupBy(first).agg(F.max("n_docs").alias("most"))
    return counts.select("*", first).join(most, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _looked_up(links: DataFrame, counts: DataFrame, kind: str) -> DataFrame:
    """Every row with ``n_best`` and ``count_sum``, from a table of counts that is sent to all tasks."""
    table = counts.orderBy("pair").toArrow()
    known = links.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n_docs", "best")])

    def blocks(batches):
        pairs, n_docs, best = known.value
        for batch in batches:
            sums = []
            for data, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist(), strict=True):
                at = np.searchsorted(pairs, _numbers(data, kind))
                times = _times(times, at.size)
                sums.append((int(times[best[at]].sum()), int((times * n_docs[at]).sum())))
            n_best, count_sum = zip(*sums, strict=True) if sums else ((), ())
            kept = [batch.column(name) for name in batch.schema.names[:-2]]
            yield pa.record_batch([*kept, pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())], [*batch.schema.names[:-2], "n_best", "count_sum"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in links.schema[:-2])
    return links.mapInArrow(blocks, f"{kept}, n_best bigint, count_sum bigint")


def _joined(links: DataFrame, counts: DataFrame, kind: str) -> DataFrame:
    """As ``_looked_up``, by a join, for any number of pairs."""
    rows = links.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    def spread(batches):
        for batch in batches:
            for row, data, times in zip(*(batch.column(n).to_pylist() for n in range(3)), strict=True):
                pairs = _numbers(data, kind).astype(np.int64)
                yield pa.record_batch([pa.array(np.full(pairs.size, row)), pa.array(pairs), pa.array(_times(times, pairs.size))], ["row", "pair", "times"])

    single = rows.select("row", "pairs", "times").mapInArrow(spread, "row bigint, pair bigint, times bigint")
    sums = single.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def align_texts(
    docs: DataFrame, vocabulary: str, model: str, text: str = "text", id_column: str = "doc_id",
    digest: bool = False, broadcast_pairs: int = BROADCAST_PAIRS,
) -> DataFrame:
    """Per document: how its tokens under two tokenizers match, and how usual its links are.

    ``vocabulary`` is a byte-level BPE file (A), ``model`` a sentencepiece model (B), which adds a leading space;
    A reads the text with that space too.  ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    links, ``count_sum`` adds up over the links in how many documents their pair is linked, and ``n_best`` counts
    the links whose pair is in as many documents as any of its A id.  ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``, or its SHA-256 with ``digest``.

    A text that is null, empty, or changed by a tokenizer has no tokens: zeros and no groups.
    """
    slim, spark = docs.select(F.col(id_column), F.col(text)), docs.sparkSession
    made = TokenAligner(vocabulary, model)
    width, kind = len(made.b_sizes), "uint32" if len(made.a_sizes) * len(made.b_sizes) < 1 << 32 else "int64"
    aligner = spark.sparkContext.broadcast(made)

    def blocks(batches):
        for batch in batches:
            for rows, texts in _blocks(batch, 1):
                found = aligner.value.align(texts, digest)
                yield pa.record_batch([rows.column(0), *map(pa.array, found.values())], [id_column, *found])

    counted = ", ".join(f"{name} bigint" for name in NUMBERS)
    schema = f"`{id_column}` {slim.schema[0].dataType.simpleString()}, {counted}, groups string, pairs binary, times binary"
    path = fresh_path(spark, "token-links")
    slim.mapInArrow(blocks, schema).write.parquet(path)
    links = spark.read.parquet(path)
    counts = pair_counts(links, kind, width).checkpoint()
    found = (_looked_up if counts.count() <= broadcast_pairs else _joined)(links, counts, kind)
    return found.select(id_column, *NUMBERS, "n_best", "count_sum", "groups")
