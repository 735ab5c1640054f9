"""Remove long passages that occur more than once, found with suffix arrays.

1. Texts are cut into pieces so that equal windows of ``length`` bytes fall into pieces with the same
   anchor (see ``anchors``).  Pieces whose anchor is unique hold no repeat and are left out.
2. Equal pieces are kept once, with their number.  The rest is dealt by anchor to cells of a few
   megabytes.  Each cell gets a suffix array; neighbours in it with a common prefix of ``length`` bytes
   or more are repeats.
3. An anchor with more text than a cell is spread over several.  Each cell then also reports one hash of
   each distinct window, and a window that several cells report is a repeat as well.
4. The repeats go back to every place where their piece stands, and the covered bytes are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.llm.anchors import pieces
from fincairn.llm.packed import concatenated_ranges, mix, prefix_sums, span_hashes, text_blocks
from fincairn.llm.suffixes import suffix_array

LENGTH = 400
CELL_BYTES = 4_000_000

PIECE = ["anchor", "h1", "h2"]


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """(id, start, windows, anchor, h1, h2) of every piece."""

    def blocks(batches):
        for rows, data, offsets in text_blocks(batches, "text"):
            cut = pieces(data, offsets, length)
            yield pa.record_batch([
                rows.column(0).take(pa.array(cut["text"])), pa.array(cut["start"]), pa.array(cut["windows"].astype(np.int32)),
                *(pa.array(cut[name]) for name in PIECE)], ["id", "start", "windows", *PIECE])

    id_type = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(blocks, f"id {id_type}, start bigint, windows int, anchor bigint, h1 bigint, h2 bigint")


def repeated_windows(strings: list[bytes], heads: np.ndarray, copies: np.ndarray, length: int):
    """(places, string, window, repeated, first of its class) in suffix order, for the first windows of each string.

    ``copies`` says how often each string occurs; a window of a string that occurs twice is repeated.
    """
    data, stops = b"".join(strings), np.cumsum([len(s) for s in strings])
    order = suffix_array(data, stops, heads, length)
    string = np.searchsorted(stops, order, "right")
    prefix = span_hashes(prefix_sums(np.frombuffer(data, np.uint8)), order, order + length)
    new = np.ones(order.size, bool)
    new[1:] = prefix[1:] != prefix[:-1]  # the common prefix with the neighbour is shorter than a window
    group = np.cumsum(new) - 1
    repeated = np.bincount(group, copies[string])[group] > 1
    return order, string, order - (stops - np.diff(stops, prepend=0))[string], repeated, new


def _cell(length: int):
    """Repeats of one cell: rows with ``stop`` are repeated windows [at, stop); rows with ``w1`` are window hashes."""

    def compare(table: pa.Table) -> pa.Table:
        strings = table.column("piece").to_pylist()
        copies, split = table.column("copies").to_numpy(), table.column("split").to_numpy()
        heads = table.column("windows").to_numpy().astype(np.int64)
        order, string, window, repeated, new = repeated_windows(strings, heads, copies, length)
        # Repeated windows as runs [at, stop) in each string.
        marked = np.sort((string[repeated] << 32) | window[repeated])
        cut = np.ones(marked.size, bool)
        cut[1:] = np.diff(marked) != 1
        a, b = marked[cut], marked[np.append(cut[1:], True)[: marked.size]] + 1
        # One row for each distinct window of a split anchor; only a window not yet known needs an answer.
        asked = split[string] & new
        data = np.frombuffer(b"".join(strings), np.uint8)
        sums = prefix_sums(data)
        at = order[asked]
        w1 = span_hashes(sums, at, at + length)
        w2 = mix(span_hashes(sums, at, at + length // 2) * np.uint64(3) + w1)
        rows = np.concatenate([a >> 32, string[asked]])
        count, more = a.size, at.size
        columns = {name: table.column(name).take(pa.array(rows)) for name in PIECE}
        columns["at"] = pa.array(np.concatenate([a & 0xFFFFFFFF, window[asked]]))
        columns["stop"] = pa.array(np.concatenate([b & 0xFFFFFFFF, np.zeros(more, np.int64)]), mask=np.arange(count + more) >= count)
        for name, value in (("w1", w1), ("w2", w2)):
            columns[name] = pa.array(np.concatenate([np.zeros(count, np.int64), value.view(np.int64)]), mask=np.arange(count + more) < count)
        columns["open"] = pa.array(np.concatenate([np.zeros(count, bool), ~repeated[asked]]))
        return pa.table(columns)

    return compare


def repeated_ranges(docs: DataFrame, text: str = "text", id_column: str = "doc_id", length: int = LENGTH,
                    cell_bytes: int = CELL_BYTES) -> DataFrame:
    """(id, ranges): byte ranges covered by a ``length``-byte string that also starts elsewhere.

    Ranges may overlap and are in no order.  Ids must be unique; rows without an id take no part.
    """
    slim = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    every = _pieces(slim, length).checkpoint()
    # Written first, so that the join deals from plain shuffles and Spark can split a frequent anchor.
    common = every.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    shared = every.join(common, "anchor").checkpoint()

    distinct = shared.groupBy(*PIECE).agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start", "windows")).alias("place"))
    load = distinct.groupBy("anchor").agg(F.sum(F.col("place.windows") + length - 1).alias("bytes"))
    load = load.withColumn("parts", F.ceil(F.col("bytes") / cell_bytes)).checkpoint()
    cells = 1 + int((load.where("parts = 1").agg(F.sum("bytes")).first()[0] or 0) // cell_bytes) * 2
    dealt = distinct.join(load, "anchor").select(
        *PIECE, "copies", "place", (F.col("parts") > 1).alias("split"),
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("anchor"), F.lit(cells))).otherwise(F.col("anchor")).alias("cell"),
        F.when(F.col("parts") == 1, F.lit(0).cast("long")).otherwise(F.pmod("h1", "parts")).alias("part"))
    wanted = dealt.groupBy(F.col("place.id").alias("of")).agg(F.collect_list(
        F.struct(*PIECE, "copies", "split", "cell", "part", "place.start", "place.windows")).alias("wanted"))
    # Each text is read once and gives all its pieces, so a long one is not copied for every piece.
    data = F.col("text").cast("binary")
    cut = slim.join(wanted, F.col("id") == F.col("of")).select(F.inline(F.transform("wanted", lambda w: F.struct(
        *[w[name].alias(name) for name in (*PIECE, "copies", "split", "cell", "part", "windows")],
        F.substring(data, (w["start"] + 1).cast("int"), w["windows"] + length - 1).alias("piece")))))
    kinds = "anchor bigint, h1 bigint, h2 bigint, at bigint, stop bigint, w1 bigint, w2 bigint, open boolean"
    found = cut.groupBy("cell", "part").applyInArrow(_cell(length), kinds).checkpoint()

    repeats = found.where("stop is not null").select(*PIECE, "at", "stop")
    if load.where("parts > 1").limit(1).count():
        hashes = found.where("w1 is not null")
        across = hashes.groupBy("w1", "w2").count().where("count > 1").select("w1", "w2")
        repeats = repeats.union(hashes.where("open").join(across, ["w1", "w2"]).select(*PIECE, "at", F.col("at") + 1))
    return (
        shared.join(repeats, PIECE)
        .groupBy("id").agg(F.collect_list(F.struct(
            (F.col("start") + F.col("at")).alias("start"), (F.col("start") + F.col("stop") + length - 1).alias("end"))).alias("ranges"))
    )


def kept_bytes(text: bytes, ranges: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text without the ranges, and how many separate runs are gone."""
    kept, seen, runs = [], 0, 0
    for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
        if start > seen or not runs:
            kept.append(text[seen:start])
            runs += 1
        seen = max(seen, end)
    return b"".join(kept) + text[seen:], runs


def remove_repeats(docs: DataFrame, text: str = "text", id_column: str = "doc_id", length: int = LENGTH,
                   cell_bytes: int = CELL_BYTES) -> DataFrame:
    """Per document: id, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs).

    Null texts count as empty.  All copies of a passage go, the first one too.  What is left may cut a
    UTF-8 character in two, hence bytes.
    """
    ranges = repeated_ranges(docs, text, id_column, length, cell_bytes).select(F.col("id").alias("of"), "ranges")
    slim = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    joined = slim.join(ranges, F.col("id") == F.col("of"), "left").select("id", "text", "ranges")

    def blocks(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                texts = rows.column("text").to_pylist()
                kept = [kept_bytes(*pair) for pair in zip(texts, rows.column("ranges").to_pylist(), strict=True)]
                sizes = np.array([len(t) for t in texts], np.int64)
                yield pa.record_batch([
                    rows.column(0), pa.array([k for k, _ in kept], pa.binary()), pa.array(sizes),
                    pa.array(sizes - [len(k) for k, _ in kept]), pa.array([n for _, n in kept], pa.int64()),
                ], [id_column, "kept", "n_bytes", "n_removed", "n_spans"])

    id_type = slim.schema[0].dataType.simpleString()
    return joined.mapInArrow(blocks, f"`{id_column}` {id_type}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def repeat_report(docs: DataFrame, text: str = "text", id_column: str = "doc_id", length: int = LENGTH,
                  cell_bytes: int = CELL_BYTES) -> DataFrame:
    """``remove_repeats`` with the SHA-256 of the remaining bytes in place of the bytes."""
    return remove_repeats(docs, text, id_column, length, cell_bytes).select(
        id_column, "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
