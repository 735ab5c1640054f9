"""Approximate nearest neighbours by learned partitions.

On a bounded sample of the vectors the exact neighbour graph is built and cut into balanced parts, so
that few neighbours are separated.  A small classifier learns a vector's part.  It then deals every row
to its most probable part, and sends every query to the few parts that are most probable for it, where all
candidates are compared exactly.  How many parts a query visits follows from the recall on the sample; where
they hold too few rows, it visits more.

Large parts are split into blocks, so no task compares more than ``block_rows`` candidates at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fincairn.llm.sampling import bounded_sample

SAMPLE_ROWS = 4_000
PART_ROWS = 1_000
MOST_PARTS = 64
RECALL = 0.97
BLOCK_ROWS = 8_000


def nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each unit vector."""
    k = min(k, len(vectors) - 1)
    found = []
    for start in range(0, len(vectors), 1000):
        scores = vectors[start : start + 1000] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.zeros((len(scores), 0), int))
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, seed: int = 7) -> np.ndarray:
    """Cut a neighbour graph into parts of equal size, by halving it along its slowest-mixing direction."""
    random = np.random.default_rng(seed)
    label = np.zeros(len(graph), np.int64)
    work = [(np.arange(len(graph)), 0, parts)]
    while work:
        rows, first, count = work.pop()
        label[rows] = first
        if count == 1 or rows.size < 2:
            continue
        place = np.full(len(graph), -1)
        place[rows] = np.arange(rows.size)
        a = np.repeat(np.arange(rows.size), graph.shape[1])
        b = place[graph[rows]].reshape(-1)
        a, b = a[b >= 0], b[b >= 0]
        degree = np.bincount(a, minlength=rows.size) + np.bincount(b, minlength=rows.size) + 1
        value = random.standard_normal(rows.size)
        for _ in range(60):
            value -= (value @ degree) / degree.sum()
            spread = value + np.bincount(a, value[b], rows.size) + np.bincount(b, value[a], rows.size)
            value = 0.5 * value + 0.5 * spread / degree
            value /= np.abs(value).max() or 1
        left = count // 2
        order = np.argsort(value, kind="stable")
        cut = rows.size * left // count
        work += [(rows[order[:cut]], first, left), (rows[order[cut:]], first + left, count - left)]
    return label


def fit_router(vectors: np.ndarray, graph: np.ndarray, label: np.ndarray, parts: int) -> np.ndarray:
    """A linear classifier (weights with a last row of offsets) for the parts that a vector's neighbours lie in."""
    inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
    aims = np.zeros((len(vectors), parts))
    np.add.at(aims, (np.arange(len(vectors))[:, None], label[np.hstack([graph, np.arange(len(vectors))[:, None]])]), 1)
    aims /= aims.sum(axis=1, keepdims=True)
    weights, pace = np.zeros((inputs.shape[1], parts)), np.full((inputs.shape[1], parts), 1e-6)
    for _ in range(200):
        up = inputs.T @ (aims - _softmax(inputs @ weights)) / len(inputs)
        pace += up**2
        weights += up / np.sqrt(pace)
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _unit(column: pa.Array) -> np.ndarray:
    vectors = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    # Scaled by the largest part first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows (with ``id``) whose vector is finite, not zero, without nulls and of the usual length."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("id").isNotNull() & good & F.exists(vector, lambda x: x != 0))
    length = rows.agg(F.mode(F.size(vector))).first()[0]
    return rows.where(F.size(vector) == (length or 0))


def _compare(k: int):
    """The ``k`` nearest candidates of every query in one cell, ties to the smaller id."""

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, asks = np.asarray(table.column("id")), np.asarray(table.column("asks"))
        vectors = _unit(table.column("vector").combine_chunks())
        order = np.argsort(ids, kind="stable")
        rows, queries = order[~asks[order]], np.flatnonzero(asks)
        # Of equal vectors only the first k + 1 ids can ever be an answer.
        _, alike = np.unique(vectors[rows], axis=0, return_inverse=True)
        grouped = np.argsort(alike, kind="stable")
        sizes = np.bincount(alike)
        rank = np.arange(rows.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows = rows[np.sort(grouped[rank <= k])]
        found = []
        for start in range(0, queries.size if rows.size else 0, 500):
            own = queries[start : start + 500]
            scores = vectors[own] @ vectors[rows].T
            scores[ids[own][:, None] == ids[rows][None, :]] = -np.inf
            take = min(k, rows.size)
            least = np.partition(scores, rows.size - take, axis=1)[:, rows.size - take]
            a, b = np.nonzero((scores >= least[:, None] - 1e-12) & (scores > -np.inf))
            exact = (vectors[own[a]] * vectors[rows[b]]).sum(axis=1)  # equal vectors get equal scores here
            best = np.lexsort((ids[rows[b]], -exact, a))
            a, b, exact = a[best], b[best], exact[best]
            keep = np.arange(a.size) - np.searchsorted(a, a) < k
            found.append((ids[own[a[keep]]], ids[rows[b[keep]]], exact[keep]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(["query_id", "found", "score"], columns, strict=True)))

    return search


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vector: str = "embedding", id_column: str = "vec_id",
    sample_rows: int = SAMPLE_ROWS, part_rows: int = PART_ROWS, recall: float = RECALL, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Per query its ``k`` nearest found rows: ``query_id``, ``rank`` from 1, the id and ``score`` (cosine).

    ``queries`` has the same columns as ``vectors``; a row is never its own neighbour.  Ids are whole
    numbers.  Vectors that are null, zero, of an unusual length or hold null or non-finite parts take no
    part.  The partitions are learned on at most ``sample_rows`` rows, chosen by a hash of the id; every
    row is indexed.
    """
    spark = vectors.sparkSession
    slim = lambda rows: rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = usable(slim(vectors), "vector")
    total = rows.count()
    sample = bounded_sample(rows, "id", sample_rows).select("vector").toArrow().column(0).combine_chunks()
    parts = int(np.clip(total // part_rows, 1, MOST_PARTS))
    if parts > 1:
        unit = _unit(sample)
        graph = nearest(unit, 10)
        weights = fit_router(unit, graph, balanced_parts(graph, parts), parts)
        likely = np.argsort(-(np.hstack([unit, np.ones((len(unit), 1))]) @ weights), axis=1)
        place = np.empty_like(likely)  # at which visit a query comes to each part
        np.put_along_axis(place, likely, np.arange(parts)[None, :], axis=1)
        visit = np.take_along_axis(place, likely[:, 0][nearest(unit, k)], axis=1)
        visits = next(n for n in range(1, parts + 1) if (visit < n).mean() >= recall)
    else:
        weights, visits = None, 1
    shared = spark.sparkContext.broadcast(weights)

    def routed(count, held=None):
        """Adds the ``count`` most probable parts, and further ones until they hold (``held``: rows by part) ``k`` other rows."""

        def blocks(batches):
            for batch in batches:
                if shared.value is not None:
                    inputs = np.hstack([_unit(batch.column("vector")), np.ones((len(batch), 1))]) if len(batch) else np.zeros((0, len(shared.value)))
                    to = np.argsort(-(inputs @ shared.value), axis=1, kind="stable")
                    short = 0 if held is None else (np.cumsum(held[to], axis=1) <= k).sum(axis=1)
                    to = [row[:n] for row, n in zip(to, np.broadcast_to(np.maximum(count, short + 1), len(to)), strict=True)]
                else:
                    to = np.zeros((len(batch), 1), np.int64)
                yield batch.append_column("parts", pa.array(list(to), pa.list_(pa.int64())))

        return blocks

    schema = "id bigint, vector array<double>, parts array<bigint>"
    stored = rows.mapInArrow(routed(1), schema).select("id", "vector", F.col("parts")[0].alias("part")).checkpoint()
    sizes = {part: n for part, n in stored.groupBy("part").count().collect()}  # at most MOST_PARTS rows
    split = F.create_map(*[F.lit(x) for part, n in sizes.items() for x in (part, -(-n // block_rows))]) if sizes else None
    if split is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, `{id_column}` bigint, score double")
    held = np.array([sizes.get(part, 0) for part in range(parts)])
    asked = usable(slim(queries), "vector").mapInArrow(routed(visits, held), schema)
    asked = asked.select("id", "vector", F.explode("parts").alias("part"))
    asked = asked.select("id", "vector", "part", F.explode(F.sequence(F.lit(0), F.coalesce(split[F.col("part")], F.lit(1)) - 1)).alias("block"), F.lit(True).alias("asks"))
    dealt = stored.select("id", "vector", "part", F.pmod(F.xxhash64("id"), split[F.col("part")]).cast("int").alias("block"), F.lit(False).alias("asks"))
    found = dealt.unionByName(asked.withColumn("block", F.col("block").cast("int"))).groupBy("part", "block").applyInArrow(
        _compare(k), "query_id bigint, found bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found").alias(id_column), "score")
