"""Mixtures of small made-up sources: sizes, targets, copies, and what they come to."""

import collections
import random
import re

import pytest

from fincairn.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WEIGHTS, MOST = (5, 2, 1), 3


@pytest.fixture(scope="module")
def rows():
    """Invented rows of five sources, one of them hot, with equal, empty and very long ones and without ids."""
    rng = random.Random(3)
    text = lambda n: " \n".join("wörd" for _ in range(n))
    rows = [(k, text(rng.choice([1, 3, 10, 40, 90])), rng.choice(["a", "a", "a", "a", "b", "é", None])) for k in range(1500)]
    rows += [(k, text(20), "tiny") for k in range(2000, 2003)] + [(3000, text(9000), "b")]
    rows += [(7000, text(30), "b")] * 40 + [(None, text(12), "b")] * 25 + [(None, None, None), (8000, "", "void"), (8001, " \t\r\n", "void")]
    return rows


def shared_out(sizes):
    """Targets by sharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[n % len(WEIGHTS)] for n, s in enumerate(order)}
    target, excess, full = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set()
    while excess > 1e-9 and len(full) < len(order):
        total = sum(weight[s] for s in order if s not in full)
        for s in order:
            if s not in full:
                target[s] += excess * weight[s] / total
        excess = 0.0
        for s in order:
            if target[s] >= MOST * sizes[s]:
                excess += target[s] - MOST * sizes[s]
                target[s] = MOST * sizes[s]
                full.add(s)
    return target


def test_mixture(spark, rows):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, size int")
    found = mixing.mixture_report(docs.repartition(3)).collect()
    count = lambda text: len(WORD.findall(text or ""))
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += count(text)
    assert collections.Counter((r.doc_id, r.size) for r in found) == collections.Counter((k, count(t)) for k, t, _ in rows)
    assert all(r.taken % max(r.size, 1) == 0 and r.taken <= MOST * r.size for r in found)
    expected = shared_out(sizes)
    targets = {(r.source_size, round(r.target, 6)) for r in found}
    assert targets == {(sizes[s], round(t, 6)) for s, t in expected.items()}
    taken = collections.Counter()
    for r in found:
        taken[r.source_size] += r.taken
    for source, target in expected.items():
        assert abs(taken[sizes[source]] - target) <= 90
    again = mixing.mixture_report(docs.orderBy("size", "text").repartition(7)).collect()
    assert collections.Counter(again) == collections.Counter(found)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    words = collections.Counter()
    for row in mixed.collect():
        words[sizes[row.source]] += count(row.text)
    assert words == taken - collections.Counter({0: taken[0]})


def test_every_document_is_taken_as_often_as_planned_on_average(spark):
    """Over many sources of the same documents, each document's share of copies is near the source's rate."""
    sizes = [1, 2, 3, 5, 8, 13, 40]
    entries = [(f"s{n:04}", (n, k, size), float(size), 0.3, 7) for n in range(1500) for k, size in enumerate(sizes)]
    frame = spark.createDataFrame(entries, "source string, entry struct<n:int,k:int,size:int>, words double, p double, count long")
    found = mixing._rounded(frame, 7).collect()
    taken = collections.Counter(r.entry.k for r in found if r.more)
    assert len(found) == len(entries)
    assert all(abs(taken[k] / 1500 - 0.3) < 0.05 for k in range(len(sizes)))


def test_an_empty_table_gives_an_empty_mixture(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixture_report(docs).count() == 0 and mixing.mix_sources(docs).count() == 0
