"""Repaired conversations against a search over all sequences of edits, on small made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from fincairn.llm import dialogue

SOUND, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def cheapest(turns):
    """(cost, audit, lines) by uniform-cost search over edits, cheapest and alphabetically first."""
    seen, faults = set(), []
    for _, role, text in turns:
        core = text.strip(dialogue.SPACE)
        faults.append("b" if not core else "d" if (role, text) in seen else "t" if core[-1] not in ".!?" else "-")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return faults, cost, audit, "\n".join(lines)
        if (at, roles[-1:]) in done or not BEGUN.fullmatch(roles):
            continue
        done.add((at, roles[-1:]))
        for name in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + name[0], (*lines, name + ":")))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, lines))
            if faults[at] in "t-":
                _, role, text = turns[at]
                paid = cost + 5 * (faults[at] == "t")
                heapq.heappush(heap, (paid, audit + "K", at + 1, roles + role[:1], (*lines, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    heapq.heappush(heap, (paid + 1, audit + "R", at + 1, roles + name[0], (*lines, f"{name}:{text}")))


@pytest.fixture(scope="module")
def talks():
    """Invented conversations with random roles, among them some long, empty, cut-off and repeated turns."""
    rng = random.Random(8)
    talks = {}
    for talk in range(60):
        texts = [f"Say {n}." for n in range(9)] + ["Cut off", "", " \t", None, "Why?", "ż!" * 50]
        roles = ["user", "assistant"] * 5 + ["system", None, "tool"]
        size = rng.choice([1, 2, 3, 5, 8, 40])
        alternate = rng.random() < 0.5
        talks[talk] = [(rng.choice([n, n, n, n + 1, None]), ("user", "assistant")[n % 2] if alternate and rng.random() < 0.9 else rng.choice(roles),
                        f"Turn {n}." if size > 8 and rng.random() < 0.8 else rng.choice(texts)) for n in range(size)]
    return talks


def test_repairs_are_the_cheapest(spark, talks):
    rows = [(talk, *turn, 0) for talk, turns in talks.items() for turn in turns] + [(None, 1, "user", "No conversation.", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int").repartition(3)
    known = spark.createDataFrame([(0,), (99,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in dialogue.repair_report(turns, known).collect()}
    assert found.keys() == talks.keys() | {99}
    kept = {}
    for row in sorted(dialogue.repair_conversations(turns).collect(), key=lambda r: r.position):
        kept.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for talk, given in talks.items():
        given = sorted([(t, " " if r is None else r, " " if x is None else x) for t, r, x in given], key=lambda v: (v[0] is not None, v[0] or 0, *v[1:]))
        faults, cost, audit, text = cheapest(given)
        numbers = {t for t, *_ in given if t is not None}
        row = found[talk]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, "bdt"))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(given, given[1:]))
        assert "\n".join(kept.get(talk, [])) == text
    assert tuple(found[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert dialogue.repair_report(turns.where("false")).count() == 0
