"""Point-in-time join rules, on small rows built here and against a brute-force version."""

import random
from datetime import datetime, timedelta, timezone

from fincairn.operators.asof import latest_per_key, point_in_time_join

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
FEAT = "k long, ts timestamp, created timestamp, v double"
ENT = "k long, t timestamp, label int"


def _join(spark, feats, ents, ttl=timedelta(days=2), bucket=timedelta(hours=6)):
    f = spark.createDataFrame(feats, FEAT)
    e = spark.createDataFrame(ents, ENT)
    out = point_in_time_join(e, f, key="k", entity_time="t", feature_time="ts", feature_cols=["v"],
                             created="created", ttl=ttl, bucket=bucket, feature_key="k")
    return sorted([(r["k"], r["t"], r["label"], r["v"]) for r in out.collect()], key=str)


def test_edges_ties_and_missing(spark):
    t = T0 + timedelta(days=5)
    feats = [
        (1, t, T0, 1.0),                       # exactly at t: matches
        (2, t - timedelta(days=2), T0, 2.0),    # exactly at t - ttl: matches
        (3, t + timedelta(seconds=1), T0, 3.0),  # after t: never
        (4, t - timedelta(days=2, seconds=1), T0, 4.0),  # older than ttl
        (5, t - timedelta(hours=1), T0, 5.0),
        (5, t - timedelta(hours=1), T0 + timedelta(hours=1), 6.0),  # same time, later created wins
        (5, t - timedelta(hours=1), None, 7.0),
        (6, t - timedelta(hours=3), T0, 8.0),
        (6, t - timedelta(hours=2), T0, None),  # newest row has a missing value: stays missing
        (7, t - timedelta(days=1, hours=20), T0, 9.0),  # several buckets back: carried in
    ]
    ents = [(k, t, k) for k in range(1, 8)] + [(1, t, 99), (None, t, 0), (42, t, 1)]
    got = {(k, lab): v for k, _, lab, v in _join(spark, feats, ents)}
    assert got[(1, 1)] == 1.0 and got[(1, 99)] == 1.0
    assert got[(2, 2)] == 2.0
    assert got[(3, 3)] is None and got[(4, 4)] is None
    assert got[(5, 5)] == 6.0
    assert got[(6, 6)] is None
    assert got[(7, 7)] == 9.0
    assert got[(None, 0)] is None and got[(42, 1)] is None


def _brute(feats, ents, ttl):
    out = []
    for k, t, lab in ents:
        best = None
        for fk, ts, cr, v in feats:
            if k is None or fk != k or ts > t or ts < t - ttl:
                continue
            rank = (ts, cr is not None, cr or T0)
            if best is None or rank > best[0]:
                best = (rank, v)
        out.append((k, t.replace(tzinfo=None), lab, None if best is None else best[1]))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    feats = []
    for _ in range(400):
        k = rng.choice([1, 1, 1, 2, 3, None])
        ts = T0 + timedelta(hours=rng.randint(0, 200))
        cr = None if rng.random() < 0.1 else ts + timedelta(hours=rng.randint(0, 3))
        feats.append((k, ts, cr, float(rng.randint(0, 5000))))
    # distinct values per (key, time, created) so ties cannot change the answer
    seen, uniq = set(), []
    for f in feats:
        if (f[0], f[1], f[2]) not in seen and f[0] is not None:
            seen.add((f[0], f[1], f[2]))
            uniq.append(f)
    ents = [(rng.choice([1, 2, 3, 4, None]), T0 + timedelta(hours=rng.randint(0, 220), minutes=rng.randint(0, 59)), i)
            for i in range(150)]
    ttl = timedelta(hours=30)
    assert _join(spark, uniq, ents, ttl=ttl, bucket=timedelta(hours=5)) == _brute(uniq, ents, ttl)


def test_one_shared_time_agrees_with_brute_force(spark):
    rng = random.Random(4)
    t = T0 + timedelta(hours=90)
    feats = [(k, T0 + timedelta(hours=h), T0 + timedelta(hours=c), float(h * 10 + c))
             for k in (1, 2, 3) for h in rng.sample(range(200), 60) for c in (0, 1)]
    ents = [(rng.choice([1, 1, 1, 2, 4, None]), t, i) for i in range(60)]
    f, e = spark.createDataFrame(feats, FEAT), spark.createDataFrame(ents, ENT)
    for ttl in (timedelta(hours=2), timedelta(days=9)):
        out = point_in_time_join(e, f, "k", "t", "ts", ["v"], "created", ttl, as_of=t, matched_time="seen")
        assert sorted([(r["k"], r["t"], r["label"], r["v"]) for r in out.collect()], key=str) == _brute(feats, ents, ttl)
        assert out.where("(seen IS NULL) <> (v IS NULL)").count() == 0
        assert _join(spark, feats, ents, ttl) == _brute(feats, ents, ttl)


def test_rows_written_later_are_unknown(spark):
    rng = random.Random(9)
    feats = [(k, T0 + timedelta(hours=h), c and T0 + timedelta(hours=h + c - 1), float(k * 1000 + h))
             for k in (1, 2) for h in rng.sample(range(200), 90) for c in [rng.choice([None, 1, 2, 30, 90])]]
    ents = [(rng.choice([1, 2]), T0 + timedelta(hours=rng.randint(0, 230)), i) for i in range(80)] + [(None, T0, 80)]
    ttl, f = timedelta(hours=25), spark.createDataFrame(feats, FEAT)
    expected = sorted([row for e in ents for row in _brute([x for x in feats if x[2] is None or x[2] <= e[1]], [e], ttl)], key=str)
    found = point_in_time_join(spark.createDataFrame(ents, ENT), f, "k", "t", "ts", ["v"], "created", ttl, as_known=True)
    assert sorted([(r["k"], r["t"], r["label"], r["v"]) for r in found.collect()], key=str) == expected
    at = T0 + timedelta(hours=100)
    same = [(k, at, i) for i, k in enumerate((1, 2, 3))]
    found = point_in_time_join(spark.createDataFrame(same, ENT), f, "k", "t", "ts", ["v"], "created", ttl, as_of=at, as_known=True)
    assert sorted([(r["k"], r["t"], r["label"], r["v"]) for r in found.collect()], key=str) == _brute(
        [x for x in feats if x[2] is None or x[2] <= at], same, ttl)


def test_latest_per_key_keeps_the_row_whole(spark):
    rows = [(1, T0, T0, 1.0), (1, T0 + timedelta(hours=1), None, None), (2, T0, None, 2.0), (2, T0, T0, 3.0), (None, T0, T0, 9.0)]
    df = spark.createDataFrame(rows, FEAT)
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", "ts", "created").collect()}
    assert got == {1: None, 2: 3.0}
