"""A compacted history holds exactly the rows that retrieval can return, by trying every moment."""

import random
from datetime import datetime, timedelta, timezone

from fincairn.operators.history import retrievable_rows
from fincairn.sources.files import drop_earlier_versions, save_table

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = "k long, ts timestamp, created timestamp, v double, w long"
HOUR, TICK = timedelta(hours=1), timedelta(microseconds=1)


def _returned(rows, key, t, ttl, as_known):
    seen = [r for r in rows if r[0] == key and r[1] is not None and t - ttl <= r[1] <= t and not (as_known and r[2] and r[2] > t)]
    return max(seen, key=lambda r: [(x is not None, x or 0) if not isinstance(x, datetime) else (True, x.timestamp()) for x in r[1:]], default=None)


def test_kept_rows_are_those_that_some_moment_returns(spark):
    rng = random.Random(12)
    rows = []
    for _ in range(260):
        ts = T0 + HOUR * rng.randint(0, 90)
        created = rng.choice([None, ts, ts + HOUR * rng.randint(0, 5), ts + HOUR * rng.randint(0, 60)])
        rows.append((rng.choice([1, 1, 1, 2, 3]), ts, created, rng.choice([None, 0.5, 1.0]), rng.choice([None, 1, 2])))
    rows += rows[:20] + [(None, T0, T0, 1.0, 1), (4, None, T0, 1.0, 1), (5, T0, None, None, None)]
    start, ttl = T0 + HOUR * 30, HOUR * 20
    moments = {start} | {m for _, ts, cr, *_ in rows for x in (ts, cr) if x for m in (x, x + ttl, x + ttl + TICK, x - TICK)}
    expected = {_returned(rows, k, t, ttl, known) for k in range(1, 6) for t in moments if t >= start for known in (False, True)} - {None}

    history = spark.createDataFrame(rows, SCHEMA)
    kept = retrievable_rows(history, "k", "ts", "created", ["v", "w"], start, ttl)
    plain = lambda row: tuple(x.replace(tzinfo=None) if isinstance(x, datetime) else x for x in row)
    found = [tuple(r) for r in kept.collect()]
    assert len(found) == len(set(found)) < len(set(rows))
    assert set(map(plain, found)) == set(map(plain, expected))
    again = retrievable_rows(kept, "k", "ts", "created", ["v", "w"], start, ttl)
    assert sorted(map(str, again.collect())) == sorted(map(str, kept.collect()))
    assert retrievable_rows(history.where("false"), "k", "ts", "created", ["v", "w"], start, ttl).count() == 0


def test_earlier_versions_are_dropped(spark):
    for n in (3, 2):
        save_table(spark.range(n), "made_up_history")
    assert drop_earlier_versions(spark, "made_up_history") == 1
    assert spark.table("made_up_history").count() == 2
    assert drop_earlier_versions(spark, "made_up_history") == 0 == drop_earlier_versions(spark, "never_written")
