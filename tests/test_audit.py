"""The audit of retrieved rows: right ones pass, and each kind of wrong one is found, on made-up versions."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fincairn.plans import store as ST
from fincairn.plans.audit import audit_retrieval

TIMES = {"matched_time": "seen", "matched_created": "made"}


def day(n, hour=0):
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(days=n, hours=hour)


@pytest.fixture(scope="module")
def view(spark):
    rows = [(1, day(0), day(0), 1.0), (1, day(2), day(2), 2.0), (1, day(2), day(3), 3.0), (1, day(2), day(3), 3.0), (1, day(9), None, None), (2, day(1), None, 5.0)]
    stats = spark.createDataFrame(rows, f"id long, {ST.EVENT_TIME} timestamp, created timestamp, rate double")
    return ST.FeatureView("rates", ST.Entity("one", ("id",)), ST.Source(frame=stats), ("rate",), timedelta(days=3))


def test_right_rows_are_lawful(spark, view):
    asked = [(1, day(0)), (1, day(3)), (1, day(3)), (1, day(5)), (1, day(6)), (1, day(9)), (2, day(0)), (2, day(4)), (3, day(4)), (None, day(4))]
    entities = spark.createDataFrame(asked, f"id long, {ST.EVENT_TIME} timestamp")
    found = audit_retrieval(ST.historical_features(spark, entities, [view], **TIMES), view, **TIMES).collect()
    assert len(found) == len(asked) and all(r.lawful and r.newer == 0 for r in found)
    assert sum(r.matched_event_timestamp is None for r in found) == 4


def test_wrong_rows_are_found(spark, view):
    rows = [
        (1, day(3), day(2), day(2), 2.0),  # a later creation of the same time exists
        (1, day(3), day(0), day(0), 1.0),  # two later versions
        (1, day(3), None, None, None),  # nothing found, though three versions are in the window
        (1, day(3), day(2), day(3), 9.0),  # the right version with other values
        (1, day(3), day(9), None, None),  # a version from the future
        (1, day(8), day(2), day(3), 3.0),  # too old
        (2, day(3), day(2), day(3), 3.0),  # another key's version
    ]
    wrong = spark.createDataFrame(rows, f"id long, {ST.EVENT_TIME} timestamp, seen timestamp, made timestamp, rate double")
    found = audit_retrieval(wrong.coalesce(1), view, **TIMES).orderBy(F.monotonically_increasing_id()).collect()
    assert not any(r.lawful for r in found)
    newer = {(r.entity_key, r.as_of, r.matched_event_timestamp, r.matched_created): r.newer for r in found}
    assert sorted(newer.values()) == [0, 0, 0, 0, 1, 2, 3]
