"""Drift, redundant features, feature history and table checks on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fincairn.functions.names import columns_by_parts
from fincairn.operators.reshape import to_long
from fincairn.operators.states import group_states, merge_states
from fincairn.plans import credit
from fincairn.plans import store as ST
from fincairn.plans.feature_jobs import monthly_feature_backfill, pos_cash_features
from fincairn.plans.validation import validate_tables
from fincairn.session import fresh_path
from fincairn.sources.files import read_raw
from fincairn.sources.schemas import CREDIT_TABLES, schema


def _stability(expected, actual):
    """Plain version of the index: sort, cut at the tenths, compare shares."""
    known = sorted(v for v in expected if v is not None)
    cuts = sorted({known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)}) if known else []

    def shares(values):
        bins = [-1 if v is None else sum(c < v for c in cuts) for v in values]
        return {b: bins.count(b) / len(bins) for b in bins}

    e, a = shares(expected), shares(actual)
    pairs = [(max(e.get(b, 0), 1e-4), max(a.get(b, 0), 1e-4)) for b in e.keys() | a.keys()]
    return sum((y - x) * math.log(y / x) for x, y in pairs)


def _values(df, *keys):
    return {tuple(r[k] for k in keys): r["value"] for r in df.collect()}


def test_feature_history(spark, tmp_path):
    folder, history = str(tmp_path), fresh_path(spark, "history")
    pos = [(1, 7, m, 12.0, 3.0, "Active", -m, 0) for m in range(-3, 1)] + [(2, 8, -1, None, None, None, 5, 0)]
    spark.createDataFrame(pos, schema("pos_cash_balance")).write.parquet(f"{folder}/pos_cash_balance.parquet")
    spark.createDataFrame([], schema("credit_card_balance")).write.parquet(f"{folder}/credit_card_balance.parquet")
    got = _values(monthly_feature_backfill(spark, folder, months=(0, -2, -4), history=history), "SK_ID_CURR", "event_timestamp", "feature")
    times = sorted({t for _, t, _ in got})
    assert [(t.year, t.month) for t in times] == [(2026, 4), (2026, 6)]  # nothing was known four months back
    assert {k for k, t, _ in got if t == times[0]} == {7}
    assert got[(7, times[0], "POS_COUNT")] == 2 and got[(7, times[0], "POS_MONTHS_BALANCE_MAX")] == 0
    assert {(k, f): v for (k, t, f), v in got.items() if t == times[1]} == _values(pos_cash_features(spark, folder), "SK_ID_CURR", "feature")
    again = _values(monthly_feature_backfill(spark, folder, months=(-2,), history=history), "SK_ID_CURR", "event_timestamp", "feature")
    assert again == got  # the other months stay


def test_feature_history_equals_features_of_the_rows_known_then(spark, data_dir, tmp_path):
    folder, months = f"{data_dir}/sf0.001", (0, -1, -5)
    got = _values(monthly_feature_backfill(spark, folder, months=months), "SK_ID_CURR", "event_timestamp", "feature")
    tables = {name: read_raw(spark, folder, name) for name in ("pos_cash_balance", "credit_card_balance")}
    levels, expected = credit.fit_vocabulary(tables), {}
    for back, time in zip(months, sorted({t for _, t, _ in got}, reverse=True), strict=True):
        then = {n: t.where(F.col("MONTHS_BALANCE") <= back).withColumn("MONTHS_BALANCE", F.col("MONTHS_BALANCE") - back) for n, t in tables.items()}
        for block in (credit.pos_cash_block(then["pos_cash_balance"], levels), credit.credit_card_block(then["credit_card_balance"], levels)):
            expected |= {(k, time, f): v for (k, f), v in _values(to_long(block, ["SK_ID_CURR"]), "SK_ID_CURR", "feature").items()}
    assert got.keys() == expected.keys()
    wrong = {k: (v, expected[k]) for k, v in got.items() if v != pytest.approx(expected[k], rel=1e-9, abs=1e-12)}
    assert not wrong


def test_merged_variance_keeps_its_digits(spark):
    rows = spark.createDataFrame([(n % 3, 1e9 + n % 2 if n else None) for n in range(13)], "part long, v double")
    merged = merge_states(group_states(rows, ["part"], ["v"]).withColumn("all", F.lit(1)), ["all"], [("v", ["VAR", "MEAN", "SUM", "MAX", "SIZE"])]).first()
    assert merged["v_VAR"] == pytest.approx(3 / 11) and merged["v_MEAN"] == 1e9 + 0.5
    assert (merged["v_SUM"], merged["v_MAX"], merged["v_SIZE"], merged["COUNT"]) == (12e9 + 6, 1e9 + 1, 13, 13)


def test_checked_tables_add_up(spark, data_dir):
    folder, out = f"{data_dir}/sf0.001", fresh_path(spark, "checked")
    report = {(r["table"], r["check"]): r for r in validate_tables(spark, folder, out).collect()}
    for table in CREDIT_TABLES:
        parts = spark.read.parquet(f"{out}/{table}")
        total = parts.agg(F.sum("copies")).first()[0]
        assert total == report[(table, "repeat")]["rows"] == read_raw(spark, folder, table).count()
        assert parts.where("passed and (copies > 1 or size(failed) > 0)").count() == 0


def test_views_need_their_key_columns(spark):
    stats = spark.createDataFrame([], "driver long, zone long, event_timestamp timestamp, created timestamp, v double")
    view = ST.FeatureView("zones", ST.Entity("driver_in_zone", ("driver", "zone")), ST.Source(frame=stats), ("v",))
    with pytest.raises(ValueError, match="zone"):
        ST.historical_features(spark, stats.select("driver", "event_timestamp"), [view])


def test_columns_by_parts():
    names = ["FLAG_EMAIL", "FLAG_DOCUMENT_2", "flag_x", "XFLAGS", "A_FLAG_B"]
    assert columns_by_parts(names, ["FLAG_"], ["FLAG_DOC", "_FLAG_"]) == ["FLAG_EMAIL"]
    assert columns_by_parts(names, ["none"]) == []
