"""Small operators against values worked out by hand."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fincairn.functions import scalar as S
from fincairn.functions.timecalc import offset_time
from fincairn.modeling.classifiers import DenseNetWeights, dense_net_score
from fincairn.operators import aggregation as A
from fincairn.operators.encoding import MeanImputer, MinMaxScaling
from fincairn.operators.ordering import head_rows, unique_row_id
from fincairn.plans import store as ST
from fincairn.plans.feature_jobs import capped_tables


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(1, 2.0, 5.0), (2, None, 5.0), (3, 6.0, None), (4, None, None)], "k long, a double, b double")


def _by_key(df, *columns):
    return {r["k"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_sums_and_means_across_columns(rows):
    found = _by_key(rows.select("k", S.row_sum(["a", "b"]).alias("s"), S.row_mean(["a", "b"]).alias("m")), "s", "m")
    assert found == {1: (7.0, 3.5), 2: (5.0, 5.0), 3: (6.0, 6.0), 4: (0.0, None)}


def test_filling_and_scaling(rows):
    filled = MeanImputer.fit(rows, ["a", "b"]).transform(rows)
    assert _by_key(filled, "a", "b") == {1: (2.0, 5.0), 2: (4.0, 5.0), 3: (6.0, 5.0), 4: (4.0, 5.0)}
    scaled = MinMaxScaling.fit(rows, ["a", "b"]).transform(rows)
    assert _by_key(scaled, "a", "b") == {1: (0.0, 0.0), 2: (None, 0.0), 3: (1.0, None), 4: (None, None)}


def test_profile_counts_what_is_there(spark):
    table = spark.createDataFrame([(1, math.nan, "x"), (2, 1.0, None), (None, None, "y")], "i int, d double, s string")
    found = [tuple(r) for r in A.table_profile({"t": table}).collect()]
    assert found == [("t", "i", "int", 3, 2), ("t", "d", "double", 3, 1), ("t", "s", "string", 3, 2)]


def test_row_ids_and_first_rows(spark, rows):
    many = spark.range(500).repartition(7)
    assert unique_row_id(many).select("row_id").distinct().count() == 500
    assert [r["k"] for r in head_rows(rows, ["a", "k"], 3).collect()] == [2, 4, 1]
    assert _by_key(capped_tables({"t": rows}, 2)["t"], "a") == {1: (2.0,), 2: (None,)}


def test_event_times_step_from_a_clamped_month(spark):
    found = spark.range(3).select(offset_time("2026-04-30T00:00:00Z", -2, -10.0, F.col("id")).alias("t")).collect()
    assert sorted(r["t"] for r in found) == [datetime(2026, 2, 28) - timedelta(seconds=10 * n) for n in (2, 1, 0)]


def test_store_rows_are_numbered_and_stamped_by_split(spark):
    table = spark.createDataFrame([(30, 1, 0.5), (10, 0, 1.5), (20, None, 2.5)], "SK_ID_CURR long, TARGET int, `A b` double")
    stored, report = ST.offline_store_load(spark, table, "made_up_store", "2026-06-01T00:00:00Z")
    times = {r[ST.STORE_KEY]: (r[ST.EVENT_TIME], r[ST.CREATED]) for r in stored.collect()}
    now, april, later = datetime(2026, 6, 1), datetime(2026, 4, 1), datetime(2028, 6, 1)
    step = timedelta(seconds=10)
    assert times == {10: (april - step, now), 30: (april - 2 * step, now), 20: (later + step, now)}
    assert report.counts["train"][0] == 2 and report.counts["test"][0] == 1
    chosen = spark.sql(ST.entity_sql("made_up_store", "2026-06-01T00:00:00Z", "2026-06-01T00:00:00Z", after=True))
    assert [tuple(r) for r in chosen.collect()] == [(20, now)]


def test_values_that_do_not_fit_a_declared_type(spark):
    table = spark.createDataFrame([(1, 1e300, 2**40), (2, 0.1, 5), (None, None, None)], "k long, d double, n long")
    found = {r["column"]: (r["non_null"], r["unfit"]) for r in ST.conform_report(table).collect()}
    assert found == {"k": (2, 0), "d": (2, 1), "n": (2, 1)}


def test_dense_network_scores_by_its_formula(spark):
    weights = DenseNetWeights(
        [(np.array([[1.0, -2.0]]), np.array([0.5])), (np.array([[3.0]]), np.array([-1.0]))], [np.array([0.1]), np.array([0.2])],
        [None, (np.array([2.0]), np.array([0.3]), np.array([0.4]), np.array([0.999]))], np.array([1.5]), -0.25)
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "k long, x array<double>")
    expected = {}
    for k, first in ((1, 1.5), (2, -0.15)):
        second = 3 * first - 1
        second = second if second > 0 else 0.2 * second
        expected[k] = 1 / (1 + math.exp(-(1.5 * (2 * (second - 0.4) + 0.3) - 0.25)))
    found = _by_key(dense_net_score(table, weights, "k", "x", "p"), "p")
    assert {k: v[0] for k, v in found.items()} == pytest.approx(expected)
