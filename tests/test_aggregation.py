"""Grouping rules, medians, numbering and shares on small built rows with odd cases."""

from pyspark.sql import functions as F

from fincairn.operators import aggregation as A
from fincairn.operators.ordering import consecutive_row_number, cumulative_sum
from fincairn.plans import credit


def test_exact_median_interpolates_and_spreads(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", None), ("b", 4.0), (None, 7.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["rows"], r["median"]) for r in A.group_median(df, "g", "v").collect()}
    assert got == {"a": (4, 2.5), "b": (2, 4.0), "c": (1, None)}


def test_numbering_with_many_buckets_and_a_hot_key(spark):
    rows = [(1 if i % 3 else i, i % 7, float(i % 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, a int, b double")
    numbered = consecutive_row_number(df, ["k", "a", "b"], partitions=50)
    got = sorted((r["k"], r["a"], r["b"], r["row_number"]) for r in numbered.collect())
    assert [x[3] for x in got] == list(range(1, 3001))
    expected = sorted(rows)
    assert [x[:3] for x in got] == [tuple(e) for e in expected]


def test_running_sum_matches_brute_force(spark):
    rows = [(float(i % 13), i % 4) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, w int").groupBy("s").agg(F.sum("w").alias("w"))
    out = {r["s"]: r["c"] for r in cumulative_sum(df, ["s"], "w", "c", partitions=4).collect()}
    totals = {}
    for s, w in rows:
        totals[s] = totals.get(s, 0) + w
    running, expect = 0, {}
    for s in sorted(totals):
        running += totals[s]
        expect[s] = running
    assert out == expect


def test_segment_sum_rules(spark):
    rows = [(1, "Approved", None), (1, "Refused", 2.0), (2, "Refused", 1.0)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, NAME_CONTRACT_STATUS string, CNT_PAYMENT double")
    segs = [A.Segment("APPROVED", "NAME_CONTRACT_STATUS <=> 'Approved'")]
    got = {r[0]: r[1] for r in A.segment_agg(df, "SK_ID_CURR", [("CNT_PAYMENT", ["SUM"])], segs).collect()}
    assert got == {1: 0.0, 2: None}


def test_two_level_rollup_is_a_mean_of_means(spark):
    bureau = spark.createDataFrame([(10, 1), (11, 1)], "SK_ID_BUREAU long, SK_ID_CURR long")
    months = spark.createDataFrame([(10, 0, "1"), (11, 0, "0"), (11, -1, "0"), (11, -2, "0"), (99, 0, "1")],
                                   "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    out = credit.status_rollup_block(bureau, months, ["0", "1"]).collect()[0]
    assert out["STATUS_1_MEAN_MEAN"] == 0.5
    assert out["MONTHS_BALANCE_SIZE_SUM"] == 4


def test_shares_sum_to_one_with_missing_level(spark):
    rows = [(1, "x"), (1, None), (1, "y"), (2, "x")]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, c string")
    out = A.category_share(df, "SK_ID_CURR", "c").collect()
    for r in out:
        assert abs(sum(v for k, v in r.asDict().items() if k != "SK_ID_CURR") - 1.0) < 1e-12
