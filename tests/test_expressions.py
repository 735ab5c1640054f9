"""Scalar rules on small rows built here, including missing and zero values."""

import math

from pyspark.sql import functions as F

from fincairn.functions import scalar as S
from fincairn.functions.names import normalize_name, normalize_names


def test_ratio_ieee_at_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(S.ratio("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] is None and got[4] == 1.5


def test_positive_part_and_clip(spark):
    df = spark.createDataFrame([(3.0,), (-3.0,), (None,)], "x double")
    assert [r[0] for r in df.select(S.positive_part("x")).collect()] == [3.0, 0.0, 0.0]
    assert [r[0] for r in df.select(S.clip("x", 0.0, 1.0)).collect()] == [1.0, 0.0, None]


def test_row_kurtosis_cases(spark):
    cols = [f"c{i}" for i in range(20)]
    one = [1] + [0] * 19
    zeros = [0] * 20
    three = [1, 2, 5] + [None] * 17
    df = spark.createDataFrame([one, zeros, three], ", ".join(f"{c} int" for c in cols))
    out = S.with_row_moments(df, cols, "__m_").select(S.kurtosis_from_moments("__m_")).collect()
    assert abs(out[0][0] - 20.0) < 1e-9
    assert out[1][0] == 0.0
    assert out[2][0] is None


def test_row_std_needs_two_values(spark):
    df = spark.createDataFrame([(1.0, None, None), (1.0, 3.0, None)], "a double, b double, c double")
    out = S.with_row_moments(df, ["a", "b", "c"], "__s_", fourth=False).select(S.std_from_moments("__s_")).collect()
    assert out[0][0] is None and abs(out[1][0] - math.sqrt(2.0)) < 1e-12


def test_name_rule():
    assert normalize_name("A (b-c)_MEAN") == "a_b_c__mean"
    assert normalize_name("Café") == "cafe"
    try:
        normalize_names(["A B", "a_b"])
    except ValueError:
        pass
    else:
        raise AssertionError("colliding names must fail")


def test_sentinel_to_null(spark):
    df = spark.createDataFrame([(365243,), (-5,)], "d int")
    assert [r[0] for r in df.select(S.sentinel_to_null("d")).collect()] == [None, -5]
