"""Fitted encoders: fit once on one frame, apply unchanged to any other.

What each encoder learns is small metadata (levels, per-column statistics)
gathered by one aggregation job; applying it is a single projection with no
shuffle, so scoring never refits anything on the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions.names import quote
from fincairn.operators import aggregation as A
from fincairn.operators.ordering import consecutive_row_number
from fincairn.sources.files import read_json, write_json


def factorize_codes(df: DataFrame, column: str, order_by: str, name: str | None = None) -> DataFrame:
    """0-based integer codes of ``column`` by first appearance along ``order_by``; missing is -1."""
    name = name or f"{column}_CODE"
    value = F.col(quote(column))
    first = df.where(value.isNotNull()).groupBy(value.alias("__level")).agg(F.min(quote(order_by)).alias("__first"))
    codes = consecutive_row_number(first, ["__first", "__level"], name="__code", start=0).select("__level", "__code")
    joined = df.join(codes, value == F.col("__level"), "left")
    return joined.withColumn(name, F.coalesce("__code", F.lit(-1).cast("bigint"))).drop("__level", "__code")


@dataclass
class OneHotVocabulary:
    """Levels per column, learnt from a training frame, with a 0/1 column per level and a missing column."""

    levels: dict[str, list[str]]
    include_nan: bool = True

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], include_nan: bool = True) -> OneHotVocabulary:
        return cls(A.distinct_levels(df, list(columns)), include_nan)

    def feature_names(self) -> list[str]:
        out = []
        for c, levels in self.levels.items():
            out += [A.level_name(c, lv) for lv in levels]
            if self.include_nan:
                out.append(A.level_name(c, None))
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the 0/1 columns; a value never seen in training gives all zeros."""
        exprs = []
        for c, levels in self.levels.items():
            for lv in list(levels) + ([None] if self.include_nan else []):
                exprs.append(F.expr(f"{A.indicator_sql(c, lv)} AS {quote(A.level_name(c, lv))}"))
        return df.select("*", *exprs)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, {"levels": self.levels, "include_nan": self.include_nan}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OneHotVocabulary:
        data = read_json(spark, path)
        return cls(data["levels"], data["include_nan"])


@dataclass
class MeanImputer:
    """Fill missing values with each column's mean (0 when the column has no usable mean)."""

    means: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MeanImputer:
        row = df.agg(*[F.expr(f"avg({quote(c)}) AS `m{i}`") for i, c in enumerate(columns)]).first()
        means = {}
        for i, c in enumerate(columns):
            m = row[f"m{i}"]
            means[c] = 0.0 if m is None or m != m else float(m)
        return cls(means)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(quote(c)), F.lit(m)) for c, m in self.means.items()})


@dataclass
class MinMaxScaling:
    """``(x - min) / (max - min)`` per column, 0 for a constant column; missing stays missing."""

    bounds: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxScaling:
        exprs = []
        for i, c in enumerate(columns):
            exprs += [F.expr(f"min({quote(c)}) AS `lo{i}`"), F.expr(f"max({quote(c)}) AS `hi{i}`")]
        row = df.agg(*exprs).first()
        return cls({c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)})

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (lo, hi) in self.bounds.items():
            x = F.col(quote(c)).cast("double")
            if lo is None or hi is None or hi == lo:
                out[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c] = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        return df.withColumns(out)
