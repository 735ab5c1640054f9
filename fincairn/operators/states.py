"""Group statistics from mergeable states, for many overlapping groups of the same rows.

A state holds, for each column of a part of a group, the number, sum and greatest of its values and the sum of
their squared deviations from the part's own mean.  Rows are reduced to states once; every group that is made up
of whole parts then follows from their states.  Deviations are merged around the joint mean, so the variance of
large, nearly equal values keeps its digits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fincairn.functions.names import quote
from fincairn.operators.aggregation import Spec

ROWS = "__rows"


def group_states(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per part (``keys``): its number of rows, and a state under the name of each column."""
    def state(column: str) -> Column:
        value = F.col(quote(column)).cast("double")
        return F.struct(F.count(value).alias("n"), F.sum(value).alias("total"), F.max(value).alias("high"),
                        (F.var_pop(value) * F.count(value)).alias("spread")).alias(column)

    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS), *map(state, columns))


def shifted(state: str, by: Column) -> Column:
    """The state of the same values, each less by ``by``."""
    part = F.col(quote(state))
    return F.struct(part["n"].alias("n"), (part["total"] - part["n"] * by).alias("total"), (part["high"] - by).alias("high"), part["spread"].alias("spread"))


def merge_states(states: DataFrame, keys: Sequence[str], spec: Spec, prefix: str = "", labels: Mapping[str, str] | None = None) -> DataFrame:
    """The statistics MAX, MEAN, SUM, VAR and SIZE of a spec for each group of states, and the group's number of rows.

    Names and the treatment of missing values are those of ``aggregation.spec_exprs``.
    """
    group = Window.partitionBy(*keys)
    varied = [column for column, stats in spec if "VAR" in stats]
    part = {column: F.col(quote(column)) for column, _ in spec}
    joint = states.withColumns({f"__mean_{column}": F.try_divide(F.sum(part[column]["total"]).over(group), F.sum(part[column]["n"]).over(group)) for column in varied})

    def statistic(column: str, name: str) -> Column:
        n, total = F.sum(part[column]["n"]), F.sum(part[column]["total"])
        if name == "MAX":
            return F.max(part[column]["high"])
        if name == "MEAN":
            return F.nanvl(F.try_divide(total, n), F.lit(None))
        if name == "SUM":
            return F.coalesce(total, F.lit(0.0))
        if name == "SIZE":
            return F.sum(ROWS)
        if name == "VAR":
            away = F.try_divide(part[column]["total"], part[column]["n"]) - F.col(quote(f"__mean_{column}"))
            return F.when(n > 1, F.nanvl(F.sum(part[column]["spread"] + part[column]["n"] * away * away) / (n - 1), F.lit(None)))
        raise ValueError(f"no merged form of the statistic {name!r}")

    found = [statistic(column, name).alias(f"{prefix}{(labels or {}).get(column, column)}_{name}") for column, stats in spec for name in stats]
    return joint.groupBy(*keys).agg(*found, F.sum(ROWS).alias(f"{prefix}COUNT"))
