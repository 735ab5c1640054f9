"""Spec-driven group aggregation, category shares, segments and group statistics.

An aggregation spec maps a column to a list of statistic names; results are
named ``{PREFIX}{COLUMN}_{STAT}``.  All statistics of one grouping are
expressed in one ``groupBy().agg()``, so Spark computes them in a single
partial-then-final aggregation with one shuffle, and a segment (a subset of
the rows such as approved applications) is a ``when(segment, x)`` inside the
same pass rather than a second group-by and join.

Rules, chosen to match the project's feature definitions:

* statistics skip missing values, and are NULL when there is none;
* ``SUM`` of no value is 0, but a key with no row in a segment gets NULL;
* ``VAR`` and ``STD`` are sample statistics (NULL below two values);
* ``SIZE`` and ``COUNT`` count rows, missing values included;
* a NaN result (for instance the mean of +inf and -inf) is NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fincairn.functions.names import quote, sql_string

Spec = Sequence[tuple[str, Sequence[str]]]


def stat_sql(name: str, x: str, segment: str | None = None) -> str:
    """SQL text of one statistic of the SQL expression ``x``, optionally over a segment."""
    name = name.upper()
    if segment is not None:
        x = f"CASE WHEN {segment} THEN {x} END"
    if name == "MIN":
        return f"min({x})"
    if name == "MAX":
        return f"max({x})"
    if name == "MEAN":
        return f"nanvl(avg({x}), NULL)"
    if name == "SUM":
        total = f"coalesce(sum({x}), 0)"
        if segment is not None:
            return f"CASE WHEN count_if({segment}) > 0 THEN {total} END"
        return total
    if name == "VAR":
        return f"nanvl(var_samp({x}), NULL)"
    if name == "STD":
        return f"nanvl(stddev_samp({x}), NULL)"
    if name in ("SIZE", "COUNT"):
        if segment is not None:
            return f"CASE WHEN count_if({segment}) > 0 THEN count_if({segment}) END"
        return "count(1)"
    if name == "NUNIQUE":
        return f"count(DISTINCT {x})"
    raise ValueError(f"unknown statistic {name!r}")


def _named(sql: str, alias: str) -> Column:
    return F.expr(f"{sql} AS {quote(alias)}")


def spec_exprs(spec: Spec, prefix: str = "", segment: str | None = None,
               labels: Mapping[str, str] | None = None) -> list[Column]:
    """Aggregate expressions for a spec, named ``{prefix}{column}_{STAT}``.

    ``labels`` names columns differently in the results, as needed for levels
    that differ only by case.  ``segment`` is a SQL condition; expressions are built as SQL text so that a
    spec with hundreds of statistics costs one JVM call per statistic.
    """
    out = []
    for column, stats in spec:
        for s in stats:
            out.append(_named(stat_sql(s, quote(column), segment), f"{prefix}{(labels or {}).get(column, column)}_{s.upper()}"))
    return out


def spec_names(spec: Spec, prefix: str = "") -> list[str]:
    return [f"{prefix}{c}_{s.upper()}" for c, stats in spec for s in stats]


def indicator_sql(column: str, level: str | None) -> str:
    """SQL: 1 when the column equals the level exactly (NULL level: the value is missing), else 0."""
    if level is None:
        return f"CASE WHEN {quote(column)} IS NULL THEN 1 ELSE 0 END"
    return f"CASE WHEN {quote(column)} <=> {sql_string(level)} THEN 1 ELSE 0 END"


def indicator(column: str, level: str | None) -> Column:
    """1 when the column equals the level exactly (NULL level: the value is missing), else 0."""
    return F.expr(indicator_sql(column, level))


def level_name(column: str, level: str | None) -> str:
    """The dummy name of a level: ``{column}_{level}``, ``{column}_nan`` for missing, ``{column}_"nan"`` for that text."""
    return f"{column}_{'nan' if level is None else '"nan"' if level == 'nan' else level}"


def share_exprs(column: str, levels: Sequence[str], prefix: str = "", include_nan: bool = True,
                suffix: str = "_MEAN") -> list[Column]:
    """Share of a group's rows at each level: the mean of that level's 0/1 indicator."""
    out = []
    for level in list(levels) + ([None] if include_nan else []):
        out.append(_named(f"avg(CAST({indicator_sql(column, level)} AS DOUBLE))",
                          f"{prefix}{level_name(column, level)}{suffix}"))
    return out


def share_names(column: str, levels: Sequence[str], prefix: str = "", include_nan: bool = True,
                suffix: str = "_MEAN") -> list[str]:
    return [f"{prefix}{level_name(column, lv)}{suffix}" for lv in list(levels) + ([None] if include_nan else [])]


def _stacked(df: DataFrame, columns: Sequence[str], position: Column) -> DataFrame:
    """(pos, c, v): every non-null value of the columns as text, under the column's name."""
    pairs = [F.struct(F.lit(c).alias("c"), F.col(quote(c)).cast("string").alias("v")) for c in columns]
    return df.select(position.alias("pos"), F.inline(F.array(*pairs))).where(F.col("v").isNotNull())


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """The sorted distinct non-null values of each string column, in one job.

    Every level becomes a feature column, so only what a table can be wide is gathered.
    """
    out: dict[str, list[str]] = {c: [] for c in columns}
    for c, v in _stacked(df, columns, F.lit(0)).select("c", "v").distinct().collect() if columns else []:
        out[c].append(v)
    return {c: sorted(levels) for c, levels in out.items()}


def first_appearance_levels(df: DataFrame, columns: Sequence[str], order_by: str) -> dict[str, list[str]]:
    """Distinct non-null values of each column in order of first appearance along ``order_by``, in one job."""
    out: dict[str, list[tuple]] = {c: [] for c in columns}
    if columns:
        for c, v, first in _stacked(df, columns, F.col(quote(order_by))).groupBy("c", "v").agg(F.min("pos")).collect():
            out[c].append((first, v))
    return {c: [v for _, v in sorted(pairs)] for c, pairs in out.items()}


@dataclass(frozen=True)
class Segment:
    """A named subset of rows used inside one aggregation: ``{name}_`` prefixes its results."""

    name: str
    condition: str


def segment_agg(df: DataFrame, key: str, spec: Spec, segments: Iterable[Segment]) -> DataFrame:
    """The same spec over several subsets of each key's rows, in one pass.

    A key with no row in a subset gets NULL in every column of it, sums included.
    """
    exprs = []
    for seg in segments:
        exprs += spec_exprs(spec, f"{seg.name}_", seg.condition)
    return df.where(F.col(quote(key)).isNotNull()).groupBy(quote(key)).agg(*exprs)


def agg_by_spec(df: DataFrame, key: str, spec: Spec, prefix: str = "") -> DataFrame:
    """Apply a ``{column: [stats]}`` spec per key (rows with a NULL key are dropped)."""
    return df.where(F.col(quote(key)).isNotNull()).groupBy(quote(key)).agg(*spec_exprs(spec, prefix))


def category_share(df: DataFrame, key: str, column: str, levels: Sequence[str] | None = None,
                   include_nan: bool = True, prefix: str = "") -> DataFrame:
    """Per key, the share of its rows at each level of ``column`` (levels learnt if not given)."""
    if levels is None:
        levels = distinct_levels(df, [column])[column]
    return (
        df.where(F.col(quote(key)).isNotNull())
        .groupBy(quote(key))
        .agg(*share_exprs(column, levels, prefix, include_nan))
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, type and non-null count of every column of every table.

    One aggregation pass per table; NaN counts as missing.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(fields):
            c = F.col(quote(f.name))
            if f.dataType.typeName() in ("double", "float"):
                c = F.when(~F.isnan(c), c)
            aggs.append(F.count(c).alias(f"c{i}"))
        counted = df.agg(*aggs)
        entries = [
            F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                     F.col(f"c{i}").alias("non_null"))
            for i, f in enumerate(fields)
        ]
        parts.append(
            counted.select(F.lit(name).alias("table"), F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
            .select("table", F.col("e.column").alias("column"), F.col("e.type").alias("type"),
                    F.col("rows").cast("long").alias("rows"), F.col("e.non_null").cast("long").alias("non_null"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact, interpolated median of ``value`` per ``group`` without holding a group in memory.

    Equal values are counted first, so a frequent value is one row.  Running counts over the counted values
    then show which value, or which two, lie in the middle of each group.  Rows with a NULL group are
    dropped; a group with no value gets NULL.  Output: group, rows, median.
    """
    from fincairn.operators.ordering import cumulative_sum

    g, v = quote(group), quote(value)
    rows = df.where(F.col(g).isNotNull()).groupBy(g).agg(F.count(F.lit(1)).alias("rows"))
    counted = df.where(F.col(g).isNotNull() & F.col(v).isNotNull()).groupBy(g, v).agg(F.count(F.lit(1)).alias("__count"))
    running = cumulative_sum(counted, [group, value], "__count", "__upto").withColumn("__from", F.col("__upto") - F.col("__count"))
    bounds = running.groupBy(g).agg(F.min("__from").alias("__first"), F.sum("__count").alias("__n"))
    middle = [F.col("__first") + F.floor(F.col("__n") / 2), F.col("__first") + F.floor((F.col("__n") - 1) / 2)]
    holds = [(F.col("__from") <= at) & (at < F.col("__upto")) for at in middle]
    medians = running.join(bounds, group).where(holds[0] | holds[1]).groupBy(g).agg(F.avg(F.col(v).cast("double")).alias("median"))
    return rows.join(medians, group, "left").select(g, "rows", "median")


def group_median_approx(df: DataFrame, group: str, value: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median per group with rank error about ``1/accuracy`` of the group's count.

    Uses mergeable quantile sketches, so a hot group costs a sketch, not its rows.
    Output: group, rows, median (an element of the group's values).
    """
    g, v = quote(group), quote(value)
    return (
        df.where(F.col(g).isNotNull())
        .groupBy(g)
        .agg(F.count(F.lit(1)).alias("rows"),
             F.percentile_approx(F.col(v).cast("double"), 0.5, accuracy).alias("median"))
    )
