"""Column expressions for cleaning and deriving features.

Every helper returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation and works with ANSI mode switched on.
Missing is always ``NULL``: NaN results are turned into nulls, and division by
zero follows IEEE rules instead of raising.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

INF = float("inf")


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnLike) -> Column:
    """NaN becomes NULL; every other value is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def sentinel_to_null(c: ColumnLike, sentinel: float | int = 365243) -> Column:
    """Turn a magic value (by default the 365243 'no date' marker) into NULL."""
    return F.nullif(_col(c), F.lit(sentinel))


def ratio(a: ColumnLike, b: ColumnLike, on_zero: str = "ieee") -> Column:
    """``a / b`` as a double.

    With ``on_zero='ieee'`` a non-zero value over zero is +inf or -inf by sign
    and 0/0 is NULL (IEEE NaN, read as missing).  With ``on_zero='null'`` any
    division by zero gives NULL.  A NULL operand always gives NULL.
    """
    a = _col(a).cast("double")
    b = _col(b).cast("double")
    if on_zero == "null":
        return nan_to_null(F.try_divide(a, b))
    if on_zero != "ieee":
        raise ValueError(f"on_zero must be 'ieee' or 'null', not {on_zero!r}")
    at_zero = (
        F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF)).otherwise(F.lit(None).cast("double"))
    )
    return F.when(b == 0, at_zero).otherwise(nan_to_null(a / b))


def smoothed_ratio(a: ColumnLike, b: ColumnLike) -> Column:
    """``a / (1 + b)``, with the same zero rules as :func:`ratio`."""
    return ratio(a, F.lit(1) + _col(b).cast("double"))


def product(*cols: ColumnLike) -> Column:
    """Null-propagating product of several columns, as a double."""
    out = _col(cols[0]).cast("double")
    for c in cols[1:]:
        out = out * _col(c).cast("double")
    return nan_to_null(out)


def positive_part(c: ColumnLike) -> Column:
    """``x`` when ``x > 0``, else 0; a missing value also gives 0."""
    c = _col(c)
    return F.when(c > 0, c).otherwise(F.lit(0)).cast("double")


def _values(cols: Sequence[ColumnLike]) -> Column:
    """The non-null values of several columns as an array of doubles."""
    return F.array_compact(F.array(*[nan_to_null(_col(c).cast("double")) for c in cols]))


def row_sum(cols: Sequence[ColumnLike]) -> Column:
    """Sum across columns, skipping missing values; all missing gives 0."""
    out = F.lit(0.0)
    for c in cols:
        out = out + F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return out


def row_count(cols: Sequence[ColumnLike]) -> Column:
    """Number of non-null values across columns."""
    out = F.lit(0)
    for c in cols:
        out = out + F.when(_col(c).isNotNull(), 1).otherwise(0)
    return out


def row_mean(cols: Sequence[ColumnLike]) -> Column:
    """Mean across columns, skipping missing values; all missing gives NULL."""
    return F.try_divide(row_sum(cols), row_count(cols).cast("double"))


def _central_moment_sum(values: Column, mean: Column, power: int) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + F.pow(x - mean, F.lit(float(power)))
    )


def row_std(cols: Sequence[ColumnLike]) -> Column:
    """Sample standard deviation across columns; NULL below two values."""
    values = _values(cols)
    n = F.size(values).cast("double")
    mean = F.try_divide(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), n)
    s2 = _central_moment_sum(values, mean, 2)
    return F.when(n >= 2, F.sqrt(s2 / (n - 1)))


def row_kurtosis(cols: Sequence[ColumnLike]) -> Column:
    """Bias-corrected excess kurtosis across columns (the sample estimator G2).

    With ``n`` non-null values, ``S2 = sum (x - mean)^2`` and
    ``S4 = sum (x - mean)^4`` this is
    ``n(n+1)(n-1) S4 / ((n-2)(n-3) S2^2) - 3(n-1)^2 / ((n-2)(n-3))``;
    NULL when ``n < 4`` and 0 when all values are equal.
    """
    values = _values(cols)
    n = F.size(values).cast("double")
    mean = F.try_divide(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), n)
    s2 = _central_moment_sum(values, mean, 2)
    s4 = _central_moment_sum(values, mean, 4)
    denom = (n - 2) * (n - 3)
    g2 = n * (n + 1) * (n - 1) * s4 / (denom * s2 * s2) - 3 * (n - 1) * (n - 1) / denom
    return F.when(n < 4, F.lit(None).cast("double")).when(s2 == 0, F.lit(0.0)).otherwise(g2)


def clip(c: ColumnLike, lo: float, hi: float) -> Column:
    """Bound a value to ``[lo, hi]``; a missing value stays missing."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def with_row_moments(df, cols: Sequence[str], prefix: str, fourth: bool = True):
    """Add ``{prefix}n``, ``{prefix}mean``, ``{prefix}s2`` (and ``{prefix}s4``) across columns.

    The moments are computed in staged projections, so each intermediate value
    is evaluated once per row instead of being repeated inside one large expression.
    """
    from fincairn.functions.names import quote

    vals = ", ".join(f"nanvl(CAST({quote(c)} AS DOUBLE), NULL)" for c in cols)
    df = df.selectExpr("*", f"array_compact(array({vals})) AS `{prefix}vals`")
    df = df.selectExpr("*", f"CAST(size(`{prefix}vals`) AS DOUBLE) AS `{prefix}n`")
    df = df.selectExpr(
        "*", f"try_divide(aggregate(`{prefix}vals`, 0D, (a, x) -> a + x), `{prefix}n`) AS `{prefix}mean`"
    )
    exprs = [f"aggregate(`{prefix}vals`, 0D, (a, x) -> a + (x - `{prefix}mean`) * (x - `{prefix}mean`)) AS `{prefix}s2`"]
    if fourth:
        exprs.append(
            f"aggregate(`{prefix}vals`, 0D, (a, x) -> a + power(x - `{prefix}mean`, 4)) AS `{prefix}s4`"
        )
    return df.selectExpr("*", *exprs).drop(f"{prefix}vals")


def kurtosis_from_moments(prefix: str) -> Column:
    """Bias-corrected excess kurtosis from :func:`with_row_moments` columns."""
    n, s2, s4 = f"`{prefix}n`", f"`{prefix}s2`", f"`{prefix}s4`"
    d = f"(({n} - 2) * ({n} - 3))"
    return F.expr(
        f"CASE WHEN {n} < 4 THEN CAST(NULL AS DOUBLE) WHEN {s2} = 0 THEN 0D "
        f"ELSE {n} * ({n} + 1) * ({n} - 1) * {s4} / ({d} * {s2} * {s2}) - 3 * ({n} - 1) * ({n} - 1) / {d} END"
    )


def std_from_moments(prefix: str) -> Column:
    """Sample standard deviation from :func:`with_row_moments` columns (NULL below two values)."""
    n, s2 = f"`{prefix}n`", f"`{prefix}s2`"
    return F.expr(f"CASE WHEN {n} >= 2 THEN sqrt({s2} / ({n} - 1)) END")
