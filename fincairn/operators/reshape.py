"""Wide-to-long reshaping of feature tables.

Feature tables are wide (one column per feature).  The long form has one row
per key and feature with the value as a double, which is convenient for
comparing, auditing and storing tables whose width depends on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.functions.names import quote, sql_string


def to_long(df: DataFrame, keys: Sequence[str], features: Sequence[str] | None = None,
            feature_col: str = "feature", value_col: str = "value", value_type: str = "double") -> DataFrame:
    """One row per key and feature column, value cast to ``value_type`` (NaN read as NULL).

    Implemented as one ``explode`` of an array of (name, value) structs: a
    narrow, per-row expansion with no shuffle.  Features are taken by position,
    so names that differ only by case are kept apart.
    """
    keys = list(keys)
    names = df.columns
    df = df.toDF(*[c if c in keys else f"__{n}" for n, c in enumerate(names)])
    places = [n for n, c in enumerate(names) if c not in keys and (features is None or c in features)]
    feats = [names[n] for n in places]
    if value_type in ("double", "float"):
        vals = [f"nanvl(CAST(__{n} AS {value_type}), NULL)" for n in places]
    else:
        vals = [f"CAST(__{n} AS {value_type})" for n in places]
    pairs = ", ".join(f"{sql_string(c)}, {v}" for c, v in zip(feats, vals))
    stack = F.expr(f"stack({len(feats)}, {pairs}) AS ({quote(feature_col)}, {quote(value_col)})")
    return df.select(*[quote(k) for k in keys], stack)


def to_long_typed(df: DataFrame, keys: Sequence[str], column_col: str = "column") -> DataFrame:
    """Long form keeping numbers and text apart: (keys, column, number, text).

    Numeric columns fill ``number`` (as double), string columns fill ``text``;
    the other field is NULL, and a NULL value leaves both NULL.
    """
    keys = list(keys)
    entries = []
    for f in df.schema.fields:
        if f.name in keys:
            continue
        c = F.col(quote(f.name))
        if f.dataType.typeName() == "string":
            num, txt = F.lit(None).cast("double"), c
        else:
            num = c.cast("double")
            num = F.when(~F.isnan(num), num)
            txt = F.lit(None).cast("string")
        entries.append(F.struct(F.lit(f.name).alias("c"), num.alias("n"), txt.alias("t")))
    return df.select(*[quote(k) for k in keys], F.explode(F.array(*entries)).alias("__e")).select(
        *[quote(k) for k in keys], F.col("__e.c").alias(column_col),
        F.col("__e.n").alias("number"), F.col("__e.t").alias("text"),
    )
