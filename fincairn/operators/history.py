"""Shrinking a versioned feature history without changing what point-in-time retrieval returns.

A version can be returned from the moment it is seen until a newer one is.  If it is not the newest at that
first moment, or already too old then, it never is returned.  So each version is judged once, against the newest
of those seen before it: a running maximum, split by time so that a key with a long history spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fincairn.functions.names import quote
from fincairn.functions.timecalc import ts_literal


def _newest_when_first_seen(versions: DataFrame, seen_from: Column, keep_from: Column, ttl: timedelta) -> DataFrame:
    """The versions (key, __v) that are the newest of their key, and not too old, when they are first seen."""
    firsts = versions.groupBy("__k", F.greatest(seen_from, keep_from).alias("__at")).agg(F.max("__v").alias("__v"))
    firsts = firsts.withColumn("__day", F.to_date("__at"))
    in_day = Window.partitionBy("__k", "__day").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("__k").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = firsts.groupBy("__k", "__day").agg(F.max("__v").alias("__newest"))
    days = days.select("__k", "__day", F.max("__newest").over(by_day).alias("__carried"))
    judged = firsts.withColumn("__before", F.max("__v").over(in_day)).join(days, ["__k", "__day"])
    newest = [F.col(c).isNull() | (F.col("__v") > F.col(c)) for c in ("__before", "__carried")]
    return judged.where(newest[0] & newest[1] & (F.col("__v.__ts") + F.lit(ttl) >= F.col("__at"))).select("__k", "__v")


def retrievable_rows(history: DataFrame, key: str, time: str, created: str, values: Sequence[str],
                     keep_from: datetime | str, ttl: timedelta) -> DataFrame:
    """The rows that retrieval at some time from ``keep_from`` on returns, with or without regard to writing times.

    The newest event time wins, then the latest ``created``, then the greater values in their order, missing ones
    lowest.  One of exactly repeated rows stays.  Rows without a key or an event time are never returned and go.
    ``values`` are all columns besides key and times.
    """
    usable = history.where(F.col(quote(key)).isNotNull() & F.col(quote(time)).isNotNull())
    versions = usable.select(F.col(quote(key)).alias("__k"), F.struct(
        F.col(quote(time)).alias("__ts"), F.col(quote(created)).alias("__cr"), F.struct(*[F.col(quote(c)) for c in values]).alias("__f")).alias("__v"))
    start, stamp, written = ts_literal(keep_from), F.col("__v.__ts"), F.col("__v.__cr")
    kept = _newest_when_first_seen(versions, stamp, start, ttl).union(
        _newest_when_first_seen(versions, F.greatest(stamp, written), start, ttl)).distinct()
    columns = {key: F.col("__k"), time: stamp, created: written} | {c: F.col("__v.__f").getField(c) for c in values}
    return kept.select(*[columns[c].alias(c) for c in history.columns if c in columns])
