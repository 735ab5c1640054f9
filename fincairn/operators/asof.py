"""Point-in-time (as-of) left join of entity rows against versioned feature rows.

For each entity row (key, time t) the join takes the feature row with the same
key whose event time is the latest at or before t, breaking ties by the later
``created`` (a missing ``created`` lowest), and keeps it only if its event
time is not older than ``t - ttl``.  The feature row comes whole: a NULL field
of the newest row stays NULL rather than being filled from an older row.
Every entity row is kept once, repeats included; no match, an unknown key or
a NULL key gives NULL features.

Spark has no as-of join, and a range join would multiply each entity row by
the history it can see.  Two plans avoid it:

* **One time for all entity rows** (``as_of``): the time window is a filter that
  reaches the scan of the features, and what is left is the newest row per key.
* **A time for each entity row**: only the distinct (key, time) pairs and the
  bare versions (key, event time, created) are matched, so a key that is asked
  for often at one time counts once, and wide features take no part in sorting.
  The matching is split by key *and* time bucket: within a bucket one window
  finds the last version before each pair, and a summary with one row per key
  and bucket carries the newest version over from earlier buckets.  The features
  of the versions found are then joined by equality.

With ``as_known`` a version counts only from when it had been written: it is seen at times that are at or after
both its event time and its creation time.  Versions then enter in the order in which they came to be seen, and
the window keeps the newest, so late and corrected rows need no range join either.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fincairn.functions.names import quote
from fincairn.functions.timecalc import ts_literal, utc

DEFAULT_BUCKET = timedelta(days=1)
#: Stands for a missing creation time, in microseconds.
NO_TIME = -(2**63)


def _micros(td: timedelta) -> int:
    return (td.days * 86_400 + td.seconds) * 1_000_000 + td.microseconds


def _newest_at(features: DataFrame, as_of: datetime | str, ttl: timedelta | None, as_known: bool) -> DataFrame:
    """(key, event time, features) of the newest version of each key at one time."""
    valid = F.col("__ts") <= ts_literal(as_of)
    if ttl is not None:
        valid &= F.col("__ts") >= ts_literal(utc(as_of) - ttl)
    if as_known:
        valid &= F.col("__cr") <= F.unix_micros(ts_literal(as_of))
    newest = features.where(valid).groupBy("__k").agg(F.max(F.struct("__ts", "__cr", "__f")).alias("__m"))
    return newest.select("__k", F.col("__m.__ts").alias("__ts"), F.col("__m.__cr").alias("__cr"), F.col("__m.__f").alias("__f"))


def _newest_before(asked: DataFrame, features: DataFrame, ttl: timedelta | None, bucket: timedelta, as_known: bool) -> DataFrame:
    """(key, time asked for, event time, features) of the version that each distinct pair sees."""
    number = F.floor(F.unix_micros("__at") / F.lit(_micros(bucket))).alias("__b")
    version = F.struct("__ts", "__cr")
    seen_from = F.greatest("__ts", F.timestamp_micros(F.when(F.col("__cr") > NO_TIME, F.col("__cr")))) if as_known else F.col("__ts")
    versions = features.select("__k", seen_from.alias("__at"), version.alias("__v")).select("*", number)
    pairs = asked.select("__k", "__at", F.lit(None).cast(versions.schema["__v"].dataType).alias("__v")).select("*", number)

    together = versions.withColumn("__kind", F.lit(0)).unionByName(pairs.withColumn("__kind", F.lit(1)))
    so_far = (Window.partitionBy("__k", "__b").orderBy("__at", "__kind", "__v.__cr")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_bucket = together.withColumn("__v", F.max("__v").over(so_far)).where("__kind = 1").drop("__kind")

    summary = together.groupBy("__k", "__b").agg(F.max("__v").alias("__newest"))
    earlier = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("__k", "__b", F.max("__newest").over(earlier).alias("__carried"))

    seen = in_bucket.join(carried, ["__k", "__b"], "left").select("__k", "__at", F.greatest("__v", "__carried").alias("__v"))
    seen = seen.select("__k", "__at", "__v.*").where("__ts is not null")
    if ttl is not None:
        seen = seen.where(F.unix_micros("__ts") >= F.unix_micros("__at") - F.lit(_micros(ttl)))
    found = features.join(seen, ["__k", "__ts", "__cr"])
    return found.groupBy("__k", "__ts", "__cr", "__at").agg(F.max("__f").alias("__f"))


def _key(names: str | Sequence[str]) -> tuple[Column, Column]:
    """One value for a key of one or several columns, and whether no part of it is missing."""
    parts = [F.col(quote(c)) for c in ([names] if isinstance(names, str) else names)]
    known = reduce(and_, [c.isNotNull() for c in parts])
    return (parts[0] if len(parts) == 1 else F.struct(*[c.alias(f"k{n}") for n, c in enumerate(parts)])), known


def point_in_time_join(
    entities: DataFrame,
    features: DataFrame,
    key: str | Sequence[str],
    entity_time: str,
    feature_time: str,
    feature_cols: Sequence[str],
    created: str | None = None,
    ttl: timedelta | None = None,
    bucket: timedelta = DEFAULT_BUCKET,
    feature_key: str | Sequence[str] | None = None,
    matched_time: str | None = None,
    as_of: datetime | str | None = None,
    matched_created: str | None = None,
    as_known: bool = False,
) -> DataFrame:
    """Entity rows with the point-in-time feature values; see the module text for the rules.

    A key of several columns matches where all of them are equal.
    With ``as_known`` only versions that had been created by the entity time count; a missing creation time counts as in time.
    Give ``as_of`` when every entity row has that one time; ``entity_time`` is then only passed through.
    Output columns: the entity columns in their order, then ``feature_cols``,
    then the matched row's event time and creation time, under the names given for them.
    """
    fkey, fknown = _key(feature_key or key)
    ekey, eknown = _key(key)
    # A missing creation time sorts lowest and still joins by equality.
    age = F.coalesce(F.unix_micros(quote(created)), F.lit(NO_TIME)) if created else F.lit(0)
    feats = features.where(fknown & F.col(quote(feature_time)).isNotNull()).select(
        fkey.alias("__k"), F.col(quote(feature_time)).alias("__ts"), age.cast("long").alias("__cr"),
        F.struct(*[F.col(quote(c)) for c in feature_cols]).alias("__f"),
    )

    ent_cols = entities.columns
    usable = eknown & F.col(quote(entity_time)).isNotNull()
    rows = entities.select(
        F.struct(*[F.col(quote(c)) for c in ent_cols]).alias("__e"), usable.alias("__usable"),
        ekey.alias("__k"), F.col(quote(entity_time)).alias("__at"))
    asked = rows.where("__usable")
    if as_of is not None:
        matched = asked.join(_newest_at(feats, as_of, ttl, as_known), "__k", "left")
    else:
        pairs = asked.select("__k", "__at").distinct()
        matched = asked.join(_newest_before(pairs, feats, ttl, bucket, as_known), ["__k", "__at"], "left")

    # Rows without a key or time match nothing; kept out of the join, they do not gather in one task.
    out = matched.select("__e", "__f", "__ts", "__cr").unionByName(rows.where("not __usable").select("__e"), allowMissingColumns=True)
    return out.select(
        *[F.col("__e").getField(c).alias(c) for c in ent_cols],
        *[F.col("__f").getField(c).alias(c) for c in feature_cols],
        *([F.col("__ts").alias(matched_time)] if matched_time else []),
        *([F.when(F.col("__cr") > NO_TIME, F.timestamp_micros("__cr")).alias(matched_created)] if matched_created else []),
    )


def latest_per_key(df: DataFrame, key: str, time: str, created: str | None = None) -> DataFrame:
    """The newest row per non-null key (by time, then created with NULL lowest), returned whole.

    One partial-then-final aggregation of ``max(struct)``: a hot key costs one
    running maximum per task, not its rows.
    """
    cols = df.columns
    created_nn = F.col(quote(created)).isNotNull() if created else F.lit(False)
    created_val = F.col(quote(created)) if created else F.lit(None).cast("timestamp")
    rest = [c for c in cols if c != key]
    packed = F.struct(
        F.col(quote(time)).alias("__t"), created_nn.alias("__cnn"), created_val.alias("__cr"),
        *[F.col(quote(c)).alias(c) for c in rest],
    )
    best = df.where(F.col(quote(key)).isNotNull()).groupBy(quote(key)).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(quote(key)) if c == key else F.col("__best").getField(c).alias(c) for c in cols])
