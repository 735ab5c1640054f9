"""Checks of point-in-time retrieval: did each row get the latest values that it was allowed to see?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fincairn.functions.names import quote
from fincairn.operators.asof import NO_TIME
from fincairn.operators.ordering import cumulative_sum
from fincairn.plans.store import EVENT_TIME, FeatureView

#: Sorts behind every creation time.
LAST = 2**63 - 1


def audit_retrieval(rows: DataFrame, view: FeatureView, matched_time: str, matched_created: str, as_of: str = EVENT_TIME) -> DataFrame:
    """One row for each retrieved row: key, time asked for, times of the matched version, ``newer`` and ``lawful``.

    ``rows`` are what a retrieval from ``view`` returned, with the times of the stored version whose values each row
    got.  ``newer`` counts the key's versions in the time window that are later than that one (without a match: all
    of them).  A row is lawful if there is none, and its version exists for its key, lies in the window and has the
    returned values.

    Versions and questions are sorted together by key and time.  A running count of versions then says how many
    come before each question, so no row meets the versions of its key one by one, and no key is one task's work.
    """
    key, spark = view.entity.join_keys[0], rows.sparkSession
    source = view.source
    age = lambda c: F.coalesce(F.unix_micros(c), F.lit(NO_TIME))
    micros = lambda c: F.unix_micros(quote(c))
    values = F.xxhash64(*[F.col(quote(c)) for c in view.features])
    asked = rows.select(
        F.col(quote(key)).cast("long").alias("entity_key"), F.col(quote(as_of)).alias("as_of"), F.col(quote(matched_time)).alias("matched_event_timestamp"),
        F.col(quote(matched_created)).alias("matched_created"), values.alias("got")).checkpoint().withColumn("row", F.monotonically_increasing_id())
    created = age(quote(source.created_timestamp_column)) if source.created_timestamp_column else F.lit(0)
    stored = source.read(spark).where(F.col(quote(key)).isNotNull()).select(
        F.col(quote(key)).cast("long").alias("k"), micros(source.timestamp_field).alias("at"), created.cast("long").alias("made"), values.alias("got"))

    start = F.unix_micros("as_of") - F.lit(int(view.ttl.total_seconds() * 1_000_000)) if view.ttl else F.lit(NO_TIME)
    place = lambda name, at, made, side: F.struct(F.lit(name).alias("name"), at.alias("at"), made.cast("long").alias("made"), F.lit(side).alias("side"))
    questions = F.array(
        place("start", start, F.lit(NO_TIME), 0), place("end", F.unix_micros("as_of"), F.lit(LAST), 2),
        place("match", F.unix_micros("matched_event_timestamp"), age("matched_created"), 2))
    probes = asked.where("entity_key is not null and as_of is not null").select(F.col("entity_key").alias("k"), "row", F.inline(questions)).where("at is not null")
    versions = stored.select("k", "at", "made").distinct().withColumns({"side": F.lit(1), "one": F.lit(1)})
    counted = cumulative_sum(probes.withColumn("one", F.lit(0)).unionByName(versions, allowMissingColumns=True), ["k", "at", "made", "side"], "one", "before")
    ranks = counted.where("row is not null").groupBy("row").agg(*[F.max(F.when(F.col("name") == n, F.col("before"))).alias(n) for n in ("start", "end", "match")])
    newer = F.greatest(F.col("end") - F.greatest("start", "match"), F.lit(0))

    found = asked.join(ranks, "row", "left").withColumn("newer", F.coalesce(newer, F.lit(0)).cast("long"))
    known = stored.distinct().select(*[F.col(c).alias(f"_{c}") for c in ("k", "at", "made", "got")], F.lit(True).alias("exists"))
    at = F.unix_micros("matched_event_timestamp")
    same = (F.col("entity_key") == F.col("_k")) & (at == F.col("_at")) & (age("matched_created") == F.col("_made")) & (F.col("got") == F.col("_got"))
    inside = (at <= F.unix_micros("as_of")) & (at >= start) & F.col("exists")
    lawful = (F.col("newer") == 0) & (at.isNull() | F.coalesce(inside, F.lit(False)))
    return found.join(known, same, "left").select("entity_key", "as_of", "matched_event_timestamp", "matched_created", "newer", lawful.alias("lawful"))
