"""The feature store: definitions, the offline table, point-in-time retrieval and snapshots.

Definitions are plain objects (entity, source, view, service).  The offline
store is a managed Parquet table with a key, an event time and a ``created``
time per row; retrieval is a lazy DataFrame built from the as-of join, never
collected.  The newest-row-per-key snapshot stands in for an online store.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructField, StructType,
)

from fincairn.functions.names import normalize_names, quote
from fincairn.functions.timecalc import micros, offset_time, ts_literal, utc
from fincairn.operators.asof import latest_per_key, point_in_time_join
from fincairn.operators.ordering import number_by_key
from fincairn.sources.files import save_table

log = logging.getLogger(__name__)

STORE_KEY = "sk_id_curr"
EVENT_TIME = "event_timestamp"
CREATED = "created"


# --------------------------------------------------------------------------------------------
# Definitions
# --------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class Entity:
    """A business key: its name and join column(s)."""

    name: str
    join_keys: tuple[str, ...]


@dataclass(frozen=True)
class Source:
    """A feature source: a catalog table or a Parquet path, with its time columns."""

    table: str | None = None
    path: str | None = None
    timestamp_field: str = EVENT_TIME
    created_timestamp_column: str | None = CREATED
    frame: DataFrame | None = field(default=None, compare=False, hash=False)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.frame is not None:
            return self.frame
        if self.table:
            return spark.table(self.table)
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class FeatureView:
    """Typed features of one entity from one source, valid for ``ttl`` after their event time."""

    name: str
    entity: Entity
    source: Source
    features: tuple[str, ...]
    ttl: timedelta | None = None
    schema: StructType | None = None


@dataclass(frozen=True)
class FeatureService:
    """A named list of views retrieved together."""

    name: str
    views: tuple[FeatureView, ...] = field(default_factory=tuple)


def view_features(view: FeatureView, refs: Sequence[str] | None) -> list[str]:
    """The features of a view selected by ``view:feature`` references (all when ``refs`` is None)."""
    if refs is None:
        return list(view.features)
    chosen = []
    for ref in refs:
        vname, _, fname = ref.partition(":")
        if vname == view.name:
            if fname not in view.features:
                raise KeyError(f"view {view.name!r} has no feature {fname!r}")
            chosen.append(fname)
    return chosen


def historical_features(spark: SparkSession, entity_rows: DataFrame | str, views: Sequence[FeatureView],
                        refs: Sequence[str] | None = None, matched_time: str | None = None,
                        entity_time: str = EVENT_TIME, as_of: datetime | str | None = None,
                        full_names: bool = False, matched_created: str | None = None,
                        as_known: bool = False) -> DataFrame:
    """Point-in-time features of several views for entity rows (a DataFrame or a SQL query).

    Each view is joined in turn with the as-of join; the entity columns
    (labels, for instance) pass through unchanged.  ``as_of`` is the time that
    all entity rows share, if they do, which makes the join much cheaper.  With ``full_names`` a feature
    is called ``view__feature``, for views that use the same names.  Entity rows without a view's key
    columns are refused.  ``matched_time`` and ``matched_created`` name columns for the times of the stored row
    whose values were taken; with several views, use one view at a time for these.  The result stays lazy and distributed.
    With ``as_known`` only rows that had been written by the entity time count.
    """
    out = spark.sql(entity_rows) if isinstance(entity_rows, str) else entity_rows
    for view in views:
        feats = view_features(view, refs)
        if not feats:
            continue
        src = view.source.read(spark)
        if view.schema is not None:
            src = conform(src, view.schema)
        keys = view.entity.join_keys
        if missing := [k for k in keys if k not in out.columns]:
            raise ValueError(f"view {view.name!r}: the entity rows lack the key columns {missing}")
        names = {c: f"{view.name}__{c}" if full_names else c for c in feats}
        src = src.select(*keys, view.source.timestamp_field,
                         *([view.source.created_timestamp_column] if view.source.created_timestamp_column else []),
                         *[F.col(quote(c)).alias(name) for c, name in names.items()])
        out = point_in_time_join(
            out, src, key=keys, entity_time=entity_time, feature_time=view.source.timestamp_field,
            feature_cols=list(names.values()), created=view.source.created_timestamp_column, ttl=view.ttl,
            matched_time=matched_time, as_of=as_of, matched_created=matched_created, as_known=as_known,
        )
    return out


# --------------------------------------------------------------------------------------------
# Offline store load
# --------------------------------------------------------------------------------------------

# Synthetic event-time rule per split: (calendar months from now, seconds per row number).
SPLIT_OFFSETS = {"train": (-2, -10.0), "test": (24, 10.0)}


def stamp_split(df: DataFrame, split: str, now: datetime | str, key: str = STORE_KEY) -> DataFrame:
    """Number a split's rows 1..n by key and stamp ``created`` and a synthetic event time.

    Train rows get ``now - 2 months - 10 s * n``, rows to score ``now + 2 years + 10 s * n``
    (calendar part first); an unknown split name is refused.
    """
    if split not in SPLIT_OFFSETS:
        raise ValueError(f"unknown split {split!r}; expected one of {sorted(SPLIT_OFFSETS)}")
    months, step = SPLIT_OFFSETS[split]
    numbered = number_by_key(df, key, "__n")
    return numbered.withColumns({
        "split": F.lit(split),
        CREATED: ts_literal(now),
        EVENT_TIME: offset_time(now, months, step, F.col("__n")),
    }).drop("__n")


@dataclass
class LoadReport:
    """Rows and columns written per split and in total."""

    counts: dict[str, tuple[int, int]]

    def __str__(self) -> str:
        return ", ".join(f"{k}: {r} rows x {c} columns" for k, (r, c) in self.counts.items())


def offline_store_load(spark: SparkSession, feature_table: DataFrame, table_name: str,
                       now: datetime | str, label: str = "TARGET", properties: dict[str, str] | None = None) -> tuple[DataFrame, LoadReport]:
    """Load a wide feature table into the offline store as a managed Parquet table.

    Names are normalised (collisions fail), labelled rows form the train
    split and unlabelled rows the test split, each split is stamped, and the
    splits are unioned by name and saved, replacing the table's content.
    Returns the stored table and the row/column report.
    """
    mapping = normalize_names(feature_table.columns)
    renamed = feature_table.select(*[F.col(quote(raw)).alias(new) for raw, new in mapping.items()])
    lab = mapping[label]
    train = stamp_split(renamed.where(F.col(lab).isNotNull()), "train", now)
    test = stamp_split(renamed.where(F.col(lab).isNull()), "test", now)
    stored = train.unionByName(test).drop("split")
    save_table(stored, table_name, dictionary=False, **(properties or {}))
    table = spark.table(table_name)
    counts = table.groupBy(F.when(F.col(lab).isNotNull(), "train").otherwise("test").alias("s")).count().collect()
    per = {r["s"]: r["count"] for r in counts}
    width = len(table.columns)
    report = LoadReport({"train": (per.get("train", 0), width), "test": (per.get("test", 0), width),
                         "total": (sum(per.values()), width)})
    log.info("offline store %s: %s", table_name, report)
    return table, report


def store_view(table: str, columns: Sequence[str], ttl: timedelta | None = timedelta(days=3650),
               key: str = STORE_KEY, name: str = "applicant_features") -> FeatureView:
    """The applicant feature view over a stored table: every field but key and times."""
    feats = tuple(c for c in columns if c not in (key, EVENT_TIME, CREATED))
    return FeatureView(name, Entity("applicant", (key,)), Source(table=table), feats, ttl)


def entity_sql(table: str, as_of: datetime | str, cutoff: datetime | str, after: bool = False,
               key: str = STORE_KEY) -> str:
    """Entity rows chosen by stored event time: key and the as-of time ``t``.

    The WHERE clause tests the stored event time, not the new as-of value.
    """
    op = ">" if after else "<"
    return (
        f"SELECT {quote(key)}, timestamp_micros({micros(utc(as_of))}) AS {EVENT_TIME} "
        f"FROM {table} WHERE {EVENT_TIME} {op} timestamp_micros({micros(utc(cutoff))})"
    )


# --------------------------------------------------------------------------------------------
# Snapshots (newest row per key)
# --------------------------------------------------------------------------------------------


def latest_snapshot(stats: DataFrame, key: str = "driver_id", time: str = EVENT_TIME,
                    created: str = CREATED) -> DataFrame:
    """Newest row per key as a table in place of an online store."""
    return latest_per_key(stats, key, time, created)


def materialize_incremental(spark: SparkSession, snapshot: str, stats: DataFrame,
                            start: datetime | str, end: datetime | str, key: str = "driver_id",
                            time: str = EVENT_TIME, created: str = CREATED) -> DataFrame:
    """Upsert the rows with ``start <= time < end`` into the newest-row-per-key table ``snapshot``.

    Per key the newer of the stored row and the window's newest row is kept;
    keys without window rows stay untouched and new keys are inserted.
    Taking the newest row is idempotent, so rerunning a window changes nothing.
    ``end`` is kept with the table as the next window's start (property ``next_start``).
    """
    window_rows = stats.where((F.col(time) >= ts_literal(start)) & (F.col(time) < ts_literal(end)))
    if spark.catalog.tableExists(snapshot):
        window_rows = spark.table(snapshot).unionByName(window_rows)
    save_table(latest_per_key(window_rows, key, time, created), snapshot, next_start=utc(end).isoformat())
    return spark.table(snapshot)


# --------------------------------------------------------------------------------------------
# Conformance of a table to declared types
# --------------------------------------------------------------------------------------------

_DECLARED = {"int": IntegerType(), "float": FloatType(), "string": StringType()}


def declared_type(dt: DataType) -> str:
    """The declared field type of a stored type: int, float or string; anything else is an error."""
    if isinstance(dt, (ByteType, ShortType, IntegerType, LongType)):
        return "int"
    if isinstance(dt, (FloatType, DoubleType)):
        return "float"
    if isinstance(dt, StringType):
        return "string"
    raise TypeError(f"no declared type for {dt.simpleString()}")


def declared_schema(df: DataFrame, exclude: Sequence[str] = ()) -> StructType:
    """Declared fields of every column but the excluded ones."""
    return StructType([StructField(f.name, _DECLARED[declared_type(f.dataType)], True)
                       for f in df.schema.fields if f.name not in exclude])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the declared columns to their types and keep the others; values that do not fit become NULL."""
    return df.withColumns({f.name: F.col(quote(f.name)).try_cast(f.dataType) for f in schema.fields})


def conform_report(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: declared type, non-null values, and values the cast loses or overflows.

    A value is unfit when the cast turns it NULL, turns a finite value
    infinite, or lies outside the 32-bit integer range; float rounding is fine.
    One aggregation pass over the table.
    """
    aggs, entries = [], []
    for i, f in enumerate(df.schema.fields):
        if f.name in exclude:
            continue
        decl = declared_type(f.dataType)
        c = F.col(quote(f.name))
        cast = c.try_cast(_DECLARED[decl])
        unfit = c.isNotNull() & cast.isNull()
        if decl == "float" and isinstance(f.dataType, DoubleType):
            unfit = unfit | (c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))) & (F.abs(cast) == F.lit(float("inf"))))
        aggs += [F.count(c).alias(f"n{i}"), F.count_if(unfit).alias(f"u{i}")]
        entries.append(F.struct(F.lit(f.name).alias("column"), F.lit(decl).alias("declared_type"),
                                F.col(f"n{i}").cast("long").alias("non_null"), F.col(f"u{i}").cast("long").alias("unfit")))
    counted = df.agg(*aggs)
    return counted.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# --------------------------------------------------------------------------------------------
# Checks of stored values against their source
# --------------------------------------------------------------------------------------------

REL_TOL = 1e-9


def same_value(a, b):
    """Null-safe equality of two numeric columns, floats equal within a relative 1e-9."""
    a, b = a.cast("double"), b.cast("double")
    close = F.abs(a - b) <= F.lit(REL_TOL) * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(a.eqNullSafe(b) | close, F.lit(False))


def roundtrip_mismatches(stored: DataFrame, source: DataFrame, key_stored: str, key_source: str) -> DataFrame:
    """Per source column, the applicants whose stored value differs from the source value.

    One full outer join on the key and one aggregation with a counter per
    column; an applicant on one side only counts in every column.
    """
    mapping = normalize_names(source.columns)
    cols = [c for c in source.columns if c != key_source]
    s = stored.select(F.col(quote(key_stored)).alias("__k"), *[F.col(quote(mapping[c])).alias(f"s{i}") for i, c in enumerate(cols)],
                      F.lit(True).alias("__ins"))
    r = source.select(F.col(quote(key_source)).alias("__k"), *[F.col(quote(c)).alias(f"r{i}") for i, c in enumerate(cols)],
                      F.lit(True).alias("__inr"))
    j = s.join(r, "__k", "full_outer")
    both = F.col("__ins").isNotNull() & F.col("__inr").isNotNull()
    aggs = [F.count_if(~(both & same_value(F.col(f"s{i}"), F.col(f"r{i}")))).alias(f"m{i}") for i in range(len(cols))]
    counted = j.agg(*aggs)
    entries = [F.struct(F.lit(mapping[c]).alias("column"), F.col(f"m{i}").cast("long").alias("mismatches")) for i, c in enumerate(cols)]
    return counted.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def spot_check(retrieved: DataFrame, source: DataFrame, keys: Sequence[int], key_retrieved: str,
               key_source: str, matched_time: str) -> DataFrame:
    """Per listed key: whether it was found on both sides, and how many feature columns differ."""
    spark = source.sparkSession
    mapping = normalize_names(source.columns)
    cols = [c for c in source.columns if c != key_source]
    wanted = spark.createDataFrame([(int(k),) for k in keys], f"{key_retrieved} bigint")
    src = source.where(F.col(quote(key_source)).isin([int(k) for k in keys])).select(
        F.col(quote(key_source)).alias("__k"), *[F.col(quote(c)).alias(f"r{i}") for i, c in enumerate(cols)])
    ret = retrieved.where(F.col(matched_time).isNotNull()).select(
        F.col(quote(key_retrieved)).alias("__k"), *[F.col(quote(mapping[c])).alias(f"s{i}") for i, c in enumerate(cols)])
    j = wanted.join(src.join(ret, "__k"), wanted[key_retrieved] == F.col("__k"), "left")
    flags = F.array(*[F.when(~same_value(F.col(f"s{i}"), F.col(f"r{i}")), F.lit(1)) for i in range(len(cols))])
    diff = F.size(F.array_compact(flags))
    found = F.col("__k").isNotNull()
    return j.select(F.col(key_retrieved).alias(key_retrieved), found.alias("found"),
                    F.when(found, diff).cast("int").alias("mismatches"))
