"""Feature-store jobs: load the offline store, retrieve point in time, snapshot and check.

The applicant store is loaded with one fixed ``now`` (default 2026-06-01 UTC)
so that separate jobs agree on every synthetic event time.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fincairn.functions.names import normalize_names
from fincairn.functions.timecalc import add_months, utc
from fincairn.operators.history import retrievable_rows
from fincairn.operators.reshape import to_long
from fincairn.plans import store as ST
from fincairn.plans.audit import audit_retrieval
from fincairn.plans.credit import child_rows_of
from fincairn.plans.declaration import declaration_report, declare_fields, declared_rows, load_view, save_view
from fincairn.plans.feature_build import FeatureBuild, build
from fincairn.plans.feature_jobs import feature_table
from fincairn.session import fresh_path
from fincairn.sources import schemas
from fincairn.sources.files import drop_earlier_versions, read_raw, read_raw_tables, save_table, table_properties

NOW = "2026-06-01T00:00:00Z"
STORE_TABLE = "applicant_feature_store"
DRIVER_TABLE = "driver_stats1"
SNAPSHOT_TABLE = "driver_latest"
SCORING_TABLE = "applicants_to_score"
HISTORY_TABLE = "driver_history"
MATERIALIZED_TABLE = "driver_materialized"
APPLICANT_TTL = timedelta(days=3650)
DRIVER_TTL = timedelta(days=7)
DRIVER_FEATURES = ("conv_rate", "acc_rate", "avg_daily_trips")


def load_store(spark: SparkSession, folder: str, now: str = NOW, table: str = STORE_TABLE,
               force: bool = False) -> DataFrame:
    """Load the applicant feature table of ``folder`` into the offline store, unless the store holds it already."""
    wanted = {"input": folder, "now": str(now)}
    if force or not wanted.items() <= table_properties(spark, table).items():
        wide, _ = feature_table(spark, folder)
        _, report = ST.offline_store_load(spark, wide, table, now, properties=wanted)
        print(f"offline store {table}: {report}")
    return spark.table(table)


def offline_store_load(spark: SparkSession, folder: str, now: str = NOW) -> DataFrame:
    """Load the store and return every stored value in long form with its key and times."""
    stored = load_store(spark, folder, now, force=True)
    return to_long(stored, [ST.STORE_KEY, ST.CREATED, ST.EVENT_TIME])


def applicant_view(spark: SparkSession, table: str = STORE_TABLE) -> ST.FeatureView:
    return ST.store_view(table, spark.table(table).columns, APPLICANT_TTL)


def applicant_service(spark: SparkSession, table: str = STORE_TABLE) -> ST.FeatureService:
    return ST.FeatureService("applicant_service", (applicant_view(spark, table),))


def retrieve_training_rows(spark: SparkSession, folder: str, cutoff: str | None = None, as_of: str | None = None,
                           now: str = NOW, **matched: str) -> DataFrame:
    """Every field of the applicant service for stored rows older than ``cutoff``, as of ``as_of`` (default: ``now``).

    ``matched_time`` and ``matched_created`` may name columns for the times of the stored rows.
    """
    load_store(spark, folder, now)
    cutoff, as_of = cutoff or now, as_of or now
    service = applicant_service(spark)
    sql = ST.entity_sql(STORE_TABLE, as_of, cutoff)
    return ST.historical_features(spark, sql, service.views, as_of=as_of, **matched)


def retrieve_scoring_rows(spark: SparkSession, folder: str, as_of: str | None = None, now: str = NOW, **matched: str) -> DataFrame:
    """Latest stored features of the rows to score (stored after now + 1 year), as of one time."""
    load_store(spark, folder, now)
    as_of = as_of or add_months(utc(now), 36).isoformat()
    service = applicant_service(spark)
    sql = ST.entity_sql(STORE_TABLE, as_of, add_months(utc(now), 12), after=True)
    return ST.historical_features(spark, sql, service.views, as_of=as_of, **matched)


def _retrieved_long(df: DataFrame) -> DataFrame:
    return to_long(df, [ST.STORE_KEY, ST.EVENT_TIME])


def features_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Training retrieval in long form: key, as-of time, feature, value."""
    return _retrieved_long(retrieve_training_rows(spark, folder))


def features_as_of_now(spark: SparkSession, folder: str) -> DataFrame:
    """Inference retrieval in long form: key, as-of time, feature, value."""
    return _retrieved_long(retrieve_scoring_rows(spark, folder))


def driver_stats_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save the hourly driver statistics as a managed table and read it back by name."""
    stats = read_raw(spark, folder, "driver_stats")
    save_table(stats, DRIVER_TABLE)
    return spark.table(DRIVER_TABLE)


def driver_view(stats: DataFrame) -> ST.FeatureView:
    return ST.FeatureView(
        "driver_hourly_stats", ST.Entity("driver", ("driver_id",)),
        ST.Source(frame=stats, timestamp_field=ST.EVENT_TIME, created_timestamp_column=ST.CREATED),
        DRIVER_FEATURES, DRIVER_TTL,
    )


DRIVER_REFS = [f"driver_hourly_stats:{f}" for f in DRIVER_FEATURES]


def features_by_refs(spark: SparkSession, folder: str, **matched: str) -> DataFrame:
    """Point-in-time driver features for the labelled entity rows (labels pass through)."""
    stats = read_raw(spark, folder, "driver_stats")
    requests = read_raw(spark, folder, "driver_requests")
    return ST.historical_features(spark, requests, [driver_view(stats)], DRIVER_REFS, **matched)


def features_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled entity rows with the driver features that had been written by then.

    ``leaked`` marks rows where retrieval that ignores writing times gives other values, so a model
    trained on those would have seen later knowledge.
    """
    view = driver_view(read_raw(spark, folder, "driver_stats"))
    known = ST.historical_features(spark, read_raw(spark, folder, "driver_requests"), [view], DRIVER_REFS, as_known=True)
    both = ST.historical_features(spark, known, [view], DRIVER_REFS, full_names=True)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{view.name}__{c}")) for c in DRIVER_FEATURES])
    rows = both.select(*known.columns, (~same).alias("leaked")).checkpoint()
    print(f"{rows.where('leaked').count()} of {rows.count()} rows would leak later knowledge")
    return rows


def store_history_compact(spark: SparkSession, folder: str, keep_from: str = "2026-05-01T00:00:00Z") -> DataFrame:
    """Replace the stored driver history by the rows that retrieval from ``keep_from`` on can still return."""
    save_table(read_raw(spark, folder, "driver_stats"), HISTORY_TABLE)
    stored = spark.table(HISTORY_TABLE)
    before = stored.count()
    save_table(retrievable_rows(stored, "driver_id", ST.EVENT_TIME, ST.CREATED, DRIVER_FEATURES, keep_from, DRIVER_TTL), HISTORY_TABLE)
    drop_earlier_versions(spark, HISTORY_TABLE)
    kept = spark.table(HISTORY_TABLE)
    print(f"driver history: {before} rows before, {kept.count()} after")
    return kept


def store_point_in_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each row that the training, scoring and driver retrievals returned holds the latest lawful values."""
    times = {"matched_time": "matched_event_timestamp", "matched_created": "matched_created"}
    driver, applicants = driver_view(read_raw(spark, folder, "driver_stats")), None
    audits = []
    for name, retrieve in [("features_by_refs", features_by_refs), ("features_by_service", retrieve_training_rows), ("features_as_of_now", retrieve_scoring_rows)]:
        rows = retrieve(spark, folder, **times)
        view = driver if name == "features_by_refs" else (applicants := applicants or applicant_view(spark))
        audits.append(audit_retrieval(rows, view, **times).select(F.lit(name).alias("retrieval"), "*"))
    report = reduce(DataFrame.unionByName, audits).checkpoint()
    for row in report.groupBy("retrieval").agg(F.count_if(~F.col("lawful")).alias("unlawful"), F.count("*").alias("rows")).collect():
        print(f"{row['retrieval']}: {row['unlawful']} of {row['rows']} rows are unlawful")
    return report


ZONE_FEATURES = ("conv_rate", "trips")
ZONE_TTL = timedelta(days=3)


def driver_services(spark: SparkSession, folder: str) -> dict[str, ST.FeatureService]:
    """The feature services over driver statistics, by name."""
    hourly = driver_view(read_raw(spark, folder, "driver_stats"))
    zones = ST.FeatureView(
        "driver_zone_stats", ST.Entity("driver_in_zone", ("driver_id", "zone_id")),
        ST.Source(frame=read_raw(spark, folder, "driver_zone_stats")), ZONE_FEATURES, ZONE_TTL,
    )
    return {s.name: s for s in [ST.FeatureService("trip_service", (hourly, zones))]}


def features_multi_view(spark: SparkSession, folder: str, service: str = "trip_service") -> DataFrame:
    """Trip requests with the driver's features and those of the driver in the zone, each matched on its own."""
    views = driver_services(spark, folder)[service].views
    return ST.historical_features(spark, read_raw(spark, folder, "trip_requests"), views, full_names=True)


def driver_features_as_of_now(spark: SparkSession, folder: str, as_of: str = NOW) -> DataFrame:
    """Driver features for every entity row at one shared as-of time."""
    from fincairn.functions.timecalc import ts_literal

    stats = read_raw(spark, folder, "driver_stats")
    requests = read_raw(spark, folder, "driver_requests").withColumn(ST.EVENT_TIME, ts_literal(as_of))
    return ST.historical_features(spark, requests, [driver_view(stats)], DRIVER_REFS, as_of=as_of)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Newest row per driver, written as a snapshot table and read back."""
    stats = read_raw(spark, folder, "driver_stats")
    save_table(ST.latest_snapshot(stats), SNAPSHOT_TABLE)
    return spark.table(SNAPSHOT_TABLE)


def materialize_incremental(spark: SparkSession, folder: str, start: str = "2026-05-01T00:00:00Z",
                            end: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """Snapshot of rows before ``start``, then the window [start, end) upserted into it."""
    from fincairn.functions.timecalc import ts_literal

    stats = read_raw(spark, folder, "driver_stats")
    before = ST.latest_snapshot(stats.where(F.col(ST.EVENT_TIME) < ts_literal(start)))
    save_table(before, MATERIALIZED_TABLE, next_start=utc(start).isoformat())
    return ST.materialize_incremental(spark, MATERIALIZED_TABLE, stats, start, end)


def store_spot_check(spark: SparkSession, folder: str, keys: list[int] | None = None) -> DataFrame:
    """Retrieve listed applicants from the store and count columns that differ from the feature table."""
    wide, _ = feature_table(spark, folder)
    if keys is None:
        train = read_raw(spark, folder, "application_train")
        keys = [r[0] for r in train.select("SK_ID_CURR").orderBy("SK_ID_CURR").limit(3).collect()]
    load_store(spark, folder)
    from fincairn.functions.timecalc import ts_literal

    entities = spark.createDataFrame([(int(k),) for k in keys], f"{ST.STORE_KEY} bigint").withColumn(ST.EVENT_TIME, ts_literal(NOW))
    retrieved = ST.historical_features(spark, entities, applicant_service(spark).views, matched_time="__matched", as_of=NOW)
    return ST.spot_check(retrieved, wide, keys, ST.STORE_KEY, "SK_ID_CURR", "__matched")


def store_roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature column, the applicants whose stored value differs from the feature table."""
    wide, _ = feature_table(spark, folder)
    stored = load_store(spark, folder)
    return ST.roundtrip_mismatches(stored, wide, ST.STORE_KEY, "SK_ID_CURR")


def _split_build(spark: SparkSession, folder: str, split: str) -> tuple[DataFrame, FeatureBuild]:
    """The feature table of one application split, learnt from its applicants alone, under the store's names."""
    tables = read_raw_tables(spark, folder, schemas.CREDIT_TABLES)
    other = {"application_train": "application_test", "application_test": "application_train"}[split]
    tables = child_rows_of(tables[split].select("SK_ID_CURR").distinct(), tables) | {split: tables[split], other: tables[other].where("false")}
    done = build(spark, tables, fresh_path(spark, f"{split}_features"))
    wide = done.table(spark)
    return wide.toDF(*normalize_names(wide.columns).values()), done


def declared_view_load(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the applicant view's fields from the training build, and load a build of the applicants to score under them.

    The declaration is saved with the view, the loaded rows go to ``SCORING_TABLE``, and the report has a row for each field.
    """
    training, done = _split_build(spark, folder, "application_train")
    # Employment days are missing for people without a job; the number of contact ways is a sum and stored as a double.
    whole = {f.name for f in training.schema[: done.model.own] if isinstance(f.dataType, IntegralType)} - {"days_employed"} | {"new_live_ind_sum"}
    fields = declare_fields(training, [ST.STORE_KEY], whole)
    view = ST.FeatureView("applicant_features", ST.Entity("applicant", (ST.STORE_KEY,)), ST.Source(table=SCORING_TABLE), tuple(fields.names), APPLICANT_TTL, fields)
    path = fresh_path(spark, "applicant_view")
    save_view(spark, view, path)
    view = load_view(spark, path)
    scoring, _ = _split_build(spark, folder, "application_test")
    save_table(declared_rows(scoring, view), SCORING_TABLE, dictionary=False, declaration=path)
    return declaration_report(scoring, view)
