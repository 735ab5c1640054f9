"""Feature-engineering jobs over a folder of raw Parquet exports.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame.  Jobs that produce data-dependent feature sets return the long
form (key, feature, value) so their shape is stable whatever levels the data
holds; the wide feature table itself is what ``applicant_feature_table``
writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions import scalar as S
from fincairn.functions.names import columns_by_parts, normalize_names, quote
from fincairn.functions.timecalc import add_months, ts_literal, utc
from fincairn.operators import aggregation as A
from fincairn.operators.ordering import consecutive_row_number, head_rows, unique_row_id, zip_with_index
from fincairn.operators.reshape import to_long, to_long_typed
from fincairn.operators.states import group_states, merge_states, shifted
from fincairn.plans import credit, feature_build
from fincairn.plans.feature_build import FeatureBuild
from fincairn.session import fresh_path, input_tag, run_path, work_path
from fincairn.sources import schemas
from fincairn.sources.files import read_json, read_raw, read_raw_tables, write_json

KEY = credit.KEY

# Feature tables already written by this application, keyed by input folder and cap.
_WRITTEN: dict[tuple, FeatureBuild] = {}


def _tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return read_raw_tables(spark, folder, names)


def application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned and encoded application rows of both splits, long form."""
    t = _tables(spark, folder, ["application_train", "application_test"])
    wide, _ = credit.application_block(t["application_train"], t["application_test"])
    return to_long(wide, [KEY])


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Credits at other lenders per applicant (all, active, closed), long form."""
    t = _tables(spark, folder, ["bureau", "bureau_balance"])
    vocab = credit.fit_vocabulary(t)
    return to_long(credit.bureau_block(t["bureau"], t["bureau_balance"], vocab), [KEY])


def previous_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier applications per applicant (all, approved, refused), long form."""
    t = _tables(spark, folder, ["previous_application"])
    vocab = credit.fit_vocabulary(t)
    return to_long(credit.previous_block(t["previous_application"], vocab), [KEY])


def pos_cash_features(spark: SparkSession, folder: str) -> DataFrame:
    """Point-of-sale and cash loan snapshots per applicant, long form."""
    t = _tables(spark, folder, ["pos_cash_balance"])
    vocab = credit.fit_vocabulary(t)
    return to_long(credit.pos_cash_block(t["pos_cash_balance"], vocab), [KEY])


MONTH = "event_timestamp"


def monthly_versions(rows: DataFrame, spec: A.Spec, labels: dict[str, str], prefix: str, now: str, months: Sequence[int]) -> DataFrame:
    """The statistics of monthly rows as they were known at each of ``months`` (0 is the newest), with that month's time.

    ``MONTHS_BALANCE`` counts back from the month that is looked at.  Each row is read once, for the first month
    that knows it; later months merge what earlier ones hold.
    """
    known = F.filter(F.array(*map(F.lit, months)), lambda m: m >= F.col("MONTHS_BALANCE"))
    firsts = rows.where(F.col(KEY).isNotNull()).withColumn("__first", F.array_min(known)).where("__first is not null")
    states = group_states(firsts, [KEY, "__first"], [c for c, _ in spec])
    times = F.array(*[F.struct(F.lit(m).alias("back"), ts_literal(add_months(utc(now), m)).alias("time")) for m in months])
    seen = states.withColumn("__at", F.explode(F.filter(times, lambda t: t["back"] >= F.col("__first"))))
    seen = seen.withColumns({"MONTHS_BALANCE": shifted("MONTHS_BALANCE", F.col("__at.back")), MONTH: F.col("__at.time")})
    return merge_states(seen, [KEY, MONTH], spec, prefix, labels)


def monthly_feature_backfill(spark: SparkSession, folder: str, now: str = "2026-06-01T00:00:00Z",
                             months: Sequence[int] = tuple(range(0, -12, -1)), history: str | None = None) -> DataFrame:
    """Loan and card features of each applicant as they stood at each of ``months``, long form.

    The versions are written under ``history`` (default: a new folder), one table for each block and one
    partition for each month, so that running a month again replaces that month alone.  With its key and event
    time, such a table is a source for point-in-time retrieval.
    """
    t = _tables(spark, folder, ["pos_cash_balance", "credit_card_balance"])
    vocab = credit.fit_vocabulary(t)
    history = history or fresh_path(spark, "feature_history")
    long = []
    for name, prefix, of in [("pos_cash_balance", "POS_", credit.pos_cash_spec), ("credit_card_balance", "CC_", credit.credit_card_spec)]:
        versions = monthly_versions(*of(t[name], vocab), prefix, now, months).withColumn("month", F.date_format(MONTH, "yyyy-MM"))
        path = f"{history}/{name}"
        versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
        long.append(to_long(spark.read.schema(versions.schema).parquet(path).drop("month"), [KEY, MONTH]))
    return long[0].unionByName(long[1])


def select_by_pattern(spark: SparkSession, folder: str, included: Sequence[str] = ("FLAG_",),
                      excluded: Sequence[str] = ("FLAG_DOC", "_FLAG_")) -> DataFrame:
    """Application columns whose names hold every included and no excluded part, as text in long form."""
    app = read_raw(spark, folder, "application_train")
    chosen = columns_by_parts([c for c in app.columns if c != KEY], included, excluded)
    if not chosen:
        return app.where("false").select(KEY, F.lit("").alias("column"), F.lit(None).cast("string").alias("value"))
    return to_long(app.select(KEY, *chosen), [KEY], feature_col="column", value_type="string")


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Instalment payment features per applicant, one wide row each."""
    ins = read_raw(spark, folder, "installments_payments")
    return credit.installment_block(ins)


def credit_card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Card-balance statistics per applicant, long form."""
    t = _tables(spark, folder, ["credit_card_balance"])
    vocab = credit.fit_vocabulary(t)
    return to_long(credit.credit_card_block(t["credit_card_balance"], vocab), [KEY])


def capped_tables(tables: dict[str, DataFrame], n: int) -> dict[str, DataFrame]:
    """Each table cut to its first ``n`` rows in ascending order of all its columns (nulls first)."""
    return {
        name: df.orderBy(*[F.col(quote(c)).asc_nulls_first() for c in df.columns]).limit(n)
        for name, df in tables.items()
    }


def build_feature_table(spark: SparkSession, folder: str, cap: int | None = None) -> FeatureBuild:
    """Build the wide applicant feature table from a folder of raw tables and write it.

    Every build has a folder of its own, so that frames over an earlier one stay readable.  The one that replaces
    the others for this input is named in ``newest`` beside them; ``newest_build`` opens it in a later job.
    With ``cap`` every raw table is first cut to its first ``cap`` rows.
    """
    tables = _tables(spark, folder, schemas.CREDIT_TABLES)
    if cap is not None:
        tables = capped_tables(tables, cap)
    builds = _builds(spark, folder, cap)
    done = feature_build.build(spark, tables, f"{builds}/{uuid.uuid4().hex[:12]}")
    write_json(spark, {"path": done.path}, f"{builds}/newest")
    return done


def _builds(spark: SparkSession, folder: str, cap: int | None) -> str:
    return work_path(spark, "applicant_features" if cap is None else "applicant_features_debug", input_tag(folder))


def newest_build(spark: SparkSession, folder: str, cap: int | None = None) -> FeatureBuild:
    """The last feature table that any job wrote for this input."""
    return feature_build.load_build(spark, read_json(spark, f"{_builds(spark, folder, cap)}/newest")["path"])


def _memo(spark: SparkSession, folder: str, cap: int | None = None) -> tuple:
    return spark.sparkContext.applicationId, folder, cap


def feature_table(spark: SparkSession, folder: str, cap: int | None = None) -> tuple[DataFrame, credit.FeatureModel]:
    """The written wide feature table of a folder, built once per application and input."""
    memo = _memo(spark, folder, cap)
    if memo not in _WRITTEN:
        _WRITTEN[memo] = build_feature_table(spark, folder, cap=cap)
    return _WRITTEN[memo].table(spark), _WRITTEN[memo].model


def _rebuilt_long(spark: SparkSession, folder: str, cap: int | None = None) -> DataFrame:
    done = _WRITTEN[_memo(spark, folder, cap)] = build_feature_table(spark, folder, cap)
    return to_long(done.named(spark), [KEY])


def applicant_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the whole applicant feature table; return it in long form."""
    return _rebuilt_long(spark, folder)


def applicant_feature_table_debug(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    """The feature table on the first ``n`` rows of every raw table, written to a debug folder."""
    return _rebuilt_long(spark, folder, n)


def renewed_feature_table(spark: SparkSession, last: FeatureBuild, folder: str) -> DataFrame:
    """Bring an earlier build up to date with the raw tables of ``folder``; the table in long form.

    ``rebuilt`` marks the applicants whose child rows have changed since.
    """
    done = feature_build.renew(spark, last, _tables(spark, folder, schemas.CREDIT_TABLES), fresh_path(spark, "renewed_features"))
    rebuilt = done.rebuilt(spark).withColumn("rebuilt", F.lit(True))
    marked = done.named(spark).select(KEY).join(rebuilt, KEY, "left").select(KEY, F.coalesce("rebuilt", F.lit(False)).alias("rebuilt"))
    return to_long(done.named(spark), [KEY]).join(marked, KEY)


def two_level_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bureau statuses rolled up to credits and then to applicants, long form."""
    t = _tables(spark, folder, ["bureau", "bureau_balance"])
    levels = A.distinct_levels(t["bureau_balance"], ["STATUS"])["STATUS"]
    return to_long(credit.status_rollup_block(t["bureau"], t["bureau_balance"], levels), [KEY])


SEGMENT_SPEC: A.Spec = [("AMT_CREDIT", ["MAX", "MEAN"]), ("CNT_PAYMENT", ["SUM"])]


def segment_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Credit statistics of earlier applications over all, approved and refused rows, one pass."""
    prev = read_raw(spark, folder, "previous_application")
    segments = [
        A.Segment("ALL", "TRUE"),
        A.Segment("APPROVED", "NAME_CONTRACT_STATUS <=> 'Approved'"),
        A.Segment("REFUSED", "NAME_CONTRACT_STATUS <=> 'Refused'"),
    ]
    out = A.segment_agg(prev, KEY, SEGMENT_SPEC, segments)
    return out.select(KEY, *[F.col(c).cast("double").alias(c) for c in out.columns if c != KEY])


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each applicant's earlier applications at each contract status, long form."""
    prev = read_raw(spark, folder, "previous_application")
    return to_long(A.category_share(prev, KEY, "NAME_CONTRACT_STATUS"), [KEY])


def ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Application-to-credit ratio of each earlier application, IEEE at zero."""
    prev = read_raw(spark, folder, "previous_application")
    return prev.select("SK_ID_PREV", S.ratio("AMT_APPLICATION", "AMT_CREDIT").alias("APP_CREDIT_PERC"))


def row_kurtosis(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-corrected excess kurtosis across the twenty document flags."""
    app = read_raw(spark, folder, "application_train")
    return S.with_row_moments(app, schemas.DOCUMENT_FLAGS, "__doc_").select(
        KEY, S.kurtosis_from_moments("__doc_").alias("DOC_IND_KURT"))


def _applications(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder, ["application_train", "application_test"])
    return credit.stack_applications(t["application_train"], t["application_test"])


def group_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median income per organisation type over both application splits."""
    out = A.group_median(_applications(spark, folder), "ORGANIZATION_TYPE", "AMT_INCOME_TOTAL")
    return out.select("ORGANIZATION_TYPE", F.col("rows").cast("long").alias("applicants"), F.col("median").alias("median_income"))


def org_income_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median income per organisation type from mergeable sketches."""
    out = A.group_median_approx(_applications(spark, folder), "ORGANIZATION_TYPE", "AMT_INCOME_TOTAL")
    return out.select("ORGANIZATION_TYPE", F.col("rows").cast("long").alias("applicants"), F.col("median").alias("median_income"))


def factorize(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the goods category in order of first appearance by SK_ID_PREV (missing: -1)."""
    prev = read_raw(spark, folder, "previous_application")
    from fincairn.operators.encoding import factorize_codes

    return factorize_codes(prev, "NAME_GOODS_CATEGORY", "SK_ID_PREV").select(
        "SK_ID_PREV", F.col("NAME_GOODS_CATEGORY_CODE"))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Levels learnt on training applicants applied to the applicants to score, long form.

    The fitted vocabulary is saved under the shared work folder for later runs.
    """
    from fincairn.operators.encoding import OneHotVocabulary

    t = _tables(spark, folder, ["application_train", "application_test"])
    vocab = OneHotVocabulary.fit(t["application_train"], ["ORGANIZATION_TYPE", "NAME_INCOME_TYPE"])
    vocab.save(spark, run_path(spark, input_tag(folder), "one_hot_vocabulary"))
    encoded = vocab.transform(t["application_test"].select(KEY, "ORGANIZATION_TYPE", "NAME_INCOME_TYPE"))
    return to_long(encoded.drop("ORGANIZATION_TYPE", "NAME_INCOME_TYPE"), [KEY], value_type="int")


def normalize_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store names of every feature-table column; fails on colliding names."""
    _, model = feature_table(spark, folder)
    mapping = normalize_names(model.columns)
    return spark.createDataFrame(list(mapping.items()), "raw_name string, normalized_name string")


def synthetic_event_time(spark: SparkSession, folder: str, now: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """Synthetic event times: training rows before now, rows to score two years ahead."""
    from fincairn.plans.store import stamp_split

    t = _tables(spark, folder, ["application_train", "application_test"])
    train = stamp_split(t["application_train"].select(KEY), "train", now, key=KEY)
    test = stamp_split(t["application_test"].select(KEY), "test", now, key=KEY)
    return train.unionByName(test).select(KEY, "split", "event_timestamp")


def unique_row_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every instalment payment row with a unique 64-bit id."""
    return unique_row_id(read_raw(spark, folder, "installments_payments"))


INSTALMENT_ORDER = [
    "SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "NUM_INSTALMENT_VERSION", "DAYS_INSTALMENT",
    "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
]


def consecutive_row_number_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every instalment payment row numbered 1..N in a total order."""
    return consecutive_row_number(read_raw(spark, folder, "installments_payments"), INSTALMENT_ORDER)


def zip_with_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier applications indexed 0..N-1 by SK_ID_PREV."""
    prev = read_raw(spark, folder, "previous_application").select("SK_ID_PREV", KEY)
    return zip_with_index(prev, ["SK_ID_PREV"])


def head_rows_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` applicants by key, every column, long form."""
    return to_long_typed(head_rows(read_raw(spark, folder, "application_train"), [KEY], n), [KEY])


def drop_incomplete(spark: SparkSession, folder: str, subset: list[str] | None = None) -> DataFrame:
    """Applicants with no missing value in any column of ``subset`` (default: all)."""
    app = read_raw(spark, folder, "application_train")
    return app.na.drop(how="any", subset=subset).select(KEY, "TARGET")


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of every double column filled with that column's mean, long form."""
    from fincairn.operators.encoding import MeanImputer

    app = read_raw(spark, folder, "application_train")
    cols = _double_columns(app)
    filled = MeanImputer.fit(app, cols).transform(app.select(KEY, *cols))
    return to_long(filled, [KEY], feature_col="column")


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every double column scaled to [0, 1] by its minimum and maximum, long form."""
    from fincairn.operators.encoding import MinMaxScaling

    app = read_raw(spark, folder, "application_train")
    cols = _double_columns(app)
    scaled = MinMaxScaling.fit(app, cols).transform(app.select(KEY, *cols))
    return to_long(scaled, [KEY], feature_col="column")


def filter_not_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants without the placeholder gender code (missing codes kept)."""
    return credit.keep_applicants(read_raw(spark, folder, "application_train")).select(KEY, "CODE_GENDER")


PROFILE_TABLES = [
    "application_test", "application_train", "bureau", "bureau_balance", "credit_card_balance",
    "driver_requests", "driver_stats", "installments_payments", "pos_cash_balance", "previous_application",
]


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, type and non-null count of every column of every raw table."""
    return A.table_profile(_tables(spark, folder, PROFILE_TABLES))


# Id columns profiled per table.
ID_COLUMNS = {
    "application_train": ["SK_ID_CURR"], "application_test": ["SK_ID_CURR"],
    "bureau": ["SK_ID_CURR", "SK_ID_BUREAU"], "bureau_balance": ["SK_ID_BUREAU"],
    "previous_application": ["SK_ID_CURR", "SK_ID_PREV"], "pos_cash_balance": ["SK_ID_CURR", "SK_ID_PREV"],
    "installments_payments": ["SK_ID_CURR", "SK_ID_PREV"], "credit_card_balance": ["SK_ID_CURR", "SK_ID_PREV"],
    "driver_stats": ["driver_id"], "driver_requests": ["driver_id"],
}


def key_cardinality_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct count of every id column (HyperLogLog++), with exact row counts."""
    parts = []
    for table, cols in ID_COLUMNS.items():
        df = read_raw(spark, folder, table)
        aggs = [F.count(F.lit(1)).alias("rows")] + [F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(cols)]
        counted = df.agg(*aggs)
        entries = [F.struct(F.lit(c).alias("column"), F.col(f"d{i}").alias("d")) for i, c in enumerate(cols)]
        parts.append(counted.select(F.lit(table).alias("table"), "rows", F.explode(F.array(*entries)).alias("e")).select(
            "table", F.col("e.column").alias("column"), F.col("e.d").cast("long").alias("distinct_approx"),
            F.col("rows").cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_to_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Declared field types of the applicant table, and how many values do not fit them."""
    from fincairn.plans.store import conform_report

    return conform_report(read_raw(spark, folder, "application_train"), exclude=[KEY])
