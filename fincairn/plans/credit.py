"""Credit feature pipelines: raw applicant history to one wide feature row per applicant.

Each block turns one raw table (or a parent/child pair) into a DataFrame keyed
by ``SK_ID_CURR`` with one column per feature:

* ``application``  cleaned applicant rows, 16 derived features, codes and dummies;
* ``bureau``       credits at other lenders and their monthly statuses;
* ``previous``     earlier applications at the lender;
* ``pos_cash``     monthly point-of-sale and cash loan snapshots;
* ``installments`` instalment payments;
* ``credit_card``  monthly card balances.

``applicant_feature_table`` attaches every block to the kept applicants with
left joins on the one key, so the blocks (each already reduced to one row per
applicant by a partial-then-final aggregation) share one hash partitioning.

Anything learnt from data (category levels, first-appearance codes, medians,
fill values) is small, explicit metadata held in :class:`Vocabulary` and
:class:`ApplicationEncoding`, fitted once and reusable on new rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fincairn.functions import scalar as S
from fincairn.functions.names import quote, sql_string
from fincairn.operators import aggregation as A
from fincairn.sources.schemas import CONTACT_FLAGS, DOCUMENT_FLAGS

KEY = "SK_ID_CURR"
DAYS_SENTINEL = 365243

# Application strings encoded as first-appearance integer codes instead of dummies.
BINARY_CODED = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]

# Document flags dropped from the application block after the kurtosis is taken.
DROPPED_DOCUMENTS = [c for c in DOCUMENT_FLAGS if c != "FLAG_DOCUMENT_3"]

EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

# Numeric statistics of bureau credits, per applicant.
BUREAU_SPEC: A.Spec = [
    ("DAYS_CREDIT", ["MEAN", "VAR"]),
    ("DAYS_CREDIT_ENDDATE", ["MEAN"]),
    ("DAYS_CREDIT_UPDATE", ["MEAN"]),
    ("CREDIT_DAY_OVERDUE", ["MEAN"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["MEAN"]),
    ("AMT_CREDIT_SUM", ["MEAN", "SUM"]),
    ("AMT_CREDIT_SUM_DEBT", ["MEAN", "SUM"]),
    ("AMT_CREDIT_SUM_OVERDUE", ["MEAN"]),
    ("AMT_CREDIT_SUM_LIMIT", ["MEAN", "SUM"]),
    ("AMT_ANNUITY", ["MAX", "MEAN"]),
    ("CNT_CREDIT_PROLONG", ["SUM"]),
    ("MONTHS_BALANCE_MIN", ["MIN"]),
    ("MONTHS_BALANCE_MAX", ["MAX"]),
    ("MONTHS_BALANCE_SIZE", ["MEAN", "SUM"]),
]

# Numeric statistics of earlier applications, per applicant.
PREVIOUS_SPEC: A.Spec = [
    ("AMT_ANNUITY", ["MAX", "MEAN"]),
    ("AMT_APPLICATION", ["MAX", "MEAN"]),
    ("AMT_CREDIT", ["MAX", "MEAN"]),
    ("APP_CREDIT_PERC", ["MAX", "MEAN"]),
    ("AMT_DOWN_PAYMENT", ["MAX", "MEAN"]),
    ("AMT_GOODS_PRICE", ["MAX", "MEAN"]),
    ("HOUR_APPR_PROCESS_START", ["MAX", "MEAN"]),
    ("RATE_DOWN_PAYMENT", ["MAX", "MEAN"]),
    ("DAYS_DECISION", ["MAX", "MEAN"]),
    ("CNT_PAYMENT", ["MEAN", "SUM"]),
]

# Previous-application day columns that use 365243 for "none".
PREVIOUS_DAY_SENTINELS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE", "DAYS_TERMINATION"]

POS_SPEC: A.Spec = [
    ("MONTHS_BALANCE", ["MAX", "MEAN", "SIZE"]),
    ("SK_DPD", ["MAX", "MEAN"]),
    ("SK_DPD_DEF", ["MAX", "MEAN"]),
]

INSTALLMENT_SPEC: A.Spec = [
    ("NUM_INSTALMENT_VERSION", ["NUNIQUE"]),
    ("DPD", ["MAX", "MEAN", "SUM", "MIN", "STD"]),
    ("DBD", ["MAX", "MEAN", "SUM", "MIN", "STD"]),
    ("PAYMENT_PERC", ["MAX", "MEAN", "VAR", "MIN", "STD"]),
    ("PAYMENT_DIFF", ["MAX", "MEAN", "VAR", "MIN", "STD"]),
    ("AMT_INSTALMENT", ["MAX", "MEAN", "SUM", "MIN", "STD"]),
    ("AMT_PAYMENT", ["MIN", "MAX", "MEAN", "SUM", "STD"]),
    ("DAYS_ENTRY_PAYMENT", ["MAX", "MEAN", "SUM", "STD"]),
]

CREDIT_CARD_STATS = ["MAX", "MEAN", "SUM", "VAR"]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


# --------------------------------------------------------------------------------------------
# Vocabulary of the child tables
# --------------------------------------------------------------------------------------------


@dataclass
class Vocabulary:
    """Category levels of the child tables, keyed by (table, column); learnt once."""

    levels: dict[tuple[str, str], list[str]] = field(default_factory=dict)

    def get(self, table: str, column: str) -> list[str]:
        return self.levels[(table, column)]

    def learn(self, table: str, df: DataFrame, columns: Sequence[str]) -> None:
        missing = [c for c in columns if (table, c) not in self.levels]
        for c, lv in A.distinct_levels(df, missing).items():
            self.levels[(table, c)] = lv

    def to_json(self) -> dict:
        return {f"{t}.{c}": lv for (t, c), lv in self.levels.items()}

    @classmethod
    def from_json(cls, data: Mapping[str, list[str]]) -> Vocabulary:
        return cls({tuple(k.split(".", 1)): list(v) for k, v in data.items()})


def fit_vocabulary(tables: Mapping[str, DataFrame]) -> Vocabulary:
    """Learn every child-table level the feature blocks need, one job per table."""
    vocab = Vocabulary()
    if "bureau" in tables:
        vocab.learn("bureau", tables["bureau"], string_columns(tables["bureau"]))
    if "bureau_balance" in tables:
        vocab.learn("bureau_balance", tables["bureau_balance"], ["STATUS"])
    if "previous_application" in tables:
        vocab.learn("previous_application", tables["previous_application"], string_columns(tables["previous_application"]))
    if "pos_cash_balance" in tables:
        vocab.learn("pos_cash_balance", tables["pos_cash_balance"], ["NAME_CONTRACT_STATUS"])
    if "credit_card_balance" in tables:
        vocab.learn("credit_card_balance", tables["credit_card_balance"], ["NAME_CONTRACT_STATUS"])
    return vocab


# --------------------------------------------------------------------------------------------
# Application block
# --------------------------------------------------------------------------------------------


def keep_applicants(df: DataFrame) -> DataFrame:
    """Drop rows whose gender code is exactly the placeholder 'XNA'; missing codes stay."""
    return df.where(~F.col("CODE_GENDER").eqNullSafe(F.lit("XNA")))


def stack_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both application splits as one frame (the unlabelled split gets a NULL label)."""
    return train.unionByName(test, allowMissingColumns=True)


def clean_applications(df: DataFrame) -> DataFrame:
    """Gender filter and the 'not employed' sentinel as NULL."""
    df = keep_applicants(df)
    return df.withColumn("DAYS_EMPLOYED", S.sentinel_to_null("DAYS_EMPLOYED", DAYS_SENTINEL))


@dataclass
class ApplicationEncoding:
    """What the application block learns from data, fitted on the kept applicant rows."""

    dummy_levels: dict[str, list[str]]
    codes: dict[str, list[str]]
    income_by_org: dict[str, float | None]
    scores_std_mean: float | None

    def to_json(self) -> dict:
        return {
            "dummy_levels": self.dummy_levels,
            "codes": self.codes,
            "income_by_org": self.income_by_org,
            "scores_std_mean": self.scores_std_mean,
        }

    @classmethod
    def from_json(cls, data: Mapping) -> ApplicationEncoding:
        return cls(dict(data["dummy_levels"]), dict(data["codes"]), dict(data["income_by_org"]), data["scores_std_mean"])


def fit_application_encoding(clean: DataFrame) -> ApplicationEncoding:
    """Learn levels, first-appearance codes, median income per organisation and the std fill.

    Each piece is bounded by the number of category levels; medians are exact
    and computed without holding an organisation's rows in one task.
    """
    strings = string_columns(clean)
    first = A.first_appearance_levels(clean, strings, KEY)
    dummy_cols = [c for c in strings if c not in BINARY_CODED]
    dummy_levels = {c: sorted(first[c]) for c in dummy_cols}
    codes = {c: first[c] for c in BINARY_CODED if c in first}
    medians = A.group_median(clean, "ORGANIZATION_TYPE", "AMT_INCOME_TOTAL").collect()
    income_by_org = {r["ORGANIZATION_TYPE"]: r["median"] for r in medians}
    std_mean = with_row_statistics(clean).select(F.avg(scores_std()).alias("m")).first()["m"]
    return ApplicationEncoding(dummy_levels, codes, income_by_org, std_mean)


def _literal_map(mapping: Mapping, value_type: str) -> Column:
    """A map literal from text keys to values, built as one SQL expression."""
    if not mapping:
        return F.expr(f"CAST(map() AS map<string,{value_type}>)")
    items = []
    for k, v in mapping.items():
        val = "NULL" if v is None else repr(float(v)) if value_type == "double" else str(int(v))
        if val in ("inf", "-inf", "nan"):
            val = f"CAST('{val}' AS DOUBLE)"
        items.append(f"{sql_string(k)}, CAST({val} AS {value_type})")
    return F.expr(f"map({', '.join(items)})")


def with_row_statistics(clean: DataFrame) -> DataFrame:
    """Add the row moments of the document flags and external scores used by derived features."""
    df = S.with_row_moments(clean, DOCUMENT_FLAGS, "__doc_", fourth=True)
    return S.with_row_moments(df, EXT_SOURCES, "__ext_", fourth=False)


def scores_std() -> Column:
    return S.std_from_moments("__ext_")


def new_feature_exprs(enc: ApplicationEncoding) -> list[tuple[str, Column]]:
    """The 16 derived application features, in their published order.

    Expects the columns added by :func:`with_row_statistics`.
    """
    org_map = _literal_map(enc.income_by_org, "double")
    std = scores_std()
    if enc.scores_std_mean is not None:
        std = F.coalesce(std, F.lit(float(enc.scores_std_mean)))
    return [
        ("NEW_CREDIT_TO_ANNUITY_RATIO", S.ratio("AMT_CREDIT", "AMT_ANNUITY")),
        ("NEW_CREDIT_TO_GOODS_RATIO", S.ratio("AMT_CREDIT", "AMT_GOODS_PRICE")),
        ("NEW_DOC_IND_KURT", S.kurtosis_from_moments("__doc_")),
        ("NEW_LIVE_IND_SUM", S.row_sum(CONTACT_FLAGS)),
        ("NEW_INC_PER_CHLD", S.smoothed_ratio("AMT_INCOME_TOTAL", "CNT_CHILDREN")),
        ("NEW_INC_BY_ORG", F.try_element_at(org_map, F.col("ORGANIZATION_TYPE"))),
        ("NEW_EMPLOY_TO_BIRTH_RATIO", S.ratio("DAYS_EMPLOYED", "DAYS_BIRTH")),
        ("NEW_ANNUITY_TO_INCOME_RATIO", S.smoothed_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL")),
        ("NEW_SOURCES_PROD", S.product(*EXT_SOURCES)),
        ("NEW_EXT_SOURCES_MEAN", S.row_mean(EXT_SOURCES)),
        ("NEW_SCORES_STD", std),
        ("NEW_CAR_TO_BIRTH_RATIO", S.ratio("OWN_CAR_AGE", "DAYS_BIRTH")),
        ("NEW_CAR_TO_EMPLOY_RATIO", S.ratio("OWN_CAR_AGE", "DAYS_EMPLOYED")),
        ("NEW_PHONE_TO_BIRTH_RATIO", S.ratio("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH")),
        ("NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER", S.ratio("DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED")),
        ("NEW_CREDIT_TO_INCOME_RATIO", S.ratio("AMT_CREDIT", "AMT_INCOME_TOTAL")),
    ]


def transform_applications(clean: DataFrame, enc: ApplicationEncoding, with_target: bool = True) -> DataFrame:
    """Apply a fitted encoding to cleaned applicant rows: projections only, no shuffle.

    Column order: key, label, pass-through columns (codes in place), the 16
    derived features, then the dummies of each string column in sorted level order.
    """
    fields = clean.schema.fields
    names = [f.name for f in fields]
    out: list[Column] = [F.col(KEY)]
    if with_target:
        out.append(F.col("TARGET") if "TARGET" in names else F.lit(None).cast("int").alias("TARGET"))
    dummy_cols = list(enc.dummy_levels)
    for f in fields:
        name = f.name
        if name in (KEY, "TARGET") or name in DROPPED_DOCUMENTS or name in dummy_cols:
            continue
        if name in BINARY_CODED:
            code_map = _literal_map({lv: i for i, lv in enumerate(enc.codes.get(name, []))}, "bigint")
            out.append(F.coalesce(F.try_element_at(code_map, F.col(name)), F.lit(-1).cast("bigint")).alias(name))
        elif isinstance(f.dataType, StringType):
            continue
        else:
            out.append(F.col(quote(name)))
    out += [expr.alias(name) for name, expr in new_feature_exprs(enc)]
    for c in dummy_cols:
        for lv in enc.dummy_levels[c]:
            out.append(A.indicator(c, lv).alias(A.level_name(c, lv)))
    return with_row_statistics(clean).select(*out)


def application_block(train: DataFrame, test: DataFrame,
                      enc: ApplicationEncoding | None = None) -> tuple[DataFrame, ApplicationEncoding]:
    """The application block over both splits, fitting the encoding unless one is given."""
    clean = clean_applications(stack_applications(train, test))
    if enc is None:
        enc = fit_application_encoding(clean)
    return transform_applications(clean, enc), enc


# --------------------------------------------------------------------------------------------
# Child-table blocks
# --------------------------------------------------------------------------------------------


def credit_month_rollup(bureau_balance: DataFrame, status_levels: Sequence[str]) -> DataFrame:
    """Per bureau credit: first and last month, month count and the share of each status.

    The shares are columns ``STATUS_SHARE_0``, ``STATUS_SHARE_1``, ... in the order of ``status_share_labels``.
    """
    shares = A.share_exprs("STATUS", status_levels)
    return (
        bureau_balance.where(F.col("SK_ID_BUREAU").isNotNull())
        .groupBy("SK_ID_BUREAU")
        .agg(
            F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
            F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
            F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
            *[share.alias(f"STATUS_SHARE_{n}") for n, share in enumerate(shares)],
        )
    )


def status_share_labels(status_levels: Sequence[str]) -> dict[str, str]:
    """The feature name of each share column of ``credit_month_rollup``."""
    return {f"STATUS_SHARE_{n}": name for n, name in enumerate(A.share_names("STATUS", status_levels))}


def bureau_block(bureau: DataFrame, bureau_balance: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Credits at other lenders: all (BURO_), active (ACTIVE_) and closed (CLOSED_).

    Monthly statuses are first rolled up per credit and attached to the credit,
    so the applicant-level status features are an unweighted mean of
    per-credit shares.  Months of credits missing from bureau are ignored.
    """
    status = vocab.get("bureau_balance", "STATUS")
    months = credit_month_rollup(bureau_balance, status)
    credits = bureau.join(months, "SK_ID_BUREAU", "left")
    cats = [c for c in string_columns(bureau)]
    labels = status_share_labels(status)
    exprs = A.spec_exprs(BUREAU_SPEC, "BURO_")
    for c in cats:
        exprs += A.share_exprs(c, vocab.get("bureau", c), "BURO_")
    exprs += A.spec_exprs([(s, ["MEAN"]) for s in labels], "BURO_", labels=labels)
    exprs += A.spec_exprs(BUREAU_SPEC, "ACTIVE_", "CREDIT_ACTIVE <=> 'Active'")
    exprs += A.spec_exprs(BUREAU_SPEC, "CLOSED_", "CREDIT_ACTIVE <=> 'Closed'")
    return credits.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*exprs)


def status_rollup_block(bureau: DataFrame, bureau_balance: DataFrame, status_levels: Sequence[str]) -> DataFrame:
    """Monthly statuses rolled up to credits and then to applicants.

    Per applicant: ``STATUS_{level}_MEAN_MEAN``, the mean over its credits of
    each credit's status share, and ``MONTHS_BALANCE_SIZE_SUM``, its total months.
    """
    months = credit_month_rollup(bureau_balance, status_levels)
    credits = bureau.select("SK_ID_BUREAU", KEY).join(months, "SK_ID_BUREAU", "left")
    labels = status_share_labels(status_levels)
    exprs = A.spec_exprs([(s, ["MEAN"]) for s in labels], labels=labels)
    exprs += A.spec_exprs([("MONTHS_BALANCE_SIZE", ["SUM"])])
    return credits.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*exprs)


def previous_rows(previous: DataFrame) -> DataFrame:
    """Earlier applications with sentinel days as NULL and the application-to-credit ratio."""
    cleaned = previous.withColumns({c: S.sentinel_to_null(c, DAYS_SENTINEL) for c in PREVIOUS_DAY_SENTINELS})
    return cleaned.withColumn("APP_CREDIT_PERC", S.ratio("AMT_APPLICATION", "AMT_CREDIT"))


def previous_block(previous: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Earlier applications: all (PREV_, with status and category shares), approved and refused."""
    rows = previous_rows(previous)
    exprs = A.spec_exprs(PREVIOUS_SPEC, "PREV_")
    for c in string_columns(previous):
        exprs += A.share_exprs(c, vocab.get("previous_application", c), "PREV_")
    exprs += A.spec_exprs(PREVIOUS_SPEC, "APPROVED_", "NAME_CONTRACT_STATUS <=> 'Approved'")
    exprs += A.spec_exprs(PREVIOUS_SPEC, "REFUSED_", "NAME_CONTRACT_STATUS <=> 'Refused'")
    return rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*exprs)


def with_statuses(df: DataFrame, levels: Sequence[str]) -> tuple[DataFrame, dict[str, str]]:
    """The rows with a 0/1 column for each contract status and for a missing one, and the names of these in features."""
    statuses = [*levels, None]
    dummies = {f"STATUS_{n}": A.indicator("NAME_CONTRACT_STATUS", lv) for n, lv in enumerate(statuses)}
    return df.withColumns(dummies), {f"STATUS_{n}": A.level_name("NAME_CONTRACT_STATUS", lv) for n, lv in enumerate(statuses)}


def pos_cash_spec(pos: DataFrame, vocab: Vocabulary) -> tuple[DataFrame, A.Spec, dict[str, str]]:
    """Rows, statistics and labels that give the features of ``pos_cash_block``."""
    rows, labels = with_statuses(pos, vocab.get("pos_cash_balance", "NAME_CONTRACT_STATUS"))
    return rows, [*POS_SPEC, *((c, ["MEAN"]) for c in labels)], labels


def pos_cash_block(pos: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Monthly point-of-sale and cash snapshots: months, days past due, status mix, row count."""
    exprs = A.spec_exprs(POS_SPEC, "POS_")
    exprs += A.share_exprs("NAME_CONTRACT_STATUS", vocab.get("pos_cash_balance", "NAME_CONTRACT_STATUS"), "POS_")
    exprs.append(F.count(F.lit(1)).alias("POS_COUNT"))
    return pos.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*exprs)


def installment_rows(ins: DataFrame) -> DataFrame:
    """Per payment: paid share, underpayment, days past due and days before due."""
    return ins.withColumns({
        "PAYMENT_PERC": S.ratio("AMT_PAYMENT", "AMT_INSTALMENT"),
        "PAYMENT_DIFF": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"),
        "DPD": S.positive_part(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")),
        "DBD": S.positive_part(F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT")),
    })


def installment_block(ins: DataFrame) -> DataFrame:
    """Instalment payments: lateness, earliness, underpayment, amounts and a row count.

    The one distinct count is planned by Spark as a pre-aggregation on
    (applicant, version), so an applicant with a large share of the payments
    is still reduced map-side before the shuffle.
    """
    rows = installment_rows(ins)
    exprs = A.spec_exprs(INSTALLMENT_SPEC, "INSTAL_")
    exprs.append(F.count(F.lit(1)).alias("INSTAL_COUNT"))
    return rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*exprs)


def credit_card_spec(cc: DataFrame, vocab: Vocabulary) -> tuple[DataFrame, A.Spec, dict[str, str]]:
    """Rows, statistics and labels that give the features of ``credit_card_block``."""
    numeric = [c for c in cc.columns if c not in ("SK_ID_PREV", KEY, "NAME_CONTRACT_STATUS")]
    rows, labels = with_statuses(cc, vocab.get("credit_card_balance", "NAME_CONTRACT_STATUS"))
    return rows, [(c, CREDIT_CARD_STATS) for c in [*numeric, *labels]], labels


def credit_card_block(cc: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Four statistics of every card column and status dummy, plus a row count."""
    rows, spec, labels = credit_card_spec(cc, vocab)
    exprs = A.spec_exprs(spec, "CC_", labels=labels)
    exprs.append(F.count(F.lit(1)).alias("CC_COUNT"))
    return rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*exprs)


# --------------------------------------------------------------------------------------------
# The whole table
# --------------------------------------------------------------------------------------------


@dataclass
class FeatureModel:
    """Everything the feature table learns from data, so new applicants get the same columns."""

    application: ApplicationEncoding
    vocabulary: Vocabulary
    #: The names of the table's columns in order, of which the first ``own`` come from the application itself.
    columns: list[str] = field(default_factory=list)
    own: int = 0

    def to_json(self) -> dict:
        return {"application": self.application.to_json(), "vocabulary": self.vocabulary.to_json(),
                "columns": self.columns, "own": self.own}

    @classmethod
    def from_json(cls, data: Mapping) -> FeatureModel:
        return cls(ApplicationEncoding.from_json(data["application"]), Vocabulary.from_json(data["vocabulary"]),
                   list(data["columns"]), data["own"])


def child_blocks(tables: Mapping[str, DataFrame], vocab: Vocabulary) -> list[DataFrame]:
    """The five child-table blocks, in table order."""
    return [
        bureau_block(tables["bureau"], tables["bureau_balance"], vocab),
        previous_block(tables["previous_application"], vocab),
        pos_cash_block(tables["pos_cash_balance"], vocab),
        installment_block(tables["installments_payments"]),
        credit_card_block(tables["credit_card_balance"], vocab),
    ]


def attach_blocks(base: DataFrame, blocks: Sequence[DataFrame]) -> DataFrame:
    """Left-join blocks to the base rows on the applicant key: one row per base row.

    An applicant with no child rows keeps every column of that block NULL,
    counts included.
    """
    parts = [base, *blocks]
    places = [[n for n, c in enumerate(part.columns) if c != KEY] for part in parts]
    out = None
    # A part travels through the joins as one struct, so that no join copies hundreds of columns one by one.
    for i, (part, at) in enumerate(zip(parts, places, strict=True)):
        plain = part.toDF(*[c if c == KEY else f"f{n}" for n, c in enumerate(part.columns)])
        packed = plain.select(KEY, F.struct(*[f"f{n}" for n in at]).alias(f"part{i}"))
        out = packed if out is None else out.join(packed, KEY, "left")
    return out.select(KEY, *[F.col(f"part{i}.f{n}").alias(part.columns[n]) for i, (part, at) in enumerate(zip(parts, places, strict=True)) for n in at])


def applicant_feature_table(tables: Mapping[str, DataFrame],
                            model: FeatureModel | None = None) -> tuple[DataFrame, FeatureModel]:
    """The wide applicant feature table from the eight raw credit tables."""
    if model is None:
        vocab = fit_vocabulary(tables)
        app, enc = application_block(tables["application_train"], tables["application_test"])
        model = FeatureModel(enc, vocab)
    else:
        app, _ = application_block(tables["application_train"], tables["application_test"], model.application)
    wide = attach_blocks(app, child_blocks(tables, model.vocabulary))
    return wide, replace(model, columns=wide.columns, own=len(app.columns))


def child_rows_of(keys: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with only those child rows that belong to the applicants in ``keys``."""
    scoped = {name: (df.join(keys, KEY, "left_semi") if KEY in df.columns else df) for name, df in tables.items()}
    credits = scoped["bureau"].select("SK_ID_BUREAU")
    scoped["bureau_balance"] = tables["bureau_balance"].join(credits, "SK_ID_BUREAU", "left_semi")
    return scoped


def level_siblings(vocab: Vocabulary) -> dict[str, str]:
    """For each child feature that stands for a category level: the feature of the same category's missing values.

    An applicant none of whose rows has a level has 0 there, or nothing if it has no such rows at all.  The
    sibling is null in just these cases, whatever the applicant's levels are.
    """
    families = [(A.share_names(c, vocab.get("bureau", c), "BURO_")) for t, c in vocab.levels if t == "bureau"]
    families += [A.share_names(c, vocab.get("previous_application", c), "PREV_") for t, c in vocab.levels if t == "previous_application"]
    families.append(A.share_names("NAME_CONTRACT_STATUS", vocab.get("pos_cash_balance", "NAME_CONTRACT_STATUS"), "POS_"))
    families.append([f"BURO_{name}_MEAN" for name in A.share_names("STATUS", vocab.get("bureau_balance", "STATUS"))])
    statuses = [*vocab.get("credit_card_balance", "NAME_CONTRACT_STATUS"), None]
    families += [[f"CC_{A.level_name('NAME_CONTRACT_STATUS', level)}_{stat}" for level in statuses] for stat in CREDIT_CARD_STATS]
    return {name: family[-1] for family in families for name in family}


def features_for_applicants(applicants: DataFrame, blocks: Sequence[DataFrame], model: FeatureModel) -> DataFrame:
    """Feature rows for new applicant rows with a fitted model, from the ``child_blocks`` of all applicants.

    The blocks are first reduced to the given applicants, so scoring a small batch does not join everyone's.
    """
    clean = clean_applications(applicants)
    own = [block.join(clean.select(KEY), KEY, "left_semi") for block in blocks]
    return attach_blocks(transform_applications(clean, model.application), own)
