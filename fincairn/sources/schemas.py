"""Declared schemas of the raw credit tables and the driver-statistics tables.

Jobs read raw tables with these schemas instead of inferring types, so a file
that does not fit fails loudly and no inference pass is spent.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "double": DoubleType(), "float": FloatType(),
    "string": StringType(), "timestamp": TimestampType(),
}

# Housing measures of the application table; each appears as _AVG, _MODE and _MEDI.
HOUSING_MEASURES = [
    "APARTMENTS", "BASEMENTAREA", "YEARS_BEGINEXPLUATATION", "YEARS_BUILD", "COMMONAREA",
    "ELEVATORS", "ENTRANCES", "FLOORSMAX", "FLOORSMIN", "LANDAREA", "LIVINGAPARTMENTS",
    "LIVINGAREA", "NONLIVINGAPARTMENTS", "NONLIVINGAREA",
]

# Document flags FLAG_DOCUMENT_2 .. FLAG_DOCUMENT_21 of the application table.
DOCUMENT_FLAGS = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]

# Contact flags of the application table that hold 0/1 numbers.
CONTACT_FLAGS = ["FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE", "FLAG_PHONE", "FLAG_EMAIL"]


def _application_columns(with_target: bool) -> list[tuple[str, str]]:
    cols: list[tuple[str, str]] = [("SK_ID_CURR", "bigint")]
    if with_target:
        cols.append(("TARGET", "int"))
    cols += [
        ("NAME_CONTRACT_TYPE", "string"), ("CODE_GENDER", "string"), ("FLAG_OWN_CAR", "string"),
        ("FLAG_OWN_REALTY", "string"), ("CNT_CHILDREN", "int"), ("AMT_INCOME_TOTAL", "double"),
        ("AMT_CREDIT", "double"), ("AMT_ANNUITY", "double"), ("AMT_GOODS_PRICE", "double"),
        ("NAME_TYPE_SUITE", "string"), ("NAME_INCOME_TYPE", "string"), ("NAME_EDUCATION_TYPE", "string"),
        ("NAME_FAMILY_STATUS", "string"), ("NAME_HOUSING_TYPE", "string"),
        ("REGION_POPULATION_RELATIVE", "double"), ("DAYS_BIRTH", "int"), ("DAYS_EMPLOYED", "int"),
        ("DAYS_REGISTRATION", "double"), ("DAYS_ID_PUBLISH", "int"), ("OWN_CAR_AGE", "double"),
    ]
    cols += [(c, "int") for c in CONTACT_FLAGS]
    cols += [
        ("OCCUPATION_TYPE", "string"), ("CNT_FAM_MEMBERS", "double"), ("REGION_RATING_CLIENT", "int"),
        ("REGION_RATING_CLIENT_W_CITY", "int"), ("WEEKDAY_APPR_PROCESS_START", "string"),
        ("HOUR_APPR_PROCESS_START", "int"), ("REG_REGION_NOT_LIVE_REGION", "int"),
        ("REG_REGION_NOT_WORK_REGION", "int"), ("LIVE_REGION_NOT_WORK_REGION", "int"),
        ("REG_CITY_NOT_LIVE_CITY", "int"), ("REG_CITY_NOT_WORK_CITY", "int"),
        ("LIVE_CITY_NOT_WORK_CITY", "int"), ("ORGANIZATION_TYPE", "string"),
        ("EXT_SOURCE_1", "double"), ("EXT_SOURCE_2", "double"), ("EXT_SOURCE_3", "double"),
    ]
    for m in HOUSING_MEASURES:
        cols += [(f"{m}_{suffix}", "double") for suffix in ("AVG", "MODE", "MEDI")]
    cols += [
        ("FONDKAPREMONT_MODE", "string"), ("HOUSETYPE_MODE", "string"), ("TOTALAREA_MODE", "double"),
        ("WALLSMATERIAL_MODE", "string"), ("EMERGENCYSTATE_MODE", "string"),
        ("OBS_30_CNT_SOCIAL_CIRCLE", "double"), ("DEF_30_CNT_SOCIAL_CIRCLE", "double"),
        ("OBS_60_CNT_SOCIAL_CIRCLE", "double"), ("DEF_60_CNT_SOCIAL_CIRCLE", "double"),
        ("DAYS_LAST_PHONE_CHANGE", "double"),
    ]
    cols += [(c, "int") for c in DOCUMENT_FLAGS]
    cols += [(f"AMT_REQ_CREDIT_BUREAU_{p}", "double") for p in ("HOUR", "DAY", "WEEK", "MON", "QRT", "YEAR")]
    return cols


_TABLES: dict[str, list[tuple[str, str]]] = {
    "application_train": _application_columns(True),
    "application_test": _application_columns(False),
    "bureau": [
        ("SK_ID_BUREAU", "bigint"), ("SK_ID_CURR", "bigint"), ("CREDIT_ACTIVE", "string"),
        ("CREDIT_CURRENCY", "string"), ("DAYS_CREDIT", "int"), ("CREDIT_DAY_OVERDUE", "int"),
        ("DAYS_CREDIT_ENDDATE", "double"), ("DAYS_ENDDATE_FACT", "double"),
        ("AMT_CREDIT_MAX_OVERDUE", "double"), ("CNT_CREDIT_PROLONG", "int"), ("AMT_CREDIT_SUM", "double"),
        ("AMT_CREDIT_SUM_DEBT", "double"), ("AMT_CREDIT_SUM_LIMIT", "double"),
        ("AMT_CREDIT_SUM_OVERDUE", "double"), ("CREDIT_TYPE", "string"), ("DAYS_CREDIT_UPDATE", "int"),
        ("AMT_ANNUITY", "double"),
    ],
    "bureau_balance": [("SK_ID_BUREAU", "bigint"), ("MONTHS_BALANCE", "int"), ("STATUS", "string")],
    "previous_application": [
        ("SK_ID_PREV", "bigint"), ("SK_ID_CURR", "bigint"), ("NAME_CONTRACT_TYPE", "string"),
        ("AMT_ANNUITY", "double"), ("AMT_APPLICATION", "double"), ("AMT_CREDIT", "double"),
        ("AMT_DOWN_PAYMENT", "double"), ("AMT_GOODS_PRICE", "double"),
        ("WEEKDAY_APPR_PROCESS_START", "string"), ("HOUR_APPR_PROCESS_START", "int"),
        ("FLAG_LAST_APPL_PER_CONTRACT", "string"), ("NFLAG_LAST_APPL_IN_DAY", "int"),
        ("RATE_DOWN_PAYMENT", "double"), ("RATE_INTEREST_PRIMARY", "double"),
        ("RATE_INTEREST_PRIVILEGED", "double"), ("NAME_CASH_LOAN_PURPOSE", "string"),
        ("NAME_CONTRACT_STATUS", "string"), ("DAYS_DECISION", "int"), ("NAME_PAYMENT_TYPE", "string"),
        ("CODE_REJECT_REASON", "string"), ("NAME_TYPE_SUITE", "string"), ("NAME_CLIENT_TYPE", "string"),
        ("NAME_GOODS_CATEGORY", "string"), ("NAME_PORTFOLIO", "string"), ("NAME_PRODUCT_TYPE", "string"),
        ("CHANNEL_TYPE", "string"), ("SELLERPLACE_AREA", "int"), ("NAME_SELLER_INDUSTRY", "string"),
        ("CNT_PAYMENT", "double"), ("NAME_YIELD_GROUP", "string"), ("PRODUCT_COMBINATION", "string"),
        ("DAYS_FIRST_DRAWING", "double"), ("DAYS_FIRST_DUE", "double"),
        ("DAYS_LAST_DUE_1ST_VERSION", "double"), ("DAYS_LAST_DUE", "double"),
        ("DAYS_TERMINATION", "double"), ("NFLAG_INSURED_ON_APPROVAL", "double"),
    ],
    "installments_payments": [
        ("SK_ID_PREV", "bigint"), ("SK_ID_CURR", "bigint"), ("NUM_INSTALMENT_VERSION", "double"),
        ("NUM_INSTALMENT_NUMBER", "int"), ("DAYS_INSTALMENT", "double"), ("DAYS_ENTRY_PAYMENT", "double"),
        ("AMT_INSTALMENT", "double"), ("AMT_PAYMENT", "double"),
    ],
    "pos_cash_balance": [
        ("SK_ID_PREV", "bigint"), ("SK_ID_CURR", "bigint"), ("MONTHS_BALANCE", "int"),
        ("CNT_INSTALMENT", "double"), ("CNT_INSTALMENT_FUTURE", "double"),
        ("NAME_CONTRACT_STATUS", "string"), ("SK_DPD", "int"), ("SK_DPD_DEF", "int"),
    ],
    "credit_card_balance": [
        ("SK_ID_PREV", "bigint"), ("SK_ID_CURR", "bigint"), ("MONTHS_BALANCE", "int"),
        ("AMT_BALANCE", "double"), ("AMT_CREDIT_LIMIT_ACTUAL", "bigint"),
        ("AMT_DRAWINGS_ATM_CURRENT", "double"), ("AMT_DRAWINGS_CURRENT", "double"),
        ("AMT_DRAWINGS_OTHER_CURRENT", "double"), ("AMT_DRAWINGS_POS_CURRENT", "double"),
        ("AMT_INST_MIN_REGULARITY", "double"), ("AMT_PAYMENT_CURRENT", "double"),
        ("AMT_PAYMENT_TOTAL_CURRENT", "double"), ("AMT_RECEIVABLE_PRINCIPAL", "double"),
        ("AMT_RECIVABLE", "double"), ("AMT_TOTAL_RECEIVABLE", "double"),
        ("CNT_DRAWINGS_ATM_CURRENT", "double"), ("CNT_DRAWINGS_CURRENT", "int"),
        ("CNT_DRAWINGS_OTHER_CURRENT", "double"), ("CNT_DRAWINGS_POS_CURRENT", "double"),
        ("CNT_INSTALMENT_MATURE_CUM", "double"), ("NAME_CONTRACT_STATUS", "string"),
        ("SK_DPD", "int"), ("SK_DPD_DEF", "int"),
    ],
    "driver_stats": [
        ("driver_id", "bigint"), ("event_timestamp", "timestamp"), ("created", "timestamp"),
        ("conv_rate", "float"), ("acc_rate", "float"), ("avg_daily_trips", "bigint"),
    ],
    "driver_requests": [
        ("driver_id", "bigint"), ("event_timestamp", "timestamp"),
        ("label_driver_reported_satisfaction", "int"),
    ],
    "driver_zone_stats": [
        ("driver_id", "bigint"), ("zone_id", "bigint"), ("event_timestamp", "timestamp"), ("created", "timestamp"),
        ("conv_rate", "float"), ("trips", "bigint"),
    ],
    "trip_requests": [
        ("request_id", "bigint"), ("driver_id", "bigint"), ("zone_id", "bigint"), ("event_timestamp", "timestamp"),
        ("label_trip_completed", "int"),
    ],
}

# The eight raw tables the applicant feature table is built from.
CREDIT_TABLES = [
    "application_train", "application_test", "bureau", "bureau_balance", "previous_application",
    "pos_cash_balance", "installments_payments", "credit_card_balance",
]

DRIVER_TABLES = ["driver_stats", "driver_requests"]


def table_names() -> list[str]:
    return list(_TABLES)


def ddl(table: str) -> str:
    """The declared schema of a raw table as a DDL string."""
    return ", ".join(f"`{name}` {typ}" for name, typ in _TABLES[table])


def schema(table: str) -> StructType:
    """The declared schema of a raw table."""
    return StructType([StructField(name, _TYPES[typ], True) for name, typ in _TABLES[table]])
