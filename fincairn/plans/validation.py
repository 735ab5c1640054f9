"""Checks of the raw credit tables before a build, with the failing rows set aside.

Each table is reduced to its distinct rows and their number of copies first, so a row that is repeated very
often is one row in everything that follows.  The checks:

* ``repeat``        copies beyond the first of rows that are equal in every column;
* ``no_applicant``  the applicant is in neither application table;
* ``no_parent``     the credit or loan that the row belongs to is missing from its own table;
* ``other_owner``   the loan exists, but belongs to another applicant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.session import fresh_path
from fincairn.sources import schemas
from fincairn.sources.files import read_raw_tables

APPLICANT, LOAN, CREDIT = "SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU"
LOAN_TABLES = ["pos_cash_balance", "installments_payments", "credit_card_balance"]

CHECKS: dict[str, list[str]] = {
    "application_train": ["repeat"],
    "application_test": ["repeat"],
    "bureau": ["repeat", "no_applicant"],
    "bureau_balance": ["repeat", "no_parent"],
    "previous_application": ["repeat", "no_applicant"],
} | {t: ["repeat", "no_applicant", "no_parent", "other_owner"] for t in LOAN_TABLES}


def _known(rows: DataFrame, parents: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Mark the rows whose ``keys`` occur in ``parents``."""
    return rows.join(parents.select(*keys).distinct().withColumn(name, F.lit(True)), keys, "left").fillna(False, [name])


def checked_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The rows of a table with ``copies`` (how many equal rows one stands for) and ``failed`` (its failed checks).

    The first copy of a repeated row is kept apart from the others, which fail ``repeat``.
    """
    columns = tables[name].columns
    rows = tables[name].groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    failed = {}
    if "no_applicant" in CHECKS[name]:
        applicants = tables["application_train"].select(APPLICANT).union(tables["application_test"].select(APPLICANT))
        rows = _known(rows, applicants, [APPLICANT], "__applicant")
        failed["no_applicant"] = ~F.col("__applicant")
    if "no_parent" in CHECKS[name]:
        parent, key = ("bureau", CREDIT) if name == "bureau_balance" else ("previous_application", LOAN)
        rows = _known(rows, tables[parent], [key], "__parent")
        failed["no_parent"] = ~F.col("__parent")
    if "other_owner" in CHECKS[name]:
        rows = _known(rows, tables["previous_application"], [LOAN, APPLICANT], "__owner")
        failed["other_owner"] = F.col("__parent") & ~F.col("__owner")
    faults = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(bad, F.lit(check)) for check, bad in failed.items()]))
    first = F.struct(F.lit(1).cast("long").alias("copies"), faults.alias("failed"))
    others = F.struct((F.col("copies") - 1).alias("copies"), F.concat(F.array(F.lit("repeat")), faults).alias("failed"))
    parts = F.filter(F.array(first, others), lambda part: part["copies"] > 0)
    return rows.select(*columns, F.inline(parts))


def validate_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check the raw credit tables of a folder; per table and check the number of rows and of failing rows.

    Every table is written under ``out_dir`` (default: a new folder) in two parts: ``passed=true`` holds the rows
    that pass every check, ``passed=false`` those set aside, with the checks that they fail.  Summed over
    ``copies``, the parts add up to the table.
    """
    tables = read_raw_tables(spark, folder, schemas.CREDIT_TABLES)
    out_dir = out_dir or fresh_path(spark, "validated")
    reports = []
    for name, checks in CHECKS.items():
        path = f"{out_dir}/{name}"
        checked_rows(tables, name).withColumn("passed", F.size("failed") == 0).write.partitionBy("passed").parquet(path)
        counts = [F.sum(F.when(F.array_contains("failed", c), F.col("copies"))).alias(c) for c in checks]
        # Read with the schema that was written: a table without rows leaves no files to infer it from.
        written = spark.read.schema("copies bigint, failed array<string>").parquet(path)
        totals = written.agg(F.sum("copies").alias("rows"), *counts).fillna(0)
        pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col("rows"), F.col(c).alias("failing")) for c in checks])
        reports.append(totals.select(F.lit(name).alias("table"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, reports)
