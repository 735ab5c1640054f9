"""Written builds of the applicant feature table, and their renewal after child rows have changed.

A build is a folder with the wide table, the fitted feature model, and one fingerprint for each applicant's child
rows.  The fingerprint adds up the hashes of the rows, so it depends on them and their number, not on their order.
To renew a build, the fingerprints of today's rows are compared with the stored ones; only applicants whose
fingerprints differ are aggregated again, from their own rows.  Everyone else's features are copied, and a
category level that is new since then becomes a feature of theirs, too.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions.names import quote, stored_names
from fincairn.plans import credit
from fincairn.sources.files import read_json, write_json, write_parquet

KEY = credit.KEY
LOAN_TABLES = ("previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance")
APPLICATIONS = ("application_train", "application_test")


@dataclass(frozen=True)
class FeatureBuild:
    """A written feature table: its folder, its model, and the applicants that its last renewal rebuilt."""

    path: str
    model: credit.FeatureModel

    def table(self, spark: SparkSession) -> DataFrame:
        """The wide table under its stored names (see ``stored_names``)."""
        return spark.read.parquet(f"{self.path}/table")

    def named(self, spark: SparkSession) -> DataFrame:
        """The wide table under the features' own names, of which some may differ only by case."""
        return self.table(spark).toDF(*self.model.columns)

    def rebuilt(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/rebuilt")


def _row_hash(df: DataFrame, table: str):
    return F.xxhash64(F.lit(table), *[F.col(quote(c)) for c in sorted(df.columns)])


def _hash_sums(hashed: DataFrame, key: str) -> DataFrame:
    """Number of rows and sums of both halves of their hashes; a sum of halves cannot overflow."""
    return hashed.groupBy(key).agg(
        F.sum("n").alias("n"), F.sum("low").alias("low"), F.sum("high").alias("high"))


def _halves(df: DataFrame, key: str, table: str) -> DataFrame:
    value = _row_hash(df, table)
    return df.select(key, F.lit(1).cast("long").alias("n"), value.bitwiseAND(0xFFFFFFFF).alias("low"), F.shiftright(value, 32).alias("high"))


def child_fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(applicant, n, low, high) of all child rows of each applicant; monthly statuses count for their credit's applicant."""
    months = _hash_sums(_halves(tables["bureau_balance"], "SK_ID_BUREAU", "bureau_balance"), "SK_ID_BUREAU")
    months = months.join(tables["bureau"].select("SK_ID_BUREAU", KEY), "SK_ID_BUREAU").drop("SK_ID_BUREAU")
    parts = [_halves(tables[name], KEY, name) for name in ("bureau", *LOAN_TABLES)]
    return _hash_sums(reduce(DataFrame.unionByName, parts, months), KEY)


def application_fingerprint(tables: Mapping[str, DataFrame]) -> list[int]:
    """One fingerprint of all application rows."""
    parts = [_halves(tables[name], KEY, name).drop(KEY).withColumn("all", F.lit(0)) for name in APPLICATIONS]
    row = _hash_sums(parts[0].unionByName(parts[1]), "all").first()
    return [row["n"], row["low"], row["high"]] if row else [0, 0, 0]


def written_blocks(spark: SparkSession, tables: Mapping[str, DataFrame], vocabulary: credit.Vocabulary, path: str) -> list[DataFrame]:
    """The ``child_blocks`` of all applicants, written under ``path``: batches of applicants then need no aggregation."""
    out = []
    for n, block in enumerate(credit.child_blocks(tables, vocabulary)):
        write_parquet(block.toDF(*stored_names(block.columns)), f"{path}/{n}", dictionary=False)
        out.append(spark.read.parquet(f"{path}/{n}").toDF(*block.columns))
    return out


def build(spark: SparkSession, tables: Mapping[str, DataFrame], path: str, renewable: bool = False) -> FeatureBuild:
    """Build the whole feature table into the folder ``path``, with fingerprints if it is to be ``renewable``."""
    wide, model = credit.applicant_feature_table(tables)
    write_parquet(wide.toDF(*stored_names(wide.columns)), f"{path}/table", dictionary=False)
    notes = model.to_json()
    if renewable:
        write_parquet(child_fingerprints(tables), f"{path}/fingerprints")
        write_parquet(spark.read.parquet(f"{path}/table").select(KEY), f"{path}/rebuilt")
        notes["applications"] = application_fingerprint(tables)
    write_json(spark, notes, f"{path}/model")
    return FeatureBuild(path, model)


def load_build(spark: SparkSession, path: str) -> FeatureBuild:
    """A build that an earlier job wrote."""
    return FeatureBuild(path, credit.FeatureModel.from_json(read_json(spark, f"{path}/model")))


def renew(spark: SparkSession, last: FeatureBuild, tables: Mapping[str, DataFrame], path: str) -> FeatureBuild:
    """The feature table over ``tables`` as they are now, written to ``path`` from the ``last`` renewable build.

    The result equals a full build.  ``rebuilt`` lists the applicants whose child rows were added, removed or
    changed.  If applications changed, all applicants are built again, since medians and codes may have moved.
    """
    notes = read_json(spark, f"{last.path}/model")
    if notes["applications"] != application_fingerprint(tables):
        return build(spark, tables, path, renewable=True)
    write_parquet(child_fingerprints(tables), f"{path}/fingerprints")
    sums = F.struct("n", "low", "high")
    before, now = (spark.read.parquet(f"{folder}/fingerprints").select(KEY, sums.alias(name)) for folder, name in ((last.path, "before"), (path, "now")))
    changed = before.join(now, KEY, "full_outer").where(~F.col("before").eqNullSafe(F.col("now"))).select(KEY)
    stored = last.table(spark)
    write_parquet(stored.select(KEY).join(changed, KEY, "left_semi"), f"{path}/rebuilt")
    changed = spark.read.parquet(f"{path}/rebuilt")

    vocabulary = credit.fit_vocabulary(tables)
    own = stored_names(last.model.columns)[: last.model.own]
    rows = stored.select(*map(quote, own)).join(changed, KEY, "left_semi")
    fresh = credit.attach_blocks(rows, credit.child_blocks(credit.child_rows_of(changed, tables), vocabulary))
    columns = last.model.columns[: last.model.own] + fresh.columns[last.model.own :]
    model = replace(last.model, vocabulary=vocabulary, columns=columns)

    known = dict(zip(last.model.columns, stored_names(last.model.columns), strict=True))
    siblings = credit.level_siblings(vocabulary)
    names = stored_names(columns)
    copied = [F.col(quote(known[c])) if c in known else F.when(F.col(quote(known[siblings[c]])).isNotNull(), F.lit(0.0)) for c in columns]
    kept = stored.join(changed, KEY, "left_anti").select(*[c.alias(name) for c, name in zip(copied, names, strict=True)])
    write_parquet(kept.union(fresh.toDF(*names)), f"{path}/table", dictionary=False)
    write_json(spark, model.to_json() | {"applications": notes["applications"]}, f"{path}/model")
    return FeatureBuild(path, model)
