"""Structured Streaming jobs that keep feature tables current as rows arrive.

Every job reads a folder of Parquet files as a stream with a declared schema
and keeps a table up to date:

* keyed state lives in Spark's checkpointed state store (streaming
  aggregations in update mode, so partial aggregation happens before the
  shuffle and a hot key does not stall a batch);
* each micro-batch upserts the keys it changed into an :class:`UpsertTable`
  (or appends to an :class:`AppendFolder`), replacing only its own batch
  folder, so a replay after a stop applies every input row exactly once;
* no watermark is set, because no row may be dropped for lateness: the state
  is one row per key, which grows with the number of keys, not of rows.

``run_to_completion`` drives a job over everything available (the
``availableNow`` trigger) and returns when the stream is drained; a job
started again with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions.names import quote
from fincairn.modeling import classifiers as C
from fincairn.operators import aggregation as A
from fincairn.operators.asof import point_in_time_join
from fincairn.plans import credit
from fincairn.sources import schemas
from fincairn.sources.files import missing_as_null
from fincairn.streaming.upsert import AppendFolder, UpsertTable

# Bureau status levels kept as separate shares; any other value counts as 'other'.
STATUS_LEVELS = ["0", "1", "2", "3", "4", "5", "C", "X"]


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a folder, with the table's declared schema."""
    reader = spark.readStream.schema(schemas.schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return missing_as_null(reader.parquet(source_dir))


def run_to_completion(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                      mode: str = "update") -> None:
    """Process everything available through ``on_batch`` and wait until the stream is drained."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------------------------
# Newest statistics row per driver
# --------------------------------------------------------------------------------------------

DRIVER_COLUMNS = ["driver_id", "event_timestamp", "created", "conv_rate", "acc_rate", "avg_daily_trips"]


def driver_latest_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                         files_per_batch: int | None = 1) -> DataFrame:
    """Keep the newest row per driver (event time, then created with NULL lowest) up to date.

    A late row replaces the stored one only if it is newer; exact repeats
    change nothing.  Returns the maintained table after the stream is drained.
    """
    rows = read_stream(spark, source_dir, "driver_stats", files_per_batch).where(F.col("driver_id").isNotNull())
    packed = F.struct(
        F.col("event_timestamp").alias("t"), F.col("created").isNotNull().alias("cnn"), F.col("created").alias("cr"),
        *[F.col(c) for c in DRIVER_COLUMNS[3:]],
    )
    newest = rows.groupBy("driver_id").agg(F.max(packed).alias("best"))
    table = UpsertTable(table_dir, "driver_id", DRIVER_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("driver_id", F.col("best.t").alias("event_timestamp"), F.col("best.cr").alias("created"),
                           *[F.col(f"best.{c}").alias(c) for c in DRIVER_COLUMNS[3:]])
        table.write_batch(out, batch_id)

    run_to_completion(newest, checkpoint, upsert)
    return table.read(spark)


# --------------------------------------------------------------------------------------------
# Monthly bureau statuses rolled up per credit
# --------------------------------------------------------------------------------------------


def bureau_rollup_columns() -> list[str]:
    return (["SK_ID_BUREAU", "MONTHS_BALANCE_MIN", "MONTHS_BALANCE_MAX", "MONTHS_BALANCE_SIZE"]
            + [f"STATUS_{lv}_MEAN" for lv in STATUS_LEVELS] + ["STATUS_nan_MEAN", "STATUS_other_MEAN"])


def bureau_balance_rollup_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                                 files_per_batch: int | None = 1) -> DataFrame:
    """Keep per-credit month range, month count and status shares current as months arrive."""
    rows = read_stream(spark, source_dir, "bureau_balance", files_per_batch).where(F.col("SK_ID_BUREAU").isNotNull())
    known = ", ".join(f"'{lv}'" for lv in STATUS_LEVELS)
    counts = [F.expr(f"count_if(STATUS <=> '{lv}') AS `n_{lv}`") for lv in STATUS_LEVELS]
    counts += [F.expr("count_if(STATUS IS NULL) AS n_nan"), F.expr(f"count_if(STATUS NOT IN ({known})) AS n_other")]
    state = rows.groupBy("SK_ID_BUREAU").agg(
        F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"), F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"), *counts,
    )
    table = UpsertTable(table_dir, "SK_ID_BUREAU", bureau_rollup_columns())
    shares = [F.expr(f"`n_{lv}` / MONTHS_BALANCE_SIZE AS `STATUS_{lv}_MEAN`") for lv in STATUS_LEVELS]
    shares += [F.expr("n_nan / MONTHS_BALANCE_SIZE AS STATUS_nan_MEAN"), F.expr("n_other / MONTHS_BALANCE_SIZE AS STATUS_other_MEAN")]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.select("SK_ID_BUREAU", "MONTHS_BALANCE_MIN", "MONTHS_BALANCE_MAX",
                                       F.col("MONTHS_BALANCE_SIZE").cast("long").alias("MONTHS_BALANCE_SIZE"), *shares), batch_id)

    run_to_completion(state, checkpoint, upsert)
    return table.read(spark)


# --------------------------------------------------------------------------------------------
# Instalment features per applicant
# --------------------------------------------------------------------------------------------


def installment_stream_features(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                                files_per_batch: int | None = 1) -> DataFrame:
    """Keep the per-applicant instalment features current as payment rows arrive.

    The same statistics as the batch block; the distinct version count keeps
    the (small) set of versions seen per applicant in state.
    """
    rows = credit.installment_rows(read_stream(spark, source_dir, "installments_payments", files_per_batch))
    spec = [(c, stats) for c, stats in credit.INSTALLMENT_SPEC if c != "NUM_INSTALMENT_VERSION"]
    exprs = [F.size(F.collect_set("NUM_INSTALMENT_VERSION")).cast("long").alias("INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE")]
    exprs += A.spec_exprs(spec, "INSTAL_")
    exprs.append(F.count(F.lit(1)).alias("INSTAL_COUNT"))
    state = rows.where(F.col(credit.KEY).isNotNull()).groupBy(credit.KEY).agg(*exprs)
    columns = [credit.KEY] + A.spec_names(credit.INSTALLMENT_SPEC, "INSTAL_") + ["INSTAL_COUNT"]
    table = UpsertTable(table_dir, credit.KEY, columns)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.select(*[quote(c) for c in columns]), batch_id)

    run_to_completion(state, checkpoint, upsert)
    return table.read(spark)


# --------------------------------------------------------------------------------------------
# Point-in-time enrichment of arriving entity rows
# --------------------------------------------------------------------------------------------


def driver_requests_enrich_stream(spark: SparkSession, source_dir: str, stats: DataFrame, out_dir: str,
                                  checkpoint: str, ttl, features=("conv_rate", "acc_rate", "avg_daily_trips"),
                                  files_per_batch: int | None = 1) -> DataFrame:
    """Append each arriving entity row once, with its point-in-time driver features.

    Each micro-batch is joined as of its rows' times against the static
    versioned table, scoped to the batch's drivers first.
    """
    requests = read_stream(spark, source_dir, "driver_requests", files_per_batch)
    out = AppendFolder(out_dir)

    def enrich(batch: DataFrame, batch_id: int) -> None:
        drivers = batch.select("driver_id").where(F.col("driver_id").isNotNull()).distinct()
        scoped = stats.join(drivers, "driver_id", "left_semi")
        joined = point_in_time_join(batch, scoped, key="driver_id", entity_time="event_timestamp",
                                    feature_time="event_timestamp", feature_cols=list(features),
                                    created="created", ttl=ttl)
        out.write_batch(joined, batch_id)

    run_to_completion(requests, checkpoint, enrich, mode="append")
    return out.read(spark)


# --------------------------------------------------------------------------------------------
# Scoring applicants as their applications arrive
# --------------------------------------------------------------------------------------------


def application_score_stream(spark: SparkSession, source_dir: str, blocks: Sequence[DataFrame],
                             feature_model: credit.FeatureModel, model: PipelineModel, out_dir: str,
                             checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Score each arriving applicant kept by the gender filter with a saved model.

    Features come from the fitted feature model (never refitted) and the
    child blocks, aggregated once from the static child tables; the model is
    loaded once by the caller and reused by every batch.
    """
    apps = read_stream(spark, source_dir, "application_test", files_per_batch)
    out = AppendFolder(out_dir)

    def score(batch: DataFrame, batch_id: int) -> None:
        feats = credit.features_for_applicants(batch, blocks, feature_model)
        out.write_batch(C.score(model, feats, credit.KEY, "TARGET"), batch_id)

    run_to_completion(apps, checkpoint, score, mode="append")
    return out.read(spark)
