"""Streams stopped between arrivals and resumed from their checkpoint equal the batch result."""

from pyspark.sql import functions as F

from fincairn.operators.asof import latest_per_key, point_in_time_join
from fincairn.plans import credit
from fincairn.plans.feature_build import written_blocks
from fincairn.sources.files import read_raw, read_raw_tables
from fincairn.streaming import jobs
from helpers import multiset


def arrive(rows, folder, part):
    """Let one half of the rows arrive as new files of the source folder."""
    halves = rows.selectExpr("*", f"pmod(xxhash64({', '.join(rows.columns)}), 2) AS half")
    halves.where(f"half = {part}").drop("half").repartition(2).write.mode("append").parquet(folder)


def resumed(spark, rows, tmp_path, run):
    """The result of a job that ran on the first half, stopped, and went on with the second."""
    source = str(tmp_path / "source")
    for part in (0, 1):
        arrive(rows, source, part)
        result = run(spark, source, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    return result


def test_newest_driver_rows(spark, data_dir, tmp_path):
    stats = read_raw(spark, f"{data_dir}/sf0.001", "driver_stats")
    found = resumed(spark, stats, tmp_path, jobs.driver_latest_stream)
    expected = latest_per_key(stats, "driver_id", "event_timestamp", "created").select(found.columns)
    assert multiset(found.collect()) == multiset(expected.collect())


def test_installment_features(spark, data_dir, tmp_path):
    paid = read_raw(spark, f"{data_dir}/sf0.001", "installments_payments")
    found = resumed(spark, paid, tmp_path, jobs.installment_stream_features)
    expected = credit.installment_block(paid).select(found.columns)
    assert multiset(found.collect(), 6) == multiset(expected.collect(), 6)


def test_month_rollup(spark, data_dir, tmp_path):
    months = read_raw(spark, f"{data_dir}/sf0.001", "bureau_balance")
    found = resumed(spark, months, tmp_path, jobs.bureau_balance_rollup_stream)
    columns = ["SK_ID_BUREAU", "MONTHS_BALANCE_MIN", "MONTHS_BALANCE_MAX", "MONTHS_BALANCE_SIZE", "STATUS_C_MEAN"]
    expected = credit.credit_month_rollup(months, ["C"]).withColumnRenamed("STATUS_SHARE_0", "STATUS_C_MEAN")
    assert multiset(found.select(columns).collect()) == multiset(expected.select(columns).collect())


def test_enriched_requests(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    stats, requests = read_raw(spark, folder, "driver_stats"), read_raw(spark, folder, "driver_requests")
    run = lambda spark, source, out, checkpoint: jobs.driver_requests_enrich_stream(spark, source, stats, out, checkpoint, None)
    found = resumed(spark, requests, tmp_path, run)
    expected = point_in_time_join(requests, stats, "driver_id", "event_timestamp", "event_timestamp",
                                  ["conv_rate", "acc_rate", "avg_daily_trips"], "created")
    assert multiset(found.collect()) == multiset(expected.select(found.columns).collect())


def test_features_from_written_blocks_equal_the_feature_table(spark, data_dir, tmp_path):
    tables = read_raw_tables(spark, f"{data_dir}/sf0.001")
    wide, model = credit.applicant_feature_table(tables)
    blocks = written_blocks(spark, tables, model.vocabulary, str(tmp_path / "blocks"))
    found = credit.features_for_applicants(tables["application_test"].withColumn("TARGET", F.lit(None).cast("int")), blocks, model)
    assert found.columns == wide.columns
    expected = wide.join(tables["application_test"].select(credit.KEY), credit.KEY, "left_semi").collect()
    assert expected and multiset(found.collect(), 6) == multiset(expected, 6)
