import pytest
from fincairn.operators.aggregation import group_median
from fincairn.operators.encoding import factorize_codes
from fincairn.operators.ordering import consecutive_row_number
from fincairn.plans import store_jobs
from fincairn.sources.files import read_csv, save_table, table_properties, write_csv


def test_reloading_a_table_keeps_earlier_frames_readable(spark):
    save_table(spark.range(5), "reloaded", source="first")
    before = spark.table("reloaded")
    other = spark.newSession()
    save_table(other.range(7), "reloaded", source="second")
    assert before.count() == 5
    assert spark.table("reloaded").count() == other.table("reloaded").count() == 7
    properties = table_properties(spark, "reloaded")
    assert properties["source"] == "second"
    kinds = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED {properties['version']}").collect()}
    assert kinds["Type"] == "MANAGED"


def test_store_loads_from_two_sessions_in_turn(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = store_jobs.load_store(spark, folder)
    rows = first.count()
    again = store_jobs.load_store(spark.newSession(), folder, force=True)
    assert first.count() == again.count() == rows > 0
    assert store_jobs.features_as_of_now(spark, folder).count() > 0


def test_numbers_have_no_gaps_with_repeated_rows_and_nulls(spark):
    rows = [(None, 1)] * 3 + [(7, k % 4) for k in range(400)] + [(k, 0) for k in range(20)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    for partitions in (1, 20):
        out = consecutive_row_number(df, ["a", "b"], partitions=partitions).collect()
        assert sorted(r["row_number"] for r in out) == list(range(1, len(rows) + 1))
        order = [(r["a"] is not None, r["a"] or 0, r["b"]) for r in sorted(out, key=lambda r: r["row_number"])]
        assert order == sorted(order)


def test_median_with_one_frequent_value(spark):
    rows = [("x", 5.0)] * 500 + [("x", 1.0)] * 499 + [("y", 1.0), ("y", 4.0), ("z", None), (None, 2.0)]
    found = {r[0]: (r[1], r[2]) for r in group_median(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert found == {"x": (999, 5.0), "y": (2, 2.5), "z": (1, None)}


def test_codes_have_no_limit_on_levels(spark):
    df = spark.range(6000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN NULL ELSE concat('v', id) END AS level")
    codes = [r[0] for r in factorize_codes(df, "level", "id").orderBy("id").select("level_CODE").collect()]
    assert codes[:6] == [-1, 0, 1, -1, 2, 3] and max(codes) == 3999


def test_csv_keeps_padding_and_empty_text(spark, tmp_path):
    df = spark.createDataFrame([(" pad ", 1.5), ("", float("inf")), (None, None), ('a"b,c', 0.0)], "t string, x double")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(str, read_csv(spark, str(tmp_path / "out"), df.schema).collect())) == sorted(map(str, df.collect()))
