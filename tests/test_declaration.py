"""A later build loaded under an earlier declaration, on made-up fields."""

from pyspark.sql.types import FloatType, IntegerType

from fincairn.plans import declaration as D
from fincairn.plans import store as ST


def test_a_later_build_gets_exactly_the_declared_fields(spark, tmp_path):
    first = spark.createDataFrame([(1, 2, 3, 0.5, 1)], "id long, count long, days int, share double, gone int")
    fields = D.declare_fields(first, ["id"], ["count", "gone"])
    assert [f.dataType for f in fields] == [IntegerType(), FloatType(), FloatType(), IntegerType()]
    view = ST.FeatureView("v", ST.Entity("one", ("id",)), ST.Source(table="t"), tuple(fields.names), None, fields)
    D.save_view(spark, view, str(tmp_path / "view"))
    view = D.load_view(spark, str(tmp_path / "view"))
    assert view.schema == fields and view.features == ("count", "days", "share", "gone")

    rows = [(1, 2**40, 7, 1e300, 1.0), (2, 5, None, float("inf"), None), (3, None, 9, 0.1, 2.0)]
    later = spark.createDataFrame(rows, "id long, count long, days long, share double, new double")
    found = D.declared_rows(later, view)
    assert found.schema.names == ["id", *fields.names] and [f.dataType for f in found.schema][1:] == [f.dataType for f in fields]
    assert [r["count"] for r in found.orderBy("id").collect()] == [None, 5, None]
    report = {r.field: tuple(r)[1:] for r in D.declaration_report(later, view).collect()}
    assert report == {
        "count": ("int", "ok", 2, 1), "days": ("float", "ok", 2, 0), "share": ("float", "ok", 3, 1),
        "new": (None, "undeclared", 2, None), "gone": ("int", "missing", 0, 0)}
