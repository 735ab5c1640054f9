"""Written feature tables: levels that differ only by case, and renewal against a full build, on made-up rows."""

import pytest

from fincairn.plans import credit, feature_build
from fincairn.sources import schemas


def raw_tables(spark, rows):
    """All eight raw tables with the given values; all other columns are null."""
    made = {}
    for name in schemas.CREDIT_TABLES:
        schema = schemas.schema(name)
        made[name] = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows.get(name, [])], schema)
    return made


def earlier_rows():
    work = ["Salaried", "salaried", "Salaried", None]
    people = [{"SK_ID_CURR": n, "TARGET": n % 2, "CODE_GENDER": "F", "NAME_INCOME_TYPE": work[n - 1], "AMT_INCOME_TOTAL": 10.0 * n} for n in range(1, 5)]
    return {
        "application_train": people,
        "application_test": [{"SK_ID_CURR": 5, "CODE_GENDER": "M", "NAME_INCOME_TYPE": "Salaried"}],
        "bureau": [{"SK_ID_CURR": n, "SK_ID_BUREAU": 10 + n, "CREDIT_ACTIVE": "Active", "AMT_CREDIT_SUM": 5.0 * n} for n in (1, 2, 3)],
        "bureau_balance": [{"SK_ID_BUREAU": 11, "MONTHS_BALANCE": -1, "STATUS": "C"}, {"SK_ID_BUREAU": 13, "MONTHS_BALANCE": -1, "STATUS": "0"}],
        "previous_application": [{"SK_ID_CURR": n, "SK_ID_PREV": 20 + n, "NAME_CONTRACT_STATUS": "Approved", "AMT_CREDIT": 7.0 * n} for n in (1, 2, 5)],
        "pos_cash_balance": [{"SK_ID_CURR": 1, "SK_ID_PREV": 21, "MONTHS_BALANCE": -1, "NAME_CONTRACT_STATUS": "Active"}],
        "installments_payments": [{"SK_ID_CURR": 2, "SK_ID_PREV": 22, "AMT_PAYMENT": 3.0, "AMT_INSTALMENT": 4.0}] * 2,
        "credit_card_balance": [{"SK_ID_CURR": n, "SK_ID_PREV": 20 + n, "AMT_BALANCE": 1.0, "NAME_CONTRACT_STATUS": "Signed"} for n in (2, 2, 5)],
    }


def later_rows():
    """One corrected payment, one new monthly status with a new level, and a new loan and card of one applicant."""
    rows = earlier_rows()
    rows["installments_payments"] = rows["installments_payments"][:1]
    rows["bureau_balance"] = [*rows["bureau_balance"], {"SK_ID_BUREAU": 13, "MONTHS_BALANCE": -2, "STATUS": "5"}]
    rows["previous_application"] = [*rows["previous_application"], {"SK_ID_CURR": 4, "SK_ID_PREV": 30, "NAME_CONTRACT_STATUS": "approved"}]
    rows["credit_card_balance"] = [*rows["credit_card_balance"], {"SK_ID_CURR": 4, "SK_ID_PREV": 31, "NAME_CONTRACT_STATUS": "New"},
                                   {"SK_ID_CURR": 99, "SK_ID_PREV": 99, "NAME_CONTRACT_STATUS": "New"}]
    return rows


def values(spark, build):
    """{applicant: {feature: value}}, by the features' own names."""
    found = {}
    for row in build.named(spark).collect():
        cells = dict(zip(build.model.columns, row, strict=True))
        found[cells[credit.KEY]] = {c: None if v is None else pytest.approx(float(v)) for c, v in cells.items()}
    return found


def test_a_renewed_table_equals_a_full_build(spark, tmp_path):
    last = feature_build.build(spark, raw_tables(spark, earlier_rows()), f"{tmp_path}/last", renewable=True)
    before = values(spark, last)
    assert [before[n]["NAME_INCOME_TYPE_Salaried"] for n in range(1, 6)] == [1, 0, 1, 0, 1]
    assert [before[n]["NAME_INCOME_TYPE_salaried"] for n in range(1, 6)] == [0, 1, 0, 0, 0]

    tables = raw_tables(spark, later_rows())
    done = feature_build.renew(spark, feature_build.load_build(spark, last.path), tables, f"{tmp_path}/now")
    full = feature_build.build(spark, tables, f"{tmp_path}/full")
    assert sorted(r[0] for r in done.rebuilt(spark).collect()) == [2, 3, 4]
    assert done.model.columns == full.model.columns and len(done.model.columns) > len(last.model.columns)
    assert values(spark, done) == values(spark, full)

    again = feature_build.renew(spark, done, tables, f"{tmp_path}/again")
    assert again.rebuilt(spark).count() == 0 and values(spark, again) == values(spark, full)


def test_changed_applications_are_all_built_again(spark, tmp_path):
    last = feature_build.build(spark, raw_tables(spark, earlier_rows()), f"{tmp_path}/last", renewable=True)
    rows = earlier_rows()
    rows["application_train"][0]["AMT_INCOME_TOTAL"] = 99.0
    done = feature_build.renew(spark, last, raw_tables(spark, rows), f"{tmp_path}/now")
    assert done.rebuilt(spark).count() == 5 and values(spark, done)[1]["AMT_INCOME_TOTAL"] == 99
