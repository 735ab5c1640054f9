"""Feature blocks on a few rows with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from fincairn.operators.aggregation import category_share
from fincairn.operators.encoding import OneHotVocabulary
from fincairn.operators.reshape import to_long
from fincairn.plans import credit
from fincairn.sources import schemas
from fincairn.sources.files import write_parquet


def table(spark, name, rows):
    """A raw table with the given values; all other columns are null."""
    schema = schemas.schema(name)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def by_feature(wide, key=1):
    rows = to_long(wide, [credit.KEY]).where(F.col(credit.KEY) == key).collect()
    found = {r["feature"]: r["value"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_bureau_block_rolls_months_up_per_credit(spark):
    bureau = table(spark, "bureau", [
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 10, "CREDIT_ACTIVE": "Active", "AMT_CREDIT_SUM": 100.0, "DAYS_CREDIT": -10},
        {"SK_ID_CURR": 1, "SK_ID_BUREAU": 11, "CREDIT_ACTIVE": "active", "AMT_CREDIT_SUM": 300.0, "DAYS_CREDIT": -30},
        {"SK_ID_CURR": 2, "SK_ID_BUREAU": 12, "CREDIT_ACTIVE": None},
    ])
    months = table(spark, "bureau_balance", [
        {"SK_ID_BUREAU": 10, "MONTHS_BALANCE": -1, "STATUS": "C"}, {"SK_ID_BUREAU": 10, "MONTHS_BALANCE": -2, "STATUS": "c"},
        {"SK_ID_BUREAU": 11, "MONTHS_BALANCE": -5, "STATUS": "C"}, {"SK_ID_BUREAU": 99, "MONTHS_BALANCE": 0, "STATUS": "C"},
    ])
    vocab = credit.fit_vocabulary({"bureau": bureau, "bureau_balance": months})
    found = by_feature(credit.bureau_block(bureau, months, vocab))
    assert (found["BURO_AMT_CREDIT_SUM_SUM"], found["ACTIVE_AMT_CREDIT_SUM_SUM"], found["CLOSED_AMT_CREDIT_SUM_SUM"]) == (400, 100, None)
    assert found["BURO_DAYS_CREDIT_VAR"] == 200
    assert (found["BURO_CREDIT_ACTIVE_Active_MEAN"], found["BURO_CREDIT_ACTIVE_active_MEAN"]) == (0.5, 0.5)
    assert (found["BURO_STATUS_C_MEAN_MEAN"], found["BURO_STATUS_c_MEAN_MEAN"]) == (0.75, 0.25)
    assert (found["BURO_MONTHS_BALANCE_MIN_MIN"], found["BURO_MONTHS_BALANCE_SIZE_SUM"]) == (-5, 3)


def test_previous_block_takes_segments_in_one_pass(spark):
    previous = table(spark, "previous_application", [
        {"SK_ID_CURR": 1, "SK_ID_PREV": 1, "NAME_CONTRACT_STATUS": "Approved", "AMT_APPLICATION": 50.0, "AMT_CREDIT": 100.0},
        {"SK_ID_CURR": 1, "SK_ID_PREV": 2, "NAME_CONTRACT_STATUS": "Approved", "AMT_APPLICATION": 90.0, "AMT_CREDIT": 0.0},
        {"SK_ID_CURR": 1, "SK_ID_PREV": 3, "NAME_CONTRACT_STATUS": None, "AMT_CREDIT": 500.0},
    ])
    found = by_feature(credit.previous_block(previous, credit.fit_vocabulary({"previous_application": previous})))
    assert (found["PREV_AMT_CREDIT_MEAN"], found["APPROVED_AMT_CREDIT_MEAN"], found["REFUSED_AMT_CREDIT_MEAN"]) == (200, 50, None)
    assert found["PREV_APP_CREDIT_PERC_MAX"] == float("inf")
    assert found["PREV_NAME_CONTRACT_STATUS_Approved_MEAN"] == pytest.approx(2 / 3)
    assert found["PREV_NAME_CONTRACT_STATUS_nan_MEAN"] == pytest.approx(1 / 3)


def test_pos_and_card_blocks(spark):
    pos = table(spark, "pos_cash_balance", [
        {"SK_ID_CURR": 1, "MONTHS_BALANCE": -3, "SK_DPD": 4, "NAME_CONTRACT_STATUS": "Active"},
        {"SK_ID_CURR": 1, "MONTHS_BALANCE": -1, "SK_DPD": None, "NAME_CONTRACT_STATUS": "Active"}])
    found = by_feature(credit.pos_cash_block(pos, credit.fit_vocabulary({"pos_cash_balance": pos})))
    assert (found["POS_MONTHS_BALANCE_MAX"], found["POS_SK_DPD_MEAN"], found["POS_COUNT"]) == (-1, 4, 2)
    card = table(spark, "credit_card_balance", [
        {"SK_ID_CURR": 1, "AMT_BALANCE": 10.0, "NAME_CONTRACT_STATUS": "Signed"},
        {"SK_ID_CURR": 1, "AMT_BALANCE": 30.0, "NAME_CONTRACT_STATUS": "signed"}])
    found = by_feature(credit.credit_card_block(card, credit.fit_vocabulary({"credit_card_balance": card})))
    assert (found["CC_AMT_BALANCE_SUM"], found["CC_AMT_BALANCE_VAR"], found["CC_COUNT"]) == (40, 200, 2)
    assert (found["CC_NAME_CONTRACT_STATUS_Signed_SUM"], found["CC_NAME_CONTRACT_STATUS_signed_MEAN"]) == (1, 0.5)


def test_installment_block(spark):
    paid = table(spark, "installments_payments", [
        {"SK_ID_CURR": 1, "NUM_INSTALMENT_VERSION": 1.0, "DAYS_INSTALMENT": -10.0, "DAYS_ENTRY_PAYMENT": -7.0, "AMT_INSTALMENT": 100.0, "AMT_PAYMENT": 80.0},
        {"SK_ID_CURR": 1, "NUM_INSTALMENT_VERSION": 1.0, "DAYS_INSTALMENT": -5.0, "DAYS_ENTRY_PAYMENT": -9.0, "AMT_INSTALMENT": 50.0, "AMT_PAYMENT": 50.0}])
    found = by_feature(credit.installment_block(paid))
    assert (found["INSTAL_DPD_SUM"], found["INSTAL_DBD_SUM"], found["INSTAL_PAYMENT_DIFF_MAX"]) == (3, 4, 20)
    assert found["INSTAL_PAYMENT_PERC_MEAN"] == pytest.approx(0.9)
    assert (found["INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"], found["INSTAL_COUNT"]) == (1, 2)


def test_application_block_and_joined_children(spark):
    people = [
        {"SK_ID_CURR": 1, "TARGET": 0, "CODE_GENDER": "F", "ORGANIZATION_TYPE": "School", "AMT_INCOME_TOTAL": 100.0,
         "CNT_CHILDREN": 1, "DAYS_EMPLOYED": 365243, "DAYS_BIRTH": -10000, "AMT_CREDIT": 200.0, "AMT_ANNUITY": 20.0},
        {"SK_ID_CURR": 2, "TARGET": 1, "CODE_GENDER": "M", "ORGANIZATION_TYPE": "School", "AMT_INCOME_TOTAL": 300.0},
        {"SK_ID_CURR": 3, "TARGET": 1, "CODE_GENDER": "XNA", "ORGANIZATION_TYPE": "School", "AMT_INCOME_TOTAL": 900.0},
    ]
    train = table(spark, "application_train", people)
    test = table(spark, "application_test", [{"SK_ID_CURR": 4, "CODE_GENDER": "M", "ORGANIZATION_TYPE": "school"}])
    block, _ = credit.application_block(train, test)
    assert sorted(r[0] for r in block.select("SK_ID_CURR").collect()) == [1, 2, 4]
    found = by_feature(block)
    assert (found["CODE_GENDER"], found["DAYS_EMPLOYED"], found["NEW_INC_BY_ORG"]) == (0, None, 200)
    assert (found["NEW_CREDIT_TO_ANNUITY_RATIO"], found["NEW_INC_PER_CHLD"]) == (10, 50)
    assert (found["ORGANIZATION_TYPE_School"], found["ORGANIZATION_TYPE_school"]) == (1, 0)
    child = spark.createDataFrame([(2, 5)], "SK_ID_CURR long, POS_COUNT long")
    joined = {r["SK_ID_CURR"]: r["POS_COUNT"] for r in credit.attach_blocks(block, [child]).select("SK_ID_CURR", "POS_COUNT").collect()}
    assert joined == {1: None, 2: 5, 4: None}


def test_levels_are_kept_exactly(spark, tmp_path):
    rows = [(1, "Approved"), (1, "approved"), (1, "nan"), (1, None)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, S string")
    shares = by_feature(category_share(df, "SK_ID_CURR", "S"))
    assert shares == {"S_Approved_MEAN": 0.25, "S_approved_MEAN": 0.25, 'S_"nan"_MEAN': 0.25, "S_nan_MEAN": 0.25}
    OneHotVocabulary.fit(df, ["S"]).save(spark, str(tmp_path / "levels"))
    vocabulary = OneHotVocabulary.load(spark, str(tmp_path / "levels"))
    encoded = vocabulary.transform(spark.createDataFrame([(1, "approved"), (2, "new")], df.schema)).drop("S")
    assert by_feature(encoded) == {"S_Approved": 0, "S_approved": 1, 'S_"nan"': 0, "S_nan": 0}
    assert set(by_feature(encoded, 2).values()) == {0}


def _nodes(plan):
    yield plan
    for n in range(plan.children().size()):
        yield from _nodes(plan.children().apply(n))


def test_joined_blocks_travel_as_one_column_each(spark):
    """Names that differ only by case stay apart, and an applicant without rows in a block gets nulls."""
    base = spark.createDataFrame([(1, 10), (2, 20), (2, 21)], "SK_ID_CURR long, own long")
    blocks = [spark.createDataFrame([(1, 0.5, 1)], "SK_ID_CURR long, a double, b long"), spark.createDataFrame([(2, 7, 8)], "SK_ID_CURR long, A long, c long")]
    wide = credit.attach_blocks(base, blocks)
    assert wide.columns == ["SK_ID_CURR", "own", "a", "b", "A", "c"]
    assert sorted(map(tuple, wide.collect())) == [(1, 10, 0.5, 1, None, None), (2, 20, None, None, 7, 8), (2, 21, None, None, 7, 8)]
    joins = [node.output().size() for node in _nodes(wide._jdf.queryExecution().optimizedPlan()) if node.nodeName() == "Join"]
    assert joins and max(joins) <= 2 * (1 + len(blocks))


def test_wide_tables_can_be_written_without_dictionaries(spark, tmp_path):
    import pyarrow.parquet as pq

    rows = spark.createDataFrame([(1.5,), (1.5,), (None,)], "x double")
    for dictionary in (True, False):
        path = tmp_path / str(dictionary)
        write_parquet(rows.coalesce(1), str(path), dictionary=dictionary)
        file, = path.glob("*.parquet")
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).has_dictionary_page == dictionary
        assert spark.read.parquet(str(path)).count() == 3
