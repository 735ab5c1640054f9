"""Jobs compared with reference SQL run by DuckDB over the same raw tables."""

import os

import pytest

from fincairn.plans import feature_jobs as FJ
from fincairn.plans import model_jobs as MJ
from fincairn.plans import store_jobs as SJ
from fincairn.plans.sql import load
from fincairn.plans.validation import validate_tables
from fincairn.sources.schemas import CREDIT_TABLES
from helpers import duck, multiset

CASES = [
    (FJ.segment_agg, "previous_credit_by_status", ["previous_application"]),
    (FJ.category_share, "contract_status_shares", ["previous_application"]),
    (FJ.ratio, "application_credit_ratio", ["previous_application"]),
    (FJ.group_median, "income_median_by_organisation", ["application_train", "application_test"]),
    (FJ.factorize, "goods_category_codes", ["previous_application"]),
    (FJ.filter_not_equal, "applicants_without_placeholder_gender", ["application_train"]),
    (FJ.zip_with_index_job, "previous_application_index", ["previous_application"]),
    (FJ.row_kurtosis, "document_flag_kurtosis", ["application_train"]),
    (MJ.random_split_job, "seeded_hash_split", ["application_train"]),
    (MJ.tail_validation_split_job, "tail_validation_rows", ["application_train"]),
    (MJ.log_loss_job, "external_score_log_loss", ["application_train"]),
    (MJ.roc_auc_job, "external_score_auc", ["application_train"]),
    (SJ.latest_snapshot, "newest_driver_rows", ["driver_stats"]),
    (SJ.features_by_refs, "driver_features_point_in_time", ["driver_stats", "driver_requests"]),
    (SJ.features_as_known, "driver_features_as_written", ["driver_stats", "driver_requests"]),
    (SJ.features_multi_view, "trip_features_of_two_views", ["driver_stats", "driver_zone_stats", "trip_requests"]),
    (FJ.select_by_pattern, "contact_flag_values", ["application_train"]),
    (validate_tables, "raw_table_faults", CREDIT_TABLES),
]


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql, tables):
    folder = os.path.join(data_dir, scale)
    got = job(spark, folder)
    expected = duck(folder, load(sql), tables)
    assert multiset(got.collect(), 8) == multiset(expected, 8)
