"""Every deterministic job against its DuckDB statement, on the 0.01 sample."""

import os

import pytest

from tidemark.jobs import daily, exports, features, history, ingest, segments
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    (features.target_spine_no_target, features.TARGET_SPINE_NO_TARGET_SQL),
    (features.target_spine_shifted, features.TARGET_SPINE_SHIFTED_SQL),
    (features.target_spine_named, features.TARGET_SPINE_NAMED_SQL),
    (features.customer_email_feature, features.CUSTOMER_EMAIL_FEATURE_SQL),
    (features.product_web_visit_counts, features.PRODUCT_WEB_VISIT_COUNTS_SQL),
    (features.transaction_sum_amounts, features.TRANSACTION_SUM_AMOUNTS_SQL),
    (features.transaction_sums_run_cutoff, features.TRANSACTION_SUMS_RUN_CUTOFF_SQL),
    (features.visits_known_at_asof, features.VISITS_KNOWN_AT_ASOF_SQL),
    (features.windowed_custom_aggregates, features.WINDOWED_CUSTOM_AGGREGATES_SQL),
    (features.time_window_sql_functions, features.TIME_WINDOW_SQL_FUNCTIONS_SQL),
    (features.product_features_sparse_assembly, features.PRODUCT_FEATURES_SPARSE_ASSEMBLY_SQL),
    (features.product_features_dense, features.PRODUCT_FEATURES_DENSE_SQL),
    (features.feature_dry_run, features.PRODUCT_FEATURES_DENSE_SQL),
    (features.customer_email_validity_check, features.CUSTOMER_EMAIL_VALIDITY_CHECK_SQL),
    (features.transaction_quality_report, features.TRANSACTION_QUALITY_REPORT_SQL),
    (features.materialize_features_named_target, features.MATERIALIZE_FEATURES_NAMED_TARGET_SQL),
    (features.feature_target_separation, features.FEATURE_TARGET_SEPARATION_SQL),
    (history.feature_history_upsert, history.FEATURE_HISTORY_UPSERT_SQL),
    (history.feature_history_partial_rerun, history.FEATURE_HISTORY_PARTIAL_RERUN_SQL),
    (history.latest_snapshot_ignores_backfill, history.LATEST_SNAPSHOT_IGNORES_BACKFILL_SQL),
    (history.training_set_first_mortgage, history.TRAINING_SET_FIRST_MORTGAGE_SQL),
    (ingest.ingest_target_store, ingest.INGEST_TARGET_STORE_SQL),
    (segments.investment_interest_segment, segments.INVESTMENT_INTEREST_SEGMENT_SQL),
    (segments.segment_display_names, segments.SEGMENT_DISPLAY_NAMES_SQL),
    (segments.investment_audience_by_currency, segments.INVESTMENT_AUDIENCE_BY_CURRENCY_SQL),
    (segments.segment_overlap, segments.SEGMENT_OVERLAP_SQL),
    (segments.segment_target_conversion, segments.SEGMENT_TARGET_CONVERSION_SQL),
    (exports.segment_churn_between_runs, exports.SEGMENT_CHURN_BETWEEN_RUNS_SQL),
    (segments.mortgage_interest_batch_score, segments.MORTGAGE_INTEREST_BATCH_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same_rows(job(spark, folder), duck(folder).sql(sql))


@pytest.mark.parametrize("job,sql", CASES[:17], ids=[c[0].__name__ for c in CASES[:17]])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, folder), duck(folder).sql(sql))


def test_model_training_looks_its_features_up_once(spark):
    scored = daily.mortgage_interest_model_training(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert "Window" not in scored._jdf.queryExecution().optimizedPlan().toString()
