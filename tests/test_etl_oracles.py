"""Cleaning, roll-up and feature jobs against their DuckDB restatements."""

from __future__ import annotations

import pytest

from loanlens.plans import etl_jobs
from loanlens.plans.etl_sql import ORACLES
from tests.conftest import assert_same_rows

FAST = [
    "drop_blank_rows", "drop_duplicate_rows", "cleaning_audit", "nullify_infinite", "nullify_negatives", "clean_table",
    "replace_sentinels", "standardize_categoricals", "map_categories", "days_to_years", "income_ratios",
    "payment_ratio", "clean_application", "aggregate_bureau", "aggregate_prev_app", "aggregate_installments",
    "aggregate_credit_card", "applicant_exposure", "join_histories", "missing_profile", "drop_sparse_columns",
    "fill_constant", "loan_repayment_record",
]
SLOW = ["impute_median", "cap_outliers", "feature_table", "feature_table_signed_days", "class_counts"]


@pytest.mark.parametrize("name", FAST)
def test_fast_jobs_match_sql(spark, sf001, name):
    assert_same_rows(getattr(etl_jobs, name)(spark, sf001), sf001, ORACLES[name])


@pytest.mark.parametrize("name", FAST)
def test_fast_jobs_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(etl_jobs, name)(spark, odd_dir), odd_dir, ORACLES[name])


@pytest.mark.parametrize("name", SLOW)
def test_feature_jobs_match_sql(spark, sf001, name):
    assert_same_rows(getattr(etl_jobs, name)(spark, sf001), sf001, ORACLES[name])


def test_feature_table_on_odd_rows(spark, odd_dir):
    assert_same_rows(etl_jobs.feature_table(spark, odd_dir), odd_dir, ORACLES["feature_table"])
