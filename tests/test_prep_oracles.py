"""Preparation jobs against their DuckDB restatements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from loanlens.plans import etl_jobs, prep_jobs
from loanlens.plans.prep_sql import ORACLES
from tests.conftest import assert_same_rows


def job(name):
    return getattr(prep_jobs, name, None) or getattr(etl_jobs, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_prep_jobs_match_sql(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), sf001, ORACLES[name])


@pytest.mark.parametrize("name", ["factorize", "smoothed_ratios", "csv_round_trip"])
def test_prep_jobs_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir), odd_dir, ORACLES[name])
