"""Checks of the credit histories and the examples drawn from them."""

from __future__ import annotations

import pytest
from loanlens.plans import etl_jobs
from loanlens.plans.history_sql import ORACLES
from loanlens.session import current_path
from loanlens.sources.tables import HISTORY_TABLES, SCHEMAS
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_history_jobs_match_sql(spark, sf001, odd_dir, name):
    for folder in (sf001, odd_dir):
        assert_same_rows(getattr(etl_jobs, name)(spark, folder), folder, ORACLES[name])


def test_quarantine_holds_every_row_with_a_finding(spark, odd_dir):
    summary = etl_jobs.reconcile_histories(spark, odd_dir).where("finding != 'ok'")
    expected = {(r["table"], r["finding"]): r["n"] for r in summary.collect()}
    held = {}
    for name in HISTORY_TABLES:
        rows = spark.read.parquet(f"{current_path(spark, 'history_quarantine')}/{name}")
        assert rows.columns == ["table", "finding", *SCHEMAS[name].names]
        held |= {(r["table"], r["finding"]): r["count"] for r in rows.groupBy("table", "finding").count().collect()}
    assert held == expected and expected
