"""Fixed-model scoring and metric jobs against their DuckDB restatements.

The odd tables carry a model with malformed nodes (missing children, splits
on no feature, NULL thresholds and leaves) and a feature without a scale, so
the rules for reading such rows are checked there too.
"""

from __future__ import annotations

import pytest

from loanlens.plans import prep_jobs, scoring_jobs
from loanlens.plans.scoring_sql import ORACLES
from tests.conftest import assert_same_rows

NAMES = ["predict_probability", "apply_threshold", "accuracy", "f1_score", "roc_auc", "batch_score_metrics",
         "classification_report", "roc_curve", "risk_segment_summary", "feature_importance", "top_features",
         "standard_scale", "label_encode"]


def job(name):
    return getattr(scoring_jobs, name, None) or getattr(prep_jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_scoring_jobs_match_sql(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), sf001, ORACLES[name])


@pytest.mark.parametrize("name", ["predict_probability", "roc_auc", "classification_report", "roc_curve",
                                  "feature_importance", "label_encode"])
def test_scoring_jobs_on_odd_model(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir), odd_dir, ORACLES[name])
