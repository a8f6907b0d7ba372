"""Neighbour search, shared boosting passes, searches over settings, and the bundles that the recipes leave."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import  trees
from loanlens.operators.features import smoothed_ratio_sql, smoothed_ratios
from loanlens.plans import scoring_jobs, training_jobs
from loanlens.plans.etl_jobs import feature_table
from loanlens.session import current_path, make_current, new_run_dir


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 4)).round(1)
    y = (x[:, 0] * x[:, 1] + x[:, 2] > 0.3).astype(int)
    rows = [(*map(float, v), int(t), i % 3) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "a double, b double, c double, d double, TARGET int, fold int").persist()


FEATURES = ["a", "b", "c", "d"]


def test_damaged_models_score_alike_in_both_ways(spark, odd_dir, monkeypatch):
    bundle = scoring_jobs.fixed_bundle(spark, odd_dir)
    table = feature_table(spark, odd_dir).withColumn("AMT_CREDIT", F.when(F.rand(1) < 0.5, F.col("AMT_CREDIT")))
    table = spark.createDataFrame(table.toArrow())
    compiled = bundle.score(table).toPandas()
    monkeypatch.setattr(trees, "COMPILED_NODES", 0)
    assert bundle.score(table).toPandas().equals(compiled)


def test_stored_ratios_are_those_of_the_feature_step(spark, odd_dir):
    odd = spark.createDataFrame([(1.0, 0, 5.0, 0.0, -1.0, float("inf"), "x"), (2.0, 1, None, float("nan"), 3.0, 2.0, None)],
                                "SK_ID_CURR double, TARGET int, AMT_CREDIT double, AMT_ANNUITY double, AMT_INCOME_TOTAL double, OTHER double, S string")
    for table in (odd, feature_table(spark, odd_dir)):
        stored = table.withColumns({c: F.expr(x) for c, x in smoothed_ratio_sql(table).items()})
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, smoothed_ratios(table).select(*stored.columns).collect()))


@pytest.fixture(scope="module")
def tuned(spark, sf0001):
    return training_jobs.run_tuned(spark, sf0001)


def test_rebalanced_counts(spark, sf0001):
    rows = training_jobs.tuned_matrix(spark, sf0001)
    before = {r[0]: r[1] for r in rows.part("train").groupBy("TARGET").count().collect()}
    out = training_jobs.rebalance(spark, sf0001)
    after = {(r[0], r[1]): r[2] for r in out.groupBy("TARGET", "synthetic").count().collect()}
    added = int(0.3 * before[0] - before[1])
    assert "CREDIT_TERM" in out.columns
    assert after == {(0, False): int((before[1] + added) / 0.8), (1, False): before[1], (1, True): added}


def test_current_output_changes_only_after_success(spark):
    name = "test_output"
    with pytest.raises(FileNotFoundError):
        current_path(spark, name)
    first, failed, second = (new_run_dir(spark, name) for _ in range(3))
    make_current(spark, name, first)
    spark.range(3).write.parquet(failed)  # written, but its run fails before it is made current
    assert current_path(spark, name) == first
    make_current(spark, name, second)
    assert current_path(spark, name) == second
