"""Tree scoring, metrics and importance against brute-force Python."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanlens.operators import metrics
from loanlens.operators.trees import TreeBundle
from loanlens.plans import etl_jobs, scoring_jobs
from loanlens.sources.tables import read_table


def walk(bundle: TreeBundle, row: dict) -> float:
    """Margin of one row by walking every tree node by node."""
    xs = []
    for f in bundle.features:
        v = row.get(f.name, 0.0)
        if f.kind == "category":
            cats = list(f.categories or ())
            xs.append(float(cats.index(v)) if v in cats else -1.0)
        else:
            xs.append(None if v is None else (float(v) - f.mean) / f.scale)
    total = 0.0
    for _, nodes in sorted(bundle.trees().items()):
        n = nodes[0]
        while not n.is_leaf:
            x = xs[n.feature_index]
            left = n.missing_left if x is None else x < n.threshold
            n = nodes[n.left_child if left else n.right_child]
        total += n.leaf_value
    return total


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return scoring_jobs.scored_features(spark, sf001).collect()


@pytest.fixture(scope="module")
def bundle(spark, sf001):
    return scoring_jobs.fixed_bundle(spark, sf001)


def test_margin_matches_tree_walk(scored, bundle):
    assert len(scored) > 1000
    for r in scored:
        d = r.asDict()
        expected = walk(bundle, d)
        assert math.isclose(d["MARGIN"], expected, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(d["PROBABILITY"], 1 / (1 + math.exp(-expected)), rel_tol=1e-12)


def test_null_inputs_follow_missing_direction(spark, bundle):
    cols = [f.name for f in bundle.features if f.kind == "numeric"]
    df = spark.createDataFrame([tuple([None] * len(cols))], ", ".join(f"{c} double" for c in cols))
    got = bundle.score(df).first()["MARGIN"]
    assert math.isclose(got, walk(bundle, {c: None for c in cols}), rel_tol=1e-12)


def brute_auc(rows) -> float:
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_exact_with_ties(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)]
    df = spark.createDataFrame(rows, "TARGET int, PROBABILITY double")
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(0.875)
    many = [(i % 3 == 0) * 1 for i in range(300)]
    rows = [(y, round((i * 37 % 101) / 100, 2)) for i, y in enumerate(many)]
    df = spark.createDataFrame(rows, "TARGET int, PROBABILITY double").repartition(7)
    for ranges in (1, 5, 64):
        counts = metrics.running_totals(metrics.score_counts(df, "TARGET", "PROBABILITY"), "PROBABILITY",
                                        ["neg"], ranges=ranges)
        auc = counts.agg((F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)) /
                          (F.sum("pos") * F.sum("neg"))).alias("a")).first()["a"]
        assert auc == pytest.approx(brute_auc(rows), rel=1e-12)


def test_fixed_model_auc_and_metrics(spark, sf001, scored):
    rows = [(r["TARGET"], r["PROBABILITY"]) for r in scored]
    auc = scoring_jobs.roc_auc(spark, sf001).first()
    assert auc["roc_auc"] == pytest.approx(brute_auc(rows), rel=1e-12)
    assert auc["positives"] == sum(1 for y, _ in rows if y == 1)
    acc = {r["threshold"]: r["accuracy"] for r in scoring_jobs.accuracy(spark, sf001).collect()}
    for t in (0.3, 0.5):
        assert acc[t] == pytest.approx(sum((p > t) == (y == 1) for y, p in rows) / len(rows))
    f1 = {r["threshold"]: r for r in scoring_jobs.f1_score(spark, sf001).collect()}
    for t in (0.3, 0.5):
        tp = sum(1 for y, p in rows if p > t and y == 1)
        fp = sum(1 for y, p in rows if p > t and y == 0)
        fn = sum(1 for y, p in rows if p <= t and y == 1)
        assert (f1[t]["tp"], f1[t]["fp"], f1[t]["fn"]) == (tp, fp, fn)
        assert f1[t]["f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0)


def test_roc_curve_thins_collinear_points(spark):
    rows = [(1, 0.9), (1, 0.8), (0, 0.7), (0, 0.6), (1, 0.5), (0, 0.4)]
    df = spark.createDataFrame(rows, "TARGET int, PROBABILITY double")
    pts = [tuple(r) for r in metrics.roc_curve(df).orderBy(F.col("threshold").desc()).collect()]
    # (fp, tp) from 0.9 down: (0,1) (0,2) (1,2) (2,2) (2,3) (3,3); only 0.7 lies between equal steps.
    assert [p[0] for p in pts] == [math.inf, 0.9, 0.8, 0.6, 0.5, 0.4]
    assert pts[-1][1:] == (1.0, 1.0)


def test_classification_report_rows(spark, sf001):
    rep = {r["label"]: r for r in scoring_jobs.classification_report(spark, sf001).collect()}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    n = rep["accuracy"]["support"]
    assert rep["0"]["support"] + rep["1"]["support"] == n
    assert rep["macro avg"]["f1"] == pytest.approx((rep["0"]["f1"] + rep["1"]["f1"]) / 2)


def test_feature_importance_sums_to_one(spark, sf001):
    imp = scoring_jobs.feature_importance(spark, sf001).collect()
    assert len(imp) == 17
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    trees = read_table(spark, sf001, "model_trees").filter("left_child IS NOT NULL").collect()
    by_feature: dict[int, list[float]] = {}
    for t in trees:
        by_feature.setdefault(t["feature_index"], []).append(t["gain"])
    means = {f: sum(g) / len(g) for f, g in by_feature.items()}
    total = sum(means.values())
    for r in imp:
        assert r["importance"] == pytest.approx(means.get(r["feature_index"], 0.0) / total)


def test_bundle_round_trip_scores_identically(spark, sf001, scored):
    loaded = scoring_jobs.model_bundle(spark, sf001).collect()
    a = sorted((r["SK_ID_CURR"], r["MARGIN"]) for r in loaded)
    b = sorted((r["SK_ID_CURR"], r["MARGIN"]) for r in scored)
    assert a == b


def test_missing_bundle_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TreeBundle.load(spark, str(tmp_path / "absent"))


def test_batch_score_pads_and_exports(spark, sf001):
    out = scoring_jobs.batch_score(spark, sf001)
    assert out.columns[-3:] == ["CC_DPD_MEAN", "PREDICTION", "PROBABILITY"]
    assert out.count() == etl_jobs.feature_table(spark, sf001).count()
    assert out.filter("CC_DPD_MEAN != 0").count() == 0
