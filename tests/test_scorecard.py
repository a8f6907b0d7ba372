"""Weight of evidence, calibrated scores and counter-offers against brute-force versions."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from loanlens.operators.scorecard import calibrate, fit_calibration, weight_of_evidence
from loanlens.operators.trees import TreeBundle
from loanlens.plans import scoring_jobs
from loanlens.session import current_path


def test_evidence_matches_a_count_row_by_row(spark):
    rng = random.Random(3)
    rows = [(i, int(rng.random() < 0.3), rng.choice([0.0, -2.5, round(rng.gauss(0, 50), 7)]), rng.choice(["a", "b", "", "7"]), 1.0)
            for i in range(237)]
    table = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, x double, c string, same double")
    bad = sum(r[1] for r in rows)
    expected: dict[tuple, list] = {}
    for r in rows:
        below = sum(round(o[2], 6) < round(r[2], 6) for o in rows)
        for feature, bin_, value in (("x", str(1 + 10 * below // len(rows)), round(r[2], 6)), ("c", r[3], None), ("same", "1", 1.0)):
            expected.setdefault((feature, bin_), []).append((r[1], value))
    information: dict[str, float] = {}
    weights = {}
    for (feature, bin_), cell in expected.items():
        d = (sum(y for y, _ in cell) + 0.5) / (bad + 0.5)
        g = (sum(1 - y for y, _ in cell) + 0.5) / (len(rows) - bad + 0.5)
        weights[feature, bin_] = math.log(g / d)
        information[feature] = information.get(feature, 0) + (g - d) * math.log(g / d)
    got = weight_of_evidence(table)
    assert got.columns == ["feature", "bin", "lowest", "highest", "n", "defaults", "woe", "information_value"]
    got = {(r.feature, r.bin): r for r in got.collect()}
    assert got.keys() == expected.keys()
    for key, r in got.items():
        values = [v for _, v in expected[key]]
        assert (r.n, r.defaults) == (len(values), sum(y for y, _ in expected[key]))
        assert (r.lowest, r.highest) == ((None, None) if key[0] == "c" else (min(values), max(values)))
        assert (r.woe, r.information_value) == pytest.approx((weights[key], information[key[0]]))


def nearest_rising(outcomes: dict[float, list[int]]) -> dict[float, float]:
    """The closest never falling function, by its max-min formula over all ranges of scores."""
    scores = sorted(outcomes)
    mean = lambda i, j: sum(sum(outcomes[s]) for s in scores[i:j + 1]) / sum(len(outcomes[s]) for s in scores[i:j + 1])
    return {s: max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k, s in enumerate(scores)}


def test_calibration_is_the_nearest_rising_function(spark):
    rng = random.Random(8)
    rows = [(int(rng.random() < p * p), p) for p in (rng.randrange(40) / 40 for _ in range(400))]
    outcomes: dict[float, list[int]] = {}
    for y, p in rows:
        outcomes.setdefault(p, []).append(y)
    scored = spark.createDataFrame([(y or None, p + 1e-12) for y, p in rows], "TARGET int, PROBABILITY double").repartition(5)
    expected = nearest_rising(outcomes)
    for r in calibrate(scored, fit_calibration(scored)).collect():
        assert r.CALIBRATED == pytest.approx(expected[round(r.PROBABILITY, 9)])


def test_saved_correction_is_the_one_applied(spark, sf001):
    out = scoring_jobs.calibrate_scores(spark, sf001)
    assert out.columns == ["SK_ID_CURR", "TARGET", "PROBABILITY", "CALIBRATED"]
    total, defaults, low, high = out.agg(F.sum("CALIBRATED"), F.count_if(F.col("TARGET") == 1), F.min("CALIBRATED"), F.max("CALIBRATED")).first()
    assert total == pytest.approx(defaults) and 0 <= low <= high <= 1
    folder = current_path(spark, "calibrated_bundle")
    assert TreeBundle.load(spark, folder).nodes
    again = calibrate(out.drop("CALIBRATED"), IsotonicRegressionModel.load(f"{folder}/calibration"))
    assert again.exceptAll(out).isEmpty()
