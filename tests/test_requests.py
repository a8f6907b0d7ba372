"""Request validation, request scoring, and the streaming scorer."""

from __future__ import annotations

import json
import math
import os
import random
import re

import pytest
from loanlens.streaming.request_monitor import _TotalsSink, read_monitor

NUMERIC_TEXT = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _answers(df):
    return sorted((r["request_id"], r["received_at"], r["valid"], r["reason"], r["prediction"], r["probability"])
                  for r in df.collect())


def test_monitor_sums_in_many_tasks_and_writes_one_file(spark, tmp_path):
    batch = spark.range(0, 60, 1, 3).selectExpr(
        "timestamp_seconds(3600 * (id % 20)) AS hour", "'web' AS channel", "true AS valid", "'Low Risk' AS prediction",
        "0.25D AS probability", "true AS is_new")
    context, adaptive = spark.sparkContext, spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream's batches
    context.setJobGroup("monitor totals", "monitor totals")
    try:
        _TotalsSink(str(tmp_path))(batch, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("monitor totals") for s in tracker.getJobInfo(j).stageIds]
    assert sorted(tracker.getStageInfo(s).numTasks for s in stages) == [1, 3, 8]
    assert len(list(tmp_path.glob("epoch=*/*.parquet"))) == 1
    assert {tuple(r)[2:] for r in read_monitor(spark, str(tmp_path)).collect()} == {(3, 0, 0, 0.25)}
