"""Sampling, metrics and CSV exchange on repeated rows, missing labels and empty strings."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from loanlens.operators import metrics, sampling
from loanlens.sources.csv_io import write_csv


def _many_copies(spark):
    """4,000 rows, half of them copies of a few rows and spread over all partitions."""
    return spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.col("id") % 6).otherwise(F.col("id")).alias("v"),
        (F.col("id") % 4 == 0).cast("int").alias("TARGET")).repartition(7)


def test_quotas_that_cut_through_copies_are_exact(spark):
    df = _many_copies(spark)
    split = sampling.stratified_split(df)
    assert {(r[0], r[1]): r[2] for r in split.groupBy("TARGET", "split").count().collect()} == {
        (0, "test"): 600, (0, "train"): 2400, (1, "test"): 200, (1, "train"): 800}
    assert split.groupBy("v").count().exceptAll(df.groupBy("v").count()).isEmpty()
    folds = [r["count"] for r in sampling.stratified_folds(df).where("TARGET = 1").groupBy("fold").count().collect()]
    assert sorted(folds) == [333, 333, 334]
    sample = sampling.sample_rows(df, 500, 60)
    assert (sample.count(), sample.where("background").count()) == (500, 60)


def test_area_is_null_when_a_label_is_absent(spark):
    df = spark.range(9).select(F.lit(1).alias("TARGET"), (F.col("id") / 9).alias("PROBABILITY"))
    assert metrics.roc_auc(df).first()["roc_auc"] is None
    assert metrics.roc_auc_binned(df).first()["roc_auc_binned"] is None


def test_csv_keeps_empty_strings_nulls_and_quotes_apart(spark):
    rows = list(enumerate(["", None, '""', 'a "b", c', " x\n"]))
    back = write_csv(spark.createDataFrame(rows, "id long, s string"), os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv"))
    assert sorted(map(tuple, back.collect())) == rows
