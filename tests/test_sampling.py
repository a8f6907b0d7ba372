"""Seeded sampling: exact counts, reproducibility, partition independence."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlens.operators import sampling


def _rows(spark, n_major=900, n_minor=100, dup=40):
    rows = [(i, 0, float(i % 37)) for i in range(n_major)] + [(10_000 + i, 1, float(i % 11)) for i in range(n_minor)]
    rows += [(5, 0, 5.0)] * dup  # identical copies of one row, so quotas can cut through a tie
    return spark.createDataFrame(rows, "k long, TARGET int, v double")


def test_split_counts_and_partition_independence(spark):
    df = _rows(spark)
    n = df.count()
    out1 = sampling.stratified_split(df.repartition(1), 0.2, 42)
    out7 = sampling.stratified_split(df.repartition(7), 0.2, 42)
    c1 = Counter(tuple(r) for r in out1.collect())
    c7 = Counter(tuple(r) for r in out7.collect())
    assert c1 == c7
    test = out1.filter("split = 'test'")
    assert test.count() == math.ceil(0.2 * n)
    counts = {r[0]: r[1] for r in df.groupBy("TARGET").count().collect()}
    quotas = sampling.split_quotas(counts, math.ceil(0.2 * n))
    assert {r[0]: r[1] for r in test.groupBy("TARGET").count().collect()} == quotas


def test_split_quotas_largest_remainder():
    assert sampling.split_quotas({0: 7, 1: 3}, 3) == {0: 2, 1: 1}
    assert sum(sampling.split_quotas({0: 1000, 1: 85, 2: 4}, 218).values()) == 218


def test_undersample_counts(spark):
    df = spark.createDataFrame([(i, 0) for i in range(1000)] + [(5000 + i, 1) for i in range(100)], "k long, TARGET int")
    out = sampling.undersample(df, 0.8, 42)
    assert {r[0]: r[1] for r in out.groupBy("TARGET").count().collect()} == {0: 125, 1: 100}
    with pytest.raises(ValueError):
        sampling.undersample(df.filter("TARGET = 1 OR k < 110"), 0.8, 42)


def test_sample_rows_and_background(spark):
    df = _rows(spark)
    out = sampling.sample_rows(df, 300, 30, 42)
    assert out.count() == 300 and out.filter("background").count() == 30
    small = sampling.sample_rows(df.limit(50), 1000, 100, 42)
    assert small.count() == 50 and small.filter("background").count() == 50


def test_folds_are_balanced_per_label(spark):
    df = _rows(spark)
    out = sampling.stratified_folds(df, 3, 42)
    per = {}
    for r in out.groupBy("TARGET", "fold").count().collect():
        per.setdefault(r["TARGET"], []).append(r["count"])
    for sizes in per.values():
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1
    assert out.count() == df.count()


def test_all_folds_share_their_passes(spark, monkeypatch):
    passes, summarize = [], sampling.summarize
    monkeypatch.setattr(sampling, "summarize", lambda *args: passes.append(1) or summarize(*args))
    out = sampling.stratified_folds(_rows(spark), 5, 42)
    assert sorted(r["count"] for r in out.groupBy("fold").count().collect()) == [208] * 5 and len(passes) == 1


def test_selection_survives_heavy_ties(spark):
    df = spark.createDataFrame([(1, 0)] * 500 + [(2, 0)] * 10, "k long, TARGET int").repartition(5)
    hashed = sampling.with_hash(df, 42)
    picked = sampling.select_smallest(hashed, sampling.HASH, None, {True: 123}, "s").filter("s")
    assert picked.count() == 123
    assert picked.select(F.countDistinct("k")).first()[0] >= 1
