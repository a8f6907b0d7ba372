"""Gains, drift, decline reasons, raw exports, rows without a key and replayed stream batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.operators.drift import drift
from loanlens.operators.metrics import gains_table
from loanlens.operators.rollups import join_histories
from loanlens.sources.csv_io import read_export
from loanlens.sources.tables import SCHEMAS


def test_gains_match_a_count_row_by_row(spark):
    rows = [(i % 3 == 0, p) for i, p in enumerate([0.9] * 7 + [i / 50 for i in range(40)] + [0.1 + 1e-12])]
    df = spark.createDataFrame([(int(y), float(p)) for y, p in rows], "TARGET int, PROBABILITY double")
    expected: dict[int, list] = {}
    for y, p in rows:
        above = sum(round(q, 9) > round(p, 9) for _, q in rows)
        expected.setdefault(1 + 10 * above // len(rows), []).append((y, p))
    caught, total = 0, sum(y for y, _ in rows)
    got = gains_table(df).orderBy("decile").collect()
    assert [r["decile"] for r in got] == sorted(expected)
    for r in got:
        mine = expected[r["decile"]]
        bad = sum(y for y, _ in mine)
        caught += bad
        assert (r["n"], r["defaults"]) == (len(mine), bad)
        assert tuple(r)[3:] == pytest.approx((bad / len(mine), sum(p for _, p in mine) / len(mine), caught / total,
                                              bad / len(mine) / (total / len(rows))))
    good = gains_table(df.withColumn("TARGET", F.lit(0)))
    assert good.where("captured IS NOT NULL OR lift IS NOT NULL").isEmpty()
    assert gains_table(df.limit(0)).isEmpty()


def test_drift_matches_shares_counted_by_hand(spark):
    old = [(1.0, "a"), (2.0, "a"), (2.0, "b"), (None, None)]
    new = [(2.0, "b"), (5.0, "c"), (5.0, None)]
    frame = lambda rows: spark.createDataFrame([(x, c, None) for x, c in rows], "x double, c string, gone double")
    got = {r[0]: tuple(r)[1:] for r in drift(frame(old), frame(new), ["x", "gone"], ["c"]).collect()}
    assert got["x"] == (3, 3, pytest.approx(2 / 3))
    assert got["c"] == (3, 2, pytest.approx((2 / 3 + 1 / 6 + 1 / 2) / 2))
    assert got["gone"] == (0, 0, None)


def test_drift_computes_each_side_once(spark):
    seen = spark.sparkContext.accumulator(0)
    named = F.udf(lambda i: seen.add(1) or str(i % 3)).asNondeterministic()
    sides = [spark.range(n).select((F.col("id") % 7).alias("x"), named("id").alias("c"), F.lit("a").alias("d")) for n in (40, 60)]
    assert drift(*sides, ["x"], ["c", "d"]).count() == 3
    assert seen.value == 100


def test_exports_are_read_by_column_name(spark, tmp_path):
    # Made up for the test: columns out of order, every kind of gap, and a text that spans lines.
    (tmp_path / "x.csv").write_text('SK_DPD,name,AMT,SK_ID\n"3.0","  a ""b"",\nc ",inf,1\nNA,"NULL",-Infinity,2\n,na,1.5e-3,"3"\n')
    schema = "SK_ID long, AMT double, name string, SK_DPD int"
    got = read_export(spark, str(tmp_path / "x.csv"), spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, got.collect())) == [
        (1, float("inf"), '  a "b",\nc ', 3), (2, float("-inf"), None, None), (3, 0.0015, "na", None)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_export(spark, str(tmp_path / "absent.csv"), SCHEMAS["bureau"])


def test_exports_without_line_breaks_are_split(spark, tmp_path):
    (tmp_path / "x.csv").write_text("name,id\n" + "".join(f'"a ""{i}"", b",{i}.0\n' for i in range(20000)))
    schema = spark.createDataFrame([], "id long, name string").schema
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        got = read_export(spark, str(tmp_path / "x.csv"), schema, line_breaks=False)
        assert got.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, got.collect())) == [(i, f'a "{i}", b') for i in range(20000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_rows_without_key_stay_and_match_nothing(spark):
    app = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (2, "c")], "SK_ID_CURR long, v string")
    history = spark.createDataFrame([(1, 10), (3, 30)], "SK_ID_CURR long, h int")
    got = join_histories(app, history)
    assert got.columns == ["SK_ID_CURR", "v", "h"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [(1, "a", 10), (None, "b", None), (None, "b", None), (2, "c", None)]))
