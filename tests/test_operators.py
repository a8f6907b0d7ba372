"""Hand-computed edge cases for the row-level and statistical operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanlens.functions.text import standardize_text
from loanlens.operators import cleaning, encoding, features, repair, stats


def test_negative_rule_is_a_substring_test(spark):
    df = spark.createDataFrame([(-1.0, -1.0, -5, -2)], "AMT double, AMT_PAID double, DAYS_X long, SK_ID long")
    row = cleaning.nullify_negatives(df).first()
    assert (row["AMT"], row["AMT_PAID"], row["DAYS_X"], row["SK_ID"]) == (None, -1.0, None, -2)
    signed = cleaning.nullify_negatives(df, signed_days=True).first()
    assert signed["DAYS_X"] == -5


def test_rows_equal_only_after_fixes_both_stay(spark):
    df = spark.createDataFrame([(1, -1.0), (1, -2.0), (1, -2.0), (None, None)], "K long, V double")
    out = sorted(tuple(r) for r in cleaning.clean_table(df).collect())
    assert out == [(1, None), (1, None)]


def test_copies_are_searched_only_among_rows_dealt_by_value(spark):
    df = spark.createDataFrame([(1, 0.0, None), (1, -0.0, None), (2, 0.0, "a"), (1, 0.0, None)], "a long, b double, c string")
    out = cleaning.drop_duplicate_rows(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    assert sorted(r.a for r in out.collect()) == [1, 2]


def test_standardize_examples(spark):
    values = [" single / not married ", "co-op", "XNA", None, "\tIT staff ", "café staff", "Co-op farm workers"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(standardize_text(F.col("s"))).collect()]
    assert got == ["Single / Not Married", "Co-Op", "Xna", "Nan", "It Staff", "Café Staff", "Co-Op Farm Workers"]


def test_map_categories_is_exact(spark):
    df = spark.createDataFrame([("Active",), ("Closed",), ("Sold",), ("active",), (" Active",), (None,)], "s string")
    got = [r[0] for r in df.select(cleaning.map_categories(F.col("s"))).collect()]
    assert got == [1, 0, None, None, None, None]


def test_days_to_years_rounds_down(spark):
    df = spark.createDataFrame([(-730, -729), (1, None)], "DAYS_BIRTH long, DAYS_EMPLOYED long")
    got = [tuple(r) for r in features.days_to_years(df).select("AGE_YEARS", "YEARS_EMPLOYED").collect()]
    assert got == [(2, 1), (-1, None)]


def test_payment_ratio_division_rules(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (None, 0.0), (-3.0, 0.0), (3.0, 2.0)],
                               "AMT_PAYMENT double, AMT_INSTALMENT double")
    got = [r[0] for r in features.payment_ratio(df).select("PAYMENT_RATIO").collect()]
    assert got == [math.inf, None, None, -math.inf, 1.5]


def test_sentinels(spark):
    df = spark.createDataFrame([(365243, 0.0), (-5, -1.0), (None, None)], "DAYS_EMPLOYED long, AMT_INCOME_TOTAL double")
    got = [tuple(r) for r in cleaning.replace_sentinels(df).collect()]
    assert got == [(None, 1e-6), (-5, -1.0), (None, None)]


def test_exact_median_and_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    imputed = repair.MedianImputer(True, columns=["x"]).fit(df)
    assert imputed.medians["x"] == 2.5
    capper = repair.OutlierCapper(True, exclude=()).fit(df.na.drop())
    assert capper.fences["x"] == (-2.75, 9.25)
    assert [r[0] for r in capper.transform(df.na.drop()).collect()] == [1.0, 2.0, 3.0, 9.25]
    flat = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (0.0,), (7.0,)], "x double")
    assert {r[0] for r in repair.cap_outliers(flat.withColumn("k", F.lit(1))).select("x").collect()} == {0.0}


def test_order_statistics_with_infinities_and_heavy_ties(spark):
    values = [float("-inf")] * 2 + [5.0] * 400 + [1e-300, -1e300, 1e300, 7.5, 7.5] + [float("inf")] * 3
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    ordered = sorted(values)
    ranks = [1, 2, 3, 4, 5, 200, 403, 405, 406, 407, 408, len(values)]
    got = stats.order_statistics(df, [("x", r) for r in ranks])
    assert [got[("x", r)] for r in ranks] == [ordered[r - 1] for r in ranks]


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(10, 2, 3000), rng.normal(0, 1, 500), np.full(600, 42.0)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    q = stats.exact_quantiles(df, {"x": [0.25, 0.5, 0.75]})["x"]
    assert q[0] == pytest.approx(np.quantile(values, 0.25), rel=1e-12)
    assert q[1] == pytest.approx(np.median(values), rel=1e-12)
    assert q[2] == pytest.approx(np.quantile(values, 0.75), rel=1e-12)


def test_label_codes_and_first_appearance(spark):
    df = spark.createDataFrame([(3, "M"), (1, "F"), (2, "M"), (None, "X"), (4, None)], "k long, g string")
    enc = encoding.LabelEncoder(columns=["g"]).fit(df)
    assert enc.vocab["g"] == ["F", "M", "X"]
    coded = {r["k"]: r["g"] for r in enc.transform(df).collect() if r["k"] is not None}
    assert coded[3] == 1 and coded[1] == 0
    d = {r["value"]: (r["code"], r["first_key"]) for r in encoding.first_appearance_dictionary(df, "g", "k").collect()}
    assert d == {"F": (0, 1), "M": (1, 2), "X": (2, None), None: (-1, 4)}


def test_coerce_numeric_half_is_not_enough(spark):
    df = spark.createDataFrame([(1, "1"), (2, "2"), (3, "a"), (4, "b")], "SK_ID_CURR long, s string")
    got = [r[0] for r in encoding.coerce_numeric(df, ["s"]).orderBy("SK_ID_CURR").select("s").collect()]
    assert got == [0.0, 1.0, 2.0, 3.0]
    df2 = spark.createDataFrame([(1, "1"), (2, " 2.5e1 "), (3, "1d"), (4, "7")], "SK_ID_CURR long, s string")
    got2 = [r[0] for r in encoding.coerce_numeric(df2, ["s"]).orderBy("SK_ID_CURR").select("s").collect()]
    assert got2 == [1.0, 25.0, 0.0, 7.0]


def test_standard_scale_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, c double")
    out = encoding.StandardScaler(columns=["a", "c"]).fit(df).transform(df).collect()
    assert [tuple(r) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_one_hot_matches_pandas_dummies(spark):
    import pandas as pd

    rows = [(1, "b", 2.0, "x"), (2, "a", None, None), (3, "b", 1.0, "y"), (3, "b", 1.0, "y"), (4, None, 0.5, "x"),
            (5, "Ä", 3.0, "x")]
    df = spark.createDataFrame(rows, "K long, s string, v double, t string")
    enc = encoding.OneHotEncoder().fit(df)
    got = enc.transform(df)
    expected = pd.get_dummies(pd.DataFrame(rows, columns=["K", "s", "v", "t"]), columns=["s", "t"], dtype=int)
    assert got.columns == list(expected.columns)
    key = [tuple(None if isinstance(x, float) and math.isnan(x) else x for x in r)
           for r in expected.itertuples(index=False)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(key, key=str)
    # unseen values and NULL set no indicator at scoring time
    new = spark.createDataFrame([(9, "zz", 1.0, None)], "K long, s string, v double, t string")
    assert tuple(enc.transform(new).first())[2:] == (0,) * len(enc.names())


def test_one_hot_rejects_name_clash(spark):
    df = spark.createDataFrame([("a", 1)], "s string, s_a int")
    with pytest.raises(ValueError):
        encoding.OneHotEncoder().fit(df).transform(df)


def test_sixty_thousand_categories_are_encoded(spark):
    n = 60_000
    df = spark.range(n + 2).select(F.col("id").alias("SK_ID_CURR"), F.when(F.col("id") < n, F.concat(
        F.lit("v"), F.lpad(((F.col("id") * 7) % n).cast("string"), 5, "0"))).alias("s")).repartition(6)
    row = F.when(F.col("SK_ID_CURR") < n, (F.col("SK_ID_CURR") * 7) % n)
    codes = encoding.label_codes(df.withColumn("expected", F.coalesce(row, F.lit(n))))
    assert codes.count() == n + 2 and codes.where("s != expected").isEmpty()
    coded, dictionary = encoding.factorize(df, "s", "SK_ID_CURR")
    assert dictionary.count() == n + 1
    first = F.when(F.col("SK_ID_CURR") < n, F.col("SK_ID_CURR"))
    # 7 and 60,000 share no factor, so every value appears once and its code is the row's id
    assert coded.count() == n + 2 and coded.where(F.col("s") != F.coalesce(first, F.lit(-1))).isEmpty()
    assert encoding.coerce_numeric(df).where(F.col("s") != F.coalesce(first, F.lit(-1))).isEmpty()
    few = encoding.one_hot_vectors(df).where("SK_ID_CURR in (3, 60001)").orderBy("SK_ID_CURR").collect()
    assert [(r.s.size, list(r.s.indices)) for r in few] == [(n, [21]), (n, [])]


def test_numbering_an_empty_table(spark):
    numbered, total = encoding.number_rows(spark.range(0), "id")
    assert total == 0 and numbered.isEmpty() and numbered.columns == ["id", "code"]


def test_quantiles_of_filled_columns_need_no_filled_table(spark):
    import numpy as np

    rng = np.random.default_rng(6)
    columns = {"even": [None] * 7 + rng.normal(size=40).tolist(), "odd": [None] * 10 + rng.integers(0, 9, 37).astype(float).tolist(),
               "whole": rng.normal(size=47).tolist(), "gaps": [None] * 28 + rng.normal(size=19).tolist(), "none": [None] * 47}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    probs = [0.5, 0.25, 0.75]
    got = stats.filled_quantiles(df, {c: probs for c in columns}, {"even": 7 / 47, "gaps": 28 / 47})
    assert got.pop("none") == [None] * 3
    for c, found in got.items():
        values = np.array(columns[c], float)
        assert found == pytest.approx(np.quantile(np.where(np.isnan(values), np.nanmedian(values), values), probs).tolist())
