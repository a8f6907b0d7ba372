"""How far two samples of one field lie apart, from 0 (same distribution) to 1 (nothing in common)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.metrics import running_totals
from loanlens.session import durable


def _value_counts(old: DataFrame, new: DataFrame, fields: list[str], kind: str) -> DataFrame:
    """(feature, value, old, new): how often each side has each value that isn't NULL."""
    def long(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in fields))
        return df.select(F.explode(pairs).alias("p")).select("p.*", F.lit(side).alias("side")).where("value IS NOT NULL")

    return long(old, "old").unionByName(long(new, "new")).groupBy("feature", "value").agg(
        F.count_if(F.col("side") == "old").alias("old"), F.count_if(F.col("side") == "new").alias("new"))


def drift(old: DataFrame, new: DataFrame, numbers: list[str], categories: list[str]) -> DataFrame:
    """(feature, old_values, new_values, drift): one row per field of ``numbers`` and ``categories``.

    For a number, drift is the largest gap between both sides' shares of values up to any x (the two-sample
    Kolmogorov-Smirnov distance); for a category, half the summed differences of the shares (total variation).
    NULL isn't counted; drift is NULL when a side has no values. Each side is computed once and stored.
    """
    spark = old.sparkSession
    old, new = (durable(df.select(*numbers, *categories)) for df in (old, new))
    ordered = durable(_value_counts(old, new, numbers, "double"))
    named = durable(_value_counts(old, new, categories, "string"))
    sides = ordered.select("feature", "old", "new").unionByName(named.select("feature", "old", "new"))
    totals = {r["feature"]: (r["old"], r["new"]) for r in
              sides.groupBy("feature").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).collect()}
    share = lambda side, n: F.col(side) / F.lit(float(n))
    rows = []
    for field in numbers + categories:
        n, m = totals.get(field, (0, 0))
        found = None
        if n and m and field in numbers:
            below = running_totals(ordered.where(F.col("feature") == field), "value", ["old", "new"])
            up_to = lambda side, total: (F.col(f"{side}_before") + F.col(side)) / F.lit(float(total))
            found = below.agg(F.max(F.abs(up_to("old", n) - up_to("new", m)))).first()[0]
        elif n and m:
            found = named.where(F.col("feature") == field).agg(F.sum(F.abs(share("old", n) - share("new", m))) / 2).first()[0]
        rows.append((field, n, m, found))
    return spark.createDataFrame(rows, "feature string, old_values bigint, new_values bigint, drift double")
