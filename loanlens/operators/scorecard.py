"""Evidence per bin of every feature, and probabilities corrected to the default rates observed."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.cleaning import numeric_columns
from loanlens.operators.features import KEY, LABEL
from loanlens.operators.stats import order_statistics
from loanlens.session import durable

TENTHS = range(1, 10)
_COLUMNS_AT_ONCE = 5  # nine borders each; more of them outgrow what Spark compiles


def weight_of_evidence(table: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """How well each bin of each feature separates defaulters (``label`` 1) from the other rows.

    Text has a bin per value. A number, rounded to 6 decimals, lies in bin 1 + floor(10 h / N) where h of the N rows are
    lower, so ties share a bin and bins can be absent. Missing values form a bin without a name. Half a row is added to
    each count, which keeps the weight finite. ``table`` is scanned several times and should be stored.
    """
    features = [c for c in table.columns if c not in (key, label)]
    numeric = [c for c in numeric_columns(table) if c in features]
    rows, defaults = table.agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
    rounded = table.withColumns({c: F.round(F.col(c).cast("double"), 6) for c in numeric}) if numeric else table
    # h >= k N / 10 means that the value is above the one at rank ceil(k N / 10)
    ranks = {k: -(-k * rows // 10) for k in TENTHS}
    borders = {}
    for i in range(0, len(numeric), _COLUMNS_AT_ONCE):
        columns = numeric[i:i + _COLUMNS_AT_ONCE]
        borders |= order_statistics(rounded.select(*columns), [(c, r) for c in columns for r in sorted(set(ranks.values()))])

    def bin_of(c: str) -> Column:
        if c not in numeric:
            return F.col(c)
        passed = [borders[(c, ranks[k])] for k in TENTHS]
        number = sum(((F.col(c) > b).cast("int") for b in passed if b is not None), F.lit(1))
        return F.when(F.col(c).isNotNull(), number).cast("string")

    cells = F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c).alias("bin"),
                               (F.col(c) if c in numeric else F.lit(None)).cast("double").alias("value")) for c in features])
    bad, good = F.col("defaults"), F.col("n") - F.col("defaults")
    d, g = (bad + 0.5) / F.lit(defaults + 0.5), (good + 0.5) / F.lit(rows - defaults + 0.5)
    bins = durable(rounded.select(F.col(label).alias("_label"), F.inline(cells)).groupBy("feature", "bin").agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest"), F.count("*").alias("n"),
        F.count_if(F.col("_label") == 1).alias("defaults")).withColumns({"woe": F.ln(g / d), "_part": (g - d) * F.ln(g / d)}))
    information = bins.groupBy("feature").agg(F.sum("_part").alias("information_value"))  # one row per column of the table
    return bins.drop("_part").join(F.broadcast(information), "feature")


def fit_calibration(scored: DataFrame, label: str = LABEL, score: str = "PROBABILITY") -> IsotonicRegressionModel:
    """The never falling function of the score (to 9 decimals) that comes closest to the outcomes in squared error.

    Rows are first counted per distinct score. The fitted steps are model-sized: they number far fewer than the scores.
    """
    counted = scored.groupBy(F.round(score, 9).alias("score")).agg(
        F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("rate"), F.count("*").cast("double").alias("rows"))
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows", predictionCol="CALIBRATED").fit(counted)


def calibrate(scored: DataFrame, calibration: IsotonicRegressionModel, score: str = "PROBABILITY") -> DataFrame:
    """``scored`` with the corrected probability as CALIBRATED; scores between two steps are interpolated."""
    return calibration.setFeaturesCol("_score").transform(scored.withColumn("_score", F.round(score, 9))).drop("_score")
