"""Classification metrics as aggregates over (label, score, prediction) rows.

Exact ROC AUC and the ROC curve need, for every distinct score, the number
of rows scored below it. A global window would put every score into one
task; ``running_totals`` instead cuts the ordered keys into ranges with
``percentile_approx``, totals each range (a table with one row per range),
turns those totals into offsets on the driver, and runs a window only within
each range. Rows are first grouped by score, so a score shared by a third of
all rows is one row here.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.session import durable

DEFAULT_RANGES = 64


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: list[str],
    lag_cols: tuple[str, ...] = (),
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Add ``<c>_before`` (sum of ``c`` over rows with a smaller ``order_col``)
    and ``<c>_prev`` (``c`` of the row just below) to rows with unique keys."""
    spark = df.sparkSession
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000).alias("q")).first()["q"]
    splits = sorted({float(x) for x in (cuts or []) if x is not None and math.isfinite(x)})
    splits = [-math.inf] + splits + [math.inf]
    if len(splits) < 3:
        bucketed = df.withColumn("_b", F.lit(0))
    else:
        keyed = df.withColumn("_o", F.col(order_col).cast("double"))
        bucketed = Bucketizer(splits=splits, inputCol="_o", outputCol="_b", handleInvalid="keep").transform(keyed)
        bucketed = bucketed.withColumn("_b", F.col("_b").cast("int")).drop("_o")

    aggs = [F.sum(c).alias(c) for c in sum_cols]
    aggs += [F.max_by(F.col(c), F.col(order_col)).alias(f"_last_{c}") for c in lag_cols]
    totals = sorted(bucketed.groupBy("_b").agg(*aggs).collect(), key=lambda r: r["_b"])
    offsets, run = [], {c: 0 for c in sum_cols}
    prev_last = {c: None for c in lag_cols}
    for r in totals:
        offsets.append((r["_b"], *[run[c] for c in sum_cols], *[prev_last[c] for c in lag_cols]))
        for c in sum_cols:
            run[c] += r[c] or 0
        for c in lag_cols:
            prev_last[c] = r[f"_last_{c}"]
    schema = ", ".join(["_b int"] + [f"_off_{c} {df.schema[c].dataType.simpleString()}" for c in sum_cols]
                       + [f"_lagin_{c} {df.schema[c].dataType.simpleString()}" for c in lag_cols])
    off_df = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy("_b").orderBy(order_col)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.join(F.broadcast(off_df), "_b", "left")
    cols = {f"{c}_before": F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(before), F.lit(0)) for c in sum_cols}
    cols.update({f"{c}_prev": F.coalesce(F.lag(c).over(w), F.col(f"_lagin_{c}")) for c in lag_cols})
    return out.withColumns(cols).drop("_b", *[f"_off_{c}" for c in sum_cols], *[f"_lagin_{c}" for c in lag_cols])


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """(score, pos, neg): rows per distinct score and label."""
    return df.groupBy(score).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"),
    )


def roc_auc(df: DataFrame, label: str = "TARGET", score: str = "PROBABILITY") -> DataFrame:
    """One row: exact area under the ROC curve (ties count one half), P and N."""
    counts = running_totals(durable(score_counts(df, label, score)), score, ["neg"])
    return counts.agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)),
                     F.sum("pos").cast("double") * F.sum("neg").cast("double")).alias("roc_auc"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
    ).select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("roc_auc")).alias("roc_auc"),
        F.coalesce("positives", F.lit(0)).alias("positives"),
        F.coalesce("negatives", F.lit(0)).alias("negatives"),
    )


def roc_auc_binned(df: DataFrame, label: str = "TARGET", score: str = "PROBABILITY", bins: int = 1000
                   ) -> DataFrame:
    """Binned AUC beside the exact one; the binned table has at most ``bins`` rows."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    binned = score_counts(df.withColumn("_bin", b), label, "_bin")
    ordered = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)  # at most `bins` rows
    with_before = binned.withColumn("neg_before", F.coalesce(F.sum("neg").over(ordered), F.lit(0)))
    area = with_before.agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)),
                     F.sum("pos").cast("double") * F.sum("neg").cast("double")).alias("roc_auc_binned"))
    exact = roc_auc(df, label, score).select("roc_auc")
    return _pair(area, exact)


def _pair(binned: DataFrame, exact: DataFrame) -> DataFrame:
    a = binned.first()["roc_auc_binned"]
    e = exact.first()["roc_auc"]
    gap = e - a if a is not None and e is not None else None
    return binned.sparkSession.createDataFrame([(a, e, gap)], "roc_auc_binned double, roc_auc_exact double, gap double")


def roc_curve(df: DataFrame, label: str = "TARGET", score: str = "PROBABILITY") -> DataFrame:
    """(threshold, fpr, tpr): one point per distinct score, collinear interior points dropped,
    with (0, 0) at threshold +Infinity first."""
    counts = durable(score_counts(df, label, score))
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.max(score).alias("top")).first()
    P, N, top = totals["P"] or 0, totals["N"] or 0, totals["top"]
    r = running_totals(counts, score, ["pos", "neg"], lag_cols=("pos", "neg"))
    # Descending order: a point's step from the previous (higher) score is its own
    # counts; the step to the next (lower) score is the counts of the row below.
    keep = (
        F.col("pos_prev").isNull()  # lowest score: last point
        | (F.col(score) == F.lit(top))  # highest score: first point
        | (F.col("pos") != F.col("pos_prev")) | (F.col("neg") != F.col("neg_prev"))
    )
    points = r.filter(keep).select(
        F.col(score).cast("double").alias("threshold"),
        ((F.lit(N) - F.col("neg_before")) / F.lit(float(N) if N else float("nan"))).alias("fpr"),
        ((F.lit(P) - F.col("pos_before")) / F.lit(float(P) if P else float("nan"))).alias("tpr"),
    )
    start = df.sparkSession.createDataFrame([(math.inf, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(points)


def gains_table(df: DataFrame, label: str = "TARGET", score: str = "PROBABILITY") -> DataFrame:
    """Per tenth of the rows, riskiest first: size, defaults, mean score, share of defaults caught so far, lift.

    A row's decile is 1 + floor(10 h / N), where h rows have a higher score (to 9 decimals), so tied rows stay
    together and a decile can be absent. ``captured`` and ``lift`` are NULL when nothing defaulted.
    """
    ranked = durable(df.groupBy((-F.round(score, 9)).alias("_rank")).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("defaults"), F.sum(score).alias("total")))
    rows, defaults = ranked.agg(F.sum("n"), F.sum("defaults")).first()
    tenth = F.expr(f"int(1 + (10 * n_before) div {rows or 1})")
    deciles = running_totals(ranked, "_rank", ["n"]).groupBy(tenth.alias("decile")).agg(
        *(F.sum(c).alias(c) for c in ("n", "defaults", "total")))
    caught = F.sum("defaults").over(Window.orderBy("decile"))  # at most ten rows
    share = F.col("defaults") / F.col("n")
    return deciles.select(
        "decile", "n", "defaults", share.alias("default_rate"), (F.col("total") / F.col("n")).alias("mean_probability"),
        F.try_divide(caught, F.lit(defaults or 0)).alias("captured"),
        F.try_divide(share, F.lit((defaults or 0) / (rows or 1))).alias("lift"))


def threshold_metrics(df: DataFrame, thresholds: list[float], label: str = "TARGET",
                      score: str = "PROBABILITY") -> DataFrame:
    """(threshold, n, tp, fp, fn, tn) for predictions ``score > threshold``, one pass."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(thresholds):
        pred = F.col(score) > F.lit(t)
        y = F.col(label) == 1
        aggs += [F.count_if(pred & y).alias(f"tp{i}"), F.count_if(pred & ~y).alias(f"fp{i}"),
                 F.count_if(~pred & y).alias(f"fn{i}"), F.count_if(~pred & ~y).alias(f"tn{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"{float(t)}D, tp{i}, fp{i}, fn{i}, tn{i}" for i, t in enumerate(thresholds))
    return wide.selectExpr("n", f"stack({len(thresholds)}, {parts}) as (threshold, tp, fp, fn, tn)").select(
        "threshold", "n", "tp", "fp", "fn", "tn")


def accuracy(df: DataFrame, thresholds: list[float], label: str = "TARGET", score: str = "PROBABILITY"
             ) -> DataFrame:
    m = threshold_metrics(df, thresholds, label, score)
    return m.select("threshold", ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"))


def f1_from_counts(tp: F.Column, fp: F.Column, fn: F.Column) -> F.Column:
    den = 2 * tp + fp + fn
    return F.when(den > 0, (2 * tp) / den.cast("double")).otherwise(F.lit(0.0))


def f1_score(df: DataFrame, thresholds: list[float], label: str = "TARGET", score: str = "PROBABILITY"
             ) -> DataFrame:
    m = threshold_metrics(df, thresholds, label, score)
    return m.select("threshold", "tp", "fp", "fn", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def classification_report(df: DataFrame, label: str = "TARGET", prediction: str = "PREDICTION") -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    spark: SparkSession = df.sparkSession
    cells = {(r[0], r[1]): r[2] for r in df.groupBy(label, prediction).count().collect()}
    n = sum(cells.values())
    rows = []
    stats = {}
    for c in (0, 1):
        tp = cells.get((c, c), 0)
        predicted = sum(v for (y, p), v in cells.items() if p == c)
        support = sum(v for (y, p), v in cells.items() if y == c)
        prec = tp / predicted if predicted else 0.0
        rec = tp / support if support else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        stats[c] = (prec, rec, f1, support)
        rows.append((str(c), prec, rec, f1, support))
    acc = sum(v for (y, p), v in cells.items() if y == p) / n if n else 0.0
    rows.append(("accuracy", acc, acc, acc, n))
    macro = [sum(stats[c][i] for c in (0, 1)) / 2 for i in range(3)]
    rows.append(("macro avg", *macro, n))
    weighted = [sum(stats[c][i] * stats[c][3] for c in (0, 1)) / n if n else 0.0 for i in range(3)]
    rows.append(("weighted avg", *weighted, n))
    return spark.createDataFrame(rows, "label string, precision double, recall double, f1 double, support bigint")
