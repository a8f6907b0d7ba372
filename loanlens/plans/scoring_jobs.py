"""Scoring, evaluation and importance jobs with the fixed boosted-tree bundle.

The bundle is read from the ``model_features`` and ``model_trees`` tables of
the data folder; applicants come from the feature job. Scoring is one narrow
projection, metrics are aggregates, and only model-sized tables or single
metric rows reach the driver.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import metrics, scorecard
from loanlens.operators.features import KEY, LABEL
from loanlens.operators.trees import TreeBundle, gain_importance
from loanlens.plans.etl_jobs import feature_table
from loanlens.session import durable, make_current, new_run_dir, publish
from loanlens.sources.csv_io import write_csv
from loanlens.sources.tables import read_table

THRESHOLDS = [0.3, 0.5]
DEFAULT_THRESHOLD = 0.5


def fixed_bundle(spark: SparkSession, data_dir: str) -> TreeBundle:
    return TreeBundle.from_tables(read_table(spark, data_dir, "model_features"),
                                  read_table(spark, data_dir, "model_trees"))


def scored_features(spark: SparkSession, data_dir: str, bundle: TreeBundle | None = None) -> DataFrame:
    """Feature-table rows with MARGIN and PROBABILITY appended."""
    bundle = bundle or fixed_bundle(spark, data_dir)
    return bundle.score(feature_table(spark, data_dir))


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every feature-table row under the fixed model."""
    return scored_features(spark, data_dir).select(KEY, "MARGIN", "PROBABILITY")


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 predictions at thresholds 0.3 and 0.5 (strictly above)."""
    p = F.col("PROBABILITY")
    return predict_probability(spark, data_dir).select(
        KEY, "PROBABILITY", (p > 0.3).cast("int").alias("PREDICTION_03"), (p > 0.5).cast("int").alias("PREDICTION_05"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions at each threshold."""
    return metrics.accuracy(scored_features(spark, data_dir), THRESHOLDS)


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class F1 with its confusion counts at each threshold."""
    return metrics.f1_score(scored_features(spark, data_dir), THRESHOLDS)


def batch_scores(spark: SparkSession, data_dir: str, bundle: TreeBundle | None = None) -> DataFrame:
    """Feature rows (unscaled), absent model features as 0, PREDICTION and PROBABILITY."""
    bundle = bundle or fixed_bundle(spark, data_dir)
    rows = feature_table(spark, data_dir)
    pads = {f.name: F.lit(0.0) for f in bundle.features if f.name not in rows.columns}
    scored = bundle.score(rows.withColumns(pads) if pads else rows)
    return scored.withColumn("PREDICTION", (F.col("PROBABILITY") > DEFAULT_THRESHOLD).cast("int")).select(
        *rows.columns, *pads, "PREDICTION", "PROBABILITY")


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every applicant, export the rows as a headered CSV folder and return them.

    The export takes the place of the earlier one as ``batch_scores`` (see ``session.current_path``), with its
    accuracy and ROC AUC published as ``batch_scores_metrics``.
    """
    path = new_run_dir(spark, "batch_scores")
    exported = write_csv(batch_scores(spark, data_dir), path)
    publish(score_metrics(exported), "batch_scores_metrics")
    make_current(spark, "batch_scores", path)
    return exported


def batch_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, accuracy and exact ROC AUC of the batch scores against the labels."""
    return score_metrics(batch_scores(spark, data_dir))


def score_metrics(scored: DataFrame) -> DataFrame:
    """n, accuracy of PREDICTION and exact ROC AUC of PROBABILITY against the labels."""
    acc = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("PREDICTION") == F.col(LABEL)).cast("double")).alias("accuracy"))
    auc = metrics.roc_auc(scored).select("roc_auc").first()["roc_auc"]
    return acc.withColumn("roc_auc", F.lit(auc).cast("double"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(scored_features(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc_binned(scored_features(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(scored_features(spark, data_dir))


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many defaulters each tenth of the applicants holds, ranked by predicted risk."""
    return metrics.gains_table(batch_scores(spark, data_dir))


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every bin of every feature separates defaulters from the rest, with each feature's information value."""
    return scorecard.weight_of_evidence(feature_table(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch scores with probabilities corrected to the default rates observed.

    The correction is saved beside the model as the current ``calibrated_bundle`` (see ``session.current_path``): load its
    folder with ``TreeBundle.load``, the correction below it with ``IsotonicRegressionModel.load`` and apply both with
    ``scorecard.calibrate``.
    """
    bundle = fixed_bundle(spark, data_dir)
    scored = durable(batch_scores(spark, data_dir, bundle).select(KEY, LABEL, "PROBABILITY"))
    folder = bundle.save(spark, new_run_dir(spark, "calibrated_bundle"))
    scorecard.fit_calibration(scored).save(f"{folder}/calibration")
    make_current(spark, "calibrated_bundle", folder)
    return scorecard.calibrate(scored, IsotonicRegressionModel.load(f"{folder}/calibration"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(batch_scores(spark, data_dir))


def risk_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per education level and gender: applicants, predicted high risk, mean probability, default rate."""
    return batch_scores(spark, data_dir).groupBy("NAME_EDUCATION_TYPE", "CODE_GENDER").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("PREDICTION") == 1).alias("high_risk"),
        F.avg("PROBABILITY").alias("mean_probability"),
        F.avg(F.col(LABEL).cast("double")).alias("default_rate"),
    )


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bundle to one folder, load it back and score with the loaded copy."""
    original = fixed_bundle(spark, data_dir)
    folder = original.save(spark, new_run_dir(spark, "model_bundle"))
    loaded = TreeBundle.load(spark, folder)
    return loaded.score(feature_table(spark, data_dir)).select(KEY, "MARGIN", "PROBABILITY")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean split gain per model feature, normalised to sum to one."""
    return gain_importance(spark, fixed_bundle(spark, data_dir), read_table(spark, data_dir, "model_trees"))


def top_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most important features, ranked; ties by name."""
    imp = feature_importance(spark, data_dir)
    ranked = imp.orderBy(F.col("importance").desc(), F.col("feature")).limit(k)
    rows = [(i + 1, r["feature"], r["importance"]) for i, r in enumerate(ranked.collect())]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def select_by_importance(spark: SparkSession, data_dir: str, floor: float = 0.01) -> DataFrame:
    """Features whose importance is strictly above ``floor``."""
    return feature_importance(spark, data_dir).filter(F.col("importance") > F.lit(floor))
