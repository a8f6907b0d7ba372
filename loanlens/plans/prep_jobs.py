"""Model-preparation jobs over the feature table: encoding, scaling, alignment, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import encoding, sampling
from loanlens.operators import features as feats
from loanlens.operators.cleaning import string_columns
from loanlens.operators.features import KEY, LABEL
from loanlens.plans.etl_jobs import feature_table
from loanlens.plans.scoring_jobs import fixed_bundle
from loanlens.sources.tables import read_table

SEED = 42


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorical feature replaced by its code in sorted order of distinct values."""
    ft = feature_table(spark, data_dir)
    columns = string_columns(ft)
    return encoding.label_codes(ft.select(KEY, *columns), columns)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with each categorical feature spread into 0/1 indicator columns."""
    ft = feature_table(spark, data_dir)
    return encoding.OneHotEncoder().fit(ft).transform(ft)


def factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation codes by first appearance in ascending applicant id."""
    app = read_table(spark, data_dir, "application_train")
    return encoding.first_appearance_dictionary(app, "OCCUPATION_TYPE", KEY).select(
        "value", "code", F.col("first_key").cast("long").alias("first_key"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string feature made numeric the way the explainer prepares input."""
    ft = feature_table(spark, data_dir)
    cols = [c for c, _, kind in encoding.select_by_type(ft) if kind == "categorical"]
    return encoding.coerce_numeric(ft.select(KEY, *cols), cols)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features standardized with moments fitted on all rows."""
    ft = feature_table(spark, data_dir)
    scaler = encoding.StandardScaler().fit(ft)
    return scaler.transform(ft).select(KEY, LABEL, *scaler.columns)


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows in the fixed model's column order, absent features as 0."""
    return encoding.align_features(feature_table(spark, data_dir), fixed_bundle(spark, data_dir).feature_names)


def resolve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features present in the feature table; an error when none are."""
    cols = set(feature_table(spark, data_dir).columns)
    model = read_table(spark, data_dir, "model_features")
    names = [r["feature"] for r in model.select("feature").collect()]
    if not any(n in cols for n in names):
        raise ValueError("none of the model's features is in the feature table")
    return model.filter(F.col("feature").isin([n for n in names if n in cols])).select("feature", "feature_index")


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column, position, kind) of every feature-table column."""
    rows = encoding.select_by_type(feature_table(spark, data_dir))
    return spark.createDataFrame(rows, "column string, position int, kind string")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model matrix with the label first and without the applicant id."""
    return encoding.project_columns(feature_table(spark, data_dir))


def smoothed_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income ratios with a +1 denominator and the credit term."""
    out = feats.smoothed_ratios(feature_table(spark, data_dir))
    cols = [c for c in ("CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO", "CREDIT_TERM", "EMPLOYED_TO_AGE")
            if c in out.columns]
    return out.select(KEY, LABEL, *cols)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_split(feature_table(spark, data_dir), 0.2, SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split preserving each label's share, seeded."""
    return split_rows(spark, data_dir).select(KEY, LABEL, "split")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).filter(F.col("split") == "train").drop("split")


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the majority label cut so the minority is 80% of it."""
    return sampling.undersample(_train(spark, data_dir), 0.8, SEED).select(KEY, LABEL)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 1,000 applicants for explanation, 100 of them background."""
    return sampling.sample_rows(feature_table(spark, data_dir), 1000, 100, SEED).select(KEY, LABEL, "background")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three label-stratified folds over the training rows."""
    return sampling.stratified_folds(_train(spark, data_dir), 3, SEED).select(KEY, LABEL, "fold")
