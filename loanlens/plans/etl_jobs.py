"""Cleaning, feature and repair jobs over a folder of raw credit tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their declared schemas and returns a DataFrame; nothing is
collected except small fitted statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import cleaning, features, histories, repair, rollups
from loanlens.operators.features import KEY, LABEL
from loanlens.plans.feature_job import build_feature_table, fill_strings, joined_applicants
from loanlens.session import durable, make_current, new_run_dir
from loanlens.sources.csv_io import write_csv
from loanlens.sources.tables import HISTORY_TABLES, read_credit_tables, read_table


def _app(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train")


# -- row and value cleaning ---------------------------------------------------

def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application rows with at least one non-NULL column."""
    return cleaning.drop_blank_rows(_app(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct bureau row over all raw columns."""
    return cleaning.drop_duplicate_rows(read_table(spark, data_dir, "bureau"))


def nullify_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with every infinity turned into NULL."""
    return cleaning.nullify_infinite(_app(spark, data_dir))


def nullify_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card statements with negatives NULLed outside ID-named columns."""
    return cleaning.nullify_negatives(read_table(spark, data_dir, "credit_card_balance"))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The universal cleaning pass applied to the instalment payments."""
    return cleaning.clean_table(read_table(spark, data_dir, "installments_payments"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning removed or changed in each of the five raw tables."""
    return cleaning.cleaning_audit(spark, read_credit_tables(spark, data_dir))


def replace_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment-day and zero-income placeholders replaced."""
    return cleaning.replace_sentinels(_app(spark, data_dir)).select(KEY, "DAYS_EMPLOYED", "AMT_INCOME_TOTAL")


def standardize_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with every string column stripped and title-cased."""
    return cleaning.standardize_categoricals(_app(spark, data_dir))


def map_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau credit status as 1 (Active), 0 (Closed) or NULL."""
    bureau = read_table(spark, data_dir, "bureau")
    return bureau.select("SK_ID_BUREAU", "CREDIT_ACTIVE",
                         cleaning.map_categories(F.col("CREDIT_ACTIVE")).alias("active_flag"))


# -- scalar features ----------------------------------------------------------

def days_to_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and employment length in whole years."""
    app = _app(spark, data_dir)
    app = app.withColumn("DAYS_EMPLOYED", F.when(F.col("DAYS_EMPLOYED") == cleaning.DAYS_EMPLOYED_SENTINEL,
                                                 F.lit(None)).otherwise(F.col("DAYS_EMPLOYED")))
    return features.days_to_years(app).select(KEY, "AGE_YEARS", "YEARS_EMPLOYED")


def income_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-to-income and annuity-to-income ratios per application."""
    app = cleaning.replace_sentinels(_app(spark, data_dir))
    return features.income_ratios(app).select(KEY, "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO")


def payment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid over due amount for every instalment row."""
    inst = read_table(spark, data_dir, "installments_payments")
    return features.payment_ratio(inst).select("SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "AMT_PAYMENT",
                                               "AMT_INSTALMENT", "PAYMENT_RATIO")


def clean_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned applications with derived features, 18 columns."""
    return features.clean_application(_app(spark, data_dir))


# -- roll-ups and joins -------------------------------------------------------

def aggregate_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.aggregate_bureau(read_table(spark, data_dir, "bureau"))


def aggregate_prev_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.aggregate_prev_app(read_table(spark, data_dir, "previous_application"))


def aggregate_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.aggregate_installments(read_table(spark, data_dir, "installments_payments"))


def aggregate_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.aggregate_credit_card(read_table(spark, data_dir, "credit_card_balance"))


def applicant_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-to-income ratio beside the bureau exposure, per cleaned application."""
    app = features.clean_application(_app(spark, data_dir)).select(KEY, LABEL, "CREDIT_INCOME_RATIO")
    bureau = rollups.aggregate_bureau(read_table(spark, data_dir, "bureau"))
    return rollups.join_histories(app, bureau)


def loan_repayment_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was due, what was paid and how late, for every earlier loan."""
    return rollups.repayment_record(read_table(spark, data_dir, "installments_payments"),
                                    read_table(spark, data_dir, "previous_application"))


def past_loan_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every approved earlier loan as a training example: the history known at its decision, and how it was repaid."""
    return histories.loan_examples(*(read_table(spark, data_dir, name) for name in (
        "previous_application", "bureau", "installments_payments")))


def reconcile_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and applicants per history table and finding: does each row fit its loan and applicant?

    Rows with a finding other than ``ok`` are written in full to the current ``history_quarantine`` (see
    ``session.current_path``), one folder per table.
    """
    tables = read_credit_tables(spark, data_dir)
    path, found = new_run_dir(spark, "history_quarantine"), []
    for name in HISTORY_TABLES:
        of_loans = name in ("installments_payments", "credit_card_balance")
        findings = durable(histories.key_findings(tables[name], tables["previous_application"], tables["application_train"], of_loans))
        histories.rows_with_findings(tables[name], findings, of_loans).select(
            F.lit(name).alias("table"), "finding", *tables[name].columns).write.parquet(f"{path}/{name}")
        found.append(findings.groupBy(F.lit(name).alias("table"), "finding").agg(
            F.sum("n").alias("n"), F.count_distinct(KEY).alias("applicants")))
    make_current(spark, "history_quarantine", path)
    return reduce(DataFrame.unionAll, found)


def join_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned applications with the four history roll-ups, 32 columns."""
    return joined_applicants(read_credit_tables(spark, data_dir))


# -- profiling and repair -----------------------------------------------------

def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return durable(joined_applicants(read_credit_tables(spark, data_dir)))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NULLs per column of the joined table."""
    return repair.missing_profile(joined_applicants(read_credit_tables(spark, data_dir)))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined table without columns that are more than 60% NULL."""
    return repair.drop_sparse_columns(_joined(spark, data_dir))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined table with 'Unknown' for missing text and 0 for missing numbers."""
    return repair.fill_constant(joined_applicants(read_credit_tables(spark, data_dir)))


def _sparse_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_strings(repair.drop_sparse_columns(_joined(spark, data_dir)))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median imputation of every numeric column, key and label included."""
    return repair.impute_median(_sparse_dropped(spark, data_dir), exact=True)


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median imputation with one-pass approximate medians."""
    return repair.impute_median(_sparse_dropped(spark, data_dir), exact=False)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile capping with exact quartiles, after exact median imputation."""
    return repair.cap_outliers(impute_median(spark, data_dir), exact=True)


def cap_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile capping with approximate quartiles, after exact median imputation."""
    return repair.cap_outliers(impute_median(spark, data_dir), exact=False)


def final_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infinities to NULL and medians of the capped data for every numeric column."""
    capped = repair.cap_outliers(impute_median(spark, data_dir), exact=True)
    return repair.final_sanitize(capped, exact=True)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship feature table, written to a new folder and read back."""
    return build_feature_table(spark, read_credit_tables(spark, data_dir)).table


def feature_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with approximate medians and quartiles."""
    return build_feature_table(spark, read_credit_tables(spark, data_dir), exact=False).table


def feature_table_signed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with day offsets exempt from the negative-value rule."""
    return build_feature_table(spark, read_credit_tables(spark, data_dir), signed_days=True).table


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table rows per label."""
    return feature_table(spark, data_dir).groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written as a headered CSV folder, in place of the earlier one, and read back with its types."""
    path = new_run_dir(spark, "feature_table_csv")
    table = write_csv(feature_table(spark, data_dir), path)
    make_current(spark, "feature_table_csv", path)
    return table
