"""Per-applicant roll-ups of the four credit histories, and the join.

Each history is cleaned with ``clean_table``, rows with a NULL key are
dropped, and the rest are grouped by ``SK_ID_CURR``. The aggregates are
algebraic (mean, max, sum), so Spark computes partial aggregates before the
shuffle: a very busy applicant (one portfolio account holds a tenth of all
instalments) adds no skew. The result has one row per key and is already
hash-partitioned by it, so the left joins onto the applications reuse that
partitioning instead of shuffling the roll-ups again; AQE turns a join into
a broadcast only when a roll-up measures small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.cleaning import (
    clean_table,
    drop_duplicate_rows,
    map_categories,
    nullify_infinite,
    nullify_negatives,
    standardize_categoricals,
)
from loanlens.operators.features import KEY, payment_ratio

#: What each roll-up reads. Rows that agree in the ids among these columns are copies of each other.
BUREAU_INPUT = [KEY, "SK_ID_BUREAU", "CREDIT_ACTIVE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT"]
PREV_INPUT = [KEY, "AMT_CREDIT", "AMT_ANNUITY", "DAYS_DECISION"]
CARD_INPUT = [KEY, "SK_ID_PREV", "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "SK_DPD"]


def _keyed(df: DataFrame, signed_days: bool) -> DataFrame:
    return df.transform(clean_table, signed_days).filter(F.col(KEY).isNotNull())


def aggregate_bureau(bureau: DataFrame, signed_days: bool = False) -> DataFrame:
    """Mean/max credit, mean/total debt (total 0 when all NULL), share of active credits."""
    return (
        _keyed(bureau.select(*BUREAU_INPUT), signed_days)
        .groupBy(KEY)
        .agg(
            F.avg("AMT_CREDIT_SUM").alias("BUREAU_CREDIT_MEAN"),
            F.max("AMT_CREDIT_SUM").cast("double").alias("BUREAU_CREDIT_MAX"),
            F.avg("AMT_CREDIT_SUM_DEBT").alias("BUREAU_DEBT_MEAN"),
            F.coalesce(F.sum("AMT_CREDIT_SUM_DEBT"), F.lit(0.0)).alias("BUREAU_DEBT_TOTAL"),
            F.avg(map_categories(F.col("CREDIT_ACTIVE"))).alias("BUREAU_ACTIVE_RATIO"),
        )
    )


def aggregate_prev_app(prev: DataFrame, signed_days: bool = False) -> DataFrame:
    """Mean/max previous credit, mean annuity, mean decision day.

    The table holds each ``SK_ID_PREV`` once, so there are no copies to look for and its rows are shuffled only as sums.
    """
    return (
        prev.select(*PREV_INPUT).filter(F.col(KEY).isNotNull())
        .transform(nullify_infinite).transform(nullify_negatives, signed_days)
        .groupBy(KEY)
        .agg(
            F.avg("AMT_CREDIT").alias("PREV_CREDIT_MEAN"),
            F.max("AMT_CREDIT").cast("double").alias("PREV_CREDIT_MAX"),
            F.avg("AMT_ANNUITY").alias("PREV_ANNUITY_MEAN"),
            F.avg("DAYS_DECISION").alias("PREV_DAYS_DECISION_MEAN"),
        )
    )


def aggregate_installments(inst: DataFrame, signed_days: bool = False) -> DataFrame:
    """Mean paid/due ratio (an infinite ratio makes it infinite) and mean payment day."""
    return (
        _keyed(inst, signed_days)
        .transform(payment_ratio)
        .groupBy(KEY)
        .agg(
            F.avg("PAYMENT_RATIO").alias("INSTALL_PAYMENT_RATIO_MEAN"),
            F.avg("DAYS_ENTRY_PAYMENT").alias("INSTALL_PAYMENT_DELAY_MEAN"),
        )
    )


def aggregate_credit_card(cards: DataFrame, signed_days: bool = False) -> DataFrame:
    """Mean balance, credit limit and days past due over all statements."""
    return (
        _keyed(cards.select(*CARD_INPUT), signed_days)
        .groupBy(KEY)
        .agg(
            F.avg("AMT_BALANCE").alias("CC_BALANCE_MEAN"),
            F.avg("AMT_CREDIT_LIMIT_ACTUAL").alias("CC_LIMIT_MEAN"),
            F.avg("SK_DPD").alias("CC_DPD_MEAN"),
        )
    )


def repayment_record(installments: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per loan with instalments: how many were due, late and unpaid, both totals, and the longest delay.

    Rows of one instalment number are part payments: the largest amount due and the earliest due day hold,
    payments add up (reversals subtract) and the last one sets the day paid. Exact copies count once.
    ``loans`` gives the applicant and the amount lent, NULL for a loan that it lacks.
    """
    parts = installments.transform(drop_duplicate_rows).transform(nullify_infinite)
    paid = parts.groupBy("SK_ID_PREV", "NUM_INSTALMENT_NUMBER").agg(
        F.max("AMT_INSTALMENT").alias("due"), F.min("DAYS_INSTALMENT").alias("due_day"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"), F.max("DAYS_ENTRY_PAYMENT").alias("paid_day"))
    record = paid.groupBy("SK_ID_PREV").agg(
        F.count("*").alias("instalments"),
        F.count_if(F.col("paid_day") > F.col("due_day")).alias("late"),
        F.count_if(F.col("paid_day").isNull()).alias("unpaid"),
        F.sum("due").alias("amount_due"), F.sum("paid").alias("amount_paid"),
        F.max(F.col("paid_day") - F.col("due_day")).alias("max_days_late"))
    return record.join(loans.select("SK_ID_PREV", KEY, "AMT_CREDIT"), "SK_ID_PREV", "left").select(
        "SK_ID_PREV", KEY, "AMT_CREDIT", *record.columns[1:])


def join_histories(app: DataFrame, *rollups: DataFrame, restandardize: bool = False) -> DataFrame:
    """Left-join each roll-up on SK_ID_CURR; every application row stays once.

    A NULL key matches nothing; such rows are spread over all tasks by a hash of
    their values. The roll-ups hold one row per key, so the row count is preserved. Standardizing the strings again is idempotent on
    cleaned applications and the roll-ups carry no strings, so it is skipped
    unless ``restandardize`` asks for it.
    """
    out = app.withColumn("_spread", F.coalesce(F.col(KEY), F.xxhash64(*app.columns)))
    for r in rollups:
        matches = (F.col("_spread") == F.col("_key")) & F.col(KEY).isNotNull()
        out = out.join(r.withColumnRenamed(KEY, "_key"), matches, "left").drop("_key")
    out = out.drop("_spread")
    return out.transform(standardize_categoricals) if restandardize else out


def history_rollups(tables: dict[str, DataFrame], signed_days: bool = False) -> list[DataFrame]:
    return [
        aggregate_bureau(tables["bureau"], signed_days),
        aggregate_prev_app(tables["previous_application"], signed_days),
        aggregate_installments(tables["installments_payments"], signed_days),
        aggregate_credit_card(tables["credit_card_balance"], signed_days),
    ]
