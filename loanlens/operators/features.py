"""Scalar features of applications and instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numeric import divide, finite_or_null, floor_years, ratio_keep_inf
from loanlens.operators.cleaning import (
    clean_table,
    numeric_columns,
    replace_sentinels,
    standardize_categoricals,
)

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# The 18 columns of a cleaned application, in output order.
APPLICATION_COLUMNS = [
    "SK_ID_CURR", "TARGET", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "CNT_CHILDREN",
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "AGE_YEARS", "YEARS_EMPLOYED",
    "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO",
]


def days_to_years(df: DataFrame) -> DataFrame:
    """AGE_YEARS and YEARS_EMPLOYED as floor(-days / 365)."""
    return df.withColumns({
        "AGE_YEARS": floor_years(F.col("DAYS_BIRTH")),
        "YEARS_EMPLOYED": floor_years(F.col("DAYS_EMPLOYED")),
    })


def income_ratios(df: DataFrame) -> DataFrame:
    """Credit and annuity over income, in double arithmetic."""
    income = F.col("AMT_INCOME_TOTAL")
    return df.withColumns({
        "CREDIT_INCOME_RATIO": divide(F.col("AMT_CREDIT"), income),
        "ANNUITY_INCOME_RATIO": divide(F.col("AMT_ANNUITY"), income),
    })


def payment_ratio(df: DataFrame) -> DataFrame:
    """PAYMENT_RATIO = paid / due; x/0 keeps its signed infinity, 0/0 is NULL."""
    return df.withColumn("PAYMENT_RATIO", ratio_keep_inf(F.col("AMT_PAYMENT"), F.col("AMT_INSTALMENT")))


# Smoothed ratios a / (b + 1): output column, numerator, denominator.
SMOOTHED_RATIOS = [
    ("CREDIT_INCOME_RATIO", "AMT_CREDIT", "AMT_INCOME_TOTAL"),
    ("ANNUITY_INCOME_RATIO", "AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    ("CREDIT_TERM", "AMT_ANNUITY", "AMT_CREDIT"),
    ("EMPLOYED_TO_AGE", "DAYS_EMPLOYED", "DAYS_BIRTH"),
]


def smoothed_ratio_sql(df: DataFrame) -> dict[str, str]:
    """What :func:`smoothed_ratios` does to each column of ``df``, as SQL that a model can store and replay."""
    present = set(df.columns)
    new = {out: f"CASE WHEN {b} + 1 <> 0 THEN {a} / ({b} + 1) END" for out, a, b in SMOOTHED_RATIOS if {a, b} <= present}
    values = {c: c for c in numeric_columns(df)} | new
    return {c: f"coalesce(nullif(nullif(nullif(double({x}), double('NaN')), double('Infinity')), double('-Infinity')), 0D)"
            for c, x in values.items() if c not in (KEY, LABEL)}


def smoothed_ratios(df: DataFrame) -> DataFrame:
    """Ratios with a +1 denominator, each made only if both inputs exist.

    Afterwards every numeric column has infinities, NaN and NULL replaced by 0,
    as the tuned training recipe prepares its matrix.
    """
    present = set(df.columns)
    new = {
        out: divide(F.col(a), F.col(b) + F.lit(1.0))
        for out, a, b in SMOOTHED_RATIOS
        if a in present and b in present
    }
    out = df.withColumns(new)
    return out.withColumns({c: F.coalesce(finite_or_null(F.col(c)), F.lit(0).cast(out.schema[c].dataType))
                            for c in numeric_columns(out)})


def clean_application(app: DataFrame, signed_days: bool = False) -> DataFrame:
    """Cleaned application rows with derived features, 18 columns.

    clean_table, sentinel fixes, age and tenure in years, income ratios, then
    standardized categories. Near copies that become equal here both stay.
    """
    return (
        app.transform(clean_table, signed_days)
        .transform(replace_sentinels)
        .transform(days_to_years)
        .transform(income_ratios)
        .transform(standardize_categoricals)
        .select(*APPLICATION_COLUMNS)
    )
