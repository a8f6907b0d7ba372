"""Declared schemas of the raw credit tables and a reader that applies them.

Every table is read with its declared schema (no inference), and NaN in a
floating-point column becomes NULL on entry: Spark orders NaN above every
number, which would otherwise leak into maxima, quantiles and comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(
        ("SK_ID_CURR", L), ("TARGET", I), ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S),
        ("FLAG_OWN_CAR", S), ("FLAG_OWN_REALTY", S), ("CNT_CHILDREN", L),
        ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D), ("AMT_ANNUITY", D), ("AMT_GOODS_PRICE", D),
        ("NAME_INCOME_TYPE", S), ("NAME_EDUCATION_TYPE", S), ("NAME_FAMILY_STATUS", S),
        ("NAME_HOUSING_TYPE", S), ("OCCUPATION_TYPE", S), ("DAYS_BIRTH", L), ("DAYS_EMPLOYED", L),
        ("OWN_CAR_AGE", D), ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D),
    ),
    "bureau": _schema(
        ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
        ("DAYS_CREDIT", L), ("CREDIT_DAY_OVERDUE", L), ("DAYS_CREDIT_ENDDATE", D),
        ("AMT_CREDIT_MAX_OVERDUE", D), ("AMT_CREDIT_SUM", D), ("AMT_CREDIT_SUM_DEBT", D),
        ("AMT_CREDIT_SUM_LIMIT", D), ("CREDIT_TYPE", S),
    ),
    "previous_application": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_ANNUITY", D),
        ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_GOODS_PRICE", D),
        ("NAME_CONTRACT_STATUS", S), ("DAYS_DECISION", L), ("DAYS_FIRST_DUE", D), ("CNT_PAYMENT", D),
    ),
    "installments_payments": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", D),
        ("NUM_INSTALMENT_NUMBER", L), ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D),
        ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
    ),
    "credit_card_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("AMT_BALANCE", D),
        ("AMT_CREDIT_LIMIT_ACTUAL", L), ("AMT_DRAWINGS_CURRENT", D), ("AMT_PAID_LAST", D),
        ("AMT_TOTAL_RECEIVABLE", D), ("CNT_DRAWINGS_CURRENT", L), ("NAME_CONTRACT_STATUS", S),
        ("SK_DPD", L), ("SK_DPD_DEF", L),
    ),
    "risk_requests": _schema(
        ("request_id", L), ("sent_at", T.TimestampType()), ("received_at", T.TimestampType()),
        ("channel", S), ("body", S),
    ),
    "model_features": _schema(
        ("feature_index", I), ("feature", S), ("kind", S), ("mean", D), ("scale", D),
        ("categories", T.ArrayType(S)),
    ),
    "model_trees": _schema(
        ("tree_id", I), ("node_id", I), ("feature_index", I), ("threshold", D),
        ("missing_left", T.BooleanType()), ("left_child", I), ("right_child", I),
        ("leaf_value", D), ("cover", D), ("gain", D),
    ),
}

HISTORY_TABLES = ("bureau", "previous_application", "installments_payments", "credit_card_balance")
RAW_TABLES = ("application_train",) + HISTORY_TABLES


def nan_to_null(df: DataFrame) -> DataFrame:
    """NULL in place of NaN in every float/double column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not cols:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in cols})


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, NaN turned into NULL."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return nan_to_null(df)


def read_credit_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five raw credit tables keyed by name."""
    return {name: read_table(spark, base_dir, name) for name in RAW_TABLES}
