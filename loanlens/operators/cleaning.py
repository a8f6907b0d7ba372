"""Row and value cleaning shared by every raw table.

``clean_table`` is the universal pass: drop blank rows, drop exact copies,
turn infinities into NULL, then NULL negative values in numeric columns whose
upper-cased name does not contain ``ID``. The negative rule is a plain
substring test (so ``AMT_PAID_LAST`` is exempt too); ``signed_days=True``
additionally exempts ``DAYS_*`` columns, whose negative values are meaningful
day offsets.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.numeric import FLOAT_TYPES, finite_or_null, is_infinite, is_numeric
from loanlens.functions.text import standardize_text

# Placeholder values of the application table: an employment length of
# 365243 days means "not employed / not applicable"; a zero income is
# replaced by one millionth so that income ratios stay finite.
DAYS_EMPLOYED_SENTINEL = 365243
ZERO_INCOME_REPLACEMENT = 1e-6

# Status values mapped to a number for the share of active bureau credits.
CREDIT_ACTIVE_CODES = {"Active": 1, "Closed": 0}


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, FLOAT_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def keeps_negatives(name: str, signed_days: bool = False) -> bool:
    """Whether the negative-value rule leaves column ``name`` alone."""
    return "ID" in name.upper() or (signed_days and name.upper().startswith("DAYS_"))


def sign_checked_columns(df: DataFrame, signed_days: bool = False) -> list[str]:
    return [c for c in numeric_columns(df) if not keeps_negatives(c, signed_days)]


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL (NaN counts as NULL)."""
    return df.na.drop(how="all")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row over all columns; NULL equals NULL.

    Rows are dealt out by their values before any are compared. Copies are rare, so a search within each input file would
    save little, yet hold all of the file's rows in memory.
    """
    return df.repartition(*df.columns).dropDuplicates()


def nullify_infinite(df: DataFrame) -> DataFrame:
    """+/-Infinity (and NaN) become NULL in every floating-point column."""
    cols = float_columns(df)
    return df.withColumns({c: finite_or_null(F.col(c)) for c in cols}) if cols else df


def nullify_negatives(df: DataFrame, signed_days: bool = False) -> DataFrame:
    """Values below 0 become NULL in numeric columns not exempt by name."""
    cols = sign_checked_columns(df, signed_days)
    return df.withColumns({c: F.when(~(F.col(c) < 0), F.col(c)) for c in cols}) if cols else df


def clean_table(df: DataFrame, signed_days: bool = False) -> DataFrame:
    """Blank rows, exact copies, infinities, negatives, in that order.

    Rows that only become equal after the value fixes all stay, since the
    distinct runs on the raw values.
    """
    return (
        df.transform(drop_blank_rows)
        .transform(drop_duplicate_rows)
        .transform(nullify_infinite)
        .transform(nullify_negatives, signed_days)
    )


def replace_sentinels(df: DataFrame) -> DataFrame:
    """DAYS_EMPLOYED 365243 -> NULL; AMT_INCOME_TOTAL exactly 0 -> 1e-6."""
    out = df
    if "DAYS_EMPLOYED" in df.columns:
        c = F.col("DAYS_EMPLOYED")
        out = out.withColumn("DAYS_EMPLOYED", F.when(c == DAYS_EMPLOYED_SENTINEL, F.lit(None)).otherwise(c))
    if "AMT_INCOME_TOTAL" in df.columns:
        c = F.col("AMT_INCOME_TOTAL")
        out = out.withColumn("AMT_INCOME_TOTAL", F.when(c == 0, F.lit(ZERO_INCOME_REPLACEMENT)).otherwise(c))
    return out


def standardize_categoricals(df: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Strip and title-case every string column; NULL becomes 'Nan' unless ``keep_nulls``."""
    cols = string_columns(df)
    missing = None if keep_nulls else "Nan"
    return df.withColumns({c: standardize_text(F.col(c), missing) for c in cols}) if cols else df


def map_categories(c: Column, mapping: Mapping[str, int] = CREDIT_ACTIVE_CODES) -> Column:
    """Exact, case-sensitive lookup; anything unlisted is NULL."""
    out = None
    for key, code in mapping.items():
        out = F.when(c == key, F.lit(code)) if out is None else out.when(c == key, F.lit(code))
    return out.cast("int")


def cleaning_audit(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    signed_days: bool = False,
) -> DataFrame:
    """What ``clean_table`` does to each table, as (table, step, column, n) rows.

    Steps: blank_rows and duplicate_rows (rows removed), infinite and negative
    per column (values turned NULL, only where non-zero), and the final rows
    and columns. Each table costs two aggregate passes; only the counts reach
    the driver.
    """
    out: list[tuple[str, str, str | None, int]] = []
    for name, raw in tables.items():
        all_null = F.lit(True)
        for c in raw.columns:
            all_null = all_null & F.col(c).isNull()
        first = raw.agg(F.count(F.lit(1)).alias("n"), F.count_if(all_null).alias("blank")).first()
        dedup = raw.transform(drop_blank_rows).transform(drop_duplicate_rows)
        floats = float_columns(raw)
        signed = sign_checked_columns(raw, signed_days)
        aggs = [F.count(F.lit(1)).alias("rows")]
        aggs += [F.count_if(is_infinite(F.col(c))).alias(f"inf_{i}") for i, c in enumerate(floats)]
        aggs += [
            F.count_if((F.col(c) < 0) & ~is_infinite(F.col(c))).alias(f"neg_{i}") for i, c in enumerate(signed)
        ]
        second = dedup.agg(*aggs).first()
        out.append((name, "blank_rows", None, int(first["blank"])))
        out.append((name, "duplicate_rows", None, int(first["n"] - first["blank"] - second["rows"])))
        out += [(name, "infinite", c, int(second[f"inf_{i}"])) for i, c in enumerate(floats) if second[f"inf_{i}"]]
        out += [(name, "negative", c, int(second[f"neg_{i}"])) for i, c in enumerate(signed) if second[f"neg_{i}"]]
        out.append((name, "rows", None, int(second["rows"])))
        out.append((name, "columns", None, len(raw.columns)))
    schema = "table string, step string, column string, n bigint"
    return spark.createDataFrame(out, schema)

