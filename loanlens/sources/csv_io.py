"""Headered CSV exchange that round-trips exactly.

Written with Spark's CSV writer: headered, no index column, values quoted
where needed, NULL written as an unquoted empty field and the empty string
as a quoted one, so both stay distinguishable. Doubles are written in
Java's shortest round-trip form, so reading back with the declared schema
returns the same bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.sources.tables import RAW_TABLES, SCHEMAS, read_table, table_path

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "false",
    "escape": '"',
    "nullValue": None,
    "emptyValue": '""',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: What a quoted empty field reads as at first; plain "" would be taken for NULL.
READ_EMPTY = "\x00"


def _options(read: bool) -> dict[str, str]:
    opts = {k: v for k, v in CSV_OPTIONS.items() if v is not None}
    if read:
        opts["emptyValue"] = READ_EMPTY
        opts["enforceSchema"] = "true"
        opts["mode"] = "FAILFAST"
    return opts


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a headered CSV folder at a new ``path`` and return it read back."""
    df.write.options(**_options(False)).mode("errorifexists").csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder with declared column types."""
    df = spark.read.options(**_options(True)).schema(schema).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == READ_EMPTY, "").otherwise(F.col(c)) for c in texts}) if texts else df


#: Texts that stand for a missing value in exports.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                  "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def read_export(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read a headered CSV export made by another tool, matching columns by name.

    A field that is exactly one of ``MISSING_TOKENS`` is NULL, quoted or not, also in string columns. Whole
    numbers may end in ``.0``, which tools add to columns with gaps; any other text that isn't of the column's
    type is an error, as is a missing file or column. Since fields may hold line breaks, each file is read by
    one task. For exports known to have none inside fields, turn ``line_breaks`` off: large files are then split.
    """
    raw = spark.read.options(header=True, multiLine=line_breaks, escape='"', encoding="UTF-8", mode="FAILFAST").csv(path)

    def typed(field: T.StructField) -> Column:
        text = F.when(~F.col(field.name).isin(MISSING_TOKENS), F.col(field.name))
        if isinstance(field.dataType, (T.IntegerType, T.LongType)):
            text = F.regexp_replace(text, r"\.0*\s*$", "")
        return text.cast(field.dataType).alias(field.name)

    return raw.select(*map(typed, schema.fields))


def import_exports(spark: SparkSession, exports: str, target: str, line_breaks: bool = True) -> dict[str, DataFrame]:
    """Turn the exports ``<table>.csv`` of the five credit tables into typed tables in the new folder ``target``.

    The feature job can then read ``target`` like any other data folder. ``line_breaks`` is that of ``read_export``.
    """
    tables = {name: read_export(spark, f"{exports}/{name}.csv", SCHEMAS[name], line_breaks) for name in RAW_TABLES}
    for name, table in tables.items():
        table.write.parquet(table_path(target, name))
    return {name: read_table(spark, target, name) for name in RAW_TABLES}
