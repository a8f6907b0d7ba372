"""Intermediate tables in the shared folder, so that a lost executor costs one re-read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanlens.session import new_run_dir


def stored(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return it read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
