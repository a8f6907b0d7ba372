"""Row numbers over a whole table without one task that sorts it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

_ROW_BITS = 33


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``number``: 0, 1, 2 and so on in ``order``.

    Ranges of the order go to different tasks, each numbers its own rows, and the rows of all earlier ranges
    are added. ``order`` should name enough columns to tell frequent values apart; rows equal in all of them
    are numbered in any order. The sorted table is written once, so a repeated task can't number anew.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("number", F.monotonically_increasing_id()), name)
    part = F.shiftright("number", _ROW_BITS)
    row = F.col("number").bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))  # one row per range
    before = sizes.select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("_before"))
    return (placed.join(F.broadcast(before), part == F.col("_part"))
            .withColumn("number", F.col("_before") + row).select(*df.columns, "number"))
