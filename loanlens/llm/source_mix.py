"""Mix sources to target weights: how often each document goes into a corpus, by pivotal rounding."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
#: Documents rounded in one group, and groups whose rests meet in one group of the next round.
CELL_DOCS = 4096
FAN_IN = 256
_SEED = 20260301


def source_targets(sizes: Iterable[tuple[str | None, int]]) -> dict[str | None, float]:
    """Words to take from each source of the given size.

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turn and share the size of all. No
    source gives more than ``MAX_REPEATS`` times its size; what it cannot give goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda x: (x[0] is None, x[0] or ""))
    weight = {source: WEIGHTS[i % len(WEIGHTS)] for i, (source, _) in enumerate(ordered)}
    size = dict(ordered)
    full: set[str | None] = set()
    total = sum(size.values())
    while True:
        rest = total - MAX_REPEATS * sum(size[s] for s in full)
        shared = sum(w for s, w in weight.items() if s not in full)
        over = {s for s, w in weight.items() if s not in full and rest * w / shared > MAX_REPEATS * size[s]}
        if not over:
            return {s: float(MAX_REPEATS * size[s]) if s in full else rest * w / shared for s, w in weight.items()}
        full |= over


def settle(size: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """One pass of pivotal rounding in the given order: all shares but at most one become 0 or 1.

    Two undecided documents meet; one hands over as much of its share as fits, and which one does is
    drawn so that every expectation stays. The sum of the shares never changes.
    """
    share = share.copy()
    draws = rng.random(len(share))
    held = -1
    for i in range(len(share)):
        if not 0 < share[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = share[held], share[i]
        if a + b < 1:
            keeps = draws[i] * (a + b) < a
            share[held], share[i] = (a + b, 0.0) if keeps else (0.0, a + b)
            held = held if keeps else i
        else:
            rest = a + b - 1
            fills = draws[i] * (1 - rest) < 1 - b
            share[held], share[i] = (1.0, rest) if fills else (rest, 1.0)
            held = i if fills else held
        if share[held] < 1e-9 or share[held] > 1 - 1e-9:
            share[held] = round(share[held])
            held = -1
    return share


def _settle_cells(open_docs: DataFrame, level: int, last: bool) -> DataFrame:
    def cell(rows: pd.DataFrame) -> pd.DataFrame:
        # From long to short: what stays open in the end is then a short document.
        rows = rows.sort_values(["size", "doc_id", "share"], ascending=False, kind="stable")
        rng = np.random.default_rng([_SEED, level, int(rows["rank"].iloc[0]), int(rows["cell"].iloc[0])])
        share = settle(rows["size"].to_numpy(), rows["share"].to_numpy(), rng)
        if last:  # at most one share is left of a whole source
            share = np.where((share > 0) & (share < 1), rng.random() < share, share).astype(float)
        return rows.assign(share=share)

    return open_docs.groupBy("rank", "cell").applyInPandas(cell, open_docs.schema)


def mix_sources(docs: DataFrame) -> DataFrame:
    """Decide for ``docs`` (doc_id, source, text) how many copies of each the mix takes.

    Every document of a source starts with the same number of copies, target by size. The fraction is
    rounded in groups of documents of similar size; what a group leaves open meets the rests of other groups,
    until one rest per source is left. So each source's words come near its target, and a rerun agrees.

    Returns doc_id, source, size (words; null text: 0), source_size, target and copies (0 to 3). Documents
    without words get no copy. Repeated rows are decided one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix_sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # per source
    target = source_targets((r.source, r.size) for r in totals)
    plan, levels = [], 1
    for rank, r in enumerate(totals):
        copies = min(target[r.source] / r.size, MAX_REPEATS) if r.size else 0.0
        whole = math.floor(copies + 1e-9)
        cells = -(-r.n // CELL_DOCS)
        levels = max(levels, 1 + math.ceil(math.log(cells, FAN_IN) - 1e-9))
        plan.append((rank, r.source, r.size, target[r.source], whole, max(0.0, copies - whole), cells))
    rates = spark.createDataFrame(plan, "rank int, source string, source_size long, target double, whole int, "
                                        "share double, cells long")
    placed = sizes.join(F.broadcast(rates), sizes.source.eqNullSafe(rates.source)).drop(rates.source)
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id", "size"), "cells"))
    kept = ["doc_id", "source", "size", "source_size", "target", "whole", "rank", "cell", "share"]
    undecided = (F.col("share") > 0) & (F.col("share") < 1) & (F.col("size") > 0)
    decided = [placed.where(~undecided).select(*kept)]
    rest = placed.where(undecided).select(*kept)
    for level in range(levels):
        if level:
            rest = rest.withColumn("cell", F.expr(f"cell div {FAN_IN}"))
        settled = stored(_settle_cells(rest, level, level == levels - 1), "mix_round")
        decided.append(settled.where(~undecided))
        rest = settled.where(undecided)
    rows = decided[0]
    for more in decided[1:]:
        rows = rows.union(more)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("share").cast("int")).otherwise(0)
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with each row as often as ``mix`` says; rows that share a doc_id, or have none, get the same number."""
    copies = mix.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mix_copies")).where("mix_copies > 0")
    repeated = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed_id"))).withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
    return repeated.select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents of ``data_dir`` and list the words taken from each."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
