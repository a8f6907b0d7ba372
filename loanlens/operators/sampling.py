"""Seeded, exact-count sampling: splits, folds, undersampling, explanation samples.

Every row gets a pseudo-random key from a hash of its values and a seed
(``seeded_hash``), so choices do not depend on partitioning, ordering or
cluster size. Taking exactly k rows of a class means finding the k-th
smallest key of that class, which ``order_statistics`` does with a few
bounded aggregate passes instead of a per-class window (a window would put
a whole class, often half the data, into one task).

Rows with equal keys are identical rows (the hash covers every column), so
when a quota cuts through such a group any choice of copies gives the same
result: the group is counted and the needed number of copies is flagged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.numeric import seeded_hash
from loanlens.operators.stats import order_statistics, summarize

HASH = "_h"


def with_hash(df: DataFrame, seed: int | str, salt: str = "") -> DataFrame:
    """Add the row's seeded hash over all columns as ``_h``."""
    return df.withColumn(HASH, seeded_hash(f"{seed}:{salt}", *[F.col(c) for c in df.columns]).cast("double"))


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def _of_class(label: str | None, c) -> Column:
    return F.lit(True) if label is None else (F.col(label) == F.lit(c))


def _borders(df: DataFrame, key: str, label: str | None, choices: list[dict]) -> list[dict]:
    """Per dict of quotas and class: the largest key to take, how many rows with that key to take, and how many have it.

    All choices share the passes over ``df``.
    """
    names = {c: f"_k{i}" for i, c in enumerate(choices[0])}
    staged = df.select(*[F.when(_of_class(label, c), F.col(key)).alias(n) for c, n in names.items()])
    summary = summarize(staged, list(names.values()))
    kth = order_statistics(staged, sorted({(names[c], int(k)) for q in choices for c, k in q.items() if k > 0}), summary)

    def border(c, k: int) -> float | None:
        return None if k <= 0 else math.inf if k >= summary[names[c]].n else kth[(names[c], int(k))]

    keys = [(c, k, border(c, k)) for q in choices for c, k in q.items()]
    counts = staged.agg(F.count(F.lit(1)), *[F.count_if(test) for c, _, t in keys if t is not None
                                             for test in (F.col(names[c]) < F.lit(t), F.col(names[c]) == F.lit(t))]).first()
    found = iter(counts[1:])
    taken = iter([(t, int(k) - next(found), next(found)) if t is not None else (None, 0, 0) for _, k, t in keys])
    return [{c: next(taken) for c in q} for q in choices]


def select_smallest(df: DataFrame, key: str, label: str | None, quotas: dict, flag: str = "selected",
                    borders: dict | None = None) -> DataFrame:
    """Flag exactly ``quotas[c]`` rows with the smallest ``key`` in each class ``c``.

    ``df`` should be persisted or read from storage: it is scanned by the
    selection passes and must give the same partitions each time. ``borders``
    may hold what :func:`_borders` found for these quotas.
    """
    cond = F.lit(False)
    names, ties = {}, []
    for i, (c, (t, need, at)) in enumerate((borders or _borders(df, key, label, [quotas])[0]).items()):
        if t is None:
            continue
        names[f"_k{i}"] = F.when(_of_class(label, c), F.col(key))
        cond = cond | (F.col(f"_k{i}") < F.lit(t))
        if need >= at:
            cond = cond | (F.col(f"_k{i}") == F.lit(t))
        elif need > 0:
            ties.append((f"_k{i}", t, need))
    out = df.withColumns(names).withColumn(flag, cond) if names else df.withColumn(flag, cond)
    for n, t, k in ties:
        out = _take_ties(out, n, t, k, flag)
    return out.drop(*names)


def _take_ties(df: DataFrame, col: str, value: float, k: int, flag: str) -> DataFrame:
    """Flag ``k`` of the rows with ``col == value``.

    Such rows are copies of one row (or, after a hash collision, of very few), so they are counted and
    written out again, the first ``k`` of them flagged.
    """
    tie = F.coalesce(F.col(col) == F.lit(value), F.lit(False))
    columns = [c for c in df.columns if c != flag]
    counted = df.filter(tie).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    earlier = Window.orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(k) - F.coalesce(F.sum("_copies").over(earlier), F.lit(0))
    copies = (counted.withColumn("_left", left)
              .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
              .withColumn(flag, F.col("_copy") <= F.col("_left")))
    return df.filter(~tie).unionByName(copies.select(*df.columns))


def split_quotas(counts: dict, total: int) -> dict:
    """Share ``total`` across classes by largest remainder, ties to the larger class."""
    n = sum(counts.values())
    base = {c: (total * v) // n for c, v in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-((total * counts[c]) % n), -counts[c], str(c)))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, label: str = "TARGET",
                     split_col: str = "split") -> DataFrame:
    """Mark ceil(test_fraction * n) rows 'test', shared across labels by largest remainder."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    quotas = split_quotas(counts, math.ceil(test_fraction * n - 1e-9))
    hashed = with_hash(df, seed, "split")
    flagged = select_smallest(hashed, HASH, label, quotas, "_test")
    return flagged.withColumn(split_col, F.when(F.col("_test"), "test").otherwise("train")).drop("_test", HASH)


def undersample(df: DataFrame, ratio: float = 0.8, seed: int = 42, label: str = "TARGET") -> DataFrame:
    """Keep every minority row and floor(n_minority / ratio) majority rows."""
    counts = class_counts(df, label)
    minority = min(counts, key=lambda c: (counts[c], str(c)))
    keep = math.floor(counts[minority] / ratio + 1e-9)
    majority = [c for c in counts if c != minority]
    if any(keep > counts[c] for c in majority):
        raise ValueError(f"cannot keep {keep} majority rows: only {[counts[c] for c in majority]} exist")
    quotas = {minority: counts[minority], **{c: keep for c in majority}}
    hashed = with_hash(df, seed, "undersample")
    return select_smallest(hashed, HASH, label, quotas, "_keep").filter("_keep").drop("_keep", HASH)


def sample_rows(df: DataFrame, n: int = 1000, background: int = 100, seed: int = 42) -> DataFrame:
    """min(n, rows) rows without replacement; the first min(background, that) are background."""
    hashed = with_hash(df, seed, "sample")
    total = hashed.count()
    take = min(n, total)
    picked = select_smallest(hashed, HASH, None, {True: take}, "_keep").filter("_keep").drop("_keep")
    bg = select_smallest(picked, HASH, None, {True: min(background, take)}, "background")
    return bg.drop(HASH)


def stratified_folds(df: DataFrame, k: int = 3, seed: int = 42, label: str = "TARGET", fold_col: str = "fold"
                     ) -> DataFrame:
    """Assign folds 0..k-1 so that each label's folds differ in size by at most one."""
    counts = class_counts(df, label)
    hashed = with_hash(df, seed, "folds")
    staged = hashed.withColumn(fold_col, F.lit(None).cast("int"))
    upto = [{c: (f + 1) * (n // k) + min(f + 1, n % k) for c, n in counts.items()} for f in range(k - 1)]
    for f, (quotas, borders) in enumerate(zip(upto, _borders(hashed, HASH, label, upto) if upto else [])):
        flagged = select_smallest(staged, HASH, label, quotas, "_in", borders)
        staged = flagged.withColumn(fold_col, F.when(F.col(fold_col).isNull() & F.col("_in"), F.lit(f))
                                    .otherwise(F.col(fold_col))).drop("_in")
    return staged.withColumn(fold_col, F.coalesce(F.col(fold_col), F.lit(k - 1))).drop(HASH)
