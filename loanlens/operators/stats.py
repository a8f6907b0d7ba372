"""Order statistics that scale: exact selection by histogram refinement.

Spark's exact ``percentile``/``median`` aggregates keep every distinct value
of a column in one buffer and merge those buffers in a single task, which
cannot hold a column of a billion-row table. ``order_statistics`` finds the
exact k-th smallest value instead with a few scans of the data, each a
grouped count of at most ``targets x buckets`` rows:

1. one aggregate gives, per column, the non-null count, the number of
   -Infinity and +Infinity values, the finite minimum and maximum, and a
   ``percentile_approx`` bracket around each wanted quantile;
2. each pass splits every open target's bracket into ``buckets`` bins plus an
   underflow and an overflow bin (so a wrong bracket costs a pass, never a
   wrong answer)
   (equal width, or equal width on a signed log scale while the range spans
   several orders of magnitude), counts values and takes min/max per bin,
   and narrows the range to the bin holding the wanted rank, tightened to the
   bin's actual minimum and maximum;
3. a target is resolved once its range holds a single value.

Only the bin table reaches the driver, so memory is bounded whatever the size
of the data, and a value repeated across a third of all rows costs nothing
extra. ``approx_quantiles`` is the one-pass alternative built on
``percentile_approx``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numeric import NEG_INF, POS_INF

DEFAULT_BUCKETS = 1024
MAX_PASSES = 200
SKETCH_ACCURACY = 10_000


@dataclass
class ColumnSummary:
    n: int  # non-null values
    nulls: int
    neg_inf: int
    pos_inf: int
    lo: float | None  # finite minimum
    hi: float | None  # finite maximum
    sketch: dict[float, float] | None = None  # approximate quantiles of the finite values


def summarize(df: DataFrame, cols: list[str], sketch: dict[str, list[float]] | None = None
              ) -> dict[str, ColumnSummary]:
    """Counts and finite range of each column, in one aggregate pass.

    ``sketch`` asks, in the same pass, for approximate quantiles of some
    columns; they only serve as starting brackets for exact selection.
    """
    if not cols:
        return {}
    sketch = sketch or {}
    aggs: list[str] = ["count(1) AS _rows"]
    for i, c in enumerate(cols):
        v = f"CAST({_q(c)} AS DOUBLE)"
        fin = _finite_sql(v)
        aggs += [
            f"count({v}) AS n{i}",
            f"count_if({v} = {_NEG}) AS ni{i}",
            f"count_if({v} = {_POS}) AS pi{i}",
            f"min(CASE WHEN {fin} THEN {v} END) AS lo{i}",
            f"max(CASE WHEN {fin} THEN {v} END) AS hi{i}",
        ]
        if sketch.get(c):
            probs = ", ".join(repr(float(p)) + "D" for p in sketch[c])
            aggs.append(f"percentile_approx(CASE WHEN {fin} THEN {v} END, array({probs}), "
                        f"{SKETCH_ACCURACY}) AS q{i}")
    row = df.selectExpr(*aggs).first()
    rows = row["_rows"]
    out = {}
    for i, c in enumerate(cols):
        out[c] = ColumnSummary(row[f"n{i}"], rows - row[f"n{i}"], row[f"ni{i}"], row[f"pi{i}"],
                               row[f"lo{i}"], row[f"hi{i}"])
        if sketch.get(c) and row[f"q{i}"] is not None:
            out[c].sketch = dict(zip(sketch[c], row[f"q{i}"]))
    return out


_POS = "double('Infinity')"
_NEG = "double('-Infinity')"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _num(x: float) -> str:
    """A double literal in SQL text, exact (repr round-trips)."""
    if math.isinf(x):
        return _POS if x > 0 else _NEG
    return repr(float(x)) + "D"


def _finite_sql(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) != {_POS})"


def _log_scale(x: float) -> float:
    return math.copysign(math.log1p(abs(x)), x)


def _wide(lo: float, hi: float) -> bool:
    """Whether a range spans enough orders of magnitude to bin on a log scale."""
    a, b = abs(lo), abs(hi)
    small, big = min(a, b), max(a, b)
    if lo < 0 < hi:
        return big > 16.0
    return big > 16.0 * max(small, 1.0)


@dataclass
class _Target:
    col: str
    k: int  # 1-based rank among the column's finite values
    lo: float  # current bracket; values outside it fall into under/overflow bins
    hi: float
    linear_only: bool = False
    value: float | None = None
    done: bool = False


def _bucket_sql(v: str, t: _Target, buckets: int) -> str:
    use_log = not t.linear_only and _wide(t.lo, t.hi)
    pos = None
    if use_log:
        a, b = _log_scale(t.lo), _log_scale(t.hi)
        if b > a:
            pos = f"((signum({v}) * ln(1D + abs({v})) - {_num(a)}) / {_num(b - a)})"
    if pos is None:
        half_width = t.hi * 0.5 - t.lo * 0.5
        if half_width > 0:
            pos = f"(({v} * 0.5D - {_num(t.lo * 0.5)}) / {_num(half_width)})"
        elif t.hi > t.lo:
            pos = f"(({v} - {_num(t.lo)}) / {_num(t.hi - t.lo)})"
        else:
            pos = "0D"
    inside = f"least(greatest(CAST(floor({pos} * {buckets}) AS INT), 0), {buckets - 1})"
    return (f"CASE WHEN NOT {_finite_sql(v)} THEN NULL WHEN {v} < {_num(t.lo)} THEN -1 "
            f"WHEN {v} > {_num(t.hi)} THEN {buckets} ELSE {inside} END")


def order_statistics(
    df: DataFrame,
    requests: list[tuple[str, int]],
    summary: dict[str, ColumnSummary] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    brackets: dict[tuple[str, int], tuple[float, float]] | None = None,
) -> dict[tuple[str, int], float | None]:
    """Exact value at each 1-based rank among a column's non-null values.

    Values sort ascending with -Infinity first and +Infinity last. A rank
    outside 1..n gives None. ``brackets`` may give a likely value range per
    request (from a sketch); values outside it are still counted, so a wrong
    bracket costs a pass, never a wrong answer. ``df`` should be persisted or
    checkpointed by the caller, since it is scanned once per pass.
    """
    summary = summary if summary is not None else summarize(df, sorted({c for c, _ in requests}))
    brackets = brackets or {}
    result: dict[tuple[str, int], float | None] = {}
    open_targets: dict[tuple[str, int], _Target] = {}
    for col, rank in requests:
        s = summary[col]
        if rank < 1 or rank > s.n:
            result[(col, rank)] = None
        elif rank <= s.neg_inf:
            result[(col, rank)] = NEG_INF
        elif rank > s.n - s.pos_inf:
            result[(col, rank)] = POS_INF
        elif s.lo == s.hi:
            result[(col, rank)] = float(s.lo)
        else:
            lo, hi = brackets.get((col, rank), (s.lo, s.hi))
            lo = min(max(float(lo), s.lo), s.hi) if lo is not None and math.isfinite(lo) else float(s.lo)
            hi = max(min(float(hi), s.hi), lo) if hi is not None and math.isfinite(hi) else float(s.hi)
            open_targets[(col, rank)] = _Target(col, rank - s.neg_inf, lo, hi)

    for _ in range(MAX_PASSES):
        todo = [t for t in open_targets.values() if not t.done]
        if not todo:
            break
        probes: dict[tuple, list[_Target]] = defaultdict(list)
        for t in todo:
            probes[(t.col, t.lo, t.hi, t.linear_only)].append(t)
        structs, probe_targets = [], []
        for pid, (key, targets) in enumerate(probes.items()):
            v = f"CAST({_q(key[0])} AS DOUBLE)"
            structs.append(f"named_struct('p', {pid}, 'b', {_bucket_sql(v, targets[0], buckets)}, 'v', {v})")
            probe_targets.append(targets)
        rows = (
            df.selectExpr(f"inline(array({', '.join(structs)}))")
            .filter("b IS NOT NULL")
            .groupBy("p", "b")
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .collect()
        )
        hist: dict[int, list] = defaultdict(list)
        for r in rows:
            hist[r["p"]].append((r["b"], r["n"], r["lo"], r["hi"]))
        for pid, targets in enumerate(probe_targets):
            bins = sorted(hist[pid])
            for t in targets:
                before = 0
                for _, n, lo, hi in bins:
                    if before + n >= t.k:
                        break
                    before += n
                else:
                    raise RuntimeError(f"rank {t.k} not found for {t.col}")
                if (lo, hi) == (t.lo, t.hi):
                    t.linear_only = True
                t.lo, t.hi = float(lo), float(hi)
                if t.lo == t.hi:
                    t.value, t.done = t.lo, True
    else:
        raise RuntimeError("order statistics did not converge")

    for key, t in open_targets.items():
        result[key] = t.value
    return result


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation in the form NumPy uses, stable near both ends."""
    if t == 0 or a == b:
        return a
    if t >= 0.5:
        return b - (b - a) * (1 - t)
    return a + (b - a) * t


def quantile_ranks(n: int, p: float) -> tuple[int, int, float]:
    """1-based ranks around position p*(n-1) and the interpolation fraction."""
    pos = p * (n - 1)
    lo = math.floor(pos)
    return lo + 1, math.ceil(pos) + 1, pos - lo


def exact_quantiles(
    df: DataFrame,
    probs: dict[str, list[float]],
    summary: dict[str, ColumnSummary] | None = None,
) -> dict[str, list[float | None]]:
    """Exact linear-interpolation quantiles (position p*(n-1)) per column.

    p = 0.5 is the median: the middle value, or the mean of the two middle
    values for an even count. Columns without values give None.
    """
    cols = sorted(probs)
    if summary is None:
        eps = 3.0 / SKETCH_ACCURACY
        sketch = {c: sorted({min(max(p + d, 0.0), 1.0) for p in probs[c] for d in (-eps, eps)}) for c in cols}
        summary = summarize(df, cols, sketch)
    plan: dict[tuple[str, float], tuple[int, int, float]] = {}
    requests: set[tuple[str, int]] = set()
    brackets: dict[tuple[str, int], tuple[float, float]] = {}
    for c in cols:
        s = summary[c]
        for p in probs[c]:
            if s.n == 0:
                continue
            r1, r2, frac = quantile_ranks(s.n, p)
            plan[(c, p)] = (r1, r2, frac)
            requests.update({(c, r1), (c, r2)})
            if s.sketch:
                eps = 3.0 / SKETCH_ACCURACY
                lo = s.sketch.get(min(max(p - eps, 0.0), 1.0))
                hi = s.sketch.get(min(max(p + eps, 0.0), 1.0))
                if lo is not None and hi is not None:
                    brackets[(c, r1)] = brackets[(c, r2)] = (lo, hi)
    values = order_statistics(df, sorted(requests), summary, brackets=brackets)
    out: dict[str, list[float | None]] = {}
    for c in cols:
        row = []
        for p in probs[c]:
            if (c, p) not in plan:
                row.append(None)
                continue
            r1, r2, frac = plan[(c, p)]
            a, b = values[(c, r1)], values[(c, r2)]
            if p == 0.5 and r1 != r2:
                row.append((a + b) / 2)
            else:
                row.append(_lerp(a, b, frac))
        out[c] = row
    return out


def filled_quantiles(df: DataFrame, probs: dict[str, list[float]], null_shares: dict[str, float]
                     ) -> dict[str, list[float | None]]:
    """Exact quantiles, as :func:`exact_quantiles` has them, of columns whose NULLs all take the column's median.

    Copies of the median push the higher values up and change nothing else, so every rank follows from the number of
    NULLs. The median itself (p = 0.5) and the other quantiles so share their passes over ``df``. ``null_shares`` only
    tells where to look first.
    """
    def around(c: str, p: float) -> tuple[float, float]:
        """Where among the column's own values the quantile ``p`` of the filled column lies."""
        own = max(1 - null_shares.get(c, 0.0), 1e-9)
        at = min(p / own, 0.5) if p < 0.5 else max(1 - (1 - p) / own, 0.5)
        return max(at - 3.0 / SKETCH_ACCURACY, 0.0), min(at + 3.0 / SKETCH_ACCURACY, 1.0)

    summary = summarize(df, sorted(probs), {c: sorted({x for p in [0.5, *ps] for x in around(c, p)}) for c, ps in probs.items()})
    brackets: dict[tuple[str, int], tuple[float, float]] = {}
    plan: dict[tuple[str, float], tuple[int, int, float]] = {}
    for c in probs:
        s = summary[c]
        if not s.n:
            continue
        half = (s.n + 1) // 2  # the filled values come after so many others

        def own_rank(rank: int) -> int:
            """0 stands for a filled value."""
            return rank if rank <= half else rank - s.nulls if rank > half + s.nulls else 0

        for p in probs[c]:
            r1, r2, part = quantile_ranks(s.n + s.nulls, p)
            plan[c, p] = own_rank(r1), own_rank(r2), part
        wanted = [(p, r) for p in probs[c] for r in plan[c, p][:2] if r]
        if any(0 in plan[c, p][:2] for p in probs[c]):
            wanted += [(0.5, r) for r in quantile_ranks(s.n, 0.5)[:2]]
        brackets |= {(c, r): tuple(s.sketch[x] for x in around(c, p)) if s.sketch else (s.lo, s.hi) for p, r in wanted}
    values = order_statistics(df, sorted(brackets), summary, brackets=brackets)

    def quantile(c: str, p: float) -> float | None:
        if (c, p) not in plan:
            return None
        r1, r2, part = plan[c, p]
        if not (r1 and r2):
            a, b = (values[c, r] for r in quantile_ranks(summary[c].n, 0.5)[:2])
            values[c, 0] = a if a == b else (a + b) / 2
        a, b = values[c, r1], values[c, r2]
        return (a + b) / 2 if p == 0.5 and a != b else _lerp(a, b, part)

    return {c: [quantile(c, p) for p in ps] for c, ps in probs.items()}


def approx_quantiles(
    df: DataFrame, probs: dict[str, list[float]], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """One-pass approximate quantiles; each is a value of the column.

    ``percentile_approx`` keeps a bounded sketch per partition, so the rank
    error is at most n / ``accuracy``.
    """
    cols = sorted(probs)
    if not cols:
        return {}
    row = df.selectExpr(*[
        f"percentile_approx(CAST({_q(c)} AS DOUBLE), array({', '.join(_num(p) for p in probs[c])}), {accuracy}) AS q{i}"
        for i, c in enumerate(cols)
    ]).first()
    return {c: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs[c]))
            for i, c in enumerate(cols)}


def quantiles(df: DataFrame, probs: dict[str, list[float]], exact: bool = True,
              summary: dict[str, ColumnSummary] | None = None) -> dict[str, list[float | None]]:
    return exact_quantiles(df, probs, summary) if exact else approx_quantiles(df, probs)
