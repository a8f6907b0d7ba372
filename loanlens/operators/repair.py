"""Profiling and repair of the joined applicant table.

Learned steps are split into ``fit`` (a few aggregate passes whose small
results reach the driver) and ``transform`` (a pure projection with the
fitted values as literals), so one fitted state serves batch jobs, streams
and explanations alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.numeric import clip, finite_or_null, is_infinite
from loanlens.operators.cleaning import numeric_columns, string_columns
from loanlens.operators.features import KEY, LABEL
from loanlens.operators.stats import filled_quantiles, quantiles, summarize

SPARSE_THRESHOLD = 0.6
IQR_FACTOR = 1.5
CAP_EXCLUDE = (KEY, LABEL)


def missing_profile(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """(column, missing_ratio, dropped): share of NULLs per column, one pass.

    Infinity is a value, not a NULL. ``dropped`` is true strictly above the threshold.
    """
    cols = df.columns
    wide = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(cols))
    return (
        wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column, missing_ratio)")
        .withColumn("dropped", F.col("missing_ratio") > F.lit(threshold))
    )


def sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> list[str]:
    """Columns whose NULL share is strictly above ``threshold``."""
    return [r["column"] for r in missing_profile(df, threshold).filter("dropped").collect()]


def drop_sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    return df.drop(*sparse_columns(df, threshold))


def fill_constant(df: DataFrame, text: str = "Unknown", number: float = 0) -> DataFrame:
    """NULL -> ``text`` in string columns and ``number`` in numeric columns."""
    out = {c: F.coalesce(F.col(c), F.lit(text)) for c in string_columns(df)}
    out.update({c: F.coalesce(F.col(c), F.lit(number).cast(df.schema[c].dataType)) for c in numeric_columns(df)})
    return df.withColumns(out) if out else df


def _restore_type(c: str, value: F.Column, dtype: T.DataType, keep_type: tuple[str, ...]) -> F.Column:
    return value.cast(dtype) if c in keep_type else value.cast("double")


@dataclass
class MedianImputer:
    """Fills NULLs of numeric columns with each column's median.

    ``exact=True`` gives the exact median (mean of the two middle values for
    an even count; +Infinity sorts last); ``exact=False`` an approximate one
    from ``percentile_approx``. Numeric columns come out as double, except
    those named in ``keep_type``.
    """

    exact: bool = True
    columns: list[str] | None = None
    keep_type: tuple[str, ...] = (LABEL,)
    medians: dict[str, float | None] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "MedianImputer":
        cols = self.columns if self.columns is not None else numeric_columns(df)
        self.columns = cols
        if self.exact:
            # One pass gives NULL counts and sketch brackets for every column;
            # exact medians are then refined only where NULLs exist.
            summary = summarize(df, cols, {c: [0.5 - 3e-4, 0.5 + 3e-4] for c in cols})
            needed = [c for c in cols if summary[c].nulls > 0]
            q = quantiles(df, {c: [0.5] for c in needed}, True, {c: summary[c] for c in needed})
        else:
            summary = summarize(df, cols)
            needed = [c for c in cols if summary[c].nulls > 0]
            q = quantiles(df, {c: [0.5] for c in needed}, False)
        self.medians = {c: q[c][0] for c in needed}
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c in self.columns or []:
            dtype = df.schema[c].dataType
            filled = F.coalesce(F.col(c).cast("double"), F.lit(self.medians.get(c)).cast("double"))
            if c in self.keep_type:
                filled = F.coalesce(F.col(c), F.lit(self.medians.get(c)).cast(dtype))
            out[c] = _restore_type(c, filled, dtype, self.keep_type)
        return df.withColumns(out) if out else df


@dataclass
class OutlierCapper:
    """Clips numeric columns to [Q1 - 1.5 IQR, Q3 + 1.5 IQR].

    Quartiles use linear interpolation at position p*(n-1), exact or
    approximate. A column whose fence is not finite is left unchanged; one
    with Q1 = Q3 collapses to that constant.
    """

    exact: bool = True
    exclude: tuple[str, ...] = CAP_EXCLUDE
    factor: float = IQR_FACTOR
    fences: dict[str, tuple[float, float] | None] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "OutlierCapper":
        cols = [c for c in numeric_columns(df) if c not in self.exclude]
        return self.fit_quartiles(quantiles(df, {c: [0.25, 0.75] for c in cols}, self.exact))

    def fit_quartiles(self, quartiles: dict[str, list[float | None]]) -> "OutlierCapper":
        self.fences = {}
        for c, (q1, q3) in quartiles.items():
            if q1 is None or q3 is None:
                self.fences[c] = None
                continue
            iqr = q3 - q1
            self.fences[c] = (q1 - self.factor * iqr, q3 + self.factor * iqr)
        return self

    def finite_fences(self) -> dict[str, tuple[float, float]]:
        return {c: f for c, f in self.fences.items() if f is not None and all(map(_finite, f))}

    def transform(self, df: DataFrame) -> DataFrame:
        out = {c: clip(F.col(c), lo, hi) for c, (lo, hi) in self.finite_fences().items()}
        return df.withColumns(out) if out else df


def fit_imputer_and_capper(df: DataFrame, null_shares: dict[str, float]) -> tuple[MedianImputer, OutlierCapper]:
    """Both steps fitted exactly, the capper to the imputed columns, in shared passes over ``df``, which should be stored."""
    imputer, capper = MedianImputer(columns=numeric_columns(df)), OutlierCapper()
    capped = [c for c in imputer.columns if c not in capper.exclude]
    gaps = [c for c in imputer.columns if null_shares[c] > 0]
    found = filled_quantiles(df, {c: [0.5] * (c in gaps) + [0.25, 0.75] * (c in capped) for c in imputer.columns
                                  if c in gaps or c in capped}, null_shares)
    imputer.medians = {c: found[c][0] for c in gaps}
    return imputer, capper.fit_quartiles({c: found[c][-2:] for c in capped})


def _finite(x: float) -> bool:
    return x == x and x not in (float("inf"), float("-inf"))


@dataclass
class FinalSanitizer:
    """Infinities -> NULL, then NULLs take medians of the cleaned column.

    Only columns that can still hold an infinity or NULL are examined, so on a
    capped table with finite fences this costs one cheap pass or none.
    """

    exact: bool = True
    columns: list[str] | None = None
    imputer: MedianImputer | None = None

    def fit(self, df: DataFrame) -> "FinalSanitizer":
        cols = self.columns if self.columns is not None else numeric_columns(df)
        self.columns = cols
        if not cols:
            self.imputer = MedianImputer(self.exact, columns=[]).fit(df)
            return self
        cleaned = self._strip_inf(df)
        self.imputer = MedianImputer(self.exact, columns=cols).fit(cleaned)
        return self

    def _strip_inf(self, df: DataFrame) -> DataFrame:
        floats = [c for c in self.columns or [] if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
        return df.withColumns({c: finite_or_null(F.col(c)) for c in floats}) if floats else df

    def transform(self, df: DataFrame) -> DataFrame:
        return self.imputer.transform(self._strip_inf(df)) if self.columns else df


def has_infinite(df: DataFrame, cols: list[str]) -> list[str]:
    """Columns of ``cols`` holding at least one infinity or NULL."""
    if not cols:
        return []
    row = df.agg(*[F.count_if(is_infinite(F.col(c)) | F.col(c).isNull()).alias(f"c{i}")
                   for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols) if row[f"c{i}"] > 0]


def impute_median(df: DataFrame, exact: bool = True) -> DataFrame:
    return MedianImputer(exact).fit(df).transform(df)


def cap_outliers(df: DataFrame, exact: bool = True) -> DataFrame:
    return OutlierCapper(exact).fit(df).transform(df)


def final_sanitize(df: DataFrame, exact: bool = True) -> DataFrame:
    return FinalSanitizer(exact).fit(df).transform(df)
