"""Categorical codes, numeric coercion, scaling and feature alignment.

Tables are encoded through dictionaries that are tables themselves: numbered
in parallel and joined, for any number of categories. Spark broadcasts one
that it measures as small.

A model's own dictionaries (``LabelEncoder``, ``OneHotEncoder``) travel with
it. Their size is checked, and they are applied as literal lookups inside the
projection, so scoring shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.cleaning import numeric_columns, string_columns
from loanlens.operators.features import KEY, LABEL
from loanlens.session import durable

MAX_CATEGORIES = 50_000

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent, surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _checked(values: list, col: str) -> list:
    if len(values) > MAX_CATEGORIES:
        raise ValueError(f"{col}: more than {MAX_CATEGORIES} categories")
    return values


def lookup_code(c: Column, values: list[str], missing: int = -1) -> Column:
    """0-based position of ``c`` in ``values``; ``missing`` when absent or NULL."""
    arr = F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")
    return F.coalesce(F.array_position(arr, c) - 1, F.lit(missing)).cast("int")


@dataclass
class LabelEncoder:
    """Codes 0..k-1 in code-point order of each column's distinct values."""

    columns: list[str] | None = None
    vocab: dict[str, list[str]] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "LabelEncoder":
        cols = self.columns if self.columns is not None else string_columns(df)
        self.columns = cols
        if cols:
            # One pass: every column's distinct values, collected as sorted sets.
            row = df.agg(*[F.array_sort(F.collect_set(c)).alias(f"v{i}") for i, c in enumerate(cols)]).first() \
                if _small_vocab(df, cols) else None
            for i, c in enumerate(cols):
                vals = row[f"v{i}"] if row is not None else [
                    r[0] for r in df.select(c).distinct().filter(F.col(c).isNotNull()).orderBy(c)
                    .limit(MAX_CATEGORIES + 1).collect()]
                self.vocab[c] = _checked(sorted(vals), c)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: lookup_code(F.col(c), self.vocab[c], missing=len(self.vocab[c]))
                               for c in self.columns or []})


def _small_vocab(df: DataFrame, cols: list[str]) -> bool:
    """Whether every column's distinct count is small enough for one collect_set pass."""
    row = df.agg(*[F.approx_count_distinct(c).alias(f"d{i}") for i, c in enumerate(cols)]).first()
    return all(row[f"d{i}"] <= 10_000 for i in range(len(cols)))


@dataclass
class OneHotEncoder:
    """One 0/1 indicator column ``<col>_<value>`` per observed value of each string column.

    The vocabulary is the sorted distinct values fitted once (size checked);
    NULL and unseen values set no indicator. The output keeps the other
    columns first, in their order, then each encoded column's indicators in
    value order, so the width is fixed by the fit, not by the scored rows.
    """

    columns: list[str] | None = None
    vocab: dict[str, list[str]] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "OneHotEncoder":
        labels = LabelEncoder(self.columns).fit(df)
        self.columns, self.vocab = labels.columns, labels.vocab
        return self

    def names(self) -> list[str]:
        return [f"{c}_{v}" for c in self.columns or [] for v in self.vocab[c]]

    def transform(self, df: DataFrame) -> DataFrame:
        encoded = set(self.columns or [])
        kept = [c for c in df.columns if c not in encoded]
        clash = set(kept) & set(self.names())
        if clash:
            raise ValueError(f"indicator names collide with existing columns: {sorted(clash)}")
        flags = [F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}")
                 for c in self.columns or [] for v in self.vocab[c]]
        return df.select(*kept, *flags)


def number_rows(df: DataFrame, *order: Column | str, name: str = "code") -> tuple[DataFrame, int]:
    """``df`` with each row's place (from 0) in ascending ``order``, and the number of rows.

    Rows are dealt into ranges and sorted there; only the size of each range reaches the driver. The order should
    leave no ties between different rows.
    """
    ranged = durable(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()))
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    starts, total = [], 0
    for r in sorted(ranged.groupBy(part.alias("part")).count().collect()):
        starts.append((r["part"], total))
        total += r["count"]
    offsets = F.broadcast(df.sparkSession.createDataFrame(starts, "_part long, _start long"))  # one row per range
    return ranged.join(offsets, part == F.col("_part")).withColumn(name, F.col("_start") + place).drop("_id", "_part", "_start"), total


def with_codes(df: DataFrame, col: str, dictionary: DataFrame, missing: int = -1) -> DataFrame:
    """``col`` replaced by its ``code`` in ``dictionary`` (value, code); ``missing`` when NULL or absent."""
    codes = dictionary.select(F.col("value").alias("_value"), F.col("code").alias("_code"))
    return df.join(codes, F.col(col) == F.col("_value"), "left").withColumn(
        col, F.coalesce("_code", F.lit(missing)).cast("int")).drop("_value", "_code")


def label_codes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """String columns replaced by codes 0..k-1 in code-point order of their values; NULL becomes k."""
    for c in columns if columns is not None else string_columns(df):
        dictionary, size = number_rows(df.select(F.col(c).alias("value")).dropna().distinct(), "value")
        df = with_codes(df, c, dictionary, missing=size)
    return df


def one_hot_vectors(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """String columns replaced by sparse vectors with a 1 at the value's code, for columns too wide to spread out.

    Vectors have the length k of :func:`label_codes`; that of a NULL holds no 1.
    """
    entry = F.udf(lambda size, code: Vectors.sparse(size, {code: 1.0} if code < size else {}), VectorUDT())
    for c in columns if columns is not None else string_columns(df):
        dictionary, size = number_rows(df.select(F.col(c).alias("value")).dropna().distinct(), "value")
        vectors = dictionary.select("value", entry(F.lit(size), "code").alias("_vector")).withColumnRenamed("value", "_value")
        df = df.join(vectors, F.col(c) == F.col("_value"), "left").withColumn(
            c, F.coalesce("_vector", entry(F.lit(size), F.lit(size)))).drop("_value", "_vector")
    return df


def first_appearance_dictionary(df: DataFrame, value: str, order: str) -> DataFrame:
    """(value, code, first_key): codes by first appearance in ascending ``order``.

    Values seen only where ``order`` is NULL follow, in code-point order; a
    NULL value gets code -1.
    """
    firsts = df.groupBy(F.col(value).alias("value")).agg(F.min(order).alias("first_key"))
    coded, _ = number_rows(firsts.where(F.col("value").isNotNull()), F.col("first_key").asc_nulls_last(), F.col("value"))
    nulls = firsts.where(F.col("value").isNull()).withColumn("code", F.lit(-1))
    return coded.unionByName(nulls).select("value", F.col("code").cast("int").alias("code"), "first_key")


def factorize(df: DataFrame, col: str, order: str) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``col`` replaced by its first-appearance code (NULL -> -1), and the dictionary (value, code, first_key)."""
    dictionary = first_appearance_dictionary(df, col, order)
    return with_codes(df, col, dictionary), dictionary


def coerce_numeric(df: DataFrame, columns: list[str] | None = None, order: str = KEY) -> DataFrame:
    """Make string columns numeric the way the explainer does.

    A column whose share of decimal-number rows is strictly above one half is
    parsed (unparsable -> NULL); any other is coded by first appearance
    (rows by ascending ``order``, then ascending value). Then infinities and
    NULLs become 0 in every coerced column.
    """
    cols = columns if columns is not None else string_columns(df)
    if not cols:
        return df
    shares = df.agg(*[F.avg(F.col(c).rlike(DECIMAL_PATTERN).cast("double")).alias(f"s{i}")
                      for i, c in enumerate(cols)]).first()
    out = df
    for i, c in enumerate(cols):
        if (shares[f"s{i}"] or 0.0) > 0.5:
            out = out.withColumn(c, F.when(F.col(c).rlike(DECIMAL_PATTERN), F.trim(F.col(c)).cast("double")))
        else:
            out = with_codes(out, c, first_appearance_dictionary(df, c, order))
        v = F.col(c).cast("double")
        out = out.withColumn(c, F.when(v.isNull() | v.isin(float("inf"), float("-inf")) | F.isnan(v), F.lit(0.0))
                             .otherwise(v))
    return out


@dataclass
class StandardScaler:
    """(x - mean) / population deviation; x - mean when the deviation is 0."""

    columns: list[str] | None = None
    exclude: tuple[str, ...] = (KEY, LABEL)
    moments: dict[str, tuple[float, float]] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "StandardScaler":
        cols = self.columns if self.columns is not None else [
            c for c in numeric_columns(df) if c not in self.exclude]
        self.columns = cols
        if cols:
            row = df.agg(*[x for i, c in enumerate(cols) for x in (
                F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}"))]).first()
            self.moments = {c: (row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0) for i, c in enumerate(cols)}
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (m, s) in self.moments.items():
            out[c] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s if s else 1.0)
        return df.withColumns(out) if out else df


def align_features(df: DataFrame, features: list[str], keep: list[str] = (KEY,)) -> DataFrame:
    """``keep`` columns, then ``features`` in order; absent ones are 0.0."""
    present = set(df.columns)
    return df.select(*keep, *[F.col(f) if f in present else F.lit(0.0).alias(f) for f in features])


def select_by_type(df: DataFrame) -> list[tuple[str, int, str]]:
    """(column, position, kind) from the schema: 'categorical' for strings, else 'numeric'."""
    strings = set(string_columns(df))
    return [(c, i, "categorical" if c in strings else "numeric") for i, c in enumerate(df.columns)]


def project_columns(df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """label = TARGET followed by every other column except the key and the label."""
    return df.select(F.col(label).alias("label"), *[c for c in df.columns if c not in (key, label)])
