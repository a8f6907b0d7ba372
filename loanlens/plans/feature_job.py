"""The feature job: five raw credit tables -> one feature row per application.

Plan shape (one shuffle per history roll-up, one for the applications):

    applications --clean--> 18 columns --------------------------.
    bureau / previous / instalments / cards --clean--> group by key --> left joins
                                                                        |
                                            reliable checkpoint (scanned several times)
                                                                        |
          drop sparse columns -> fill strings -> exact medians -> IQR capping
                                                                        |
                                   final infinity/median pass -> Parquet table

Statistics (missing shares, medians, quartiles) are fitted with aggregate
passes over the checkpoint; only those numbers reach the driver and come back
as literals in one projection, so the final write is a single narrow stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.cleaning import string_columns
from loanlens.operators.features import clean_application
from loanlens.operators.repair import (
    SPARSE_THRESHOLD,
    FinalSanitizer,
    MedianImputer,
    OutlierCapper,
    fit_imputer_and_capper,
    missing_profile,
)
from loanlens.operators.rollups import history_rollups, join_histories
from loanlens.session import durable, publish
from loanlens.sources.tables import read_credit_tables


@dataclass
class FeatureRepairState:
    """Everything the feature job learned from the data, for reuse and audit."""

    dropped: list[str] = field(default_factory=list)
    medians: dict[str, float | None] = field(default_factory=dict)
    fences: dict[str, tuple[float, float] | None] = field(default_factory=dict)
    final_medians: dict[str, float | None] = field(default_factory=dict)

    def rows(self) -> list[tuple[str, str, float | None]]:
        out = [(c, "dropped", None) for c in self.dropped]
        out += [(c, "median", v) for c, v in self.medians.items()]
        for c, f in self.fences.items():
            out += [(c, "lower_fence", f[0] if f else None), (c, "upper_fence", f[1] if f else None)]
        out += [(c, "final_median", v) for c, v in self.final_medians.items()]
        return out


@dataclass
class FeatureJob:
    table: DataFrame
    path: str | None
    state: FeatureRepairState
    stats_path: str | None = None


def joined_applicants(tables: dict[str, DataFrame], signed_days: bool = False) -> DataFrame:
    """Cleaned applications left-joined with the four history roll-ups (32 columns)."""
    app = clean_application(tables["application_train"], signed_days)
    return join_histories(app, *history_rollups(tables, signed_days))


def repair(joined: DataFrame, exact: bool = True, threshold: float = SPARSE_THRESHOLD
           ) -> tuple[DataFrame, FeatureRepairState, DataFrame]:
    """Drop sparse columns, fill, impute, cap and sanitize; returns (table, state, capped-before-final)."""
    state = FeatureRepairState()
    profile = missing_profile(joined, threshold).collect()
    state.dropped = [r["column"] for r in profile if r["dropped"]]
    filled = fill_strings(joined.drop(*state.dropped))
    if exact:
        imputer, capper = fit_imputer_and_capper(filled, {r["column"]: r["missing_ratio"] or 0.0 for r in profile})
        imputed = imputer.transform(filled)
    else:
        imputer = MedianImputer(exact).fit(filled)
        imputed = imputer.transform(filled)
        capper = OutlierCapper(exact).fit(imputed)
    state.medians = imputer.medians
    capped = capper.transform(imputed)
    state.fences = capper.fences
    # Only columns left unclipped (a non-finite fence) can still hold an infinity.
    unclipped = [c for c in capper.fences if c not in capper.finite_fences()]
    if unclipped:
        sanitizer = FinalSanitizer(exact, columns=unclipped).fit(capped)
        state.final_medians = sanitizer.imputer.medians
        table = sanitizer.transform(capped)
    else:
        table = capped
    return table, state, capped


def fill_strings(df: DataFrame, text: str = "Unknown") -> DataFrame:
    """NULL -> ``text`` in string columns only."""
    cols = string_columns(df)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(text)) for c in cols}) if cols else df


def build_feature_table(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    *,
    signed_days: bool = False,
    exact: bool = True,
    write: bool = True,
    root: str | None = None,
) -> FeatureJob:
    """Run the feature job; with ``write`` the table and its fitted statistics are
    written to new folders below ``root`` (default: the shared checkpoint folder)."""
    joined = durable(joined_applicants(tables, signed_days))
    table, state, _ = repair(joined, exact)
    if not write:
        return FeatureJob(table, None, state)
    name = "feature_table" + ("_signed_days" if signed_days else "") + ("" if exact else "_approx")
    written, path = publish(table, name, root)
    stats = spark.createDataFrame(state.rows(), "column string, statistic string, value double")
    _, stats_path = publish(stats.coalesce(1), name + "_stats", root)
    return FeatureJob(written, path, state, stats_path)


def feature_table_from_dir(spark: SparkSession, sf_dir: str, *, signed_days: bool = False,
                           exact: bool = True) -> DataFrame:
    return build_feature_table(spark, read_credit_tables(spark, sf_dir), signed_days=signed_days, exact=exact).table
