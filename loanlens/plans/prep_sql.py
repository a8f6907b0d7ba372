"""DuckDB restatements of the preparation jobs that have an exact SQL form.

Each constant is a query over the raw tables (registered as views under
their own names) that returns the same rows as the job of the same name.
"""

from __future__ import annotations

from loanlens.plans.etl_sql import FEATURE_TABLE_SQL, KEPT_COLUMNS

PROJECT_COLUMNS_SQL = (
    f"SELECT TARGET AS label, {', '.join(c for c in KEPT_COLUMNS if c not in ('SK_ID_CURR', 'TARGET'))} "
    f"FROM ({FEATURE_TABLE_SQL})"
)


def _finite_or_zero(expr: str) -> str:
    return f"CASE WHEN ({expr}) IS NULL OR isnan({expr}) OR isinf({expr}) THEN 0.0 ELSE ({expr}) END"


SMOOTHED_RATIOS_SQL = f"""
SELECT SK_ID_CURR, TARGET,
       {_finite_or_zero("AMT_CREDIT / (AMT_INCOME_TOTAL + 1)")} AS CREDIT_INCOME_RATIO,
       {_finite_or_zero("AMT_ANNUITY / (AMT_INCOME_TOTAL + 1)")} AS ANNUITY_INCOME_RATIO,
       {_finite_or_zero("AMT_ANNUITY / (AMT_CREDIT + 1)")} AS CREDIT_TERM
FROM ({FEATURE_TABLE_SQL})
"""

# Codes by first appearance in ascending applicant id over the raw table;
# values seen only on rows without an id follow in code-point order; the
# missing value is -1.
FACTORIZE_SQL = """
WITH firsts AS (
    SELECT OCCUPATION_TYPE AS value, min(SK_ID_CURR) AS first_key FROM application_train GROUP BY OCCUPATION_TYPE
)
SELECT value, CAST(row_number() OVER (ORDER BY first_key NULLS LAST, value) - 1 AS INTEGER) AS code,
       CAST(first_key AS BIGINT) AS first_key
FROM firsts WHERE value IS NOT NULL
UNION ALL
SELECT value, -1, CAST(first_key AS BIGINT) FROM firsts WHERE value IS NULL
"""

CSV_ROUND_TRIP_SQL = FEATURE_TABLE_SQL

_SCHEMA = f"SELECT column_name, column_type, row_number() OVER () - 1 AS position FROM (DESCRIBE {FEATURE_TABLE_SQL})"

SELECT_BY_TYPE_SQL = f"""
SELECT column_name AS "column", CAST(position AS INTEGER) AS position,
       CASE WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS kind
FROM ({_SCHEMA})
"""

RESOLVE_FEATURES_SQL = f"""
SELECT f.feature, f.feature_index FROM model_features f
WHERE f.feature IN (SELECT column_name FROM ({_SCHEMA}))
"""

ORACLES: dict[str, str] = {
    "project_columns": PROJECT_COLUMNS_SQL,
    "smoothed_ratios": SMOOTHED_RATIOS_SQL,
    "factorize": FACTORIZE_SQL,
    "csv_round_trip": CSV_ROUND_TRIP_SQL,
    "select_by_type": SELECT_BY_TYPE_SQL,
    "resolve_features": RESOLVE_FEATURES_SQL,
}
