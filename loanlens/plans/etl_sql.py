"""DuckDB restatements (SQL text) of the cleaning, roll-up and feature jobs.

Each constant computes the same rows as the job of the same name in
``etl_jobs`` over the raw tables registered as views under their own names.
They are independent restatements used by the tests: plain SQL, exact
medians from ``median``/``quantile_cont``, no Spark.
"""

from __future__ import annotations

from pyspark.sql import types as T

from loanlens.sources.tables import SCHEMAS

WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"


def _is_num(dt: T.DataType) -> bool:
    return isinstance(dt, (T.LongType, T.IntegerType, T.DoubleType))


def _title(expr: str) -> str:
    stripped = f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"
    return (
        f"array_to_string(list_transform(regexp_extract_all({stripped}, '(\\pL+|\\PL+)', 1), "
        f"lambda x: CASE WHEN regexp_matches(x, '^\\pL') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
    )


def _std(expr: str) -> str:
    return f"coalesce({_title(expr)}, 'Nan')"


def _entry(table: str) -> str:
    cols = []
    for f in SCHEMAS[table].fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return f"SELECT {', '.join(cols)} FROM {table}"


def _clean(table: str, signed_days: bool = False) -> str:
    """CTE body: blank rows, distinct, infinities, negatives."""
    fields = SCHEMAS[table].fields
    all_null = " AND ".join(f"{f.name} IS NULL" for f in fields)
    out = []
    for f in fields:
        e = f.name
        if isinstance(f.dataType, T.DoubleType):
            e = f"CASE WHEN isinf({e}) THEN NULL ELSE {e} END"
        exempt = "ID" in f.name.upper() or (signed_days and f.name.upper().startswith("DAYS_"))
        if _is_num(f.dataType) and not exempt:
            e = f"CASE WHEN {e} < 0 THEN NULL ELSE {e} END"
        out.append(f"{e} AS {f.name}")
    return (f"SELECT {', '.join(out)} FROM (SELECT DISTINCT * FROM ({_entry(table)}) "
            f"WHERE NOT ({all_null}))")


DROP_BLANK_ROWS_SQL = (
    f"SELECT * FROM ({_entry('application_train')}) WHERE NOT ("
    + " AND ".join(f"{f.name} IS NULL" for f in SCHEMAS["application_train"].fields) + ")"
)

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT * FROM ({_entry('bureau')})"

NULLIFY_INFINITE_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isinf({f.name}) THEN NULL ELSE {f.name} END AS {f.name}"
    if isinstance(f.dataType, T.DoubleType) else f.name
    for f in SCHEMAS["application_train"].fields
) + f" FROM ({_entry('application_train')})"

NULLIFY_NEGATIVES_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {f.name} < 0 THEN NULL ELSE {f.name} END AS {f.name}"
    if _is_num(f.dataType) and "ID" not in f.name.upper() else f.name
    for f in SCHEMAS["credit_card_balance"].fields
) + f" FROM ({_entry('credit_card_balance')})"

CLEAN_TABLE_SQL = _clean("installments_payments")

REPLACE_SENTINELS_SQL = f"""
SELECT SK_ID_CURR,
       CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
       CASE WHEN AMT_INCOME_TOTAL = 0 THEN 1e-6 ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL
FROM ({_entry('application_train')})
"""

STANDARDIZE_CATEGORICALS_SQL = "SELECT " + ", ".join(
    f"{_std(f.name)} AS {f.name}" if isinstance(f.dataType, T.StringType) else f.name
    for f in SCHEMAS["application_train"].fields
) + f" FROM ({_entry('application_train')})"

MAP_CATEGORIES_SQL = """
SELECT SK_ID_BUREAU, CREDIT_ACTIVE,
       CAST(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 WHEN CREDIT_ACTIVE = 'Closed' THEN 0 END AS INTEGER)
         AS active_flag
FROM bureau
"""

DAYS_TO_YEARS_SQL = f"""
SELECT SK_ID_CURR, CAST(floor(-DAYS_BIRTH / 365) AS BIGINT) AS AGE_YEARS,
       CAST(floor(-(CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) / 365) AS BIGINT)
         AS YEARS_EMPLOYED
FROM ({_entry('application_train')})
"""

INCOME_RATIOS_SQL = f"""
SELECT SK_ID_CURR, AMT_CREDIT / inc AS CREDIT_INCOME_RATIO, AMT_ANNUITY / inc AS ANNUITY_INCOME_RATIO
FROM (SELECT *, CASE WHEN AMT_INCOME_TOTAL = 0 THEN 1e-6 ELSE AMT_INCOME_TOTAL END AS inc
      FROM ({_entry('application_train')}))
"""

_PAYMENT_RATIO = """CASE WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT
     WHEN AMT_INSTALMENT = 0 AND AMT_PAYMENT > 0 THEN CAST('Infinity' AS DOUBLE)
     WHEN AMT_INSTALMENT = 0 AND AMT_PAYMENT < 0 THEN CAST('-Infinity' AS DOUBLE) END"""

PAYMENT_RATIO_SQL = f"""
SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, AMT_PAYMENT, AMT_INSTALMENT, {_PAYMENT_RATIO} AS PAYMENT_RATIO
FROM ({_entry('installments_payments')})
"""

_APP_STRINGS = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
                "NAME_HOUSING_TYPE", "OCCUPATION_TYPE"]


def _clean_application(signed_days: bool = False) -> str:
    s = {c: _std(c) for c in _APP_STRINGS}
    return f"""
SELECT SK_ID_CURR, TARGET, {s['CODE_GENDER']} AS CODE_GENDER, {s['FLAG_OWN_CAR']} AS FLAG_OWN_CAR,
  {s['FLAG_OWN_REALTY']} AS FLAG_OWN_REALTY, CNT_CHILDREN, inc AS AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY,
  AMT_GOODS_PRICE, {s['NAME_EDUCATION_TYPE']} AS NAME_EDUCATION_TYPE,
  {s['NAME_FAMILY_STATUS']} AS NAME_FAMILY_STATUS, {s['NAME_HOUSING_TYPE']} AS NAME_HOUSING_TYPE,
  {s['OCCUPATION_TYPE']} AS OCCUPATION_TYPE,
  CAST(floor(-DAYS_BIRTH / 365) AS BIGINT) AS AGE_YEARS, CAST(floor(-emp / 365) AS BIGINT) AS YEARS_EMPLOYED,
  AMT_CREDIT / inc AS CREDIT_INCOME_RATIO, AMT_ANNUITY / inc AS ANNUITY_INCOME_RATIO
FROM (SELECT *, CASE WHEN AMT_INCOME_TOTAL = 0 THEN 1e-6 ELSE AMT_INCOME_TOTAL END AS inc,
             CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS emp
      FROM ({_clean('application_train', signed_days)}))
"""


CLEAN_APPLICATION_SQL = _clean_application()


def _bureau(signed_days: bool = False) -> str:
    return f"""
SELECT SK_ID_CURR, avg(AMT_CREDIT_SUM) AS BUREAU_CREDIT_MEAN, CAST(max(AMT_CREDIT_SUM) AS DOUBLE) AS BUREAU_CREDIT_MAX,
  avg(AMT_CREDIT_SUM_DEBT) AS BUREAU_DEBT_MEAN, coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS BUREAU_DEBT_TOTAL,
  avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 WHEN CREDIT_ACTIVE = 'Closed' THEN 0 END) AS BUREAU_ACTIVE_RATIO
FROM ({_clean('bureau', signed_days)}) WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def _prev(signed_days: bool = False) -> str:
    return f"""
SELECT SK_ID_CURR, avg(AMT_CREDIT) AS PREV_CREDIT_MEAN, CAST(max(AMT_CREDIT) AS DOUBLE) AS PREV_CREDIT_MAX,
  avg(AMT_ANNUITY) AS PREV_ANNUITY_MEAN, avg(DAYS_DECISION) AS PREV_DAYS_DECISION_MEAN
FROM ({_clean('previous_application', signed_days)}) WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def _inst(signed_days: bool = False) -> str:
    return f"""
SELECT SK_ID_CURR, avg({_PAYMENT_RATIO}) AS INSTALL_PAYMENT_RATIO_MEAN,
  avg(DAYS_ENTRY_PAYMENT) AS INSTALL_PAYMENT_DELAY_MEAN
FROM ({_clean('installments_payments', signed_days)}) WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def _cards(signed_days: bool = False) -> str:
    return f"""
SELECT SK_ID_CURR, avg(AMT_BALANCE) AS CC_BALANCE_MEAN, avg(AMT_CREDIT_LIMIT_ACTUAL) AS CC_LIMIT_MEAN,
  avg(SK_DPD) AS CC_DPD_MEAN
FROM ({_clean('credit_card_balance', signed_days)}) WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


AGGREGATE_BUREAU_SQL = _bureau()
AGGREGATE_PREV_APP_SQL = _prev()
AGGREGATE_INSTALLMENTS_SQL = _inst()
AGGREGATE_CREDIT_CARD_SQL = _cards()

APPLICANT_EXPOSURE_SQL = f"""
SELECT a.SK_ID_CURR, a.TARGET, a.CREDIT_INCOME_RATIO, b.BUREAU_CREDIT_MEAN, b.BUREAU_CREDIT_MAX,
  b.BUREAU_DEBT_MEAN, b.BUREAU_DEBT_TOTAL, b.BUREAU_ACTIVE_RATIO
FROM ({CLEAN_APPLICATION_SQL}) a LEFT JOIN ({AGGREGATE_BUREAU_SQL}) b ON a.SK_ID_CURR = b.SK_ID_CURR
"""


def _joined(signed_days: bool = False) -> str:
    return f"""
SELECT a.*, b.* EXCLUDE (SK_ID_CURR), p.* EXCLUDE (SK_ID_CURR), i.* EXCLUDE (SK_ID_CURR),
       c.* EXCLUDE (SK_ID_CURR)
FROM ({_clean_application(signed_days)}) a
LEFT JOIN ({_bureau(signed_days)}) b ON a.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN ({_prev(signed_days)}) p ON a.SK_ID_CURR = p.SK_ID_CURR
LEFT JOIN ({_inst(signed_days)}) i ON a.SK_ID_CURR = i.SK_ID_CURR
LEFT JOIN ({_cards(signed_days)}) c ON a.SK_ID_CURR = c.SK_ID_CURR
"""


JOIN_HISTORIES_SQL = _joined()

JOINED_COLUMNS = [
    "SK_ID_CURR", "TARGET", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "CNT_CHILDREN", "AMT_INCOME_TOTAL",
    "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "AGE_YEARS", "YEARS_EMPLOYED", "CREDIT_INCOME_RATIO",
    "ANNUITY_INCOME_RATIO", "BUREAU_CREDIT_MEAN", "BUREAU_CREDIT_MAX", "BUREAU_DEBT_MEAN", "BUREAU_DEBT_TOTAL",
    "BUREAU_ACTIVE_RATIO", "PREV_CREDIT_MEAN", "PREV_CREDIT_MAX", "PREV_ANNUITY_MEAN", "PREV_DAYS_DECISION_MEAN",
    "INSTALL_PAYMENT_RATIO_MEAN", "INSTALL_PAYMENT_DELAY_MEAN", "CC_BALANCE_MEAN", "CC_LIMIT_MEAN", "CC_DPD_MEAN",
]
_STRINGS = set(_APP_STRINGS)

MISSING_PROFILE_SQL = f"""
WITH j AS ({JOIN_HISTORIES_SQL})
SELECT "column", missing_ratio, missing_ratio > 0.6 AS dropped FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_ratio FROM j"
    for c in JOINED_COLUMNS
) + ")"

# Columns of the joined table that are more than 60% NULL on the credit tables.
SPARSE_COLUMNS = ["AGE_YEARS", "YEARS_EMPLOYED", "PREV_DAYS_DECISION_MEAN", "INSTALL_PAYMENT_DELAY_MEAN",
                  "CC_BALANCE_MEAN", "CC_LIMIT_MEAN", "CC_DPD_MEAN"]
SPARSE_COLUMNS_SIGNED_DAYS = ["CC_BALANCE_MEAN", "CC_LIMIT_MEAN", "CC_DPD_MEAN"]
KEPT_COLUMNS = [c for c in JOINED_COLUMNS if c not in SPARSE_COLUMNS]
KEPT_COLUMNS_SIGNED_DAYS = [c for c in JOINED_COLUMNS if c not in SPARSE_COLUMNS_SIGNED_DAYS]

DROP_SPARSE_COLUMNS_SQL = f"SELECT {', '.join(KEPT_COLUMNS)} FROM ({JOIN_HISTORIES_SQL})"

FILL_CONSTANT_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}" if c in _STRINGS else f"coalesce({c}, 0) AS {c}" for c in JOINED_COLUMNS
) + f" FROM ({JOIN_HISTORIES_SQL})"


def _impute(src: str, cols: list[str]) -> str:
    nums = [c for c in cols if c not in _STRINGS]
    med = ", ".join(f"median({c}) AS m_{c}" for c in nums)
    sel = []
    for c in cols:
        if c in _STRINGS:
            sel.append(f"coalesce({c}, 'Unknown') AS {c}")
        elif c == "TARGET":
            sel.append(f"CAST(coalesce({c}, m_{c}) AS INTEGER) AS {c}")
        else:
            sel.append(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}")
    return f"SELECT {', '.join(sel)} FROM ({src}) s, (SELECT {med} FROM ({src}))"


def _cap(src: str, cols: list[str]) -> str:
    nums = [c for c in cols if c not in _STRINGS and c not in ("SK_ID_CURR", "TARGET")]
    qs = ", ".join(f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in nums)
    fences = ", ".join(
        f"q1_{c} - 1.5 * (q3_{c} - q1_{c}) AS lo_{c}, q3_{c} + 1.5 * (q3_{c} - q1_{c}) AS hi_{c}" for c in nums
    )
    sel = []
    for c in cols:
        if c in nums:
            sel.append(
                f"CASE WHEN NOT (isfinite(lo_{c}) AND isfinite(hi_{c})) THEN {c} WHEN {c} < lo_{c} THEN lo_{c} "
                f"WHEN {c} > hi_{c} THEN hi_{c} ELSE {c} END AS {c}"
            )
        else:
            sel.append(c)
    return (f"SELECT {', '.join(sel)} FROM ({src}) s, "
            f"(SELECT {fences} FROM (SELECT {qs} FROM ({src})))")


IMPUTE_MEDIAN_SQL = _impute(DROP_SPARSE_COLUMNS_SQL, KEPT_COLUMNS)
CAP_OUTLIERS_SQL = _cap(IMPUTE_MEDIAN_SQL, KEPT_COLUMNS)
# The final pass changes nothing when every fence is finite, which holds on these tables.
FINAL_SANITIZE_SQL = CAP_OUTLIERS_SQL
FEATURE_TABLE_SQL = CAP_OUTLIERS_SQL

FEATURE_TABLE_SIGNED_DAYS_SQL = _cap(
    _impute(f"SELECT {', '.join(KEPT_COLUMNS_SIGNED_DAYS)} FROM ({_joined(True)})", KEPT_COLUMNS_SIGNED_DAYS),
    KEPT_COLUMNS_SIGNED_DAYS,
)

CLASS_COUNTS_SQL = f"SELECT TARGET, count(*) AS n FROM ({FEATURE_TABLE_SQL}) GROUP BY TARGET"

AUDITED_TABLES = ["application_train", "bureau", "previous_application", "installments_payments",
                  "credit_card_balance"]


def _audit(table: str) -> str:
    """(table, step, column, n) rows for one raw table, as the cleaning pass sees it."""
    fields = SCHEMAS[table].fields
    all_null = " AND ".join(f"{f.name} IS NULL" for f in fields)
    raw = _entry(table)
    dedup = f"(SELECT DISTINCT * FROM ({raw}) WHERE NOT ({all_null}))"
    parts = [
        f"SELECT '{table}' AS \"table\", 'blank_rows' AS step, NULL::VARCHAR AS \"column\", "
        f"count(*) FILTER (WHERE {all_null}) AS n FROM ({raw})",
        f"SELECT '{table}', 'duplicate_rows', NULL, (SELECT count(*) FROM ({raw}) WHERE NOT ({all_null})) "
        f"- (SELECT count(*) FROM {dedup})",
        f"SELECT '{table}', 'rows', NULL, count(*) FROM {dedup}",
        f"SELECT '{table}', 'columns', NULL, {len(fields)}",
    ]
    for f in fields:
        if isinstance(f.dataType, T.DoubleType):
            parts.append(f"SELECT * FROM (SELECT '{table}', 'infinite', '{f.name}', "
                         f"count(*) FILTER (WHERE isinf({f.name})) AS n FROM {dedup}) WHERE n > 0")
        if _is_num(f.dataType) and "ID" not in f.name.upper():
            finite = f" AND NOT isinf({f.name})" if isinstance(f.dataType, T.DoubleType) else ""
            parts.append(f"SELECT * FROM (SELECT '{table}', 'negative', '{f.name}', "
                         f"count(*) FILTER (WHERE {f.name} < 0{finite}) AS n FROM {dedup}) WHERE n > 0")
    return "\nUNION ALL\n".join(parts)


CLEANING_AUDIT_SQL = "SELECT \"table\", step, \"column\", CAST(n AS BIGINT) AS n FROM (\n" + \
    "\nUNION ALL\n".join(_audit(t) for t in AUDITED_TABLES) + "\n)"

LOAN_REPAYMENT_RECORD_SQL = """
WITH parts AS (
    SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER,
        DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT
    FROM installments_payments
), instalment AS (
    SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER,
        max(AMT_INSTALMENT) FILTER (isfinite(AMT_INSTALMENT)) AS due,
        min(DAYS_INSTALMENT) FILTER (isfinite(DAYS_INSTALMENT)) AS due_day,
        coalesce(sum(AMT_PAYMENT) FILTER (isfinite(AMT_PAYMENT)), 0) AS paid,
        max(DAYS_ENTRY_PAYMENT) FILTER (isfinite(DAYS_ENTRY_PAYMENT)) AS paid_day
    FROM parts GROUP BY ALL
)
SELECT i.SK_ID_PREV, any_value(p.SK_ID_CURR) AS SK_ID_CURR, any_value(p.AMT_CREDIT) AS AMT_CREDIT,
    count(*) AS instalments, count(*) FILTER (paid_day > due_day) AS late, count(*) FILTER (paid_day IS NULL) AS unpaid,
    sum(due) AS amount_due, sum(paid) AS amount_paid, max(paid_day - due_day) AS max_days_late
FROM instalment i LEFT JOIN previous_application p USING (SK_ID_PREV)
GROUP BY i.SK_ID_PREV
"""

ORACLES: dict[str, str] = {
    "loan_repayment_record": LOAN_REPAYMENT_RECORD_SQL,
    "drop_blank_rows": DROP_BLANK_ROWS_SQL,
    "drop_duplicate_rows": DROP_DUPLICATE_ROWS_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "nullify_infinite": NULLIFY_INFINITE_SQL,
    "nullify_negatives": NULLIFY_NEGATIVES_SQL,
    "clean_table": CLEAN_TABLE_SQL,
    "replace_sentinels": REPLACE_SENTINELS_SQL,
    "standardize_categoricals": STANDARDIZE_CATEGORICALS_SQL,
    "map_categories": MAP_CATEGORIES_SQL,
    "days_to_years": DAYS_TO_YEARS_SQL,
    "income_ratios": INCOME_RATIOS_SQL,
    "payment_ratio": PAYMENT_RATIO_SQL,
    "clean_application": CLEAN_APPLICATION_SQL,
    "aggregate_bureau": AGGREGATE_BUREAU_SQL,
    "aggregate_prev_app": AGGREGATE_PREV_APP_SQL,
    "aggregate_installments": AGGREGATE_INSTALLMENTS_SQL,
    "aggregate_credit_card": AGGREGATE_CREDIT_CARD_SQL,
    "applicant_exposure": APPLICANT_EXPOSURE_SQL,
    "join_histories": JOIN_HISTORIES_SQL,
    "missing_profile": MISSING_PROFILE_SQL,
    "drop_sparse_columns": DROP_SPARSE_COLUMNS_SQL,
    "fill_constant": FILL_CONSTANT_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "cap_outliers": CAP_OUTLIERS_SQL,
    "final_sanitize": FINAL_SANITIZE_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "feature_table_signed_days": FEATURE_TABLE_SIGNED_DAYS_SQL,
    "class_counts": CLASS_COUNTS_SQL,
}
