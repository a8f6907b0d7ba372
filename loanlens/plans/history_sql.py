"""DuckDB restatements of the jobs that check the credit histories and learn from them.

They compare rows one by one: every row with its loan and applicant, every decision with all events before it.
"""

from __future__ import annotations

from loanlens.plans.etl_sql import _entry
from loanlens.sources.tables import HISTORY_TABLES, SCHEMAS


def _reconciled(table: str) -> str:
    blank = " AND ".join(f"{f.name} IS NULL" for f in SCHEMAS[table].fields)
    of_loans = table in ("installments_payments", "credit_card_balance")
    known_loan = "h.SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application)" if of_loans else "false"
    of_loan = f"""WHEN NOT {known_loan} THEN 'unknown_loan'
        WHEN h.SK_ID_CURR != (SELECT any_value(SK_ID_CURR) FROM previous_application p WHERE p.SK_ID_PREV = h.SK_ID_PREV)
            THEN 'other_applicant'""" if of_loans else ""
    return f"""
    SELECT '{table}' AS "table", h.SK_ID_CURR, CASE
        WHEN h.SK_ID_CURR IS NULL AND coalesce({known_loan}, false) THEN 'recoverable'
        WHEN h.SK_ID_CURR IS NULL THEN 'no_applicant'
        {of_loan}
        WHEN h.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL) THEN 'unknown_applicant'
        ELSE 'ok' END AS finding
    FROM (SELECT DISTINCT * FROM ({_entry(table)}) WHERE NOT ({blank})) h"""


RECONCILE_HISTORIES_SQL = f"""
SELECT "table", finding, count(*) AS n, count(DISTINCT SK_ID_CURR) AS applicants
FROM ({" UNION ALL ".join(_reconciled(t) for t in HISTORY_TABLES)})
GROUP BY ALL
"""

PAST_LOAN_EXAMPLES_SQL = f"""
WITH loan AS (SELECT DISTINCT * FROM previous_application),
credit AS (SELECT DISTINCT * FROM ({_entry("bureau")})),
part AS (SELECT DISTINCT * FROM ({_entry("installments_payments")})),
paid AS (SELECT owner.SK_ID_CURR, DAYS_ENTRY_PAYMENT AS day, DAYS_INSTALMENT AS due
    FROM part JOIN loan owner USING (SK_ID_PREV)
    WHERE isfinite(DAYS_ENTRY_PAYMENT)),
instalment AS (SELECT SK_ID_PREV, min(DAYS_INSTALMENT) FILTER (isfinite(DAYS_INSTALMENT)) AS due_day,
        max(DAYS_ENTRY_PAYMENT) FILTER (isfinite(DAYS_ENTRY_PAYMENT)) AS paid_day
    FROM part GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER),
outcome AS (SELECT SK_ID_PREV, max(paid_day - due_day) AS max_days_late, count(*) FILTER (paid_day IS NULL) AS unpaid
    FROM instalment GROUP BY SK_ID_PREV),
decided AS (SELECT l.SK_ID_PREV, count(e.SK_ID_PREV) AS earlier_loans,
        count(*) FILTER (e.NAME_CONTRACT_STATUS = 'Refused') AS earlier_refusals
    FROM loan l LEFT JOIN loan e ON e.SK_ID_CURR = l.SK_ID_CURR AND e.DAYS_DECISION < l.DAYS_DECISION GROUP BY ALL),
borrowed AS (SELECT l.SK_ID_PREV, count(c.DAYS_CREDIT) AS bureau_credits,
        coalesce(sum(c.AMT_CREDIT_SUM) FILTER (isfinite(c.AMT_CREDIT_SUM)), 0) AS bureau_amount
    FROM loan l LEFT JOIN credit c ON c.SK_ID_CURR = l.SK_ID_CURR AND c.DAYS_CREDIT < l.DAYS_DECISION GROUP BY ALL),
repaid AS (SELECT l.SK_ID_PREV, count(p.day) AS payments, count(*) FILTER (p.day > p.due AND isfinite(p.due)) AS late_payments
    FROM loan l LEFT JOIN paid p ON p.SK_ID_CURR = l.SK_ID_CURR AND p.day < l.DAYS_DECISION GROUP BY ALL)
SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION, CASE WHEN isfinite(AMT_CREDIT) THEN AMT_CREDIT END AS AMT_CREDIT,
    earlier_loans, earlier_refusals, bureau_credits, bureau_amount, payments, late_payments, max_days_late, unpaid
FROM loan JOIN outcome USING (SK_ID_PREV) JOIN decided USING (SK_ID_PREV) JOIN borrowed USING (SK_ID_PREV)
    JOIN repaid USING (SK_ID_PREV)
WHERE NAME_CONTRACT_STATUS = 'Approved'
"""

ORACLES: dict[str, str] = {
    "reconcile_histories": RECONCILE_HISTORIES_SQL,
    "past_loan_examples": PAST_LOAN_EXAMPLES_SQL,
}
