"""Reference SQL (DuckDB) for the data-quality checks."""

from aurum.functions import duck_sql as D
from aurum.functions.duck_sql import gold as _gold

TRANSACTION_QUARANTINE_SQL = f"""
WITH t AS (SELECT TransactionID, LoadedAt, PolicyNo, TransactionDate AS raw_date,
                  Amount AS raw_amount,
                  {D.date('TransactionDate', 'yyyy/MM/dd')} AS d, {D.currency('Amount')} AS a
           FROM raw_transaction),
r AS (SELECT *, concat_ws(',', CASE WHEN PolicyNo IS NULL THEN 'missing_policy' END,
                          CASE WHEN d IS NULL THEN 'bad_date' END,
                          CASE WHEN a IS NULL THEN 'bad_amount' END) AS reason FROM t)
SELECT TransactionID, LoadedAt, PolicyNo, raw_date, raw_amount, reason FROM r WHERE reason <> ''
"""

_REFERENCES = (
    ("raw_policy", "CustomerID", "raw_customer", "CustomerID"),
    ("raw_policy", "ProductID", "raw_product", "ProductID"),
    ("raw_policy", "AgentID", "raw_agent", "AgentID"),
    ("raw_claim", "PolicyID", "raw_policy", "PolicyNo"),
    ("raw_incident", "ClaimID", "raw_claim", "ClaimID"),
    ("raw_renewal", "PolicyNo", "raw_policy", "PolicyNo"),
    ("raw_transaction", "PolicyNo", "raw_policy", "PolicyNo"),
    ("raw_transaction", "CustomerID", "raw_customer", "CustomerID"),
    ("raw_transaction", "ProductID", "raw_product", "ProductID"),
)

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent,
       count(*) AS child_rows,
       count(*) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL))
         AS orphan_rows,
       count(DISTINCT {cc}) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {pt}
                                                       WHERE {pc} IS NOT NULL)) AS orphan_values
FROM {ct} WHERE {cc} IS NOT NULL"""
    for ct, cc, pt, pc in _REFERENCES)

_LANDING_KEYS = (("raw_customer", "CustomerID"), ("raw_agent", "AgentID"),
                 ("raw_product", "ProductID"), ("raw_date", "DateKey"),
                 ("raw_policy", "PolicyNo"), ("raw_claim", "ClaimID"),
                 ("raw_incident", "IncidentID"), ("raw_renewal", "RenewalID"),
                 ("raw_transaction", "TransactionID"))

LANDING_DUPLICATE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
       sum(n) - count(*) AS exact_copies,
       (SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k}
                              HAVING count(*) >= 2)) AS keys_with_versions
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t, k in _LANDING_KEYS)

LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (SELECT {D.utc_date('LoadedAt')} AS arrival_date,
                  {D.date('TransactionDate', 'yyyy/MM/dd')} AS d FROM raw_transaction)
SELECT arrival_date, count(*) AS rows, count(d) AS dated_rows,
       count(*) FILTER (WHERE arrival_date - d > 2) AS late_rows,
       CAST(max(arrival_date - d) AS INTEGER) AS max_lag_days
FROM t GROUP BY arrival_date
"""

DATE_DIM_GAP_CHECK_SQL = f"""
WITH c AS ({_gold('date_dim', 'raw_date')}),
per AS (SELECT FullDate, count(*) AS n,
               count(*) FILTER (WHERE DateKey IS NULL
                                OR DateKey <> CAST(strftime(FullDate, '%Y%m%d') AS INTEGER)) AS bad
        FROM c WHERE FullDate IS NOT NULL GROUP BY FullDate),
days AS (SELECT CAST(unnest(generate_series(min(FullDate), max(FullDate), INTERVAL 1 DAY))
                     AS DATE) AS FullDate FROM per),
j AS (SELECT days.FullDate, n, bad FROM days LEFT JOIN per ON days.FullDate = per.FullDate)
SELECT FullDate, 'missing' AS issue, CAST(0 AS BIGINT) AS rows FROM j WHERE n IS NULL
UNION ALL SELECT FullDate, 'repeated', n FROM j WHERE n >= 2
UNION ALL SELECT FullDate, 'key_mismatch', bad FROM j WHERE bad >= 1
UNION ALL SELECT NULL, 'no_date', count(*) FROM c WHERE FullDate IS NULL HAVING count(*) > 0
"""

TRANSACTION_POLICY_MISMATCH_SQL = """
WITH tx AS (SELECT * FROM raw_transaction
            QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY LoadedAt DESC) = 1),
pol AS (SELECT * FROM raw_policy
        QUALIFY row_number() OVER (PARTITION BY PolicyNo ORDER BY LoadedAt DESC) = 1),
j AS (SELECT tx.TransactionID, tx.PolicyNo, tx.CustomerID, tx.ProductID,
             pol.CustomerID AS policy_customer, pol.ProductID AS policy_product,
             pol.PolicyNo AS known
      FROM tx LEFT JOIN pol ON tx.PolicyNo = pol.PolicyNo WHERE tx.PolicyNo IS NOT NULL),
k AS (SELECT *, CASE WHEN known IS NULL THEN 'unknown_policy' ELSE concat_ws(',',
          CASE WHEN CustomerID IS NULL OR CustomerID IS DISTINCT FROM policy_customer
               THEN 'customer_mismatch' END,
          CASE WHEN ProductID IS NULL OR ProductID IS DISTINCT FROM policy_product
               THEN 'product_mismatch' END) END AS issue FROM j)
SELECT TransactionID, PolicyNo, CustomerID, ProductID, policy_customer, policy_product, issue
FROM k WHERE issue <> ''
"""


def _profile_rows(table: str, landing: str) -> list[str]:
    rows = []
    for item in D.GOLD_SELECT[table]:
        expr, _, name = item.rpartition(" AS ")
        expr, name = (expr, name) if expr else (name, name)
        raw = "ClaimAmount" if (table, name) == ("claim", "Amount") else name
        rows.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {raw} IS NULL) AS raw_nulls, "
            f"count(*) FILTER (WHERE ({expr}) IS NULL) AS clean_nulls, "
            f"count(*) FILTER (WHERE {raw} IS NOT NULL AND ({expr}) IS NULL) AS lost "
            f"FROM {landing}")
    return rows


LANDING_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    row for t in ("customer", "agent", "product", "date_dim", "policy", "claim", "incident",
                  "renewal", "transaction")
    for row in _profile_rows(t, "raw_date" if t == "date_dim" else f"raw_{t}"))
