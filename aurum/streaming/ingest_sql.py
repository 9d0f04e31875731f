"""Reference SQL (DuckDB) for the streaming jobs' final results."""

from aurum.functions import duck_sql as D
from aurum.functions.duck_sql import current as _cur

TRANSACTION_STREAM_INGEST_SQL = (
    "SELECT TransactionID, PolicyNo, CustomerID, ProductID, TransactionDate, Amount, "
    f"PaymentMethod, Channel, LoadedAt FROM ({_cur('transaction')}) t")

CLAIM_STATUS_STREAM_UPSERT_SQL = f"""
WITH v AS (SELECT ClaimID AS k, count(DISTINCT LoadedAt) AS versions FROM raw_claim GROUP BY 1)
SELECT ClaimID, Status, Amount, LoadedAt AS last_loaded_at, versions
FROM ({_cur('claim')}) c JOIN v ON c.ClaimID = v.k
"""

POLICY_LAPSE_ALERTS_STREAM_SQL = f"""
WITH v AS (SELECT DISTINCT PolicyNo, LoadedAt, {D.policy_status('Status')} AS Status
           FROM raw_policy),
s AS (SELECT *, lag(Status) OVER w AS prev_status, lag(LoadedAt) OVER w AS prev_loaded
      FROM v WINDOW w AS (PARTITION BY PolicyNo ORDER BY LoadedAt))
SELECT PolicyNo, LoadedAt AS lapsed_at, prev_loaded AS previous_loaded_at
FROM s WHERE Status = 'Inactive' AND prev_status = 'Active'
"""

TRANSACTION_STREAM_DAILY_TOTALS_SQL = f"""
WITH f AS (SELECT {', '.join(D.GOLD_SELECT['transaction'])}, LoadedAt FROM raw_transaction
      QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY LoadedAt) = 1),
g AS (SELECT *, LoadedAt < CAST(TransactionDate + 8 AS TIMESTAMPTZ) AS on_time FROM f
      WHERE TransactionDate IS NOT NULL)
SELECT TransactionDate, count(*) FILTER (WHERE on_time) AS tx_count,
       CAST(sum(CASE WHEN on_time THEN TRY_CAST(Amount AS DECIMAL(38,6)) END) AS DOUBLE)
         AS amount_sum,
       count(*) FILTER (WHERE NOT on_time) AS late_dropped
FROM g GROUP BY TransactionDate
"""
