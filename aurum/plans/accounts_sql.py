"""Reference SQL (DuckDB) for the accounts reports, over the landing tables by name."""

from aurum.functions.duck_sql import current as _cur
from aurum.functions.duck_sql import gold as _gold
from aurum.functions.duck_sql import money_sum as _sum
from aurum.functions.duck_sql import utc_date as _utc

AGENT_COMMISSION_STATEMENT_SQL = f"""
WITH tx AS ({_cur('transaction')}), pol AS ({_cur('policy')}), pr AS ({_cur('product')}), ag AS ({_cur('agent')}),
paid AS (SELECT CAST(date_trunc('month', TransactionDate) AS DATE) AS month, pol.AgentID, Amount,
                CASE Category WHEN 'Life' THEN 0.2 WHEN 'Property' THEN 0.15 WHEN 'Travel' THEN 0.15 ELSE 0.1 END AS rate
         FROM tx JOIN pol ON tx.PolicyNo = pol.PolicyNo LEFT JOIN pr ON pol.ProductID = pr.ProductID
         WHERE TransactionDate IS NOT NULL AND Amount IS NOT NULL AND pol.AgentID IS NOT NULL)
SELECT month, paid.AgentID, any_value(AgentName) AS AgentName, {_sum('Amount')} AS net_premium,
       CAST(sum(CAST(Amount AS DECIMAL(24,6)) * CAST(rate AS DECIMAL(6,4))) AS DOUBLE) AS commission
FROM paid LEFT JOIN ag ON paid.AgentID = ag.AgentID GROUP BY 1, 2
"""

CLAIM_RESERVE_TRIANGLE_SQL = f"""
WITH decided AS (
  SELECT * FROM raw_claim
  WHERE regexp_replace(lower(Status), '^\\s+|\\s+$', '', 'g') IN ('approved', 'rejected', 'declined')
  QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY LoadedAt) = 1),
c AS (SELECT g.*, {_utc('d.LoadedAt')} AS day FROM ({_gold('claim', 'decided')}) g JOIN decided d USING (ClaimID)),
k AS (SELECT CAST(date_trunc('month', ClaimDate) AS DATE) AS claim_month, Amount, Status,
             date_diff('month', ClaimDate, day) AS m
      FROM c WHERE ClaimDate IS NOT NULL AND date_trunc('month', ClaimDate) <= date_trunc('month', day)),
last AS (SELECT {_utc('max(LoadedAt)')} AS day FROM raw_claim),
grid AS (SELECT claim_month, unnest(range(0, date_diff('month', claim_month, day) + 1)) AS m
         FROM (SELECT DISTINCT claim_month FROM k), last)
SELECT grid.claim_month, CAST(grid.m AS INTEGER) AS months_to_decision, count(k.claim_month) AS decided_claims,
       coalesce({_sum('Amount')}, 0) AS amount,
       coalesce({_sum("CASE WHEN Status = 'Approved' THEN Amount END")}, 0) AS approved_amount,
       (SELECT coalesce({_sum('b.Amount')}, 0) FROM k b
        WHERE b.claim_month = grid.claim_month AND b.m <= grid.m AND b.Status = 'Approved') AS approved_to_date
FROM grid LEFT JOIN k ON grid.claim_month = k.claim_month AND grid.m = k.m GROUP BY grid.claim_month, grid.m
"""

EARNED_PREMIUM_MONTHLY_SQL = f"""
WITH pol AS ({_cur('policy')}), pr AS ({_cur('product')}),
days AS (SELECT PolicyNo, ProductID, unnest(range(StartDate, least(EndDate, DATE '2025-12-31') + 1, INTERVAL 1 DAY)) AS day
         FROM pol WHERE Status = 'Active' AND StartDate IS NOT NULL AND EndDate IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, ProductID, count(DISTINCT PolicyNo) AS policies,
             count(*) AS cover_days FROM days GROUP BY 1, 2)
SELECT month, m.ProductID, policies, cover_days, cover_days * Premium / 365 AS earned_premium
FROM m LEFT JOIN pr ON m.ProductID = pr.ProductID
"""

PREMIUM_ARREARS_REPORT_SQL = f"""
WITH tx AS ({_cur('transaction')}), pol AS ({_cur('policy')}), pr AS ({_cur('product')}),
p AS (SELECT PolicyNo, CustomerID, ProductID, StartDate,
             (SELECT max(TransactionDate) FROM tx WHERE tx.PolicyNo = pol.PolicyNo AND Amount > 0
              AND TransactionDate <= DATE '2025-06-30') AS last_payment
      FROM pol WHERE Status = 'Active' AND DATE '2025-06-30' BETWEEN StartDate AND EndDate),
d AS (SELECT *, CAST(DATE '2025-06-30' - coalesce(last_payment, StartDate) AS INTEGER) AS days_unpaid FROM p)
SELECT PolicyNo, CustomerID, d.ProductID, last_payment, days_unpaid, Premium * days_unpaid / 365 AS amount_overdue
FROM d LEFT JOIN pr ON d.ProductID = pr.ProductID WHERE days_unpaid > 30
"""


def _versions(table: str) -> str:
    """Every landing row of a table, cleaned, with LoadedAt."""
    return _gold(table, f"raw_{table}").replace(" FROM raw_", ", LoadedAt FROM raw_")


def _pick(name: str, key: str, table: str, column: str) -> str:
    """Per transaction the ``column`` known on its day, as a table ``name``."""
    landed = f"coalesce({_utc('v.LoadedAt')} <= tx.TransactionDate, false)"
    return f"""{name} AS (
  SELECT TransactionID, v.{column} AS {name} FROM tx JOIN ({_versions(table)}) v ON tx.{key} = v.{key}
  QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY {landed} DESC,
    CASE WHEN {landed} THEN -epoch_us(v.LoadedAt) ELSE epoch_us(v.LoadedAt) END) = 1)"""


PREMIUM_FACT_BUILD_SQL = f"""
WITH tx AS ({_cur('transaction')}),
{_pick('policy_status', 'PolicyNo', 'policy', 'Status')},
{_pick('customer_city', 'CustomerID', 'customer', 'City')},
{_pick('list_premium', 'ProductID', 'product', 'Premium')},
cal AS (SELECT FullDate, min(DateKey) AS DateKey FROM ({_gold('date_dim', 'raw_date')}) GROUP BY FullDate)
SELECT TransactionID, DateKey, PolicyNo, CustomerID, ProductID, policy_status, customer_city, list_premium, Amount
FROM tx LEFT JOIN policy_status USING (TransactionID) LEFT JOIN customer_city USING (TransactionID)
LEFT JOIN list_premium USING (TransactionID) LEFT JOIN cal ON tx.TransactionDate = cal.FullDate
"""
