"""Reference SQL (DuckDB) for the reports, over the landing tables by name.

Each constant states what one report returns; the tests run it in DuckDB and
compare with the Spark job.
"""

from aurum.functions.duck_sql import current as _cur
from aurum.functions.duck_sql import money_sum as _sum


DAILY_TRANSACTION_TOTALS_SQL = f"""
WITH tx AS ({_cur('transaction')})
SELECT TransactionDate, Channel, count(*) AS tx_count, {_sum('Amount')} AS amount_sum,
       count(*) FILTER (WHERE Amount < 0) AS refund_count
FROM tx WHERE TransactionDate IS NOT NULL GROUP BY TransactionDate, Channel
"""

MONTHLY_PREMIUM_BY_PRODUCT_SQL = f"""
WITH tx AS ({_cur('transaction')}), p AS ({_cur('product')}),
m AS (
  SELECT CAST(date_trunc('month', TransactionDate) AS DATE) AS month, ProductID,
         count(*) AS tx_count,
         coalesce(sum(CASE WHEN Amount > 0 THEN TRY_CAST(Amount AS DECIMAL(38,6)) END), 0) AS g,
         coalesce(sum(CASE WHEN Amount < 0 THEN TRY_CAST(Amount AS DECIMAL(38,6)) END), 0) AS r,
         coalesce(sum(TRY_CAST(Amount AS DECIMAL(38,6))), 0) AS n
  FROM tx WHERE TransactionDate IS NOT NULL GROUP BY 1, 2)
SELECT m.month, m.ProductID, p.Category, m.tx_count, CAST(g AS DOUBLE) AS gross,
       CAST(r AS DOUBLE) AS refunds, CAST(n AS DOUBLE) AS net
FROM m LEFT JOIN p ON m.ProductID = p.ProductID
"""

CLAIMS_BY_TYPE_STATUS_MONTH_SQL = f"""
WITH c AS ({_cur('claim')})
SELECT CAST(date_trunc('month', ClaimDate) AS DATE) AS month, ClaimType, Status,
       count(*) AS claims, {_sum('Amount')} AS amount_sum,
       count(*) FILTER (WHERE Amount IS NULL) AS amount_missing
FROM c WHERE ClaimDate IS NOT NULL GROUP BY 1, 2, 3
"""

_POLICY_FACTS = f"""
tx AS ({_cur('transaction')}), pol AS ({_cur('policy')}), cl AS ({_cur('claim')}),
paid AS (SELECT PolicyNo, sum(TRY_CAST(Amount AS DECIMAL(38,6))) AS paid FROM tx
         WHERE PolicyNo IS NOT NULL GROUP BY PolicyNo),
claimed AS (SELECT PolicyID, count(*) AS n_claims,
            sum(CASE WHEN Status = 'Approved' THEN TRY_CAST(Amount AS DECIMAL(38,6)) END) AS approved
            FROM cl WHERE PolicyID IS NOT NULL GROUP BY PolicyID)
"""

LOSS_RATIO_BY_PRODUCT_SQL = f"""
WITH {_POLICY_FACTS},
pp AS (SELECT pol.ProductID, count(*) AS policies, coalesce(sum(paid), 0) AS p,
              coalesce(sum(approved), 0) AS a
       FROM pol LEFT JOIN paid ON pol.PolicyNo = paid.PolicyNo
       LEFT JOIN claimed ON pol.PolicyNo = claimed.PolicyID
       WHERE pol.ProductID IS NOT NULL GROUP BY pol.ProductID)
SELECT ProductID, policies, CAST(p AS DOUBLE) AS premium_net, CAST(a AS DOUBLE) AS approved_claims,
       CASE WHEN CAST(p AS DOUBLE) > 0 THEN CAST(a AS DOUBLE) / CAST(p AS DOUBLE) END AS loss_ratio
FROM pp
"""

_AGENT_BOOK = f"""
{_POLICY_FACTS},
book AS (SELECT pol.AgentID, count(*) AS policies,
                count(*) FILTER (WHERE Status = 'Active') AS active_policies,
                sum(paid) AS paid, sum(n_claims) AS claims, sum(approved) AS approved
         FROM pol LEFT JOIN paid ON pol.PolicyNo = paid.PolicyNo
         LEFT JOIN claimed ON pol.PolicyNo = claimed.PolicyID
         WHERE pol.AgentID IS NOT NULL GROUP BY pol.AgentID),
ag AS ({_cur('agent')})
"""

AGENT_PERFORMANCE_SQL = f"""
WITH {_AGENT_BOOK}
SELECT ag.AgentID, Region, PerformanceRating,
       CAST(coalesce(policies, 0) AS BIGINT) AS policies,
       CAST(coalesce(active_policies, 0) AS BIGINT) AS active_policies,
       CAST(coalesce(paid, 0) AS DOUBLE) AS premium_net,
       CAST(coalesce(claims, 0) AS BIGINT) AS claims,
       CAST(coalesce(approved, 0) AS DOUBLE) AS approved_amount
FROM ag LEFT JOIN book ON ag.AgentID = book.AgentID
"""

AGENT_RANK_IN_REGION_SQL = f"""
WITH {_AGENT_BOOK},
s AS (SELECT Region, ag.AgentID, CAST(coalesce(paid, 0) AS DOUBLE) AS premium_net
      FROM ag LEFT JOIN book ON ag.AgentID = book.AgentID)
SELECT Region, AgentID, premium_net,
       CAST(rank() OVER (PARTITION BY Region ORDER BY premium_net DESC) AS INTEGER) AS rank
FROM s
"""

CUSTOMER_360_SQL = f"""
WITH {_POLICY_FACTS}, cu AS ({_cur('customer')}),
book AS (SELECT pol.CustomerID, count(*) AS policies,
                count(*) FILTER (WHERE Status = 'Active') AS active_policies,
                sum(n_claims) AS claims, sum(approved) AS approved
         FROM pol LEFT JOIN claimed ON pol.PolicyNo = claimed.PolicyID
         WHERE pol.CustomerID IS NOT NULL GROUP BY pol.CustomerID),
pay AS (SELECT CustomerID, sum(TRY_CAST(Amount AS DECIMAL(38,6))) AS net,
               min(TransactionDate) AS first_payment, max(TransactionDate) AS last_payment
        FROM tx WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT cu.CustomerID, FullName, City,
       CAST(coalesce(policies, 0) AS BIGINT) AS policies,
       CAST(coalesce(active_policies, 0) AS BIGINT) AS active_policies,
       CAST(coalesce(claims, 0) AS BIGINT) AS claims,
       CAST(coalesce(approved, 0) AS DOUBLE) AS approved_claim_amount,
       CAST(coalesce(net, 0) AS DOUBLE) AS net_paid, first_payment, last_payment
FROM cu LEFT JOIN book ON cu.CustomerID = book.CustomerID
LEFT JOIN pay ON cu.CustomerID = pay.CustomerID
"""

TOP_CUSTOMERS_BY_NET_PAID_SQL = f"""
WITH tx AS ({_cur('transaction')}),
t AS (SELECT CustomerID, {_sum('Amount')} AS net_paid, count(*) AS tx_count
      FROM tx WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT CAST(row_number() OVER (ORDER BY net_paid DESC NULLS LAST, CustomerID) AS INTEGER)
       AS position, CustomerID, net_paid, tx_count
FROM t ORDER BY net_paid DESC NULLS LAST, CustomerID LIMIT 100
"""

RENEWAL_RATE_BY_PRODUCT_YEAR_SQL = f"""
WITH pol AS ({_cur('policy')}),
r AS (SELECT DISTINCT PolicyNo FROM raw_renewal WHERE PolicyNo IS NOT NULL)
SELECT ProductID, CAST(year(EndDate) AS INTEGER) AS end_year, count(*) AS policies_due,
       count(r.PolicyNo) AS renewed, count(r.PolicyNo) / count(*) AS renewal_rate
FROM pol LEFT JOIN r ON pol.PolicyNo = r.PolicyNo
WHERE EndDate IS NOT NULL GROUP BY 1, 2
"""

POLICIES_IN_FORCE_MONTHLY_SQL = f"""
WITH pol AS ({_cur('policy')}),
me AS (SELECT DISTINCT d AS month_end FROM (
         SELECT CASE WHEN regexp_full_match(FullDate, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
                THEN CAST(try_strptime(FullDate, '%d/%m/%Y') AS DATE) END AS d FROM raw_date)
       WHERE d IS NOT NULL AND d = last_day(d))
SELECT month_end,
       count(pol.PolicyNo) AS policies_in_force,
       count(DISTINCT pol.CustomerID) AS customers_in_force
FROM me LEFT JOIN pol ON pol.Status = 'Active' AND pol.StartDate IS NOT NULL
     AND pol.EndDate IS NOT NULL AND me.month_end BETWEEN pol.StartDate AND pol.EndDate
GROUP BY month_end
"""

CLAIM_INCIDENT_SUMMARY_SQL = f"""
WITH c AS ({_cur('claim')}), i AS ({_cur('incident')}),
agg AS (SELECT ClaimID, count(*) AS n, min(IncidentDate) AS first_incident_date,
               max(CASE Severity WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3
                                 WHEN 'CRITICAL' THEN 4 END) AS worst,
               sum(length(Description)) AS chars
        FROM i WHERE ClaimID IS NOT NULL GROUP BY ClaimID)
SELECT c.ClaimID, CAST(coalesce(n, 0) AS BIGINT) AS incident_count, first_incident_date,
       CASE worst WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH'
                  WHEN 4 THEN 'CRITICAL' END AS max_severity,
       CAST(coalesce(chars, 0) AS BIGINT) AS description_chars
FROM c LEFT JOIN agg ON c.ClaimID = agg.ClaimID
"""

PAYMENT_CHANNEL_MIX_SQL = f"""
WITH tx AS ({_cur('transaction')}),
c AS (SELECT CAST(year(TransactionDate) AS INTEGER) AS year, Channel, PaymentMethod,
             count(*) AS tx_count
      FROM tx WHERE TransactionDate IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, Channel, PaymentMethod, tx_count,
       tx_count / sum(tx_count) OVER (PARTITION BY year) AS share
FROM c
"""

CLAIMS_BY_AGE_BAND_SQL = f"""
WITH c AS ({_cur('claim')}), pol AS ({_cur('policy')}), cu AS ({_cur('customer')}),
l AS (SELECT c.*, cu.DOB,
        year(ClaimDate) - year(DOB) - CASE WHEN month(ClaimDate) < month(DOB)
          OR (month(ClaimDate) = month(DOB) AND day(ClaimDate) < day(DOB)) THEN 1 ELSE 0 END
          AS age
      FROM c LEFT JOIN pol ON c.PolicyID = pol.PolicyNo
      LEFT JOIN cu ON pol.CustomerID = cu.CustomerID)
SELECT CASE WHEN age IS NULL OR age < 18 THEN 'unknown' WHEN age <= 25 THEN '18-25'
            WHEN age <= 35 THEN '26-35' WHEN age <= 50 THEN '36-50' WHEN age <= 65 THEN '51-65'
            ELSE '66+' END AS band,
       count(*) AS claims,
       CAST(coalesce(sum(CASE WHEN Status = 'Approved'
                              THEN TRY_CAST(Amount AS DECIMAL(38,6)) END), 0) AS DOUBLE)
         AS approved_amount
FROM l GROUP BY 1
"""

TRANSACTION_CUSTOMER_ENRICHED_SQL = f"""
WITH tx AS ({_cur('transaction')}), cu AS ({_cur('customer')})
SELECT tx.TransactionID, tx.PolicyNo, tx.CustomerID, tx.ProductID, tx.TransactionDate, tx.Amount,
       tx.PaymentMethod, tx.Channel, cu.FullName, cu.City, cu.Country
FROM tx LEFT JOIN cu ON tx.CustomerID = cu.CustomerID
"""

POLICY_STAR_WIDE_SQL = f"""
WITH pol AS ({_cur('policy')}), cu AS ({_cur('customer')}), pr AS ({_cur('product')}),
ag AS ({_cur('agent')})
SELECT pol.PolicyNo, pol.StartDate, pol.EndDate, pol.Status, cu.FullName, cu.Country,
       pr.ProductName, pr.Category, pr.Premium, ag.AgentName, ag.Region
FROM pol LEFT JOIN cu ON pol.CustomerID = cu.CustomerID
LEFT JOIN pr ON pol.ProductID = pr.ProductID LEFT JOIN ag ON pol.AgentID = ag.AgentID
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH cu AS (SELECT CustomerID, CAST(date_trunc('month', JoinDate) AS DATE) AS cohort_month
            FROM ({_cur('customer')}) WHERE JoinDate IS NOT NULL),
tx AS ({_cur('transaction')}),
act AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', TransactionDate) AS DATE) AS m
        FROM tx WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL AND Amount > 0),
a AS (SELECT cohort_month,
             CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) AS INTEGER)
               AS month_offset
      FROM act JOIN cu ON act.CustomerID = cu.CustomerID),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM cu GROUP BY cohort_month)
SELECT a.cohort_month, month_offset, cohort_size, count(*) AS active_customers
FROM a JOIN s ON a.cohort_month = s.cohort_month
WHERE month_offset >= 0 GROUP BY 1, 2, 3
"""

POLICY_EXPIRY_WATCHLIST_SQL = f"""
WITH pol AS ({_cur('policy')}),
r AS (SELECT PolicyNo,
        coalesce(CASE WHEN regexp_full_match(RenewalDate, '\\d{{4}}/\\d{{2}}/\\d{{2}}')
                      THEN CAST(try_strptime(RenewalDate, '%Y/%m/%d') AS DATE) END,
                 CASE WHEN regexp_full_match(RenewalDate, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
                      THEN CAST(try_strptime(RenewalDate, '%d/%m/%Y') AS DATE) END) AS d
      FROM raw_renewal)
SELECT PolicyNo, CustomerID, AgentID, EndDate,
       CAST(EndDate - DATE '2025-06-30' AS INTEGER) AS days_left
FROM pol WHERE Status = 'Active' AND EndDate BETWEEN DATE '2025-06-30' AND DATE '2025-07-30'
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.PolicyNo = pol.PolicyNo AND r.d IS NOT NULL
                  AND r.d >= pol.StartDate)
"""

TRANSACTION_AMOUNT_OUTLIERS_SQL = f"""
WITH tx AS ({_cur('transaction')}),
pos AS (SELECT * FROM tx WHERE ProductID IS NOT NULL AND Amount > 0),
st AS (SELECT ProductID, CAST(count(*) AS DOUBLE) AS n,
              CAST(sum(CAST(Amount AS DECIMAL(38,6))) AS DOUBLE) AS s,
              CAST(sum(CAST(Amount AS DECIMAL(38,6)) * CAST(Amount AS DECIMAL(38,6))) AS DOUBLE) AS q
       FROM pos GROUP BY ProductID),
ms AS (SELECT ProductID, s / n AS mean_amount,
              sqrt(greatest(q / n - (s / n) * (s / n), 0.0)) AS std_amount FROM st)
SELECT TransactionID, pos.ProductID, Amount, mean_amount, std_amount,
       (Amount - mean_amount) / std_amount AS z
FROM pos JOIN ms ON pos.ProductID = ms.ProductID
WHERE std_amount > 0 AND abs(Amount - mean_amount) > 3 * std_amount
"""

_TX8 = ("TransactionID, PolicyNo, CustomerID, ProductID, TransactionDate, Amount, "
        "PaymentMethod, Channel")

TRANSACTIONS_OF_CUSTOMER_SQL = f"""
SELECT {_TX8} FROM ({_cur('transaction')}) WHERE CustomerID = 'CUS0000000007'
"""

TRANSACTIONS_IN_DATE_RANGE_SQL = f"""
SELECT {_TX8} FROM ({_cur('transaction')})
WHERE TransactionDate BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
"""

CLAIM_OUTSIDE_POLICY_PERIOD_SQL = f"""
WITH c AS ({_cur('claim')}), pol AS ({_cur('policy')})
SELECT ClaimID, PolicyID, ClaimDate, StartDate, EndDate,
       CAST(CASE WHEN ClaimDate < StartDate THEN StartDate - ClaimDate
                 ELSE ClaimDate - EndDate END AS INTEGER) AS days_outside
FROM c JOIN pol ON c.PolicyID = pol.PolicyNo
WHERE ClaimDate IS NOT NULL AND StartDate IS NOT NULL AND EndDate IS NOT NULL
  AND (ClaimDate < StartDate OR ClaimDate > EndDate)
"""

DUPLICATE_CLAIM_CANDIDATES_SQL = f"""
WITH c AS (SELECT * FROM ({_cur('claim')})
           WHERE PolicyID IS NOT NULL AND ClaimDate IS NOT NULL AND Amount IS NOT NULL)
SELECT a.ClaimID AS claim_a, b.ClaimID AS claim_b, a.PolicyID, a.ClaimDate, a.Amount
FROM c a JOIN c b ON a.PolicyID = b.PolicyID AND a.ClaimDate = b.ClaimDate
  AND a.Amount = b.Amount AND a.ClaimID < b.ClaimID
"""

RENEWAL_COLLECTIONS_MONTHLY_SQL = f"""
WITH r AS ({_cur('renewal')})
SELECT CAST(date_trunc('month', RenewalDate) AS DATE) AS month, PaymentMethod,
       count(*) AS renewals, {_sum('Amount')} AS amount_sum,
       count(*) FILTER (WHERE Amount IS NULL) AS amount_missing
FROM r WHERE RenewalDate IS NOT NULL GROUP BY 1, 2
"""
