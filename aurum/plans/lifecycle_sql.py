"""Reference SQL (DuckDB) for policy timelines and survival, over the landing tables by name."""

from aurum.functions.duck_sql import current as _cur
from aurum.functions.duck_sql import policy_status as _status
from aurum.functions.duck_sql import date as _date
from aurum.functions.duck_sql import utc_date as _utc

POLICY_TIMELINE_SQL = f"""
WITH pol AS ({_cur('policy')}), tx AS ({_cur('transaction')}), cl AS ({_cur('claim')}), inc AS ({_cur('incident')}),
ren AS ({_cur('renewal')}),
ev AS (SELECT PolicyNo, StartDate AS event_date, 'start' AS event_type, PolicyNo AS record_id, NULL::DOUBLE AS amount FROM pol
       UNION ALL SELECT PolicyNo, EndDate, 'end', PolicyNo, NULL FROM pol
       UNION ALL SELECT PolicyNo, TransactionDate, 'payment', TransactionID, Amount FROM tx JOIN pol USING (PolicyNo)
       UNION ALL SELECT PolicyNo, ClaimDate, 'claim', ClaimID, Amount FROM cl JOIN pol ON PolicyID = PolicyNo
       UNION ALL SELECT PolicyNo, IncidentDate, 'incident', IncidentID, NULL
                 FROM inc JOIN cl USING (ClaimID) JOIN pol ON PolicyID = PolicyNo
       UNION ALL SELECT PolicyNo, RenewalDate, 'renewal', RenewalID, Amount FROM ren JOIN pol USING (PolicyNo))
SELECT PolicyNo, row_number() OVER w AS event_no, event_date, event_type, record_id, amount,
       coalesce(CAST(sum(CASE WHEN event_type = 'payment' THEN TRY_CAST(amount AS DECIMAL(38,6)) END)
                     OVER (w ROWS UNBOUNDED PRECEDING) AS DOUBLE), 0) AS paid_to_date
FROM ev WHERE event_date IS NOT NULL
WINDOW w AS (PARTITION BY PolicyNo ORDER BY event_date, event_type, record_id)
"""

POLICY_LAPSE_SURVIVAL_SQL = f"""
WITH v AS (SELECT PolicyNo, ProductID, {_status('Status')} AS s, {_date('EndDate', 'dd/MM/yyyy')} AS e, LoadedAt FROM raw_policy),
act AS (SELECT PolicyNo, min(LoadedAt) AS a FROM v WHERE s = 'Active' GROUP BY 1),
lapse AS (SELECT PolicyNo, min(LoadedAt) AS l FROM v JOIN act USING (PolicyNo) WHERE s = 'Inactive' AND LoadedAt > a GROUP BY 1),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY PolicyNo ORDER BY LoadedAt DESC) = 1),
pr AS ({_cur('product')}),
p AS (SELECT Category AS category, {_utc('a')} AS day0, {_utc('l')} AS day1,
             least(coalesce(e, DATE '9999-12-31'), (SELECT {_utc('max(LoadedAt)')} FROM raw_policy)) AS until
      FROM act JOIN last USING (PolicyNo) LEFT JOIN lapse USING (PolicyNo) LEFT JOIN pr ON last.ProductID = pr.ProductID),
k AS (SELECT category, coalesce(day1 <= until, false) AS gone, CASE WHEN day1 <= until THEN day1 ELSE until END - day0 AS age
      FROM p WHERE until >= day0),
c AS (SELECT DISTINCT category, age, (SELECT count(*) FROM k b WHERE b.category IS NOT DISTINCT FROM k.category AND b.age >= k.age) AS at_risk,
             (SELECT count(*) FROM k b WHERE b.category IS NOT DISTINCT FROM k.category AND b.age = k.age AND b.gone) AS lapsed
      FROM k WHERE gone)
SELECT category, CAST(age AS INTEGER) AS age, at_risk, lapsed,
       product(1 - lapsed / at_risk) OVER (PARTITION BY category ORDER BY age) AS surviving FROM c
"""
