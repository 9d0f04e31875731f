"""Reference SQL (DuckDB) for the erasure of personal data, over the landing tables by name."""

from aurum.functions.duck_sql import current as _cur
from aurum.functions.duck_sql import gold as _gold

CUSTOMER_DATA_ERASURE_SQL = f"""
WITH pol AS ({_cur('policy')}),
due AS (SELECT CustomerID FROM pol WHERE CustomerID IS NOT NULL GROUP BY CustomerID
        HAVING count(*) = count(*) FILTER (WHERE EndDate < DATE '2023-01-01'))
SELECT c.CustomerID, CASE WHEN due.CustomerID IS NULL THEN FullName END AS FullName, Gender,
       CASE WHEN due.CustomerID IS NULL THEN DOB END AS DOB, City, Country,
       CASE WHEN due.CustomerID IS NULL THEN Email END AS Email,
       CASE WHEN due.CustomerID IS NULL THEN Phone END AS Phone, JoinDate
FROM ({_gold('customer')}) c LEFT JOIN due ON c.CustomerID = due.CustomerID
"""
