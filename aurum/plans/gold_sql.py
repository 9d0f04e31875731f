"""Reference SQL (DuckDB) for the nine gold loads and the warehouse build."""

from aurum.functions.duck_sql import GOLD_KEYS as _KEYS
from aurum.functions.duck_sql import gold as _gold

GOLD_CUSTOMER_LOAD_SQL = _gold("customer")
GOLD_AGENT_LOAD_SQL = _gold("agent")
GOLD_PRODUCT_LOAD_SQL = _gold("product")
GOLD_DATE_DIM_LOAD_SQL = _gold("date_dim", "raw_date")
GOLD_POLICY_LOAD_SQL = _gold("policy")
GOLD_CLAIM_LOAD_SQL = _gold("claim")
GOLD_INCIDENT_LOAD_SQL = _gold("incident")
GOLD_RENEWAL_LOAD_SQL = _gold("renewal")
GOLD_TRANSACTION_LOAD_SQL = _gold("transaction")

GOLD_WAREHOUSE_BUILD_SQL = """
SELECT 'customer' AS table_name, (SELECT count(*) FROM raw_customer) AS row_count, 9 AS column_count
UNION ALL SELECT 'agent', (SELECT count(*) FROM raw_agent), 5
UNION ALL SELECT 'product', (SELECT count(*) FROM raw_product), 6
UNION ALL SELECT 'date_dim', (SELECT count(*) FROM raw_date), 2
UNION ALL SELECT 'policy', (SELECT count(*) FROM raw_policy), 7
UNION ALL SELECT 'claim', (SELECT count(*) FROM raw_claim), 7
UNION ALL SELECT 'incident', (SELECT count(*) FROM raw_incident), 6
UNION ALL SELECT 'renewal', (SELECT count(*) FROM raw_renewal), 5
UNION ALL SELECT 'transaction', (SELECT count(*) FROM raw_transaction), 8
"""

CURRENT_SCHEMA_BUILD_SQL = " UNION ALL ".join(
    [f"SELECT 'gold' AS schema_name, '{t}' AS table_name, count(*) AS row_count FROM raw_{t}" for t in _KEYS]
    + [f"SELECT 'gold_current', '{t}', count(DISTINCT {key}) FROM raw_{t}" for t, key in _KEYS.items()]
    + ["SELECT 'gold', 'date_dim', count(*) FROM raw_date",
       f"SELECT 'gold_current', 'date_dim', count(*) FROM (SELECT DISTINCT * FROM ({_gold('date_dim', 'raw_date')}))"])
