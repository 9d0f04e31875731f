"""Reference SQL (DuckDB) for the upserts, histories and incremental loads."""

from aurum.functions.duck_sql import GOLD_SELECT as _SEL
from aurum.functions.duck_sql import current as _cur

_TX9 = ("TransactionID, PolicyNo, CustomerID, ProductID, TransactionDate, Amount, "
        "PaymentMethod, Channel, LoadedAt")


def _current_with_times(table: str, key: str, first: bool = False) -> str:
    cols = ", ".join(c.split(" AS ")[-1] for c in _SEL[table] if c != "ClaimAmount")
    firsts = (f", min(LoadedAt) OVER (PARTITION BY {key}) AS first_loaded_at" if first else "")
    return (f"SELECT {cols}{', first_loaded_at' if first else ''}, LoadedAt AS last_loaded_at "
            f"FROM (SELECT *{firsts} FROM ({_cur(table)}) x) y")


CUSTOMER_CURRENT_UPSERT_SQL = _current_with_times("customer", "CustomerID")
AGENT_CURRENT_UPSERT_SQL = _current_with_times("agent", "AgentID")
PRODUCT_CURRENT_UPSERT_SQL = _current_with_times("product", "ProductID")
POLICY_CURRENT_UPSERT_SQL = _current_with_times("policy", "PolicyNo")

CLAIM_CURRENT_UPSERT_SQL = f"""
WITH f AS (SELECT ClaimID AS k, min(LoadedAt) AS first_loaded_at FROM raw_claim GROUP BY 1)
SELECT ClaimID, PolicyID, ClaimDate, ClaimType, Amount, Status, first_loaded_at,
       LoadedAt AS last_loaded_at
FROM ({_cur('claim')}) c JOIN f ON c.ClaimID = f.k
"""

TRANSACTION_DEDUP_SQL = f"""
WITH n AS (SELECT TransactionID AS k, count(*) AS copies FROM raw_transaction GROUP BY 1)
SELECT {_TX9}, copies FROM ({_cur('transaction')}) t JOIN n ON t.TransactionID = n.k
"""

TRANSACTION_INCREMENTAL_LOAD_SQL = f"SELECT {_TX9} FROM ({_cur('transaction')}) t"
NIGHTLY_LOAD_AND_COMPACT_SQL = TRANSACTION_INCREMENTAL_LOAD_SQL

POLICY_STATE_AS_OF_SQL = f"""
SELECT {', '.join(c.split(' AS ')[-1] for c in _SEL['policy'])}, LoadedAt AS known_since
FROM ({_cur('policy').replace('FROM raw_policy',
      "FROM raw_policy WHERE LoadedAt <= TIMESTAMPTZ '2024-06-30 23:59:59+00'")}) p
"""

CUSTOMER_SCD2_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT {', '.join(_SEL['customer'])}, LoadedAt AS valid_from
           FROM raw_customer),
l AS (SELECT *, (FullName IS NOT DISTINCT FROM lag(FullName) OVER w)
        AND (Gender IS NOT DISTINCT FROM lag(Gender) OVER w)
        AND (DOB IS NOT DISTINCT FROM lag(DOB) OVER w)
        AND (City IS NOT DISTINCT FROM lag(City) OVER w)
        AND (Country IS NOT DISTINCT FROM lag(Country) OVER w)
        AND (Email IS NOT DISTINCT FROM lag(Email) OVER w)
        AND (Phone IS NOT DISTINCT FROM lag(Phone) OVER w)
        AND (JoinDate IS NOT DISTINCT FROM lag(JoinDate) OVER w)
        AND lag(valid_from) OVER w IS NOT NULL AS same
      FROM v WINDOW w AS (PARTITION BY CustomerID ORDER BY valid_from)),
k AS (SELECT * FROM l WHERE NOT same)
SELECT CustomerID, FullName, Gender, DOB, City, Country, Email, Phone, JoinDate, valid_from,
       lead(valid_from) OVER (PARTITION BY CustomerID ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY CustomerID ORDER BY valid_from) IS NULL AS is_current
FROM k
"""
