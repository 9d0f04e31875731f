"""Reference SQL (DuckDB) for the alerts on claims after a lapse, over the landing tables by name."""

from aurum.functions.duck_sql import policy_status as _status

CLAIM_AFTER_LAPSE_STREAM_SQL = f"""
WITH v AS (SELECT DISTINCT PolicyNo, LoadedAt, {_status('Status')} AS s FROM raw_policy),
lapses AS (SELECT PolicyNo, LoadedAt AS lapsed_at FROM v
           QUALIFY s = 'Inactive' AND lag(s) OVER (PARTITION BY PolicyNo ORDER BY LoadedAt) = 'Active'),
reports AS (SELECT ClaimID, PolicyID, LoadedAt AS reported_at FROM raw_claim
            QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY LoadedAt) = 1)
SELECT ClaimID, PolicyNo, lapsed_at, reported_at FROM reports JOIN lapses ON PolicyID = PolicyNo
WHERE reported_at >= lapsed_at AND epoch_us(reported_at) - epoch_us(lapsed_at) <= 60 * 86400000000
"""
