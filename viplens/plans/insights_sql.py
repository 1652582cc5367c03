"""Reference SQL (DuckDB) for the exact engagement reports."""

from viplens.plans.daily_sql import ACCEPTED_REGION_CTE

DAILY_ORDER_FUNNEL_SQL = "WITH " + ACCEPTED_REGION_CTE + """
SELECT dt, region,
  count(*) FILTER (WHERE event_key = 'enterOrderPage') AS visits,
  count(DISTINCT uid) FILTER (WHERE event_key = 'enterOrderPage') AS visitors,
  count(*) FILTER (WHERE event_key = 'completeOrder') AS purchases,
  count(DISTINCT uid) FILTER (WHERE event_key = 'completeOrder') AS buyers
FROM accr WHERE event_key IN ('enterOrderPage', 'completeOrder') GROUP BY dt, region"""

DAILY_ACTIVE_USERS_SQL = "WITH " + ACCEPTED_REGION_CTE + """
SELECT dt, region, count(DISTINCT uid) AS users FROM accr GROUP BY dt, region"""

DAILY_REGION_EVENT_COUNTS_SQL = "WITH " + ACCEPTED_REGION_CTE + """
SELECT dt, region, event_key, count(*) AS cnt FROM accr GROUP BY dt, region, event_key"""
