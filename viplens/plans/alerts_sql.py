"""Reference SQL (DuckDB) for the order-page alert reports.

Each visit at second t belongs to the four windows starting at
floor(t / 5) * 5 - 5k for k = 0..3.
"""

from viplens.plans.sql_fragments import (
    ACCEPTED_CTE,
    RECORDS_CTE,
    day_of,
    event_time,
    mask_phone_sql,
    reason_sql,
    region_join,
)

VISITS_CTE = ACCEPTED_CTE + """,
v AS (SELECT topic, "partition", "offset", uid, event_time, "timestamp" AS arrival FROM acc
      WHERE event_key = 'enterOrderPage')"""

_STARTS = "unnest([0, 5, 10, 15])"

SLIDING_VISIT_COUNTS_SQL = "WITH " + VISITS_CTE + f""",
w AS (SELECT uid, CAST(floor(event_time / 5) AS BIGINT) * 5 - {_STARTS} AS window_start FROM v)
SELECT uid, window_start, count(*) AS cnt FROM w GROUP BY uid, window_start"""

POTENTIAL_VIPS_SQL = "WITH " + VISITS_CTE + f""",
w AS (SELECT uid, CAST(floor(event_time / 5) AS BIGINT) * 5 - {_STARTS} AS window_start FROM v),
c AS (SELECT uid, window_start, count(*) AS cnt FROM w GROUP BY uid, window_start HAVING count(*) >= 3)
SELECT uid, window_start, cnt FROM c WHERE uid NOT IN (SELECT uid FROM vip_user)"""

POTENTIAL_VIPS_ARRIVAL_TIME_SQL = "WITH " + VISITS_CTE + f""",
w AS (SELECT uid, CAST(floor(epoch(arrival) / 5) AS BIGINT) * 5 - {_STARTS} AS window_start FROM v),
c AS (SELECT uid, window_start, count(*) AS cnt FROM w GROUP BY uid, window_start HAVING count(*) >= 3)
SELECT uid, window_start, cnt FROM c WHERE uid NOT IN (SELECT uid FROM vip_user)"""

POTENTIAL_VIP_USERS_SQL = "WITH " + VISITS_CTE + f""",
w AS (SELECT uid, CAST(floor(event_time / 5) AS BIGINT) * 5 - {_STARTS} AS window_start FROM v),
c AS (SELECT uid, window_start FROM w GROUP BY uid, window_start HAVING count(*) >= 3)
SELECT DISTINCT uid FROM c WHERE uid NOT IN (SELECT uid FROM vip_user)"""

POTENTIAL_VIPS_BY_RECORD_SQL = "WITH " + RECORDS_CTE + f""",
rs AS (SELECT *, {reason_sql()} AS reason FROM fr),
l AS (
  SELECT fs[1] AS uid, {event_time()} AS event_time,
    fs[1] || chr(9) || replace(fs[2], chr(10), '') || chr(9) || array_to_string(fs[3:9], chr(9)) || chr(9)
    || {mask_phone_sql('fs[10]')} || chr(9) || array_to_string(fs[11:17], chr(9)) AS line
  FROM rs WHERE reason IS NULL AND fs[16] = 'enterOrderPage'
),
w AS (SELECT uid, line, CAST(floor(event_time / 5) AS BIGINT) * 5 - {_STARTS} AS window_start FROM l),
c AS (SELECT uid, line, window_start, count(*) AS cnt FROM w GROUP BY uid, line, window_start
      HAVING count(*) >= 3)
SELECT uid, line, window_start, cnt FROM c WHERE uid NOT IN (SELECT uid FROM vip_user)"""

NON_VIP_VISITORS_SQL = "WITH " + VISITS_CTE + """
SELECT topic, "partition", "offset", uid, event_time FROM v WHERE uid NOT IN (SELECT uid FROM vip_user)"""

DAILY_POTENTIAL_VIP_USERS_SQL = "WITH " + POTENTIAL_VIPS_SQL[len("WITH "):].replace(
    "SELECT uid, window_start, cnt FROM c WHERE uid NOT IN (SELECT uid FROM vip_user)",
    """, a AS (SELECT uid, window_start, cnt FROM c WHERE uid NOT IN (SELECT uid FROM vip_user))
SELECT CAST(timezone('UTC', to_timestamp(window_start)) AS DATE) AS dt, count(DISTINCT uid) AS users,
  count(*) AS alerts FROM a GROUP BY 1""",
)

POTENTIAL_VIP_CONVERSIONS_SQL = "WITH " + POTENTIAL_VIPS_SQL[len("WITH "):].replace(
    "SELECT uid, window_start, cnt FROM c WHERE uid NOT IN (SELECT uid FROM vip_user)",
    """, a AS (SELECT uid, min(window_start) AS first_window_start FROM c
          WHERE uid NOT IN (SELECT uid FROM vip_user) GROUP BY uid)
SELECT a.uid, a.first_window_start,
  (SELECT min(o.event_time) FROM acc o WHERE o.event_key = 'completeOrder' AND o.uid = a.uid
     AND o.event_time >= a.first_window_start) AS purchase_time
FROM a""",
)

TOP_ORDER_PAGE_VISITORS_SQL = "WITH " + VISITS_CTE + """,
n AS (SELECT CAST(timezone('UTC', to_timestamp(event_time)) AS DATE) AS dt, uid, count(*) AS visits
      FROM v WHERE uid NOT IN (SELECT uid FROM vip_user) GROUP BY 1, 2),
r AS (SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY visits DESC, uid ASC) AS INTEGER) AS rank,
      uid, visits FROM n)
SELECT dt, rank, uid, visits FROM r WHERE rank <= 10"""

DAILY_VIP_CONVERSION_RATE_SQL = "WITH " + POTENTIAL_VIPS_SQL[len("WITH "):].replace(
    "SELECT uid, window_start, cnt FROM c", "firsts AS (SELECT uid, min(window_start) AS w FROM c"
).replace("HAVING count(*) >= 3)\n", "HAVING count(*) >= 3),\n") + f""" GROUP BY uid),
visits AS (
  SELECT f.uid, w, arg_min(ip, (event_time, "partition", "offset")) AS ip
  FROM firsts f JOIN acc USING (uid)
  WHERE event_key = 'enterOrderPage' AND event_time >= w AND event_time < w + 20 GROUP BY f.uid, w
),
users AS (
  SELECT {day_of('w')} AS dt, coalesce(r.region, '未知') AS region, EXISTS (
    SELECT 1 FROM acc b WHERE b.uid = visits.uid AND b.event_key = 'completeOrder'
      AND b.event_time >= w AND b.event_time < w + 604800) AS bought
  FROM visits {region_join('r', 'visits.ip')}
)
SELECT dt, region, count(*) AS alerted, count(*) FILTER (bought) AS converted,
  count(*) FILTER (bought) / count(*) AS conversion_rate
FROM users GROUP BY dt, region"""

UNPAID_ORDER_BURSTS_SQL = "WITH " + VISITS_CTE + """,
steps AS (
  SELECT uid, event_time,
    coalesce(event_time - lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) > 20, true) AS begins
  FROM v
),
numbered AS (
  SELECT uid, event_time, sum(CAST(begins AS INTEGER)) OVER
    (PARTITION BY uid ORDER BY event_time, begins DESC ROWS UNBOUNDED PRECEDING) AS burst
  FROM steps
),
bursts AS (
  SELECT uid, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS visits
  FROM numbered GROUP BY uid, burst HAVING count(*) >= 3
)
SELECT uid, burst_start, burst_end, visits FROM bursts b
WHERE uid NOT IN (SELECT uid FROM vip_user) AND NOT EXISTS (
  SELECT 1 FROM acc o WHERE o.event_key = 'completeOrder' AND o.uid = b.uid
    AND o.event_time BETWEEN burst_start AND burst_end + 1800)"""
