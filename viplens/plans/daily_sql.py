"""Reference SQL (DuckDB) for the daily reports, compared with the jobs in tests.

Settled and recent days are stated for an `as_of` of 2026-03-30 00:00 UTC,
the instant the tests pass to the jobs.
"""

from viplens.plans.sql_fragments import ACCEPTED_CTE, RECORDS_CTE, day_of, event_time, region_join

AS_OF_SQL = "epoch(TIMESTAMPTZ '2026-03-30 00:00:00+00')"

# Purchases as the flagship counts them (raw lines), with dt and region.
COUNTED_PURCHASES_CTE = (
    RECORDS_CTE
    + f""",
p AS (
  SELECT topic, "partition", "offset", "timestamp", fs[9] AS ip, {event_time()} AS event_time
  FROM fr WHERE n = 17 AND fs[16] = 'completeOrder' AND {event_time()} IS NOT NULL
),
counted AS (
  SELECT p.*, {day_of("p.event_time")} AS dt, coalesce(r.region, '未知') AS region
  FROM p {region_join("r", "p.ip")}
)"""
)

DAILY_NEW_VIPS_SQL = (
    "WITH " + COUNTED_PURCHASES_CTE + "\nSELECT dt, region, count(*) AS cnt FROM counted GROUP BY dt, region"
)

SETTLED_DAILY_NEW_VIPS_SQL = (
    "WITH "
    + COUNTED_PURCHASES_CTE
    + f"""
SELECT dt, region, count(*) AS cnt FROM counted GROUP BY dt, region
HAVING {AS_OF_SQL} - epoch(CAST(dt AS TIMESTAMP)) >= 172800"""
)

RECENT_DAILY_NEW_VIPS_SQL = (
    "WITH "
    + COUNTED_PURCHASES_CTE
    + f"""
SELECT dt, region, count(*) AS cnt FROM counted GROUP BY dt, region
HAVING {AS_OF_SQL} - epoch(CAST(dt AS TIMESTAMP)) < 172800"""
)

LATE_PURCHASES_SQL = (
    "WITH "
    + COUNTED_PURCHASES_CTE
    + """
SELECT topic, "partition", "offset", dt, region,
  CAST(floor(epoch("timestamp")) AS BIGINT) - CAST(epoch(CAST(dt AS TIMESTAMP)) AS BIGINT) AS lateness
FROM counted
WHERE floor(epoch("timestamp")) - epoch(CAST(dt AS TIMESTAMP)) >= 172800"""
)

RUNNING_DAILY_COUNTS_SQL = (
    "WITH "
    + COUNTED_PURCHASES_CTE
    + """,
b AS (
  SELECT to_timestamp(CAST(floor(epoch("timestamp") / 5) AS BIGINT) * 5) AS batch_start, dt, region,
    count(*) AS cnt
  FROM counted GROUP BY 1, 2, 3
)
SELECT batch_start, dt, region, cnt,
  sum(cnt) OVER (PARTITION BY dt, region ORDER BY batch_start ROWS UNBOUNDED PRECEDING) AS total
FROM b"""
)

ACCEPTED_REGION_CTE = (
    ACCEPTED_CTE
    + f""",
accr AS (
  SELECT acc.*, coalesce(r.region, '未知') AS region FROM acc {region_join("r", "acc.ip")}
)"""
)

DAILY_REGION_ACTIVITY_SQL = (
    "WITH " + ACCEPTED_REGION_CTE + "\nSELECT dt, region, count(*) AS cnt FROM accr GROUP BY dt, region"
)

_BATCH = 'CAST(floor(epoch("timestamp") / 5) AS BIGINT)'

DAILY_NEW_VIPS_BATCH_DEDUP_SQL = (
    "WITH "
    + ACCEPTED_REGION_CTE
    + f""",
k AS (
  SELECT *, row_number() OVER (PARTITION BY {_BATCH}, uid ORDER BY "partition", "offset") AS rn
  FROM accr WHERE event_key = 'completeOrder'
)
SELECT dt, region, count(*) AS cnt FROM k WHERE rn = 1 GROUP BY dt, region"""
)

DAILY_NEW_VIPS_DAY_DEDUP_SQL = (
    "WITH "
    + ACCEPTED_REGION_CTE
    + """,
k AS (
  SELECT *, row_number() OVER (PARTITION BY dt, uid ORDER BY "partition", "offset") AS rn
  FROM accr WHERE event_key = 'completeOrder'
)
SELECT dt, region, count(*) AS cnt FROM k WHERE rn = 1 GROUP BY dt, region"""
)

FIRST_PURCHASE_PER_BATCH_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + f""",
k AS (
  SELECT to_timestamp({_BATCH} * 5) AS batch_start, uid, "partition", "offset", event_time, dt,
    row_number() OVER (PARTITION BY {_BATCH}, uid ORDER BY "partition", "offset") AS rn
  FROM acc WHERE event_key = 'completeOrder'
)
SELECT batch_start, uid, "partition", "offset", event_time, dt FROM k WHERE rn = 1"""
)

FIRST_PURCHASE_PER_DAY_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + """,
k AS (
  SELECT dt, uid, "partition", "offset", ip, event_time,
    row_number() OVER (PARTITION BY dt, uid ORDER BY "partition", "offset") AS rn
  FROM acc WHERE event_key = 'completeOrder'
)
SELECT dt, uid, "partition", "offset", ip, event_time FROM k WHERE rn = 1"""
)

UPSERT_DAILY_COUNTS_SQL = (
    "WITH "
    + COUNTED_PURCHASES_CTE
    + """,
nw AS (
  SELECT region AS province, count(*) AS cnt, strftime(dt, '%Y-%m-%d') AS dt FROM counted GROUP BY region, dt
)
SELECT province, cnt, dt FROM vip_increment_analysis v
WHERE NOT EXISTS (SELECT 1 FROM nw WHERE nw.province = v.province AND nw.dt = v.dt)
UNION ALL SELECT province, cnt, dt FROM nw"""
)

CATCH_UP_DAILY_NEW_VIPS_SQL = (
    "WITH "
    + COUNTED_PURCHASES_CTE
    + """,
unread AS (
  SELECT region, dt FROM counted c
  LEFT JOIN (SELECT DISTINCT part_id, "offset" AS start FROM topic_offset WHERE topic = 'user_action_log') s
    ON s.part_id = c."partition"
  WHERE c."offset" >= coalesce(start, 0)
)
SELECT province, dt, CAST(sum(cnt) AS BIGINT) AS cnt FROM (
  SELECT province, dt, cnt FROM vip_increment_analysis
  UNION ALL SELECT region, strftime(dt, '%Y-%m-%d'), 1 FROM unread
) GROUP BY province, dt"""
)

# Purchases that arrived before their day closed, two days after it began, for the days that have closed.
CLOSED_DAILY_TOTALS_SQL = (
    "WITH "
    + COUNTED_PURCHASES_CTE
    + """,
closing AS (SELECT *, epoch(CAST(dt AS TIMESTAMP)) + 172800 AS closes FROM counted)
SELECT dt, region, count(*) AS cnt FROM closing
WHERE floor(epoch("timestamp")) < closes
  AND closes <= (SELECT max(floor(epoch("timestamp"))) FROM action_log WHERE topic = 'user_action_log')
GROUP BY dt, region"""
)
