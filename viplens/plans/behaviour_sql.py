"""Reference SQL for the behaviour reports."""

from viplens.plans.sql_fragments import ACCEPTED_CTE

USER_SESSIONS_SQL = f"""WITH {ACCEPTED_CTE},
gaps AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) AS since
  FROM acc WHERE uid <> ''
),
numbered AS (
  SELECT *, sum(CASE WHEN since <= 1800 THEN 0 ELSE 1 END)
    OVER (PARTITION BY uid ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT uid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS records,
  count(*) FILTER (event_key = 'enterOrderPage') AS order_page_visits,
  count(*) FILTER (event_key = 'completeOrder') AS purchases
FROM numbered GROUP BY uid, session"""

VIDEO_PURCHASE_ATTRIBUTION_SQL = f"""WITH {ACCEPTED_CTE},
credited AS (
  SELECT p."partition", p."offset", p.uid,
    arg_max(s.video_id, (s.event_time, s."partition", s."offset")) AS video_id
  FROM acc p JOIN acc s ON s.uid = p.uid AND s.event_time <= p.event_time
  WHERE p.uid <> '' AND p.event_key = 'completeOrder' AND s.event_key = 'startVideo'
  GROUP BY ALL
)
SELECT video_id, count(*) AS purchases, count(DISTINCT uid) AS buyers FROM credited GROUP BY video_id"""

WEEKLY_USER_RETENTION_SQL = f"""WITH {ACCEPTED_CTE},
firsts AS (SELECT uid, date_trunc('week', min(dt)) AS cohort_week FROM acc WHERE uid <> '' GROUP BY uid),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, date_trunc('week', dt)) // 7 AS INTEGER) AS weeks_later,
  count(DISTINCT uid) AS users, any_value(cohort_users) AS cohort_users,
  count(DISTINCT uid) / any_value(cohort_users) AS retention
FROM acc JOIN firsts USING (uid) JOIN sizes USING (cohort_week) GROUP BY ALL"""
