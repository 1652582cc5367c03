"""Reference SQL for the membership reports, as of the end of 2026-03-29 (UTC)."""

from viplens.plans.sql_fragments import ACCEPTED_CTE

DAILY_MEMBER_BALANCE_SQL = """WITH
periods AS (SELECT uid, timezone('UTC', started_at) AS a, timezone('UTC', ended_at) AS z FROM vip_membership WHERE uid <> ''),
days AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', min(a)), TIMESTAMP '2026-03-29', INTERVAL 1 DAY)) AS DATE) AS dt
  FROM periods
),
held AS (
  SELECT DISTINCT dt, uid FROM days JOIN periods ON a < dt + INTERVAL 1 DAY AND (z IS NULL OR z >= dt + INTERVAL 1 DAY)
),
changes AS (
  SELECT coalesce(n.dt, CAST(o.dt + INTERVAL 1 DAY AS DATE)) AS dt, n.uid AS now, o.uid AS before
  FROM held n FULL JOIN held o ON n.uid = o.uid AND n.dt = o.dt + INTERVAL 1 DAY
)
SELECT dt, count(now) AS members, count(*) FILTER (before IS NULL AND now IS NOT NULL) AS joined,
  count(*) FILTER (now IS NULL AND before IS NOT NULL) AS lapsed
FROM days LEFT JOIN changes USING (dt) GROUP BY dt"""

MEMBER_CHURN_SIGNALS_SQL = f"""WITH {ACCEPTED_CTE},
weekly AS (SELECT uid, CAST(date_trunc('week', dt) AS DATE) AS w, count(*) AS n FROM acc WHERE uid <> '' GROUP BY ALL),
compared AS (
  SELECT p.uid, CAST(p.w + INTERVAL 7 DAY AS DATE) AS week_start, coalesce(c.n, 0) AS records, p.n AS previous_records
  FROM weekly p LEFT JOIN weekly c ON c.uid = p.uid AND c.w = p.w + INTERVAL 7 DAY
)
SELECT week_start, uid, records, previous_records,
  (SELECT min(opened_at) FROM vip_user v WHERE v.uid = compared.uid) AS opened_at
FROM compared
WHERE records < previous_records AND week_start + INTERVAL 7 DAY <= TIMESTAMP '2026-03-30'
  AND EXISTS (
    SELECT 1 FROM vip_membership m WHERE m.uid = compared.uid AND timezone('UTC', m.started_at) <= week_start
      AND (m.ended_at IS NULL OR timezone('UTC', m.ended_at) > week_start)
  )"""
