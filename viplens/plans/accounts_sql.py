"""Reference SQL for the account reports."""

from viplens.plans.sql_fragments import ACCEPTED_CTE, ip_number, region_join

USER_PROFILES_SQL = f"""WITH {ACCEPTED_CTE},
placed AS (
  SELECT acc.*, coalesce(r.region, '未知') AS region FROM acc {region_join("r", "acc.ip")} WHERE uid <> ''
),
home AS (
  SELECT uid, region FROM placed GROUP BY uid, region
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY region = '未知', count(*) DESC, region) = 1
)
SELECT uid,
  coalesce(arg_max(user_name, (event_time, "partition", "offset")) FILTER (user_name <> ''), '') AS user_name,
  coalesce(arg_max(phone, (event_time, "partition", "offset")) FILTER (phone <> ''), '') AS phone,
  any_value(home.region) AS region, uid IN (SELECT uid FROM vip_user) AS member,
  to_timestamp(min(event_time)) AS first_seen, to_timestamp(max(event_time)) AS last_seen,
  count(DISTINCT dt) AS active_days,
  count(*) FILTER (event_key = 'enterOrderPage') AS order_page_visits,
  count(*) FILTER (event_key = 'completeOrder') AS purchases
FROM placed JOIN home USING (uid) GROUP BY uid"""

SHARED_MEMBERSHIPS_SQL = f"""WITH {ACCEPTED_CTE},
uses AS (
  SELECT DISTINCT uid, event_time, rtrim(r.region, ' ') AS region FROM acc {region_join("r", "acc.ip")}
  WHERE uid <> '' AND uid IN (SELECT uid FROM vip_user) AND rtrim(r.region, ' ') <> '未知'
),
conflicts AS (
  SELECT DISTINCT a.uid, a.event_time FROM uses a JOIN uses b
    ON a.uid = b.uid AND a.region <> b.region AND b.event_time BETWEEN a.event_time - 600 AND a.event_time
)
SELECT uid, count(*) AS conflicts, to_timestamp(min(event_time)) AS first_conflict,
  to_timestamp(max(event_time)) AS last_conflict
FROM conflicts GROUP BY uid"""

LINKED_BUYERS_SQL = f"""WITH RECURSIVE {ACCEPTED_CTE},
buyers AS (SELECT uid FROM acc WHERE uid <> '' AND event_key = 'completeOrder'),
traits AS (
  SELECT fs[1] AS uid, 'ip' || {ip_number("fs[9]")} AS trait FROM rs WHERE reason IS NULL
  UNION SELECT fs[1], 'phone' || fs[10] FROM rs WHERE reason IS NULL AND fs[10] <> ''
),
links AS (
  SELECT DISTINCT a.uid AS a, b.uid AS b FROM traits a JOIN traits b USING (trait)
  WHERE a.uid IN (FROM buyers) AND b.uid IN (FROM buyers)
),
reached AS (
  SELECT a AS uid, b AS other FROM links
  UNION SELECT r.uid, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT uid, min(other) AS group_uid, count(*) AS group_size FROM reached GROUP BY uid HAVING count(*) > 1"""
