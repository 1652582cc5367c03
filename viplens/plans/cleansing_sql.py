"""Reference SQL (DuckDB) for the cleansing and data-quality reports."""

from viplens.plans.sql_fragments import (
    ACCEPTED_CTE,
    RECORDS_CTE,
    day_of,
    event_time,
    ip_number,
    mask_phone_sql,
    reason_sql,
    region_join,
)

CLEANSE_EVENTS_SQL = (
    "WITH "
    + ACCEPTED_CTE
    + """
SELECT topic, "partition", "offset", uid, user_name, gender, level, is_vip, os, channel, net_config,
  ip, phone, video_id, video_length, start_video_time, end_video_time, version, event_key,
  event_time, to_timestamp(event_time) AS event_ts, dt
FROM acc"""
)

REJECTED_EVENTS_SQL = (
    "WITH " + RECORDS_CTE + f"""
SELECT topic, "partition", "offset", reason FROM (SELECT *, {reason_sql()} AS reason FROM fr)
WHERE reason IS NOT NULL"""
)

REJECT_SUMMARY_SQL = (
    "WITH " + RECORDS_CTE + f""",
rj AS (SELECT *, {reason_sql()} AS reason FROM fr)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, reason, count(*) AS cnt
FROM rj WHERE reason IS NOT NULL GROUP BY 1, 2"""
)

VALID_EVENTS_SQL = "WITH " + RECORDS_CTE + """
SELECT topic, "partition", "offset", value FROM fr WHERE n = 17"""

COMPLETED_ORDERS_RAW_SQL = "WITH " + RECORDS_CTE + """
SELECT topic, "partition", "offset", value FROM fr WHERE n = 17 AND fs[16] = 'completeOrder'"""

COMPLETED_ORDERS_SQL = "WITH " + ACCEPTED_CTE + """
SELECT topic, "partition", "offset", uid, ip, phone, event_time, dt FROM acc
WHERE event_key = 'completeOrder'"""

ORDER_PAGE_VISITS_SQL = "WITH " + ACCEPTED_CTE + """
SELECT topic, "partition", "offset", uid, event_time, "timestamp" AS arrival FROM acc
WHERE event_key = 'enterOrderPage'"""

MASK_PHONE_SQL = "WITH " + RECORDS_CTE + f"""
SELECT DISTINCT fs[10] AS phone, {mask_phone_sql('fs[10]')} AS masked FROM fr WHERE n = 17"""

REPAIR_USER_NAME_SQL = "WITH " + RECORDS_CTE + """
SELECT DISTINCT fs[2] AS user_name, replace(fs[2], chr(10), '') AS repaired FROM fr WHERE n = 17"""

EVENT_DAY_SQL = "WITH " + RECORDS_CTE + f"""
SELECT DISTINCT {event_time()} AS event_time, {day_of(event_time())} AS dt
FROM fr WHERE n = 17 AND {event_time()} IS NOT NULL"""

IPV4_TO_NUMBER_SQL = "WITH " + RECORDS_CTE + f"""
SELECT DISTINCT fs[9] AS ip, {ip_number('fs[9]')} AS ip_number FROM fr WHERE n = 17"""

IP_REGION_LOOKUP_SQL = "WITH " + RECORDS_CTE + f""",
ips AS (SELECT DISTINCT fs[9] AS ip FROM fr WHERE n = 17)
SELECT ips.ip, coalesce(r.region, '未知') AS region FROM ips {region_join('r', 'ips.ip')}"""

ENRICH_REGION_SQL = "WITH " + ACCEPTED_CTE + f"""
SELECT topic, "partition", "offset", uid, acc.ip, dt, r.region FROM acc {region_join('r', 'acc.ip')}"""

CLEANSE_LOG_LINES_SQL = "WITH " + RECORDS_CTE + f""",
rs AS (SELECT *, {reason_sql()} AS reason FROM fr)
SELECT topic, "partition", "offset",
  fs[1] || chr(9) || replace(fs[2], chr(10), '') || chr(9) || array_to_string(fs[3:9], chr(9)) || chr(9)
  || {mask_phone_sql('fs[10]')} || chr(9) || array_to_string(fs[11:17], chr(9)) AS line
FROM rs WHERE reason IS NULL"""

GEO_COVERAGE_SQL = "WITH " + ACCEPTED_CTE + f""",
g AS (SELECT acc.dt, {ip_number('acc.ip')} AS num, r.region FROM acc {region_join('r', 'acc.ip')})
SELECT dt, count(*) AS records, count(region) AS matched,
  count(*) FILTER (WHERE num IS NOT NULL AND region IS NULL) AS unmatched,
  count(*) FILTER (WHERE num IS NULL) AS malformed
FROM g GROUP BY dt"""

VALIDATE_IP_RANGES_SQL = """
SELECT 'reversed' AS problem, ip_start, CAST(NULL AS BIGINT) AS other_start FROM ip_ranges WHERE ip_start > ip_end
UNION ALL
SELECT 'out_of_range', ip_start, CAST(NULL AS BIGINT) FROM ip_ranges
WHERE ip_start < 0 OR ip_start > 4294967295 OR ip_end < 0 OR ip_end > 4294967295
UNION ALL
SELECT DISTINCT 'overlap', a.ip_start, b.ip_start FROM ip_ranges a JOIN ip_ranges b
ON a.ip_start < b.ip_start AND a.ip_end >= b.ip_start AND b.ip_start <= b.ip_end
AND a.ip_start >= 0 AND b.ip_end <= 4294967295 AND a.ip_start <= a.ip_end"""

MEMBER_UID_ANOMALIES_SQL = """
SELECT uid, count(*) AS rows,
  CASE WHEN uid = '' THEN 'empty' WHEN uid <> trim(uid) THEN 'padded' ELSE 'repeated' END AS problem
FROM vip_user GROUP BY uid HAVING count(*) > 1 OR uid = '' OR uid <> trim(uid)"""

MEMBER_FLAG_MISMATCH_SQL = "WITH " + ACCEPTED_CTE + """,
u AS (
  SELECT uid, count(*) FILTER (WHERE is_vip = 1) AS flagged, count(*) FILTER (WHERE is_vip <> 1) AS unflagged
  FROM acc GROUP BY uid
),
m AS (SELECT u.*, EXISTS (SELECT 1 FROM vip_user v WHERE v.uid = u.uid) AS member FROM u)
SELECT uid, member, flagged, unflagged FROM m
WHERE (NOT member AND flagged > 0) OR (member AND unflagged > 0)"""
