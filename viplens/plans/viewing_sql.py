"""Reference SQL for the viewing reports."""

from viplens.plans.sql_fragments import ACCEPTED_CTE, day_of, region_join

PEAK_CONCURRENT_VIEWINGS_SQL = f"""WITH {ACCEPTED_CTE},
viewings AS (
  SELECT DISTINCT uid, ip, video_id, start_video_time AS s, end_video_time AS e FROM acc
  WHERE event_key = 'endVideo' AND 0 < start_video_time AND start_video_time < end_video_time
    AND end_video_time <= 253402214399999
),
placed AS (SELECT v.*, coalesce(r.region, '未知') AS region FROM viewings v {region_join("r", "v.ip")}),
instants AS (
  SELECT a.region, a.s, count(*) AS playing
  FROM (SELECT DISTINCT region, s FROM placed) a JOIN placed b ON a.region = b.region AND b.s <= a.s AND a.s < b.e
  GROUP BY ALL
)
SELECT {day_of("s // 1000")} AS dt, region, max(playing) AS peak, epoch_ms(arg_min(s, (-playing, s))) AS peak_at
FROM instants GROUP BY ALL"""
