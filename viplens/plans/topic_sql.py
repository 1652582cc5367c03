"""Reference SQL (DuckDB) for the topic-level reports."""

SCAN_TOPIC_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM action_log WHERE topic = 'user_action_log'"""

RESUME_FROM_PROGRESS_SQL = """
SELECT DISTINCT a."partition", a."offset", a."timestamp", a.key, a.value FROM action_log a
LEFT JOIN (SELECT DISTINCT part_id, "offset" FROM topic_offset WHERE topic = 'user_action_log') s
  ON s.part_id = a."partition"
WHERE a.topic = 'user_action_log' AND a."offset" >= coalesce(s."offset", 0)"""

PARTITION_PROGRESS_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM action_log GROUP BY topic, "partition\""""

MISSING_OFFSET_RANGES_SQL = """
WITH held AS (SELECT DISTINCT topic, "partition", "offset" FROM action_log),
stored AS (SELECT topic, part_id AS "partition", min("offset") AS "offset" FROM topic_offset GROUP BY ALL),
steps AS (
  SELECT topic, "partition", h."offset" AS until_offset,
    coalesce(lag(h."offset") OVER (PARTITION BY topic, "partition" ORDER BY h."offset") + 1, s."offset") AS from_offset
  FROM held h LEFT JOIN stored s USING (topic, "partition")
)
SELECT topic, "partition", from_offset, until_offset, until_offset - from_offset AS missing
FROM steps WHERE from_offset < until_offset
"""

CONSUMER_LAG_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM action_log WHERE topic = 'user_action_log'),
s AS (SELECT DISTINCT part_id, "offset" AS stored_offset FROM topic_offset WHERE topic = 'user_action_log')
SELECT p.topic, p."partition", any_value(s.stored_offset) AS stored_offset, max(p."offset") + 1 AS end_offset,
  count(*) FILTER (WHERE s.stored_offset IS NULL OR p."offset" >= s.stored_offset) AS lag
FROM p LEFT JOIN s ON s.part_id = p."partition" GROUP BY p.topic, p."partition\""""

DEDUPE_REDELIVERED_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM action_log"""

REPEATED_PAYLOADS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM action_log
           WHERE topic = 'user_action_log' AND value IS NOT NULL)
SELECT value, count(*) AS copies, min("timestamp") AS first_arrival FROM r GROUP BY value HAVING count(*) >= 2"""
