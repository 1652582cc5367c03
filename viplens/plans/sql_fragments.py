"""Reference SQL (DuckDB dialect) for the record sets, used to test the jobs.

The tables are registered as views under their own names. These fragments
restate each rule in plain SQL so the tests can compare a job with an
independent computation over the same Parquet files.
"""

# One row per position of the user-action topic, with its payload fields
# (1-based list `fs`, null for a null payload) and field count `n`.
RECORDS_CTE = """
recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
  FROM action_log WHERE topic = 'user_action_log'
),
fl AS (
  SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS fs FROM recs
),
fr AS (
  SELECT *, coalesce(len(fs), -1) AS n FROM fl
)"""


def strict_int(expr: str, sql_type: str = "INTEGER") -> str:
    """Strict integer parse: optional sign plus ASCII digits within the type's range."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({expr} AS {sql_type}) END)"
    )


def event_time(expr: str = "fs[17]") -> str:
    v = strict_int(expr, "BIGINT")
    return f"(CASE WHEN {v} BETWEEN 0 AND 253402214399 THEN {v} END)"


def day_of(seconds: str, tz: str = "UTC") -> str:
    return f"CAST(timezone('{tz}', to_timestamp({seconds})) AS DATE)"


def ip_number(expr: str) -> str:
    pat = r"'([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})'"
    parts = [f"CAST(regexp_extract({expr}, {pat}, {i}) AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{p} <= 255" for p in parts)
    num = f"{parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]}"
    return f"(CASE WHEN regexp_full_match({expr}, {pat}) AND {ok} THEN {num} END)"


def region_join(alias: str, ip_expr: str) -> str:
    """LEFT JOIN clause attaching ip_ranges row `alias` to an address expression."""
    return f"LEFT JOIN ip_ranges {alias} ON {ip_number(ip_expr)} BETWEEN {alias}.ip_start AND {alias}.ip_end"


def _mask(expr: str) -> str:
    return (
        f"(CASE WHEN length({expr}) = 0 THEN '' WHEN length({expr}) >= 7 "
        f"THEN substr({expr}, 1, 3) || 'xxxx' || substr({expr}, 8) END)"
    )


def mask_phone_sql(expr: str) -> str:
    return _mask(expr)


def reason_sql() -> str:
    nums = [strict_int(f"fs[{i}]", "INTEGER") for i in (4, 5, 11, 12)]
    nums += [strict_int(f"fs[{i}]", "BIGINT") for i in (13, 14)]
    bad_number = " OR ".join(f"{v} IS NULL" for v in nums)
    return (
        "CASE WHEN value IS NULL OR n <> 17 THEN 'field_count' "
        "WHEN length(fs[10]) BETWEEN 1 AND 6 THEN 'bad_phone' "
        f"WHEN {bad_number} THEN 'bad_number' "
        f"WHEN {event_time()} IS NULL THEN 'bad_event_time' END"
    )


# Accepted records: typed and cleansed, one per position (columns as the
# cleansing job names them), plus the arrival timestamp.
ACCEPTED_CTE = (
    RECORDS_CTE
    + """,
rs AS (SELECT *, """
    + reason_sql()
    + """ AS reason FROM fr),
acc AS (
  SELECT topic, "partition", "offset", "timestamp",
    fs[1] AS uid, replace(fs[2], chr(10), '') AS user_name, fs[3] AS gender,
    """
    + strict_int("fs[4]")
    + """ AS level, """
    + strict_int("fs[5]")
    + """ AS is_vip,
    fs[6] AS os, fs[7] AS channel, fs[8] AS net_config, fs[9] AS ip,
    """
    + _mask("fs[10]")
    + """ AS phone,
    """
    + strict_int("fs[11]")
    + """ AS video_id, """
    + strict_int("fs[12]")
    + """ AS video_length,
    """
    + strict_int("fs[13]", "BIGINT")
    + """ AS start_video_time, """
    + strict_int("fs[14]", "BIGINT")
    + """ AS end_video_time,
    fs[15] AS version, fs[16] AS event_key, """
    + event_time()
    + """ AS event_time,
    """
    + day_of(event_time())
    + """ AS dt
  FROM rs WHERE reason IS NULL
)"""
)
