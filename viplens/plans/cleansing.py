"""Cleansing, lookup and data-quality reports over the landed log.

Per-value reports (phones, names, days, addresses) aggregate distinct field
values of well-formed lines, so a value repeated a million times is one
group combined map-side. Per-record reports keep one row per position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viplens.functions import fields as fx
from viplens.functions.ip import ipv4_to_number as ip_number
from viplens.functions.time import arrival_seconds, epoch_day, valid_event_time
from viplens.operators import cleanse, geo
from viplens.operators.members import with_member_flag
from viplens.plans.common import accepted_records, ip_ranges, log_table, regional, vip_users
from viplens.schemas import ORDER_PAGE, POSITION, PURCHASE, UNKNOWN_REGION
from viplens.sources.log import action_records, one_per_position
from viplens.sources.tables import read_table


def _split_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = action_records(log_table(spark, tables_dir)).select(*POSITION, "timestamp", "value")
    return cleanse.split_payload(records)


def _well_formed_field(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    split = _split_records(spark, tables_dir)
    return split.where(cleanse.well_formed(F.col("_n"))).select(
        fx.field(F.col("_fields"), name).alias(name)
    ).distinct()


def cleanse_events(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Accepted records, typed and cleansed, one per position."""
    return accepted_records(spark, tables_dir, tz, columns=cleanse.RECORD_COLUMNS)


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: position and first failing reason of each rejected record."""
    split = _split_records(spark, tables_dir)
    reason = cleanse.reject_reason(F.col("_fields"), F.col("_n"))
    return one_per_position(
        split.select(*POSITION, reason.alias("reason")).where(F.col("reason").isNotNull())
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per UTC arrival day and reason."""
    split = _split_records(spark, tables_dir)
    reason = cleanse.reject_reason(F.col("_fields"), F.col("_n"))
    rejected = one_per_position(
        split.select(*POSITION, "timestamp", reason.alias("reason")).where(
            F.col("reason").isNotNull()
        )
    )
    day = epoch_day(arrival_seconds(F.col("timestamp")), "UTC")
    return rejected.groupBy(day.alias("day"), "reason").agg(F.count(F.lit(1)).alias("cnt"))


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with exactly 17 fields, payload as stored."""
    split = _split_records(spark, tables_dir)
    return one_per_position(
        split.where(cleanse.well_formed(F.col("_n"))).select(*POSITION, "value")
    )


def completed_orders_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw purchase lines: 17 fields and event key exactly 'completeOrder'."""
    split = _split_records(spark, tables_dir)
    kept = split.where(
        cleanse.well_formed(F.col("_n"))
        & (fx.field(F.col("_fields"), "event_key") == F.lit(PURCHASE))
    )
    return one_per_position(kept.select(*POSITION, "value"))


def completed_orders(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Cleansed purchase records."""
    return accepted_records(
        spark,
        tables_dir,
        tz,
        columns=["uid", "ip", "phone", "event_time", "dt"],
        event_keys=[PURCHASE],
    )


def order_page_visits(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Cleansed order-page visits with event time and arrival time."""
    visits = accepted_records(
        spark,
        tables_dir,
        tz,
        columns=["uid", "event_time", "timestamp"],
        event_keys=[ORDER_PAGE],
    )
    return visits.withColumnRenamed("timestamp", "arrival")


def mask_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone of a well-formed line with its masked form (null when unmaskable)."""
    phones = _well_formed_field(spark, tables_dir, "phone")
    return phones.select("phone", fx.mask_phone(F.col("phone")).alias("masked"))


def repair_user_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user name of a well-formed line with line feeds removed."""
    names = _well_formed_field(spark, tables_dir, "user_name")
    return names.select("user_name", fx.repair_user_name(F.col("user_name")).alias("repaired"))


def event_day(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Every valid event time of a well-formed line with its day in zone `tz`."""
    split = _split_records(spark, tables_dir)
    times = split.where(cleanse.well_formed(F.col("_n"))).select(
        valid_event_time(fx.field(F.col("_fields"), "event_time")).alias("event_time")
    )
    times = times.where(F.col("event_time").isNotNull()).distinct()
    return times.select("event_time", epoch_day(F.col("event_time"), tz).alias("dt"))


def ipv4_to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address text of a well-formed line with its 32-bit number (null if malformed)."""
    ips = _well_formed_field(spark, tables_dir, "ip")
    return ips.select("ip", ip_number(F.col("ip")).alias("ip_number"))


def ip_region_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address text of a well-formed line with its region, '未知' when none."""
    ips = _well_formed_field(spark, tables_dir, "ip")
    return geo.with_region(ips, ip_ranges(spark, tables_dir), default=UNKNOWN_REGION)


def enrich_region(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Accepted records with their region, null when the address maps to no range."""
    records = accepted_records(spark, tables_dir, tz, columns=["uid", "ip", "dt"])
    return regional(spark, tables_dir, records, default=None)


def cleanse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records re-serialised as cleansed tab-separated lines."""
    split = _split_records(spark, tables_dir)
    ok = cleanse.reject_reason(F.col("_fields"), F.col("_n")).isNull()
    return one_per_position(
        split.where(ok).select(*POSITION, cleanse.cleansed_line(split).alias("line"))
    )


def write_log_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write cleansed lines to a text folder, one line per record."""
    lines.select("line").write.mode(mode).text(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by `write_log_lines`; only a line feed ends one, as names may hold a carriage return."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def geo_coverage(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per event day: accepted records, and how many resolve, miss or are malformed."""
    records = accepted_records(spark, tables_dir, tz, columns=["ip", "dt"])
    located = regional(spark, tables_dir, records, default=None).withColumn(
        "_num", ip_number(F.col("ip"))
    )
    return located.groupBy("dt").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("region").isNotNull(), 1)).alias("matched"),
        F.count(F.when(F.col("_num").isNotNull() & F.col("region").isNull(), 1)).alias("unmatched"),
        F.count(F.when(F.col("_num").isNull(), 1)).alias("malformed"),
    )


def validate_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversed, out-of-range and overlapping address ranges (empty when clean)."""
    return geo.validate_ranges(read_table(spark, tables_dir, "ip_ranges"))


def member_uid_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member uids that are empty, padded with blanks, or repeated."""
    counts = vip_users(spark, tables_dir).groupBy("uid").agg(F.count(F.lit(1)).alias("rows"))
    problem = (
        F.when(F.col("uid") == "", F.lit("empty"))
        .when(F.col("uid") != F.trim(F.col("uid")), F.lit("padded"))
        .when(F.col("rows") > 1, F.lit("repeated"))
    )
    return counts.select("uid", "rows", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def member_flag_mismatch(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Users whose payload VIP flag disagrees with the member table.

    Records are counted per uid first (a hot uid combines map-side), then
    the per-uid rows meet the member table.
    """
    records = accepted_records(spark, tables_dir, tz, columns=["uid", "is_vip"])
    per_uid = records.groupBy("uid").agg(
        F.count(F.when(F.col("is_vip") == 1, 1)).alias("flagged"),
        F.count(F.when(F.col("is_vip") != 1, 1)).alias("unflagged"),
    )
    flagged = with_member_flag(per_uid, vip_users(spark, tables_dir))
    disagree = (~F.col("member") & (F.col("flagged") > 0)) | (
        F.col("member") & (F.col("unflagged") > 0)
    )
    return flagged.where(disagree).select("uid", "member", "flagged", "unflagged")
