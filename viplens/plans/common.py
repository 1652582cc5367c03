"""Record sets shared by the jobs: raw purchase lines and accepted records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viplens.functions.fields import field
from viplens.functions.time import epoch_day, valid_event_time
from viplens.operators.cleanse import parse_records, accepted, split_payload, well_formed
from viplens.operators.geo import with_region
from viplens.schemas import PURCHASE, POSITION
from viplens.sources.log import action_records, one_per_position
from viplens.sources.tables import read_table


def log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "action_log")


def ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_ranges")


def vip_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vip_user")


def raw_purchase_rows(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Purchases as the flagship job counts them, straight from raw lines.

    Kept: exactly 17 fields, field 15 exactly 'completeOrder' and a valid
    event time; nothing else is checked, so a bad phone or level still
    counts. Columns: topic, partition, offset, timestamp, ip, event_time, dt.
    Rows are not deduplicated by position (streams do that upstream).
    """
    split = split_payload(records.select(*POSITION, "timestamp", "value"))
    fields = F.col("_fields")
    event_time = valid_event_time(field(fields, "event_time"))
    kept = split.where(
        well_formed(F.col("_n"))
        & (field(fields, "event_key") == F.lit(PURCHASE))
        & event_time.isNotNull()
    ).select(
        *POSITION,
        "timestamp",
        field(fields, "ip").alias("ip"),
        event_time.alias("event_time"),
    )
    return kept.withColumn("dt", epoch_day(F.col("event_time"), tz))


def raw_purchases(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """Flagship purchases of the action topic, one row per position."""
    return one_per_position(raw_purchase_rows(action_records(log), tz))


def accepted_rows(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", event_keys=None, carry=("timestamp",)
) -> DataFrame:
    """Accepted, cleansed records as landed; a record landed twice has two rows.

    For jobs whose result repeats do not change. `event_keys` and `carry` are
    those of `parse_records`.
    """
    return accepted(parse_records(action_records(log_table(spark, tables_dir)), tz, carry, event_keys))


def accepted_records(
    spark: SparkSession,
    tables_dir: str,
    tz: str = "UTC",
    columns=None,
    event_keys=None,
) -> DataFrame:
    """Accepted, cleansed records, one per position, projected to `columns`.

    `event_keys` keeps only these kinds of events. Filtering and projection
    happen before the position deduplication so its shuffle carries only what
    the job needs.
    """
    parsed = accepted_rows(spark, tables_dir, tz, event_keys)
    if columns is not None:
        parsed = parsed.select(*dict.fromkeys(POSITION + list(columns)))
    return one_per_position(parsed)


def regional(spark: SparkSession, tables_dir: str, frame: DataFrame, default="未知") -> DataFrame:
    """Attach `region` from the tables folder's IP ranges."""
    return with_region(frame, ip_ranges(spark, tables_dir), default=default)
