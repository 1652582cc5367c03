"""Daily new-member and activity counts per event day and region.

The flagship report counts membership purchases per (day, region) straight
from raw lines. Variants count on cleansed records with one purchase per
user per micro-batch or per day, count all activity, keep only settled or
recent days, show the per-batch running history, and merge totals into the
stored daily counts table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viplens.functions.time import arrival_seconds, as_of_seconds, day_start_seconds, floor_to_seconds
from viplens.operators.picks import first_by_position
from viplens.plans.common import accepted_records, log_table, raw_purchases, regional
from viplens.plans.stored import DailyStore, add_daily_counts
from viplens.plans.topic import merge_positions, next_positions
from viplens.schemas import PURCHASE
from viplens.sources.log import from_stored_positions

# Age at which a day counts as settled: 48 hours, in seconds.
SETTLED_AGE_S = 172800
# Micro-batch interval of the live jobs, in seconds.
BATCH_INTERVAL_S = 5


def count_by_day_region(frame: DataFrame) -> DataFrame:
    return frame.groupBy("dt", "region").agg(F.count(F.lit(1)).alias("cnt"))


def counted_purchases(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Raw purchase records with dt and region, as the flagship counts them."""
    return regional(spark, tables_dir, raw_purchases(log_table(spark, tables_dir), tz))


def daily_new_vips(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Membership purchases per event day and region (dt, region, cnt)."""
    return count_by_day_region(counted_purchases(spark, tables_dir, tz))


def _day_age(tz: str, as_of):
    return as_of_seconds(as_of) - day_start_seconds(F.col("dt"), tz)


def _kept_days(spark, tables_dir, tz, condition, store) -> DataFrame:
    counts = daily_new_vips(spark, tables_dir, tz).where(condition)
    DailyStore(spark, tables_dir, store).upsert_counts(counts)
    return counts


def settled_daily_new_vips(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", as_of=None, store: str = None
) -> DataFrame:
    """Daily counts whose day began at least 48 hours before `as_of` (default: now).

    They are also merged into the stored totals in `store`, by default a new
    folder under the session's checkpoints.
    """
    return _kept_days(spark, tables_dir, tz, _day_age(tz, as_of) >= SETTLED_AGE_S, store)


def recent_daily_new_vips(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", as_of=None, store: str = None
) -> DataFrame:
    """Daily counts of the last two days before `as_of`, future days included.

    They are also merged into the stored totals in `store`, by default a new
    folder under the session's checkpoints.
    """
    return _kept_days(spark, tables_dir, tz, _day_age(tz, as_of) < SETTLED_AGE_S, store)


def late_purchases(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Counted purchases that arrived 48 hours or more after their day began."""
    counted = counted_purchases(spark, tables_dir, tz)
    lateness = arrival_seconds(F.col("timestamp")) - day_start_seconds(F.col("dt"), tz)
    return counted.select(
        "topic", "partition", "offset", "dt", "region", lateness.alias("lateness")
    ).where(F.col("lateness") >= SETTLED_AGE_S)


def running_daily_counts(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per 5-second arrival batch: the batch's count and the running total per (dt, region).

    The running sum is a window per (dt, region) ordered by batch over
    pre-aggregated batch counts, so it sorts one row per batch and key,
    never the raw records.
    """
    counted = counted_purchases(spark, tables_dir, tz).withColumn(
        "batch_start", floor_to_seconds(F.col("timestamp"), BATCH_INTERVAL_S)
    )
    per_batch = counted.groupBy("batch_start", "dt", "region").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    w = Window.partitionBy("dt", "region").orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_batch.withColumn("total", F.sum("cnt").over(w))


def completed_order_records(spark: SparkSession, tables_dir: str, tz: str = "UTC", columns=None):
    cols = columns or ["timestamp", "uid", "ip", "phone", "event_time", "dt"]
    return accepted_records(spark, tables_dir, tz, columns=cols, event_keys=[PURCHASE])


def first_purchase_per_batch(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """One purchase per (5-second arrival batch, uid): the lowest (partition, offset)."""
    orders = completed_order_records(spark, tables_dir, tz).withColumn(
        "batch_start", floor_to_seconds(F.col("timestamp"), BATCH_INTERVAL_S)
    )
    return first_by_position(
        orders, ["batch_start", "uid"], ["partition", "offset", "event_time", "dt"]
    )


def first_purchase_per_day(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """One purchase per (event day, uid): the lowest (partition, offset)."""
    orders = completed_order_records(spark, tables_dir, tz)
    return first_by_position(orders, ["dt", "uid"], ["partition", "offset", "ip", "event_time"])


def daily_new_vips_batch_dedup(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Cleansed purchases, one per user per 5-second batch, counted per (dt, region)."""
    orders = completed_order_records(spark, tables_dir, tz).withColumn(
        "batch_start", floor_to_seconds(F.col("timestamp"), BATCH_INTERVAL_S)
    )
    kept = first_by_position(orders, ["batch_start", "uid"], ["partition", "offset", "ip", "dt"])
    return count_by_day_region(regional(spark, tables_dir, kept))


def daily_new_vips_day_dedup(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Cleansed purchases, one per user per event day, counted per (dt, region)."""
    kept = first_by_position(
        completed_order_records(spark, tables_dir, tz), ["dt", "uid"], ["partition", "offset", "ip"]
    )
    return count_by_day_region(regional(spark, tables_dir, kept))


def daily_region_activity(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """All accepted records per (dt, region), any event key."""
    records = accepted_records(spark, tables_dir, tz, columns=["ip", "dt"])
    return count_by_day_region(regional(spark, tables_dir, records))


def upsert_daily_counts(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", store: str = None
) -> DataFrame:
    """The stored daily counts with the flagship's new totals merged in, after writing them to `store`."""
    stored = DailyStore(spark, tables_dir, store)
    stored.upsert_counts(daily_new_vips(spark, tables_dir, tz))
    return stored.counts()


def catch_up_daily_new_vips(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", store: str = None
) -> DataFrame:
    """Add the purchases past the stored consumer positions to the stored totals.

    Totals and positions change in one step, so a repeated or interrupted
    run counts no record twice. Returns the stored totals.
    """
    stored = DailyStore(spark, tables_dir, store)
    unread = from_stored_positions(log_table(spark, tables_dir), stored.positions())
    new_counts = count_by_day_region(regional(spark, tables_dir, raw_purchases(unread, tz)))
    stored.save(
        counts=add_daily_counts(stored.counts(), new_counts),
        positions=merge_positions(stored.positions(), next_positions(unread)),
    )
    return stored.counts()
