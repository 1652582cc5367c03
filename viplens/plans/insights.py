"""Daily engagement reports per event day and region, exact and approximate.

Distinct-user counts are two-level aggregations: rows are first reduced to
one per (day, region, uid) with map-side combining, so a crawler uid that
holds a tenth of the log never reaches a single task whole. The approximate
forms use HyperLogLog and Greenwald-Khanna sketches, whose partial states
merge across partitions and micro-batches in fixed memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viplens.functions.time import arrival_seconds, epoch_day
from viplens.plans.cleansing import completed_orders, order_page_visits
from viplens.plans.common import accepted_records, regional
from viplens.schemas import ORDER_PAGE, PURCHASE

# log2 of the register count of the distinct-count sketch: 2^14 registers
# give about 0.8% relative standard error, well within a 5% error bound, and
# the sketch stays small (sparse) for groups with few users.
SKETCH_LG_K = 14


def distinct_sketch(column: str):
    """A mergeable HyperLogLog sketch of a column's values. These are hashed, as sketches skip empty text."""
    return F.hll_sketch_agg(F.xxhash64(column), SKETCH_LG_K)


def approx_distinct(column: str):
    """Estimated distinct count from a sketch."""
    return F.hll_sketch_estimate(distinct_sketch(column)).cast("double")


# Accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Share of a day's order-page visits above which a user is a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def _regional_records(spark, tables_dir, tz, event_keys=None, columns=("uid", "ip", "dt")):
    records = accepted_records(spark, tables_dir, tz, columns=list(columns), event_keys=event_keys)
    return regional(spark, tables_dir, records)


def daily_order_funnel(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per (dt, region): order-page visits and visitors, purchases and buyers."""
    records = _regional_records(
        spark,
        tables_dir,
        tz,
        event_keys=[ORDER_PAGE, PURCHASE],
        columns=("uid", "ip", "dt", "event_key"),
    )
    per_user = records.groupBy("dt", "region", "uid").agg(
        F.count(F.when(F.col("event_key") == ORDER_PAGE, 1)).alias("v"),
        F.count(F.when(F.col("event_key") == PURCHASE, 1)).alias("p"),
    )
    return per_user.groupBy("dt", "region").agg(
        F.sum("v").alias("visits"),
        F.count(F.when(F.col("v") > 0, 1)).alias("visitors"),
        F.sum("p").alias("purchases"),
        F.count(F.when(F.col("p") > 0, 1)).alias("buyers"),
    )


def daily_active_users(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Distinct uids per (dt, region), the empty uid counting once."""
    records = _regional_records(spark, tables_dir, tz)
    return records.groupBy("dt", "region").agg(F.countDistinct("uid").alias("users"))


def daily_region_event_counts(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Accepted records per (dt, region, event_key), event keys as exact text."""
    records = _regional_records(spark, tables_dir, tz, columns=("ip", "dt", "event_key"))
    return records.groupBy("dt", "region", "event_key").agg(F.count(F.lit(1)).alias("cnt"))


def approx_daily_active_users(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Estimated distinct uids per (dt, region) from a HyperLogLog sketch."""
    records = _regional_records(spark, tables_dir, tz)
    return records.groupBy("dt", "region").agg(
        approx_distinct("uid").alias("users_est")
    )


def approx_daily_new_vip_users(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Estimated distinct purchasing uids per (dt, region)."""
    orders = regional(spark, tables_dir, completed_orders(spark, tables_dir, tz))
    return orders.groupBy("dt", "region").agg(
        approx_distinct("uid").alias("buyers_est")
    )


def approx_order_page_heavy_hitters(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Per event day, users with at least `share` of the day's order-page visits.

    Visits are combined per (dt, uid) map-side, so the shuffle moves one row
    per user and day; day totals, one row a day, are summed from these. The
    reported share is exact, which lies within any approximation bound.
    """
    visits = order_page_visits(spark, tables_dir, tz).withColumn(
        "dt", epoch_day(F.col("event_time"), tz)
    )
    per_user = visits.groupBy("dt", "uid").agg(F.count(F.lit(1)).alias("n"))
    totals = per_user.groupBy("dt").agg(F.sum("n").alias("total"))
    shares = per_user.join(F.broadcast(totals), "dt").withColumn("share_est", F.col("n") / F.col("total"))
    return shares.where(F.col("share_est") >= share).select("dt", "uid", "share_est")


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per UTC arrival day: approximate 50th, 90th and 99th percentile of arrival lag.

    Lag is whole arrival seconds minus event time (negative for clock skew).
    """
    records = accepted_records(spark, tables_dir, tz, columns=["timestamp", "event_time"])
    arrival = arrival_seconds(F.col("timestamp"))
    lags = records.select(
        epoch_day(arrival, "UTC").alias("day"), (arrival - F.col("event_time")).alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lags.groupBy("day").agg(q.alias("_q")).select(
        "day",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
