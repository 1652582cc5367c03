"""How users move through the site: visits, the videos before a purchase, and weeks in which they return.

Records are first counted per user and second. So a user who sends very many
of them, such as a crawler, brings at most one row a second to the windows
per user. Anonymous visitors share the empty uid and are left out.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viplens.functions.time import epoch_day
from viplens.plans.common import accepted_records
from viplens.schemas import ORDER_PAGE, PURCHASE, VIDEO_START

# Seconds without an action after which the next one begins a new visit.
SESSION_GAP_S = 1800


def _known_users(spark, tables_dir, columns, event_keys=None) -> DataFrame:
    return accepted_records(spark, tables_dir, columns=columns, event_keys=event_keys).where(F.col("uid") != "")


def week_start(day):
    """The Monday that begins the week of a date."""
    return F.trunc(day, "week")


def user_sessions(spark: SparkSession, tables_dir: str, gap: int = SESSION_GAP_S) -> DataFrame:
    """Visits: actions of a user that follow each other within `gap` seconds.

    Columns: uid, session_start and session_end (epoch seconds), records,
    order_page_visits, purchases.
    """
    seconds = _known_users(spark, tables_dir, ["uid", "event_key", "event_time"]).groupBy("uid", "event_time").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("event_key") == ORDER_PAGE, 1)).alias("order_page_visits"),
        F.count(F.when(F.col("event_key") == PURCHASE, 1)).alias("purchases"),
    )
    by_time = Window.partitionBy("uid").orderBy("event_time")
    starts = F.col("event_time") - F.lag("event_time").over(by_time) > gap
    numbered = seconds.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("uid", "session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("records", "order_page_visits", "purchases")],
    ).drop("session")


def video_purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and buyers per video that the buyer started last before, or in the second of, the purchase.

    Of several starts in one second, the one at the highest (partition, offset)
    counts. Purchases without an earlier start are left out.
    """
    records = _known_users(
        spark, tables_dir, ["uid", "event_key", "event_time", "video_id"], [VIDEO_START, PURCHASE]
    )
    started = F.col("event_key") == VIDEO_START
    seconds = records.groupBy("uid", "event_time").agg(
        F.max_by("video_id", F.when(started, F.struct("partition", "offset"))).alias("started"),
        F.count(F.when(~started, 1)).alias("purchases"),
    )
    so_far = Window.partitionBy("uid").orderBy("event_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = seconds.withColumn("video_id", F.last("started", ignorenulls=True).over(so_far)).where(
        F.col("video_id").isNotNull() & (F.col("purchases") > 0)
    )
    per_buyer = credited.groupBy("video_id", "uid").agg(F.sum("purchases").alias("purchases"))
    return per_buyer.groupBy("video_id").agg(
        F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("buyers")
    )


def weekly_user_retention(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week.

    Columns: cohort_week, weeks_later, users, cohort_users, retention.
    """
    records = _known_users(spark, tables_dir, ["uid", "event_time"])
    active = records.select("uid", week_start(epoch_day(F.col("event_time"), tz)).alias("week")).distinct()
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("uid")))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    users = cohorts.groupBy("cohort_week", weeks_later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    # All users of a cohort are active in its first week, so that is its largest.
    return users.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort_week"))).withColumn(
        "retention", F.col("users") / F.col("cohort_users")
    )
