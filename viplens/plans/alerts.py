"""Order-page alerts: non-members who open the order page again and again.

Visits are counted per user in 20-second windows sliding by 5 seconds
(four windows per visit); a user with at least three visits in a window is
alerted unless the uid is a paid member. The live job uses the same plan
on a stream; these batch forms also report alerted users per day, whether
they went on to buy, and the heaviest visitors per day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viplens.functions.fields import field
from viplens.functions.time import epoch_day, valid_event_time
from viplens.operators import cleanse
from viplens.operators.members import non_members
from viplens.operators.windows import sliding_counts
from viplens.plans.cleansing import completed_orders, order_page_visits
from viplens.plans.common import accepted_records, log_table, regional, vip_users
from viplens.schemas import ORDER_PAGE, POSITION
from viplens.sources.log import action_records, one_per_position

# Alert parameters of the live job: window length and slide in seconds, and
# the least number of visits in one window that raises an alert.
WINDOW_S = 20
SLIDE_S = 5
THRESHOLD = 3
# Longest pause between two visits of one burst, and how long after a burst its
# user may still pay for it, in seconds.
BURST_GAP_S = 20
PAYMENT_WAIT_S = 1800
# Time after a first alert in which a purchase counts as its success: seven days.
CONVERSION_S = 7 * 86400


def alert_windows(
    visits: DataFrame,
    vip_user: DataFrame,
    keys=("uid",),
    time=None,
    length_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Windows with at least `threshold` visits per key, for non-member uids.

    The threshold is applied before the member anti join, so the join sees
    only alert candidates.
    """
    time = F.timestamp_seconds("event_time") if time is None else time
    counts = sliding_counts(visits, list(keys), time, length_s, slide_s)
    return non_members(counts.where(F.col("cnt") >= threshold), vip_user)


def sliding_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per (uid, 20 s window sliding by 5 s), members included, no threshold."""
    visits = order_page_visits(spark, tables_dir)
    return sliding_counts(visits, ["uid"], F.timestamp_seconds("event_time"), WINDOW_S, SLIDE_S)


def potential_vips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts on event time: (uid, window_start, cnt) with cnt >= 3, non-members only."""
    return alert_windows(order_page_visits(spark, tables_dir), vip_users(spark, tables_dir))


def potential_vips_arrival_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with windows on message arrival time (millisecond precision)."""
    visits = order_page_visits(spark, tables_dir)
    return alert_windows(visits, vip_users(spark, tables_dir), time=F.col("arrival"))


def potential_vip_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-member uids with any alert."""
    return potential_vips(spark, tables_dir).select("uid").distinct()


def order_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted order-page visits as whole cleansed lines, with uid and event time."""
    records = action_records(log_table(spark, tables_dir)).select(*POSITION, "value")
    split = cleanse.split_payload(records)
    fields = F.col("_fields")
    ok = (field(fields, "event_key") == F.lit(ORDER_PAGE)) & cleanse.reject_reason(fields, F.col("_n")).isNull()
    lines = split.where(ok).select(
        *POSITION,
        field(fields, "uid").alias("uid"),
        cleanse.cleansed_line(split).alias("line"),
        valid_event_time(field(fields, "event_time")).alias("event_time"),
    )
    return one_per_position(lines)


def potential_vips_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts keyed by the whole cleansed record: identical lines three times per window."""
    lines = order_page_lines(spark, tables_dir)
    alerts = alert_windows(lines, vip_users(spark, tables_dir), keys=("uid", "line"))
    return alerts.select("uid", "line", "window_start", "cnt")


def non_vip_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-page visits by uids that are not paid members (exact text)."""
    visits = order_page_visits(spark, tables_dir).select(*POSITION, "uid", "event_time")
    return non_members(visits, vip_users(spark, tables_dir))


def daily_potential_vip_users(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per day of the alert window's start: distinct alerted users and alert rows."""
    alerts = potential_vips(spark, tables_dir).withColumn(
        "dt", epoch_day(F.col("window_start"), tz)
    )
    return alerts.groupBy("dt").agg(
        F.countDistinct("uid").alias("users"), F.count(F.lit(1)).alias("alerts")
    )


def potential_vip_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alerted user: first alert window and first purchase at or after it (or null).

    One left join of the per-user first window with the user's purchase
    times, then a conditional minimum per user: the alert plan runs once and
    no alert-by-purchase pairs are formed beyond each user's own purchases.
    """
    first = potential_vips(spark, tables_dir).groupBy("uid").agg(
        F.min("window_start").alias("first_window_start")
    )
    purchases = completed_orders(spark, tables_dir).select("uid", "event_time")
    joined = first.join(purchases, "uid", "left")
    later = F.when(F.col("event_time") >= F.col("first_window_start"), F.col("event_time"))
    return joined.groupBy("uid", "first_window_start").agg(F.min(later).alias("purchase_time"))


def daily_vip_conversion_rate(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per day and region of users' first alerts: alerted users, and the share that buys within seven days.

    The region is that of the user's earliest visit in the first alert's window.
    Visits are reduced to the earliest per user and slide first, so a window
    joins at most four rows, however busy the user is.
    """
    first = potential_vips(spark, tables_dir).groupBy("uid").agg(F.min("window_start").alias("w"))
    position = F.struct("event_time", "partition", "offset")
    visits = accepted_records(spark, tables_dir, columns=["uid", "ip", "event_time"], event_keys=[ORDER_PAGE])
    earliest = visits.groupBy("uid", (F.col("event_time") - F.col("event_time") % SLIDE_S).alias("slide")).agg(
        F.min(position).alias("position"), F.min_by("ip", position).alias("ip")
    )
    slides = first.withColumn("slide", F.explode(F.sequence("w", F.col("w") + WINDOW_S - SLIDE_S, F.lit(SLIDE_S))))
    alerted = slides.join(earliest, ["uid", "slide"]).groupBy("uid", "w").agg(F.min_by("ip", "position").alias("ip"))
    bought = completed_orders(spark, tables_dir).select("uid", "event_time").distinct()
    in_time = F.col("event_time").between(F.col("w"), F.col("w") + CONVERSION_S - 1)
    users = alerted.join(bought, "uid", "left").groupBy("uid", "w", "ip").agg(
        F.max(F.when(in_time, 1).otherwise(0)).alias("converted")
    )
    located = regional(spark, tables_dir, users.withColumn("dt", epoch_day(F.col("w"), tz)))
    return located.groupBy("dt", "region").agg(
        F.count(F.lit(1)).alias("alerted"),
        F.sum("converted").alias("converted"),
        F.avg("converted").alias("conversion_rate"),
    )


def unpaid_order_bursts(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD,
    gap_s: int = BURST_GAP_S, wait_s: int = PAYMENT_WAIT_S,
) -> DataFrame:
    """Bursts of order-page visits by non-members who did not buy: uid, burst_start, burst_end, visits.

    Visits at most `gap_s` apart are one burst. It is paid for by a purchase from
    its start to `wait_s` after its end. Visits are counted per second before
    they form sessions, so a busy user's seconds, not visits, share a task.
    """
    per_second = order_page_visits(spark, tables_dir).groupBy("uid", "event_time").agg(F.count(F.lit(1)).alias("n"))
    # Times are whole seconds, so half a second more keeps a pause of just `gap_s`.
    session = F.session_window(F.timestamp_seconds("event_time"), f"{gap_s * 1000 + 500} milliseconds")
    bursts = per_second.groupBy("uid", session).agg(
        F.min("event_time").alias("burst_start"), F.max("event_time").alias("burst_end"), F.sum("n").alias("visits")
    )
    bursts = non_members(bursts.where(F.col("visits") >= threshold), vip_users(spark, tables_dir))
    paid = completed_orders(spark, tables_dir).select("uid", F.col("event_time").alias("at")).distinct()
    # The last purchase up to the end of the wait decides, found in one pass over each user's times.
    both = bursts.select("uid", "burst_start", "burst_end", "visits", (F.col("burst_end") + wait_s).alias("at"))
    both = both.unionByName(paid.join(bursts.select("uid"), "uid", "left_semi"), allowMissingColumns=True)
    paid_at = F.when(F.col("visits").isNull(), F.col("at"))
    last_paid = F.max(paid_at).over(Window.partitionBy("uid").orderBy("at"))
    judged = both.withColumn("last_paid", last_paid).where(F.col("visits").isNotNull())
    open_ = F.col("last_paid").isNull() | (F.col("last_paid") < F.col("burst_start"))
    return judged.where(open_).select("uid", "burst_start", "burst_end", "visits")


def top_order_page_visitors(
    spark: SparkSession, tables_dir: str, tz: str = "UTC", top: int = 10
) -> DataFrame:
    """Per event day, the `top` non-members by order-page visits (ties by uid).

    Visits are counted per (dt, uid) before members are taken out, so a user
    with very many visits is one row a day by then. The rank window keeps the
    first `top` per day, which Spark runs as a per-partition group limit
    before the shuffle, so each day moves at most `top` rows per partition.
    """
    visits = order_page_visits(spark, tables_dir).withColumn(
        "dt", epoch_day(F.col("event_time"), tz)
    )
    per_user = visits.groupBy("dt", "uid").agg(F.count(F.lit(1)).alias("visits"))
    per_user = non_members(per_user, vip_users(spark, tables_dir))
    w = Window.partitionBy("dt").orderBy(F.col("visits").desc(), F.col("uid").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("dt", F.col("rank").cast("int").alias("rank"), "uid", "visits")
