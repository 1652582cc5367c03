"""Paid membership over time: daily balance, and members whose activity drops."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viplens.functions.time import as_of_seconds, day_start_seconds, epoch_day
from viplens.plans.behaviour import week_start
from viplens.plans.common import accepted_records, vip_users
from viplens.sources.tables import read_table


def member_days(periods: DataFrame, tz: str = "UTC") -> DataFrame:
    """Unbroken runs of days at whose close a user is a member: uid, first_day, last_day.

    `last_day` is null while the membership goes on. Overlapping, adjoining
    and repeated periods become one run.
    """
    days = periods.select(
        "uid",
        epoch_day(F.unix_seconds("started_at"), tz).alias("first_day"),
        F.date_sub(epoch_day(F.unix_seconds("ended_at"), tz), 1).alias("last_day"),
    )
    # One row per user and first day, with the latest end; an open end is the latest of all.
    open_end = F.lit("9999-12-31").cast("date")
    days = (
        days.withColumn("last_day", F.coalesce("last_day", open_end))
        .where(F.col("first_day") <= F.col("last_day"))
        .groupBy("uid", "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    by_day = Window.partitionBy("uid").orderBy("first_day")
    reached = F.max("last_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    runs = days.withColumn(
        "begins", F.coalesce(F.datediff("first_day", reached) > 1, F.lit(True)).cast("int")
    ).withColumn("run", F.sum("begins").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("uid", "run").agg(
        F.min("first_day").alias("first_day"), F.nullif(F.max("last_day"), open_end).alias("last_day")
    ).drop("run")


def daily_member_balance(spark: SparkSession, tables_dir: str, tz: str = "UTC", as_of=None) -> DataFrame:
    """Members at the close of each day, and how many joined (or returned) and lapsed since the day before.

    Days run from the first membership to the last day that is over at `as_of` (default: now).
    """
    periods = read_table(spark, tables_dir, "vip_membership").where("uid <> ''")
    runs = member_days(periods, tz)
    changes = runs.select(
        F.explode(
            F.array(
                F.struct(F.col("first_day").alias("dt"), F.lit(1).alias("joined"), F.lit(0).alias("lapsed")),
                F.struct(F.date_add("last_day", 1).alias("dt"), F.lit(0).alias("joined"), F.lit(1).alias("lapsed")),
            )
        ).alias("change")
    ).select("change.*").groupBy("dt").agg(F.sum("joined").alias("joined"), F.sum("lapsed").alias("lapsed"))
    last = F.date_sub(epoch_day(as_of_seconds(as_of), tz), 1)
    calendar = (
        periods.agg(epoch_day(F.unix_seconds(F.min("started_at")), tz).alias("first"))
        .where(F.col("first") <= last)
        .select(F.explode(F.sequence("first", last)).alias("dt"))
    )
    # One row a day from here on, so a single ordered window is small.
    daily = calendar.join(changes, "dt", "left").fillna(0, ["joined", "lapsed"])
    so_far = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("dt", F.sum(F.col("joined") - F.col("lapsed")).over(so_far).alias("members"), "joined", "lapsed")


def member_churn_signals(spark: SparkSession, tables_dir: str, tz: str = "UTC", as_of=None) -> DataFrame:
    """Members with fewer records in a week than in the week before.

    A user counts as a member of a week if paid up at its first instant. Only
    weeks that are over at `as_of` (default: now) are listed.
    """
    records = accepted_records(spark, tables_dir, tz, columns=["uid", "dt"]).where("uid <> ''")
    weekly = records.groupBy("uid", week_start(F.col("dt")).alias("week")).agg(F.count(F.lit(1)).alias("n"))
    # Each count is the records of its own week and the previous records of the next.
    sides = F.explode(
        F.array(
            F.struct(F.col("week").alias("week_start"), F.col("n").alias("records"), F.lit(0).alias("previous")),
            F.struct(F.date_add("week", 7).alias("week_start"), F.lit(0).alias("records"), F.col("n").alias("previous")),
        )
    )
    compared = weekly.select("uid", sides.alias("side")).groupBy("uid", "side.week_start").agg(
        F.sum("side.records").alias("records"), F.sum("side.previous").alias("previous_records")
    )
    over = day_start_seconds(F.date_add("week_start", 7), tz) <= as_of_seconds(as_of)
    fewer = compared.where((F.col("records") < F.col("previous_records")) & over).withColumn(
        "first_instant", F.timestamp_seconds(day_start_seconds(F.col("week_start"), tz))
    )
    periods = read_table(spark, tables_dir, "vip_membership").withColumnRenamed("uid", "member")
    paid = (
        (F.col("uid") == F.col("member"))
        & (F.col("started_at") <= F.col("first_instant"))
        & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("first_instant")))
    )
    opened = vip_users(spark, tables_dir).groupBy("uid").agg(F.min("opened_at").alias("opened_at"))
    members = fewer.join(periods, paid, "left_semi").join(opened, "uid", "left")
    return members.select("week_start", "uid", "records", "previous_records", "opened_at")
