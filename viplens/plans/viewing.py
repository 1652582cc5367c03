"""Viewing: how many videos play at the same time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viplens.functions.time import epoch_day
from viplens.plans.common import accepted_rows, regional
from viplens.schemas import MAX_EVENT_TIME, VIDEO_END

HOUR_MS = 3_600_000


def peak_concurrent_viewings(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per day and region, the most videos playing when one starts, and the first such instant.

    A viewing plays from its start until just before its end, and counts on
    later days too while it plays. Records that agree in user, address, video
    and times are one viewing. Columns: dt, region, peak, peak_at.
    """
    start, end = F.col("start_video_time"), F.col("end_video_time")
    viewings = (
        accepted_rows(spark, tables_dir, tz, event_keys=[VIDEO_END])
        .where((start > 0) & (start < end) & (end <= MAX_EVENT_TIME * 1000 + 999))
        .select("uid", "ip", "video_id", "start_video_time", "end_video_time")
        .distinct()
    )
    # One row per region and millisecond at which something starts or ends.
    begin = F.struct(start.alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended"))
    stop = F.struct(end.alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended"))
    steps = (
        regional(spark, tables_dir, viewings)
        .select("region", F.explode(F.array(begin, stop)).alias("step"))
        .groupBy("region", "step.at")
        .agg(F.sum("step.started").alias("started"), F.sum("step.ended").alias("ended"))
        .withColumn("change", F.col("started") - F.col("ended"))
        .withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    )
    # Hours are added up first, so that no task orders more than one hour of a region.
    earlier = Window.partitionBy("region").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("region", "hour").agg(F.sum("change").alias("change"))
    hours = hours.select("region", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("region", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    playing = steps.withColumn("playing", F.sum("change").over(so_far)).join(hours, ["region", "hour"])
    highest = F.min(F.struct((-F.col("playing") - F.col("carried")).alias("playing"), "at")).alias("highest")
    return (
        playing.where("started > 0")
        .groupBy(epoch_day(F.expr("at div 1000"), tz).alias("dt"), "region")
        .agg(highest)
        .select("dt", "region", (-F.col("highest.playing")).alias("peak"), F.timestamp_millis("highest.at").alias("peak_at"))
    )
