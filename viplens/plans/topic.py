"""Topic-level reports: scans, redelivered copies, repeats, progress and lag.

These read the Kafka-style record columns only; payloads are not parsed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viplens.plans.common import log_table
from viplens.schemas import ACTION_TOPIC
from viplens.sources import log as log_source
from viplens.sources.log import action_records
from viplens.sources.tables import read_table

# log2 of the offsets in one of Spark's bitmaps.
BITMAP_BITS = 15


def scan_topic(spark: SparkSession, tables_dir: str, topic: str = ACTION_TOPIC) -> DataFrame:
    """One topic from its earliest offset: partition, offset, timestamp, key, value."""
    return log_source.scan_topic(spark, tables_dir, topic)


def resume_from_progress(spark: SparkSession, tables_dir: str, topic: str = ACTION_TOPIC) -> DataFrame:
    """Records at or after each partition's stored next offset (unknown partitions whole)."""
    return log_source.resume_from_progress(spark, tables_dir, topic)


def next_positions(read: DataFrame, topic: str = ACTION_TOPIC) -> DataFrame:
    """Positions to store after a read: per partition, the greatest offset read + 1."""
    return read.groupBy(F.col("partition").alias("part_id")).agg(
        (F.max("offset") + 1).alias("offset")
    ).select(F.lit(topic).alias("topic"), "part_id", "offset")


def merge_positions(stored: DataFrame, new_positions: DataFrame) -> DataFrame:
    """Stored positions with the new ones replacing the same (topic, part_id)."""
    kept = stored.join(new_positions, ["topic", "part_id"], "left_anti")
    return kept.unionByName(new_positions).select("topic", "part_id", "offset")


def partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (topic, partition) over every record: least offset and greatest offset + 1."""
    return progress_of(log_table(spark, tables_dir))


def progress_of(records: DataFrame) -> DataFrame:
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    )


def missing_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of offsets that never landed: topic, partition, from_offset, until_offset, missing.

    Expected are the offsets from the first one held, or from the stored
    position where that is lower, to the last one held. Offsets are gathered in
    bitmaps of 32,768, combined before the shuffle, so a record costs a bit. Runs
    inside a bitmap are found there; those between bitmaps from first and last offsets.
    """
    log = log_table(spark, tables_dir).select("topic", "partition", "offset")
    stretch = ["topic", "partition", F.shiftright("offset", BITMAP_BITS).alias("stretch")]
    ends = F.min("offset").alias("first"), F.max("offset").alias("last")
    within = F.col("offset").bitwiseAND(2**BITMAP_BITS - 1)

    def held(offset):
        place = offset.bitwiseAND(2**BITMAP_BITS - 1)
        byte = F.substr(F.col("bits"), F.shiftright(place, 3).cast("int") + 1, F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        return F.getbit(value.cast("long"), place.bitwiseAND(7).cast("int")) == 1

    bitmaps = log.groupBy(*stretch).agg(*ends, F.bitmap_construct_agg(within).alias("bits"))
    broken = bitmaps.where(F.col("last") - F.col("first") + 1 > F.bitmap_count("bits"))
    offsets = F.filter(F.sequence("first", "last"), lambda o: ~held(o))
    lost = broken.withColumn("lost", offsets)
    inside = lost.select(
        "topic",
        "partition",
        F.inline(
            F.arrays_zip(
                F.filter("lost", lambda o: held(o - 1)).alias("from_offset"),
                F.transform(F.filter("lost", lambda o: held(o + 1)), lambda o: o + 1).alias("until_offset"),
            )
        ).alias("from_offset", "until_offset"),
    )

    stored = read_table(spark, tables_dir, "topic_offset").groupBy("topic", F.col("part_id").alias("partition")).agg(
        F.min("offset").alias("stored")
    )
    before = F.lag(F.col("last") + 1).over(Window.partitionBy("topic", "partition").orderBy("stretch"))
    between = (
        log.groupBy(*stretch)
        .agg(*ends)
        .withColumn("before", before)
        .join(stored, ["topic", "partition"], "left")
        .select("topic", "partition", F.coalesce("before", "stored").alias("from_offset"), F.col("first").alias("until_offset"))
        .where("from_offset < until_offset")
    )
    return inside.unionByName(between).withColumn("missing", F.col("until_offset") - F.col("from_offset"))


def consumer_lag(spark: SparkSession, tables_dir: str, topic: str = ACTION_TOPIC) -> DataFrame:
    """Per partition of the topic: stored position, log end and records not yet read.

    Only unread offsets are deduplicated; the end of the log is a plain maximum.
    """
    positions = action_records(log_table(spark, tables_dir), topic).select("topic", "partition", "offset")
    stored = read_table(spark, tables_dir, "topic_offset").where(F.col("topic") == topic).select(
        F.col("part_id").alias("partition"), F.col("offset").alias("stored_offset")
    ).dropDuplicates(["partition"])
    joined = positions.join(stored, "partition", "left")
    unread = F.col("stored_offset").isNull() | (F.col("offset") >= F.col("stored_offset"))
    return joined.groupBy("topic", "partition").agg(
        F.first("stored_offset", ignorenulls=True).alias("stored_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.countDistinct(F.when(unread, F.col("offset"))).alias("lag"),
    )


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, partition, offset), all columns as stored.

    Copies at a position are identical, so distinct rows are distinct positions.
    """
    return log_table(spark, tables_dir).distinct()


def repeated_payloads(spark: SparkSession, tables_dir: str, topic: str = ACTION_TOPIC) -> DataFrame:
    """Payloads held by two or more positions: copies and earliest arrival."""
    records = action_records(log_table(spark, tables_dir), topic).where(
        F.col("value").isNotNull()
    ).select("partition", "offset", "timestamp", "value").distinct()
    per_value = records.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_arrival")
    )
    return per_value.where(F.col("copies") >= 2)
