"""Live jobs over the topic with Structured Streaming.

Every job reads Kafka-style records (a Kafka source in production, or a
folder of landed Parquet files), keeps its running state in Spark's state
store under a checkpoint, and writes through a replay-safe sink. A job
refuses to start without a checkpoint location; restarting it with the same
location resumes exactly where it stopped.

Each job is one streaming query. `start_*` starts it with a 5-second trigger
and returns it, so that the caller can watch and stop it; `stream_*` runs the
same query over everything available and returns its final table.

The daily jobs write what each micro-batch adds to the totals, its rejected
records and the offsets read as one partition of a changelog, so these always
agree, and replays and restarts never double count. Records landed twice at the
same position are counted once, however far apart the copies land: the state
holds the ranges of offsets that have landed (see `positions`). A Kafka source
gives each position once; pass `copies=False` for it, and nothing is kept.
Nothing is dropped for lateness, except by the job whose purpose is a limited
retention.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viplens.functions.time import day_start_seconds, epoch_day
from viplens.operators import cleanse
from viplens.operators.geo import with_region
from viplens.operators.members import non_members
from viplens.operators.picks import first_by_position
from viplens.operators.windows import pane_counts, window_counts
from viplens.plans.alerts import SLIDE_S, THRESHOLD, WINDOW_S
from viplens.plans.common import raw_purchase_rows
from viplens.plans.daily import count_by_day_region
from viplens.plans.insights import approx_distinct
from viplens.plans.topic import progress_of
from viplens.schemas import LOG_SCHEMA, ORDER_PAGE, POSITION, PURCHASE
from viplens.session import checkpoint_root
from viplens.sinks.changelog import KeyedChangelog
from viplens.sources.log import action_records, from_stored_positions, read_log_stream
from viplens.sources.tables import read_table
from viplens.streaming.positions import once_per_position

# Micro-batch interval of the live jobs.
LIVE_TRIGGER = {"processingTime": "5 seconds"}
AVAILABLE_NOW = {"availableNow": True}
# State retention of the retained daily job: two days.
RETENTION = "2 days"


def columns(**types: str) -> StructType:
    """A schema from column names and type names."""
    schema = StructType()
    for name, type_name in types.items():
        schema.add(name, type_name)
    return schema


# What a micro-batch of the daily jobs adds. A row is one of: the count of a
# (dt, region); a rejected record (topic, partition, rejected_offset, reason); or
# the offsets read from a (topic, partition), with the number of its records.
DAILY_KEYS = ["dt", "region", "topic", "partition", "rejected_offset", "reason"]
DAILY_SCHEMA = columns(
    dt="date", region="string", topic="string", partition="integer", rejected_offset="long",
    reason="string", cnt="long", from_offset="long", until_offset="long",
)
RETAINED_SCHEMA = columns(kept_day="timestamp", dt="date", region="string", cnt="long")
APPROX_SCHEMA = columns(dt="date", region="string", users_est="double")
ALERT_SCHEMA = columns(uid="string", window_start="long", cnt="long")
PROGRESS_SCHEMA = columns(topic="string", partition="integer", from_offset="long", until_offset="long")


# ---------------------------------------------------------------- plumbing


def job_folder(spark: SparkSession, job: str, workdir: str = None) -> str:
    """Folder for a job's checkpoint and table; a fresh one under the session's
    checkpoint folder unless `workdir` names one to resume."""
    if workdir:
        return workdir.rstrip("/")
    return f"{checkpoint_root(spark)}/viplens/{job}-{uuid.uuid4().hex[:12]}"


def log_stream(
    spark: SparkSession, tables_dir: str, source: DataFrame = None, copies: bool = True, wanted=None
) -> DataFrame:
    """The given streaming source, or the tables folder's landed log as a file stream.

    With `copies`, records that have landed before are left out. Payloads that do
    not meet `wanted`, a condition, are emptied first and cost no transfer.
    """
    if source is None:
        # A glob path (the one-letter class matches only this name) lets the file
        # source take the table whether it is one Parquet file or a folder of them.
        source = read_log_stream(spark, f"{tables_dir.rstrip('/')}/[a]ction_log.parquet")
    source = source.select(*POSITION, "timestamp", "value")
    if wanted is not None:
        source = source.withColumn("value", F.when(wanted, F.col("value")))
    return once_per_position(source) if copies else source


def start(frame: DataFrame, checkpoint: str, sink, trigger=None, mode: str = "update") -> StreamingQuery:
    """Start `frame` into a foreachBatch sink; a checkpoint location is mandatory."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required to start a streaming job")
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


def finish(query: StreamingQuery) -> None:
    """Wait until the query has read everything; stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


# ------------------------------------------------------------ query parts


def parsed_stream(records: DataFrame, tz: str, event_keys=None) -> DataFrame:
    """Parsed records (accepted and rejected) of the action topic, copies included."""
    return cleanse.parse_records(
        action_records(records).select(*POSITION, "timestamp", "value"), tz, event_keys=event_keys
    )


def _order_page_log(spark, tables_dir, source, copies) -> DataFrame:
    return log_stream(spark, tables_dir, source, copies, wanted=F.col("value").contains(ORDER_PAGE))


def _order_page_visits(records: DataFrame, columns) -> DataFrame:
    """Columns of the accepted order-page visits."""
    return cleanse.accepted(parsed_stream(records, "UTC", [ORDER_PAGE])).select(*columns)


def _ranges(spark, tables_dir):
    return read_table(spark, tables_dir, "ip_ranges")


def daily_table(folder: str) -> KeyedChangelog:
    combine = {"cnt": F.sum, "from_offset": F.min, "until_offset": F.max}
    return KeyedChangelog(f"{folder}/daily", DAILY_KEYS, DAILY_SCHEMA, combine=combine, final="reason is not null")


def start_daily(log: DataFrame, outcome, ranges: DataFrame, folder: str, trigger=None) -> StreamingQuery:
    """Count records per (dt, region), and keep rejected ones and the offsets read of `log`.

    `outcome` makes of a micro-batch's records those to count (ip, dt) and the
    rejected ones (position and reason), or None. The stream itself only leaves
    out copies, so this runs as a plain batch job on the new records.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counted, rejected = outcome(batch)
            read = batch.where(F.col("offset").isNotNull()).groupBy("topic", "partition").agg(
                F.count(F.lit(1)).alias("cnt"),
                F.min("offset").alias("from_offset"),
                (F.max("offset") + 1).alias("until_offset"),
            )
            rows = read.unionByName(count_by_day_region(with_region(counted, ranges)), allowMissingColumns=True)
            if rejected is not None:
                rejected = rejected.withColumnRenamed("offset", "rejected_offset")
                rows = rows.unionByName(rejected, allowMissingColumns=True)
            missing = {c: F.lit(None).cast(DAILY_SCHEMA[c].dataType) for c in DAILY_KEYS if c not in rows.columns}
            daily_table(folder).write_batch(rows.withColumns(missing), batch_id)
        finally:
            batch.unpersist()

    return start(log, f"{folder}/_checkpoints/daily", sink, trigger, "append")


def read_daily(spark: SparkSession, folder: str):
    """(counts, quarantine, progress) as of the last micro-batch of a daily job."""
    table = daily_table(folder).current(spark)
    counts = table.where(F.col("dt").isNotNull()).select("dt", "region", "cnt")
    quarantine = daily_table(folder).final(spark).select(
        "topic", "partition", F.col("rejected_offset").alias("offset"), "reason"
    )
    progress = table.where(F.col("until_offset").isNotNull()).select(*PROGRESS_SCHEMA.fieldNames())
    return counts, quarantine, progress


# ------------------------------------------------------------- the jobs


def start_cleanse_events(
    spark: SparkSession, tables_dir: str, folder: str, tz: str = "UTC", source=None, trigger=None, copies: bool = True
) -> StreamingQuery:
    """Write accepted records and the quarantine (positions and reasons only) as one table.

    Spark's file sink commits a micro-batch at once. The table is split by
    `outcome` and holds every position read of the topic.
    """
    parsed = parsed_stream(log_stream(spark, tables_dir, source, copies), tz)
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    writer = (
        parsed.withColumn("outcome", outcome)
        .writeStream.format("parquet")
        .option("path", f"{folder}/cleansed")
        .option("checkpointLocation", f"{folder}/_checkpoints/cleansing")
        .partitionBy("outcome")
    )
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


def read_cleansing(spark: SparkSession, folder: str):
    """(records, quarantine) written by `start_cleanse_events`."""
    schema = cleanse.parse_records(spark.createDataFrame([], LOG_SCHEMA)).schema.add("outcome", "string")
    both = spark.read.schema(schema).parquet(f"{folder}/cleansed")
    records = both.where(F.col("outcome") == "accepted").select(*cleanse.RECORD_COLUMNS)
    quarantine = both.where(F.col("outcome") == "rejected").select(*POSITION, "reason")
    return records, quarantine


def stream_cleanse_events(
    spark: SparkSession, tables_dir: str, workdir: str = None, tz: str = "UTC", source=None
) -> DataFrame:
    """Cleanse the topic into a record table and a quarantine; returns the records."""
    folder = job_folder(spark, "cleanse_events", workdir)
    finish(start_cleanse_events(spark, tables_dir, folder, tz, source, AVAILABLE_NOW))
    return read_cleansing(spark, folder)[0]


def start_daily_new_vips(
    spark: SparkSession, tables_dir: str, folder: str, tz: str = "UTC", source=None, trigger=None,
    stored_positions: bool = False, copies: bool = True,
) -> StreamingQuery:
    """Running purchase counts per (dt, region), no lateness limit, with the offsets read.

    With `stored_positions`, records before each partition's position in the
    tables folder's `topic_offset` table are skipped (partitions without one
    are read from the beginning), as when resuming a consumer.
    """
    log = log_stream(spark, tables_dir, source, copies, wanted=F.col("value").contains(PURCHASE))

    def outcome(batch: DataFrame):
        records = action_records(batch)
        if stored_positions:
            records = from_stored_positions(records, read_table(spark, tables_dir, "topic_offset"))
        return raw_purchase_rows(records, tz), None

    return start_daily(log, outcome, _ranges(spark, tables_dir), folder, trigger)


def stream_daily_new_vips(
    spark: SparkSession, tables_dir: str, workdir: str = None, tz: str = "UTC", source=None,
    stored_positions: bool = False,
) -> DataFrame:
    """Purchase counts per (dt, region) once the topic is read to its end."""
    folder = job_folder(spark, "daily_new_vips", workdir)
    finish(start_daily_new_vips(spark, tables_dir, folder, tz, source, AVAILABLE_NOW, stored_positions))
    return read_daily(spark, folder)[0]


def retained_table(folder: str) -> KeyedChangelog:
    return KeyedChangelog(f"{folder}/daily_counts", ["kept_day", "dt", "region"], RETAINED_SCHEMA)


def start_daily_new_vips_retained(
    spark: SparkSession, tables_dir: str, folder: str, tz: str = "UTC", source=None, trigger=None,
    retention: str = RETENTION,
) -> StreamingQuery:
    """Running purchase counts that keep two days of state.

    The watermark is on the day of each event, but no later than the day on
    which it arrived, so an event time in the far future cannot end the counting
    of normal days. State is dropped once the watermark passes a day; purchases
    of older days are then ignored.
    """
    log = log_stream(spark, tables_dir, source, copies=False)
    event_day = F.timestamp_seconds(day_start_seconds(F.col("dt"), tz))
    arrival_day = F.timestamp_seconds(day_start_seconds(epoch_day(F.unix_seconds("timestamp"), tz), tz))
    rows = raw_purchase_rows(action_records(log), tz).withColumn(
        "kept_day", F.least(event_day, arrival_day)
    )
    rows = rows.withWatermark("kept_day", retention).dropDuplicates(POSITION + ["kept_day"])
    counted = with_region(rows, _ranges(spark, tables_dir))
    counts = counted.groupBy("kept_day", "dt", "region").agg(F.count(F.lit(1)).alias("cnt"))
    return start(counts, f"{folder}/_checkpoints/daily_counts", retained_table(folder).write_batch, trigger)


def stream_daily_new_vips_retained(
    spark: SparkSession, tables_dir: str, workdir: str = None, tz: str = "UTC", source=None,
    retention: str = RETENTION,
) -> DataFrame:
    """Purchase counts kept with limited state; parts of a day counted apart are added up."""
    folder = job_folder(spark, "daily_new_vips_retained", workdir)
    finish(start_daily_new_vips_retained(spark, tables_dir, folder, tz, source, AVAILABLE_NOW, retention))
    parts = retained_table(folder).current(spark)
    return parts.groupBy("dt", "region").agg(F.sum("cnt").alias("cnt"))


def start_daily_region_activity(
    spark: SparkSession, tables_dir: str, folder: str, tz: str = "UTC", source=None, trigger=None, copies: bool = True
) -> StreamingQuery:
    """Running counts of accepted records per (dt, region), with quarantine and offsets read."""

    def outcome(batch: DataFrame):
        parsed = parsed_stream(batch, tz)
        return cleanse.accepted(parsed).select("ip", "dt"), cleanse.rejected(parsed)

    log = log_stream(spark, tables_dir, source, copies)
    return start_daily(log, outcome, _ranges(spark, tables_dir), folder, trigger)


def stream_daily_region_activity(
    spark: SparkSession, tables_dir: str, workdir: str = None, tz: str = "UTC", source=None
) -> DataFrame:
    """Accepted records per (dt, region) once the topic is read to its end."""
    folder = job_folder(spark, "daily_region_activity", workdir)
    finish(start_daily_region_activity(spark, tables_dir, folder, tz, source, AVAILABLE_NOW))
    return read_daily(spark, folder)[0]


def start_daily_new_vips_batch_dedup(
    spark: SparkSession, tables_dir: str, folder: str, tz: str = "UTC", source=None, trigger=None, copies: bool = True
) -> StreamingQuery:
    """Running purchase counts with one purchase per user per live micro-batch, the one at the lowest position."""

    def outcome(batch: DataFrame):
        purchases = cleanse.accepted(parsed_stream(batch, tz, [PURCHASE]))
        return first_by_position(purchases, ["uid"], ["ip", "dt"]), cleanse.rejected(parsed_stream(batch, tz))

    log = log_stream(spark, tables_dir, source, copies)
    return start_daily(log, outcome, _ranges(spark, tables_dir), folder, trigger)


def stream_daily_new_vips_batch_dedup(
    spark: SparkSession, tables_dir: str, workdir: str = None, tz: str = "UTC", source=None
) -> DataFrame:
    """Purchase counts, one per user per micro-batch, once the topic is read to its end."""
    folder = job_folder(spark, "daily_new_vips_batch_dedup", workdir)
    finish(start_daily_new_vips_batch_dedup(spark, tables_dir, folder, tz, source, AVAILABLE_NOW))
    return read_daily(spark, folder)[0]


def start_daily_new_vips_day_dedup(
    spark: SparkSession, tables_dir: str, folder: str, tz: str = "UTC", source=None, trigger=None, copies: bool = True
) -> StreamingQuery:
    """Running counts of distinct purchasing users per (dt, region).

    The first purchase to arrive per (uid, dt) is kept; its address gives the
    region. The state holds these pairs, which also removes copies.
    """
    parsed = parsed_stream(log_stream(spark, tables_dir, source, copies=False), tz, [PURCHASE])
    buyers = cleanse.accepted(parsed).select("uid", "ip", "dt").dropDuplicates(["uid", "dt"])
    log = log_stream(spark, tables_dir, source, copies)

    def outcome(batch: DataFrame):
        records = batch.where(F.col("offset").isNotNull())
        return batch.where(F.col("offset").isNull()), cleanse.rejected(parsed_stream(records, tz))

    return start_daily(
        log.unionByName(buyers, allowMissingColumns=True), outcome, _ranges(spark, tables_dir), folder, trigger
    )


def stream_daily_new_vips_day_dedup(
    spark: SparkSession, tables_dir: str, workdir: str = None, tz: str = "UTC", source=None
) -> DataFrame:
    """Distinct purchasing users per (dt, region) once the topic is read to its end."""
    folder = job_folder(spark, "daily_new_vips_day_dedup", workdir)
    finish(start_daily_new_vips_day_dedup(spark, tables_dir, folder, tz, source, AVAILABLE_NOW))
    return read_daily(spark, folder)[0]


def alerts_table(folder: str) -> KeyedChangelog:
    return KeyedChangelog(f"{folder}/alerts", ["uid", "window_start"], ALERT_SCHEMA)


def _start_alerts(spark, tables_dir, visits, time, folder, threshold, trigger) -> StreamingQuery:
    """Counts per user and pane live in the state store. The windows whose panes a micro-batch
    updated pass the threshold and an anti join with the member table read afresh."""
    panes = pane_counts(visits, ["uid"], time, WINDOW_S, SLIDE_S)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = window_counts(batch, ["uid"], WINDOW_S, SLIDE_S).where(F.col("cnt") >= threshold)
        alerts_table(folder).write_batch(non_members(counts, read_table(spark, tables_dir, "vip_user")), batch_id)

    return start(panes, f"{folder}/_checkpoints/alerts", sink, trigger)


def read_alerts(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Alerts written so far, without users who have become members since."""
    return non_members(alerts_table(folder).current(spark), read_table(spark, tables_dir, "vip_user"))


def start_potential_vips(
    spark: SparkSession, tables_dir: str, folder: str, source=None, trigger=None, threshold: int = THRESHOLD,
    copies: bool = True,
) -> StreamingQuery:
    """Order-page alerts on event-time windows (20 s sliding by 5 s) for non-members."""
    visits = _order_page_visits(_order_page_log(spark, tables_dir, source, copies), ["uid", "event_ts"])
    return _start_alerts(spark, tables_dir, visits, F.col("event_ts"), folder, threshold, trigger)


def stream_potential_vips(
    spark: SparkSession, tables_dir: str, workdir: str = None, source=None, threshold: int = THRESHOLD
) -> DataFrame:
    """Order-page alerts on event time once the topic is read to its end."""
    folder = job_folder(spark, "potential_vips", workdir)
    finish(start_potential_vips(spark, tables_dir, folder, source, AVAILABLE_NOW, threshold))
    return read_alerts(spark, tables_dir, folder)


def start_potential_vips_arrival(
    spark: SparkSession, tables_dir: str, folder: str, source=None, trigger=None, threshold: int = THRESHOLD,
    copies: bool = True,
) -> StreamingQuery:
    """Order-page alerts on processing-time windows, as a micro-batch job timed by its clock sees them.

    Each visit is timed by when its micro-batch runs, so a backlog that
    lands in one batch counts as simultaneous visits.
    """
    visits = _order_page_visits(_order_page_log(spark, tables_dir, source, copies), ["uid"])
    return _start_alerts(spark, tables_dir, visits, F.current_timestamp(), folder, threshold, trigger)


def stream_potential_vips_arrival(
    spark: SparkSession, tables_dir: str, workdir: str = None, source=None, threshold: int = THRESHOLD
) -> DataFrame:
    """Order-page alerts on processing time once the topic is read to its end."""
    folder = job_folder(spark, "potential_vips_arrival", workdir)
    finish(start_potential_vips_arrival(spark, tables_dir, folder, source, AVAILABLE_NOW, threshold))
    return read_alerts(spark, tables_dir, folder)


def progress_table(folder: str) -> KeyedChangelog:
    return KeyedChangelog(f"{folder}/progress", ["topic", "partition"], PROGRESS_SCHEMA)


def start_partition_progress(
    spark: SparkSession, tables_dir: str, folder: str, source=None, trigger=None
) -> StreamingQuery:
    """Per (topic, partition): least offset and greatest offset + 1 over every record."""
    progress = progress_of(log_stream(spark, tables_dir, source, copies=False))
    return start(progress, f"{folder}/_checkpoints/progress", progress_table(folder).write_batch, trigger)


def stream_partition_progress(
    spark: SparkSession, tables_dir: str, workdir: str = None, source=None
) -> DataFrame:
    """Offsets read per partition once the topic is read to its end."""
    folder = job_folder(spark, "partition_progress", workdir)
    finish(start_partition_progress(spark, tables_dir, folder, source, AVAILABLE_NOW))
    return progress_table(folder).current(spark)


def users_table(folder: str) -> KeyedChangelog:
    return KeyedChangelog(f"{folder}/users", ["dt", "region"], APPROX_SCHEMA)


def start_approx_daily_active_users(
    spark: SparkSession, tables_dir: str, folder: str, tz: str = "UTC", source=None, trigger=None
) -> StreamingQuery:
    """Estimated distinct users per (dt, region); the sketches live in the state store.

    Copies of a record do not change a sketch, so no positions are kept.
    """
    rows = cleanse.accepted(parsed_stream(log_stream(spark, tables_dir, source, copies=False), tz)).select("uid", "ip", "dt")
    located = with_region(rows, _ranges(spark, tables_dir))
    users = located.groupBy("dt", "region").agg(approx_distinct("uid").alias("users_est"))
    return start(users, f"{folder}/_checkpoints/users", users_table(folder).write_batch, trigger)


def stream_approx_daily_active_users(
    spark: SparkSession, tables_dir: str, workdir: str = None, tz: str = "UTC", source=None
) -> DataFrame:
    """Estimated distinct users per (dt, region) once the topic is read to its end."""
    folder = job_folder(spark, "approx_daily_active_users", workdir)
    finish(start_approx_daily_active_users(spark, tables_dir, folder, tz, source, AVAILABLE_NOW))
    return users_table(folder).current(spark)
