"""The landed action log: records of one topic, topic scans and incremental reads.

The landed table may hold a record twice at the same (topic, partition,
offset) when a consumer replayed it; such copies are identical, so one row
per position is the record. Producer retries at new offsets are separate
records and are kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viplens.schemas import ACTION_TOPIC, LOG_SCHEMA, POSITION
from viplens.sources.tables import read_table


def action_records(log: DataFrame, topic: str = ACTION_TOPIC) -> DataFrame:
    """Rows of one topic (no deduplication yet; callers project first)."""
    return log.where(F.col("topic") == F.lit(topic))


def one_per_position(frame: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Call it after projecting to the columns a job needs, so the shuffle
    carries narrow rows. Copies at a position are identical in every column,
    and every projected column derives from the row alone, so a plain
    `distinct` is the same as deduplicating on the position; it plans as a
    hash aggregate with map-side combining instead of a sort-based `first`.
    The position is part of the key, so no hot value exists.
    """
    missing = [c for c in POSITION if c not in frame.columns]
    if missing:
        raise ValueError(f"position columns missing: {missing}")
    return frame.distinct()


def scan_topic(spark: SparkSession, tables_dir: str, topic: str = ACTION_TOPIC) -> DataFrame:
    """All records of `topic` from its earliest offset, one per position, nulls kept."""
    log = read_table(spark, tables_dir, "action_log")
    rows = action_records(log, topic).select("partition", "offset", "timestamp", "key", "value")
    return rows.distinct()


def from_stored_positions(records: DataFrame, stored: DataFrame, topic: str = ACTION_TOPIC) -> DataFrame:
    """Records of `topic` at or after each partition's stored next offset.

    `stored` has the positions table's columns (topic, part_id, offset). A
    partition with no stored row is read whole; a position below the first
    offset reads it whole and one at its end reads nothing. The positions
    are a few rows per partition; the join works on tables and, as a
    stream-static join, on live streams.
    """
    starts = (
        stored.where(F.col("topic") == F.lit(topic))
        .select(F.col("part_id").alias("partition"), F.col("offset").alias("_start_offset"))
        .dropDuplicates(["partition"])
    )
    joined = action_records(records, topic).join(starts, "partition", "left")
    kept = joined.where(
        F.col("offset") >= F.coalesce(F.col("_start_offset"), F.lit(0).cast("long"))
    )
    return kept.drop("_start_offset")


def resume_from_progress(
    spark: SparkSession, tables_dir: str, topic: str = ACTION_TOPIC
) -> DataFrame:
    """Records of `topic` at or after each partition's stored next offset, one per position."""
    log = read_table(spark, tables_dir, "action_log")
    stored = read_table(spark, tables_dir, "topic_offset")
    rows = from_stored_positions(log, stored, topic)
    return rows.select("partition", "offset", "timestamp", "key", "value").distinct()


def read_log_stream(
    spark: SparkSession,
    path: str,
    file_glob: str = None,
    max_files_per_trigger: int = None,
) -> DataFrame:
    """The landed log as a stream of files with the Kafka record columns.

    `path` is a folder of Parquet files; `file_glob` narrows it to matching
    file names (for example one `action_log.parquet` in a tables folder). In
    production the same jobs take a Kafka source instead (see `kafka`).
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
