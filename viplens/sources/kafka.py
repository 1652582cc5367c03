"""Options for Spark's Kafka source, the production form of the log reader.

The streaming jobs accept any streaming DataFrame with the Kafka record
columns; these builders produce the options that read the live topic, either
by subscription from the earliest offset or from stored per-partition
positions (partitions without one start at the beginning).
"""

import json


def kafka_subscribe_options(
    bootstrap_servers: str, topics, starting="earliest", fail_on_data_loss: bool = True
) -> dict:
    """Subscribe to one or more topics (list or comma-separated text).

    A query fails if offsets it has not read have expired, unless told otherwise.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    if not topics:
        raise ValueError("at least one topic is required")
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }


def kafka_assign_options(
    bootstrap_servers: str, topic: str, positions: dict, partitions, fail_on_data_loss: bool = True
) -> dict:
    """Read exactly `partitions` of `topic`, each from its stored next offset.

    `positions` maps partition -> next offset to read. A partition with no
    stored position starts at the earliest offset (-2 in Kafka's JSON form).
    """
    parts = sorted(set(int(p) for p in partitions))
    start = {str(p): int(positions[p]) if p in positions else -2 for p in parts}
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "assign": json.dumps({topic: parts}),
        "startingOffsets": json.dumps({topic: start}),
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }


def kafka_records(frame):
    """Project a Kafka source frame to the log's record columns (payload as text)."""
    from pyspark.sql import functions as F

    return frame.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def stored_positions(spark, tables_dir: str, topic: str) -> dict:
    """partition -> next offset from the stored positions table (a few rows per partition)."""
    from pyspark.sql import functions as F

    from viplens.sources.tables import read_table

    rows = (
        read_table(spark, tables_dir, "topic_offset")
        .where(F.col("topic") == topic)
        .select("part_id", "offset")
        .distinct()
        .collect()
    )
    return {r["part_id"]: r["offset"] for r in rows}


def kafka_resume_options(spark, tables_dir: str, bootstrap_servers: str, topic: str, partitions) -> dict:
    """Options reading `partitions` of `topic` from the stored positions, else the earliest."""
    return kafka_assign_options(
        bootstrap_servers, topic, stored_positions(spark, tables_dir, topic), partitions
    )
