"""Readers for the landed log, its dimensions and the live topic."""

from viplens.sources.kafka import kafka_assign_options, kafka_subscribe_options
from viplens.sources.log import (
    action_records,
    read_log_stream,
    resume_from_progress,
    scan_topic,
)
from viplens.sources.tables import read_table, table_path

__all__ = [
    "action_records",
    "kafka_assign_options",
    "kafka_subscribe_options",
    "read_log_stream",
    "read_table",
    "resume_from_progress",
    "scan_topic",
    "table_path",
]
