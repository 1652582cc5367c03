"""Source options and declared-schema reads."""

import json

from tests.conftest import write_tables
from viplens.schemas import LOG_SCHEMA
from viplens.sources.kafka import (
    kafka_assign_options,
    kafka_resume_options,
    kafka_subscribe_options,
)
from viplens.sources.tables import read_table


def test_subscribe_options():
    opts = kafka_subscribe_options("b1:9092,b2:9092", ["online", "user_action_log"])
    assert opts["subscribe"] == "online,user_action_log"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"


def test_assign_from_positions():
    opts = kafka_assign_options("b:9092", "user_action_log", {0: 120, 2: 7}, [2, 0, 1])
    assert json.loads(opts["assign"]) == {"user_action_log": [0, 1, 2]}
    assert json.loads(opts["startingOffsets"]) == {"user_action_log": {"0": 120, "1": -2, "2": 7}}


def test_resume_options_read_stored_positions(spark, tmp_path):
    tables = write_tables(
        spark, tmp_path, action_log=[],
        topic_offset=[("user_action_log", 0, 10), ("user_action_log", 3, 4), ("old_topic", 1, 99)],
    )
    opts = kafka_resume_options(spark, tables, "b:9092", "user_action_log", [0, 1, 3])
    assert json.loads(opts["startingOffsets"]) == {"user_action_log": {"0": 10, "1": -2, "3": 4}}


def test_declared_schema(spark, sf0001):
    log = read_table(spark, sf0001, "action_log")
    assert [f.name for f in log.schema.fields] == [f.name for f in LOG_SCHEMA.fields]
