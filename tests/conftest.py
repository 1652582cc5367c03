import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from viplens.schemas import TABLE_SCHEMAS
from viplens.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("viplens-tests")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


T0 = dt.datetime(2019, 4, 7, 16, 0, 0, tzinfo=dt.timezone.utc)


def line(**overrides):
    """A payload line; fields default to a valid purchase at 1554652800."""
    fields = {
        "uid": "u1", "user_name": "alice", "gender": "F", "level": "3", "is_vip": "0",
        "os": "android", "channel": "store", "net_config": "wifi", "ip": "10.1.0.1",
        "phone": "13812345678", "video_id": "7", "video_length": "300",
        "start_video_time": "0", "end_video_time": "0", "version": "1.0",
        "event_key": "completeOrder", "event_time": "1554652800",
    }
    fields.update(overrides)
    return "\t".join(fields.values())


def log_row(value, offset, partition=0, ts=None, topic="user_action_log", key="u1"):
    return (topic, partition, offset, ts or T0, key, value)


def write_tables(spark, folder, **tables):
    """Write small tables (lists of tuples) as `<name>.parquet` under `folder`."""
    defaults = {
        "ip_ranges": [(167837696, 167903231, "North"), (167903232, 167968767, "South")],
        "vip_user": [("m1", None)],
        "vip_membership": [],
        "topic_offset": [],
        "vip_increment_analysis": [],
    }
    defaults.update(tables)
    for name, rows in defaults.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(str(folder), f"{name}.parquet")
        )
    return str(folder)
