"""Declared schemas and field layout of the user-action log."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic that carries user actions; other topics (heartbeats) are not events.
ACTION_TOPIC = "user_action_log"

# Region reported when an address is malformed or lies in no range ("unknown").
UNKNOWN_REGION = "未知"

# Event keys the jobs select on (compared as exact text).
PURCHASE = "completeOrder"
ORDER_PAGE = "enterOrderPage"
VIDEO_START = "startVideo"
VIDEO_END = "endVideo"

# Kafka-style record columns of the landed log.
LOG_SCHEMA = StructType(
    [
        StructField("topic", StringType(), False),
        StructField("partition", IntegerType(), False),
        StructField("offset", LongType(), False),
        StructField("timestamp", TimestampType(), False),
        StructField("key", StringType(), True),
        StructField("value", StringType(), True),
    ]
)

POSITION = ["topic", "partition", "offset"]

# The 17 payload fields in wire order, with their typed form.
# Integer fields are 32-bit, long fields 64-bit; the rest stay text.
PAYLOAD_FIELDS = [
    ("uid", "string"),
    ("user_name", "string"),
    ("gender", "string"),
    ("level", "int"),
    ("is_vip", "int"),
    ("os", "string"),
    ("channel", "string"),
    ("net_config", "string"),
    ("ip", "string"),
    ("phone", "string"),
    ("video_id", "int"),
    ("video_length", "int"),
    ("start_video_time", "long"),
    ("end_video_time", "long"),
    ("version", "string"),
    ("event_key", "string"),
    ("event_time", "long"),
]
FIELD_COUNT = len(PAYLOAD_FIELDS)
FIELD_INDEX = {name: i for i, (name, _) in enumerate(PAYLOAD_FIELDS)}

# Largest accepted event time: 9999-12-30 23:59:59 UTC in epoch seconds.
MAX_EVENT_TIME = 253402214399

IP_RANGES_SCHEMA = StructType(
    [
        StructField("ip_start", LongType(), False),
        StructField("ip_end", LongType(), False),
        StructField("region", StringType(), False),
    ]
)

VIP_USER_SCHEMA = StructType(
    [
        StructField("uid", StringType(), False),
        StructField("opened_at", TimestampType(), True),
    ]
)

VIP_MEMBERSHIP_SCHEMA = StructType(
    [
        StructField("uid", StringType(), False),
        StructField("started_at", TimestampType(), False),
        StructField("ended_at", TimestampType(), True),
    ]
)

TOPIC_OFFSET_SCHEMA = StructType(
    [
        StructField("topic", StringType(), False),
        StructField("part_id", IntegerType(), False),
        StructField("offset", LongType(), False),
    ]
)

DAILY_COUNTS_SCHEMA = StructType(
    [
        StructField("province", StringType(), False),
        StructField("cnt", LongType(), False),
        StructField("dt", StringType(), False),
    ]
)

TABLE_SCHEMAS = {
    "action_log": LOG_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
    "vip_user": VIP_USER_SCHEMA,
    "vip_membership": VIP_MEMBERSHIP_SCHEMA,
    "topic_offset": TOPIC_OFFSET_SCHEMA,
    "vip_increment_analysis": DAILY_COUNTS_SCHEMA,
}
