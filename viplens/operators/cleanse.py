"""Validate, type and cleanse user-action payloads.

A record is rejected for the first reason that applies:

- ``field_count``: null payload, or not exactly 17 fields after trailing
  tabs are removed;
- ``bad_phone``: the phone has 1 to 6 characters and cannot be masked;
- ``bad_number``: level, is_vip, video_id or video_length is not a strict
  32-bit integer, or start/end video time not a strict 64-bit integer;
- ``bad_event_time``: event time not strict digits in 0..253402214399.

Accepted records carry typed fields, the masked phone, the repaired user
name, ``event_ts`` (the event time as an instant) and ``dt`` (its day in the
chosen zone). Rejected records keep only their position and reason, never
the payload, which holds unmasked personal data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viplens.functions.fields import (
    field,
    mask_phone,
    payload_fields,
    repair_user_name,
    strict_integer,
)
from viplens.functions.time import epoch_day, valid_event_time
from viplens.schemas import FIELD_COUNT, PAYLOAD_FIELDS, POSITION

FIELD_COUNT_REASON = "field_count"
BAD_PHONE = "bad_phone"
BAD_NUMBER = "bad_number"
BAD_EVENT_TIME = "bad_event_time"
REASONS = [FIELD_COUNT_REASON, BAD_PHONE, BAD_NUMBER, BAD_EVENT_TIME]

_NUMERIC = [(i, name, t) for i, (name, t) in enumerate(PAYLOAD_FIELDS) if t in ("int", "long")]
_EVENT_TIME_INDEX = FIELD_COUNT - 1

RECORD_COLUMNS = (
    POSITION
    + [name for name, _ in PAYLOAD_FIELDS]
    + ["event_ts", "dt"]
)


def split_payload(records: DataFrame, value: str = "value") -> DataFrame:
    """Add `_fields` (payload split on tabs) and `_n` (field count, -1 when null).

    The split runs once per row: it is produced by a one-element explode, a
    generator that Catalyst does not inline into each later field access or
    pushed-down filter (an aliased column would be re-split per use).
    """
    once = F.explode(F.array(payload_fields(F.col(value))))
    return records.select("*", once.alias("_fields")).withColumn(
        "_n", F.coalesce(F.size("_fields"), F.lit(-1))
    )


def well_formed(fields_n: Column) -> Column:
    return fields_n == FIELD_COUNT


def reject_reason(fields: Column, n: Column) -> Column:
    """First failing rule for a split payload, or null when the record is accepted."""
    phone_len = F.length(field(fields, "phone"))
    bad_number = F.lit(False)
    for i, _, t in _NUMERIC:
        if i == _EVENT_TIME_INDEX:
            continue
        bad_number = bad_number | strict_integer(field(fields, i), t).isNull()
    return (
        F.when(~well_formed(n), F.lit(FIELD_COUNT_REASON))
        .when(phone_len.between(1, 6), F.lit(BAD_PHONE))
        .when(bad_number, F.lit(BAD_NUMBER))
        .when(valid_event_time(field(fields, _EVENT_TIME_INDEX)).isNull(), F.lit(BAD_EVENT_TIME))
    )


def parse_records(
    records: DataFrame, tz: str = "UTC", carry=("timestamp",), event_keys=None
) -> DataFrame:
    """Typed, cleansed columns plus `reason` (null when accepted).

    Payload columns of rejected rows are null, so the frame can be written
    as one table and split by `reason` without leaking raw values. `carry`
    names record columns kept alongside (the arrival timestamp by default).
    `event_keys` keeps only these kinds of events, before any further check.
    """
    split = split_payload(records)
    fields, n = F.col("_fields"), F.col("_n")
    if event_keys:
        split = split.where(field(fields, "event_key").isin(*event_keys))
    # The reason is materialised by a generator, like the split, so the
    # filter and the 17 guarded columns read it instead of re-deriving it.
    once = F.explode(F.array(reject_reason(fields, n)))
    split = split.select("*", once.alias("reason"))
    ok = F.col("reason").isNull()
    cols = [F.col(c) for c in POSITION] + [F.col(c) for c in carry]
    for i, (name, t) in enumerate(PAYLOAD_FIELDS):
        raw = field(fields, i)
        if name == "event_time":
            typed = valid_event_time(raw)
        elif t in ("int", "long"):
            typed = strict_integer(raw, t)
        elif name == "phone":
            typed = mask_phone(raw)
        elif name == "user_name":
            typed = repair_user_name(raw)
        else:
            typed = raw
        cols.append(F.when(ok, typed).alias(name))
    cols.append(F.col("reason"))
    parsed = split.select(*cols)
    return parsed.withColumn("event_ts", F.timestamp_seconds("event_time")).withColumn(
        "dt", epoch_day(F.col("event_time"), tz)
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*POSITION, "reason")


def cleansed_line(frame: DataFrame, raw_value: str = "value") -> Column:
    """The 17 received fields joined by tabs, name repaired and phone masked.

    Numbers keep their received text (for example '+4'); no trailing tab.
    Expects `_fields` from `split_payload` on the same frame.
    """
    fields = F.col("_fields")
    parts = []
    for i, (name, _) in enumerate(PAYLOAD_FIELDS):
        raw = field(fields, i)
        if name == "phone":
            raw = mask_phone(raw)
        elif name == "user_name":
            raw = repair_user_name(raw)
        parts.append(raw)
    return F.concat_ws("\t", *parts)
