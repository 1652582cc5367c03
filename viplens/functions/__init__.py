"""Column expressions: payload fields, strict numbers, masking, days, IPv4."""

from viplens.functions.fields import (
    field,
    mask_phone,
    payload_fields,
    repair_user_name,
    strict_integer,
    strict_integer_text,
)
from viplens.functions.ip import ipv4_to_number
from viplens.functions.time import (
    arrival_seconds,
    day_start_seconds,
    epoch_day,
    floor_to_seconds,
    valid_event_time,
)

__all__ = [
    "arrival_seconds",
    "day_start_seconds",
    "epoch_day",
    "field",
    "floor_to_seconds",
    "ipv4_to_number",
    "mask_phone",
    "payload_fields",
    "repair_user_name",
    "strict_integer",
    "strict_integer_text",
    "valid_event_time",
]
