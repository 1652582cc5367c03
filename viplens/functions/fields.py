"""Payload splitting and per-field cleansing as built-in column expressions.

Everything here stays inside whole-stage codegen: no Python runs per row.
All expressions are safe on malformed rows (out-of-range index, bad number),
because Catalyst may evaluate them before the validity filter.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viplens.schemas import FIELD_INDEX

TAB = "\t"

# Optional sign plus ASCII digits, nothing else (no blanks, no decimals).
# \A and \z anchor the whole text; '$' would also match before a final newline.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def payload_fields(value: Column) -> Column:
    """Split a payload on tabs after removing trailing tabs.

    Trailing empty fields are dropped (two trailing tabs still give 17
    fields) while a trailing tab followed by a newline keeps its extra field.
    A null payload gives a null array.
    """
    return F.split(F.rtrim(value, F.lit(TAB)), TAB)


def field(fields: Column, name_or_index) -> Column:
    """Field by name or 0-based index; null when the array is too short."""
    index = FIELD_INDEX[name_or_index] if isinstance(name_or_index, str) else name_or_index
    return F.get(fields, index)


def strict_integer_text(text: Column) -> Column:
    """True when the text is an optional sign plus ASCII digits."""
    return F.coalesce(text.rlike(SIGNED_DIGITS), F.lit(False))


def strict_integer(text: Column, type_name: str = "int") -> Column:
    """Parse a strict integer ('int' or 'long'); null when malformed or out of range."""
    return F.when(strict_integer_text(text), text.try_cast(type_name))


def mask_phone(phone: Column) -> Column:
    """Keep the first 3 characters, then 'xxxx', then everything from index 7.

    Empty stays empty; 1 to 6 characters cannot be masked and give null.
    Lengths count Unicode code points, so the result is as long as the input.
    """
    n = F.length(phone)
    return (
        F.when(n == 0, F.lit(""))
        .when(n >= 7, F.overlay(phone, F.lit("xxxx"), 4, 4))
        .otherwise(F.lit(None).cast("string"))
    )


def repair_user_name(name: Column) -> Column:
    """Remove every line feed; carriage returns and all other text stay."""
    return F.replace(name, F.lit("\n"), F.lit(""))
