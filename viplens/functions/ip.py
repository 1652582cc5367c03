"""Dotted IPv4 text to its unsigned 32-bit number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated parts of 1 to 3 ASCII digits, nothing else.
DOTTED_QUAD = r"\A([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a well-formed address, else null.

    Well formed: four parts, each 1 to 3 ASCII digits with value at most 255;
    blanks, IPv6 forms and missing parts give null.
    """
    parts = [F.regexp_extract(ip, DOTTED_QUAD, i).try_cast("long") for i in range(1, 5)]
    shaped = F.coalesce(ip.rlike(DOTTED_QUAD), F.lit(False))
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(shaped & in_range, number)
