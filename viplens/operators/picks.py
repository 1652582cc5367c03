"""First record of a group by Kafka position, as an aggregation.

`min_by` over a struct keeps the record with the lowest (partition, offset)
per group. Unlike a row_number window, it combines partially before the
shuffle, so one huge group (a crawler uid) never lands whole in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_position(frame: DataFrame, keys, columns) -> DataFrame:
    """One row per `keys`: the row with the least (partition, offset).

    Output: keys, then `columns` (which should include partition and offset
    when the caller wants them).
    """
    picked = frame.groupBy(*keys).agg(
        F.min_by(F.struct(*columns), F.struct("partition", "offset")).alias("_first")
    )
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])
