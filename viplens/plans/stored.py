"""Stored daily totals and consumer positions, kept together in one set of snapshots.

Both start from the tables folder's `vip_increment_analysis` and `topic_offset`.
A run replaces them in one step, so readers see the old tables or the new ones.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viplens.plans.topic import merge_positions, next_positions
from viplens.schemas import ACTION_TOPIC
from viplens.session import checkpoint_root
from viplens.sinks.snapshots import Snapshots
from viplens.sources.log import from_stored_positions
from viplens.sources.tables import read_table


class DailyStore:
    """`folder` holds the snapshots; without one, a new folder under the session's checkpoints does."""

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str = None):
        self.snapshots = Snapshots(spark, folder or f"{checkpoint_root(spark)}/viplens/stored-{uuid.uuid4().hex}")
        self._first_counts = read_table(spark, tables_dir, "vip_increment_analysis")
        self._first_positions = read_table(spark, tables_dir, "topic_offset")

    def counts(self) -> DataFrame:
        """Stored totals: province, cnt, dt."""
        return self.snapshots.read("daily_counts", self._first_counts)

    def positions(self) -> DataFrame:
        """Next offset to read: topic, part_id, offset."""
        return self.snapshots.read("positions", self._first_positions)

    def save(self, counts: DataFrame = None, positions: DataFrame = None) -> None:
        """Replace the given tables together; the other one stays as it is."""
        self.snapshots.replace(
            daily_counts=self.counts() if counts is None else counts,
            positions=self.positions() if positions is None else positions,
        )

    def upsert_counts(self, new_counts: DataFrame) -> None:
        """Replace the stored totals of the (region, dt) in `new_counts`."""
        self.save(counts=merge_daily_counts(self.counts(), new_counts))

    def take_unread(self, log: DataFrame, handle, topic: str = ACTION_TOPIC) -> None:
        """Pass the records past the stored positions to `handle`, then store where to go on.

        If `handle` fails, the positions stay, and the next call passes the same records again.
        """
        unread = from_stored_positions(log, self.positions(), topic)
        handle(unread)
        self.save_positions(unread, topic)

    def save_positions(self, read: DataFrame, topic: str = ACTION_TOPIC) -> None:
        """Store where to go on after `read`; call it once those records are dealt with."""
        self.save(positions=merge_positions(self.positions(), next_positions(read, topic)))


def stored_form(new_counts: DataFrame) -> DataFrame:
    """Counts per (dt, region) with the stored table's columns."""
    return new_counts.select(
        F.col("region").alias("province"),
        F.col("cnt").cast("long").alias("cnt"),
        F.date_format("dt", "yyyy-MM-dd").alias("dt"),
    )


def merge_daily_counts(stored: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Upsert: new (province, dt) totals replace stored ones; other stored rows stay.

    `new_counts` has dt (date), region, cnt. Replaying the same new rows
    gives the same table. Both sides shuffle on (province, dt) once.
    """
    new_rows = stored_form(new_counts)
    kept = stored.select("province", "cnt", "dt").join(new_rows, ["province", "dt"], "left_anti")
    return kept.unionByName(new_rows).select("province", "cnt", "dt")


def add_daily_counts(stored: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Stored totals with the counts of further records added."""
    both = stored.select("province", "cnt", "dt").unionByName(stored_form(new_counts))
    return both.groupBy("province", "dt").agg(F.sum("cnt").alias("cnt"))
