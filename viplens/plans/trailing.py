"""Active users over any range of days, from one stored summary per day and region.

A summary is a sketch of the users seen. Sketches of several days combine into
one that counts a user once, so the log is read once, when a day is summarised.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viplens.plans.common import accepted_records, regional
from viplens.plans.insights import distinct_sketch
from viplens.session import checkpoint_root
from viplens.sinks.snapshots import Snapshots

WEEK, FOUR_WEEKS = 7, 28


def distinct_users(sketches) -> Column:
    """Estimated users of all the given sketches together; null ones do not count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double")


class DailyUsers:
    """Stored summaries: dt, region, users (a sketch). `folder` holds their snapshots."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.snapshots = spark, Snapshots(spark, folder)

    def read(self) -> DataFrame:
        return self.snapshots.read("users", self.spark.createDataFrame([], "dt date, region string, users binary"))

    def add(self, records: DataFrame) -> None:
        """Add records (uid, dt, region). Records that are known already change nothing."""
        new = records.groupBy("dt", "region").agg(distinct_sketch("uid").alias("users"))
        both = self.read().unionByName(new).groupBy("dt", "region")
        self.snapshots.replace(users=both.agg(F.hll_union_agg("users").alias("users")))

    def between(self, first: str, last: str) -> DataFrame:
        """Estimated users per region over the days from `first` to `last`, both included."""
        days = self.read().where(F.col("dt").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        return days.groupBy("region").agg(distinct_users("users").alias("users_est"))

    def trailing(self) -> DataFrame:
        """Per stored (dt, region), the estimated users of the 7 and 28 days that end with dt."""
        summaries = self.read()
        later = summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(FOUR_WEEKS - 1))))
        later = later.withColumn("dt", F.date_add("dt", F.col("age")))
        known = later.join(summaries.select("dt", "region"), ["dt", "region"], "left_semi")
        return known.groupBy("dt", "region").agg(
            distinct_users(F.when(F.col("age") < WEEK, F.col("users"))).alias("users_7d_est"),
            distinct_users("users").alias("users_28d_est"),
        )


def trailing_active_users(spark: SparkSession, tables_dir: str, tz: str = "UTC", store: str = None) -> DataFrame:
    """Weekly and four-weekly active users per day and region.

    The log's days are added to the summaries in `store` (a new folder under the
    session's checkpoints if none is given), and the result comes from these alone.
    """
    users = DailyUsers(spark, store or f"{checkpoint_root(spark)}/viplens/users-{uuid.uuid4().hex}")
    users.add(regional(spark, tables_dir, accepted_records(spark, tables_dir, tz, columns=["uid", "ip", "dt"])))
    return users.trailing()
