"""Membership tests against the paid-member table, by exact uid text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def member_uids(vip_user: DataFrame) -> DataFrame:
    return vip_user.select("uid")


def non_members(frame: DataFrame, vip_user: DataFrame, uid: str = "uid") -> DataFrame:
    """Rows whose uid equals no member uid (no trimming; repeats change nothing).

    A left anti join: the member side is not deduplicated first because the
    anti join ignores repeats, and the optimizer broadcasts it when its
    measured size is small.
    """
    members = member_uids(vip_user).withColumnRenamed("uid", "_m_uid")
    return frame.join(members, F.col(uid) == F.col("_m_uid"), "left_anti")


def with_member_flag(frame: DataFrame, vip_user: DataFrame, uid: str = "uid") -> DataFrame:
    """Add boolean `member`: the uid equals some member uid."""
    members = member_uids(vip_user).distinct().select(
        F.col("uid").alias("_m_uid"), F.lit(True).alias("_m")
    )
    joined = frame.join(members, F.col(uid) == F.col("_m_uid"), "left")
    return joined.withColumn("member", F.coalesce("_m", F.lit(False))).drop("_m_uid", "_m")
