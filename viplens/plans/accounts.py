"""Accounts: one profile per user, memberships used from several places, and buyers who belong together."""

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viplens.functions.fields import field
from viplens.operators.geo import ipv4_to_number
from viplens.operators.links import components
from viplens.operators.members import with_member_flag
from viplens.plans.common import accepted_records, accepted_rows, regional, vip_users
from viplens.schemas import ORDER_PAGE, PURCHASE, UNKNOWN_REGION
from viplens.session import settled

# Seconds within which a change of region counts as use by somebody else.
SHARING_GAP_S = 600


def user_profiles(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """The current profile of every user with a uid, for marketing and support.

    Name and phone are the latest that are not empty. The home region is the
    one with most records; the unknown region only if there is no other.
    Columns: uid, user_name, phone, region, member, first_seen, last_seen,
    active_days, order_page_visits, purchases.
    """
    columns = ["uid", "user_name", "phone", "ip", "event_key", "event_time", "dt"]
    records = regional(spark, tables_dir, accepted_records(spark, tables_dir, tz, columns).where("uid <> ''"))

    def latest(name):
        return F.max(F.when(F.col(name) != "", F.struct("event_time", "partition", "offset", name))).alias(name)

    def count(event_key):
        return F.count(F.when(F.col("event_key") == event_key, 1))

    # At most one row a day and region is left of a user before rows meet by user.
    days = records.groupBy("uid", "region", "dt").agg(
        latest("user_name"),
        latest("phone"),
        F.count(F.lit(1)).alias("records"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        count(ORDER_PAGE).alias("order_page_visits"),
        count(PURCHASE).alias("purchases"),
    )
    days = days.withColumn("in_region", F.sum("records").over(Window.partitionBy("uid", "region")))
    rank = F.struct(F.col("region") == UNKNOWN_REGION, -F.col("in_region"), "region")
    profiles = days.groupBy("uid").agg(
        F.coalesce(F.max("user_name")["user_name"], F.lit("")).alias("user_name"),
        F.coalesce(F.max("phone")["phone"], F.lit("")).alias("phone"),
        F.min_by("region", rank).alias("region"),
        F.timestamp_seconds(F.min("first_seen")).alias("first_seen"),
        F.timestamp_seconds(F.max("last_seen")).alias("last_seen"),
        F.count_distinct("dt").alias("active_days"),
        F.sum("order_page_visits").alias("order_page_visits"),
        F.sum("purchases").alias("purchases"),
    )
    return with_member_flag(profiles, vip_users(spark, tables_dir)).select(
        "uid", "user_name", "phone", "region", "member", "first_seen", "last_seen",
        "active_days", "order_page_visits", "purchases",
    )


def shared_memberships(spark: SparkSession, tables_dir: str, gap: int = SHARING_GAP_S) -> DataFrame:
    """Members whose account is used in one region at most `gap` seconds after another.

    `conflicts` counts the seconds at which that happens. Addresses without a
    known region say nothing. Columns: uid, conflicts, first_conflict,
    last_conflict.
    """
    uses = accepted_rows(spark, tables_dir).select("uid", "ip", "event_time").where("uid <> ''")
    uses = uses.join(vip_users(spark, tables_dir).select("uid"), "uid", "left_semi")
    region = F.rtrim("region").alias("region")
    placed = regional(spark, tables_dir, uses).select("uid", "event_time", region).where(F.col("region") != UNKNOWN_REGION)
    seconds = placed.groupBy("uid", "event_time").agg(F.min("region").alias("low"), F.max("region").alias("high"))
    by_time = Window.partitionBy("uid").orderBy("event_time")
    # Where the region changes, the second before was the last one elsewhere, and stays so until the next change.
    changed = (F.lag("low").over(by_time) != F.col("high")) | (F.lag("high").over(by_time) != F.col("low"))
    elsewhere = F.last(F.when(F.col("changed"), F.col("before")), ignorenulls=True).over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    compared = seconds.withColumn("changed", changed).withColumn("before", F.lag("event_time").over(by_time))
    conflicts = compared.withColumn("elsewhere", elsewhere).where(
        (F.col("low") != F.col("high")) | (F.col("event_time") - F.col("elsewhere") <= gap)
    )
    return conflicts.groupBy("uid").agg(
        F.count(F.lit(1)).alias("conflicts"),
        F.timestamp_seconds(F.min("event_time")).alias("first_conflict"),
        F.timestamp_seconds(F.max("event_time")).alias("last_conflict"),
    )


def linked_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers who share an address or phone, directly or through other buyers.

    Phones are compared as received, since masked ones would link strangers.
    Only a hash of them leaves the task that reads them, with a key that is
    drawn for each run and kept nowhere. Columns: uid, group_uid (the smallest
    uid of the group), group_size.
    """
    phone, key = field(F.col("_fields"), "phone"), secrets.token_hex(32)
    traits = F.array(
        ipv4_to_number(F.col("ip")).cast("string"),
        F.when(phone != "", F.sha2(F.concat(F.lit(key), phone), 256)),
    )
    uses = accepted_rows(spark, tables_dir, carry=("_fields",)).where("uid <> ''")
    uses = uses.select("uid", (F.col("event_key") == PURCHASE).alias("bought"), F.explode(traits).alias("trait"))
    # A purchase without a usable address or phone still makes a buyer, so null traits stay for now.
    uses = settled(uses.groupBy("uid", "trait").agg(F.max("bought").alias("bought")))
    buyers = uses.where("bought").select("uid").distinct()
    traits = uses.where("trait is not null").select("uid", "trait").join(buyers, "uid", "left_semi")
    shared = traits.groupBy("trait").agg(F.min("uid").alias("least"), F.max("uid").alias("most")).where("least <> most")
    links = traits.join(shared, "trait").select(F.col("uid").alias("a"), F.col("least").alias("b"))
    groups = settled(components(links))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("uid"), F.col("component").alias("group_uid"), "group_size"
    )
