"""Sharding by best-fit-decreasing bin packing.

Equal texts form a group that no shard boundary divides. Groups are placed in
order of falling size, each into the shard with the least room that still
holds it. Only groups above a fixed fraction of a shard are placed one by one.
The many small ones are first gathered, by hash, into parcels of about that
fraction, so the list to pack has a bounded length at any corpus size.
"""

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viplens.llm.frames import free_name
from viplens.session import settled

# Bytes that storing a document takes besides its text.
ROW_OVERHEAD = 16

# Parcels for each shard: the smallest piece that packing moves is about
# 1/PARCELS of a shard.
PARCELS = 256

# Pieces in which the rows of a shard are numbered independently.
NUMBERING_PIECES = 1024


def best_fit(sizes: list, capacity: int) -> list:
    """The bin of each size, packed best-fit-decreasing into bins of one capacity.

    Open bins are kept in order of remaining room, so the tightest one that
    fits is found by bisection. A size above the capacity gets a bin of its
    own. Bins are numbered from 0 in the order in which they are opened.
    """
    bins, room, opened = [0] * len(sizes), [], 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, bins[i] = room.pop(at)
        else:
            left, bins[i], opened = max(capacity, sizes[i]), opened, opened + 1
        insort(room, (left - sizes[i], bins[i]))
    return bins


def pack_evenly(sizes: list, shards: int) -> list:
    """The bin of each size for a fixed number of bins of near equal fill.

    A size above an even share of what is left gets a bin of its own. The rest
    is packed with the least capacity, to one part in 10,000, for which the
    remaining bins suffice.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    left, alone = sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > left:
        left -= sizes[order[alone]]
        alone += 1
    rest, free = [sizes[i] for i in order[alone:]], shards - alone
    low, high, packed = -(-left // free), left, [0] * len(rest)
    while high - low > low // 10_000:
        middle = (low + high) // 2
        bins = best_fit(rest, middle)
        if max(bins, default=0) < free:
            high, packed = middle, bins
        else:
            low = middle + 1
    bins = list(range(alone)) + [alone + b for b in packed]
    return [b for _, b in sorted(zip(order, bins, strict=True))]


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for null) plus the overhead of a row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def with_shard(docs: DataFrame, shards: int, text: str = "text", parcels: int = PARCELS) -> DataFrame:
    """Add `shard` (int, 0 to `shards` - 1), with near equal stored bytes in each.

    Equal texts share a shard, and so do all null texts; a group larger than
    an even share fills a shard alone. A column already named `shard` is
    replaced; an empty table stays empty. The documents are not shuffled: they
    meet the packing plan, at most two rows for each parcel, in a broadcast.
    """
    spark, group = docs.sparkSession, F.xxhash64(text)
    group_, parcel_, own_ = (free_name(n, docs) for n in ("group_", "parcel_", "own_"))
    parcel = F.pmod(group, F.lit(shards * parcels))
    groups = settled(
        docs.groupBy(group.alias("group")).agg(F.sum(stored_size(F.col(text))).alias("size"))
    )
    total = groups.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") * (shards * parcels) > total
    pieces = (
        groups.withColumn("parcel", F.pmod("group", F.lit(shards * parcels)))
        .groupBy(is_large.alias("large"), F.when(is_large, F.col("group")).otherwise(F.col("parcel")).alias("key"))
        .agg(F.sum("size").alias("size"))
        .orderBy("large", "key")
        .collect()
    )
    columns = {
        "large_": pa.array([p["large"] for p in pieces], pa.bool_()),
        "key_": pa.array([p["key"] for p in pieces], pa.int64()),
        "shard": pa.array(pack_evenly([p["size"] for p in pieces], shards), pa.int32()),
    }
    plan = spark.createDataFrame(pa.table(columns))
    of_group = plan.where("large_").select(F.col("key_").alias(group_), F.col("shard").alias(own_))
    of_parcel = plan.where("not large_").select(F.col("key_").alias(parcel_), "shard")
    return (
        docs.drop("shard")
        .withColumn(group_, group)
        .withColumn(parcel_, parcel)
        .join(F.broadcast(of_group), group_, "left")
        .join(F.broadcast(of_parcel), parcel_, "left")
        .withColumn("shard", F.coalesce(own_, "shard"))
        .drop(group_, parcel_, own_)
    )


def with_slot(rows: DataFrame, key: str = "doc_id", pieces: int = NUMBERING_PIECES) -> DataFrame:
    """Add `slot` (long): the rows of each `shard` numbered from 0 without gaps.

    Each shard is cut into pieces by hash of the key. Pieces are numbered on
    their own, from where the pieces before them end, so no task holds a
    whole shard.
    """
    rows = settled(rows.withColumn("piece_", F.pmod(F.xxhash64(key), F.lit(pieces))))
    before = Window.partitionBy("shard").orderBy("piece_").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        rows.groupBy("shard", "piece_")
        .agg(F.count(F.lit(1)).alias("rows_"))
        .select("shard", "piece_", F.coalesce(F.sum("rows_").over(before), F.lit(0)).alias("first_"))
    )
    within = Window.partitionBy("shard", "piece_").orderBy(key)
    return (
        rows.withColumn("row_", F.row_number().over(within))
        .join(F.broadcast(first), ["shard", "piece_"])
        .withColumn("slot", F.col("first_") + F.col("row_") - 1)
        .drop("piece_", "row_", "first_")
    )
