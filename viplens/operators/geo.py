"""IP-to-region lookup as a bucketed range join.

A bare `ip BETWEEN ip_start AND ip_end` plans as a nested-loop join costing
events x ranges. Each range is instead exploded over the /16 blocks it
touches (at most 65,536 extra rows for disjoint ranges), and events join on
equality of their /16 block plus the `between` test: a hash join, with the
range side broadcast only when its measured row count allows.

Ranges must be disjoint or an address would match twice; the lookup refuses
a range table with overlaps before it joins anything.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viplens.functions.ip import ipv4_to_number
from viplens.schemas import UNKNOWN_REGION

MAX_IPV4 = 4294967295
BLOCK_BITS = 16

# Most exploded range rows the lookup will broadcast; beyond it the join
# shuffles both sides on the /16 block (AQE splits a hot block).
BROADCAST_RANGE_ROWS = 2_000_000


class OverlappingRangesError(ValueError):
    """The range table has two ranges sharing an address."""


def _usable(ranges: DataFrame) -> DataFrame:
    return ranges.where(
        (F.col("ip_start") <= F.col("ip_end"))
        & (F.col("ip_start") >= 0)
        & (F.col("ip_end") <= MAX_IPV4)
    )


def _block(address: Column) -> Column:
    """The /16 block of an address; numbers beyond the first or last address count as that address."""
    return F.shiftright(F.least(F.greatest(address, F.lit(0)), F.lit(MAX_IPV4)), BLOCK_BITS)


def _by_block(ranges: DataFrame) -> DataFrame:
    block = F.explode(F.sequence(_block(F.col("ip_start")), _block(F.col("ip_end"))))
    return ranges.select(block.alias("block"), *ranges.columns)


def range_blocks(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it touches): block, ip_start, ip_end, region."""
    return _by_block(_usable(ranges).select("ip_start", "ip_end", "region"))


def _flag_overlaps(blocks: DataFrame) -> DataFrame:
    """Mark ranges whose start falls inside an earlier-starting range.

    Within each /16 block, ranges are clipped to the block and ordered by
    start; a range overlaps a predecessor exactly when its clipped start is
    at most the running maximum of earlier clipped ends. Work is per block,
    so no single task sees the whole table.
    """
    lo = F.shiftleft(F.col("block"), BLOCK_BITS)
    hi = lo + (2**BLOCK_BITS - 1)
    clipped = blocks.withColumn("c_start", F.greatest("ip_start", lo)).withColumn(
        "c_end", F.least("ip_end", hi)
    )
    w = (
        Window.partitionBy("block")
        .orderBy("c_start", "ip_start", "ip_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return clipped.withColumn("prev_end", F.max("c_end").over(w)).withColumn(
        "overlaps", F.coalesce(F.col("c_start") <= F.col("prev_end"), F.lit(False))
    )


def overlapping_pairs(ranges: DataFrame) -> DataFrame:
    """Pairs of ranges sharing an address: (ip_start, other_start), smaller start first.

    Ranges that reach beyond the IPv4 addresses take part with the addresses
    they hold. A range stored more than once is reported once for that.

    Each range that starts inside an earlier one meets the ranges of the block
    it starts in, so a pair is found once.
    """
    spans = (
        ranges.where((F.col("ip_start") <= F.col("ip_end")) & (F.col("ip_start") <= MAX_IPV4) & (F.col("ip_end") >= 0))
        .groupBy("ip_start", "ip_end")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    repeated = spans.where("copies > 1").select("ip_start", F.col("ip_start").alias("other_start"))
    flagged = _flag_overlaps(_by_block(spans.select("ip_start", "ip_end")))
    earlier = flagged.select("block", "ip_start", "ip_end")
    later = flagged.where(F.col("overlaps") & (F.col("block") == _block(F.col("ip_start")))).select(
        "block", F.col("ip_start").alias("other_start"), F.col("ip_end").alias("other_end")
    )
    pairs = later.join(earlier, "block").where(
        (F.struct("ip_start", "ip_end") < F.struct("other_start", "other_end"))
        & (F.col("ip_end") >= F.greatest(F.col("other_start"), F.lit(0)))
    )
    return repeated.unionByName(pairs.select("ip_start", "other_start"))


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Problems that break the lookup: reversed, out of range, overlapping.

    Columns: problem, ip_start, other_start (null except for overlaps).
    """
    reversed_ = ranges.where(F.col("ip_start") > F.col("ip_end")).select(
        F.lit("reversed").alias("problem"),
        "ip_start",
        F.lit(None).cast("long").alias("other_start"),
    )
    outside = ranges.where(
        (F.col("ip_start") < 0)
        | (F.col("ip_start") > MAX_IPV4)
        | (F.col("ip_end") < 0)
        | (F.col("ip_end") > MAX_IPV4)
    ).select(
        F.lit("out_of_range").alias("problem"),
        "ip_start",
        F.lit(None).cast("long").alias("other_start"),
    )
    overlap = overlapping_pairs(ranges).select(
        F.lit("overlap").alias("problem"), "ip_start", "other_start"
    )
    return reversed_.unionByName(outside).unionByName(overlap)


def checked_range_blocks(ranges: DataFrame) -> tuple:
    """Exploded ranges plus their row count, refusing overlapping ranges (eager).

    Used where a caller wants the refusal before building a plan; the
    lookup itself checks lazily inside its own job (see `with_region`).
    """
    blocks = range_blocks(ranges)
    stats = _flag_overlaps(blocks).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("overlaps"), 1)).alias("overlaps"),
    ).first()
    if stats["overlaps"]:
        raise OverlappingRangesError(
            f"{stats['overlaps']} range(s) overlap an earlier range; run validate_ranges"
        )
    return blocks, stats["rows"]


OVERLAP_MESSAGE = "ip_ranges holds overlapping ranges; run validate_ranges"


def guarded_range_blocks(ranges: DataFrame) -> DataFrame:
    """Exploded ranges whose region fails the query if any range overlaps another.

    The check is part of the lookup's own plan (the small build side of the
    join), so no separate job runs and the data checked is the data joined.
    """
    flagged = _flag_overlaps(range_blocks(ranges))
    region = F.when(F.col("overlaps"), F.raise_error(F.lit(OVERLAP_MESSAGE))).otherwise(
        F.col("region")
    )
    return flagged.select("block", "ip_start", "ip_end", region.alias("region"))


def with_region(
    frame: DataFrame,
    ranges: DataFrame,
    ip: Column = None,
    default=UNKNOWN_REGION,
    out: str = "region",
    broadcast_rows: int = BROADCAST_RANGE_ROWS,
) -> DataFrame:
    """Left range join adding `out`: the region whose range holds the address.

    Malformed or unmatched addresses get `default` (None leaves them null).
    Row count is preserved: the query fails if two ranges overlap.
    """
    ip = F.col("ip") if ip is None else ip
    # Disjoint ranges explode to at most (ranges + 65,536) block rows, since
    # neighbouring ranges share at most one /16 block; overlapping ones fail
    # the query. The range count is a Parquet metadata read.
    rows = ranges.count() + 2**BLOCK_BITS
    right = guarded_range_blocks(ranges).select(
        F.col("block").alias("_g_block"),
        F.col("ip_start").alias("_g_start"),
        F.col("ip_end").alias("_g_end"),
        F.col("region").alias("_g_region"),
    )
    if rows <= broadcast_rows:
        right = F.broadcast(right)
    left = frame.withColumn("_g_ip", ipv4_to_number(ip)).withColumn(
        "_g_key", F.shiftright("_g_ip", BLOCK_BITS)
    )
    cond = (F.col("_g_key") == F.col("_g_block")) & F.col("_g_ip").between(
        F.col("_g_start"), F.col("_g_end")
    )
    joined = left.join(right, cond, "left")
    region = F.col("_g_region")
    if default is not None:
        region = F.coalesce(region, F.lit(default))
    return joined.withColumn(out, region).drop(
        "_g_ip", "_g_key", "_g_block", "_g_start", "_g_end", "_g_region"
    )
