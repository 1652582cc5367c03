"""Range lookup: bucket edges, misses, malformed addresses, overlap refusal."""

import pytest
from pyspark.sql import functions as F

from viplens.operators.geo import OverlappingRangesError, checked_range_blocks, validate_ranges, with_region
from viplens.schemas import IP_RANGES_SCHEMA


def _ranges(spark, rows):
    return spark.createDataFrame(rows, IP_RANGES_SCHEMA)


def test_lookup_edges_and_defaults(spark):
    ranges = _ranges(spark, [(167837696, 167903231, "North"), (167903232, 168100000, "Wide "), (0, 0, "Zero")])
    ips = ["10.1.0.0", "10.1.255.255", "10.0.255.255", "10.2.0.0", "10.4.0.1", "10.5.0.160", "10.5.0.161",
           "0.0.0.0", "192.0.2.1", "10.1.0", "10.1.0.256", "", None]
    frame = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = {r["ip"]: r["region"] for r in with_region(frame, ranges).collect()}
    assert got["10.1.0.0"] == "North" and got["10.1.255.255"] == "North"
    assert got["10.0.255.255"] == "未知"
    assert got["10.2.0.0"] == "Wide " and got["10.4.0.1"] == "Wide " and got["10.5.0.160"] == "Wide "
    assert got["10.5.0.161"] == "未知" and got["0.0.0.0"] == "Zero"
    for bad in ["192.0.2.1", "10.1.0", "10.1.0.256", "", None]:
        assert got[bad] == "未知"
    assert with_region(frame, ranges).count() == len(ips)
    nulls = with_region(frame, ranges, default=None).where(F.col("region").isNull()).count()
    assert nulls == 7


def test_overlapping_ranges_refused_and_reported(spark):
    ranges = _ranges(
        spark,
        [(100, 200, "a"), (150, 300, "b"), (250, 260, "c"), (400, 500, "d"), (600, 500, "r"),
         (70000, 200000, "e"), (131072, 131073, "f"), (-5, 3, "neg")],
    )
    frame = spark.createDataFrame([("0.0.0.1",)], "ip string")
    with pytest.raises(OverlappingRangesError):
        checked_range_blocks(ranges)
    with pytest.raises(Exception, match="overlapping ranges"):
        with_region(frame, ranges).collect()
    got = sorted(tuple(r) for r in validate_ranges(ranges).collect())
    assert got == sorted([
        ("overlap", 100, 150), ("overlap", 150, 250), ("overlap", 70000, 131072),
        ("reversed", 600, None), ("out_of_range", -5, None),
    ])


def test_overlaps_of_equal_starts_and_of_ranges_beyond_the_addresses(spark):
    rows = [(-5, 3, "neg"), (0, 10, "a"), (20, 30, "b"), (20, 40, "c"), (35, 36, "d"), (50, 60, "e"), (50, 60, "e"),
            (4294967290, 5000000000, "over"), (4294967295, 4294967295, "last"), (-9, -7, "outside")]
    got = [(r["ip_start"], r["other_start"]) for r in validate_ranges(_ranges(spark, rows)).where("problem = 'overlap'").collect()]
    assert sorted(got) == [(-5, 0), (20, 20), (20, 35), (50, 50), (4294967290, 4294967295)]


def test_plan_is_a_hash_join(spark):
    ranges = _ranges(spark, [(167837696, 167903231, "North")])
    frame = spark.createDataFrame([("10.1.0.1",)], "ip string")
    plan = with_region(frame, ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "HashJoin" in plan
