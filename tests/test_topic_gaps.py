"""Missing offsets, and active users from stored summaries, on small rows and against exact answers."""

import collections
import datetime as dt
import random

from tests.conftest import line, log_row, write_tables
from viplens.plans import insights, topic, trailing


def gaps(spark, folder, offsets, stored=()):
    rows = [log_row(None, o) for o in offsets]
    tables = write_tables(spark, folder, action_log=rows, topic_offset=[("user_action_log", 0, s) for s in stored])
    return sorted((r["from_offset"], r["until_offset"], r["missing"]) for r in topic.missing_offset_ranges(spark, tables).collect())


def test_missing_offsets(spark, tmp_path):
    assert gaps(spark, tmp_path / "a", [5, 6, 6, 9, 10], [3]) == [(3, 5, 2), (7, 9, 2)]
    assert gaps(spark, tmp_path / "b", [5, 6, 7, 9, 10], [7]) == [(8, 9, 1)]  # a late record shortens its run
    # Runs that begin, end or lie between the stretches in which offsets are gathered.
    edge = 2**15
    found = gaps(spark, tmp_path / "c", [edge - 3, edge - 1, edge + 2, 5 * edge, 5 * edge + 1])
    assert found == [(edge - 2, edge - 1, 1), (edge, edge + 2, 2), (edge + 3, 5 * edge, 4 * edge - 3)]


def test_missing_offsets_equal_a_plain_count(spark, tmp_path):
    draw = random.Random(3)
    offsets = [o for o in range(65_000, 66_500) if draw.random() < 0.8]
    want, last = [], offsets[0] - 1
    for o in offsets:
        if o > last + 1:
            want.append((last + 1, o, o - last - 1))
        last = o
    assert gaps(spark, tmp_path, offsets + offsets[::5]) == want


def test_trailing_users_within_bounds(spark, odd):
    seen = collections.defaultdict(set)
    for r in insights._regional_records(spark, odd, "UTC").select("dt", "region", "uid").distinct().collect():
        seen[r["dt"], r["region"]].add(r["uid"])
    found = trailing.trailing_active_users(spark, odd).collect()
    assert len(found) == len(seen)
    for r in found:
        for days, estimate in ((7, r["users_7d_est"]), (28, r["users_28d_est"])):
            exact = set().union(*(seen.get((r["dt"] - dt.timedelta(i), r["region"]), ()) for i in range(days)))
            assert abs(estimate - len(exact)) <= 0.05 * len(exact)


def test_summaries_combine_without_the_log(spark, tmp_path):
    users = trailing.DailyUsers(spark, str(tmp_path / "store"))
    rows = [(f"u{i % 40}", f"2024-02-{10 + i % 15}", "North") for i in range(300)]
    table = spark.createDataFrame(rows, "uid string, dt string, region string").selectExpr("uid", "date(dt) AS dt", "region")
    for part in table.randomSplit([1.0, 1.0], 1):
        users.add(part)
    users.add(table)  # known records change nothing
    assert users.read().count() == 15
    for first, last in (("2024-02-10", "2024-02-24"), ("2024-02-12", "2024-02-13")):
        exact = len({u for u, day, _ in rows if first <= day <= last})
        assert [(r["region"], round(r["users_est"])) for r in users.between(first, last).collect()] == [("North", exact)]
