"""Small worked scenarios: dedup modes, alert windows, day age, upsert, progress."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import line, log_row, write_tables
from viplens.plans import alerts, daily, topic
from viplens.plans.stored import DailyStore, merge_daily_counts
from viplens.schemas import DAILY_COUNTS_SCHEMA

BASE = 1554652800
UTC = dt.timezone.utc


def _at(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def _counts(frame):
    return {r["region"]: r["cnt"] for r in frame.collect()}


def test_counts_by_dedup_mode(spark, tmp_path):
    north, south = "10.1.0.1", "10.2.0.1"
    batch0, batch1 = _at(BASE + 100), _at(BASE + 200)
    rows = [
        log_row(line(uid="u1", ip=north), 1, ts=batch0),
        log_row(line(uid="u1", ip=north), 2, ts=batch0),
        log_row(line(uid="u2", ip=north), 3, ts=batch0),
        log_row(line(uid="u3", ip=north, event_key="startVideo"), 4, ts=batch0),
        log_row(line(uid="u1", ip=north), 5, ts=batch1),
        log_row(line(uid="u4", ip=south), 6, ts=batch1),
        log_row(line(uid="u4", ip=south), 6, ts=batch1),  # landed twice: one record
    ]
    tables = write_tables(spark, tmp_path, action_log=rows)
    assert _counts(daily.daily_new_vips(spark, tables)) == {"North": 4, "South": 1}
    assert _counts(daily.daily_new_vips_batch_dedup(spark, tables)) == {"North": 3, "South": 1}
    assert _counts(daily.daily_new_vips_day_dedup(spark, tables)) == {"North": 2, "South": 1}
    assert _counts(daily.daily_region_activity(spark, tables)) == {"North": 5, "South": 1}
    history = daily.running_daily_counts(spark, tables).where(F.col("region") == "North")
    assert sorted((r["cnt"], r["total"]) for r in history.collect()) == [(1, 4), (3, 3)]


def test_alert_windows(spark, tmp_path):
    visits = {"u1": [1, 2, 3], "u2": [1, 1, 1], "m1": [1, 1, 1], "u4": [1, 2], "u5": [0, 10, 19], "u6": [0, 10, 20]}
    rows, off = [], 0
    for uid, times in visits.items():
        for t in times:
            off += 1
            rows.append(log_row(line(uid=uid, event_key="enterOrderPage", event_time=str(BASE + t)), off))
    tables = write_tables(spark, tmp_path, action_log=rows)
    got = {}
    for r in alerts.potential_vips(spark, tables).collect():
        got.setdefault(r["uid"], []).append(r["window_start"] - BASE)
    assert {k: sorted(v) for k, v in got.items()} == {
        "u1": [-15, -10, -5, 0], "u2": [-15, -10, -5, 0], "u5": [0]}
    by_record = {r["uid"] for r in alerts.potential_vips_by_record(spark, tables).collect()}
    assert by_record == {"u2"}
    counts = alerts.sliding_visit_counts(spark, tables).agg(F.sum("cnt")).first()[0]
    assert counts == 4 * len(rows)


def test_day_age_filter(spark, tmp_path):
    rows = [log_row(line(event_time=str(BASE)), 1), log_row(line(event_time=str(BASE + 10 * 86400)), 2)]
    tables = write_tables(spark, tmp_path, action_log=rows)
    recent_at = "2019-04-08T23:59:59Z"
    settled_at = "2019-04-09T00:00:00Z"
    def days(frame):
        return sorted(r["dt"].isoformat() for r in frame.collect())

    assert days(daily.recent_daily_new_vips(spark, tables, as_of=recent_at)) == ["2019-04-07", "2019-04-17"]
    assert days(daily.settled_daily_new_vips(spark, tables, as_of=recent_at)) == []
    assert days(daily.settled_daily_new_vips(spark, tables, as_of=settled_at)) == ["2019-04-07"]


def test_upsert_replaces_and_is_idempotent(spark):
    stored = spark.createDataFrame([("North", 3, "2019-04-07"), ("North", 9, "2019-04-06")], DAILY_COUNTS_SCHEMA)
    new = spark.createDataFrame(
        [(dt.date(2019, 4, 7), "North", 4), (dt.date(2019, 4, 7), "South", 1)], "dt date, region string, cnt long")
    once = merge_daily_counts(stored, new)
    twice = merge_daily_counts(once, new)
    want = {("North", 9, "2019-04-06"), ("North", 4, "2019-04-07"), ("South", 1, "2019-04-07")}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


def test_progress_and_resume(spark, tmp_path):
    rows = [log_row(line(), o, partition=0) for o in range(5)] + [log_row(None, o, partition=1) for o in range(2)]
    rows.append(log_row("heartbeat", 7, partition=0, topic="client_heartbeat"))
    tables = write_tables(
        spark, tmp_path, action_log=rows,
        topic_offset=[("user_action_log", 0, 3), ("old_topic", 1, 99)],
    )
    progress = {(r["topic"], r["partition"]): (r["from_offset"], r["until_offset"])
                for r in topic.partition_progress(spark, tables).collect()}
    assert progress == {("user_action_log", 0): (0, 5), ("user_action_log", 1): (0, 2),
                        ("client_heartbeat", 0): (7, 8)}
    resumed = sorted((r["partition"], r["offset"]) for r in topic.resume_from_progress(spark, tables).collect())
    assert resumed == [(0, 3), (0, 4), (1, 0), (1, 1)]
    lag = {r["partition"]: (r["stored_offset"], r["end_offset"], r["lag"]) for r in topic.consumer_lag(spark, tables).collect()}
    assert lag == {0: (3, 5, 2), 1: (None, 2, 2)}
    stored = spark.createDataFrame([("user_action_log", 0, 3)], "topic string, part_id int, offset long")
    merged = topic.merge_positions(stored, topic.next_positions(topic.resume_from_progress(spark, tables)))
    assert sorted(tuple(r) for r in merged.collect()) == [("user_action_log", 0, 5), ("user_action_log", 1, 2)]


def test_catch_up_adds_unread_purchases_once(spark, tmp_path):
    rows = [log_row(line(ip="10.1.0.1"), o) for o in range(5)] + [log_row(None, 5), log_row(line(ip="10.2.0.1"), 0, partition=1)]
    tables = write_tables(
        spark, tmp_path / "t", action_log=rows, topic_offset=[("user_action_log", 0, 3), ("old_topic", 1, 99)],
        vip_increment_analysis=[("North", 10, "2019-04-07"), ("North", 7, "2019-04-01")],
    )
    store = str(tmp_path / "store")
    want = {("North", "2019-04-07", 12), ("North", "2019-04-01", 7), ("South", "2019-04-07", 1)}
    for _ in range(2):  # the second run finds nothing unread
        got = daily.catch_up_daily_new_vips(spark, tables, store=store)
        assert {(r["province"], r["dt"], r["cnt"]) for r in got.collect()} == want
    positions = {tuple(r) for r in DailyStore(spark, tables, store).positions().collect()}
    assert positions == {("user_action_log", 0, 6), ("user_action_log", 1, 1), ("old_topic", 1, 99)}


def test_an_interrupted_write_leaves_the_stored_totals(spark, tmp_path):
    tables = write_tables(spark, tmp_path / "t", action_log=[log_row(line(ip="10.1.0.1"), 1)],
                          vip_increment_analysis=[("North", 10, "2019-04-07")])
    stored = DailyStore(spark, tables, str(tmp_path / "store"))
    daily.settled_daily_new_vips(spark, tables, as_of="2019-04-30T00:00:00Z", store=str(tmp_path / "store"))
    assert [r["cnt"] for r in stored.counts().collect()] == [1]
    broken = stored.counts().withColumn("cnt", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        stored.save(counts=broken)
    assert [r["cnt"] for r in stored.counts().collect()] == [1]
    stored.save_positions(topic.resume_from_progress(spark, tables))
    assert [tuple(r) for r in stored.positions().collect()] == [("user_action_log", 0, 2)]
    assert [r["cnt"] for r in stored.counts().collect()] == [1]


def test_unread_records_are_handed_over_once(spark, tmp_path):
    rows = [log_row(line(), o, partition=p) for p in (0, 1) for o in range(4)]
    tables = write_tables(spark, tmp_path / "t", action_log=rows, topic_offset=[("user_action_log", 0, 3)])
    log, seen = spark.read.parquet(f"{tables}/action_log.parquet"), []

    def fails(_):
        raise ValueError

    for handle in (fails, lambda records: seen.append(records.count())):
        stored = DailyStore(spark, tables, str(tmp_path / "store"))
        try:
            stored.take_unread(log, handle)
        except ValueError:
            assert {r["offset"] for r in stored.positions().collect()} == {3}
    stored.take_unread(log, lambda records: seen.append(records.count()))
    assert seen == [5, 0]
