"""Streaming jobs: final tables equal the batch jobs across micro-batches, restarts and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tests.duck import canonical, spark_rows
from viplens.plans import alerts, cleansing, daily, insights, topic
from viplens.schemas import LOG_SCHEMA
from viplens.sources.log import read_log_stream
from viplens.streaming import jobs


def _rows(frame, columns=None):
    frame = frame.select(*(columns or frame.columns))
    dates = {i for i, f in enumerate(frame.schema.fields) if isinstance(f.dataType, DateType)}
    return canonical(spark_rows(frame), dates)


@pytest.fixture(scope="module")
def split_log(spark, sf0001, tmp_path_factory):
    """The smoke tables, with the log also landed as 3 files in arrival order."""
    root = tmp_path_factory.mktemp("stream")
    tables = str(root / "tables")
    for name in ["action_log", "ip_ranges", "vip_user", "topic_offset", "vip_increment_analysis"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    log = spark.read.parquet(f"{tables}/action_log.parquet")
    bounds = log.select(F.percentile_approx(F.unix_micros("timestamp"), [1 / 3, 2 / 3])).first()[0]
    us = F.unix_micros("timestamp")
    parts = [log.where(us < bounds[0]), log.where((us >= bounds[0]) & (us < bounds[1])), log.where(us >= bounds[1])]
    return tables, parts, str(root)


def _land(parts, folder, upto):
    for i, part in enumerate(parts[:upto]):
        target = os.path.join(folder, f"part{i}")
        if not os.path.exists(target):
            part.coalesce(1).write.parquet(target)


def _source(spark, folder):
    return read_log_stream(spark, folder + "/*", max_files_per_trigger=1)


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (jobs.stream_daily_new_vips, daily.daily_new_vips),
        (jobs.stream_daily_region_activity, daily.daily_region_activity),
        (jobs.stream_potential_vips, alerts.potential_vips),
        (jobs.stream_partition_progress, topic.partition_progress),
        (jobs.stream_cleanse_events, cleansing.cleanse_events),
    ],
)
def test_stream_equals_batch_across_restart(spark, split_log, stream_job, batch_job):
    tables, parts, root = split_log
    name = stream_job.__name__
    landed = os.path.join(root, name, "landed")
    work = os.path.join(root, name, "work")
    _land(parts, landed, 2)
    stream_job(spark, tables, workdir=work, source=_source(spark, landed))
    _land(parts, landed, 3)
    final = stream_job(spark, tables, workdir=work, source=_source(spark, landed))
    want = batch_job(spark, tables)
    assert _rows(final, want.columns) == _rows(want)


@pytest.fixture(scope="module")
def by_partition(spark, split_log):
    """The log in five files by topic partition and part of the offsets, latest arrivals first."""
    tables, _, root = split_log
    log = spark.read.parquet(f"{tables}/action_log.parquet")
    piece = F.pmod(F.col("partition") * 7 + F.floor(F.col("offset") / 100), F.lit(5))
    pieces = [log.where(piece == i) for i in range(5)]
    pieces.sort(key=lambda p: p.agg(F.max("timestamp")).first()[0], reverse=True)
    return tables, pieces, root


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (jobs.stream_daily_new_vips, daily.daily_new_vips),
        (jobs.stream_daily_region_activity, daily.daily_region_activity),
        (jobs.stream_potential_vips, alerts.potential_vips),
        (jobs.stream_cleanse_events, cleansing.cleanse_events),
    ],
)
def test_nothing_is_lost_when_partitions_lag(spark, by_partition, stream_job, batch_job):
    tables, pieces, root = by_partition
    landed, work = (os.path.join(root, f"lag_{stream_job.__name__}", d) for d in ("landed", "work"))
    for upto in (3, 5):
        _land(pieces, landed, upto)
        final = stream_job(spark, tables, workdir=work, source=_source(spark, landed))
    want = batch_job(spark, tables)
    assert _rows(final, want.columns) == _rows(want)


def test_retained_counts_survive_a_far_future_purchase_and_evict_old_days(spark, tmp_path):
    from tests.conftest import line, log_row, write_tables

    day = dt.datetime(2019, 4, 7, 16, tzinfo=dt.timezone.utc)
    at = lambda days: str(int(day.timestamp()) + days * 86400)
    batches = [
        [("253402214399", 0)],  # a purchase dated in the year 9999
        [(at(0), 0), (at(0), 0)],
        [(at(1), 1)],
        [(at(10), 10)],
        [(at(11), 11)],
        [(at(0), 11)],  # days after its state was dropped
    ]
    tables = write_tables(spark, tmp_path / "t", action_log=[log_row(line(), 0)])
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for event_time, arrived in batch:
            rows.append(log_row(line(event_time=event_time), offset, ts=day + dt.timedelta(days=arrived)))
            offset += 1
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"landed/part{i}"))
        final = jobs.stream_daily_new_vips_retained(
            spark, tables, workdir=str(tmp_path / "w"), source=_source(spark, str(tmp_path / "landed"))
        )
    counts = {str(r["dt"]): r["cnt"] for r in final.collect()}
    assert counts == {"9999-12-30": 1, "2019-04-07": 2, "2019-04-08": 1, "2019-04-17": 1, "2019-04-18": 1}


def test_live_batch_dedup_counts_a_landed_copy_once(spark, tmp_path):
    from tests.conftest import line, log_row, write_tables

    row = log_row(line(), 0)
    tables = write_tables(spark, tmp_path / "t", action_log=[row])
    for i in range(2):
        spark.createDataFrame([row], LOG_SCHEMA).write.parquet(str(tmp_path / f"landed/part{i}"))
    source = _source(spark, str(tmp_path / "landed"))
    final = jobs.stream_daily_new_vips_batch_dedup(spark, tables, source=source)
    assert [r["cnt"] for r in final.collect()] == [1]


def test_day_dedup_stream_counts_distinct_buyers(spark, split_log):
    tables, parts, root = split_log
    landed = os.path.join(root, "day_dedup", "landed")
    _land(parts, landed, 3)
    final = jobs.stream_daily_new_vips_day_dedup(spark, tables, source=_source(spark, landed))
    per_day = {r["dt"]: r["n"] for r in final.groupBy("dt").agg(F.sum("cnt").alias("n")).collect()}
    orders = cleansing.completed_orders(spark, tables)
    want = {r["dt"]: r["n"] for r in orders.groupBy("dt").agg(F.countDistinct("uid").alias("n")).collect()}
    assert per_day == want


def test_checkpoint_is_required(spark, sf0001):
    frame = read_log_stream(spark, sf0001, file_glob="action_log.parquet")
    with pytest.raises(ValueError):
        jobs.start(frame, None, lambda b, i: None)


def test_live_job_is_fed_stopped_and_resumed(spark, by_partition):
    tables, pieces, root = by_partition
    landed, work = (os.path.join(root, "live", d) for d in ("landed", "work"))
    for upto in (2, 5):
        _land(pieces, landed, upto)
        query = jobs.start_daily_region_activity(spark, tables, work, source=_source(spark, landed))
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        assert not query.isActive
        counts, quarantine, progress = jobs.read_daily(spark, work)
        read = pieces[0]
        for piece in pieces[1:upto]:
            read = read.union(piece)
        assert _rows(progress) == _rows(topic.progress_of(read))
        kept = read.where("topic = 'user_action_log'").select("partition", "offset").distinct().count()
        assert counts.agg(F.sum("cnt")).first()[0] + quarantine.count() == kept
    assert _rows(quarantine) == _rows(cleansing.rejected_events(spark, tables))


def test_arrival_alerts_count_a_backlog_as_simultaneous(spark, tmp_path):
    from tests.conftest import line, log_row, write_tables

    visits = [("u1", 0), ("u1", 900), ("u1", 1800), ("u2", 0), ("u2", 1), ("m1", 0), ("m1", 1), ("m1", 2)]
    rows = [
        log_row(line(uid=uid, event_key="enterOrderPage", event_time=str(1554652800 + at)), offset)
        for offset, (uid, at) in enumerate(visits)
    ]
    tables = write_tables(spark, tmp_path, action_log=rows)
    alerts_found = jobs.stream_potential_vips_arrival(spark, tables).collect()
    assert {(r["uid"], r["cnt"]) for r in alerts_found} == {("u1", 3)}
    assert len(alerts_found) == 4


def test_stream_distinct_estimates_within_bounds_across_restart(spark, split_log):
    tables, parts, root = split_log
    landed = os.path.join(root, "approx", "landed")
    work = os.path.join(root, "approx", "work")
    _land(parts, landed, 1)
    jobs.stream_approx_daily_active_users(spark, tables, workdir=work, source=_source(spark, landed))
    _land(parts, landed, 3)
    final = jobs.stream_approx_daily_active_users(spark, tables, workdir=work, source=_source(spark, landed))
    est = {(r["dt"], r["region"]): r["users_est"] for r in final.collect()}
    exact = {(r["dt"], r["region"]): r["users"] for r in insights.daily_active_users(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= (10 if v < 200 else 0.05 * v) for k, v in exact.items())


def test_stream_starts_from_stored_positions(spark, tmp_path):
    from tests.conftest import line, log_row, write_tables

    rows = [log_row(line(), o, partition=0) for o in range(5)] + [log_row(line(), o, partition=1) for o in range(2)]
    tables = write_tables(spark, tmp_path / "t", action_log=rows, topic_offset=[("user_action_log", 0, 3)])
    whole = jobs.stream_daily_new_vips(spark, tables, workdir=str(tmp_path / "w1"))
    resumed = jobs.stream_daily_new_vips(spark, tables, workdir=str(tmp_path / "w2"), stored_positions=True)
    assert whole.agg(F.sum("cnt")).first()[0] == 7
    assert resumed.agg(F.sum("cnt")).first()[0] == 4
