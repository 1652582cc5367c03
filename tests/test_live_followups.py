"""Live jobs with a memory: landed offsets, unpaid bursts, closed days, and the report on each micro-batch."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import line, log_row, write_tables
from tests.duck import compare
from viplens.plans import alerts, alerts_sql, daily_sql
from viplens.schemas import LOG_SCHEMA
from viplens.sources.log import read_log_stream
from viplens.streaming import bursts, closing, jobs

DAY = 86400
START = dt.datetime(2019, 4, 7, tzinfo=dt.timezone.utc)
BASE = int(START.timestamp())


def land(spark, folder, number, rows):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{number:03d}")


def source(spark, folder):
    return read_log_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def test_copies_count_once_and_the_state_does_not_grow_with_records(spark, tmp_path):
    landed = str(tmp_path / "landed")
    rows = [log_row(line(uid=f"u{o}"), o, partition=o % 2) for o in range(400)]
    tables = write_tables(spark, tmp_path / "t", action_log=rows[:1])
    for number, part in enumerate([rows[200:], rows[:200], rows[::7] + rows[::7], rows[-3:]]):
        land(spark, landed, number, part)
    query = jobs.start_daily_new_vips(
        spark, tables, str(tmp_path / "w"), source=source(spark, landed), trigger=jobs.AVAILABLE_NOW
    )
    jobs.finish(query)
    counts, _, progress = jobs.read_daily(spark, str(tmp_path / "w"))
    assert counts.agg(F.sum("cnt")).first()[0] == 400
    assert sorted((r["from_offset"], r["until_offset"]) for r in progress.collect()) == [(0, 399), (1, 400)]
    assert [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["numInputRows"]] == [2] * 4


@pytest.mark.parametrize(
    "stream_job,sql",
    [
        (bursts.stream_unpaid_order_bursts, alerts_sql.UNPAID_ORDER_BURSTS_SQL),
        (closing.stream_closed_daily_totals, daily_sql.CLOSED_DAILY_TOTALS_SQL),
    ],
)
def test_partitions_read_apart_and_a_restart_change_nothing(spark, sf0001, tmp_path, stream_job, sql):
    log = spark.read.parquet(f"{sf0001}/action_log.parquet").cache()
    for number, upto in ((0, 2), (2, 4)):
        for piece in range(number, upto):
            part = log.where(F.pmod(F.col("partition") * 3 + F.floor(F.col("offset") / 50), F.lit(4)) == 3 - piece)
            part.coalesce(1).write.parquet(str(tmp_path / f"landed/part{piece}"))
        final = stream_job(spark, sf0001, workdir=str(tmp_path / "w"), source=source(spark, str(tmp_path / "landed")))
    log.unpersist()  # so that later tests read the table and not this copy
    got, want = compare(final, sf0001, sql)
    assert got == want and want


def visit(uid, second, offset, key="enterOrderPage"):
    return log_row(line(uid=uid, event_key=key, event_time=str(BASE + second)), offset)


def test_late_visits_join_bursts_and_purchases_withdraw_alerts(spark, tmp_path):
    batches = [
        [visit("joined", s, i) for i, s in enumerate([0, 10, 20, 50, 60, 70])],
        [visit("joined", 35, 10)],  # 15 s from either side
        [visit("buyer", s, 20 + s) for s in (0, 1, 2)] + [visit("slow", s, 30 + s) for s in (0, 20, 41)],
        [visit("buyer", 1802, 40, "completeOrder"), visit("m1", 0, 41), visit("m1", 1, 42), visit("m1", 2, 43)],
        [visit("patient", s, 80 + s) for s in (0, 1, 2)] + [visit("patient", 1803, 90, "completeOrder")],
    ]
    tables = write_tables(spark, tmp_path / "t", action_log=[row for batch in batches for row in batch])
    seen = []
    for number, batch in enumerate(batches):
        land(spark, str(tmp_path / "landed"), number, batch)
        final = bursts.stream_unpaid_order_bursts(
            spark, tables, workdir=str(tmp_path / "w"), source=source(spark, str(tmp_path / "landed"))
        )
        seen.append(sorted((r["uid"], r["burst_start"] - BASE, r["burst_end"] - BASE, r["visits"]) for r in final.collect()))
    assert seen[0] == [("joined", 0, 20, 3), ("joined", 50, 70, 3)]
    assert seen[1] == [("joined", 0, 70, 7)]
    assert seen[2] == [("buyer", 0, 2, 3), *seen[1]]
    assert seen[3] == seen[1]
    assert seen[4] == [*seen[1], ("patient", 0, 2, 3)]
    at_once = alerts.unpaid_order_bursts(spark, tables).collect()
    assert sorted((r["uid"], r["burst_start"] - BASE, r["burst_end"] - BASE, r["visits"]) for r in at_once) == seen[4]


def test_users_share_rows_of_the_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bursts, "STATE_ROWS", 4)
    # Made-up visits: every user has one burst, and every third one buys.
    rows = [visit(f"u{u}", u + s, 10 * u + s) for u in range(60) for s in range(3)]
    rows += [visit(f"u{u}", u + 5, 10 * u + 5, "completeOrder") for u in range(0, 60, 3)]
    tables = write_tables(spark, tmp_path / "tables", action_log=rows)
    query = bursts.start_unpaid_order_bursts(spark, tables, str(tmp_path / "job"), trigger=jobs.AVAILABLE_NOW)
    jobs.finish(query)
    held = [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if "State" in o["operatorName"]]
    assert max(held) <= 4
    found = bursts.read_unpaid_order_bursts(spark, tables, str(tmp_path / "job")).collect()
    expected = [(f"u{u}", BASE + u, BASE + u + 2, 3) for u in range(60) if u % 3]
    assert sorted(map(tuple, found)) == sorted(expected)


def purchase(event_time, arrived, offset, partition=0):
    return log_row(line(event_time=str(event_time)), offset, partition, START + dt.timedelta(seconds=arrived))


def test_each_day_closes_once(spark, tmp_path):
    batches = [
        [purchase(BASE, 10, 0), purchase(253402214399, 20, 1), purchase(BASE, 5, 0, partition=1)],
        [purchase(BASE + DAY, 2 * DAY, 2)],  # partition 1 is behind: the first day stays open
        [purchase(BASE, 2 * DAY - 1, 1, partition=1), purchase(BASE + 1, 2 * DAY, 2, partition=1)],
        [purchase(BASE, 2 * DAY + 5, 3), purchase(BASE, 2 * DAY + 6, 3, partition=1)],
    ]
    tables = write_tables(spark, tmp_path / "t", action_log=batches[0])
    closed = []
    for number, batch in enumerate(batches):
        land(spark, str(tmp_path / "landed"), number, batch)
        final = closing.stream_closed_daily_totals(
            spark, tables, workdir=str(tmp_path / "w"), source=source(spark, str(tmp_path / "landed"))
        )
        written, late = closing.read_closings(spark, str(tmp_path / "w"))
        closed.append([(str(r["dt"]), r["cnt"]) for r in written.collect()])
    assert closed == [[], [], [("2019-04-07", 3)], [("2019-04-07", 3)]]
    assert [(str(r["dt"]), r["cnt"]) for r in final.collect()] == [("2019-04-07", 3)]
    assert sorted((r["partition"], r["offset"]) for r in late.collect()) == [(0, 3), (1, 2), (1, 3)]
