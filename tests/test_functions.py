"""Cleansing rules on hand-written payload lines, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import line, log_row, write_tables
from viplens.functions import epoch_day, ipv4_to_number, mask_phone, repair_user_name
from viplens.plans import cleansing


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_mask_phone(spark):
    assert _one(spark, mask_phone, "13812345678") == "138xxxx5678"
    assert _one(spark, mask_phone, "") == ""
    assert _one(spark, mask_phone, "1234567") == "123xxxx"
    assert _one(spark, mask_phone, "+8613812345678") == "+86xxxx2345678"
    assert _one(spark, mask_phone, "12345") is None
    assert _one(spark, mask_phone, "电话号码一二三四五") == "电话号xxxx四五"


def test_repair_user_name(spark):
    assert _one(spark, repair_user_name, "al\nice\r") == "alice\r"
    assert _one(spark, repair_user_name, "张三 😀") == "张三 😀"


def test_event_day_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(1554652800,), (1554652799,)], "t long")
            got = df.select(epoch_day(F.col("t")).alias("u"), epoch_day(F.col("t"), "Asia/Shanghai").alias("s")).collect()
            assert got[0]["u"] == dt.date(2019, 4, 7) and got[0]["s"] == dt.date(2019, 4, 8)
            assert got[1]["u"] == dt.date(2019, 4, 6) + dt.timedelta(days=1)
            assert got[1]["s"] == dt.date(2019, 4, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_ipv4_to_number(spark):
    cases = {
        "10.1.0.1": 167837697, "0.0.0.0": 0, "255.255.255.255": 4294967295, "010.1.0.1": 167837697,
        "10.1.0": None, "10.1.0.256": None, "": None, " 10.1.0.1": None, "::1": None,
        "unknown": None, "10.1.0.1\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r["ip"]: r["n"] for r in df.select("ip", ipv4_to_number(F.col("ip")).alias("n")).collect()}
    assert got == cases


EDGE_LINES = [
    # (payload, expected reason or None)
    (line(), None),
    (line(event_time="1554652799"), None),
    ("\t".join(line().split("\t")[:16]), "field_count"),
    (line() + "\tx", "field_count"),
    (line() + "\t\t", None),
    (line() + "\t\n", "field_count"),
    (line(event_time=""), "field_count"),
    (line(phone=""), None),
    (line(phone="1234567"), None),
    (line(phone="+8613812345678"), None),
    (line(phone="12345"), "bad_phone"),
    (line(user_name="al\nice\r"), None),
    (line(level="+3"), None),
    (line(level=" 3"), "bad_number"),
    (line(level="3.0"), "bad_number"),
    (line(level="2147483648"), "bad_number"),
    (line(start_video_time="9223372036854775808"), "bad_number"),
    (line(event_time="abc"), "bad_event_time"),
    (line(event_time="1554652800000"), "bad_event_time"),
    (line(event_time="-1"), "bad_event_time"),
    (None, "field_count"),
    (line(phone="12345", level="x"), "bad_phone"),
]


def test_edge_lines_accept_and_reject(spark, tmp_path):
    rows = [log_row(v, i) for i, (v, _) in enumerate(EDGE_LINES)]
    rows.append(log_row(EDGE_LINES[0][0], 0))  # a redelivered copy of offset 0
    tables = write_tables(spark, tmp_path, action_log=rows)
    accepted = {r["offset"]: r for r in cleansing.cleanse_events(spark, tables).collect()}
    rejected = {r["offset"]: r["reason"] for r in cleansing.rejected_events(spark, tables).collect()}
    for i, (_, reason) in enumerate(EDGE_LINES):
        if reason is None:
            assert i in accepted and i not in rejected, i
        else:
            assert rejected.get(i) == reason and i not in accepted, i
    assert len(accepted) + len(rejected) == len(EDGE_LINES)
    assert accepted[0]["phone"] == "138xxxx5678" and accepted[0]["dt"] == dt.date(2019, 4, 7)
    assert accepted[11]["user_name"] == "alice\r"
    assert accepted[12]["level"] == 3
    assert accepted[4]["event_time"] == 1554652800


def test_cleansed_lines_keep_received_numbers(spark, tmp_path):
    rows = [log_row(line(level="+4", user_name="a\nb\r"), 1)]
    tables = write_tables(spark, tmp_path, action_log=rows)
    got = cleansing.cleanse_log_lines(spark, tables).first()["line"]
    assert got == line(level="+4", user_name="ab\r", phone="138xxxx5678")
    out = str(tmp_path / "lines")
    cleansing.write_log_lines(cleansing.cleanse_log_lines(spark, tables), out)
    assert [r["line"] for r in cleansing.read_log_lines(spark, out).collect()] == [got]
