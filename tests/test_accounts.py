"""Worked cases for accounts and viewing. All users, phones and addresses are made up for the tests."""

import datetime as dt

from tests.conftest import line, log_row, write_tables
from viplens.plans import accounts, viewing

BASE = 1554652800  # 2019-04-07 16:00 UTC
NORTH, SOUTH, NOWHERE = "10.1.0.1", "10.2.0.1", "9.9.9.9"


def _tables(spark, folder, records, **tables):
    return write_tables(spark, folder, action_log=[log_row(line(**r), n) for n, r in enumerate(records)], **tables)


def test_profile_keeps_latest_filled_values_and_home_region(spark, tmp_path):
    tables = _tables(spark, tmp_path, [
        dict(uid="u1", user_name="new", phone="", ip=NOWHERE, event_time=str(BASE + 90000), event_key="login"),
        dict(uid="u1", user_name="old", phone="10011112222", ip=SOUTH, event_time=str(BASE)),
        dict(uid="u1", user_name="", ip=NOWHERE, phone="10033334444", event_time=str(BASE - 5), event_key="enterOrderPage"),
        dict(uid="m1", ip=NOWHERE, user_name="", phone=""),
        dict(uid=""),
    ])
    found = {r["uid"]: r for r in accounts.user_profiles(spark, tables).collect()}
    assert set(found) == {"u1", "m1"}
    one = found["u1"]
    assert (one["user_name"], one["phone"], one["region"], one["member"]) == ("new", "100xxxx2222", "South", False)
    assert (one["active_days"], one["order_page_visits"], one["purchases"]) == (2, 1, 1)
    assert (found["m1"]["user_name"], found["m1"]["region"], found["m1"]["member"]) == ("", "未知", True)


def test_shared_membership_counts_seconds_soon_after_another_region(spark, tmp_path):
    uses = [(0, NORTH), (600, SOUTH), (601, SOUTH), (650, NOWHERE), (700, SOUTH), (1300, NORTH), (1301, NORTH), (5000, SOUTH), (5000, NORTH)]
    tables = _tables(spark, tmp_path, [
        dict(uid=uid, ip=ip, event_time=str(BASE + at)) for uid in ("m1", "u1") for at, ip in uses + uses[:2]
    ])
    [found] = accounts.shared_memberships(spark, tables).collect()
    assert (found["uid"], found["conflicts"]) == ("m1", 3)  # at 600, 1300 and 5000
    [found] = accounts.shared_memberships(spark, tables, gap=601).collect()
    assert found["conflicts"] == 5


def test_buyers_are_linked_through_long_chains(spark, tmp_path):
    chain = []
    for n in range(30):  # each buyer shares a phone with one neighbour and an address with the other
        phone, ip = f"100{(n + 1) // 2:08}", f"10.3.0.{n // 2}"
        chain.append(dict(uid=f"c{n:02}", phone=phone, ip=ip))
    tables = _tables(spark, tmp_path, chain + [
        dict(uid="x1", phone="", ip="unknown"),
        dict(uid="x2", phone="", ip="unknown"),
        dict(uid="y1", phone="10099990000", ip="10.4.0.1"),
        dict(uid="y2", phone="10099980000", ip="10.4.0.2"),  # equal to the one above once masked
        dict(uid="z1", phone="10077770000", ip="unknown", event_key="login"),  # the purchase has no trait
        dict(uid="z1", phone="", ip="unknown"),
        dict(uid="z2", phone="10077770000", ip="unknown"),
        dict(uid="z0", phone="10077770000", ip="unknown", event_key="login"),  # never bought
    ])
    found = {r["uid"]: (r["group_uid"], r["group_size"]) for r in accounts.linked_buyers(spark, tables).collect()}
    assert found == {f"c{n:02}": ("c00", 30) for n in range(30)} | {"z1": ("z1", 2), "z2": ("z1", 2)}


def test_peak_counts_viewings_begun_the_day_before(spark, tmp_path):
    midnight = (BASE + 8 * 3600) * 1000
    times = [(-3_000, 9_000), (-2_000, 0), (0, 5_000), (5_000, 6_000), (5_000, 7_000), (20_000, 20_000), (-3_000, 9_000)]
    tables = _tables(spark, tmp_path, [
        dict(event_key="endVideo", start_video_time=str(midnight + a), end_video_time=str(midnight + b)) for a, b in times
    ])
    found = {r["dt"]: (r["peak"], r["peak_at"].timestamp() * 1000 - midnight) for r in
             viewing.peak_concurrent_viewings(spark, tables).collect()}
    assert found == {dt.date(2019, 4, 7): (2, -2_000), dt.date(2019, 4, 8): (3, 5_000)}
