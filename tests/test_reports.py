"""Reports over one small made-up log, with results worked out by hand, and in another time zone."""

import datetime as dt
from functools import partial

import pytest

from tests.conftest import line, log_row, write_tables
from viplens.plans import alerts, behaviour, cleansing, daily, insights, membership, topic

T = 1554652800  # 2019-04-07 16:00:00 UTC, a Sunday; midnight and a Monday in Shanghai
DAY = 86400
UTC = dt.timezone.utc
SUNDAY = dt.date(2019, 4, 7)


def _at(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


# uid, event key, seconds after T, and fields that differ from the defaults
EVENTS = [
    ("a", "startVideo", 0, {"video_id": "7"}),
    ("a", "enterOrderPage", 10, {}),
    ("a", "enterOrderPage", 12, {}),
    ("a", "enterOrderPage", 14, {}),
    ("a", "startVideo", 20, {"video_id": "9"}),
    ("a", "completeOrder", 20, {}),
    ("b", "completeOrder", 30, {"ip": "10.2.0.1"}),
    ("b", "completeOrder", 30, {"ip": "10.2.0.1"}),  # a producer's retry
    ("m1", "enterOrderPage", 40, {}),
    ("c", "enterOrderPage", 3000, {"ip": "192.0.2.1", "is_vip": "1"}),
    ("c", "login", -7 * DAY, {}),
    ("a", "search", 20 + 1800, {}),
    ("a", "search", 20 + 1800 + 1801, {}),
    ("", "login", 0, {"ip": "bad"}),
    ("d", "completeOrder", 0, {}),  # arrives three days late
]
LATE = 14


def _tables(spark, folder, shift=0):
    """The log and memberships, with all times moved by `shift` seconds."""
    log = []
    for offset, (uid, key, seconds, fields) in enumerate(EVENTS):
        at = T + seconds + shift
        arrival = at + (3 * DAY if offset == LATE else 0)
        log.append(log_row(line(uid=uid, event_key=key, event_time=str(at), **fields), offset, ts=_at(arrival)))
    first = 1554422400 + shift  # 2019-04-05 00:00 UTC
    return write_tables(
        spark, folder, action_log=log, vip_user=[("m1", None), ("m1", None), ("", None), (" x", None)],
        vip_membership=[
            ("m1", _at(first + 36000), _at(first + 2 * DAY + 36000)),
            ("m1", _at(first + 2 * DAY + 36000), None),
            ("m2", _at(first + 43200), _at(first + DAY)),
            ("", _at(first - DAY), None),
        ],
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return _tables(spark, tmp_path_factory.mktemp("reports"))


WORKED = {
    topic.repeated_payloads: ("copies", [(2,)]),
    insights.daily_order_funnel: (
        "dt region visits visitors purchases buyers",
        [(SUNDAY, "North", 4, 2, 2, 2), (SUNDAY, "South", 0, 0, 2, 1), (SUNDAY, "未知", 1, 1, 0, 0)],
    ),
    cleansing.geo_coverage: (
        "dt records matched unmatched malformed", [(SUNDAY, 14, 12, 1, 1), (dt.date(2019, 3, 31), 1, 1, 0, 0)]
    ),
    cleansing.member_flag_mismatch: (
        # the anonymous uid is in the member table
        "uid member flagged unflagged", [("m1", True, 0, 1), ("c", False, 1, 1), ("", True, 0, 1)]
    ),
    cleansing.member_uid_anomalies: ("uid rows problem", [("m1", 2, "repeated"), ("", 1, "empty"), (" x", 1, "padded")]),
    daily.late_purchases: ("offset lateness", [(LATE, 16 * 3600 + 3 * DAY)]),
    daily.first_purchase_per_day: ("uid offset", [("a", 5), ("b", 6), ("d", LATE)]),
    daily.first_purchase_per_batch: ("uid offset", [("a", 5), ("b", 6), ("d", LATE)]),
    alerts.top_order_page_visitors: ("dt rank uid visits", [(SUNDAY, 1, "a", 3), (SUNDAY, 2, "c", 1)]),
    alerts.potential_vips_arrival_time: ("uid window_start cnt", [("a", T + s, 3) for s in (-5, 0, 5, 10)]),
    alerts.potential_vip_conversions: ("uid first_window_start purchase_time", [("a", T - 5, T + 20)]),
    alerts.daily_vip_conversion_rate: (
        "dt region alerted converted conversion_rate", [(SUNDAY, "North", 1, 1, 1.0)]
    ),
    behaviour.user_sessions: (
        "uid session_start session_end records order_page_visits purchases",
        [("a", T, T + 1820, 7, 3, 1), ("a", T + 3621, T + 3621, 1, 0, 0), ("b", T + 30, T + 30, 2, 0, 2),
         ("c", T - 7 * DAY, T - 7 * DAY, 1, 0, 0), ("c", T + 3000, T + 3000, 1, 1, 0), ("d", T, T, 1, 0, 1),
         ("m1", T + 40, T + 40, 1, 1, 0)],
    ),
    behaviour.video_purchase_attribution: ("video_id purchases buyers", [(9, 1, 1)]),
    behaviour.weekly_user_retention: (
        "cohort_week weeks_later users cohort_users retention",
        [(dt.date(2019, 4, 1), 0, 4, 4, 1.0), (dt.date(2019, 3, 25), 0, 1, 1, 1.0), (dt.date(2019, 3, 25), 1, 1, 1, 1.0)],
    ),
    partial(membership.daily_member_balance, as_of="2019-04-08T00:00:00Z"): (
        "dt members joined lapsed",
        [(dt.date(2019, 4, 5), 2, 2, 0), (dt.date(2019, 4, 6), 1, 0, 1), (SUNDAY, 1, 0, 0)],
    ),
    partial(membership.member_churn_signals, as_of="2019-04-15T00:00:00Z"): (
        "week_start uid records previous_records opened_at", [(dt.date(2019, 4, 8), "m1", 0, 1, None)]
    ),
}


def _name(job):
    return getattr(job, "func", job).__name__


@pytest.mark.parametrize("job", WORKED, ids=_name)
def test_worked_results(spark, tables, job):
    columns, want = WORKED[job]
    got = [tuple(r) for r in job(spark, tables).select(*columns.split()).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.fixture(scope="module")
def eight_hours_later(spark, tmp_path_factory):
    return _tables(spark, tmp_path_factory.mktemp("later"), shift=8 * 3600)


# Jobs with a time zone, and those of their columns that are no instants.
ZONED = {
    daily.daily_new_vips: "dt region cnt",
    partial(daily.settled_daily_new_vips, as_of=T + 2 * DAY): "dt region cnt",
    partial(daily.recent_daily_new_vips, as_of=T + DAY): "dt region cnt",
    daily.late_purchases: "offset dt lateness",
    daily.running_daily_counts: "dt region cnt total",
    daily.first_purchase_per_day: "dt uid offset",
    daily.daily_new_vips_batch_dedup: "dt region cnt",
    daily.daily_new_vips_day_dedup: "dt region cnt",
    daily.daily_region_activity: "dt region cnt",
    cleansing.cleanse_events: "offset dt",
    cleansing.enrich_region: "offset dt region",
    cleansing.geo_coverage: "dt records",
    alerts.daily_potential_vip_users: "dt users alerts",
    alerts.daily_vip_conversion_rate: "dt alerted converted",
    alerts.top_order_page_visitors: "dt rank uid visits",
    insights.daily_order_funnel: "dt region visits buyers",
    insights.daily_active_users: "dt region users",
    insights.daily_region_event_counts: "dt region event_key cnt",
    behaviour.weekly_user_retention: "cohort_week weeks_later users",
    partial(membership.daily_member_balance, as_of=T + 8 * DAY): "dt members joined lapsed",
    partial(membership.member_churn_signals, as_of=T + 15 * DAY): "week_start uid records",
}


@pytest.mark.parametrize("job", ZONED, ids=_name)
def test_days_in_shanghai_are_those_of_a_log_eight_hours_later(spark, tables, eight_hours_later, job):
    columns = ZONED[job].split()
    later = job
    if isinstance(job, partial):
        later = partial(job.func, as_of=job.keywords["as_of"] + 8 * 3600)
    got = [tuple(r) for r in job(spark, tables, tz="Asia/Shanghai").select(*columns).collect()]
    want = [tuple(r) for r in later(spark, eight_hours_later).select(*columns).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)
