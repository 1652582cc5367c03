"""Every exact report equals an independent DuckDB statement of its rules."""

from functools import partial

import pytest

from tests.duck import compare
from viplens.plans import alerts, alerts_sql, cleansing, cleansing_sql, daily, daily_sql
from viplens.plans import behaviour, behaviour_sql, insights, insights_sql, membership, membership_sql
from viplens.plans import accounts, accounts_sql, topic, topic_sql, viewing, viewing_sql
from viplens.streaming import closing

AS_OF = "2026-03-30T00:00:00Z"

CASES = {
    "daily_new_vips": (daily.daily_new_vips, daily_sql.DAILY_NEW_VIPS_SQL),
    "settled_daily_new_vips": (partial(daily.settled_daily_new_vips, as_of=AS_OF), daily_sql.SETTLED_DAILY_NEW_VIPS_SQL),
    "recent_daily_new_vips": (partial(daily.recent_daily_new_vips, as_of=AS_OF), daily_sql.RECENT_DAILY_NEW_VIPS_SQL),
    "late_purchases": (daily.late_purchases, daily_sql.LATE_PURCHASES_SQL),
    "running_daily_counts": (daily.running_daily_counts, daily_sql.RUNNING_DAILY_COUNTS_SQL),
    "first_purchase_per_batch": (daily.first_purchase_per_batch, daily_sql.FIRST_PURCHASE_PER_BATCH_SQL),
    "first_purchase_per_day": (daily.first_purchase_per_day, daily_sql.FIRST_PURCHASE_PER_DAY_SQL),
    "daily_new_vips_batch_dedup": (daily.daily_new_vips_batch_dedup, daily_sql.DAILY_NEW_VIPS_BATCH_DEDUP_SQL),
    "daily_new_vips_day_dedup": (daily.daily_new_vips_day_dedup, daily_sql.DAILY_NEW_VIPS_DAY_DEDUP_SQL),
    "daily_region_activity": (daily.daily_region_activity, daily_sql.DAILY_REGION_ACTIVITY_SQL),
    "upsert_daily_counts": (daily.upsert_daily_counts, daily_sql.UPSERT_DAILY_COUNTS_SQL),
    "daily_order_funnel": (insights.daily_order_funnel, insights_sql.DAILY_ORDER_FUNNEL_SQL),
    "daily_active_users": (insights.daily_active_users, insights_sql.DAILY_ACTIVE_USERS_SQL),
    "daily_region_event_counts": (insights.daily_region_event_counts, insights_sql.DAILY_REGION_EVENT_COUNTS_SQL),
}
CASES["stream_closed_daily_totals"] = (closing.stream_closed_daily_totals, daily_sql.CLOSED_DAILY_TOTALS_SQL)
CASES["catch_up_daily_new_vips"] = (daily.catch_up_daily_new_vips, daily_sql.CATCH_UP_DAILY_NEW_VIPS_SQL)
for _mod, _sql in [
    (accounts, accounts_sql),
    (alerts, alerts_sql),
    (behaviour, behaviour_sql),
    (cleansing, cleansing_sql),
    (topic, topic_sql),
    (viewing, viewing_sql),
]:
    for _name in dir(_sql):
        if _name.endswith("_SQL"):
            _job = _name[: -len("_SQL")].lower()
            CASES[_job] = (getattr(_mod, _job), getattr(_sql, _name))
CASES["daily_member_balance"] = (
    partial(membership.daily_member_balance, as_of=AS_OF), membership_sql.DAILY_MEMBER_BALANCE_SQL)
CASES["member_churn_signals"] = (
    partial(membership.member_churn_signals, as_of=AS_OF), membership_sql.MEMBER_CHURN_SIGNALS_SQL)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    job, sql = CASES[name]
    got, want = compare(job(spark, tables), tables, sql)
    assert got == want
