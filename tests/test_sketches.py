"""Approximate reports stay within their error bounds of the exact answers."""

from pyspark.sql import functions as F

from viplens.functions.time import epoch_day
from viplens.plans import cleansing, insights


def _within(est, exact, rel=0.05, small=200, slack=10):
    return abs(est - exact) <= (slack if exact < small else rel * exact)


def test_distinct_user_estimates(spark, odd):
    exact = {(r["dt"], r["region"]): r["users"] for r in insights.daily_active_users(spark, odd).collect()}
    est = {(r["dt"], r["region"]): r["users_est"] for r in insights.approx_daily_active_users(spark, odd).collect()}
    assert exact.keys() == est.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


def test_buyer_estimates(spark, odd):
    funnel = insights.daily_order_funnel(spark, odd).where(F.col("buyers") > 0)
    exact = {(r["dt"], r["region"]): r["buyers"] for r in funnel.collect()}
    est = {(r["dt"], r["region"]): r["buyers_est"] for r in insights.approx_daily_new_vip_users(spark, odd).collect()}
    assert exact.keys() == est.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


def test_heavy_hitters(spark, odd):
    visits = cleansing.order_page_visits(spark, odd).withColumn("dt", epoch_day(F.col("event_time")))
    per = visits.groupBy("dt", "uid").count()
    tot = visits.groupBy("dt").agg(F.count(F.lit(1)).alias("t"))
    share = {(r["dt"], r["uid"]): r["count"] / r["t"] for r in per.join(tot, "dt").collect()}
    got = {(r["dt"], r["uid"]): r["share_est"] for r in insights.approx_order_page_heavy_hitters(spark, odd).collect()}
    for k, s in share.items():
        if s >= 0.01:
            assert k in got
        if s < 0.005:
            assert k not in got
    assert all(abs(got[k] - share[k]) <= 0.002 for k in got)


def test_lag_quantiles(spark, odd):
    recs = cleansing.cleanse_events(spark, odd).join(
        spark.read.parquet(f"{odd}/action_log.parquet").select("topic", "partition", "offset", "timestamp").distinct(),
        ["topic", "partition", "offset"],
    )
    lags = recs.select(
        epoch_day(F.floor(F.unix_micros("timestamp") / 1_000_000)).alias("day"),
        (F.floor(F.unix_micros("timestamp") / 1_000_000) - F.col("event_time")).alias("lag"),
    ).collect()
    by_day = {}
    for r in lags:
        by_day.setdefault(r["day"], []).append(r["lag"])
    got = {r["day"]: r for r in insights.approx_arrival_lag_quantiles(spark, odd).collect()}
    assert got.keys() == by_day.keys()
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[day][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1
