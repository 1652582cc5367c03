"""Propensity model: finds a planted signal, finds none in chance purchases, scores only non-members."""

import datetime as dt
import random

from tests.conftest import line, log_row, write_tables
from viplens.plans import propensity

DAY = 86400
START = 1772409600  # 2026-03-02 00:00 UTC


def _made_up_log(buys_next_day):
    """Invented users who open the order page every fourth day, half of them six times.

    `buys_next_day(heavy)` says whether a purchase follows on the day after.
    """
    rows = []

    def add(uid, event_key, at):
        payload = line(uid=uid, event_key=event_key, event_time=str(at))
        rows.append(log_row(payload, len(rows), ts=dt.datetime.fromtimestamp(at, dt.timezone.utc), key=uid))

    for u in range(120):
        heavy = u % 2 == 0
        for d in range(0, 28, 4):
            base = START + (d + u % 4) * DAY + 3600
            for k in range(6 if heavy else 1):
                add(str(u), "enterOrderPage", base + 600 * k)
            if buys_next_day(heavy):
                add(str(u), "completeOrder", base + DAY)
    return rows


def test_held_out_accuracy_and_members_excluded(spark, tmp_path):
    rows = _made_up_log(lambda heavy: heavy)
    tables = write_tables(spark, tmp_path, action_log=rows, vip_user=[("0", None), ("1", None)])
    model, area = propensity.fit_propensity(propensity.user_days(spark, tables))
    assert area > 0.9
    scores = {r["uid"]: r["score"] for r in propensity.purchase_propensity_scores(spark, tables).collect()}
    assert len(scores) == 118 and "0" not in scores and "1" not in scores
    heavy = [s for u, s in scores.items() if int(u) % 2 == 0]
    light = [s for u, s in scores.items() if int(u) % 2 == 1]
    assert min(heavy) > max(light)


def test_purchases_by_chance_are_not_predicted(spark, tmp_path):
    chance = random.Random(5)
    tables = write_tables(spark, tmp_path, action_log=_made_up_log(lambda heavy: chance.random() < 0.5))
    _, area = propensity.fit_propensity(propensity.user_days(spark, tables))
    assert 0.35 < area < 0.65


def test_a_log_of_one_day_gives_no_scores(spark, tmp_path):
    tables = write_tables(spark, tmp_path, action_log=[log_row(line(event_key="enterOrderPage"), 1)])
    scores = propensity.purchase_propensity_scores(spark, tables)
    assert scores.columns[-1] == "score" and scores.count() == 0
