"""Live follow-up of unpaid orders: one alert for each burst of order-page visits.

Visits and purchases may arrive in any order, so all users' bursts stay in the
state, and each micro-batch reports what it changed: a burst that became an
alert or grew, and one that was joined to another or paid for.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from viplens.operators import cleanse
from viplens.operators.members import non_members
from viplens.plans.alerts import BURST_GAP_S, PAYMENT_WAIT_S, THRESHOLD
from viplens.schemas import ORDER_PAGE, POSITION, PURCHASE
from viplens.session import share_package
from viplens.sinks.changelog import KeyedChangelog
from viplens.sources.tables import read_table
from viplens.streaming.jobs import AVAILABLE_NOW, columns, finish, job_folder, log_stream, parsed_stream, start

BURST_SCHEMA = columns(uid="string", burst_start="long", burst_end="long", visits="long")
BURST_STATE = "uids array<string>, starts array<long>, ends array<long>, visits array<long>, paid array<long>"

# Users share so many rows of the state. Each row that a micro-batch touches
# costs some milliseconds, and many users in it little more than one.
STATE_ROWS = 1 << 16

# The users of a row lie one after another on one time line: each has 2**40
# seconds, more than lie between any two valid event times.
USER_BITS = 40


def counted_seconds(batches):
    """Visits and purchases per user and second within each batch, so that a busy user travels light."""
    for batch in batches:
        seconds = pa.Table.from_batches([batch]).group_by(["uid", "event_time", "paid"]).aggregate([([], "count_all")])
        yield from seconds.rename_columns(["uid", "event_time", "paid", "n"]).to_batches()


def with_visits(bursts: tuple, times: np.ndarray, counts: np.ndarray, gap: int) -> tuple:
    """Bursts (starts, ends, visits) with further visits; those at most `gap` apart are one burst."""
    if not len(times):
        return bursts
    starts, ends, visits = (np.concatenate(both) for both in zip(bursts, (times, times, counts), strict=True))
    order = np.argsort(starts, kind="stable")
    starts, ends, visits = starts[order], np.maximum.accumulate(ends[order]), visits[order]
    first = np.concatenate(([0], np.flatnonzero(starts[1:] - ends[:-1] > gap) + 1))
    return starts[first], np.maximum.reduceat(ends, first), np.add.reduceat(visits, first)


def unpaid(bursts: tuple, paid: np.ndarray, threshold: int, wait: int) -> dict:
    """The bursts to alert on, by start: long enough, and no purchase from their start to `wait` after their end."""
    enough = np.flatnonzero(bursts[2] >= threshold)
    if not len(enough):
        return {}
    starts, ends, visits = (side[enough] for side in bursts)
    if len(paid):
        alert = np.searchsorted(paid, starts) == np.searchsorted(paid, ends + wait, "right")
        starts, ends, visits = starts[alert], ends[alert], visits[alert]
    return dict(zip(starts.tolist(), zip(ends.tolist(), visits.tolist(), strict=True), strict=True))


def burst_changes(threshold: int, gap: int, wait: int):
    """The state function for a group of users: alerts that are new or changed, and withdrawn ones with no visits."""
    names, second = BURST_SCHEMA.fieldNames(), (1 << USER_BITS) - 1

    def follow(key, frames, state):
        uids, *held = state.get if state.exists else ([], [], [], [], [])
        *bursts, paid = (np.array(side, np.int64) for side in held)
        number = {uid: i for i, uid in enumerate(uids)}
        before = unpaid(bursts, paid, threshold, wait)
        for frame in frames:
            users = np.array([number.setdefault(uid, len(number)) for uid in frame["uid"]], np.int64)
            times = (users << USER_BITS) + frame["event_time"].to_numpy()
            counts, bought = frame["n"].to_numpy(), frame["paid"].to_numpy()
            bursts = with_visits(bursts, times[~bought], counts[~bought], gap)
            if bought.any():
                paid = np.union1d(paid, times[bought])
        uids = list(number)
        state.update((uids, *(side.tolist() for side in bursts), paid.tolist()))
        now = unpaid(bursts, paid, threshold, wait)
        changed = [(s, *now[s]) for s in now if before.get(s) != now[s]] + [(s, s, 0) for s in before if s not in now]
        if changed:
            rows = [(uids[s >> USER_BITS], s & second, e & second, n) for s, e, n in changed]
            yield pd.DataFrame(dict(zip(names, zip(*rows, strict=True), strict=True)))

    return follow


def bursts_table(folder: str) -> KeyedChangelog:
    return KeyedChangelog(f"{folder}/bursts", ["uid", "burst_start"], BURST_SCHEMA)


def start_unpaid_order_bursts(
    spark: SparkSession, tables_dir: str, folder: str, source=None, trigger=None, threshold: int = THRESHOLD,
    gap_s: int = BURST_GAP_S, wait_s: int = PAYMENT_WAIT_S, copies: bool = True,
) -> StreamingQuery:
    """Alert on bursts of order-page visits by non-members who do not buy soon after.

    The member table is read afresh for every micro-batch. A purchase that
    arrives later withdraws its burst's alert.
    """
    share_package(spark)
    log = log_stream(spark, tables_dir, source, copies=False)
    records = cleanse.accepted(parsed_stream(log, "UTC", [ORDER_PAGE, PURCHASE]))
    records = records.select(*POSITION, "uid", "event_time", (F.col("event_key") == PURCHASE).alias("paid"))
    if copies:
        # Spark allows one custom state in a query, which the bursts take.
        records = records.dropDuplicates(POSITION)
    seconds = records.select("uid", "event_time", "paid").mapInArrow(
        counted_seconds, "uid string, event_time long, paid boolean, n long"
    )
    seconds = seconds.withColumn("state_row", F.pmod(F.xxhash64("uid"), F.lit(STATE_ROWS)))
    changes = seconds.groupBy("state_row").applyInPandasWithState(
        burst_changes(threshold, gap_s, wait_s), BURST_SCHEMA, BURST_STATE, "append", GroupStateTimeout.NoTimeout
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        bursts_table(folder).write_batch(non_members(batch, read_table(spark, tables_dir, "vip_user")), batch_id)

    return start(changes, f"{folder}/_checkpoints/bursts", sink, trigger, "append")


def read_unpaid_order_bursts(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """The alerts that stand, without users who have become members since."""
    standing = bursts_table(folder).current(spark).where(F.col("visits") > 0)
    return non_members(standing, read_table(spark, tables_dir, "vip_user"))


def stream_unpaid_order_bursts(
    spark: SparkSession, tables_dir: str, workdir: str = None, source=None, threshold: int = THRESHOLD
) -> DataFrame:
    """Unpaid bursts of order-page visits once the topic is read to its end."""
    folder = job_folder(spark, "unpaid_order_bursts", workdir)
    finish(start_unpaid_order_bursts(spark, tables_dir, folder, source, AVAILABLE_NOW, threshold))
    return read_unpaid_order_bursts(spark, tables_dir, folder)
