"""Final daily totals: each day closes two days after it began and never changes again.

Time goes by the arrival of records, not by the clock, so a replay closes the
same days. A day is written as closed once every partition of the topic has
delivered a record that arrived after its closing; a partition that is read
behind the others loses nothing. Only a log whose files land out of the order of
their offsets can bring a purchase in time for a day that is already written; it
is then listed as late there, but counts in the totals read at the log's end.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viplens.functions.time import arrival_seconds, day_start_seconds
from viplens.operators.geo import with_region
from viplens.plans.common import raw_purchase_rows
from viplens.plans.daily import SETTLED_AGE_S, count_by_day_region
from viplens.schemas import PURCHASE
from viplens.sinks.changelog import KeyedChangelog
from viplens.sources.log import action_records
from viplens.sources.tables import read_table
from viplens.streaming.jobs import AVAILABLE_NOW, columns, finish, job_folder, log_stream, start

# A row is one of: purchases of a (dt, region) that arrived before it closes; the
# last arrival in a `partition`; the instant up to which days have been closed.
# Final rows have a `kind`: `closed` is the total of a (dt, region) at its closing,
# and `late` a purchase that this misses. Times are epoch seconds.
CLOSING_KEYS = ["kind", "dt", "region", "partition", "offset"]
CLOSING_SCHEMA = columns(
    kind="string", dt="date", region="string", partition="integer", offset="long",
    cnt="long", arrived="long", closed_until="long",
)


def closing_table(folder: str) -> KeyedChangelog:
    combine = {"cnt": F.sum, "arrived": F.max, "closed_until": F.max}
    return KeyedChangelog(
        f"{folder}/closing", CLOSING_KEYS, CLOSING_SCHEMA, batches_per_epoch=100, combine=combine, final="kind is not null"
    )


def closing_seconds(tz: str):
    """When the day `dt` closes."""
    return day_start_seconds(F.col("dt"), tz) + SETTLED_AGE_S


def start_closed_daily_totals(
    spark: SparkSession, tables_dir: str, folder: str, tz: str = "UTC", source=None, trigger=None, copies: bool = True
) -> StreamingQuery:
    """Count purchases per (dt, region), and write each day's totals once, when it closes.

    Purchases that come after the closing are kept as `late` rows.
    """
    log = action_records(log_stream(spark, tables_dir, source, copies, wanted=F.col("value").contains(PURCHASE)))
    table, closes = closing_table(folder), closing_seconds(tz)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            earlier = table.before(spark, batch_id)
            arrivals = batch.groupBy("partition").agg(F.max(arrival_seconds(F.col("timestamp"))).alias("arrived"))
            # One row for each partition of the topic.
            last = {r["partition"]: r["arrived"] for r in earlier.where("arrived is not null").collect()}
            for row in arrivals.collect():
                last[row["partition"]] = max(row["arrived"], last.get(row["partition"], row["arrived"]))
            closed = earlier.agg(F.max("closed_until")).first()[0] or 0
            closing = max(closed, min(last.values(), default=0))

            purchases = with_region(raw_purchase_rows(batch, tz), read_table(spark, tables_dir, "ip_ranges"))
            arrived = arrival_seconds(F.col("timestamp"))
            counts = count_by_day_region(purchases.where(arrived < closes))
            late = purchases.where((arrived >= closes) | (closes <= closed)).select(
                F.lit("late").alias("kind"), "dt", "region", "partition", "offset", arrived.alias("arrived")
            )
            totals = earlier.where("dt is not null").select("dt", "region", "cnt").unionByName(counts)
            totals = totals.where((closes > closed) & (closes <= closing)).groupBy("dt", "region")
            finals = totals.agg(F.sum("cnt").alias("cnt")).withColumn("kind", F.lit("closed"))
            until = spark.range(1).select(F.lit(closing).cast("long").alias("closed_until"))
            rows = spark.createDataFrame([], CLOSING_SCHEMA)
            for part in (counts, arrivals, until, late, finals):
                rows = rows.unionByName(part, allowMissingColumns=True)
            table.write_batch(rows, batch_id)
        finally:
            batch.unpersist()

    return start(log, f"{folder}/_checkpoints/closing", sink, trigger, "append")


def read_closings(spark: SparkSession, folder: str):
    """(closed totals, late purchases) as written, each exactly once."""
    final = closing_table(folder).final(spark)
    late = final.where("kind = 'late'").select("partition", "offset", "dt", "region", "arrived")
    return final.where("kind = 'closed'").select("dt", "region", "cnt"), late


def stream_closed_daily_totals(
    spark: SparkSession, tables_dir: str, workdir: str = None, tz: str = "UTC", source=None
) -> DataFrame:
    """Totals of the days that have closed once the topic is read to its end.

    With nothing left to read, a single record past a day's closing is enough.
    """
    folder = job_folder(spark, "closed_daily_totals", workdir)
    finish(start_closed_daily_totals(spark, tables_dir, folder, tz, source, AVAILABLE_NOW))
    table = closing_table(folder).current(spark)
    end = table.agg(F.max("arrived").alias("end"))
    counts = table.where("dt is not null").select("dt", "region", "cnt")
    return counts.join(F.broadcast(end), closing_seconds(tz) <= F.col("end")).drop("end")
