"""Mixing sources to target weights by capped water-filling.

Every source should supply its weight's share of the corpus, but repeats of a
source are limited. Sources that reach their limit are held there, and what
they lack is shared among the others by weight until no source is above its
limit. Whole repetitions then take every document; the fraction that is left
takes a seeded sample of them.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viplens.session import settled

# A source is repeated at most so many times.
MAX_EPOCHS = 3

# Steps in which the sample for the fraction is drawn: what a source takes is
# within one step, less the best-fitting document, of its target.
DRAWS = 4096


def water_fill(sizes: list, weights: list, max_epochs: float = MAX_EPOCHS) -> list:
    """Words to take from each source; together all words there are.

    Shares follow the weights; none exceeds `max_epochs` times the source's
    size, and the excess goes to the other sources by weight.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level >= max_epochs * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_epochs * sizes[i]) if full else weights[i] * level
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long")
    )


def cyclic_weight(place: int) -> int:
    """Weights 1, 2, 3, 1, 2, 3 and so on, by a source's place."""
    return place % 3 + 1


def measured(docs: DataFrame, seed: int, key: str, text: str, source: str) -> DataFrame:
    """What the mix needs of each document: row (all its columns), key, source, size, draw."""
    return docs.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        F.col(source).cast("string").alias("source"),
        word_count(F.col(text)).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(DRAWS)).alias("draw"),
    )


def sampling_plan(rows: DataFrame, weight, max_epochs: int) -> DataFrame:
    """How each source is repeated and sampled, one row for each.

    All its documents are taken `whole` times. Those with a draw up to
    `last_draw`, and the one whose key is `extra`, are taken once more.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = water_fill(sizes, [weight(i) for i in range(len(sources))], max_epochs)
    columns = {
        "place": pa.array(range(len(sources)), pa.int32()),
        "name": pa.array([r["source"] for r in sources], pa.string()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(targets, pa.float64()),
        "whole": pa.array([int(t // n) if n else 0 for n, t in zip(sizes, targets, strict=True)], pa.int32()),
        "part": pa.array([t % n if n else 0.0 for n, t in zip(sizes, targets, strict=True)], pa.float64()),
    }
    plan = rows.sparkSession.createDataFrame(pa.table(columns))
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))

    # The sample takes whole draws while they fit, then one more document.
    up_to = Window.partitionBy("place").orderBy("draw")
    fits = (F.col("taken") <= F.col("part")) & (F.col("part") > 0)
    drawn = settled(
        rows.groupBy("place", "part", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("taken", F.sum("size").over(up_to))
        .groupBy("place", "part")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("draw"))), F.lit(-1)).alias("last_draw"),
            F.coalesce(F.max(F.when(fits, F.col("taken"))), F.lit(0)).alias("taken"),
        )
        .select("place", "last_draw", (F.col("part") - F.col("taken")).alias("lack"))
    )
    off = F.abs(F.col("size") - F.col("lack"))
    extra = (
        rows.join(F.broadcast(drawn), "place")
        .where((F.col("draw") > F.col("last_draw")) & (off < F.col("lack")) & F.col("key").isNotNull())
        .groupBy("place")
        .agg(F.min(F.struct(off, "key"))["key"].alias("extra"))
    )
    return settled(plan.join(drawn, "place").join(extra, "place", "left").drop("place", "part", "lack"))


def with_repeats(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan of its source to each row, and `repeats`: how often the mix takes it."""
    sampled = (F.col("draw") <= F.col("last_draw")) | (F.col("key") == F.col("extra"))
    return rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "repeats", F.col("whole") + F.coalesce(sampled, F.lit(False)).cast("int")
    )


def mix(
    docs: DataFrame,
    weight=cyclic_weight,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document: key, size, source_size, target, repeats.

    `weight` maps a source's place to its weight; sources are in order of code
    point, null last. `size` counts words. The repeats bring the words taken
    from a source as near to its `target` as a seeded sample and one
    best-fitting document can. Documents without words have size 0 and change
    no sum. Repeated rows are taken equally often, and rows with a null key are
    sampled like others. The driver holds one row for each source.
    """
    rows = settled(measured(docs, seed, key, text, source).drop("row"))
    return with_repeats(rows, sampling_plan(rows, weight, max_epochs)).select(
        F.col("key").alias(key), "size", "source_size", "target", "repeats"
    )


def mixed(
    docs: DataFrame,
    weight=cyclic_weight,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The documents of the mix, each row as often as `mix` takes it, in their own columns.

    The documents are not shuffled: they meet the plan in a broadcast.
    """
    rows = measured(docs, seed, key, text, source)
    plan = sampling_plan(settled(rows.drop("row")), weight, max_epochs)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats")))
    return with_repeats(rows, plan).select("row", copies).select("row.*")
