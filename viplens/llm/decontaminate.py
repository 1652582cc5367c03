"""Benchmark decontamination by a prefix-filtered join with exact windows.

A benchmark item is cut into windows of consecutive words. A document can hold
a window only if it holds the window's rarest word, so that one word is the
prefix the join needs. Where a document has it, its place bounds where the
window must lie, and the words there are compared with the window exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viplens.llm.frames import ascii_lower, small_side
from viplens.session import settled

WINDOW_WORDS = 13

# Windows that meet the documents in one broadcast, some 50 MB. A larger
# benchmark takes several passes over the documents.
WINDOWS_AT_ONCE = 200_000


def words_of(text: Column) -> Column:
    """Runs of digits, ASCII letters (lower-cased) and non-ASCII characters; none for null."""
    split = F.split(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(split, ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, width: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """Each window of each item: item, window. An item shorter than `width` is one window."""
    words = items.select(F.col(item).alias("item"), words_of(F.col(text)).alias("words")).where(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return words.select(
        "item", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("window")
    ).distinct()


def _rarest_first(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word in the documents and that word's place in it."""
    words = windows.select("window").distinct().withColumn("word", F.explode("window"))
    known = settled(words.select("word").distinct())
    seen = (
        docs.select(F.explode("words").alias("word"))
        .join(small_side(known), "word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("seen"))
    )
    return (
        words.join(seen, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)), "word"))["word"].alias("word"))
        .withColumn("place", (F.array_position("window", F.col("word")) - 1).cast("int"))
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Words of each document inside benchmark windows: key, n_words, n_hit, items.

    `items` holds, as sorted strings, the ids of the items of which a window
    occurs. A word in several windows counts once. Every document is returned;
    null and empty texts have no words. Items without words match nothing.
    Item ids may repeat, and null ids are left out of `items` though their
    windows count. Rows that repeat a key and text give one row; keys may be
    null or have several texts.
    """
    # A document is told by its key and a hash of its text.
    docs = docs.select(
        F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("key"),
        words_of(F.col(text)).alias("words"),
    )
    windows = settled(item_windows(items, width, item, item_text))
    prefixes = settled(_rarest_first(windows, docs))

    # An empty word ends every document. It matches the end mark, so that each
    # document yields a row that tells its length.
    end_mark = docs.sparkSession.range(1).select(
        F.lit(None).cast("array<string>").alias("window"), F.lit("").alias("word"), F.lit(0).alias("place")
    )
    ended = docs.select("key", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "word"))
    start = F.col("at") - F.col("place")
    parts = -(-prefixes.count() // WINDOWS_AT_ONCE) or 1
    found = None
    for part in range(parts):
        some = prefixes.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        side = F.broadcast(some.union(end_mark) if part == 0 else some).withColumnRenamed("word", "prefix")
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        hits = ended.join(
            side, (F.col("word") == F.col("prefix")) & (F.col("window").isNull() | ((start >= 0) & same))
        ).select("key", start.alias("start"), F.size("window").alias("length"), F.xxhash64("window").alias("window"))
        found = hits if found is None else found.union(hits)
    found = settled(found)

    is_end = F.col("length").isNull() | (F.col("length") < 0)
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    merged = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            (done["hit"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("hit"),
            F.greatest(s["end"], done["end"]).alias("end"),
        ),
    )
    counts = found.groupBy("key").agg(
        F.max(F.when(is_end, F.col("start"))).cast("long").alias("n_words"),
        F.collect_set(F.when(~is_end, span)).alias("spans"),
    )
    ids = windows.select("item", F.xxhash64("window").alias("window"))
    matched = (
        found.where(~is_end)
        .select("key", "window")
        .distinct()
        .join(ids, "window")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    )
    return counts.join(matched.withColumnRenamed("key", "same"), F.col("key").eqNullSafe(F.col("same")), "left").select(
        F.col("key.key").alias(key),
        "n_words",
        merged["hit"].cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(n_hit: Column, n_words: Column, percent: int = 5) -> Column:
    """True if benchmark windows cover at least `percent` of a document's words, and any."""
    return (n_hit > 0) & (n_hit * 100 >= n_words * percent)
