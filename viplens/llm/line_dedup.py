"""Line deduplication against levelled sorted runs of line hashes.

Each batch of documents leaves one run: its line hashes in sorted order, with
the number of documents that hold each. When a level has `FAN_OUT` runs they
are merged into one run of the next level, so a corpus of any length is
covered by a few runs. A batch is cleaned by a merge join of its lines with
the runs: lines that enough documents hold are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viplens.llm.frames import ascii_lower
from viplens.session import settled

# Runs of one level that are merged into a run of the next.
FAN_OUT = 4

# ASCII white space: tab, line feed, vertical tab, form feed, return, blank.
BLANKS = "\t\n\x0b\x0c\r "


def lines_of(text: Column) -> Column:
    """The text cut at line feeds; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """A hash for each line, alike for lines that differ only in outer blanks or ASCII case.

    Lines without any other character have no key (null).
    """
    bare = F.transform(lines_of(ascii_lower(text)), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(bare, lambda line: F.when(line != "", F.xxhash64(line)))


class LineRuns:
    """The runs of all batches so far, by level; each is a frame of `line` and `docs`."""

    def __init__(self, fan_out: int = FAN_OUT):
        self.fan_out, self.levels = fan_out, []

    def add(self, keys: DataFrame) -> None:
        """Add the run of a batch: `keys` has one array column `lines` for each document."""
        run = (
            keys.select(F.explode(F.array_distinct("lines")).alias("line"))
            .where("line is not null")
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("docs"))
        )
        self._store(run, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(settled(run.sortWithinPartitions("line")))
        if len(self.levels[level]) == self.fan_out:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    @staticmethod
    def _merged(runs: list) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.union(run)
        return union.groupBy("line").agg(F.sum("docs").alias("docs"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Hashes of the lines that at least `min_docs` documents hold."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("docs") >= min_docs).select("line")


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = FAN_OUT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove lines that at least `min_docs` documents hold: key, n_lines, n_dropped, kept.

    Lines are compared without outer white space and ASCII case. All their
    occurrences go; the others stay in order, joined by line feeds. Empty lines
    are never dropped. A null text counts as one empty line. The documents are
    added in `batches` parts, by hash of the key, before any is cleaned.
    Repeated rows count as documents of their own and are cleaned alike.
    Different texts need different keys; one with a null key counts but keeps
    its lines. An empty table gives an empty result.
    """
    keys = settled(
        docs.select(
            F.col(key).alias("key"),
            F.pmod(F.xxhash64(key), F.lit(batches)).alias("batch"),
            line_keys(F.col(text)).alias("lines"),
        )
    )
    runs = LineRuns()
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch))
    repeated = settled(runs.repeated(min_docs))
    places = (
        keys.select("key", F.posexplode("lines").alias("place", "line"))
        .join(repeated, "line")
        .groupBy("key")
        .agg(F.collect_set("place").alias("dropped"))
    )
    lines = F.col("lines_")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    return (
        docs.select(F.col(key), lines_of(F.col(text)).alias("lines_"))
        .join(places.withColumnRenamed("key", key), key, "left")
        .select(
            key,
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.array_join(
                F.when(F.col("dropped").isNull(), lines).otherwise(
                    F.transform(kept, lambda place: F.get(lines, place))
                ),
                "\n",
            ).alias("kept"),
        )
    )
