"""Sliding-window counts, aligned to the epoch, with epoch-second window starts.

Rows are counted by pane, the stretch between two window starts. Windows add up
their panes, so a row is counted once instead of once for every window it is in.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Window starts whose panes are counted in one row.
WINDOWS_PER_ROW = 12


def pane_counts(frame: DataFrame, keys, time: Column, length_s: int = 20, slide_s: int = 5) -> DataFrame:
    """Rows per key and pane: keys, first_start (epoch seconds), and p0, p1, and so on.

    A row holds the panes of WINDOWS_PER_ROW window starts from `first_start`.
    Panes that the windows of two rows share are counted in both, so a row of
    the input counts in 1.25 groups on average with the default lengths.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    panes = WINDOWS_PER_ROW + length_s // slide_s - 1
    pane = F.floor(F.unix_micros(time) / F.lit(slide_s * 1_000_000))
    own = F.floor(pane / F.lit(WINDOWS_PER_ROW))
    shared = F.pmod(pane, F.lit(WINDOWS_PER_ROW)) < panes - WINDOWS_PER_ROW
    rows = frame.select(*keys, pane.alias("_pane"), F.explode(F.when(shared, F.array(own - 1, own)).otherwise(F.array(own))).alias("_row"))
    place = F.col("_pane") - F.col("_row") * WINDOWS_PER_ROW
    counts = rows.groupBy(*keys, "_row").agg(*(F.count(F.when(place == i, 1)).alias(f"p{i}") for i in range(panes)))
    first = (F.col("_row") * (WINDOWS_PER_ROW * slide_s)).cast("long").alias("first_start")
    return counts.select(*keys, first, *(f"p{i}" for i in range(panes)))


def window_counts(panes: DataFrame, keys, length_s: int = 20, slide_s: int = 5) -> DataFrame:
    """Windows with any rows, from `pane_counts`: keys, window_start, cnt."""
    windows = F.array(
        *(
            F.struct(
                (F.col("first_start") + i * slide_s).alias("window_start"),
                reduce(add, (F.col(f"p{i + j}") for j in range(length_s // slide_s))).alias("cnt"),
            )
            for i in range(WINDOWS_PER_ROW)
        )
    )
    return panes.select(*keys, F.inline(F.filter(windows, lambda w: w["cnt"] > 0)))


def sliding_counts(frame: DataFrame, keys, time: Column, length_s: int = 20, slide_s: int = 5) -> DataFrame:
    """Count rows per key in every window [s, s + length) with s a multiple of slide.

    `time` is an instant column. Output: keys, window_start (epoch seconds),
    cnt. Time is part of the grouping key, so one busy key spreads over many
    groups, and the count combines partially before the shuffle.
    """
    return window_counts(pane_counts(frame, keys, time, length_s, slide_s), keys, length_s, slide_s)
