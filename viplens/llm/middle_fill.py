"""Fill-in-the-middle: texts cut at line ends, with the middle moved to the end.

A model learns from such texts to complete a gap between a prefix and a suffix.
The places where a text may be cut form a compressed set in the manner of a
roaring bitmap: offsets are grouped by their high bits, and each group is kept
as a sorted array, a bitmap or runs, whichever is smallest. Running totals of
the groups' sizes lead to the group that holds the n-th place, and a selection
inside that group gives its offset.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viplens.llm.frames import in_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Offsets that share all but their lowest bits form a group.
LOW_BITS = 16

# Output texts are passed on in batches of about this many bytes.
BATCH_BYTES = 1 << 22


class ArrayGroup:
    """Offsets as a sorted array of 16-bit numbers."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, n: int) -> int:
        return int(self.low[n])


class BitmapGroup:
    """Offsets as bits, with the number of bits set before each 64-byte stretch."""

    STRETCH = 64

    def __init__(self, low: np.ndarray):
        marked = np.zeros(1 << LOW_BITS, np.uint8)
        marked[low] = 1
        self.bits = np.packbits(marked)
        set_bits = marked.reshape(-1, 8 * self.STRETCH).sum(1, dtype=np.int32)
        self.before = np.concatenate([[0], np.cumsum(set_bits)])

    def select(self, n: int) -> int:
        at = int(np.searchsorted(self.before, n, "right")) - 1
        stretch = np.unpackbits(self.bits[at * self.STRETCH : (at + 1) * self.STRETCH])
        return at * 8 * self.STRETCH + int(np.flatnonzero(stretch)[n - self.before[at]])


class RunGroup:
    """Offsets as runs of consecutive numbers, with the number of offsets before each run."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts = starts.astype(np.uint16)
        self.before = np.concatenate([[0], np.cumsum(lengths)])

    def select(self, n: int) -> int:
        at = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.starts[at]) + int(n - self.before[at])


def smallest_group(low: np.ndarray):
    """The form that takes the fewest bytes: 2 for an offset, 4 for a run, 8,192 for a bitmap."""
    breaks = np.flatnonzero(np.diff(low) != 1) + 1
    sizes = {"runs": 4 * (len(breaks) + 1), "array": 2 * len(low), "bitmap": 1 << LOW_BITS >> 3}
    form = min(sizes, key=sizes.get)
    if form == "runs":
        ends = np.concatenate([[0], breaks, [len(low)]])
        return RunGroup(low[ends[:-1]], np.diff(ends))
    return ArrayGroup(low) if form == "array" else BitmapGroup(low)


class BoundarySet:
    """A compressed set of offsets, given in ascending order, that finds its n-th member."""

    def __init__(self, offsets: np.ndarray):
        high = offsets >> LOW_BITS
        ends = np.concatenate([[0], np.flatnonzero(np.diff(high)) + 1, [len(offsets)]]) if len(offsets) else [0]
        self.before = np.array(ends)
        self.high = [int(high[a]) for a in ends[:-1]]
        self.groups = [smallest_group(offsets[a:b] & ((1 << LOW_BITS) - 1)) for a, b in pairwise(ends)]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, n: int) -> int:
        """The n-th smallest offset, from 0."""
        at = int(np.searchsorted(self.before, n, "right")) - 1
        return (self.high[at] << LOW_BITS) + self.groups[at].select(n - int(self.before[at]))


def line_boundaries(text: np.ndarray) -> BoundarySet:
    """Where the lines of a text (UTF-8 bytes) begin and end, from 0 to its length."""
    ends = np.flatnonzero(text == ord("\n")) + 1
    inner = ends[ends < len(text)]
    return BoundarySet(np.concatenate([[0], inner, [len(text)]] if len(text) else [[0]]).astype(np.int64))


def characters(text: np.ndarray) -> int:
    """Code points of UTF-8 bytes: all bytes but those that continue one."""
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def rearranged(text: bytes, form: str, a: int, b: int) -> bytes:
    """The text with its middle, from byte a to byte b, at the end."""
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    first = (PREFIX.encode(), prefix), (SUFFIX.encode(), suffix)
    return b"".join(p for pair in (first if form == "psm" else first[::-1]) for p in pair) + MIDDLE.encode() + middle


def fill_in_middle(
    docs: DataFrame, seed: int = 7, rate: int = 100, spm: int = 50, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Move the middle of each text to its end: key, n, form, prefix_chars, middle_chars, output.

    A text of `n` lines is cut at two of its n + 1 line boundaries. `form` is
    psm (prefix, suffix, middle) or, for `spm` percent, spm (suffix, prefix,
    middle), with a mark before each piece. Of all texts, `rate` percent are
    changed; the others, empty and null texts, and texts that hold one of the
    marks stay as they are: form plain, without piece lengths. All choices
    depend on `seed` and the key alone, so repeated keys are cut alike; a null
    key counts as an empty one. Lengths are in characters. Repeated rows give
    a row each.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    content = F.coalesce(F.col(text), F.lit(""))
    marked = content.contains(PREFIX) | content.contains(SUFFIX) | content.contains(MIDDLE)
    plain = (content == "") | marked | (drawn[2] % 100 >= rate)
    form = F.when(plain, "plain").when(drawn[3] % 100 < spm, "spm").otherwise("psm")
    rows = docs.withColumn("_digest", digest).select(
        F.col(key).alias("key"), content.cast("binary").alias("text"), form.alias("form"), *drawn[:2]
    )

    def arranged(batches):
        for batch in batches:
            made, size = [], 0
            forms, draws = batch.column(2).to_pylist(), zip(*(batch.column(c).to_pylist() for c in (3, 4)), strict=True)
            for at, (form, draw) in enumerate(zip(forms, draws, strict=True)):
                content = batch.column(1)[at].as_py()
                letters = np.frombuffer(content, np.uint8)
                places = line_boundaries(letters)
                row = [batch.column(0)[at], len(places) - 1, form, None, None, content]
                if form != "plain":
                    a, b = (places.select(h) for h in sorted(h % len(places) for h in draw))
                    row[3:] = characters(letters[:a]), characters(letters[a:b]), rearranged(content, form, a, b)
                made.append(row)
                size += len(letters)
                if size >= BATCH_BYTES:
                    yield as_batch(made, batch.column(0).type)
                    made, size = [], 0
            if made:
                yield as_batch(made, batch.column(0).type)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return in_batches(rows, arranged, schema).withColumnRenamed("key", key)


def as_batch(rows: list, key_type: pa.DataType) -> pa.RecordBatch:
    """An Arrow batch of finished texts."""
    names = ["key", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    columns = [pa.array([*values], kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.record_batch([*columns[:5], columns[5].view(pa.string())], names=names)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of `fill_in_middle`."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
        .when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1]))
        .otherwise(output)
    )
