"""Small DataFrame helpers shared by the operators."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rows that a join may broadcast; a larger side is shuffled instead. At up to
# some tens of bytes a row this stays well under 100 MB.
BROADCAST_ROWS = 1_000_000

# Bytes of rows that an operator in Python holds at a time.
BATCH_BYTES = 4 << 20


def free_name(name: str, frame: DataFrame) -> str:
    """The name, with underscores added until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_side(frame: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored frame for broadcast if it has at most `limit` rows.

    Counting reads at most `limit + 1` rows. A larger frame is returned as it
    is and joins by shuffle.
    """
    return F.broadcast(frame) if frame.limit(limit + 1).count() <= limit else frame


def portions(batches, size: int = BATCH_BYTES):
    """The same rows in Arrow batches of at most `size` bytes; a larger row is on its own."""
    for batch in batches:
        step = max(batch.num_rows * size // max(batch.nbytes, 1), 1)
        for first in range(0, batch.num_rows, step):
            yield batch.slice(first, step)


def in_batches(frame: DataFrame, work, schema: str, size: int = BATCH_BYTES) -> DataFrame:
    """`mapInArrow` in small batches, with this package's folder on the Python path of the tasks.

    On a cluster whose machines lack that folder, ship the package with the job.
    """
    folder = str(Path(__file__).resolve().parents[2])
    frame.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", folder)
    return frame.mapInArrow(lambda batches: work(portions(batches, size)), schema)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is.

    `lower` is the fast way and right unless the text holds other upper-case
    letters, such as accented ones; only such texts go through `translate`.
    """
    other_upper = text.rlike(r"[\x{80}-\x{10FFFF}&&[\p{IsUppercase}\p{Lt}]]")
    return F.when(other_upper, F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())).otherwise(
        F.lower(text)
    )


def complete_vector(v: Column) -> Column:
    """True for an array that is not null and holds only finite components."""
    return v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has written itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
