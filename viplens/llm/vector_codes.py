"""Vector compression by product codes, trained with adaptive distance bounds.

Vectors become integers and are cut into equal parts. Each part position has a
codebook of 16 entries, refined by k-means rounds, and a vector is stored as
the index of the nearest entry for each of its parts.

Between rounds, every part keeps its few closest entries in order, a lower
bound of the distance to each but the first, and one outer bound for all other
entries. When entries move, the bounds shrink by as much. A part whose own
entry is closer than every bound keeps it without further work; otherwise its
kept entries, or all of them, are measured again in whole numbers. The number
of entries kept follows what the last round needed, so that later rounds store
and compare less.
"""

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viplens.llm.frames import complete_vector, in_batches, remove_folder
from viplens.llm.neighbours import matrix
from viplens.session import checkpoint_root

PARTS, ENTRIES, ROUNDS = 8, 16, 6

# A component x is stored as floor(SCALE * x).
SCALE = 4096

# Largest integer component for which squared distances fit in 64 bits.
LARGEST = 2**27

# Closest entries kept for each part at first, and at least.
KEPT, LEAST_KEPT = 6, 2

# While more than this share of the parts outruns its kept entries, none are let go.
OUTRUN = 0.05

# Bounds are stored in 32 bits; this much is taken off for rounding.
SAFE = 1e-6


def squared(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector (n, d) to its entries (n, m, d) or to the same ones (m, d)."""
    apart = vectors[:, None, :] - entries
    return np.einsum("nmd,nmd->nm", apart, apart)


def closest_first(distance: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Columns in the order of distance, ties by lower entry, for each row."""
    return np.lexsort((entry, distance), axis=1)


class PartState:
    """The kept entries and bounds of many vectors' parts at one position.

    `near` (n, kept) holds entries, the part's own first. `bound` (n, kept) holds
    lower bounds of the distances to near[:, 1:], and last the outer bound.
    """

    def __init__(self, near: np.ndarray, bound: np.ndarray):
        self.near, self.bound = near, bound

    @classmethod
    def measured(cls, vectors: np.ndarray, entries: np.ndarray, kept: int):
        """State from the distances to all entries, and the exact distance to the nearest."""
        distance = squared(vectors, entries)
        all_entries = np.broadcast_to(np.arange(len(entries)), distance.shape)
        order = closest_first(distance, all_entries)
        distance = np.take_along_axis(distance, order, 1)
        bound = np.full((len(vectors), kept), np.inf, np.float32)
        further = np.sqrt(distance[:, 1 : kept + 1]) * (1 - SAFE)
        bound[:, : further.shape[1]] = further
        near = np.zeros((len(vectors), kept), np.int8)
        near[:, : order.shape[1]] = order[:, :kept]
        return cls(near, bound), distance[:, 0]

    def trimmed(self, kept: int):
        """The same state with fewer entries; the outer bound covers those let go."""
        outer = self.bound[:, kept - 1 :].min(1, keepdims=True)
        return PartState(self.near[:, :kept], np.hstack([self.bound[:, : kept - 1], outer]))

    def reassign(self, vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray):
        """Bring the state up to date after entry i moved by moved[i].

        Returns the exact distances to the nearest entries, how many kept
        entries the parts had to look at, at most, and how many outran them.
        """
        kept = self.near.shape[1]
        self.bound[:, :-1] -= moved[self.near[:, 1:]] * (1 + SAFE)
        self.bound[:, -1] -= moved.max() * (1 + SAFE)
        self.bound -= np.abs(np.where(np.isinf(self.bound), 0, self.bound)) * SAFE
        own = squared(vectors, entries[self.near[:, :1]])[:, 0]
        reach = np.sqrt(own) * (1 + SAFE)
        unsure = np.flatnonzero(reach >= self.bound.min(1))
        outrun = reach[unsure] >= self.bound[unsure, -1]
        looked = 1
        within = unsure[~outrun]
        if len(within):
            near = self.near[within]
            distance = squared(vectors[within], entries[near])
            order = closest_first(distance, near)
            distance = np.take_along_axis(distance, order, 1)
            looked += int((reach[within, None] >= self.bound[within, :-1]).sum(1).max())
            self.near[within] = np.take_along_axis(near, order, 1)
            self.bound[within, :-1] = np.sqrt(distance[:, 1:]) * (1 - SAFE)
            own[within] = distance[:, 0]
        beyond = unsure[outrun]
        if len(beyond):
            fresh, own[beyond] = PartState.measured(vectors[beyond], entries, kept)
            self.near[beyond], self.bound[beyond] = fresh.near, fresh.bound
        return own, looked, len(beyond)


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Integer components of the vectors of an Arrow column."""
    scaled = np.floor(matrix(column) * SCALE)
    if np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // SCALE}")
    return scaled.astype(np.int64)


def lists(values: np.ndarray, kind) -> pa.Array:
    """An Arrow column with the rows of a matrix as lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1), kind))


def encode(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label"):
    """Compress vectors: a DataFrame (key, label, code, error) and the codebooks (part, entry, component).

    `code` is an array of entry indexes, one for each part; `error` is the
    squared distance to these entries, summed over the parts. Vectors that are
    null or hold null or non-finite components are left out; zero vectors are
    kept. All vectors need one length that PARTS divides, and components of at
    most 32,768. The first codebooks are the parts of the ENTRIES vectors with
    the smallest keys (equal keys: by components), so codebooks of fewer vectors
    are smaller. Ties go to the lower entry. Repeated rows are compressed each.
    An empty table gives no rows and no codebooks.
    """
    v = F.col("v")
    kept_rows = vectors.select(
        F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v")
    ).where(complete_vector(v) & (F.size(v) > 0))
    first = kept_rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(ENTRIES).select("v").collect()
    id_kind, label_kind = (kept_rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    result = f"id {id_kind}, label {label_kind}, code array<int>, error long"
    if not first:
        return vectors.sparkSession.createDataFrame([], result).withColumnsRenamed({"id": key, "label": label}), None
    start = np.floor(np.array([r["v"] for r in first]) * SCALE).astype(np.int64)
    books = start.reshape(len(start), PARTS, -1).transpose(1, 0, 2)
    moved, kept = None, min(KEPT, len(start))

    def assigned(batch, books, moved, kept):
        """The parts of a batch as integers (n, part, d), with their states and distances."""
        whole = whole_numbers(batch.column(2)).reshape(batch.num_rows, PARTS, -1)
        states, errors, looked, outran = [], [], 1, 0
        if moved is not None:
            near = matrix(batch.column(3)).reshape(batch.num_rows, PARTS, -1)
            bound = matrix(batch.column(4)).reshape(near.shape)
        for part in range(PARTS):
            mine = whole[:, part]
            if moved is None:
                state, error = PartState.measured(mine, books[part], kept)
            else:
                state = PartState(near[:, part].copy(), bound[:, part].copy()).trimmed(kept)
                error, needed, beyond = state.reassign(mine, books[part], moved[part])
                looked, outran = max(looked, needed), outran + beyond
            states.append(state)
            errors.append(error)
        return whole, states, errors, looked, outran

    def one_round(books, moved, kept):
        """Assign every part; the last row of a task holds its sums for the new entries."""

        def work(batches):
            sums = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
            most, beyond, rows = 1, 0, 0
            empty = None
            for batch in (b for b in batches if b.num_rows):
                whole, states, _, looked, outran = assigned(batch, books, moved, kept)
                most, beyond, rows = max(most, looked), beyond + outran, rows + batch.num_rows
                for part, state in enumerate(states):
                    for entry in range(books.shape[1]):
                        mine = whole[state.near[:, 0] == entry, part]
                        sums[part, entry, :-1] += mine.sum(0)
                        sums[part, entry, -1] += len(mine)
                near = lists(np.hstack([s.near for s in states]), pa.int8())
                bound = lists(np.hstack([s.bound for s in states]), pa.float32())
                none = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
                columns = [*batch.columns[:3], near, bound, none]
                empty = [pa.nulls(1, c.type) for c in columns[:5]]
                yield pa.record_batch(columns, names=names)
            if rows:
                report = np.concatenate([sums.reshape(-1), [most, beyond, rows]])[None, :]
                yield pa.record_batch([*empty, lists(report, pa.int64())], names=names)

        return work

    names = ["id", "label", "v", "near", "bound", "sums"]
    schema = f"id {id_kind}, label {label_kind}, v array<double>, near array<tinyint>, bound array<float>, sums array<long>"
    spark = vectors.sparkSession
    folder, previous, state = f"{checkpoint_root(spark)}/codes-{uuid.uuid4().hex}", None, kept_rows
    for number in range(ROUNDS):
        in_batches(state, one_round(books, moved, kept), schema).write.parquet(f"{folder}/{number}")
        if previous:
            remove_folder(spark, previous)
        previous = f"{folder}/{number}"
        written = spark.read.schema(schema).parquet(previous)
        state = written.where("sums is null").drop("sums")
        reports = written.where("sums is not null").select(F.posexplode("sums").alias("place", "n"))
        reports = reports.groupBy("place").agg(F.sum("n").alias("n"), F.max("n").alias("most")).orderBy("place").collect()
        *sums, looked, beyond, rows = reports
        sums = np.array([r["n"] for r in sums]).reshape(*books.shape[:2], -1)
        used = sums[:, :, -1:] > 0
        new = np.where(used, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), books)
        moved, books = np.sqrt(((new - books) ** 2).sum(2)), new
        if number and beyond["n"] <= OUTRUN * PARTS * rows["n"]:
            kept = min(kept, max(LEAST_KEPT, looked["most"]))

    def final(batches):
        for batch in (b for b in batches if b.num_rows):
            _, states, errors, _, _ = assigned(batch, books, moved, kept)
            code = lists(np.stack([s.near[:, 0] for s in states], 1).astype(np.int32), pa.int32())
            yield pa.record_batch(
                [*batch.columns[:2], code, pa.array(np.sum(errors, 0))], names=["id", "label", "code", "error"]
            )

    codes = in_batches(state, final, result)
    return codes.withColumnsRenamed({"id": key, "label": label}), books
