"""N-gram Jaccard join by a blocked sparse matrix product.

The documents' shingle sets are the rows of a sparse incidence matrix, and its
product with itself holds the overlap of every two documents. Only entries
that can reach the wanted similarity are computed:

1. Equal sets become one row.
2. Rows with too many shingles that no other row has are left out: no partner
   could overlap them enough.
3. Sorted from rare to common, two similar sets share one of their first
   shingles. Rows that share any of these form clusters.
4. The product is taken inside each cluster, block by block. Entries below the
   bound that the two sizes set are discarded, and the rest are links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viplens.llm.frames import in_batches, small_side
from viplens.llm.shingles import MIX, scramble, shingle_set, word_hashes
from viplens.operators.links import components
from viplens.session import settled

# Rows of a cluster that one task multiplies with as many others.
BLOCK_ROWS = 1000

# Matrix cells held at a time while a block is multiplied.
BLOCK_CELLS = 1 << 23


def block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links among the rows of a block, or between the two sides of a block pair.

    Returns for each row the smallest row it is connected to here, and how many
    documents it links with.
    """
    table = table.sort_by("row").combine_chunks()
    rows = table["row"].to_pylist()
    table = table.filter(pa.array([a != b for a, b in zip(rows, [None, *rows[:-1]], strict=True)])).combine_chunks()
    size = table["shingles"].combine_chunks().value_lengths().to_numpy()
    row = np.repeat(np.arange(len(size)), size)
    _, column, seen = np.unique(
        table["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    order = np.argsort(column, kind="stable")
    order = order[seen[column[order]] > 1]
    row, column = row[order], (np.cumsum(seen > 1) - 1)[column[order]]
    columns = int((seen > 1).sum())
    overlap, width = np.zeros((len(size), len(size)), np.float32), min(BLOCK_CELLS // len(size) + 1, columns)
    for at in range(0, columns, width or 1):
        a, b = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(size), width), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        overlap += part @ part.T
    linked = 100 * overlap >= percent * (size[:, None] + size - overlap)
    np.fill_diagonal(linked, False)
    if table["i"][0] != table["j"][0]:
        side = table["side"].to_numpy()
        linked &= side[:, None] != side
    root, left = np.arange(len(size)), np.ones(len(size), bool)
    for i in range(len(size)):
        if left[i]:
            reached, new = np.zeros(len(size), bool), np.arange(len(size)) == i
            while new.any():
                reached |= new
                new = linked[new].any(0) & ~reached
            root[reached], left = i, left & ~reached
    links = linked @ table["copies"].to_numpy()
    return pa.table({"row": table["row"], "root": table["row"].take(root), "links": links})


def jaccard_groups(
    docs: DataFrame, width: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents whose shingle sets are similar: key, n_shingles, component_id, n_links.

    Two documents link when their sets of `width`-word shingles share at least
    `percent` of the shingles that either has. `component_id` is the smallest
    key that links reach, `n_links` the number of documents linked with
    directly. A text of fewer words is one shingle; null, empty and blank texts
    have none and link with nothing. No link is lost, and copies are counted,
    not paired. Repeated rows are copies of each other. Different texts need
    different keys; one with a null key links only with its copies.
    """
    kind = docs.schema[key].dataType.simpleString()
    spare = F.expr(f"n * {100 - percent} div 100")
    # Rows are told apart by the shingles in a part of the hash range: enough of
    # them to see that more than the spare share are a row's own.
    probed = np.uint64(min(2 * (100 - percent) / 100, 1) * (2**64 - 2048))

    def sketch(batches):
        for batch in batches:
            sets = [shingle_set(words, width) for words in word_hashes(batch.column(1))]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            checks = pa.array([np.bitwise_xor.reduce(scramble(s ^ MIX[2])).astype(np.int64) for s in sets], pa.int64())
            yield pa.record_batch(
                [batch.column(0), sizes, pa.array(map(code, sets), pa.int64()), checks],
                names=["key", "n", "code", "check"],
            )

    def probe(batches):
        for batch in batches:
            sets = [shingle_set(words, width) for words in word_hashes(batch.column(0))]
            some = as_lists([s[: np.searchsorted(s, probed)] for s in sets])
            codes = np.repeat(np.array([*map(code, sets)], np.int64), some.value_lengths())
            yield pa.record_batch([pa.array(codes), some.flatten()], names=["code", "shingle"])

    def full(batches):
        for batch in batches:
            sets = as_lists([shingle_set(words, width) for words in word_hashes(batch.column(2))])
            yield pa.record_batch([*batch.columns[:2], sets], names=["row", "copies", "shingles"])

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = settled(in_batches(docs, sketch, f"key {kind}, n long, code long, check long"))
    same = ["n", "code", "check"]
    rows = settled(
        sets.where("n > 0").groupBy(*same).agg(F.min("key").alias("row"), F.count(F.lit(1)).alias("copies"))
    )

    # Rows with too many shingles of their own have no partner.
    own = (
        in_batches(docs.select("text"), probe, "code long, shingle long")
        .groupBy("shingle")
        .agg(F.min("code").alias("code"), F.max("code").alias("last"))
        .where("code = last")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("own"))
    )
    able = settled(
        rows.join(own, "code", "left").where(F.coalesce("own", F.lit(0)) <= spare).select("row", "copies")
    )
    able = docs.join(small_side(able), F.col("key") == F.col("row")).select("row", "copies", "text")
    able = settled(in_batches(able, full, f"row {kind}, copies long, shingles array<long>"))

    # Clusters of rows that share one of their first shingles, from rare to common.
    each = able.select("row", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = settled(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1"))
    first = (
        each.join(shared, "shingle")
        .groupBy("row", "n")
        .agg(F.array_sort(F.collect_list(F.struct("seen", "shingle"))).alias("shared"))
        .withColumn("take", (spare + 1 - F.col("n") + F.size("shared")).cast("int"))
        .where("take > 0")
        .select("row", F.explode(F.slice("shared", F.lit(1), F.col("take"))["shingle"]).alias("shingle"))
    )
    first = settled(first)
    hubs = settled(first.groupBy("shingle").agg(F.min("row").alias("hub")))
    clusters = settled(components(first.join(hubs, "shingle").select(F.col("row").alias("a"), F.col("hub").alias("b"))))

    blocks = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    cells = (
        able.join(clusters, F.col("row") == F.col("node"))
        .join(settled(blocks), "component")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component",
            F.least("mine", "other").alias("i"),
            F.greatest("mine", "other").alias("j"),
            (F.col("mine") > F.col("other")).cast("int").alias("side"),
            "row",
            "copies",
            "shingles",
        )
    )
    links = settled(
        cells.groupBy("component", "i", "j").applyInArrow(
            lambda table: block_links(table, percent), f"row {kind}, root {kind}, links long"
        )
    )
    joined = components(links.select(F.col("row").alias("a"), F.col("root").alias("b")))
    degree = links.groupBy("row").agg(F.sum("links").alias("links"))
    rows = settled(
        rows.join(degree, "row", "left")
        .join(joined, F.col("row") == F.col("node"), "left")
        .select(
            *same,
            F.coalesce("component", "row").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return sets.join(rows, same, "left").select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def code(shingles: np.ndarray) -> int:
    """A code for a shingle set; equal sets have equal codes."""
    return int(shingles.sum(dtype=np.uint64).astype(np.int64))


def as_lists(arrays: list) -> pa.Array:
    """An Arrow array that has each NumPy array of 64-bit codes as a list."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(ends, values)
