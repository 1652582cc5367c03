"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are brought to length one, so that a high cosine means a short
distance. A table of hashes projects them on random directions and cuts each
projection into steps of equal width; close vectors mostly fall into the same
steps. Vectors that share all steps of any table meet in a bucket, where their
exact cosines decide.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viplens.llm.frames import complete_vector, in_batches
from viplens.llm.neighbours import matrix
from viplens.operators.links import components
from viplens.session import settled

# Width of a step, as a multiple of the distance at which vectors link.
STEP = 10

# Share of pairs exactly at the wanted cosine that may meet in no table.
MISSED = 0.001

# Distance of unrelated vectors of length one: they stand at right angles.
UNRELATED = math.sqrt(2)

# Vectors of a bucket that one task compares with as many others.
BLOCK_ROWS = 1000


def meeting_chance(distance: float, width: float) -> float:
    """Chance that two vectors this far apart fall into one step of a random projection."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, cosine: float) -> tuple:
    """Projections in a table, and tables.

    A vector meets about one unrelated vector in a table, whatever their number;
    enough tables make up for the close ones that a table misses.
    """
    distance = max(math.sqrt(2 - 2 * cosine), 1e-3)
    width = STEP * distance
    projections = math.ceil(math.log(max(vectors, 2)) / -math.log(meeting_chance(UNRELATED, width)))
    met = meeting_chance(distance, width) ** projections
    return projections, math.ceil(math.log(MISSED) / math.log(1 - met))


def bucket_links(table: pa.Table, cosine: float) -> pa.Table:
    """Links inside each bucket of a group, or between the two sides of a block pair.

    Returns for each vector of a bucket the first one it is connected to there,
    and with how many vectors it links. A pair that shares an earlier bucket is
    counted there.
    """
    table = table.combine_chunks()
    v, buckets = matrix(table["v"]), matrix(table["buckets"])
    v = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked, own = v @ v.T >= cosine, table["own"].to_numpy()
    linked &= own[:, None] == own
    np.fill_diagonal(linked, False)
    if table["i"][0] != table["j"][0]:
        side = table["side"].to_numpy()
        linked &= side[:, None] != side
    a, b = np.nonzero(linked)
    place, earlier = table["place"].to_numpy()[a], np.zeros(len(a), bool)
    for at in range(buckets.shape[1]):
        earlier |= (at < place) & (buckets[a, at] == buckets[b, at])
    links = np.bincount(a[~earlier], table["copies"].to_numpy()[b[~earlier]], len(v)).astype(np.int64)
    root = np.arange(len(v))
    while len(a):
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    return pa.table({"node": table["node"], "root": table["node"].take(root), "links": links})


def near_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    seed: int = 7,
) -> DataFrame:
    """Groups of vectors with one label and a high cosine: key, n_links, component_id.

    `n_links` is the number of other vectors linked with directly, and
    `component_id` the smallest key that links reach, the vector's own included.
    Every link is exact. A pair exactly at the wanted cosine is missed once in a
    thousand times, a closer one less often. Vectors that are null or zero, hold
    null or non-finite components, or have no label link with nothing. Repeated
    rows link with each other, and so do equal vectors; these count as copies and
    are compared once. Of keys, null ones are never a `component_id` unless a
    whole group has none. All vectors need one length.
    """
    v = F.col("v")
    rows = vectors.select(
        F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v")
    )
    able = F.col("label").isNotNull() & complete_vector(v) & F.exists(v, lambda x: x != 0)
    # Equal vectors of a label are one node, told by 128 bits of hashes.
    hashes = F.struct(F.xxhash64("label", "v").alias("h"), F.xxhash64("v", "label", F.lit(1)).alias("g"))
    rows = rows.withColumn("node", F.when(able, hashes))
    nodes = rows.where("node is not null").groupBy("node", "label", "v")
    nodes = settled(nodes.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    largest = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    projections, tables = table_sizes(largest or 0, cosine)
    width = STEP * math.sqrt(2 - 2 * cosine)

    def hashed(batches):
        for batch in (b for b in batches if b.num_rows):
            draw = np.random.default_rng(seed)
            v = matrix(batch.column(1))
            v = v / np.linalg.norm(v, axis=1, keepdims=True)
            buckets = np.empty((len(v), tables), np.int64)
            for table in range(tables):
                directions = draw.normal(size=(v.shape[1], projections)) / width
                steps = np.floor(v @ directions + draw.random(projections)).astype(np.int64)
                buckets[:, table] = (steps * draw.integers(-(2**63), 2**63 - 1, projections)).sum(1)
            ends = pa.array(np.arange(len(v) + 1, dtype=np.int32) * tables)
            lists = pa.ListArray.from_arrays(ends, pa.array(buckets.reshape(-1)))
            yield pa.record_batch([*batch.columns, lists], names=["node", "v", "label", "copies", "buckets"])

    node_kind, label_kind = (nodes.schema[c].dataType.simpleString() for c in ("node", "label"))
    placed = in_batches(
        nodes.select("node", "v", "label", "copies"),
        hashed,
        f"node {node_kind}, v array<double>, label {label_kind}, copies long, buckets array<long>",
    )
    placed = settled(placed)

    # Of buckets with the same members, as copies of one tight group have them, one is searched.
    bucket = ["label", "place", "bucket"]
    posted = placed.select("node", "label", F.posexplode("buckets").alias("place", "bucket"))
    shared = posted.groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor("node.h").alias("h"), F.bit_xor("node.g").alias("g")
    )
    shared = shared.where("size > 1").groupBy("label", "size", "h", "g").agg(F.min(F.struct("place", "bucket")).alias("one"))
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("blocks")
    shared = settled(shared.select("label", "one.*", "size", blocks, F.xxhash64("label", "one").alias("own")))
    # Small buckets are searched together, about a block's rows at a time.
    small = shared.where("blocks = 1").agg(F.sum("size")).first()[0] or 0
    together = F.pmod("own", F.lit(small // BLOCK_ROWS + 1))
    cells = (
        posted.join(shared, bucket)
        .withColumn("group", F.when(F.col("blocks") == 1, together).otherwise(F.col("own")))
        .withColumn("mine", F.pmod("node.h", "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("mine", "other"))
        .withColumn("j", F.greatest("mine", "other"))
        .withColumn("side", (F.col("mine") > F.col("other")).cast("int"))
        .select("group", "i", "j", "side", "own", "place", "node")
        .join(placed.drop("label"), "node")
    )
    links = settled(
        cells.groupBy("group", "i", "j").applyInArrow(
            lambda table: bucket_links(table, cosine), f"node {node_kind}, root {node_kind}, links long"
        )
    )
    joined = settled(components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    least = joined.join(nodes, "node").groupBy("component").agg(F.min("id").alias("component_id"))
    degree = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (
        nodes.select("node", "id", "copies")
        .join(degree, "node", "left")
        .join(joined.join(least, "component").select("node", "component_id"), "node", "left")
        .select(
            "node",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return rows.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
