"""Approximate nearest neighbours by a permutation index.

A few vectors serve as pivots. Each vector is described by its nearest pivots,
in order, and posted in the inverted files of the first few. A query looks
into the files of its own nearest pivots, ranks the vectors there by footrule
distance (how far pivots are displaced between the two orders), and reranks
the best by their inner product. To make a large inner product mean a short
distance, vectors get one more component that brings them all to one length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viplens.llm.frames import complete_vector, in_batches
from viplens.session import settled

# Pivots for each square root of the number of vectors: files then grow no
# faster than that root, and a query looks at a smaller share of a larger table.
PIVOTS_PER_ROOT = 4

# Of a vector's nearest pivots: those that describe it, whose files it is posted
# in, and whose files a query looks into. On vectors without clusters this finds
# over nine tenths of the neighbours, from thousands of vectors to 400,000.
ORDERED, POSTED, PROBED = 128, 8, 64

# Share of each file that is reranked, and least number for every neighbour wanted.
RERANKED, LEAST_RERANKED = 1 / 3, 10

# Vectors of a file that one task searches; larger files are cut by hash.
FILE_ROWS = 20_000


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """The vectors (id, v) that are not null or zero and have only finite components."""
    v = F.col("v").cast("array<double>")
    return vectors.select(F.col(key).alias("id"), F.col(vector).alias("v")).where(
        complete_vector(v) & F.exists(v, lambda x: x != 0)
    )


def matrix(lists) -> np.ndarray:
    """The rows of an Arrow column of lists of one length, as a matrix."""
    values = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return values.flatten().to_numpy().reshape(len(values), -1)


def search_file(vectors: pa.Table, queries: pa.Table, wanted: int, pivots: int) -> pa.Table:
    """The best `wanted` vectors of one file for each query, reranked by inner product."""
    found = {"query": [], "id": [], "score": []}
    if len(vectors) and len(queries):
        ids, v, order = vectors["id"].to_numpy(), matrix(vectors["v"]).astype(float), matrix(vectors["pivots"])
        places = np.arange(order.shape[1], dtype=np.int16)
        reranked = max(int(len(ids) * RERANKED), wanted * LEAST_RERANKED)
        for query, q, near in zip(
            queries["id"].to_numpy(), matrix(queries["v"]).astype(float), matrix(queries["pivots"]), strict=True
        ):
            rows = np.arange(len(ids))
            if len(ids) > reranked:
                place = np.full(pivots, len(places), np.int16)
                place[near] = places
                footrule = np.abs(place[order] - places).sum(1, dtype=np.int32)
                rows = np.argpartition(footrule, reranked)[:reranked]
            score = (v[rows] * q).sum(1)
            best = np.lexsort((ids[rows], -score))[:wanted]
            found["query"].append(np.full(len(best), query))
            found["id"].append(ids[rows][best])
            found["score"].append(score[best])
    kinds = {"query": np.int64, "id": np.int64, "score": np.float64}
    return pa.table({c: np.concatenate([np.zeros(0, kinds[c]), *parts]) for c, parts in found.items()})


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The `k` vectors with the largest inner product for each query: query_id, rank, `key`, score.

    A query is not its own neighbour. Equal scores go by smaller key. Vectors
    that are null or zero or have null or non-finite components neither search
    nor are found. All vectors must have the same length and integer keys.
    Repeated rows are found once, and an empty table finds nothing. The search
    is approximate: a neighbour that shares none of the query's nearest pivots
    is missed.
    """
    wanted = k + 1  # the query itself may be among them
    copies = Window.partitionBy("v").orderBy("id")
    # Of equal vectors, only the first can be among the nearest.
    pool = settled(
        usable(vectors, key, vector).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= wanted)
    )
    asked = settled(usable(queries, key, vector))
    probes = asked.groupBy("v").agg(F.min("id").alias("id"))

    length = F.aggregate(F.col("v").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x)
    longest, different = pool.agg(F.max(length), F.count(F.when(F.col("copy") == 1, 1))).first()
    longest, wanted_pivots = longest or 0.0, int(PIVOTS_PER_ROOT * different**0.5)
    pivots = pool.where("copy = 1").orderBy(F.xxhash64("id")).limit(wanted_pivots).collect()
    pivots = np.array([r["v"] for r in pivots])
    number, small = ("smallint", np.int16) if len(pivots) < 2**15 else ("int", np.int32)

    def describe(lift: bool):
        """Add each vector's nearest pivots. Queries are not brought to the common length."""
        lifted = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0)) if len(pivots) else pivots

        def described(batches):
            for batch in (b for b in batches if b.num_rows):
                v = matrix(batch.column(1)).astype(float)
                near = v @ pivots.T
                if lift:
                    near += np.sqrt(np.maximum(longest - (v**2).sum(1), 0))[:, None] * lifted
                near = np.argsort(-near, axis=1, kind="stable")[:, :ORDERED].astype(small)
                ends = pa.array(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1])
                near = pa.ListArray.from_arrays(ends, pa.array(near.reshape(-1)))
                yield pa.record_batch([*batch.columns, near], names=["id", "v", "pivots"])

        return described

    schema = f"id long, v {vectors.schema[vector].dataType.simpleString()}, pivots array<{number}>"
    posted = settled(in_batches(pool.select("id", "v"), describe(True), schema))
    posted = posted.withColumn("file", F.explode(F.slice("pivots", 1, POSTED)))
    parts = settled(posted.groupBy("file").agg(F.ceil(F.count("id") / FILE_ROWS).cast("int").alias("parts")))
    posted = posted.join(F.broadcast(parts), "file").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    sent = (
        in_batches(probes.select("id", "v"), describe(False), schema)
        .withColumn("file", F.explode(F.slice("pivots", 1, PROBED)))
        .join(F.broadcast(parts), "file")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    found = (
        posted.groupBy("file", "part")
        .cogroup(sent.groupBy("file", "part"))
        .applyInArrow(lambda a, b: search_file(a, b, wanted, len(pivots)), "query long, id long, score double")
        .distinct()
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= wanted)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asked.select(F.col("id").alias("query_id"), "v")
        .join(probes.withColumnRenamed("id", "query"), "v")
        .join(found, "query")
        .where("id <> query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
