"""Corpus pipeline: from raw documents to shards of training data.

Each stage is a function of (spark, docs, tables_dir). It receives what its
predecessor kept, and all but the last return the columns of `documents`.
`run` applies them in order, storing the result of each.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viplens.llm import decontaminate, mixing, near_duplicates, quality, shards
from viplens.llm.frames import free_name, small_side
from viplens.session import checkpoint_root, settled
from viplens.sources.tables import read_table

SHARDS = 40


def with_row_key(docs: DataFrame) -> tuple:
    """Add a hash of the whole row, and return its column's name as well.

    A doc_id may be null or shared by several texts. The hash is never null,
    and only rows that are equal in every column share one.
    """
    key = free_name("row_key", docs)
    return docs.withColumn(key, F.xxhash64(*docs.columns)), key


def without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The documents whose key is not in `dropped`; a short list is broadcast."""
    kept = docs.join(small_side(settled(dropped.select(key))), key, "left_anti")
    return kept.select([c for c in docs.columns if c != key])


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that do not read like the trusted ones of their language.

    Null and empty texts, and all documents if no label is good, are kept;
    repeated rows go or stay together.
    """
    docs, key = with_row_key(docs)
    labels = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    trusted = settled(docs.join(small_side(labels), "doc_id", "left_semi").select(key))
    return without(docs, key, quality.judge_quality(docs, trusted, key=key).where("not keep"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Near copies share at least 80 % of their five-word shingles. A document
    without an id is kept only if its whole group has none. Documents without
    words are kept.
    """
    docs, key = with_row_key(docs)
    groups = near_duplicates.jaccard_groups(docs, width=5, percent=80, key=key).where("n_links > 0")
    groups = settled(groups.groupBy(key, "component_id").agg(F.count(F.lit(1)).alias("copies")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    first = (
        docs.select("doc_id", key)
        .join(small_side(groups), key)
        .groupBy("component_id")
        .agg(F.min_by(key, order).alias(key))
    )
    first = settled(first.select(key))
    others = groups.join(small_side(first), key, "left_anti")
    repeated = settled(groups.where("copies > 1").join(small_side(first), key, "left_semi").select(key))
    if repeated.isEmpty():
        return without(docs, key, others)
    once = docs.join(small_side(repeated), key, "left_semi").dropDuplicates([key])
    return without(docs, key, others.select(key).union(repeated)).unionByName(once.drop(key))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more.

    Documents without words are kept; repeated rows go or stay together.
    """
    docs, key = with_row_key(docs)
    found = decontaminate.benchmark_overlap(docs, read_table(spark, tables_dir, "benchmark"), key=key)
    return without(docs, key, found.where(decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words"))))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that every source has its share of the words."""
    return mixing.mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of each document; shards are near equal in bytes."""
    return shards.with_shard(docs, SHARDS)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each is written as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
