"""Ready-made jobs over a folder of tables, one function `(spark, tables_dir)` for each.

They read `documents` (doc_id, text, lang, source), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label), and
return compact rows: sizes, places and checksums instead of texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viplens.llm import decontaminate, line_dedup, middle_fill, mixing, near_duplicates, neighbours, quality
from viplens.llm import secret_scan, shards, token_count, toxicity, vector_codes, vector_duplicates
from viplens.llm.frames import small_side
from viplens.session import settled
from viplens.sources.tables import read_table

SHARDS = 40
TOKEN_LIMIT = 4096
TOXIC_SCORE = 0.7


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to 40 shards of near equal bytes, equal texts together."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.col("text")
    rows = shards.with_shard(docs, SHARDS).select(
        "doc_id",
        shards.stored_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return shards.with_slot(rows).withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in 13-word windows of benchmark items."""
    found = decontaminate.benchmark_overlap(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them hold, as checksums."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of passwords, keys and tokens in each document."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    basic = ["assign", "access", "hex"]
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic),
        F.sha2(listed(of(*basic)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096.

    The model file defaults to `piece_bpe_32k.model` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_count.count_tokens(read_table(spark, tables_dir, "documents"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes of each document, repeats counted."""
    mix = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones.

    The rest, `held_out`, is left for measuring how good the scores are.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity.toxicity(read_table(spark, tables_dir, "documents"), labels)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the trusted ones, and whether it is kept."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    return quality.judge_quality(read_table(spark, tables_dir, "documents"), trusted)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.jaccard_groups(read_table(spark, tables_dir, "documents"))


def vector_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors as eight-part codes, with their error, that of their label, and a checksum of the codebooks."""
    codes, books = vector_codes.encode(read_table(spark, tables_dir, "embeddings"))
    numbers = "" if books is None else ",".join(map(str, books.reshape(-1)))
    codes = settled(codes)
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    hexadecimal = F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0"))
    return codes.join(small_side(settled(by_label)), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.array_join(hexadecimal, "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"),
    )


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their middle moved to the end, as checksums, also of the texts restored from them."""
    filled = middle_fill.fill_in_middle(read_table(spark, tables_dir, "documents"))
    text = middle_fill.restored(F.col("output"), F.col("form"))
    return filled.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more; the first of each is kept."""
    found = vector_duplicates.near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
