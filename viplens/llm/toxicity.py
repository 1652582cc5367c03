"""Toxicity by class-conditional Kneser-Ney models.

One model is learned from toxic and one from ordinary texts. Both count in how
many texts an expression occurs, take a discount off each count and give the
freed weight to expressions by their counts in both classes together. A rare
expression is therefore about as likely under either model, and only those
that one class clearly prefers tell the two apart. The log-likelihood ratios
are averaged over a text's words, so that long and short texts compare, and a
logistic curve fitted on texts that the models have not seen turns the averages
into a score.

Expressions are whole words. A word that few training texts have counts by its
beginning instead, which joins inflections and compounds.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viplens.llm.frames import in_batches, small_side
from viplens.llm.shingles import LETTER_CODES, word_hashes
from viplens.session import settled

# Bytes of a word that count, from the whole word to ever shorter beginnings.
HEADS = (None, 8, 5)

# Texts taken off each count: expressions in fewer texts of a class are rare.
DISCOUNT = 3

# Besides its log-likelihood ratio, a word counts by how far that exceeds each of
# these, so many ordinary words do not hide a few clearly toxic ones.
FLOORS = (1.0, 2.0)

# One of so many training texts is kept from the models, to fit the curve.
CURVE_SHARE = 4


def count_expressions(texts: DataFrame) -> DataFrame:
    """How many ordinary and toxic texts have each expression: head, word, ordinary, toxic.

    `texts` has the columns text and toxic (int). `head` is a place in `HEADS`.
    """
    names = ["head", "word", "ordinary", "toxic"]

    def counted(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for head, length in enumerate(HEADS):
                found = [np.unique(words) for words in word_hashes(batch.column(0), LETTER_CODES, length)]
                of = np.repeat(toxic, [len(words) for words in found])
                words, place = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_inverse=True)
                counts = [np.bincount(place[of == kind], minlength=len(words)) for kind in (0, 1)]
                columns = [np.full(len(words), head, np.int32), words.view(np.int64), *counts]
                yield pa.record_batch([pa.array(c) for c in columns], names=names)

    partial = in_batches(texts.select("text", "toxic"), counted, "head int, word long, ordinary long, toxic long")
    return partial.groupBy("head", "word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def log_ratios(counts: DataFrame, texts: DataFrame) -> list:
    """For each of `HEADS`, the expressions that are not rare and their log-likelihood ratios.

    The ratio is the log of how much likelier an expression is in toxic than in
    ordinary texts. `texts` has, for each head, the sums over all expressions.
    """
    counts, models = counts.toPandas(), []
    for head in range(len(HEADS)):
        own = counts[counts["head"] == head]
        words = own["word"].to_numpy(np.int64).view(np.uint64)
        order, total = np.argsort(words), texts.loc[head]
        shared = (own["ordinary"] + own["toxic"]) / (total["ordinary"] + total["toxic"])
        ordinary, toxic = (
            np.log((np.maximum(own[kind] - DISCOUNT, 0) + total[f"{kind}_freed"] * shared) / total[kind])
            for kind in ("ordinary", "toxic")
        )
        models.append((words[order], (toxic - ordinary).to_numpy(np.float32)[order]))
    return models


def learned(texts: DataFrame) -> list | None:
    """The models of `log_ratios` for labelled texts, or None if a class has no words."""
    counts = settled(count_expressions(texts))
    kinds = ("ordinary", "toxic")
    sums = counts.groupBy("head").agg(
        *(F.sum(kind).alias(kind) for kind in kinds),
        *(F.sum(F.least(kind, F.lit(DISCOUNT))).alias(f"{kind}_freed") for kind in kinds),
    )
    sums = sums.toPandas().set_index("head")
    if not len(sums) or not sums.to_numpy().all():
        return None
    return log_ratios(counts.where(F.greatest(*kinds) > DISCOUNT), sums)


def word_ratios(texts: pa.Array, models: list):
    """Yield the log-likelihood ratios of each text's words; 0 if all beginnings of a word are rare."""
    for heads in zip(*(word_hashes(texts, LETTER_CODES, length) for length in HEADS), strict=True):
        ratios, open_ = np.zeros(len(heads[0]), np.float32), np.arange(len(heads[0]))
        for words, (known, values) in zip(heads, models, strict=True):
            if len(known):
                place = np.minimum(np.searchsorted(known, words[open_]), len(known) - 1)
                found = known[place] == words[open_]
                ratios[open_[found]] = values[place[found]]
                open_ = open_[~found]
        yield ratios


def toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> DataFrame:
    """The toxicity of every text, from 0 to 1: key, score.

    `labels` has the keys of the training texts and 0 or 1 for each; rows with
    any other label are left out. Nothing but the text enters a score. Null and
    empty texts score like texts without a toxic word. If the training texts
    are all of one class, or none, every score is 0.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labels = labels.where(F.col(toxic).isin(0, 1)).select(
        F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")
    )
    labelled = docs.join(small_side(labels), "key")
    for_curve = F.pmod(F.xxhash64("key"), F.lit(CURVE_SHARE)) == 0
    models = learned(labelled.where(~for_curve))
    if not models:
        return docs.select(F.col("key").alias(key), F.lit(0.0).alias("score"))
    models = docs.sparkSession.sparkContext.broadcast(models)

    def evidence(batches):
        for batch in batches:
            found = [
                [float(x.sum() / max(len(ratios), 1)) for x in (ratios, *(np.maximum(ratios - f, 0) for f in FLOORS))]
                for ratios in word_ratios(batch.column(0), models.value)
            ]
            yield pa.record_batch([*batch.columns[1:], pa.array(found, pa.list_(pa.float64()))], names=names)

    kind, names = docs.schema["key"].dataType.simpleString(), ["key", "toxic", "evidence"]
    seen = settled(
        in_batches(
            labelled.where(for_curve).select("text", "key", "toxic"),
            evidence,
            f"key {kind}, toxic int, evidence array<double>",
        )
    )
    if seen.select("toxic").distinct().count() < 2:
        return docs.select(F.col("key").alias(key), F.lit(0.0).alias("score"))
    curve = LogisticRegression(labelCol="toxic", featuresCol="features").fit(
        seen.withColumn("features", array_to_vector("evidence"))
    )
    names = ["key", "evidence"]
    found = in_batches(docs.select("text", "key"), evidence, f"key {kind}, evidence array<double>")
    margin = F.lit(float(curve.intercept))
    for i, weight in enumerate(curve.coefficients.toArray()):
        margin = margin + F.col("evidence")[i] * float(weight)
    return found.select(F.col("key").alias(key), (1 / (1 + F.exp(-margin))).alias("score"))
