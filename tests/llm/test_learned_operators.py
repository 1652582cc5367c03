"""Operators that learn from labelled texts or search approximately: accuracy on rows not learned from."""

import math
import random

import numpy as np
import pyarrow as pa

from viplens.llm import neighbours, quality, toxicity


def invented(n, seed):
    """Made-up labelled texts: a third of them hold words that only toxic texts use."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        words = [draw.choice("river stone green walk table light seven paper cloud".split()) for _ in range(60)]
        if i % 3 == 0:
            words[draw.randrange(60)] = draw.choice(["grumblesnot", "grumblefoot"])
            words[draw.randrange(60)] = "vilewart"
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_toxic_texts_score_high(spark):
    rows = [*invented(600, 1), (600, None, 0), (601, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", "toxic")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity(docs.drop("toxic"), labels).collect()}
    held_out = [(scores[i] >= 0.7) == bool(t) for i, _, t in rows if i % 2]
    assert len(scores) == 602 and sum(held_out) / len(held_out) > 0.98
    none = toxicity.toxicity(docs, labels.limit(0)).collect()
    assert {r["score"] for r in none} == {0.0}


def test_toxic_words_may_begin_like_ordinary_ones(spark):
    # Made-up texts: the toxic word and many ordinary ones begin alike.
    rows = [(i, t.replace("vilewart", "stonefool").replace("grumble", "green"), k) for i, t, k in invented(600, 4)]
    rows = [(i, f"{t} stonewall stonework greenhouse", k) for i, t, k in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity(docs.drop("toxic"), docs.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    found = {r["doc_id"]: r["score"] >= 0.7 for r in scores.collect()}
    assert sum(found[i] == bool(k) for i, _, k in rows if i % 2) > 0.98 * 300


def test_kneser_ney_gives_distributions():
    counts = np.random.default_rng(0).poisson(0.3, [quality.SYMBOLS] * 3)
    assert np.allclose(quality.kneser_ney(counts).sum(-1), 1)
    assert np.allclose(quality.kneser_ney(np.zeros([quality.SYMBOLS] * 2, int)).sum(-1), 1)


def test_junk_is_rejected_and_clean_text_kept(spark):
    clean = [(i, t, "en") for i, t, _ in invented(300, 2)]
    junk = [(1000 + i, t.replace(" ", "%$# "), "en") for i, t, _ in clean[:20]]
    odd = [(2000, None, "en"), (2001, "", None), (2002, clean[0][1], None), (2003, clean[1][1], "xx")]
    docs = spark.createDataFrame(clean + junk + odd, "doc_id long, text string, lang string")
    judged = quality.judge_quality(docs, docs.where("doc_id < 150").select("doc_id")).collect()
    keep = {r["doc_id"]: r["keep"] for r in judged}
    assert len(keep) == 324
    assert not any(keep[i] for i, _, _ in junk)
    assert all(keep[i] for i, _, _ in odd)
    assert sum(keep[i] for i, _, _ in clean) >= 0.98 * len(clean)
    assert quality.judge_quality(docs, docs.limit(0).select("doc_id")).where("keep").count() == 324


def test_wrong_word_sequences_are_rejected(spark):
    # Made-up language: each word has three that may follow it.
    draw, words = random.Random(8), [f"{a}{b}" for a in "karo meli sunt".split() for b in "ba ce di fo gu".split()]
    follow = {w: draw.sample(words, 3) for w in words}

    def clean():
        text = [draw.choice(words)]
        while len(text) < 120:
            text.append(draw.choice(follow[text[-1]]))
        return text

    rows = [(i, clean()) for i in range(300)]
    rows += [(1000 + i, draw.sample(t, len(t))) for i, t in rows[200:240]] + [(7, rows[7][1])]
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in rows], "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 200").select("doc_id")
    whole = quality.judge_quality(docs, trusted).orderBy("doc_id").collect()
    assert sum(r["keep"] for r in whole if r["doc_id"] < 1000) >= 297
    assert not any(r["keep"] for r in whole if r["doc_id"] >= 1000)
    parts = quality.judge_quality(docs, trusted, shard_entries=20).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["keep"]) for r in parts] == [(r["doc_id"], r["keep"]) for r in whole]
    assert all(math.isclose(a["perplexity"], b["perplexity"]) for a, b in zip(parts, whole, strict=True))


def test_texts_are_read_once_however_large_the_word_model(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = spark.createDataFrame([(i, t) for i, t, _ in invented(50, 5)], "key long, text string")
    docs = texts.mapInArrow(counted, texts.schema)
    costs = {n: sorted(map(tuple, quality.text_bits(docs, texts, n).collect())) for n in (1000, 5)}
    assert read.value == 100
    assert np.allclose(costs[1000], costs[5])


def test_neighbours_reach_recall_and_break_ties_by_key(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(2000, 16)).astype(np.float32)
    vectors[::3] = vectors[0]  # a third of the rows are copies
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15, [math.inf] * 16]
    rows += [(5000 + 20 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 2000, 20))
    hits, exact = 0, vectors.astype(float)
    for q, got in found.items():
        score = (exact * exact[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(2000), -score)) if i != q][:20]
        hits += len(set(best) & set(got))
    assert hits / (20 * len(found)) >= 0.9
    assert found[60] == [i for i in range(0, 63, 3) if i != 60]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_a_large_file_is_cut_by_footrule():
    draw = np.random.default_rng(6)
    vectors, pivots = draw.normal(size=(5000, 8)), draw.normal(size=(60, 8))
    order = np.argsort(-(vectors @ pivots.T), 1).astype(np.int32)
    table = pa.table({"id": np.arange(5000), "v": list(vectors), "pivots": list(order)})
    found = neighbours.search_file(table, table.slice(0, 50), 21, 60).to_pandas()
    hits = 0
    for query, rows in found.groupby("query"):
        assert len(rows) == 21
        hits += len(set(np.argsort(-(vectors @ vectors[query]))[:21]) & set(rows["id"]))
    assert len(vectors) > 2 * 5000 * neighbours.RERANKED and hits / (21 * 50) > 0.95
