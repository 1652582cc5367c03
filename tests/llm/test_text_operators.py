"""Operators on document texts, compared with plain Python on small made-up rows."""

import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from viplens.llm import decontaminate, line_dedup, mixing, near_duplicates, secret_scan, shards, token_count
from viplens.llm.jobs import secrets_in_documents, shard_documents

# Invented texts with odd rows: null, empty, blank, repeated and very long ones.
BASE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
TEXTS = [
    None,
    "",
    " \t\n ",
    BASE,
    BASE.upper(),
    BASE + " sixteen",
    "ÉTÉ été\n" + BASE + "\n\n",
    "word",
    "two words",
    " ".join(f"w{i}" for i in range(3000)),
    " ".join(f"w{i}" for i in range(3001)),
    "x" * 50_000,
    "a\nb\r\n a \nÀ b",
]


@pytest.fixture(scope="module")
def docs(spark):
    # `shard`, `size` and `key` clash with names that the operators use.
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 0, 0, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, size int, key int")


def test_shards_are_even_and_keep_equal_texts_together(spark, docs):
    many = docs.crossJoin(spark.range(20).withColumnRenamed("id", "n")).withColumn("doc_id", F.col("doc_id") * 20 + F.col("n"))
    many = many.withColumn("text", F.when(F.col("n") > 3, F.concat("text", F.col("n").cast("string"))).otherwise(F.col("text")))
    rows = shards.with_slot(shards.with_shard(many, 4)).collect()
    assert len(rows) == 20 * len(TEXTS)
    for shard in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    homes = {}
    for r in rows:
        homes.setdefault(r["text"], set()).add(r["shard"])
    assert all(len(h) == 1 for h in homes.values())
    assert shards.with_shard(docs.limit(0), 4).count() == 0


def test_packing_prefers_the_tightest_bin():
    assert shards.best_fit([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    bins = shards.pack_evenly([100, 7, 7, 7, 7, 7, 7], 4)
    loads = Counter()
    for b, size in zip(bins, [100, 7, 7, 7, 7, 7, 7], strict=True):
        loads[b] += size
    assert sorted(loads.values()) == [14, 14, 14, 100]


def test_water_filling_reshares_what_capped_sources_lack():
    targets = mixing.water_fill([10, 100, 100], [1, 1, 1])
    assert targets == [30, 90, 90]
    assert mixing.water_fill([], []) == [] and mixing.water_fill([0, 5], [1, 1]) == [0, 5]


def test_mix_is_near_its_targets_and_repeatable(spark):
    rows = [(i, "w " * (i % 50), None if i % 5 == 0 else f"s{i % 5}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix(docs).collect()
    assert len(mix) == 2000 and max(r["repeats"] for r in mix) <= 3
    taken = Counter()
    for r in mix:
        taken[r["target"]] += r["size"] * r["repeats"]
    sources = Counter(r["target"] for r in mix)
    assert all(abs(taken[t] - t * round(n / 400)) <= 25 * n / 400 for t, n in sources.items())
    assert sorted(map(tuple, mix)) == sorted(map(tuple, mixing.mix(docs).collect()))
    assert mixing.mixed(docs).count() == sum(r["repeats"] for r in mix)
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("min_docs", [2, 3])
def test_repeated_lines_go_from_every_document(docs, min_docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    lines = {i: (t or "").split("\n") for i, t in enumerate(TEXTS)}
    seen = Counter(k for ls in lines.values() for k in {key(l) for l in ls})
    want = {i: "\n".join(l for l in ls if not key(l) or seen[key(l)] < min_docs) for i, ls in lines.items()}
    got = line_dedup.drop_repeated_lines(docs, min_docs, batches=5).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == want
    assert {r["doc_id"]: r["n_lines"] for r in got} == {i: len(ls) for i, ls in lines.items()}


def test_benchmark_windows_are_found_exactly(spark, docs):
    items = spark.createDataFrame(
        [(1, BASE), (2, "two, words!"), (3, None), (4, " ".join(BASE.split()[2:])), (5, "not there")],
        "item_id long, text string",
    )
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.benchmark_overlap(docs, items).collect()}
    assert len(found) == len(TEXTS)
    assert found[0] == found[1] == found[2] == (0, 0, [])
    assert found[3] == found[4] == (15, 15, ["1", "4"])
    assert found[5] == (16, 15, ["1", "4"]) and found[6] == (17, 15, ["1", "4"])
    assert found[8] == (2, 2, ["2"]) and found[9] == (3000, 0, [])
    assert decontaminate.benchmark_overlap(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_secrets_match_a_plain_search(spark):
    # Invented strings shaped like credentials.
    texts = [
        None,
        'é PassWord = "abcDEF123456" token: short',
        "token=api_key:abcdefghijklmn",
        "AKIA" + "A1" * 8 + " AKIA12 " + "0f" * 9 + "g",
        "xoxb-" + "1234567890ab",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secret_scan.find_secrets(docs).collect()}
    assert found[0] == [] and found[2] == []
    assert found[1] == [(2, "assign", 26)]
    assert found[3] == [(0, "access", 20), (28, "hex", 46)]
    assert found[4] == [(0, "slack", 17)]


def test_every_rule_query_covers_its_matches():
    queries = {r.kind: secret_scan.trigram_query(r) for r in secret_scan.RULES}
    assert queries["hex"] == {frozenset()}
    assert queries["access"] == {frozenset({"aki", "kia"})}
    assert frozenset({"api", "pi_", "i_k", "_ke", "key"}) in queries["assign"]
    assert frozenset({"api", "pik", "ike", "key"}) in queries["assign"]


def test_token_counts_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    odd = ["<s> </s> <0x0A>", "日本語 🎉  x²", " " * 40 + "a", "\x00\t\r\n", "don't_stop(me) 10,000.50"]
    more = docs.select("doc_id", "text").union(
        docs.sparkSession.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    )
    got = {r["doc_id"]: r["n_tokens"] for r in token_count.count_tokens(more, file).collect()}
    texts = dict(enumerate(TEXTS)) | {100 + i: t for i, t in enumerate(odd)}
    assert got == {i: len(library.encode(t or "")) for i, t in texts.items()}


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1000), (5, 80, 3)])
def test_similar_documents_form_groups(spark, docs, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
    near = [" ".join(f"v{i}" if i != 7 * n else "new" for i in range(60)) for n in range(12)]
    texts = TEXTS + near + near[:2]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [shingles(t, width) for t in texts]
    group, links = list(range(len(texts))), Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links.update((i, j))
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicates.jaccard_groups(table, width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in got} == {
        i: (len(s), group[i], links[i]) for i, s in enumerate(sets)
    }
    assert near_duplicates.jaccard_groups(table.limit(0)).count() == 0


def test_jobs_return_checksums(spark, sf0001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = shard_documents(spark, sf0001).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(t.encode()) + 16 for i, t in docs.items()}
    for r in secrets_in_documents(spark, sf0001).collect():
        spans = [s for s in r["spans"].split(",") if re.match("assign|access|hex", s)]
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_repeated_rows_and_null_keys(spark):
    other = " ".join(f"v{i}" for i in range(99))
    rows = [(1, BASE), (1, BASE), (2, other), (2, other), (3, other + " end"), (None, BASE), (None, "alone\n" + other)]
    docs = spark.createDataFrame([(*r, "s", 0) for r in rows], "doc_id long, text string, source string, row int")

    cleaned = line_dedup.drop_repeated_lines(docs, min_docs=3).collect()
    kept = Counter((r["doc_id"], r["n_dropped"], r["kept"]) for r in cleaned)
    assert kept[1, 1, ""] == 2 and kept[2, 1, ""] == 2 and kept[3, 0, other + " end"] == 1
    assert kept[None, 0, BASE] == 1 and len(cleaned) == len(rows)

    items = spark.createDataFrame([(7, BASE)], "item_id long, text string")
    found = decontaminate.benchmark_overlap(docs, items).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], *r["items"]) for r in found) == Counter(
        [(1, 15, 15, "7"), (2, 99, 0), (3, 100, 0), (None, 15, 15, "7"), (None, 100, 0)]
    )

    groups = near_duplicates.jaccard_groups(docs).collect()
    assert Counter((r["doc_id"], r["component_id"], r["n_links"]) for r in groups) == Counter(
        [(1, 1, 2), (1, 1, 2), (2, 2, 2), (2, 2, 2), (3, 2, 2), (None, 1, 2), (None, None, 0)]
    )

    taken = mixing.mixed(docs)
    assert taken.columns == docs.columns
    assert Counter(map(tuple, taken.collect())) == Counter(map(tuple, docs.collect()))
