"""The ready-made jobs equal plain Python versions of what they promise, over whole small tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from viplens.llm import jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SECRETS = {
    "assign": r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
LEAST = {"assign": 12, "access": 18, "hex": 16}


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def rows(tables, name="documents"):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def found(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def test_benchmark_windows_are_found_as_by_brute_force(spark, tables):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item in rows(tables, "benchmark"):
        own = words(item["text"])
        for i in range(max(len(own) - 12, 1) if own else 0):
            windows[tuple(own[i : i + 13])].add(item["item_id"])
    want = Counter()
    for doc in rows(tables):
        own, hit, items = words(doc["text"]), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(own) - width + 1):
                if ids := windows.get(tuple(own[i : i + width])):
                    hit.update(range(i, i + width))
                    items |= ids
        ids = sorted(str(i) for i in items if i is not None)
        bad = len(hit) > 0 and 20 * len(hit) >= len(own)
        want[doc["doc_id"], len(own), len(hit), len(ids), digest(ids), bad] += 1
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert found(jobs.benchmark_contamination(spark, tables), *columns) == want


def test_secrets_are_found_as_by_brute_force(spark, tables):
    want = Counter()
    for doc in rows(tables):
        spans = []
        for place, (kind, rule) in enumerate(SECRETS.items()):
            flags = re.A | re.I if kind == "assign" else re.A
            for m in re.finditer(rule, doc["text"] or "", flags):
                if len(m[1]) >= LEAST[kind]:
                    spans.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
        counts = Counter(place for _, place, _ in spans)
        want[doc["doc_id"], counts[0], counts[1], counts[2], digest(s for _, _, s in sorted(spans))] += 1
    columns = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"]
    assert found(jobs.secrets_in_documents(spark, tables), *columns) == want


def test_sources_come_near_capped_shares(spark, tables):
    size = {d["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for d in rows(tables)}
    source = {d["doc_id"]: d["source"] for d in rows(tables)}
    sizes = Counter()
    for doc, words in size.items():
        sizes[source[doc]] += words
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, open_ = {s: 1 + i % 3 for i, s in enumerate(names)}, {}, set(names)
    while open_:  # sources above their limit leave; the others share what is left
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in above} if above else share
        open_ = open_ - above if above else set()
    mixed = jobs.source_mix(spark, tables).select("doc_id", "size", "source_size", "target", "taken").collect()
    assert {r["doc_id"]: r["size"] for r in mixed} == size and len(mixed) == len(size)
    taken, largest = Counter(), Counter()
    for r in mixed:
        of = source[r["doc_id"]]
        assert r["source_size"] == sizes[of] and r["target"] == pytest.approx(target[of])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[of] += r["taken"]
        largest[of] = max(largest[of], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] + 1 for s in names)


def test_shards_hold_whole_groups_and_near_equal_bytes(spark, tables):
    texts = {d["doc_id"]: (d["text"] or "").encode() for d in rows(tables)}
    dealt = jobs.shard_documents(spark, tables).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in dealt} == {
        doc: (len(text) + 16, zlib.crc32(text)) for doc, text in texts.items()
    }
    places, of_text, groups, total = defaultdict(list), defaultdict(set), Counter(), Counter()
    for r in dealt:
        places[r["shard"]].append(r["slot"])
        of_text[texts[r["doc_id"]]].add(r["shard"])
        groups[texts[r["doc_id"]]] += r["size"]
        total[r["shard"]] += r["size"]
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert all(len(shards) == 1 for shards in of_text.values())
    assert set(places) <= set(range(40))
    assert max(total.values()) <= sum(total.values()) / 40 + max(groups.values())


def test_pipeline_keeps_clean_texts_once_and_deals_them_to_shards(spark, sf0001):
    docs = {d["doc_id"]: d for d in rows(sf0001)}
    kept = corpus_pipeline.run(spark, sf0001).collect()
    assert kept and all(docs[r["doc_id"]]["text"] == r["text"] and 0 <= r["shard"] < 40 for r in kept)
    ids = {r["doc_id"] for r in kept}
    bad = {r["doc_id"] for r in jobs.benchmark_contamination(spark, sf0001).where("contaminated").collect()}
    assert not ids & bad
    texts = Counter(docs[i]["text"] for i in ids if (docs[i]["text"] or "").strip())
    assert max(texts.values()) == 1  # repeats of the mix have one id
