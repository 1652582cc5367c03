"""Fill-in-the-middle texts: exact round trips, and the compressed boundary set on its own."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from viplens.llm import middle_fill


@pytest.mark.parametrize(
    "offsets",
    [
        [],
        [0],
        range(70_000),  # runs
        range(0, 200_000, 2),  # bitmaps
        sorted(random.Random(1).sample(range(10**6), 3000)),  # arrays
        [0, 65_535, 65_536, 131_071, 10**9],
    ],
)
def test_the_nth_member_is_found(offsets):
    places = middle_fill.BoundarySet(np.array(offsets, np.int64))
    assert [places.select(n) for n in range(len(places))] == list(offsets)


def test_group_forms_follow_their_size():
    forms = [middle_fill.smallest_group(np.arange(0, 60_000, step)[:n]) for step, n in [(1, 60_000), (2, 30_000), (7, 50)]]
    assert [type(f) for f in forms] == [middle_fill.RunGroup, middle_fill.BitmapGroup, middle_fill.ArrayGroup]


def test_texts_are_cut_at_lines_and_restored(spark):
    draw = random.Random(5)
    texts = ["\n".join(draw.choice(["grün", "", "日本 ok", "a b"]) for _ in range(draw.randrange(9))) for _ in range(300)]
    # The last texts are odd: null, without lines, only line ends, with a mark, very long.
    texts += [None, "", "one", "\n", "\n\n\n", "a\n<S>\nb", "line\n" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("form", F.lit(1))
    filled = middle_fill.fill_in_middle(docs)
    rows = {r["doc_id"]: r for r in filled.withColumn("text", middle_fill.restored(F.col("output"), F.col("form"))).collect()}
    assert [rows[i]["text"] for i in range(len(texts))] == [t or "" for t in texts]
    plain = {i for i, r in rows.items() if r["form"] == "plain"}
    assert plain == {i for i, t in enumerate(texts) if not t or "<S>" in t}
    for i in set(rows) - plain:
        r, text = rows[i], texts[i]
        a, b = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
        assert all(at in (0, len(text)) or text[at - 1] == "\n" for at in (a, b))
        assert r["n"] == text.count("\n") + (not text.endswith("\n"))
        pieces = {"psm": f"<P>{text[:a]}<S>{text[b:]}<M>", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>"}
        assert r["output"] == pieces[r["form"]] + text[a:b]
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


def test_rates_and_odd_rows(spark):
    docs = spark.createDataFrame([(i % 500, "a\nb\nc") for i in range(1000)] + [(None, "a\nb")] * 2, "doc_id long, text string")
    forms = middle_fill.fill_in_middle(docs, rate=50, spm=0).groupBy("form").count().collect()
    count = {r["form"]: r["count"] for r in forms}
    assert count.keys() == {"plain", "psm"} and sum(count.values()) == 1002 and 400 < count["psm"] < 600
    assert middle_fill.fill_in_middle(docs.limit(0)).count() == 0
