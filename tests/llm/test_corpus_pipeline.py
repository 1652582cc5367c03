"""Stages of the corpus pipeline on rows whose ids are null, repeated or shared by different texts."""

from collections import Counter

import corpus_pipeline

# Made-up texts, and one with odd signs that stands for junk.
CLEAN = [" ".join(f"{w}{'abcdefgh'[i]}" for w in "river stone green walk table light seven".split()) for i in range(8)]
PASSAGE = " ".join(f"p{i}" for i in range(20))
JUNK = "%$# @~^ {}<> " * 40
SCHEMA = "doc_id long, text string, lang string, source string"


def left(spark, stage, rows, tables_dir=""):
    docs = spark.createDataFrame([(*r, "en", "s") for r in rows], SCHEMA)
    kept = stage(spark, docs, str(tables_dir))
    assert kept.columns == docs.columns
    return Counter((r["doc_id"], r["text"]) for r in kept.collect())


def test_quality_drops_rows_and_not_ids(spark, tmp_path):
    spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    good = [*enumerate(CLEAN), (50, CLEAN[0]), (None, CLEAN[1])]
    assert left(spark, corpus_pipeline.keep_quality, [*good, (50, JUNK), (None, JUNK)], tmp_path) == Counter(good)


def test_one_of_all_copies_stays(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (2, PASSAGE), (None, PASSAGE), (1, CLEAN[0]), (None, CLEAN[1]), (None, CLEAN[1])]
    expected = Counter([(1, PASSAGE), (1, CLEAN[0]), (None, CLEAN[1])])
    assert left(spark, corpus_pipeline.drop_near_duplicates, rows) == expected
    assert left(spark, corpus_pipeline.drop_near_duplicates, rows[1:3]) == Counter([(1, PASSAGE)])


def test_contaminated_rows_go_without_their_namesakes(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = [(1, PASSAGE), (1, CLEAN[0]), (None, PASSAGE), (None, CLEAN[1])]
    assert left(spark, corpus_pipeline.drop_contaminated, rows, tmp_path) == Counter([(1, CLEAN[0]), (None, CLEAN[1])])
