"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _row string"


def _docs(spark, texts, path=None):
    rows = [(i if i % 7 else None, t, "x", None if i % 3 else "a", len(t or ""), "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    if path is None:
        return docs
    docs.repartition(4).write.parquet(path)
    return spark.read.parquet(path)


def test_toxic_documents_go_and_others_stay(spark, scratch):
    # Made-up sentences; insults are labelled as toxic.
    texts = [f"you vile idiot number {i}" if i % 2 else f"we bake bread on day {i}" for i in range(1, 801)] + [None, ""]
    docs = _docs(spark, texts)
    labels = docs.where("doc_id IS NOT NULL").select("doc_id", F.lit(1).alias("quality"), F.col("text").like("%idiot%").cast("int").alias("toxic"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    kept = pipeline.drop_toxic(spark, docs, scratch)
    assert kept.columns == pipeline.COLUMNS
    assert sorted(r.text or "" for r in kept.collect()) == sorted(t or "" for t in texts if "idiot" not in (t or ""))


def test_one_document_of_each_group_stays_however_files_are_split(spark, scratch):
    words = [f"w{i}" for i in range(300)]
    groups = [[" ".join([*words[g * 20 :], f"copy{c}"]) for c in range(5)] for g in range(0, 8, 4)]
    texts = [t for group in groups for t in group] + [None, "", "alone", "alone"]
    docs = _docs(spark, texts, f"{scratch}/docs")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        kept = pipeline.drop_near_duplicates(spark, docs, scratch)
        # From here on files are read in much smaller parts.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        left = [r.text for r in kept.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [sum(t in group for t in left) for group in groups] == [1, 1]
    assert sorted(t or "" for t in left if t not in groups[0] + groups[1]) == ["", "", "alone"]


def test_secrets_go_and_lengths_follow(spark):
    got = pipeline.blank_secrets(spark, _docs(spark, ["a password: hunter22 b", None, "plain"]), "").collect()
    assert {(r.text, r.n_chars) for r in got} == {("a [removed] b", 13), (None, None), ("plain", 5)}


def test_the_mixture_is_drawn_from_whole_documents(spark):
    docs = _docs(spark, [f"text {i} " * 5 for i in range(600)])
    kept = pipeline.draw_mixture(spark, docs, "")
    assert kept.columns == pipeline.COLUMNS and 300 < kept.count() < 540
    assert kept.select("text").exceptAll(docs.select("text")).count() == 0


def test_tokens_restore_the_texts(spark):
    got = pipeline.encode(spark, _docs(spark, ["some text", None, "é\n\n"]), "").collect()
    assert len(got) == 3 and all(r.restored and r.n_tokens == len(r.ids) for r in got)


@pytest.mark.parametrize("stage", [f for name, f in pipeline.STAGES])
def test_stages_take_empty_tables(spark, scratch, stage):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert stage(spark, _docs(spark, ["a"]).limit(0), scratch).count() == 0
