"""The toxicity classifier: its bounded sample, and how well it does on documents that it has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.llm import jobs, toxicity


def test_the_sample_takes_whole_texts_within_both_bounds(spark):
    # Made-up rows: a long text, a missing one, an unlabelled one, one without an id and one with two labels.
    docs = spark.createDataFrame(
        [(1, "x" * 11), (2, None), (3, "no label"), (None, "no id"), (4, "both"), (5, "y" * 10)], "doc_id long, text string"
    )
    labels = spark.createDataFrame(
        [(1, 1), (2, 0), (3, None), (None, 1), (4, 0), (4, 1), (5, 0)], "doc_id long, toxic int"
    )
    sample = toxicity.training_sample(docs, labels, longest=10)
    assert list(zip(sample["text"], sample["toxic"])) == [(None, 0), ("both", 1), ("y" * 10, 0)]
    assert len(toxicity.training_sample(docs, labels, most=2)) == 2


def test_unseen_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored = jobs.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").select("score", "predicted", "toxic").toPandas()
    assert ((scored["score"] >= toxicity.TOXIC_SCORE) == (scored["predicted"] == 1)).all()
    # Chance that a toxic document scores above another one.
    toxic = scored["toxic"] == 1
    above = scored["score"].rank()[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2
    assert above / (toxic.sum() * (~toxic).sum()) > 0.95
    assert ((scored["predicted"] == 1) & ~toxic).sum() < 0.02 * (~toxic).sum()
