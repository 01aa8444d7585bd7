"""Ids too large for a double keep their value, also next to rows without an id."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.llm import chat, language_model, ngram_join

BIG = 2**53
IDS = [BIG, BIG + 1, None, -(2**63), 2**63 - 1]


def _ids(df, column):
    return sorted((r[0] for r in df.select(column).collect()), key=str)


def test_large_ids_beside_nulls(spark):
    docs = spark.createDataFrame([(i, f"text number {n}") for n, i in enumerate(IDS)], "doc_id long, text string").coalesce(1)
    want = sorted(IDS, key=str)
    assert _ids(ngram_join.near_duplicate_groups(docs), "doc_id") == want
    assert _ids(language_model.score_texts(docs, F.lit(True)), "doc_id") == want
    turns = docs.select(F.col("doc_id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), "text")
    found = chat.summarise_formatted(chat.format_conversations(turns))
    assert _ids(found, "conv_id") == want and found.schema["conv_id"].dataType.simpleString() == "bigint"
