"""Runnable jobs over a folder of training-data tables.

Every function takes ``(spark, folder)`` and returns a DataFrame. They apply an
operator with its default parameters to the whole of ``documents.parquet``,
``embeddings.parquet`` or what else it is made for.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import language_model, licenses, mixing, neighbours, ngram_join, repeated_lines, secrets, toxicity
from marquee.llm.byte_bpe import Codec, round_trip_digests
from marquee.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def fold(parts: int) -> Column:
    """A part from 0 to ``parts`` - 1 for each doc_id, by its checksum; null counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out for measuring."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(table_path(folder, "labels"))
    sample = toxicity.training_sample(docs, labels, fold(3) != 1)
    model = toxicity.fit(sample["text"].tolist(), sample["toxic"].tolist())
    return toxicity.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under the language model and under word counts alone."""
    scores = language_model.score_texts(_documents(spark, folder).select("doc_id", "text"), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), *scores.columns[1:])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being drawn for a more even mixture, and whether it is."""
    docs = _documents(spark, folder).select("doc_id", "source", "lang", "text")
    return mixing.mix(docs).drop("text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for each whose vec_id is divisible by 50."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return neighbours.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def byte_pair_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded.

    ``tokenizers`` is the folder of the rank file, by default that in the
    environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return round_trip_digests(_documents(spark, folder), Codec(spark, path))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of those found by form, and all spans."""
    found = secrets.find_secrets(_documents(spark, folder).select("doc_id", "text")).select("doc_id", "secret_spans")
    by_form = F.filter("secret_spans", lambda s: s["kind"] < secrets.KINDS.index("entropy"))
    kinds = F.col("secret_spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(secrets.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts[:3],
        F.sha2(secrets.spans_text(by_form), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secret_spans")).alias("spans"),
        counts[3],
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate texts that each document belongs to."""
    return ngram_join.near_duplicate_groups(_documents(spark, folder))


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence, and licence notices among their lines."""
    return licenses.scan_licenses(_documents(spark, folder), licenses.known_licenses(spark))


def texts_without_repeated_lines(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Every document's line counts and a digest of its text without lines that ten documents share."""
    docs = _documents(spark, folder)
    runs = repeated_lines.LineRuns(spark)
    for batch in repeated_lines.file_batches(docs, batches):
        runs.add(batch)
    left = repeated_lines.drop_lines(docs, runs.repeated())
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
