"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Each stage takes what the one before kept. Its result is written as Parquet
and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import mixing, ngram_join, secrets, toxicity
from marquee.llm.byte_bpe import Codec
from marquee.llm.jobs import RANKS_FILE
from marquee.sources.storage import scratch_path, stored
from marquee.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Documents that share this part of their shingles of so many words are near-duplicates.
DUPLICATE_SIMILARITY = 0.8
DUPLICATE_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's labels, does not find toxic."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    sample = toxicity.training_sample(docs, labels)
    model = toxicity.fit(sample["text"].tolist(), sample["toxic"].tolist())
    scored = toxicity.score_texts(docs.select(*COLUMNS), model, score="_score")
    return scored.where(F.col("_score") < toxicity.TOXIC_SCORE).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates. Documents without words all stay."""
    # Ids may be null or repeated, so rows are numbered. The numbers are written, as they depend on how a read is split.
    rows = stored(docs.select(*COLUMNS).withColumn("_row", F.monotonically_increasing_id()), scratch_path(spark, "numbered"))
    groups = ngram_join.near_duplicate_groups(
        rows.select(F.col("_row").alias("doc_id"), "text"), DUPLICATE_SIMILARITY, DUPLICATE_WORDS
    )
    dropped = groups.where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(*COLUMNS)


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets taken out of their texts."""
    clean = secrets.remove_secrets(docs.select(*COLUMNS))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def draw_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents drawn for a more even mixture of sources, languages and topics."""
    return mixing.mix(docs.select(*COLUMNS)).where("chosen").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    codec = Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = docs.select("doc_id", "lang", "source", "text", codec.round_trip("text").alias("made"))
    return encoded.select("doc_id", "lang", "source", "text", "made.*").select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("mixture", draw_mixture),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
