"""Lines that many documents share, and texts without them.

How many documents hold a line is kept in sorted runs: tables of (key, n_docs)
in order of the key. Documents come in batches. A batch counts its own keys,
leaves out those that the runs already know to be repeated often enough, by a
merge anti-join, and adds the rest as a run of its own. As soon as a level
holds ``fanout`` runs they are merged into one run of the next level, so few
runs stand at any time and each key is rewritten only once per level.

Everything is built-in functions. A line is counted once per document before
anything is shuffled, so a line found in a third of all documents is one row
per task. Only 16-byte keys are shuffled for counting, and texts move once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.skew import split_join
from marquee.sources.storage import scratch_path, stored

MIN_DOCS = 10
MIN_CHARS = 1
FANOUT = 2

_BLANKS = " \t\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(text: Column) -> Column:
    """What tells the lines of ``text`` apart, in order: stripped of blanks, A-Z as a-z; null is one empty line."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.transform(F.split(lowered, "\n", -1), lambda line: F.btrim(line, F.lit(_BLANKS)))


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


class LineRuns:
    """Document counts of line keys in levelled sorted runs, under a new folder of the checkpoint folder.

    A key found in ``min_docs`` documents is settled and no longer counted.
    Lines whose key is shorter than ``min_chars`` code points never count.
    """

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, fanout: int = FANOUT):
        if min_docs < 1 or min_chars < 0 or fanout < 2:
            raise ValueError("min_docs must be at least 1, min_chars at least 0 and fanout at least 2")
        self.min_docs, self.min_chars, self.fanout = min_docs, min_chars, fanout
        self.levels: list[list[DataFrame]] = []
        self._folder = scratch_path(spark, "line_runs")
        self._written = 0
        self._none = spark.createDataFrame([], "key binary, n_docs long")

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Count the lines of one more batch of documents."""
        keys = F.filter(F.array_distinct(line_keys(F.col(text))), lambda key: F.length(key) >= self.min_chars)
        counts = docs.select(keys.alias("_keys")).select(F.explode("_keys").alias("key")).groupBy(_digest(F.col("key")).alias("key"))
        fresh = counts.agg(F.count(F.lit(1)).alias("n_docs"))
        if self.levels:
            fresh = fresh.join(self._rows().where(F.col("n_docs") >= self.min_docs), "key", "left_anti")
        self._store(fresh, 0)

    def repeated(self) -> DataFrame:
        """(key): digests of the lines that at least ``min_docs`` documents hold."""
        total = self._rows().groupBy("key").agg(F.sum("n_docs").alias("n_docs"))
        return stored(total.where(F.col("n_docs") >= self.min_docs).select("key"), f"{self._folder}/repeated{self._written}")

    def _rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [run for level in self.levels for run in level], self._none)

    def _store(self, counts: DataFrame, level: int) -> None:
        """Write ``counts`` as a sorted run, then merge the runs of a level that is full."""
        if len(self.levels) == level:
            self.levels.append([])
        self._written += 1
        self.levels[level].append(stored(counts.sortWithinPartitions("key"), f"{self._folder}/run{self._written}"))
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.unionByName, self.levels[level]).groupBy("key").agg(F.sum("n_docs").alias("n_docs"))
            self.levels[level] = []
            self._store(merged, level + 1)


def drop_lines(docs: DataFrame, repeated: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Every document without the lines whose key is in ``repeated``, a column ``key`` of digests.

    Returns the columns ``keep``, which may hold nulls and repeats, then
    ``kept_text`` (the other lines, joined by line breaks; null counts as
    empty), ``n_lines`` (before dropping) and ``n_dropped``. Further columns
    are left out. ``docs`` must give the same rows in the same order when read
    again, as files do.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct(*keep, whole.alias("_text")).alias("_doc"),
        line_keys(F.col(text)).alias("_keys"),
    )
    # The document itself travels with its first line only.
    lines = rows.select("_row", "_doc", F.posexplode("_keys").alias("_at", "_line")).select(
        "_row", F.when(F.col("_at") == 0, F.col("_doc")).alias("_doc"), "_at", _digest(F.col("_line")).alias("key")
    )
    found = split_join(lines, repeated.select("key", F.lit(True).alias("_found")), "key", "left")
    gone = F.collect_list(F.when(F.col("_found"), F.col("_at"))).alias("_gone")
    documents = (
        found.where(F.col("_found") | (F.col("_at") == 0))
        .groupBy("_row")
        .agg(F.first("_doc", ignorenulls=True).alias("_doc"), gone)
        .select("_doc", "_gone", F.split("_doc._text", "\n", -1).alias("_lines"))
    )
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    left = F.array_join(F.transform(places, lambda at: F.col("_lines")[at]), "\n")
    return documents.select(
        *[F.col("_doc")[name].alias(name) for name in keep],
        F.when(F.size("_gone") == 0, F.col("_doc._text")).otherwise(left).alias("kept_text"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size("_gone").cast("long").alias("n_dropped"),
    )


def file_batches(docs: DataFrame, batches: int) -> list[DataFrame]:
    """``docs``, a table read from Parquet files, as at most so many tables of whole files."""
    files = sorted(unquote(file) for file in docs.inputFiles())
    parts = [files[i::batches] for i in range(min(batches, len(files)))]
    return [docs.sparkSession.read.schema(docs.schema).parquet(*part) for part in parts]
