"""Scoring text with a hashed maximum-entropy language model.

The model predicts a text word by word, then its end. Each step is factored:
first the class of the next word, then the word within its class.

- Classes are the most frequent words, each on its own, the end of a text, and
  groups of all other words by their last letters.
- The class is predicted by a softmax over features of the three classes
  before it: each of them, which skips the ones between, and their n-grams.
  Features are hashed into one table of weights.
- Within a class, words follow their smoothed counts, the maximum-entropy
  choice when no feature looks at the word itself.

How often each class follows each history is counted over the whole training
corpus. The gradient updates then run in Spark on these counts: every task
takes steps on its share of the histories and the weights are averaged.
Word counts stay distributed too. Only the most frequent words, a fixed
number, are sent to the tasks; the counts of all others are joined.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import split_join
from marquee.sources.storage import materialise

CLASSES = 64
OWN_CLASS = 40
END = b""  # No word is empty, so the end of a text can be one.
# Words with at least this share of all tokens are sent to every task. There can
# be no more than its inverse, and in practice there are far fewer.
SHARED_SHARE = 1 / 400_000

BUCKETS = 1 << 13
# Which of the three classes before the next word each feature looks at.
FEATURES = ((), (1,), (2,), (3,), (1, 2), (1, 3), (2, 3), (1, 2, 3))
TASKS = 8
ROUNDS = 2
STEPS = 10
RATE = 0.3
# Strength of the pull towards zero, in words seen: rare features stay near it.
PRIOR = 3.0
_CHUNK = 1 << 20


def words_of(text: str | None) -> list[bytes]:
    """Words between blanks, tabs and line breaks in UTF-8, with A-Z as a-z, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, the end of a text included."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.text:
                counts.update(words_of(text))
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    parts = docs.select("text").mapInPandas(counted, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Classes:
    """The most frequent words in order, and the class of any word."""

    frequent: list[bytes]

    def __post_init__(self):
        self.own = {END: 0} | {w: i for i, w in enumerate([w for w in self.frequent if w != END][: OWN_CLASS], 1)}
        self.shared = CLASSES - OWN_CLASS - 1

    def of(self, word: bytes) -> int:
        own = self.own.get(word)
        return OWN_CLASS + 1 + zlib.crc32(word[-2:]) % self.shared if own is None else own


def histories(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The three classes before each word as one number; before a text there are only ends."""
    place = np.arange(len(classes)) - np.repeat(starts, np.diff(np.append(starts, len(classes))))
    out = np.zeros(len(classes), np.int64)
    for back in (1, 2, 3):
        before = np.zeros(len(classes), np.int64)
        before[back:] = classes[:-back]
        before[place < back] = 0
        out += before * CLASSES ** (back - 1)
    return out


def buckets_of(history: np.ndarray) -> np.ndarray:
    """Bucket of each feature (rows) for each history (columns)."""
    before = {back: history // CLASSES ** (back - 1) % CLASSES for back in (1, 2, 3)}
    out = np.empty((len(FEATURES), len(history)), np.int64)
    for i, backs in enumerate(FEATURES):
        key = np.full(len(history), i + 1, np.uint64)
        for back in backs:
            key = (key * np.uint64(CLASSES) + before[back].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        out[i] = (key * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)) % np.uint64(BUCKETS)
    return out


def class_log10(weights: np.ndarray, history: np.ndarray) -> np.ndarray:
    """log10 probability of every class (columns) after each history (rows)."""
    total = sum(weights[b] for b in buckets_of(history))
    total -= total.max(axis=1, keepdims=True)
    return (total - np.log(np.exp(total).sum(axis=1, keepdims=True))) / math.log(10)


def improve(weights: np.ndarray, history: np.ndarray, counts: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """``weights`` after ``steps`` gradient updates on how often each class (columns) follows each history."""
    buckets = buckets_of(history)
    orders = [np.argsort(b, kind="stable") for b in buckets]
    firsts = [np.unique(b[o], return_index=True) for b, o in zip(buckets, orders)]
    share = (counts / counts.sum()).astype(np.float32)
    seen = share.sum(axis=1, keepdims=True)
    weights = weights.copy()
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        total = sum(weights[b] for b in buckets)
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        error = chance * (seen / chance.sum(axis=1, keepdims=True)) - share
        gradient = weights * np.float32(PRIOR / counts.sum())
        for order, (bucket, first) in zip(orders, firsts):
            gradient[bucket] += np.add.reduceat(error[order], first)
        mean = 0.8 * mean + 0.2 * gradient
        square = 0.95 * square + 0.05 * gradient**2
        weights -= rate * (mean / (1 - 0.8**step)) / (np.sqrt(square / (1 - 0.95**step)) + 1e-7)
    return weights


def train_classes(docs: DataFrame, classes: Classes) -> np.ndarray:
    """Weights (bucket, class) fitted on how often classes follow histories in all texts."""

    def followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, starts in _chunks(batch.text, classes):
                key, n = np.unique(histories(ids, starts) * CLASSES + ids, return_counts=True)
                yield pd.DataFrame({"history": key // CLASSES, "class": key % CLASSES, "n": n})

    pairs = docs.select("text").mapInPandas(followed, "history long, class int, n long")
    pairs = pairs.groupBy("history", "class").agg(F.sum("n").alias("n"))
    # At most CLASSES ** 4 rows, whatever the size of the corpus.
    pairs = materialise(pairs.repartition(TASKS, "history"))
    totals = pairs.groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    weights = np.zeros((BUCKETS, CLASSES), np.float32)
    start = np.full(CLASSES, 0.5)
    start[totals["class"]] += totals["n"]
    weights[buckets_of(np.zeros(1, np.int64))[0, 0]] = np.log(start / start.sum())
    for step in range(ROUNDS):
        weights = _average(pairs, weights, RATE * 0.5**step)
    return weights


def _average(pairs: DataFrame, weights: np.ndarray, rate: float) -> np.ndarray:
    """Every task improves the weights on its histories; each bucket is averaged by how often the tasks saw it."""
    shared = pairs.sparkSession.sparkContext.broadcast(weights)

    def improved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            part = pd.concat(rows)
            history, place = np.unique(part["history"], return_inverse=True)
            counts = np.zeros((len(history), CLASSES))
            counts[place, part["class"]] = part["n"]
            new = improve(shared.value, history, counts, STEPS, rate)
            seen = sum(np.bincount(b, counts.sum(axis=1), BUCKETS) for b in buckets_of(history))
            yield pd.DataFrame({"seen": [seen.tobytes()], "weights": [new.tobytes()]})

    # Few tasks, as each returns a whole table of weights; a history's rows stay together.
    parts = pairs.coalesce(TASKS).mapInPandas(improved, "seen binary, weights binary").collect()
    shared.unpersist()
    total, seen = np.zeros(weights.shape), np.zeros((BUCKETS, 1))
    for part in parts:
        n = np.frombuffer(part.seen).reshape(-1, 1)
        total += n * np.frombuffer(part.weights, np.float32).reshape(weights.shape)
        seen += n
    return np.where(seen > 0, total / np.maximum(seen, 1), weights).astype(np.float32)


def _chunks(texts: pd.Series, classes: Classes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes of the words of some texts at a time, and where each text starts."""
    known = {w: classes.of(w) for w in classes.frequent}
    ids: list[int] = []
    starts: list[int] = []
    for text in texts:
        starts.append(len(ids))
        for word in words_of(text):
            found = known.get(word)
            ids.append(classes.of(word) if found is None else found)
        if len(ids) >= _CHUNK:
            yield np.array(ids), np.array(starts)
            ids, starts = [], []
    if ids:
        yield np.array(ids), np.array(starts)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text), learning from the rows for which ``training`` holds.

    Returns per row: doc_id, n_tokens (words and the end), n_known (those seen
    in training), train_tokens, base_score (log10 probability by word counts
    alone, one added to each) and score (the model's). A null text is empty:
    it has only an end. Repeated rows count as often as they occur. Without
    training rows every word is unknown and both scores rest on smoothing.
    """
    learned = docs.where(training)
    counts = materialise(count_words(learned))
    seen = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= SHARED_SHARE * seen).toPandas().sort_values(["n", "word"], ascending=[False, True])
    vocabulary = dict(zip(map(bytes, frequent["word"]), frequent["n"]))
    classes = Classes(list(vocabulary))
    weights = train_classes(learned, classes)

    @F.pandas_udf("int")
    def class_of(words: pd.Series) -> pd.Series:
        return words.map(lambda w: classes.of(bytes(w))).astype("int32")

    in_class = counts.groupBy(class_of("word").alias("class")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    # Each class has one more place, for words that training did not show.
    sizes = np.ones(CLASSES)
    sizes[in_class["class"]] += in_class["n"] + in_class["v"]
    tokens, types = int(in_class["n"].sum()), int(in_class["v"].sum())
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, classes, weights, np.log10(sizes)))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, classes, weights, log_sizes = shared.value
        known = {w: (classes.of(w), math.log10(n + 1)) for w, n in vocabulary.items()}
        for batch in batches:
            for rows in _by_size(batch):
                ids, logs, rare, starts = [], [], [], []
                for text in rows.text:
                    starts.append(len(ids))
                    others = []
                    for word in words_of(text):
                        found = known.get(word)
                        if found is None:
                            others.append(word)
                            found = (classes.of(word), 0.0)
                        ids.append(found[0])
                        logs.append(found[1])
                    rare.append(others)
                ids, starts = np.array(ids), np.array(starts)
                history, place = np.unique(histories(ids, starts), return_inverse=True)
                steps = np.empty(len(ids))
                order = np.argsort(place, kind="stable")
                for a in range(0, len(history), 1 << 14):
                    table = class_log10(weights, history[a : a + (1 << 14)])
                    at = order[np.searchsorted(place[order], a) : np.searchsorted(place[order], a + (1 << 14))]
                    steps[at] = table[place[at] - a, ids[at]]
                n = np.diff(np.append(starts, len(ids)))
                yield pd.DataFrame(
                    {
                        "doc_id": rows.doc_id.array,
                        "n_tokens": n,
                        "n_shared": n - np.array([len(r) for r in rare]),
                        "log_counts": np.add.reduceat(np.array(logs), starts),
                        "log_classes": np.add.reduceat(steps - log_sizes[ids], starts),
                        "rare": rare,
                    }
                )

    # Ids go through pandas as text, which also holds large ones next to nulls.
    schema = "doc_id string, n_tokens long, n_shared long, log_counts double, log_classes double, rare array<binary>"
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    parts = materialise(texts.mapInPandas(scored, schema).withColumn("_row", F.monotonically_increasing_id()))
    others = (
        split_join(parts.select("_row", F.explode("rare").alias("word")), counts, "word")
        .groupBy("_row")
        .agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare"))
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    return split_join(parts.drop("rare"), others, "_row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "n_tokens",
        (F.col("n_shared") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * F.lit(math.log10(tokens + types + 1))).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"),
    )


def _by_size(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows of ``batch`` in runs of about a million characters."""
    if len(batch):
        run = batch.text.str.len().fillna(0).cumsum() // (4 * _CHUNK)
        for _, rows in batch.groupby(run.to_numpy(), sort=True):
            yield rows
