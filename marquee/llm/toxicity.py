"""A toxicity classifier that does not learn to react to mentions of groups.

Insults often come with the name of a group, so a plain classifier learns
that the name itself is toxic. Here every labelled text that names a group
gets a counterfactual: the same text with the terms of another group. The
training loss adds a penalty on the difference between the two scores, which
moves the weight from the group terms to the words that insult.

The model is a logistic regression on word frequencies. It is fitted on a
bounded sample of labelled texts (``MAX_TRAINING`` texts of at most
``MAX_TRAINING_CHARS`` characters) and scores any number of texts of any length
in one pass.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts that the model is fitted on, at most; chosen by a hash of their id.
MAX_TRAINING = 8192
# Texts with more characters are only scored, so the sample's size is bounded too.
MAX_TRAINING_CHARS = 50_000
# A word takes part if its share of toxic texts is off by so many standard deviations.
MIN_ASSOCIATION = 6.0
MIN_TEXTS = 3
# Weights of the penalties on large weights and on counterfactual score changes.
RIDGE = 1e-7
FAIRNESS = 1.0
STEPS = 400
TOXIC_SCORE = 0.7

# Terms that name groups of one kind; a counterfactual swaps each for the next of its row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "natives"),
    ("immigrant", "native"),
    ("african", "european", "american", "mexican", "chinese", "indian", "arab"),
    ("old", "young"),
    ("disabled", "deaf", "blind"),
)

_WORD = re.compile(r"[^\W\d_]+")


def word_shares(text: str | None) -> dict[str, float]:
    """Occurrences of each lower-case word, divided by the root of the text's length in words."""
    counts = Counter(_WORD.findall((text or "").lower()))
    scale = 1 / math.sqrt(counts.total() + 10)
    return {w: n * scale for w, n in counts.items()}


def counterfactual(shares: dict[str, float], terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> dict[str, float] | None:
    """The same shares with every group term swapped for the next one of its row; None without such terms."""
    swap = {a: b for row in terms for a, b in zip(row, [*row[1:], row[0]])}
    found = shares.keys() & swap.keys()
    if not found:
        return None
    out = {w: x for w, x in shares.items() if w not in found}
    for w in found:
        out[swap[w]] = out.get(swap[w], 0) + shares[w]
    return out


@dataclass
class Model:
    """Weight by word, and what a text without such words scores."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        shares = word_shares(text)
        total = self.bias + sum(shares[w] * self.weights[w] for w in sorted(shares.keys() & self.weights.keys()))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def fit(texts: Sequence[str | None], toxic: Sequence[int], fairness: float = FAIRNESS, association: float = MIN_ASSOCIATION) -> Model:
    """Fit a model on labelled texts. With one class only, every text scores its share of all labels."""
    y = np.asarray(toxic, float)
    if not len(y) or y.min() == y.max():
        return Model({}, math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    # All texts share one string for each word, which keeps the sample small in memory.
    words: dict[str, str] = {}
    rows = [{words.setdefault(w, w): x for w, x in word_shares(t).items()} for t in texts]
    seen = [Counter(w for r, label in zip(rows, y) if label == k for w in r) for k in (0, 1)]
    rate = y.mean()
    vocabulary = []
    for w in sorted(seen[0].keys() | seen[1].keys()):
        n = seen[0][w] + seen[1][w]
        if n >= MIN_TEXTS and abs(seen[1][w] - n * rate) >= association * math.sqrt(n * rate * (1 - rate)):
            vocabulary.append(w)
    place = {w: i for i, w in enumerate(vocabulary)}

    def sparse(rows: list[dict[str, float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [(i, place[w], x) for i, r in enumerate(rows) for w, x in r.items() if w in place]
        i, j, x = zip(*found) if found else ((), (), ())
        return np.array(i, np.int64), np.array(j, np.int64), np.array(x, float)

    i, j, x = sparse(rows)
    # Differences between texts and their counterfactuals, as one sparse table.
    swapped = [(r, c) for r in rows if (c := counterfactual(r)) is not None]
    changes = [{w: r.get(w, 0) - c.get(w, 0) for w in r.keys() ^ c.keys() | {w for w in r.keys() & c.keys() if r[w] != c[w]}} for r, c in swapped]
    ci, cj, cx = sparse(changes)
    weights, bias = np.zeros(len(place)), math.log(rate / (1 - rate))
    mean = np.zeros(len(place) + 1)
    square = np.zeros(len(place) + 1)
    for step in range(1, STEPS + 1):
        score = bias + np.bincount(i, x * weights[j], len(rows))
        error = (1 / (1 + np.exp(-np.clip(score, -500, 500))) - y) / len(rows)
        change = np.bincount(ci, cx * weights[cj], len(changes)) if changes else np.zeros(0)
        gradient = np.append(np.bincount(j, x * error[i], len(place)) + RIDGE * weights, error.sum())
        if changes:
            gradient[:-1] += fairness * 2 * np.bincount(cj, cx * change[ci], len(place)) / len(changes)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        move = 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        move *= 1 - (step - 1) / STEPS
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(dict(zip(vocabulary, weights.tolist())), float(bias))


def training_sample(
    docs: DataFrame, labels: DataFrame, where: Column | None = None, most: int = MAX_TRAINING, longest: int = MAX_TRAINING_CHARS
) -> pd.DataFrame:
    """Texts and labels (text, toxic) of at most ``most`` labelled documents, for which ``where`` holds.

    Rows without an id or a label are left out, and so are texts of more than
    ``longest`` characters. A document with different labels counts as toxic.
    """
    chosen = labels.where("doc_id is not null and toxic is not null")
    if where is not None:
        chosen = chosen.where(where)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # The list is bounded, so the texts need no shuffle.
    texts = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= longest).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").limit(most).select("text", "toxic").toPandas()


def score_texts(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``: how likely each whole text is toxic, 0 to 1; null texts count as empty."""

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(model.score).astype(float)

    return docs.withColumn(score, scores(F.col(f"`{text}`")))
