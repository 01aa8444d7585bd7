"""Mixing sources to target weights.

A corpus rarely has the proportions that training wants. Its tokens are summed
per cell, a combination of source, language and topic, and the sums are raked:
scaled to the target of each source, then of each language, then of each
topic, again and again until all targets hold together (iterative proportional
fitting). A cell never gets more tokens than it has. What a cell is to keep,
divided by what it has, is the probability with which its documents are drawn.

Targets are given shares of the mixture, such as half of it from one source, or
shares more even than the corpus's own. Every category has a target of its own,
however small it is. Targets can contradict each other, so sweeps end as soon as
they bring the mixture no closer, and what is missing is reported as the gap. A
table of few cells is raked in one place, a larger one in Spark, with the same
steps and the same end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import split_join
from marquee.sources.storage import materialise

MARGINS = ("source", "lang", "topic")
# Targets between the corpus's own proportions (1) and equal ones (0).
EVENNESS = {"source": 0.7, "lang": 0.7, "topic": 1.0}
KEEP_SHARE = 0.7
# Sweeps end when this share of the mixture is misplaced, or when a sweep leaves more than STALLED of what was.
TOLERANCE = 1e-7
STALLED = 0.99
# A category whose target is a larger part of its tokens keeps all of them.
FULL = 1 - 1e-9
# Cells that are raked in one place, at most.
CELLS_IN_PLACE = 200_000
_SEED = 4217
NO_TARGETS: Mapping[str, Mapping[str, float]] = {}


def topic_of(text: Column) -> Column:
    """What kind of text this is, for tables without a topic column: table, symbols, list, notice or prose."""
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda char: F.length(text) - F.length(F.replace(text, F.lit(char)))
    symbols = F.length(text) - F.length(F.translate(text, "#$%&*!", ""))
    return (
        F.when(count("|") * 100 > size, F.lit("table"))
        .when(symbols * 20 > size, F.lit("symbols"))
        .when(count("\n") * 30 > size, F.lit("list"))
        .when(size < 300, F.lit("notice"))
        .otherwise(F.lit("prose"))
    )


def tokens_of(text: Column) -> Column:
    """Number of words, the unit in which proportions are measured; at least one."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def _scale(sums: Callable[[float], tuple[float, float]], wanted: float) -> float:
    """The factor at which a margin's targets sum to ``wanted``, though none exceeds what its category has.

    ``sums`` gives, for a factor, the tokens of the categories that it would
    exceed and the unscaled targets of the others.
    """
    scale, before = 0.0, -1.0
    while scale > before * (1 + 1e-12):
        before = scale
        full, others = sums(scale)
        if others:
            scale = max(scale, (wanted - full) / others)
    return scale


def _ended(gap: float, before: float) -> bool:
    """Whether another sweep would bring nothing, given the gaps of the last two."""
    return gap <= TOLERANCE or gap > before * STALLED


def rake(
    cells: pd.DataFrame,
    margins: Sequence[str],
    evenness: Mapping[str, float],
    keep: float,
    targets: Mapping[str, Mapping[str, float]] = NO_TARGETS,
) -> tuple[np.ndarray, float]:
    """How many tokens each row of ``cells`` (the margins' columns and tokens) is to keep, and the gap that remains.

    Together the cells keep the share ``keep`` of all tokens. Along a margin,
    ``targets`` may name shares of that sum for some categories. The others
    share the rest by their present shares to the power of the margin's
    evenness. A category that has less than its target keeps all. The gap is
    the share of the mixture that lies in the wrong categories of a margin.
    """
    has = cells["tokens"].to_numpy(float)
    total = keep * has.sum()
    codes, aims = {}, {}
    for margin in margins:
        code, names = pd.factorize(cells[margin])
        owned = np.bincount(code, has, len(names))
        given = np.array([targets.get(margin, {}).get(name, np.nan) for name in names], float) * total
        free = np.isnan(given)
        wanted = np.where(free, owned ** evenness.get(margin, 1.0), 0)
        rest = max(total - np.minimum(given, owned)[~free].sum(), 0)
        over = lambda scale: wanted * scale > owned
        scale = _scale(lambda x: (owned[over(x)].sum(), wanted[~over(x)].sum()), rest)
        aim = np.where(free, wanted * scale, given)
        codes[margin], aims[margin] = code, (np.where(aim < owned * FULL, aim, np.inf), owned)
    # What a cell would keep if it had enough; factors act on this, so what is cut off is not forgotten.
    free = keep * has
    weights = np.minimum(free, has)
    before, gap = np.inf, np.inf if len(has) else 0.0
    while not _ended(gap, before) or gap == np.inf:
        before, gap = gap, 0.0
        for margin, code in codes.items():
            aim, owned = aims[margin]
            sums = np.bincount(code, weights, len(aim))
            gap = max(gap, np.abs(sums - np.minimum(aim, owned)).sum() / total)
            free = free * np.divide(aim, sums, out=np.zeros(len(aim)), where=sums > 0)[code]
            weights = np.minimum(free, has)
    return weights, float(gap)


def rake_table(
    cells: DataFrame,
    margins: Sequence[str],
    evenness: Mapping[str, float],
    keep: float,
    targets: Mapping[str, Mapping[str, float]] = NO_TARGETS,
) -> tuple[DataFrame, float]:
    """``cells`` with the column ``kept``, and the gap: what ``rake`` returns, for tables of any size."""
    total = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    if not total:
        return cells.withColumn("kept", F.lit(0.0)), 0.0
    for margin in margins:
        owned = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("_owned"))
        named = cells.sparkSession.createDataFrame(
            [(name, share * total) for name, share in targets.get(margin, {}).items()], f"`{margin}` string, _given double"
        )
        owned = materialise(owned.join(named, margin, "left"))
        free = F.col("_given").isNull()
        wanted = F.when(free, F.pow("_owned", F.lit(float(evenness.get(margin, 1.0))))).otherwise(0.0)
        taken = owned.agg(F.sum(F.when(~free, F.least("_given", "_owned")))).first()[0] or 0.0

        def sums(scale: float) -> tuple[float, float]:
            over = wanted * scale > F.col("_owned")
            row = owned.agg(F.sum(F.when(over, F.col("_owned"))), F.sum(F.when(~over, wanted))).first()
            return row[0] or 0.0, row[1] or 0.0

        aim = F.coalesce("_given", wanted * _scale(sums, max(total - taken, 0)))
        aim = F.when(aim < F.col("_owned") * FULL, aim).otherwise(F.lit(float("inf")))
        cells = split_join(cells, owned.select(margin, F.struct(aim.alias("aim"), "_owned").alias(f"_{margin}")), margin)
    kept = F.least(F.col("_free"), F.col("tokens").cast("double"))
    cells = materialise(cells.withColumn("_free", F.col("tokens") * float(keep)).withColumn("kept", kept))
    before, gap = np.inf, np.inf
    while not _ended(gap, before) or gap == np.inf:
        before, gap = gap, 0.0
        for margin in margins:
            now = materialise(cells.groupBy(margin).agg(F.sum("kept").alias("_sum"), F.first(f"_{margin}").alias("_to")))
            missed = F.sum(F.abs(F.col("_sum") - F.least("_to.aim", "_to._owned")))
            gap = max(gap, now.agg(missed).first()[0] / total)
            factor = F.when(F.col("_sum") > 0, F.col("_to.aim") / F.col("_sum")).otherwise(0.0)
            cells = split_join(cells, now.select(margin, factor.alias("_factor")), margin)
            cells = materialise(cells.withColumn("_free", F.col("_free") * F.col("_factor")).withColumn("kept", kept).drop("_factor"))
    return cells.select(*margins, "tokens", "kept"), gap


def mix(
    docs: DataFrame,
    topic: Column | str | None = None,
    evenness: Mapping[str, float] = EVENNESS,
    keep: float = KEEP_SHARE,
    targets: Mapping[str, Mapping[str, float]] = NO_TARGETS,
) -> DataFrame:
    """``docs`` with topic, tokens, ``probability``, ``chosen`` (whether the document is drawn) and ``gap``.

    ``targets`` gives shares of the mixture for some values of a margin, as in
    ``{"source": {"books": 0.5}}``; see ``rake`` for the others. ``topic`` may
    name the column that holds topics. ``gap`` is the share of the mixture
    that targets are missed by, the same in all rows.

    The draw is a hash of the document's id and text, so it is the same in
    every run, and equal rows share it. A null source, language or topic
    counts as an empty name, and a null or empty text as one token. All rows
    of ``docs`` stay, and all columns but those that have one of the new names.
    """
    if unknown := set(targets) - set(MARGINS):
        raise ValueError(f"no margin {sorted(unknown)}; expected some of {MARGINS}")
    text = F.col("text")
    topics = topic_of(F.coalesce(text, F.lit(""))) if topic is None else F.col(topic) if isinstance(topic, str) else topic
    values = {"source": F.col("source"), "lang": F.col("lang"), "topic": topics}
    draw = F.pmod(F.xxhash64(F.lit(_SEED), F.col("doc_id"), text), F.lit(1 << 30)) / F.lit(1 << 30)
    given = [c for c in docs.columns if c not in ("topic", "tokens", "probability", "chosen", "gap")]
    rows = docs.select(
        F.struct(*given).alias("_doc"),
        topics.alias("_topic"),
        *[F.coalesce(value.cast("string"), F.lit("")).alias(m) for m, value in values.items()],
        tokens_of(text).alias("tokens"),
        draw.alias("_draw"),
    )
    cells = materialise(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    if cells.count() <= CELLS_IN_PLACE:
        few = cells.toPandas()
        few["kept"], gap = rake(few, MARGINS, evenness, keep, targets)
        schema = ", ".join(f"{m} string" for m in MARGINS) + ", tokens long, kept double"
        raked = F.broadcast(docs.sparkSession.createDataFrame([tuple(row) for row in few.itertuples(index=False)], schema))
    else:
        raked, gap = rake_table(cells, MARGINS, evenness, keep, targets)
    share = raked.select(*MARGINS, (F.col("kept") / F.col("tokens")).alias("probability"))
    return split_join(rows, share, MARGINS).select(
        "_doc.*",
        F.col("_topic").alias("topic"),
        "tokens",
        "probability",
        (F.col("_draw") < F.col("probability")).alias("chosen"),
        F.lit(gap).alias("gap"),
    )
