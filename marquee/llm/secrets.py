"""Finding secrets in text with column functions only.

Three patterns find credentials by their form: assignments to names such as
``password``, cloud access keys, and long hexadecimal strings. A fourth kind,
``entropy``, finds strings that merely look random. A window slides over each
long unbroken string; the counts of its characters are updated as one
character enters and one leaves, and the Shannon entropy follows from the
changed counts. The limit depends on the characters that the string is made
of. What the other patterns found is cut out first, and what is left of the
string on either side is measured on its own. Strings on the allow-list (identifiers, placeholders, alphabets) are not
reported as ``entropy``.

Everything is a Spark SQL expression, so texts never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "entropy")

_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGN = rf"""{_NAMES}["']?\x20*[:=]\x20*["']?({_VALUE}+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
# A run of these characters is taken whole, so it can only start where none precedes.
HEX = "(?<![0-9a-f])[0-9a-f]{24,}"
LONG_STRING = "(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}"
MIN_ASSIGNED = 6

# What is cut out of a text is overwritten by noncharacters, which texts do not hold. They tell digits, letters
# up to f, capitals and the rest apart, so that a span which reaches into a cut is still found as a whole.
_OVERWRITE = {
    "\ufdd0": "0123456789",
    "\ufdd1": "abcdef",
    "\ufdd2": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "\ufdd3": "ghijklmnopqrstuvwxyz+/_.=-:\"' ",
}
HEX_OR_CUT = "(?<![0-9a-f\ufdd0\ufdd1])[0-9a-f\ufdd0\ufdd1]{24,}"
ACCESS_OR_CUT = "AKIA[A-Z0-9\ufdd0\ufdd2]{16,}"

WINDOW = 20
# (characters of the string, least bits per character in any window). The first match counts.
ENTROPY_LIMITS = (
    ("^[0-9]+$", 3.2),
    ("^[0-9a-fA-F]+$", 3.0),
    ("^[A-Za-z_-]+$", 4.1),
    ("", 3.6),
)
ALLOWED = (
    "(?i)example|sample|dummy|placeholder|changeme|xxxx",
    "(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    "(?i)abcdefghij|0123456789|1234567890",
)
REPLACEMENT = "[removed]"
# Long strings are measured in overlapping pieces, so that finding a character stays quick.
_PIECE = 500
# Places are added up within runs of so many matches, then over the runs.
_RUN = 500

_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _sizes(text: Column, pattern: str, matches: Column, keep: Callable[[Column], Column] | None) -> Column:
    """For each of ``matches`` in ``text``: what lies before it since the last one, its length, and whether it counts."""
    sizes = F.transform(
        F.arrays_zip(matches.alias("found"), F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("before")),
        lambda x: F.struct(
            F.length(x["before"]).alias("skip"),
            F.length(x["found"]).alias("size"),
            (F.lit(True) if keep is None else keep(x["found"])).alias("keep"),
        ),
    )
    # Most texts have no match and need not be searched again.
    return F.when(F.size(matches) > 0, sizes).otherwise(F.array().cast("array<struct<skip:int,size:int,keep:boolean>>"))


def _runs(sizes: Column, kind: str) -> Column:
    """Spans of the matches that count, in runs of ``_RUN`` matches, each placed from the start of its run."""

    def place(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["skip"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + x["size"]).alias("end"))
        spans = F.when(x["keep"], F.array_append(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct((start + x["size"]).alias("at"), spans.alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    firsts = F.when(F.size(sizes) > 0, F.sequence(F.lit(1), F.size(sizes), F.lit(_RUN))).otherwise(F.array().cast("array<int>"))
    return F.transform(firsts, lambda first: F.aggregate(F.slice(sizes, first, F.lit(_RUN)), empty, place))


def _spans(runs: Column) -> Column:
    """The spans of all ``runs``, each moved to where its run starts."""
    starts = F.aggregate(
        runs, F.array(F.lit(0)), lambda acc, run: F.array_append(acc, F.element_at(acc, -1) + run["at"])
    )

    def moved(run: Column, by: Column) -> Column:
        return F.transform(
            run["spans"], lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end"))
        )

    placed = F.transform(F.arrays_zip(runs.alias("run"), F.slice(starts, 1, F.size(runs)).alias("by")), lambda x: moved(x["run"], x["by"]))
    return F.flatten(placed)


def _cut(text: Column, pattern: str, matches: Column, counts: Column | None = None) -> Column:
    """``text`` with each of the ``matches`` of ``pattern`` overwritten, so that all other characters keep their places.

    ``counts`` may tell for each match whether it is to go.
    """
    signs, overwritten = "".join(_OVERWRITE.values()), "".join(new * len(old) for new, old in _OVERWRITE.items())
    gone = F.transform(matches, lambda found: F.translate(found, signs, overwritten))
    if counts is not None:
        gone = F.transform(
            F.arrays_zip(matches.alias("found"), counts.alias("counts")),
            lambda x: F.when(x["counts"], F.translate(x["found"], signs, overwritten)).otherwise(x["found"]),
        )
    return F.array_join(F.zip_with(F.split(text, pattern, -1), gone, lambda before, cut: F.concat(before, F.coalesce(cut, F.lit("")))), "")


def _highest_entropy(piece: Column) -> Column:
    """Most bits per character in any window of ``piece``.

    With n characters in a window and counts c, the entropy is log2(n) minus
    the sum of c*log2(c) divided by n, so only the counts of the entering and
    the leaving character matter at each step.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 1)])
    count = lambda part, char: F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def step(acc: Column, i: Column) -> Column:
        entering, leaving = F.substr(piece, i, F.lit(1)), F.substr(piece, i - WINDOW, F.lit(1))
        kept = F.substr(piece, F.greatest(i - WINDOW + 1, F.lit(1)), F.least(i - 1, F.lit(WINDOW - 1)))
        gone = F.when(i > WINDOW, weight[count(kept, leaving) + 1] - weight[count(kept, leaving)]).otherwise(0.0)
        total = acc["total"] - gone + weight[count(kept, entering) + 1] - weight[count(kept, entering)]
        least = F.when(i >= WINDOW, F.least(acc["least"], total)).otherwise(acc["least"])
        return F.struct(total.alias("total"), least.alias("least"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
    end = F.aggregate(F.sequence(F.lit(1), F.length(piece)), start, step)
    return F.lit(math.log2(WINDOW)) - end["least"] / F.lit(float(WINDOW))


def looks_random(found: Column) -> Column:
    """Whether a string of at least ``WINDOW`` characters passes its entropy limit and no allow-list entry."""
    limit = F.lit(ENTROPY_LIMITS[-1][1])
    for characters, bits in reversed(ENTROPY_LIMITS[:-1]):
        limit = F.when(found.rlike(characters), F.lit(bits)).otherwise(limit)
    # Consecutive pieces share a window less one character, so every window lies in one piece.
    starts = F.sequence(F.lit(1), F.greatest(F.length(found) - WINDOW + 1, F.lit(1)), F.lit(_PIECE))
    random = F.exists(
        starts, lambda at: _highest_entropy(F.substr(found, at, F.lit(_PIECE + WINDOW - 1))) >= limit
    )
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | found.rlike(pattern)
    return ~allowed & random


def _long_enough(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, ASSIGN, 1)) >= MIN_ASSIGNED


def _search(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` as ``_doc``, its ``_spans``, and ``_rest``, the text of which everything found is overwritten."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "entropy": LONG_STRING}
    keep = {"assign": _long_enough, "entropy": looks_random}

    def found(rows: DataFrame, kind: str, column: str) -> DataFrame:
        rows = rows.withColumn(f"_found_{kind}", F.regexp_extract_all(column, F.lit(patterns[kind]), F.lit(0)))
        sizes = _sizes(F.col(column), patterns[kind], F.col(f"_found_{kind}"), keep.get(kind))
        return rows.withColumn(f"_sizes_{kind}", sizes)

    for kind in KINDS[:3]:
        rows = found(rows, kind, "_text")
    # Few texts hold anything; only these are cut, one pattern after another.
    held = F.size("_found_assign") + F.size("_found_access") + F.size("_found_hex") > 0
    cut = _cut(F.col("_text"), ASSIGN, F.col("_found_assign"), F.col("_sizes_assign.keep"))
    rows = rows.withColumn("_rest", F.when(held, cut).otherwise(F.col("_text")))
    for pattern in (HEX_OR_CUT, ACCESS_OR_CUT):
        cut = _cut(F.col("_rest"), pattern, F.regexp_extract_all("_rest", F.lit(pattern), F.lit(0)))
        rows = rows.withColumn("_rest", F.when(held, cut).otherwise(F.col("_rest")))
    rows = found(rows, "entropy", "_rest")
    rows = rows.withColumns({f"_runs_{k}": _runs(F.col(f"_sizes_{k}"), k) for k in KINDS})
    random = F.exists("_sizes_entropy", lambda x: x["keep"])
    cut = _cut(F.col("_rest"), LONG_STRING, F.col("_found_entropy"), F.col("_sizes_entropy.keep"))
    return rows.select(
        "_doc",
        F.array_sort(F.concat(*[_spans(F.col(f"_runs_{k}")) for k in KINDS])).alias("_spans"),
        F.when(random, cut).otherwise(F.col("_rest")).alias("_rest"),
    )


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans``: array of (start, kind, end) by start, then by kind.

    Places count code points and ``end`` is exclusive; ``kind`` is an index
    into ``KINDS``. Spans of one kind never overlap, and an ``entropy`` span
    never overlaps one of another kind. A null or empty text has no spans.
    Every column of ``docs`` is kept, except one named ``secret_spans``.
    """
    given = [F.col("_doc")[c].alias(c) for c in docs.columns if c != "secret_spans"]
    return _search(docs, text).select(*given, F.col("_spans").alias("secret_spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def remove_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``REPLACEMENT``; all rows and columns stay.

    Secrets that overlap or touch are replaced together. Texts without
    secrets, null ones included, stay as they are.
    """
    clean = F.regexp_replace("_rest", f"[{''.join(_OVERWRITE)}]+", REPLACEMENT)
    cleaned = F.when(F.size("_spans") > 0, clean).otherwise(F.col("_doc")[text])
    return _search(docs, text).select(*[(cleaned if c == text else F.col("_doc")[c]).alias(c) for c in docs.columns])
