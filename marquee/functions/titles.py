"""Title checks: the release year at the end of a title and title defects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title ends in its release year, e.g. 'Ledger, The (2007)'.
_YEAR_SUFFIX = r"\(([0-9]{4})\)\z"
# Titles longer than this many characters count as overlong.
LONG_TITLE_CHARS = 200


def _strip_blanks(title: Column) -> Column:
    return F.regexp_replace(title, r"\A\s+|\s+\z", "")


def release_year(title: Column | str) -> Column:
    """Year of a final '(YYYY)' after trimming blanks, else null."""
    title = F.col(title) if isinstance(title, str) else title
    trimmed = _strip_blanks(title)
    year = F.regexp_extract(trimmed, _YEAR_SUFFIX, 1)
    return F.when(trimmed.rlike(_YEAR_SUFFIX), year.cast("int"))


def release_decade(title: Column | str) -> Column:
    """Release year rounded down to a multiple of ten, else null."""
    year = release_year(title)
    return (F.floor(year / 10) * 10).cast("int")


def title_issues(title: Column | str) -> Column:
    """Ordered list of defects: null, replacement_char, padded, long, no_year."""
    title = F.col(title) if isinstance(title, str) else title
    checks = [
        ("replacement_char", F.instr(title, "�") > 0),
        ("padded", title.rlike(r"\A\s|\s\z")),
        ("long", F.char_length(title) > LONG_TITLE_CHARS),
        ("no_year", ~_strip_blanks(title).rlike(_YEAR_SUFFIX)),
    ]
    found = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return F.when(title.isNull(), F.array(F.lit("null"))).otherwise(found)
