"""Parsing delivered '::' text lines into typed rows, with a quarantine.

A delivery is a folder holding ``users.dat``, ``movies.dat`` and
``ratings.dat``. Each line is parsed on its own: one trailing carriage return
is dropped, the line is split on every '::', fields are not trimmed and an
empty field is null. A line is rejected, with the first reason that applies,
when it is blank ('blank'), has the wrong number of fields ('field_count') or
holds an integer field that is not an optional '-' and digits fitting its type
('bad_integer'). Quote characters have no special meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import empty_to_null, is_blank, is_integer_text, split_fields, strip_one_cr
from marquee.schema import DELIVERED_FILES

REASONS = ("blank", "field_count", "bad_integer")


def folder_of(path: Column | str) -> Column:
    """The folder of a delivered file: its path up to the last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"\A(.*)/[^/]*\z", 1)


def file_kind(path: Column | str) -> Column:
    """'users.dat', 'movies.dat' or 'ratings.dat' for a delivered file, else null."""
    path = F.col(path) if isinstance(path, str) else path
    kind = F.lit(None).cast("string")
    for name in DELIVERED_FILES:
        kind = F.when(path.endswith("/" + name), F.lit(name)).otherwise(kind)
    return kind


def _integer_type(field: T.StructField) -> str | None:
    name = field.dataType.simpleString()
    return name if name in ("bigint", "int") else None


_BODY = "_body"
_FIELDS = "_fields"


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the line body (one trailing CR dropped) and its '::' fields, computed once per line."""
    return lines.withColumn(_BODY, strip_one_cr("line")).withColumn(_FIELDS, split_fields(F.col(_BODY)))


def _fenced(df: DataFrame) -> DataFrame:
    """The same rows, with the columns produced by a one-row generator.

    A filter on a parsed column (such as ``reason IS NULL``) would otherwise
    be pushed below the projections with the whole parse inlined into it, so
    every line would be split and checked twice; a filter cannot move below
    a generator whose output it reads.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _reason(file_name: str) -> Column:
    """First rejection reason of a prepared line of ``file_name``, null when accepted."""
    schema = DELIVERED_FILES[file_name]
    fields = F.col(_FIELDS)
    bad_integer = F.lit(False)
    for i, field in enumerate(schema.fields):
        type_name = _integer_type(field)
        if type_name is not None:
            value = F.get(fields, i)
            bad_integer = bad_integer | ((value != "") & ~is_integer_text(value, type_name))
    return (
        F.when(is_blank(F.col(_BODY)), F.lit("blank"))
        .when(F.size(fields) != len(schema.fields), F.lit("field_count"))
        .when(bad_integer, F.lit("bad_integer"))
    )


def _any_reason() -> Column:
    """Rejection reason of a prepared line of any delivered file."""
    path = F.col("path")
    out = F.lit(None).cast("string")
    for name in DELIVERED_FILES:
        out = F.when(path.endswith("/" + name), _reason(name)).otherwise(out)
    return out


def parse_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse the lines of every ``*/<file_name>`` file.

    Output: path, line_no, line, reason (null when accepted) and the file's
    typed fields (null when rejected).
    """
    schema = DELIVERED_FILES[file_name]
    picked = with_fields(lines.where(F.col("path").endswith("/" + file_name)))
    checked = picked.select("path", "line_no", "line", _reason(file_name).alias("reason"), _FIELDS)
    typed = []
    for i, field in enumerate(schema.fields):
        value = empty_to_null(F.get(F.col(_FIELDS), i))
        if _integer_type(field) is not None:
            value = value.try_cast(field.dataType)
        typed.append(F.when(F.col("reason").isNull(), value).alias(field.name))
    return _fenced(checked.select("path", "line_no", "line", "reason", *typed))


def accepted_rows(parsed: DataFrame, file_name: str) -> DataFrame:
    """Typed rows of accepted lines, keyed by path and line_no."""
    names = [f.name for f in DELIVERED_FILES[file_name].fields]
    return parsed.where(F.col("reason").isNull()).select("path", "line_no", *names)


def load_delivered(lines: DataFrame, file_name: str) -> DataFrame:
    """Accepted typed rows of every delivered ``file_name``."""
    return accepted_rows(parse_lines(lines, file_name), file_name)


def with_reason(lines: DataFrame) -> DataFrame:
    """Lines of the three delivered files with their rejection reason, in one scan."""
    prepared = with_fields(lines.where(file_kind("path").isNotNull()))
    return _fenced(prepared.withColumn("reason", _any_reason()).drop(_BODY, _FIELDS))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line of the three delivered files with its first reason."""
    return with_reason(lines).where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def validation_counts(lines: DataFrame) -> DataFrame:
    """Lines, accepted and rejected lines per delivered file."""
    return (
        with_reason(lines)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("reason").isNull()).alias("n_accepted"),
            F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        )
    )
