"""Field-level checks for delimited text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import FIELD_SEPARATOR

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_BLANK = r"\A\s*\z"


def strip_one_cr(line: Column | str) -> Column:
    """Drop one trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """Split on every literal separator, keeping empty and trailing fields."""
    return F.split(line, re.escape(sep), -1)


def is_blank(line: Column) -> Column:
    """Empty or only white space."""
    return line.rlike(_BLANK)


def empty_to_null(field: Column) -> Column:
    return F.when(field == "", F.lit(None).cast("string")).otherwise(field)


def is_integer_text(field: Column, type_name: str) -> Column:
    """True where ``field`` is an optional '-' and digits that fit ``type_name``."""
    return field.rlike(_INTEGER) & field.try_cast(type_name).isNotNull()


def is_decimal_text(field: Column) -> Column:
    """True where ``field`` is a plain decimal number such as -12, 3.5 or .25."""
    return field.rlike(_DECIMAL)
