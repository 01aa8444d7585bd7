"""Score formatting and the numeric key that ranks formatted scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_score(mean: Column) -> Column:
    """Mean score as text with exactly two decimals.

    ``format_number`` rounds the exact binary double half to even, so 4.125
    gives ``4.12`` and 4.135 gives ``4.13``; plain ``round`` would not.
    """
    return F.format_number(mean, 2)


def score_value(formatted: Column) -> Column:
    """Numeric value of a formatted score, for sorting.

    Sorting the text itself would put ``9.50`` above ``10.00``; thousands
    separators are removed before the cast.
    """
    return F.regexp_replace(formatted, ",", "").try_cast("double")
