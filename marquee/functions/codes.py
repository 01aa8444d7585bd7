"""Decoding of the users' age band and occupation codes into labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import AGE_BANDS, AGE_FALLBACK_PREFIX, OCCUPATION_FALLBACK_PREFIX, OCCUPATIONS


def _decode(code: Column, table: dict[int, str], fallback_prefix: str) -> Column:
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in table.items()))
    label = F.try_element_at(mapping, code)
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(label, F.concat(F.lit(fallback_prefix), code.cast("string")))
    )


def decode_age_band(code: Column | str) -> Column:
    """Age band label; an unknown code reads 'Unknown Age Range <code>', null stays null."""
    code = F.col(code) if isinstance(code, str) else code
    return _decode(code, AGE_BANDS, AGE_FALLBACK_PREFIX)


def decode_occupation(code: Column | str) -> Column:
    """Occupation label; an unknown code reads 'Unknown Occupation <code>', null stays null."""
    code = F.col(code) if isinstance(code, str) else code
    return _decode(code, OCCUPATIONS, OCCUPATION_FALLBACK_PREFIX)
