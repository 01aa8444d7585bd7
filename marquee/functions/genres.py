"""Genre lists: the movies' pipe-separated genres as arrays and rows."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import GENRE_SEPARATOR, GENRES


def split_genres(genres: Column | str, sep: str = GENRE_SEPARATOR) -> Column:
    """Split on a literal separator, keeping empty pieces and blanks; null stays null."""
    genres = F.col(genres) if isinstance(genres, str) else genres
    return F.split(genres, re.escape(sep), -1)


def is_listed_genre(genre: Column | str, listed: tuple[str, ...] = GENRES) -> Column:
    """True where ``genre`` equals one of ``listed`` exactly (case and blanks matter)."""
    genre = F.col(genre) if isinstance(genre, str) else genre
    return genre.isin(list(listed))


def explode_genres(genres: Column | str, sep: str = GENRE_SEPARATOR) -> Column:
    """One row per genre piece; a null genres value gives no row."""
    return F.explode(split_genres(genres, sep))
