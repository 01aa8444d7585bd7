"""Most-rated lists for every segment at once, and genre cross-counts.

Each function ranks or counts joined ratings (a ratings row paired with every
users row and movies row of equal key) for all values of a segment in one
job: every age band, season, occupation, release decade or rating month.
Rankings are per-group top-k windows, which Spark limits per group before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.scores import format_score
from marquee.functions.codes import decode_age_band, decode_occupation
from marquee.functions.time import season_of, utc_date, utc_month_start
from marquee.functions.titles import release_decade
from marquee.operators.aggregates import joined_counts, mean_of, movie_score_stats
from marquee.operators.joins import WEIGHT, weighted_genres, weighted_movies, weighted_users
from marquee.operators.skew import split_join
from marquee.operators.topk import check_k, count_order, top_k
from marquee.plans.reports import COUNT_COLUMNS, DEFAULT_K, DEFAULT_THRESHOLD, rank_best_rated
from marquee.schema import GENRES
from marquee.sources.storage import materialise

SEGMENT_ATTRIBUTES = ["gender", "age_code", "occupation_code"]


def _top_per(counts: DataFrame, by: list[str], k: int) -> DataFrame:
    return top_k(counts, check_k(k), count_order(), by=by)


def top_by_every_age_band(ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most-rated movies for every age band code present, with its label."""
    counts = joined_counts(
        ratings, users, movies, user_attrs=["age_code"], user_filter=F.col("age_code").isNotNull()
    )
    ranked = _top_per(counts, ["age_code"], k)
    return ranked.select("age_code", decode_age_band("age_code").alias("age_band"), *COUNT_COLUMNS)


def top_by_every_occupation(ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most-rated movies for every occupation code present, with its label."""
    counts = joined_counts(
        ratings, users, movies, user_attrs=["occupation_code"], user_filter=F.col("occupation_code").isNotNull()
    )
    ranked = _top_per(counts, ["occupation_code"], k)
    return ranked.select("occupation_code", decode_occupation("occupation_code").alias("occupation"), *COUNT_COLUMNS)


def top_by_every_season(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K, tz: str = "UTC"
) -> DataFrame:
    """The k most-rated movies for each of the four seasons."""
    counts = joined_counts(ratings, users, movies, rating_attrs={"season": season_of("ts_epoch", tz)})
    return _top_per(counts, ["season"], k).select("season", *COUNT_COLUMNS)


def top_by_age_band_and_gender(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """The k most-rated movies for every (age band code, gender) pair present, values as given."""
    counts = joined_counts(
        ratings,
        users,
        movies,
        user_attrs=["age_code", "gender"],
        user_filter=F.col("age_code").isNotNull() & F.col("gender").isNotNull(),
    )
    return _top_per(counts, ["age_code", "gender"], k).select("age_code", "gender", *COUNT_COLUMNS)


def top_by_age_band_every_season(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K, tz: str = "UTC"
) -> DataFrame:
    """The k most-rated movies for every (age band code, season) pair present, all years pooled."""
    counts = joined_counts(
        ratings,
        users,
        movies,
        user_attrs=["age_code"],
        user_filter=F.col("age_code").isNotNull(),
        rating_attrs={"season": season_of("ts_epoch", tz)},
    )
    return _top_per(counts, ["age_code", "season"], k).select("age_code", "season", *COUNT_COLUMNS)


def signature_movies_per_segment(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_K,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """The k movies that each audience segment prefers most compared with everyone.

    A segment is one value of gender, age band or occupation code. ``lift`` is
    the segment's share of a movie's joined ratings over its share of all
    joined ratings; only movies with more than ``threshold`` joined ratings
    take part.
    """
    counts = joined_counts(ratings, users, movies, user_attrs=SEGMENT_ATTRIBUTES)
    values = [F.col(name).cast("string").alias(name) for name in SEGMENT_ATTRIBUTES]
    per_value = (
        counts.select("movie_id", "title", "n_ratings", *values)
        .unpivot(["movie_id", "title", "n_ratings"], SEGMENT_ATTRIBUTES, "attribute", "value")
        .groupBy("attribute", "value", "movie_id", "title")
        .agg(F.sum("n_ratings").alias("n_segment"))
    )
    # Read twice below: for the segments' sizes and for the movies.
    per_value = materialise(per_value)
    # Every joined rating has one value, null included, of each attribute.
    sizes = (
        per_value.groupBy("attribute", "value")
        .agg(F.sum("n_segment").alias("_size"))
        .withColumn("_all", F.sum("_size").over(Window.partitionBy("attribute")))
    )
    n_movie = F.sum("n_segment").over(Window.partitionBy("attribute", "movie_id", "title"))
    shares = (
        per_value.withColumn("_movie", n_movie)
        .where((F.col("_movie") > threshold) & F.col("value").isNotNull())
        .withColumn("_share", F.col("n_segment") / F.col("_movie"))
    )
    # Within a segment the share orders as the lift does, and equal fractions stay equal.
    order = [F.col("_share").desc(), F.col("n_segment").desc(), F.col("title").asc_nulls_first(), F.col("movie_id").asc()]
    best = top_k(shares, check_k(k), order, by=["attribute", "value"])
    lift = F.col("_share") / (F.col("_size") / F.col("_all"))
    return best.join(sizes, ["attribute", "value"]).select(
        "attribute", "value", "position", "movie_id", "title", "n_segment", lift.alias("lift")
    )


def top_by_release_decade(ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most-rated movies per release decade read from a final '(YYYY)' in the title."""
    counts = joined_counts(ratings, users, movies).withColumn("decade", release_decade("title"))
    ranked = _top_per(counts.where(F.col("decade").isNotNull()), ["decade"], k)
    return ranked.select("decade", *COUNT_COLUMNS)


def top_by_rating_month(ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most-rated movies in each UTC calendar month of rating time."""
    counts = joined_counts(
        ratings,
        users,
        movies,
        rating_attrs={"month_start": utc_month_start("ts_epoch")},
        rating_filter=F.col("ts_epoch").isNotNull(),
    )
    return _top_per(counts, ["month_start"], k).select("month_start", *COUNT_COLUMNS)


def _genre_totals(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n_ratings").alias("n_ratings"))


def genre_counts_by_season(ratings: DataFrame, users: DataFrame, movies: DataFrame, tz: str = "UTC") -> DataFrame:
    """Joined ratings per season and listed genre."""
    counts = joined_counts(
        ratings, users, movies, rating_attrs={"season": season_of("ts_epoch", tz)}, per_genre=True,
        listed_genres=GENRES,
    )
    return _genre_totals(counts, ["season", "genre"])


def genre_counts_by_age_band(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Joined ratings per age band code (null its own group) and listed genre."""
    counts = joined_counts(ratings, users, movies, user_attrs=["age_code"], per_genre=True, listed_genres=GENRES)
    return _genre_totals(counts, ["age_code", "genre"])


def occupation_genre_counts(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Joined ratings per occupation code (null its own group) and listed genre."""
    counts = joined_counts(
        ratings, users, movies, user_attrs=["occupation_code"], per_genre=True, listed_genres=GENRES
    )
    return _genre_totals(counts, ["occupation_code", "genre"])


def age_band_mean_by_genre(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Score count and mean per age band code (null its own group) and listed genre."""
    counts = joined_counts(
        ratings, users, movies, user_attrs=["age_code"], per_genre=True, listed_genres=GENRES, with_scores=True
    )
    sums = counts.groupBy("age_code", "genre").agg(
        F.sum("n_scores").alias("n_ratings"), F.sum("score_sum").alias("score_sum")
    )
    return sums.select("age_code", "genre", "n_ratings", mean_of(F.col("score_sum"), F.col("n_ratings")).alias("mean_rating"))


def genre_movie_counts(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Joined ratings per (genre, movie_id, title) for every genre piece found, before any cut."""
    counts = joined_counts(ratings, users, movies, per_genre=True, listed_genres=None)
    return counts.select("genre", "movie_id", "title", "n_ratings")


def gender_split_per_movie(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie, joined-rating counts and mean scores from users of gender M and of gender F."""
    counts = joined_counts(
        ratings, users, movies, user_attrs=["gender"], user_filter=F.col("gender").isin("M", "F"), with_scores=True
    )

    def part(g: str, c: str) -> Column:
        return F.sum(F.when(F.col("gender") == g, F.col(c)).otherwise(F.lit(0)))

    sums = counts.groupBy("movie_id", "title").agg(
        part("M", "n_ratings").alias("n_male"),
        part("F", "n_ratings").alias("n_female"),
        part("M", "n_scores").alias("_scores_m"),
        part("F", "n_scores").alias("_scores_f"),
        part("M", "score_sum").alias("_sum_m"),
        part("F", "score_sum").alias("_sum_f"),
    )
    return sums.select(
        "movie_id",
        "title",
        "n_male",
        "n_female",
        mean_of(F.col("_sum_m"), F.col("_scores_m")).alias("mean_male"),
        mean_of(F.col("_sum_f"), F.col("_scores_f")).alias("mean_female"),
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows, scores and two-decimal mean for every rated (movie_id, title), unfiltered."""
    return movie_score_stats(ratings, movies).select(
        "movie_id", "title", "n_rows", "n_ratings", "mean_rating", "avg_rating"
    )


def top_rated_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_K, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Within each listed genre, the best-rated movies with more than ``threshold`` scores."""
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("rating").alias("n_scores"), F.sum("rating").alias("score_sum"))
    )
    joined = per_movie.join(weighted_genres(movies, GENRES), "movie_id")
    stats = joined.select(
        "genre",
        "movie_id",
        "title",
        (F.col("n_scores") * F.col(WEIGHT)).alias("n_ratings"),
        format_score(mean_of(F.col("score_sum"), F.col("n_scores"))).alias("avg_rating"),
    )
    ranked = rank_best_rated(stats, check_k(k), threshold, by=["genre"])
    return ranked.select("genre", "position", "movie_id", "title", "avg_rating", "n_ratings")


def ratings_per_season(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Ratings rows per season, all years pooled; a null time counts as Winter."""
    return ratings.groupBy(season_of("ts_epoch", tz).alias("season")).agg(F.count(F.lit(1)).alias("n_ratings"))



def top_by_genre_and_season(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K, tz: str = "UTC"
) -> DataFrame:
    """For each season and listed genre, the movies ranked k or better by joined count, ties kept."""
    counts = joined_counts(
        ratings, users, movies, rating_attrs={"season": season_of("ts_epoch", tz)}, per_genre=True,
        listed_genres=GENRES,
    )
    ranked = top_k(counts, check_k(k), [F.col("n_ratings").desc()], by=["season", "genre"], ties=True, rank_col="rank")
    return ranked.select("season", "rank", "genre", "movie_id", "title", "n_ratings")


def top_rated_by_age_band(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Within each age band code, the best-rated movies with more than ``threshold`` joined scores."""
    counts = joined_counts(
        ratings, users, movies, user_attrs=["age_code"], user_filter=F.col("age_code").isNotNull(), with_scores=True
    )
    stats = counts.select(
        "age_code",
        "movie_id",
        "title",
        F.col("n_scores").alias("n_ratings"),
        format_score(mean_of(F.col("score_sum"), F.col("n_scores"))).alias("avg_rating"),
    )
    ranked = rank_best_rated(stats, check_k(k), threshold, by=["age_code"])
    return ranked.select(
        "age_code", decode_age_band("age_code").alias("age_band"), "position", "movie_id", "title", "avg_rating",
        "n_ratings",
    )


def top_by_rating_year(ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most-rated movies in each UTC calendar year of rating time."""
    counts = joined_counts(
        ratings,
        users,
        movies,
        rating_attrs={"year": F.year(utc_date("ts_epoch"))},
        rating_filter=F.col("ts_epoch").isNotNull(),
    )
    return _top_per(counts, ["year"], k).select("year", *COUNT_COLUMNS)


def rating_totals_all_segments(ratings: DataFrame, users: DataFrame, movies: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows, users and mean score for every combination of age band, gender, occupation and season, with all subtotals.

    ``grouped_by`` names the columns that a row is grouped by, so a null value
    is told apart from a column that a subtotal leaves out. Ratings are summed
    per user and season first; only these sums go into the 16 groupings.
    """
    columns = ["age_code", "gender", "occupation_code", "season"]
    rows = split_join(ratings.where(F.col("user_id").isNotNull()), weighted_movies(movies, attrs=()), "movie_id")
    scored = F.when(F.col("rating").isNotNull(), F.col(WEIGHT))
    per_user = rows.groupBy("user_id", season_of("ts_epoch", tz).alias("season")).agg(
        F.sum(WEIGHT).alias("_rows"), F.sum(scored).alias("_scores"), F.sum(F.col("rating") * scored).alias("_total")
    )
    known = split_join(per_user, weighted_users(users, SEGMENT_ATTRIBUTES), "user_id")
    total, scores = (F.sum(F.col(c) * F.col(WEIGHT)) for c in ("_total", "_scores"))
    return (
        known.cube(*columns)
        .agg(
            F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]).alias("grouped_by"),
            F.sum(F.col("_rows") * F.col(WEIGHT)).alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            (total / scores).alias("mean_rating"),
        )
        .select("grouped_by", *columns, "n_rows", "n_users", "mean_rating")
    )
