"""Runnable jobs: each reads a folder of Parquet tables and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds
``ratings.parquet``, ``users.parquet``, ``movies.parquet`` and
``landing_lines.parquet``, and returns a lazy DataFrame with the job's default
parameters. The DataFrame-level functions they call take the parameters.

Jobs that write tables or report files, or keep a stream's state, take the
folder for them as ``store``; a stream continues where it stopped if it gets
the same one again. Without it they use a new folder in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import graph
from marquee.plans import activity, approximate, cleaning, delivery, leniency, lockstep, merging, models, opinions, profiles
from marquee.plans import quality, recommend, refresh, reports, segments, similar, suite, trending
from marquee.sources.runs import write_run
from marquee.sources.storage import materialise, scratch_path
from marquee.sources.tables import table_path
from marquee.streaming import feed as feeds
from marquee.streaming import queries as streams
from marquee.streaming.runner import read_stream
from marquee.sources.tables import load_tables, read_table


def top_rated_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Best-rated movies with more than 500 scores (k=10)."""
    return reports.top_rated_overall(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


def top_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies among users of age band code 18."""
    return reports.top_by_age_band(*load_tables(spark, folder))


def top_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies among ratings made in Spring (UTC)."""
    return reports.top_by_season(*load_tables(spark, folder))


def top_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies among users of occupation code 7."""
    return reports.top_by_occupation(*load_tables(spark, folder))


def top_per_gender(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies for gender M and for gender F."""
    return reports.top_per_gender(*load_tables(spark, folder))


def top_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Movies ranked 10 or better by count in each of the 18 genres, ties kept."""
    return reports.top_per_genre(*load_tables(spark, folder))


def report_suite(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """All six reports with k=10, labelled by output folder name and written as 24 CSV folders."""
    return suite.run_report_suite(*load_tables(spark, folder), store or scratch_path(spark, "report_suite"))


def _tables(spark: SparkSession, folder: str):
    return load_tables(spark, folder)


def top_by_every_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies for every age band code present."""
    return segments.top_by_every_age_band(*_tables(spark, folder))


def top_by_every_season(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies for each season (UTC)."""
    return segments.top_by_every_season(*_tables(spark, folder))


def top_by_every_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies for every occupation code present."""
    return segments.top_by_every_occupation(*_tables(spark, folder))


def top_by_age_band_and_gender(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies for every (age band code, gender) pair present."""
    return segments.top_by_age_band_and_gender(*_tables(spark, folder))


def top_by_age_band_every_season(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies for every (age band code, season) pair (UTC)."""
    return segments.top_by_age_band_every_season(*_tables(spark, folder))


def signature_movies_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 movies that each gender, age band and occupation prefers most compared with everyone."""
    return segments.signature_movies_per_segment(*_tables(spark, folder))


def top_by_release_decade(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies per release decade."""
    return segments.top_by_release_decade(*_tables(spark, folder))


def top_by_rating_month(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies per UTC calendar month of rating time."""
    return segments.top_by_rating_month(*_tables(spark, folder))


def genre_counts_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Joined ratings per season and listed genre."""
    return segments.genre_counts_by_season(*_tables(spark, folder))


def genre_counts_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Joined ratings per age band code and listed genre."""
    return segments.genre_counts_by_age_band(*_tables(spark, folder))


def occupation_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Joined ratings per occupation code and listed genre."""
    return segments.occupation_genre_counts(*_tables(spark, folder))


def age_band_mean_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Score count and mean per age band code and listed genre."""
    return segments.age_band_mean_by_genre(*_tables(spark, folder))


def genre_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Joined ratings per genre piece and movie, before any cut."""
    return segments.genre_movie_counts(*_tables(spark, folder))


def gender_split_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie, counts and mean scores from users of gender M and F."""
    return segments.gender_split_per_movie(*_tables(spark, folder))


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, scores and mean for every rated movie."""
    return segments.movie_rating_stats(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


def top_rated_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Best-rated movies with more than 500 scores within each listed genre."""
    return segments.top_rated_per_genre(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


def ratings_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows per season (UTC), all years pooled."""
    return segments.ratings_per_season(read_table(spark, folder, "ratings"))


def enriched_ratings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Joined ratings with decoded labels and season, written as a table."""
    rows = profiles.enriched_ratings(*_tables(spark, folder))
    return write_run(rows, store or scratch_path(spark, "enriched_ratings"))


def decode_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Users with decoded age band and occupation labels."""
    return profiles.decode_user_profiles(read_table(spark, folder, "users"))


def user_activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: rows, scores, mean, distinct movies, first and last time."""
    return activity.user_activity_stats(read_table(spark, folder, "ratings"))


def most_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 users with the most ratings rows."""
    return activity.most_active_users(read_table(spark, folder, "ratings"))


def monthly_rating_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month: rows, distinct users and movies, mean score."""
    return activity.monthly_rating_volume(read_table(spark, folder, "ratings"))


def rating_histogram_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: counts per star, out-of-range and missing scores."""
    return activity.rating_histogram_per_movie(read_table(spark, folder, "ratings"))


def rating_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per score value, null and out-of-range values included."""
    return activity.rating_value_distribution(read_table(spark, folder, "ratings"))


def latest_rating_per_user_movie(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The current rating per (user, movie), written as a table."""
    rows = activity.latest_rating_per_user_movie(read_table(spark, folder, "ratings"))
    return write_run(rows, store or scratch_path(spark, "latest_rating_per_user_movie"))


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows no rating refers to."""
    return activity.unrated_movies(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings whose user or movie is missing."""
    return quality.orphan_ratings(*_tables(spark, folder))


def duplicate_user_keys(spark: SparkSession, folder: str) -> DataFrame:
    """User ids carried by more than one users row."""
    return quality.duplicate_user_keys(read_table(spark, folder, "users"))


def duplicate_movie_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids carried by more than one movies row."""
    return quality.duplicate_movie_keys(read_table(spark, folder, "movies"))


def repeated_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows occurring more than once."""
    return quality.repeated_rating_rows(read_table(spark, folder, "ratings"))


def invalid_rating_values(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows with a missing or out-of-range score."""
    return quality.invalid_rating_values(read_table(spark, folder, "ratings"))


def unknown_codes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Users rows with unknown gender, age or occupation codes."""
    return quality.unknown_codes_audit(read_table(spark, folder, "users"))


def genre_vocabulary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Genre pieces outside the 18 listed genres."""
    return quality.genre_vocabulary_audit(read_table(spark, folder, "movies"))


def title_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies rows with a defective title."""
    return quality.title_anomalies(read_table(spark, folder, "movies"))


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every known defect across the four tables."""
    return quality.data_quality_summary(*_tables(spark, folder), read_table(spark, folder, "landing_lines"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def load_delivered_ratings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Typed rows of accepted delivered ratings lines, written as a table next to the rejected lines."""
    return delivery.load_file_kind(_lines(spark, folder), "ratings.dat", store or scratch_path(spark, "deliveries"))


def load_delivered_users(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Typed rows of accepted delivered users lines, written as a table next to the rejected lines."""
    return delivery.load_file_kind(_lines(spark, folder), "users.dat", store or scratch_path(spark, "deliveries"))


def load_delivered_movies(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Typed rows of accepted delivered movies lines, written as a table next to the rejected lines."""
    return delivery.load_file_kind(_lines(spark, folder), "movies.dat", store or scratch_path(spark, "deliveries"))


def quarantine_delivered_lines(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rejected delivered lines with their reason, written next to the typed tables in ``store``."""
    return delivery.load_quarantine(_lines(spark, folder), store or scratch_path(spark, "deliveries"))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of each field position of every delivered file."""
    return delivery.infer_column_types(_lines(spark, folder))


def load_delivered_inferred(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fields of every delivered file with inferred types; each file is also written as a table."""
    delivery.write_inferred(_lines(spark, folder), store or scratch_path(spark, "inferred_tables"))
    return delivery.load_delivered_inferred(_lines(spark, folder))


def report_suite_from_delivery(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The report suite for every delivered folder, labelled by folder and written as 24 CSV folders each.

    Rejected lines are written next to the reports, as a table ``quarantine``.
    """
    store = store or scratch_path(spark, "delivery_reports")
    delivery.load_quarantine(_lines(spark, folder), store)
    reports = materialise(delivery.report_suite_from_delivery(_lines(spark, folder)))
    delivery.write_delivery_reports(reports, store)
    return reports


def merge_deliveries_and_report(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The report suite over the tables with all deliveries merged in; writes the tables and 24 CSV folders.

    ``folder`` may hold the tables that an earlier run wrote, whose deliveries then count only once.
    """
    store = store or scratch_path(spark, "merged")
    names = ("ratings", "users", "movies")
    standing = [merging.read_standing(spark, folder, name) for name in names]
    merged = merging.merge_deliveries(*standing, _lines(spark, folder))
    tables = [write_run(table, table_path(store, name)) for name, table in zip(names, merged)]
    return suite.run_report_suite(*tables, f"{store}/reports")


def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return approximate.approx_distinct_raters_per_movie(read_table(spark, folder, "ratings"))


def approx_median_rating_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median score per movie."""
    return approximate.approx_median_rating_per_movie(read_table(spark, folder, "ratings"))


def approx_heavy_hitter_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies holding at least 1% of all ratings."""
    return approximate.approx_heavy_hitter_movies(read_table(spark, folder, "ratings"))


def approx_distinct_users_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per (age band code, gender)."""
    return approximate.approx_distinct_users_per_segment(*_tables(spark, folder))


def user_movie_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected communities of users linked through movies they both rated."""
    return graph.user_movie_components(read_table(spark, folder, "ratings"))


def rating_matrix_factors(spark: SparkSession, folder: str) -> DataFrame:
    """User and movie factor vectors learned with ALS."""
    return models.rating_matrix_factors(read_table(spark, folder, "ratings"))


def recommend_unseen_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 movies with the highest expected score that each user has not rated yet."""
    return recommend.recommend_unseen_movies(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


def predict_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted scores of 2024 ratings from earlier ones."""
    return models.predict_rating(*_tables(spark, folder))


def _ratings_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(spark, table_path(folder, "ratings"), "ratings")


def stream_daily_movie_counts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ratings per movie and UTC day, kept by a stream over the ratings."""
    return streams.stream_daily_movie_counts(_ratings_stream(spark, folder), store or scratch_path(spark, "daily_counts"))


def stream_dedup_ratings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each distinct ratings row once, from a stream."""
    return streams.stream_dedup_ratings(_ratings_stream(spark, folder), store or scratch_path(spark, "dedup"))


def stream_season_counts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Running counts per season and movie."""
    return streams.stream_season_counts(_ratings_stream(spark, folder), store or scratch_path(spark, "season_counts"))


def stream_most_rated_running(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Running top 10 movies by ratings rows."""
    return streams.stream_most_rated_running(_ratings_stream(spark, folder), store or scratch_path(spark, "most_rated"))


def stream_top_rated_overall(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Best-rated list kept up to date from a ratings stream."""
    return streams.stream_top_rated_overall(
        _ratings_stream(spark, folder), read_table(spark, folder, "movies"), store or scratch_path(spark, "top_rated")
    )


def stream_top_per_genre(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Per-genre most-rated lists kept up to date from a ratings stream."""
    return streams.stream_top_per_genre(
        _ratings_stream(spark, folder),
        read_table(spark, folder, "users"),
        read_table(spark, folder, "movies"),
        store or scratch_path(spark, "top_per_genre"),
    )


def stream_weekly_trending_sliding(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Top 3 movies per seven-day window sliding by a day."""
    return streams.stream_weekly_trending_sliding(_ratings_stream(spark, folder), store or scratch_path(spark, "trending"))


def stream_user_sessions(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rating sessions per user (gaps of at most 30 minutes)."""
    return streams.stream_user_sessions(_ratings_stream(spark, folder), store or scratch_path(spark, "sessions"))


def stream_late_rating_watermark(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Daily counts per movie that drop ratings later than the watermark allows."""
    return streams.stream_late_rating_watermark(_ratings_stream(spark, folder), store or scratch_path(spark, "late"))


def stream_landing_validation(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Accepted and rejected delivered lines per file, counted as they land."""
    lines = read_stream(spark, table_path(folder, "landing_lines"), "landing_lines")
    return streams.stream_landing_validation(lines, store or scratch_path(spark, "landing"))


def top_by_genre_and_season(spark: SparkSession, folder: str) -> DataFrame:
    """Movies ranked 10 or better per (season, listed genre), ties kept."""
    return segments.top_by_genre_and_season(*_tables(spark, folder))


def top_rated_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Best-rated movies with more than 500 joined scores within each age band code."""
    return segments.top_rated_by_age_band(*_tables(spark, folder))


def top_by_rating_year(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most-rated movies per UTC calendar year of rating time."""
    return segments.top_by_rating_year(*_tables(spark, folder))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Rating sessions per user (gaps of at most 30 minutes), from the whole table."""
    return activity.user_sessions(read_table(spark, folder, "ratings"))


def user_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Users of each starting month who still rate some months later."""
    return activity.user_retention_by_cohort(read_table(spark, folder, "ratings"))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For each movie the 10 others whose raters overlap most with its own."""
    return similar.similar_movies(read_table(spark, folder, "ratings"))


def previous_rating_per_feed_row(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the rating feed with what the same user last thought of that movie."""
    return opinions.previous_rating_per_feed_row(read_table(spark, folder, "rating_feed"), read_table(spark, folder, "ratings"))


def rating_shifts_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a movie's mean score shifts lastingly."""
    return opinions.rating_shifts_per_movie(read_table(spark, folder, "ratings"))


def _feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(spark, table_path(folder, "rating_feed"), "rating_feed")


def stream_resent_ratings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ratings that clients sent again, found as the feed arrives."""
    return feeds.stream_resent_ratings(_feed_stream(spark, folder), store or scratch_path(spark, "resent"))


def stream_feed_daily_counts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ratings per movie and UTC day that the feed brought within a week."""
    return feeds.stream_feed_daily_counts(_feed_stream(spark, folder), store or scratch_path(spark, "feed_counts"))


def lockstep_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users who gave the same scores to three or more movies within five minutes of each other."""
    return lockstep.lockstep_raters(read_table(spark, folder, "ratings"))


def rating_totals_all_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, raters and mean score for every combination of segments, with all subtotals."""
    return segments.rating_totals_all_segments(*_tables(spark, folder))


def approx_distinct_raters_per_month_span(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Estimated number of different raters in every span of months; writes the monthly sketches it is read from."""
    sketches = approximate.monthly_rater_sketches(read_table(spark, folder, "ratings"))
    return approximate.approx_distinct_raters_per_month_span(write_run(sketches, store or scratch_path(spark, "raters")))


def movies_loved_together(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 pairs, triples and quadruples of movies that most users gave five stars."""
    return similar.movies_loved_together(read_table(spark, folder, "ratings"))


def clean_report_suite(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The report suite over clean copies of the tables; writes the copies and 24 CSV folders."""
    store = store or scratch_path(spark, "clean")
    cleaned = cleaning.clean_tables(*load_tables(spark, folder))
    tables = [write_run(table, table_path(store, name)) for name, table in zip(("ratings", "users", "movies"), cleaned)]
    return suite.run_report_suite(*tables, f"{store}/reports")


def trending_movies_by_day(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The 10 movies that trend after each delivery of the rating feed; a vote counts half after a week."""
    return trending.trending_movies_by_day(read_table(spark, folder, "rating_feed"), store or scratch_path(spark, "trending_by_day"))


def refresh_reports_daily(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """What each delivery of the rating feed changes in the report suite, which is kept current in ``store``."""
    feed = read_table(spark, folder, "rating_feed")
    return refresh.refresh_reports_daily(*load_tables(spark, folder), feed, store or scratch_path(spark, "refreshed"))


def leniency_adjusted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score of each movie, and the same with strict and lenient raters evened out."""
    return leniency.leniency_adjusted_scores(read_table(spark, folder, "ratings"))
