"""Declared table schemas, code tables and vocabularies of the rating data.

Every reader in the package applies these schemas instead of inferring types,
so a column keeps one type whatever the data holds.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("ts_epoch", T.LongType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_code", T.IntegerType()),
        T.StructField("occupation_code", T.IntegerType()),
        T.StructField("zip", T.StringType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

# Ratings from a client, each with the UTC day of the delivery that brought it.
RATING_FEED = T.StructType([T.StructField("delivered_on", T.DateType()), *RATINGS])

LANDING_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "ratings": RATINGS,
    "users": USERS,
    "movies": MOVIES,
    "landing_lines": LANDING_LINES,
    "rating_feed": RATING_FEED,
}

# Age band codes of the users file and their labels.
AGE_BANDS = {
    1: "Under 18",
    18: "18-24",
    25: "25-34",
    35: "35-44",
    45: "45-49",
    50: "50-55",
    56: "56+",
}
AGE_FALLBACK_PREFIX = "Unknown Age Range "

# Occupation codes of the users file and their labels.
OCCUPATIONS = {
    0: "other or not specified",
    1: "academic/educator",
    2: "artist",
    3: "clerical/admin",
    4: "college/grad student",
    5: "customer service",
    6: "doctor/health care",
    7: "executive/managerial",
    8: "farmer",
    9: "homemaker",
    10: "K-12 student",
    11: "lawyer",
    12: "programmer",
    13: "retired",
    14: "sales/marketing",
    15: "scientist",
    16: "self-employed",
    17: "technician/engineer",
    18: "tradesman/craftsman",
    19: "unemployed",
    20: "writer",
}
OCCUPATION_FALLBACK_PREFIX = "Unknown Occupation "

# The two gender values the reports list separately.
GENDERS = ("M", "F")

# The 18 genres the per-genre reports cover, in report order.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
GENRE_SEPARATOR = "|"

# Seasons by month of the year: 3-5, 6-8, 9-11, and everything else.
SEASONS = ("Spring", "Summer", "Autumn", "Winter")

# Delivered text files: field separator and field order per file.
FIELD_SEPARATOR = "::"
DELIVERED_FILES = {
    "users.dat": USERS,
    "movies.dat": MOVIES,
    "ratings.dat": RATINGS,
}
