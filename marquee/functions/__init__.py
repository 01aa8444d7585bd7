"""Column functions: scores, calendar fields in UTC, code labels, genres, titles and text fields."""
