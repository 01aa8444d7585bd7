"""Column functions, including odd inputs and a session zone far from UTC."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.codes import decode_age_band, decode_occupation
from marquee.functions.scores import format_score, score_value
from marquee.functions.time import local_time, month_of, season_of, utc_instant, utc_month_start
from marquee.functions.titles import release_decade, release_year, title_issues


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


def test_season_boundaries_in_utc(spark):
    # 951868800 is 2000-03-01 00:00:00 UTC but still February in the session zone.
    cases = {951868800: "Spring", 951868799: "Winter", None: "Winter", -1: "Winter", 99999999999: "Autumn"}
    for ts, want in cases.items():
        assert one(spark, season_of("t"), "t long", ts) == want
    assert one(spark, season_of("t", "America/Denver"), "t long", 951868800) == "Winter"
    assert one(spark, month_of("t"), "t long", -1) == 12


def test_times_beyond_any_timestamp(spark):
    # 146097 days, after which the calendar repeats, added 730,000 times to a day in March.
    far = 951868800 + 730_000 * 146_097 * 86400
    assert one(spark, season_of("t"), "t long", far) == "Spring"
    for ts in (far, 999999999999999999, 2**63 - 1, -(2**63)):
        assert one(spark, month_of("t"), "t long", ts) in range(1, 13)
        assert one(spark, utc_month_start("t"), "t long", ts) is None
        assert one(spark, utc_instant("t"), "t long", ts) is None
        assert one(spark, local_time("t", "America/Denver"), "t long", ts) is None
        assert one(spark, month_of("t", "America/Denver"), "t long", ts) in range(1, 13)
    # Denver keeps standard time on 1 March, seven hours behind, however far away the year is.
    for shift in (0, -7 * 3600, 7 * 3600 - 1, 7 * 3600):
        want = "Spring" if shift == 7 * 3600 else "Winter"
        assert one(spark, season_of("t", "America/Denver"), "t long", far + shift) == want
        assert one(spark, season_of("t", "America/Denver"), "t long", 951868800 + shift) == want


def test_month_start_is_an_instant(spark):
    got = spark.createDataFrame([(951868799,)], "t long").select(F.unix_seconds(utc_month_start("t"))).first()[0]
    assert got == 949363200


def test_score_formatting_rounds_half_to_even_on_the_double(spark):
    assert one(spark, format_score(F.col("x")), "x double", 4.125) == "4.12"
    assert one(spark, format_score(F.col("x")), "x double", 4.135) == "4.13"
    assert one(spark, format_score(F.col("x")), "x double", None) is None
    assert one(spark, score_value(F.col("s")), "s string", "1,234.50") == 1234.5


def test_code_labels_and_fallbacks(spark):
    assert one(spark, decode_age_band("c"), "c int", 18) == "18-24"
    assert one(spark, decode_age_band("c"), "c int", 17) == "Unknown Age Range 17"
    assert one(spark, decode_age_band("c"), "c int", None) is None
    assert one(spark, decode_occupation("c"), "c int", 0) == "other or not specified"
    assert one(spark, decode_occupation("c"), "c int", -1) == "Unknown Occupation -1"


def test_release_year_and_title_issues(spark):
    assert one(spark, release_year("t"), "t string", " Ledger, The (2007) ") == 2007
    assert one(spark, release_decade("t"), "t string", "Harbor (1999)") == 1990
    assert one(spark, release_year("t"), "t string", "No Year") is None
    assert one(spark, title_issues("t"), "t string", None) == ["null"]
    assert one(spark, title_issues("t"), "t string", " Caf� " + "x" * 200) == [
        "replacement_char", "padded", "long", "no_year"]
    assert one(spark, title_issues("t"), "t string", "Fine (2001)") == []
