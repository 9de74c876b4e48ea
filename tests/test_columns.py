"""Edge cases of the scalar column expressions, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.functions import columns as C


def _one_col(spark, values, dtype):
    schema = T.StructType([T.StructField("v", dtype, True)])
    return spark.createDataFrame([(v,) for v in values], schema)


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_popularity_tier_boundaries(spark, ansi):
    scores = [100, 80, 79, 60, 59, 40, 39, 0, None]
    df = _one_col(spark, scores, T.LongType()).select("v", C.popularity_tier("v").alias("t"))
    got = {r.v: r.t for r in df.collect()}
    assert got == {100: "High", 80: "High", 79: "Medium", 60: "Medium", 59: "Low",
                   40: "Low", 39: "Unknown", 0: "Unknown", None: "Unknown"}


def test_release_decade_has_no_upper_bound_and_null_is_earliest(spark, ansi):
    years = [2031, 2020, 2019, 2010, 2009, 2000, 1999, 1990, 1989, 1980, 1979, None]
    df = _one_col(spark, years, T.IntegerType()).select("v", C.release_decade("v").alias("d"))
    got = {r.v: r.d for r in df.collect()}
    assert got[2031] == "2020s" and got[2020] == "2020s" and got[2019] == "2010s"
    assert got[2000] == "2000s" and got[1999] == "1990s" and got[1980] == "1980s"
    assert got[1979] == "Pre-1980s" and got[None] == "Pre-1980s"


def test_release_year_accepts_partial_dates_and_rejects_junk(spark, ansi):
    texts = ["1999", "1999-06", "1999-06-30", "2024-12-31", "2025-01-01", "1899-12-31",
             "1900-01-01", "0000", "1999-02-30", "junk", "", None, "99-01-01"]
    df = _one_col(spark, texts, T.StringType()).select("v", C.release_year("v", "2024-12-31").alias("y"))
    got = {r.v: r.y for r in df.collect()}
    assert got["1999"] == 1999 and got["1999-06"] == 1999 and got["1999-06-30"] == 1999
    assert got["2024-12-31"] == 2024 and got["1900-01-01"] == 1900
    for bad in ["2025-01-01", "1899-12-31", "0000", "1999-02-30", "junk", "", None, "99-01-01"]:
        assert got[bad] is None, bad


def test_release_year_without_lower_bound(spark):
    df = _one_col(spark, ["1899-05-01", "2030"], T.StringType())
    got = {r.v: r.y for r in df.select("v", C.release_year("v", "2024-12-31", lo=None).alias("y")).collect()}
    assert got == {"1899-05-01": 1899, "2030": None}


def test_genre_count_and_primary_genre(spark, ansi):
    df = _one_col(spark, [None, [], ["pop"], ["rock", "indie"]], T.ArrayType(T.StringType()))
    rows = df.select(C.genre_count("v").alias("n"), C.primary_genre("v").alias("g")).collect()
    assert [(r.n, r.g) for r in rows] == [(-1, None), (0, None), (1, "pop"), (2, "rock")]


def test_region_prefers_country_then_first_market(spark, ansi):
    schema = "c string, m array<string>"
    df = spark.createDataFrame([("AR", ["US"]), (None, ["US", "MX"]), (None, []), (None, None)], schema)
    got = [r[0] for r in df.select(C.derive_region("c", "m")).collect()]
    assert got == ["AR", "US", None, None]


def test_event_date_reads_utc_and_does_not_fall_back_on_bad_text(spark):
    schema = "p string, s string"
    df = spark.createDataFrame([
        ("2024-03-01T23:30:00.000Z", None),
        ("2024-03-01T23:30:00-05:00", None),      # 04:30 UTC the next day
        (None, "2024-02-10T00:00:00Z"),
        ("not a time", "2024-02-10T00:00:00Z"),
        (None, None),
    ], schema)
    got = [r[0] for r in df.select(C.event_date("p", "s")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 2, 10), None, None]


def test_artist_credit_is_empty_text_without_artists(spark):
    schema = "a array<struct<id:string,name:string>>"
    df = spark.createDataFrame([([("1", "A"), ("2", "B, Jr.")],), ([],), (None,)], schema)
    rows = df.select(C.artist_credit("a").alias("c"), C.lead_artist("a").getField("id").alias("i")).collect()
    assert [(r.c, r.i) for r in rows] == [("A, B, Jr.", "1"), ("", None), ("", None)]


def test_next_cursor(spark):
    urls = ["https://host/v1/me/following?type=artist&after=abc123&limit=50",
            "https://host/v1/me/following?after=xyz", "https://host/v1/me/following?after=&x=1", None]
    got = [r[0] for r in _one_col(spark, urls, T.StringType()).select(C.next_cursor("v")).collect()]
    assert got == ["abc123", "xyz", None, None]


def test_snapshot_stamp_and_landing_key(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 7, 0, 59, 999000), dt.date(2024, 3, 5))], "ts timestamp, d date")
    row = df.select(C.snapshot_stamp("ts").alias("s"),
                    C.landing_key("d", F.lit("top_tracks"), F.lit(42)).alias("k")).first()
    assert row.s == "2024-03-05T07:00:59Z"
    assert row.k == "raw/2024/03/05/top_tracks_2024-03-05_42.jsonl"


def test_rounded_mean_rounds_exact_halves_away_from_zero(spark):
    # 1.005 is not representable as a double; the integral arithmetic still rounds it up.
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (0, 0), (-201, 200), (300, 4)], "s long, n long")
    got = [r[0] for r in df.select(C.rounded_mean("s", "n")).collect()]
    assert got == [1.01, 0.33, 0.67, None, -1.01, 75.0]


def test_rounded_mean_with_divisor(spark):
    df = spark.createDataFrame([(90000, 1), (210000, 2)], "s long, n long")
    got = [r[0] for r in df.select(C.rounded_mean("s", "n", divisor=60000)).collect()]
    assert got == [1.5, 1.75]


def test_duration_minutes_is_unrounded(spark):
    df = _one_col(spark, [200000, None], T.LongType())
    got = [r[0] for r in df.select(C.duration_minutes("v")).collect()]
    assert got[0] == pytest.approx(200000 / 60000.0, rel=0, abs=1e-15) and got[1] is None
