"""Several fetches a day, text that is almost JSON, CSV round trips and sketches."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from playlens.functions.columns import parse_json
from playlens.operators import ingest, landed, plays, taste
from playlens.schemas import ENDPOINT_PLAYS, ENDPOINT_TOP_TRACKS
from playlens.sources.csv_export import export_csv, read_csv


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":[1,2]} ', True), ('{"a":1,"a":2}', True), ("[]", True), (None, False), ("", False),
    ('{"a":1}{"a":2}', False), ('{"a":1} rest', False), ('{"a":1}]', False), ('{"a":1},{"a":2}', False), ('{"a":', False)])
def test_only_whole_json_texts_parse(spark, text, valid):
    row = spark.createDataFrame([(text,)], "text string").select(parse_json("text").isNotNull().alias("ok")).first()
    assert row["ok"] == valid


def fetched(user: int, hour: int, tracks: int, status: int = 200) -> list[tuple]:
    """One made-up fetch with the given number of plays and one top track."""
    play = lambda i: {"played_at": f"2024-03-29T0{hour}:00:0{i}.000Z", "track": {"id": f"t{hour}{i}", "name": "n"}}
    at = datetime(2024, 3, 29, hour)
    return [(user, at, ENDPOINT_PLAYS, 1, status, json.dumps({"items": [play(i) for i in range(tracks)]})),
            (user, at, ENDPOINT_TOP_TRACKS, 1, 200, json.dumps({"items": [{"id": "top", "name": "n"}]}))]


@pytest.fixture
def one_day(spark):
    return spark.createDataFrame(fetched(1, 7, 2) + fetched(1, 8, 3) + fetched(1, 9, 4, status=500),
                                 "user_id long, run_ts timestamp, endpoint string, page_no int, status int, body string")


def test_manifest_counts_each_fetch_of_a_day(one_day):
    got = {r["run_ts"].hour: (r["recent_count"], r["top_tracks_count"], r["ok"]) for r in ingest.ingest_manifest(one_day).collect()}
    assert got == {7: (2, 1, True), 8: (3, 1, True), 9: (0, 0, False)}


def test_csv_extracts_read_back_unchanged(spark, workdir):
    texts = ['say "hi"', "a,b", "line\nbreak", "", None, " padded ", "é漢", "plain"]
    rows = spark.range(400, numPartitions=5).select(
        "id", F.get(F.array(*map(F.lit, texts)), (F.col("id") % len(texts)).cast("int")).alias("text"))
    for name, table in (("full", rows), ("empty", rows.limit(0))):
        export_csv(spark, table, f"{workdir}/{name}")
        back = read_csv(spark, f"{workdir}/{name}", table.schema)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)
    assert spark.read.text(f"{workdir}/empty").count() == 1


def test_quarantined_lines_and_null_keys_change_no_type(spark):
    key = "raw/2024/03/22/top_tracks_2024-03-22_1.jsonl"
    lines = [{"source": "top_tracks_medium_term", "track_popularity": 5, "available_markets": None, "is_local": True},
             {"source": "top_tracks_medium_term", "track_popularity": "72"}]
    table = spark.createDataFrame([(key, i, json.dumps(x)) for i, x in enumerate(lines)], "object_key string, line_no int, line string")
    good = landed.loadable_lines(table)
    assert good.count() == 1 and good.columns == table.columns
    old = [("track_popularity", "bigint"), ("available_markets", "array<string>")]
    assert landed.evolve_columns(old, [("track_popularity", "bigint"), ("available_markets", None), ("new", None)]) == [*old, ("new", "string")]


def test_every_known_genre_is_learned(spark):
    genres = spark.createDataFrame([(f"a{i}", f"genre{i % 40:02}") for i in range(80)], "artist_id string, genre string")
    slots = {r.genre: r.slot for r in taste.genre_slots(genres).collect()}
    assert slots == {f"genre{i:02}": i for i in range(40)}
    assert taste.genre_slots(genres, 5).count() == 5


def test_reach_estimates_stay_near_the_exact_count(spark):
    listens = spark.range(60_000).select(F.col("id").alias("user_id"), F.when(F.col("id") < 50_000, "big").otherwise(
        F.concat(F.lit("small"), F.col("id") % 2000)).alias("artist_id"))
    got = {r["artist_id"]: r["listeners_estimate"] for r in plays.approx_artist_reach(listens).collect()}
    assert got["big"] == pytest.approx(50_000, rel=0.03) and got["small7"] == pytest.approx(5, abs=0.01)
