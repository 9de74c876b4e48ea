"""Songs, taste phases and rollups on small made-up histories, against plain versions of the same rules."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlens.operators.phases import best_phases, taste_change_points
from playlens.operators.plays import dedupe_plays, with_play_time
from playlens.operators.rollups import daily_summaries, listening_rollups, read_summaries, store_summaries
from playlens.operators.songs import track_songs
from playlens.sources.tables import read_listen_records


def test_songs_follow_titles_and_lengths(spark):
    tracks = [("b", "x", "Café  Noir ", 1000), ("a", "x", "café noir", 3000), ("c", "x", "CAFÉ NOIR", 5000),
              ("d", "x", "Café Noir", 7001), ("e", "y", "Café Noir", 1000), ("f", "x", "Cafe Noir", 1000),
              ("g", "x", None, 1000), ("h", "x", None, 1000), ("i", None, "t", 1), ("j", None, "t", 1), ("k", "x", "t", None)]
    got = track_songs(spark.createDataFrame(tracks, "track_id string, artist_id string, track_name string, track_duration_ms long"))
    assert dict(got.collect()) == {"a": "a", "b": "a", "c": "a"} | {name: name for name in "defghijk"}


def all_splits(weeks):
    """The cheapest split of a series by trying each; ties go to fewer phases, then earlier starts."""
    values = [value for week in weeks for value in week]
    variance = statistics.pvariance(values)

    def cost(starts):
        phases = [sum(weeks[a:b], []) for a, b in zip(starts, [*starts[1:], len(weeks)])]
        within = sum(len(phase) * statistics.pvariance(phase) for phase in phases)
        return round(within + variance * math.log(len(values)) * (len(starts) - 1), 6), len(starts), starts

    inner = range(1, len(weeks))
    return min(cost([0, *chosen]) for size in range(len(weeks)) for chosen in itertools.combinations(inner, size))[2]


@pytest.mark.parametrize("seed", range(60))
def test_phases_are_the_cheapest_of_all_splits(seed):
    pick = random.Random(seed)
    level = [pick.choice([20, 50, 80]) for _ in range(3)]
    weeks = [[level[i // 3] + pick.randint(-(seed % 7), seed % 7) for _ in range(pick.randint(1, 4))] for i in range(pick.randint(1, 9))]
    series = [np.array([f(week) for week in weeks]) for f in (len, sum, lambda week: sum(value * value for value in week))]
    assert best_phases(*series) == all_splits(weeks)


def test_phases_of_a_listener(spark):
    monday = date(2024, 1, 1)
    plays = [(1, f"{monday + timedelta(days=i)}T10:00:00Z", 20 if i < 28 else 80) for i in range(56)]
    plays += [(1, None, 5), (1, "2024-01-01T10:00:00Z", None), (2, "2024-01-03T10:00:00Z", 7), (None, "2024-01-03T10:00:00Z", 7)]
    got = taste_change_points(spark.createDataFrame(plays, "user_id long, played_at string, track_popularity long"))
    week = lambda i: monday + timedelta(weeks=i)
    assert {tuple(row) for row in got.collect()} == {
        (1, 1, week(0), week(3), 28, 20.0, None), (1, 2, week(4), week(7), 28, 80.0, 60.0),
        (2, 1, week(0), week(0), 1, 7.0, None), (None, 1, week(0), week(0), 1, 7.0, None)}


def test_rollups_stay_near_the_exact_figures(spark, data_root, workdir):
    plays = dedupe_plays(read_listen_records(spark, f"{data_root}/sf0.01"))
    store_summaries(daily_summaries(plays), workdir)
    exact = (with_play_time(plays).where("play_date IS NOT NULL").groupBy(F.trunc("play_date", "month").alias("month"))
             .agg(F.count("*").alias("plays"), F.count_distinct("track_id").alias("tracks"), F.count_distinct("user_id").alias("listeners"),
                  F.array_sort(F.collect_list("track_popularity")).alias("scores")).collect())
    got = {row["period_start"]: row for row in listening_rollups(read_summaries(spark, workdir)).where("period = 'month'").collect()}
    assert len(got) == len(exact) > 1
    for row in exact:
        estimate = got[row["month"]]
        assert estimate["plays"] == row["plays"]
        assert estimate["tracks_estimate"] == pytest.approx(row["tracks"], rel=0.05)
        assert estimate["listeners_estimate"] == pytest.approx(row["listeners"], rel=0.05)
        scores = np.array(row["scores"])
        for share, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert estimate[name] in scores
            assert (scores < estimate[name]).mean() <= share + 0.01 and (scores <= estimate[name]).mean() >= share - 0.01


def test_a_late_play_changes_its_own_summary_only(spark, workdir):
    plays = [(1, "2024-01-01T10:00:00Z", "t", None), (1, "2024-01-02T10:00:00Z", None, None)]
    schema = "user_id long, played_at string, track_id string, track_popularity long"
    store_summaries(daily_summaries(spark.createDataFrame(plays, schema)), workdir)
    files = lambda day: (read_summaries(spark, workdir).where(F.col("play_date") == f"2024-01-0{day}")
                         .select("_metadata.file_path", "_metadata.file_modification_time").collect())
    first, second = files(1), files(2)
    late = [*plays[1:], (2, "2024-01-02T11:00:00Z", "u", 40)]
    store_summaries(daily_summaries(spark.createDataFrame(late, schema)), workdir)
    assert first and files(1) == first and files(2) != second
    got = {row["period"]: row for row in listening_rollups(read_summaries(spark, workdir)).collect()}
    assert (got["week"]["plays"], got["week"]["tracks_estimate"], got["week"]["p50"]) == (3, 2, 40)
    assert {row["p50"] for row in listening_rollups(daily_summaries(spark.createDataFrame(plays, schema))).collect()} == {None}
