"""Songs: tracks that are the same recording under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Two copies of a recording may differ this much in length.
SAME_LENGTH_MS = 2000


@F.pandas_udf(StringType())
def plain_title(titles: pd.Series) -> pd.Series:
    """Titles without differences in case, white space or the way accents are composed."""
    return titles.map(lambda title: unicodedata.normalize("NFC", " ".join(title.lower().split())), na_action="ignore")


def track_songs(tracks: DataFrame, tolerance_ms: int = SAME_LENGTH_MS) -> DataFrame:
    """(track_id, song_id) for tracks (track_id, artist_id, track_name, track_duration_ms), one row each.

    Tracks of one artist and title belong together if their lengths are at most ``tolerance_ms``
    apart, directly or through others: sorted by length, a song ends at the first larger gap. A
    track that lacks one of the three is a song of its own. A song is named by its least track id.
    """
    known = F.col("artist_id").isNotNull() & F.col("track_name").isNotNull() & F.col("track_duration_ms").isNotNull()
    alike = ["artist_id", "title", F.when(~known, F.col("track_id"))]
    by_length = Window.partitionBy(*alike).orderBy("track_duration_ms", "track_id")
    gap = F.col("track_duration_ms") - F.lag("track_duration_ms").over(by_length) > tolerance_ms
    tracks = tracks.withColumn("title", plain_title("track_name"))
    numbered = tracks.withColumn("starts", gap.cast("int")).withColumn("number", F.coalesce(F.sum("starts").over(by_length), F.lit(0)))
    return numbered.select("track_id", F.min("track_id").over(Window.partitionBy(*alike, "number")).alias("song_id"))


def song_play_counts(plays: DataFrame) -> DataFrame:
    """Per song: its name and artist, and its tracks, albums, plays and listeners."""
    plays = plays.where(F.col("track_id").isNotNull())
    described = ["artist_id", "track_name", "track_duration_ms"]
    tracks = plays.groupBy("track_id").agg(*[F.max(name).alias(name) for name in described])
    songs = track_songs(tracks)
    counts = (plays.groupBy("track_id", "album_id", "user_id").agg(F.count("*").alias("plays")).join(songs, "track_id")
              .groupBy("song_id").agg(F.count_distinct("track_id").alias("tracks"), F.count_distinct("album_id").alias("albums"),
                                      F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners")))
    names = tracks.select(F.col("track_id").alias("song_id"), "artist_id", "track_name")
    return counts.join(names, "song_id").select("song_id", "artist_id", "track_name", "tracks", "albums", "plays", "listeners")
