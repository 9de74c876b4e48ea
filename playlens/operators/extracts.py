"""Dashboard extracts: the detail, the summary and each listener's latest top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.operators.views import curated_tracks
from playlens.schemas import TOP_ARTISTS, TOP_TRACKS
from playlens.session import stored

PATTERN_COLUMNS = [
    "dt", "track_name", "artist_name", "track_popularity", "track_duration_minutes",
    "popularity_tier", "is_explicit", "region", "album_name", "release_year", "played_at",
]


def listening_patterns(df: DataFrame) -> DataFrame:
    """Curated plays and snapshot rows, newest day then newest play first, NULLs last."""
    return curated_tracks(df).select(*PATTERN_COLUMNS).orderBy(
        F.desc_nulls_last("dt"), F.desc_nulls_last("played_at"))


def latest_snapshot_rows(df: DataFrame, source: str) -> DataFrame:
    """Each listener's rows of one feed from its newest snapshot, exact copies once.

    The newest snapshot per listener is a small aggregate joined back, so no
    task has to hold all of one listener's history. It is stored, so that Spark knows how
    small it is and need not shuffle the whole history to join it.
    """
    rows = df.where(F.col("source") == source)
    newest = stored(rows.groupBy("user_id").agg(F.max("snapshot_ts").alias("snapshot_ts")), "newest-snapshots")
    return rows.join(newest, on=["user_id", "snapshot_ts"], how="left_semi").dropDuplicates()


def _top_k(rows: DataFrame, order, k: int) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def latest_top_artists(df: DataFrame, k: int = 50) -> DataFrame:
    """Each listener's newest top-artist list, at most ``k`` ranked by popularity."""
    rows = latest_snapshot_rows(df, TOP_ARTISTS)
    ranked = _top_k(rows, [F.desc_nulls_last("artist_popularity"), F.asc_nulls_last("artist_id"),
                           F.asc_nulls_last("artist_name")], k)
    return ranked.select(
        "user_id", "rank", "artist_name", "artist_popularity", "artist_followers", "primary_genre",
        C.genre_clean("primary_genre").alias("genre_clean"))


def latest_top_tracks(df: DataFrame, k: int = 50) -> DataFrame:
    """Each listener's newest top-track list, at most ``k`` ranked by popularity."""
    rows = latest_snapshot_rows(df, TOP_TRACKS)
    ranked = _top_k(rows, [F.desc_nulls_last("track_popularity"), F.asc_nulls_last("track_id"),
                           F.asc_nulls_last("track_name")], k)
    return ranked.select(
        "user_id", "rank", "track_name", "artist_name", "track_popularity", "track_duration_minutes",
        "popularity_tier", "release_year", "album_name")
