"""Enrichment of raw records into the processed record, and row filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions import columns as C
from playlens.schemas import PROCESSED_COLUMNS

# Reporting date of the listening history: release years after its year are
# treated as invalid.
REPORT_AS_OF = "2024-12-31"


def enrich(raw: DataFrame, as_of=REPORT_AS_OF, genre_missing: int | None = -1) -> DataFrame:
    """Add the eight analysis columns to every raw record and drop the market list.

    Keeps every row, duplicates included. ``dt`` is the UTC date of the play,
    else of the snapshot; ``region`` the listener's country, else the track's
    first market; ``release_year`` a real release year in 1900..year(as_of).
    """
    derived = {
        "dt": C.event_date("played_at", "snapshot_ts"),
        "region": C.derive_region("user_country", "available_markets"),
        "track_duration_minutes": C.duration_minutes("track_duration_ms"),
        "release_year": C.release_year("release_date", as_of),
        "is_explicit": F.col("track_explicit"),
        "popularity_tier": C.popularity_tier("track_popularity"),
        "primary_genre": C.primary_genre("artist_genres"),
        "genre_count": C.genre_count("artist_genres", genre_missing),
    }
    return raw.withColumns(derived).select(*PROCESSED_COLUMNS)


def filter_required(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows where every named column is non-NULL; empty strings pass."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def filter_source(df: DataFrame, sources: Iterable[str]) -> DataFrame:
    """Rows of the given feeds, by exact tag (a partition filter on the processed table)."""
    return df.where(F.col("source").isin(list(sources)))
