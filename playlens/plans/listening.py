"""Jobs over the listening history (``listen_records``).

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input
tables as ``{name}.parquet``, and returns a DataFrame; nothing is collected.
Reports use the year-end reporting date of the history, ``REPORT_AS_OF``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import colistening, extracts, history as H, phases, plays as P, profiles, quality, rollups, snapshots, songs, taste, views
from playlens.operators.enrich import REPORT_AS_OF, enrich
from playlens.operators.landed import load_lines
from playlens.schemas import PLAYS
from playlens.session import checkpoint_root, scratch_path, stored
from playlens.sources.tables import read_landed_lines, read_listen_records


# What the analyses over stored plays read.
PLAY_COLUMNS = ["user_id", "played_at", "track_id", "artist_id", "album_id", "album_name",
                "track_popularity", "track_duration_ms"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listen_records(spark, tables_dir)


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich(_records(spark, tables_dir), REPORT_AS_OF)


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dedupe_plays(_records(spark, tables_dir))


def _stored_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated plays for jobs that read them several times."""
    return stored(_plays(spark, tables_dir).select(*PLAY_COLUMNS), "plays")


# Enriched records and the views over them.

def enriched_records(spark, tables_dir):
    """Every raw record with the eight analysis columns, market list dropped."""
    return _processed(spark, tables_dir)


def curated_tracks(spark, tables_dir):
    return views.curated_tracks(_processed(spark, tables_dir))


def daily_listening(spark, tables_dir):
    return views.daily_listening(_processed(spark, tables_dir))


def listener_daily_listening(spark, tables_dir):
    return views.daily_listening(_processed(spark, tables_dir), by=("user_id",))


def listening_summary(spark, tables_dir):
    return views.listening_summary(_processed(spark, tables_dir))


def top_artists_analysis(spark, tables_dir):
    return views.top_artists_analysis(_processed(spark, tables_dir))


def track_popularity_distribution(spark, tables_dir):
    return views.track_popularity_distribution(_processed(spark, tables_dir))


def track_genre_attachment(spark, tables_dir):
    return views.track_genre_attachment(_processed(spark, tables_dir))


def genre_trends(spark, tables_dir):
    return views.genre_trends(views.track_genre_attachment(_processed(spark, tables_dir)))


def listener_profile_summary(spark, tables_dir):
    return views.listener_profile_summary(_records(spark, tables_dir))


def followed_artists_summary(spark, tables_dir):
    return views.followed_artists_summary(_processed(spark, tables_dir))


def register_views(spark, tables_dir):
    """Register the processed table and the seven views; one row per view with its size."""
    return views.register_views(spark, _processed(spark, tables_dir))


# Dashboard extracts.

def listening_patterns(spark, tables_dir):
    return extracts.listening_patterns(_processed(spark, tables_dir))


def latest_top_artists(spark, tables_dir):
    return extracts.latest_top_artists(_processed(spark, tables_dir))


def latest_top_tracks(spark, tables_dir):
    return extracts.latest_top_tracks(_processed(spark, tables_dir))


# Entity scatters, compositions and snapshot series.

def duration_vs_popularity(spark, tables_dir):
    return snapshots.duration_vs_popularity(_processed(spark, tables_dir))


def popularity_vs_followers(spark, tables_dir):
    return snapshots.popularity_vs_followers(_processed(spark, tables_dir))


def genre_composition(spark, tables_dir):
    return snapshots.genre_composition(_processed(spark, tables_dir))


def genre_overlap(spark, tables_dir):
    return snapshots.genre_overlap(_records(spark, tables_dir))


def popularity_grids(spark, tables_dir):
    return snapshots.popularity_grids(_records(spark, tables_dir))


def release_year_distribution(spark, tables_dir):
    return snapshots.release_year_distribution(_processed(spark, tables_dir))


def artist_popularity_trend(spark, tables_dir):
    return snapshots.artist_popularity_trend(_records(spark, tables_dir))


def track_popularity_history(spark, tables_dir):
    return snapshots.track_popularity_history(_records(spark, tables_dir))


def follow_changes(spark, tables_dir):
    return snapshots.follow_changes(_records(spark, tables_dir))


def top_list_churn(spark, tables_dir):
    return snapshots.top_list_churn(_records(spark, tables_dir))


# Quality and layout.

def quality_report(spark, tables_dir):
    return quality.quality_report(_records(spark, tables_dir), REPORT_AS_OF)


def region_fallback_report(spark, tables_dir):
    return quality.region_fallback_report(_records(spark, tables_dir))


def partition_layout_report(spark, tables_dir):
    return quality.partition_layout_report(_processed(spark, tables_dir))


def listener_profile_history(spark, tables_dir):
    """The stored country history of all earlier fetch days, with the newest day merged into it."""
    days = stored(profiles.daily_profiles(_records(spark, tables_dir)), "profile-days")
    newest = days.agg(F.max("run_date")).scalar()
    earlier, delivered = days.where(F.col("run_date") < newest), days.where(F.col("run_date") == newest)
    history = stored(profiles.profile_versions(earlier), "profile-history")
    return profiles.merge_profile_history(history, profiles.merge_profile_days(earlier, delivered), delivered)


# Deduplicated plays and what is built on them.

def dedupe_plays(spark, tables_dir):
    return _plays(spark, tables_dir)


def album_rollup(spark, tables_dir):
    return P.album_rollup(_stored_plays(spark, tables_dir))


def approx_artist_reach(spark, tables_dir):
    return P.approx_artist_reach(_plays(spark, tables_dir))


def approx_daily_distinct_tracks(spark, tables_dir):
    # Repeated deliveries do not change how many are distinct.
    return P.approx_daily_distinct_tracks(_records(spark, tables_dir).where(F.col("source") == PLAYS))


def approx_popularity_quantiles(spark, tables_dir):
    return P.approx_popularity_quantiles(_plays(spark, tables_dir))


def hourly_listening_heatmap(spark, tables_dir):
    return P.hourly_listening_heatmap(_plays(spark, tables_dir))


def mainstream_vs_niche(spark, tables_dir):
    return P.mainstream_vs_niche(_plays(spark, tables_dir))


def popularity_over_time(spark, tables_dir):
    return P.popularity_over_time(_plays(spark, tables_dir))


def most_played_tracks(spark, tables_dir):
    return P.most_played_tracks(_plays(spark, tables_dir))


def top_artists_by_plays(spark, tables_dir):
    return P.top_artists_by_plays(_plays(spark, tables_dir))


def listener_daily_activity(spark, tables_dir):
    return P.listener_daily_activity(_plays(spark, tables_dir))


def repeat_listening(spark, tables_dir):
    return P.repeat_listening(_plays(spark, tables_dir))


def play_delivery_delay(spark, tables_dir):
    return P.play_delivery_delay(_plays(spark, tables_dir))


def listening_streaks(spark, tables_dir):
    return P.listening_streaks(_plays(spark, tables_dir))


def play_sessions(spark, tables_dir):
    return P.play_sessions(_stored_plays(spark, tables_dir))


def taste_evolution(spark, tables_dir):
    return P.taste_evolution(_stored_plays(spark, tables_dir))


def taste_shift_periods(spark, tables_dir):
    """Mainstream share, popularity spread and change of artists by day, month and year."""
    return P.taste_shift_periods(_stored_plays(spark, tables_dir))


def yearly_recap(spark, tables_dir):
    """Each listener's year in review."""
    return P.yearly_recap(_plays(spark, tables_dir), views.latest_artist_genres(_records(spark, tables_dir)))


def listener_genre_profile(spark, tables_dir):
    processed = _processed(spark, tables_dir)
    return P.listener_genre_profile(_plays(spark, tables_dir), views.latest_artist_genres(processed))


def artist_reach(spark, tables_dir):
    records = _records(spark, tables_dir)
    return P.artist_reach(records, P.dedupe_plays(records))


def fetch_saturation_report(spark, tables_dir):
    return P.fetch_saturation_report(_records(spark, tables_dir))


def play_history_merge(spark, tables_dir):
    """Upsert the history's plays, then the newly landed plays, into a play-history
    table, merging the landed plays a second time to show the merge is idempotent."""
    history = H.PlayHistory(spark, scratch_path(spark, "play-history"))
    landed_rows = stored(load_lines(read_landed_lines(spark, tables_dir)).select(*H.DELIVERED), "landed-plays")
    for batch in (_records(spark, tables_dir), landed_rows, landed_rows):
        history.merge(batch)
    return history.read()


def song_play_counts(spark, tables_dir):
    """Plays by song, whichever of its track ids they carry."""
    return songs.song_play_counts(_plays(spark, tables_dir))


def taste_change_points(spark, tables_dir):
    """When each listener's taste turned more mainstream or more niche for good."""
    return phases.taste_change_points(_plays(spark, tables_dir))


def listening_rollups(spark, tables_dir):
    """Weeks, months and years of listening, from stored daily summaries alone."""
    path = scratch_path(spark, "daily-summaries")
    rollups.store_summaries(rollups.daily_summaries(_plays(spark, tables_dir)), path)
    return rollups.listening_rollups(rollups.read_summaries(spark, path))


# Co-listening graph and learned taste.

def genre_propagation(spark, tables_dir):
    """Fill artists' missing genres from the genres their listeners play, round
    by round until a round fills nothing; each round is checkpointed."""
    checkpoint_root(spark)
    records = _records(spark, tables_dir)
    return colistening.genre_propagation(records, P.dedupe_plays(records))


def listener_taste_clusters(spark, tables_dir):
    """Group listeners into four taste clusters by genre shares and popularity mix."""
    records = _records(spark, tables_dir)
    return taste.listener_taste_clusters(P.dedupe_plays(records), colistening.known_primary_genres(records))


def genre_imputation(spark, tables_dir):
    """Predict a primary genre for played artists with none, from a model trained
    on artists with a known genre."""
    checkpoint_root(spark)
    records = _records(spark, tables_dir)
    return taste.genre_imputation(P.dedupe_plays(records), colistening.known_primary_genres(records))
